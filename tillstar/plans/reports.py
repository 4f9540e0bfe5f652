"""Reports over staging, the star schema and the operational tables.

Each staging report is a function of a staging DataFrame, so a stored
staging table can be reported on directly; the ``*_query`` forms build
staging from the source tables first.

Every report is a partial (map-side combined) aggregate over whole tables;
joins to small lookup tables are size-checked broadcasts, and windows run
only over already-aggregated rows (days or months per company), never over
raw purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import ntz_micros, year_month
from ..functions.text import normalise_email
from ..operators.asof import asof_join
from ..operators.joins import lookup_join
from ..operators.staging import distinct_purchases
from ..sources.tables import read_table, read_tables, retail_sources
from .staging import STAGING_ROWS_SQL, staged_rows

MONEY = "decimal(18,2)"


def _count() -> F.Column:
    return F.count(F.lit(1))


def _uses(col: str = "coupon_used_or_not") -> F.Column:
    return F.count(F.when(F.col(col), 1))


def unique_purchases(spark: SparkSession, sf_dir: str, *cols: str) -> DataFrame:
    """Purchases once per id (repeated rows are copies), pruned to ``cols``."""
    p = read_table(spark, sf_dir, "purchases")
    return distinct_purchases(p.select("id", *cols), "id")


# ---------------------------------------------------------------- staging reports


def monthly_revenue_by_company(staging: DataFrame) -> DataFrame:
    return (staging.groupBy("company_name", "transaction_year_month")
            .agg(_count().alias("purchases"),
                 F.sum("transaction_amount").cast(MONEY).alias("revenue"),
                 _uses().alias("coupon_uses"))
            .withColumn("avg_amount", (F.col("revenue") / F.col("purchases")).cast("double")))


def monthly_revenue_by_company_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly purchases, revenue, coupon uses and average ticket per company."""
    return monthly_revenue_by_company(staged_rows(retail_sources(spark, sf_dir)))


def coupon_redemption_by_offer_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each coupon attached to a staged purchase was actually used."""
    return coupon_redemption_by_offer(staged_rows(retail_sources(spark, sf_dir)))


def coupon_redemption_by_offer(s: DataFrame) -> DataFrame:
    return (s.groupBy("transaction_coupon_id")
            .agg(F.min("coupon_name").alias("coupon_name"), _count().alias("staged_rows"), _uses().alias("used"))
            .withColumn("redemption_rate", (F.col("used") / F.col("staged_rows")).cast("double")))


def revenue_by_member_profile_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged revenue by gender, age group and income band (NULL is a group of its own)."""
    return revenue_by_member_profile(staged_rows(retail_sources(spark, sf_dir)))


def revenue_by_member_profile(s: DataFrame) -> DataFrame:
    return (s.groupBy("customer_gender", "customer_age_group", "customer_income_level")
            .agg(_count().alias("purchases"),
                 F.sum("transaction_amount").cast(MONEY).alias("revenue"),
                 F.countDistinct("transaction_customer_id").alias("members")))


def payment_method_mix_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each payment method's share of a month's staged purchases."""
    return payment_method_mix(staged_rows(retail_sources(spark, sf_dir)))


def payment_method_mix(s: DataFrame) -> DataFrame:
    per = (s.groupBy("transaction_year_month", "payment_method")
           .agg(_count().alias("purchases"), F.sum("transaction_amount").cast(MONEY).alias("revenue")))
    month = Window.partitionBy("transaction_year_month")
    return per.withColumn("share", (F.col("purchases") / F.sum("purchases").over(month)).cast("double"))


def out_of_window_coupon_use_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coupon uses on staged purchases made outside the coupon's validity dates."""
    return out_of_window_coupon_use(staged_rows(retail_sources(spark, sf_dir)))


def out_of_window_coupon_use(s: DataFrame) -> DataFrame:
    day = F.make_date("transaction_year", "transaction_month", "transaction_day")
    outside = (F.col("coupon_used_or_not")
               & ((day < F.col("coupon_valid_start")) | (day > F.col("coupon_valid_until"))))
    return (s.where(outside).groupBy("company_name", "transaction_year_month")
            .agg(_count().alias("uses"), F.sum("transaction_amount").cast(MONEY).alias("amount")))


def cross_company_coupon_use_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged purchases whose coupon was issued by another company than the seller."""
    return cross_company_coupon_use(staged_rows(retail_sources(spark, sf_dir)))


def cross_company_coupon_use(s: DataFrame) -> DataFrame:
    return (s.where(F.col("coupon_company_id") != F.col("company_id"))
            .groupBy("company_id", "coupon_company_id")
            .agg(_count().alias("staged_rows"), _uses().alias("used")))


def coupon_cost_by_company_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Face value and points of coupons used on staged purchases, per seller and month."""
    return coupon_cost_by_company(staged_rows(retail_sources(spark, sf_dir)))


def coupon_cost_by_company(s: DataFrame) -> DataFrame:
    return (s.where(F.col("coupon_used_or_not")).groupBy("company_name", "transaction_year_month")
            .agg(_count().alias("uses"),
                 F.sum("coupon_value").cast("long").alias("coupon_value_total"),
                 F.sum("points_required").cast("long").alias("points_total")))


# ---------------------------------------------------------------- purchase reports


def outlet_daily_revenue_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily purchase count and revenue per outlet over all purchases."""
    p = unique_purchases(spark, sf_dir, "shop_id", "transaction_date", "transaction_amount")
    return (p.groupBy("shop_id", F.to_date("transaction_date").alias("day"))
            .agg(_count().alias("purchases"), F.sum("transaction_amount").cast(MONEY).alias("revenue")))


def top_members_by_spend_query(spark: SparkSession, sf_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` members with the highest total spend (ties to the smaller id)."""
    p = unique_purchases(spark, sf_dir, "customer_id", "transaction_amount").where(F.col("customer_id").isNotNull())
    spend = (p.groupBy("customer_id")
             .agg(_count().alias("purchases"), F.sum("transaction_amount").cast(MONEY).alias("spend")))
    # A distributed top-n: each task keeps its own best n, then n rows are merged.
    top = spend.orderBy(F.col("spend").desc(), F.col("customer_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.col("spend").desc(), F.col("customer_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "customer_id", "purchases", "spend")


def rolling_revenue_by_company_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each company's revenue over the 30 days ending on each day it sold something."""
    p = unique_purchases(spark, sf_dir, "company_id", "transaction_date", "transaction_amount")
    daily = (p.groupBy("company_id", F.to_date("transaction_date").alias("day"))
             .agg(F.sum("transaction_amount").cast(MONEY).alias("day_revenue")))
    # The window runs over (company, day) rows, already aggregated.
    w = (Window.partitionBy("company_id").orderBy(F.unix_date("day")).rangeBetween(-29, 0))
    return daily.withColumn("revenue_30d", F.sum("day_revenue").over(w).cast(MONEY))


def late_purchases_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How late purchases are inserted after they happen, per month of purchase."""
    p = unique_purchases(spark, sf_dir, "transaction_date", "created_at").where(F.col("created_at").isNotNull())
    delay_us = ntz_micros(F.col("created_at")) - ntz_micros(F.col("transaction_date"))
    return (p.select(year_month(F.col("transaction_date")).alias("month"), delay_us.alias("delay"))
            .groupBy("month")
            .agg(_count().alias("purchases"),
                 F.count(F.when(F.col("delay") > 86_400_000_000, 1)).alias("late"),
                 (F.max("delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours"))
            .withColumn("late_share", (F.col("late") / F.col("purchases")).cast("double")))


def approx_distinct_members_by_month_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct purchasing members per month, estimated with HyperLogLog++ (1% relative error)."""
    p = read_table(spark, sf_dir, "purchases").where(F.col("customer_id").isNotNull())
    return (p.groupBy(year_month(F.col("transaction_date")).alias("month"))
            .agg(F.approx_count_distinct("customer_id", 0.01).cast("double").alias("members_estimate")))


def approx_amount_quantiles_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of purchase amount per company (approximate)."""
    p = unique_purchases(spark, sf_dir, "company_id", "transaction_amount")
    q = F.percentile_approx(F.col("transaction_amount").cast("double"), [0.5, 0.9, 0.99], 10_000)
    return (p.groupBy("company_id").agg(q.alias("q"))
            .select("company_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# ---------------------------------------------------------------- member, grant and points reports


def member_points_balance(moves: DataFrame) -> DataFrame:
    return (moves.groupBy("customer_id")
            .agg(F.sum("point_amount").cast("long").alias("balance"),
                 F.sum(F.when(F.col("point_amount") > 0, F.col("point_amount")).otherwise(0)).cast("long").alias("earned"),
                 F.sum(F.when(F.col("point_amount") < 0, -F.col("point_amount")).otherwise(0)).cast("long").alias("spent"),
                 _count().alias("moves"),
                 F.max("transaction_date").alias("last_move")))


def member_points_balance_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every member's points balance, earned and spent totals and last movement."""
    return member_points_balance(read_table(spark, sf_dir, "point_moves"))


def coupon_grant_usage_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coupons of each kind granted to members, and how many were used."""
    t = read_tables(spark, sf_dir, "coupon_grants", "offers")
    per = (t["coupon_grants"].groupBy("coupon_id")
           .agg(_count().alias("granted"), _uses("is_used").alias("used"),
                F.countDistinct("customer_id").alias("members")))
    names = t["offers"].select(F.col("id").alias("__offer"), "coupon_name")
    out = lookup_join(per, names, F.col("coupon_id") == F.col("__offer"), "left")
    return out.select("coupon_id", "coupon_name", "granted", "used", "members",
                      (F.col("used") / F.col("granted")).cast("double").alias("used_rate"))


def new_members_by_month_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Member sign-ups per month with a running total (NULL month: its own count)."""
    m = read_table(spark, sf_dir, "members")
    per = m.groupBy(year_month(F.col("created_at")).alias("month")).agg(_count().alias("new_members"))
    # One row per month: the running total is over a few dozen rows.
    w = Window.partitionBy(F.col("month").isNull()).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("total_members", F.sum("new_members").over(w))


def member_duplicate_signups_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """E-mail addresses (trimmed, lower-cased) registered by more than one member id."""
    m = read_table(spark, sf_dir, "members").select("id", normalise_email(F.col("email")).alias("email"))
    return (m.where(F.col("email").isNotNull()).groupBy("email")
            .agg(_count().alias("members"), F.min("id").alias("first_id"),
                 F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("members") > 1))


def member_activity_summary_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per member: purchases, spend, first and last purchase, grants and points."""
    t = read_tables(spark, sf_dir, "members", "coupon_grants", "point_moves")
    p = unique_purchases(spark, sf_dir, "customer_id", "transaction_amount", "transaction_date")
    # Aggregate each side to one row per member before joining.
    buys = (p.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(_count().alias("purchases"), F.sum("transaction_amount").cast(MONEY).alias("spend"),
                 F.min("transaction_date").alias("first_purchase"),
                 F.max("transaction_date").alias("last_purchase")))
    grants = (t["coupon_grants"].groupBy("customer_id")
              .agg(_count().alias("grants"), _uses("is_used").alias("grants_used")))
    points = (t["point_moves"].groupBy("customer_id")
              .agg(F.sum("point_amount").cast("long").alias("points_balance")))
    out = t["members"].select("id")
    for part in (buys, grants, points):
        out = out.join(part.withColumnRenamed("customer_id", "id"), "id", "left")
    return out.select(
        "id",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("spend", F.lit(0)).cast(MONEY).alias("spend"),
        "first_purchase", "last_purchase",
        F.coalesce("grants", F.lit(0)).cast("long").alias("grants"),
        F.coalesce("grants_used", F.lit(0)).cast("long").alias("grants_used"),
        F.coalesce("points_balance", F.lit(0)).cast("long").alias("points_balance"),
    )


def grant_redemption_match_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each coupon grant with the first later purchase where its member used that coupon."""
    grants = read_table(spark, sf_dir, "coupon_grants")
    p = unique_purchases(spark, sf_dir, "customer_id", "coupon_id", "coupon_used", "transaction_date")
    used = p.where(F.col("coupon_used")).select(
        "customer_id", "coupon_id", F.col("id").alias("purchase_id"),
        F.col("transaction_date").alias("used_at"))
    left = grants.select(F.col("id").alias("grant_id"), "customer_id", "coupon_id", "is_used", "created_at")
    matched = asof_join(left, used, ["customer_id", "coupon_id"], "created_at", "used_at",
                        ["purchase_id", "used_at"], forward=True, right_rank=-F.col("purchase_id"))
    return matched.select("grant_id", "customer_id", "coupon_id", "is_used", "purchase_id", "used_at")


def points_to_purchase_asof_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each points movement with the member's latest purchase at or before it."""
    moves = read_table(spark, sf_dir, "point_moves").select(
        F.col("id").alias("move_id"), "customer_id", "point_amount", "transaction_date")
    p = unique_purchases(spark, sf_dir, "customer_id", "transaction_date", "transaction_amount").where(
        F.col("customer_id").isNotNull())
    right = p.select("customer_id", F.col("id").alias("purchase_id"),
                     F.col("transaction_date").alias("__purchase_time"), "transaction_amount")
    matched = asof_join(moves, right, ["customer_id"], "transaction_date", "__purchase_time",
                        ["purchase_id", "transaction_amount"], right_rank=F.col("purchase_id"))
    return matched.select("move_id", "customer_id", "point_amount", "purchase_id", "transaction_amount")


def coupon_grant_funnel_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per offer and grant month: grants, grants later used on a purchase, and days from grant to use."""
    matched = grant_redemption_match_query(spark, sf_dir)
    grants = read_table(spark, sf_dir, "coupon_grants").select(F.col("id").alias("grant_id"), "created_at")
    days = (ntz_micros(F.col("used_at")) - ntz_micros(F.col("created_at"))) / F.lit(86_400_000_000.0)
    return (matched.join(grants, "grant_id")
            .groupBy("coupon_id", year_month(F.col("created_at")).alias("grant_month"))
            .agg(_count().alias("grants"), F.count("purchase_id").alias("redeemed"),
                 F.avg(F.when(F.col("purchase_id").isNotNull(), days)).alias("avg_days_to_use")))


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), for tests

MONTHLY_REVENUE_BY_COMPANY_SQL = f"""
SELECT company_name, transaction_year_month, count(*) AS purchases,
       CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE coupon_used_or_not) AS coupon_uses,
       CAST(sum(transaction_amount) AS DOUBLE) / count(*) AS avg_amount
FROM ({STAGING_ROWS_SQL}) s GROUP BY ALL
"""

COUPON_REDEMPTION_BY_OFFER_SQL = f"""
SELECT transaction_coupon_id, min(coupon_name) AS coupon_name, count(*) AS staged_rows,
       count(*) FILTER (WHERE coupon_used_or_not) AS used,
       (count(*) FILTER (WHERE coupon_used_or_not)) / count(*) AS redemption_rate
FROM ({STAGING_ROWS_SQL}) s GROUP BY transaction_coupon_id
"""

REVENUE_BY_MEMBER_PROFILE_SQL = f"""
SELECT customer_gender, customer_age_group, customer_income_level, count(*) AS purchases,
       CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT transaction_customer_id) AS members
FROM ({STAGING_ROWS_SQL}) s GROUP BY ALL
"""

PAYMENT_METHOD_MIX_SQL = f"""
SELECT transaction_year_month, payment_method, count(*) AS purchases,
       CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY transaction_year_month) AS share
FROM ({STAGING_ROWS_SQL}) s GROUP BY transaction_year_month, payment_method
"""

OUT_OF_WINDOW_COUPON_USE_SQL = f"""
SELECT company_name, transaction_year_month, count(*) AS uses,
       CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS amount
FROM ({STAGING_ROWS_SQL}) s
WHERE coupon_used_or_not
  AND (make_date(transaction_year, transaction_month, transaction_day) < coupon_valid_start
       OR make_date(transaction_year, transaction_month, transaction_day) > coupon_valid_until)
GROUP BY ALL
"""

CROSS_COMPANY_COUPON_USE_SQL = f"""
SELECT company_id, coupon_company_id, count(*) AS staged_rows,
       count(*) FILTER (WHERE coupon_used_or_not) AS used
FROM ({STAGING_ROWS_SQL}) s WHERE coupon_company_id <> company_id GROUP BY ALL
"""

COUPON_COST_BY_COMPANY_SQL = f"""
SELECT company_name, transaction_year_month, count(*) AS uses,
       CAST(sum(coupon_value) AS BIGINT) AS coupon_value_total,
       CAST(sum(points_required) AS BIGINT) AS points_total
FROM ({STAGING_ROWS_SQL}) s WHERE coupon_used_or_not GROUP BY ALL
"""

OUTLET_DAILY_REVENUE_SQL = """
SELECT shop_id, CAST(transaction_date AS DATE) AS day, count(*) AS purchases,
       CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS revenue
FROM (SELECT DISTINCT * FROM purchases) p GROUP BY ALL
"""

TOP_MEMBERS_BY_SPEND_SQL = """
WITH s AS (SELECT customer_id, count(*) AS purchases, CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS spend
           FROM (SELECT DISTINCT * FROM purchases) p WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, customer_id, purchases, spend
FROM s ORDER BY spend DESC, customer_id LIMIT 100
"""

ROLLING_REVENUE_BY_COMPANY_SQL = """
WITH d AS (SELECT company_id, CAST(transaction_date AS DATE) AS day,
                  CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS day_revenue
           FROM (SELECT DISTINCT * FROM purchases) p GROUP BY ALL)
SELECT company_id, day, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY company_id ORDER BY day
            RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS revenue_30d
FROM d
"""

LATE_PURCHASES_SQL = """
WITH p AS (SELECT strftime(transaction_date, '%Y-%m') AS month,
                  epoch_us(created_at) - epoch_us(transaction_date) AS delay
           FROM (SELECT DISTINCT * FROM purchases) x WHERE created_at IS NOT NULL)
SELECT month, count(*) AS purchases, count(*) FILTER (WHERE delay > 86400000000) AS late,
       max(delay) / 3600000000.0 AS max_delay_hours,
       (count(*) FILTER (WHERE delay > 86400000000)) / count(*) AS late_share
FROM p GROUP BY month
"""

MEMBER_POINTS_BALANCE_SQL = """
SELECT customer_id, CAST(sum(point_amount) AS BIGINT) AS balance,
       CAST(sum(CASE WHEN point_amount > 0 THEN point_amount ELSE 0 END) AS BIGINT) AS earned,
       CAST(sum(CASE WHEN point_amount < 0 THEN -point_amount ELSE 0 END) AS BIGINT) AS spent,
       count(*) AS moves, max(transaction_date) AS last_move
FROM point_moves GROUP BY customer_id
"""

COUPON_GRANT_USAGE_SQL = """
SELECT g.coupon_id, o.coupon_name, g.granted, g.used, g.members, g.used / g.granted AS used_rate
FROM (SELECT coupon_id, count(*) AS granted, count(*) FILTER (WHERE is_used) AS used,
             count(DISTINCT customer_id) AS members
      FROM coupon_grants GROUP BY coupon_id) g
LEFT JOIN offers o ON o.id = g.coupon_id
"""

NEW_MEMBERS_BY_MONTH_SQL = """
WITH m AS (SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS new_members FROM members GROUP BY 1)
SELECT month, new_members,
       CAST(CASE WHEN month IS NULL THEN new_members
            ELSE sum(new_members) OVER (PARTITION BY month IS NULL ORDER BY month
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS BIGINT)
         AS total_members
FROM m
"""

MEMBER_DUPLICATE_SIGNUPS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, count(*) AS members, min(id) AS first_id,
       list_sort(list(id)) AS ids
FROM members WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

MEMBER_ACTIVITY_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT m.id,
       (SELECT count(*) FROM p WHERE p.customer_id = m.id) AS purchases,
       CAST(coalesce((SELECT sum(transaction_amount) FROM p WHERE p.customer_id = m.id), 0) AS DECIMAL(18,2)) AS spend,
       (SELECT min(transaction_date) FROM p WHERE p.customer_id = m.id) AS first_purchase,
       (SELECT max(transaction_date) FROM p WHERE p.customer_id = m.id) AS last_purchase,
       (SELECT count(*) FROM coupon_grants g WHERE g.customer_id = m.id) AS grants,
       (SELECT count(*) FROM coupon_grants g WHERE g.customer_id = m.id AND g.is_used) AS grants_used,
       CAST(coalesce((SELECT sum(point_amount) FROM point_moves x WHERE x.customer_id = m.id), 0) AS BIGINT)
         AS points_balance
FROM members m
"""

GRANT_REDEMPTION_MATCH_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT g.id AS grant_id, g.customer_id, g.coupon_id, g.is_used,
       arg_min(p.id, (p.transaction_date, p.id)) AS purchase_id,
       min(p.transaction_date) AS used_at
FROM coupon_grants g
LEFT JOIN p ON p.customer_id = g.customer_id AND p.coupon_id = g.coupon_id AND p.coupon_used
           AND p.transaction_date >= g.created_at
GROUP BY g.id, g.customer_id, g.coupon_id, g.is_used
"""

POINTS_TO_PURCHASE_ASOF_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL)
SELECT m.id AS move_id, m.customer_id, m.point_amount,
       arg_max(p.id, (p.transaction_date, p.id)) AS purchase_id,
       arg_max(p.transaction_amount, (p.transaction_date, p.id)) AS transaction_amount
FROM point_moves m
LEFT JOIN p ON p.customer_id = m.customer_id AND p.transaction_date <= m.transaction_date
GROUP BY m.id, m.customer_id, m.point_amount
"""

COUPON_GRANT_FUNNEL_SQL = f"""
WITH m AS ({GRANT_REDEMPTION_MATCH_SQL})
SELECT m.coupon_id, strftime(g.created_at, '%Y-%m') AS grant_month, count(*) AS grants,
       count(m.purchase_id) AS redeemed,
       avg(CASE WHEN m.purchase_id IS NOT NULL
                THEN (epoch_us(m.used_at) - epoch_us(g.created_at)) / 86400000000.0 END) AS avg_days_to_use
FROM m JOIN coupon_grants g ON g.id = m.grant_id
GROUP BY m.coupon_id, strftime(g.created_at, '%Y-%m')
"""
