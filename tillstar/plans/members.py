"""Members over time: merged sign-ups, retention and value scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import year_month
from ..functions.text import strip_space
from ..operators.joins import broadcast_if_small
from ..operators.staging import distinct_purchases
from ..session import materialize, new_workspace
from ..sources.tables import read_table, read_tables

PROFILE = ("gender", "age_group", "occupation", "income_level", "living_district")
MOVED_TABLES = ("purchases", "coupon_grants", "point_moves")
MONEY = "decimal(18,2)"


def merge_members(members: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Merge sign-ups of one person; writes ``members`` and ``member_map`` below ``target`` and returns both.

    Sign-ups are one person when e-mail and name agree, ignoring case and surrounding
    white space; one without either stays alone.  The smallest id is kept, and each
    part of the profile comes from the latest sign-up that has it.
    """
    person = [F.lower(strip_space(F.col(c))) for c in ("email", "customer_name")]
    alone = F.when(person[0].isNull() | person[1].isNull(), F.col("id"))
    keyed = members.select("id", *PROFILE, "updated_at", person[0].alias("__email"), person[1].alias("__name"), alone.alias("__alone"))
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("updated_at", "id"))).alias(c) for c in PROFILE]
    key = ["__email", "__name", "__alone"]
    people = keyed.groupBy(*key).agg(F.min("id").alias("kept_id"), F.count("*").alias("sign_ups"), *latest)
    people = materialize(people, f"{target}/people")
    same = [keyed[c].eqNullSafe(people[c]) for c in key]
    moved = keyed.join(people.select(*key, "kept_id"), same).select(F.col("id").alias("old_id"), "kept_id")
    return (materialize(people.select(F.col("kept_id").alias("id"), "sign_ups", *PROFILE), f"{target}/members"),
            materialize(moved, f"{target}/member_map"))


def move_to_kept_ids(rows: DataFrame, member_map: DataFrame, folder: str) -> DataFrame:
    """Write a table with ``customer_id`` replaced by the kept id; only ids that change are looked up."""
    changed = member_map.where("old_id != kept_id")
    joined = rows.join(broadcast_if_small(changed), F.col("customer_id") == F.col("old_id"), "left")
    return materialize(joined.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*rows.columns), folder)


def run_member_merge(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Merge members, move their purchases, coupons and points, and summarise each person."""
    people, member_map = merge_members(tables["members"], target)
    moved = {t: move_to_kept_ids(tables[t], member_map, f"{target}/{t}") for t in MOVED_TABLES}
    bought = distinct_purchases(moved["purchases"].select("id", "customer_id", "transaction_amount"), "id")
    figures = [
        bought.groupBy("customer_id").agg(F.count("*").alias("purchases"), F.sum("transaction_amount").alias("spend")),
        moved["coupon_grants"].groupBy("customer_id").agg(F.count("*").alias("grants")),
        moved["point_moves"].groupBy("customer_id").agg(F.sum("point_amount").alias("points_balance")),
    ]
    out = people
    for part in figures:
        out = out.join(part.withColumnRenamed("customer_id", "__id"), F.col("id") == F.col("__id"), "left").drop("__id")
    types = {"purchases": "long", "spend": MONEY, "grants": "long", "points_balance": "long"}
    return out.select("id", "sign_ups", *PROFILE, *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in types.items()])


def member_merge_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per person with the figures of all their sign-ups."""
    return run_member_merge(read_tables(spark, sf_dir, "members", *MOVED_TABLES), new_workspace(spark, "merged-members"))


def member_retention(purchases: DataFrame) -> DataFrame:
    """Share of each month's new buyers who buy again in each later month.

    Purchases shrink to a row per member and month first, which also drops copies.
    """
    months = purchases.where("customer_id is not null").select("customer_id", F.trunc("transaction_date", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    after = F.months_between("month", "cohort").cast("int")
    active = months.withColumn("cohort", cohort).groupBy("cohort", after.alias("months_after")).agg(F.count("*").alias("active_members"))
    # A few rows per month from here on.  Everyone is active in the first month.
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_members"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_members", size).select(
        year_month(F.col("cohort")).alias("cohort_month"), "months_after", "cohort_members", "active_members",
        (F.col("active_members") / F.col("cohort_members")).alias("retention"))


def member_retention_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Members by month of first purchase, and how many buy in each later month."""
    return member_retention(read_table(spark, sf_dir, "purchases"))


SCORED = {"recency_score": "last_purchase", "frequency_score": "purchases", "spend_score": "spend"}


def member_value_scores(purchases: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each member buys.

    A score depends on the number of members with a smaller value.  Values are counted
    first, and running totals go over ranges of them, so no task orders all members.
    """
    bought = distinct_purchases(purchases.where("customer_id is not null").select("id", "customer_id", "transaction_date", "transaction_amount"), "id")
    members = bought.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase"), F.count("*").alias("purchases"), F.sum("transaction_amount").cast(MONEY).alias("spend"))
    spark = purchases.sparkSession
    members = materialize(members, f"{new_workspace(spark, 'scores')}/members")
    total = members.count()
    out = members
    for score, column in SCORED.items():
        counts = members.groupBy(column).agg(F.count("*").alias("n")).repartitionByRange(column).sortWithinPartitions(column)
        counts = materialize(counts.withColumn("part", F.spark_partition_id()), f"{new_workspace(spark, 'scores')}/{column}")
        parts = counts.groupBy("part").agg(F.sum("n").alias("held"))
        before = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))  # a row a partition
        below = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy(column)) - F.col("n")
        ranked = counts.join(F.broadcast(before), "part").select(F.col(column).alias("__value"), (1 + F.floor(5 * below / total)).cast("int").alias(score))
        out = out.join(ranked, F.col(column) == F.col("__value")).drop("__value")
    return out.select("customer_id", "last_purchase", "purchases", "spend", *SCORED)


def member_value_scores_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every buying member with recency, frequency and spend scores."""
    return member_value_scores(read_table(spark, sf_dir, "purchases"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), for tests


def _merge_sql() -> str:
    latest = ", ".join(f"arg_max({c}, struct_pack(a := coalesce(updated_at, TIMESTAMP '0001-01-01'), b := id)) FILTER ({c} IS NOT NULL) AS {c}" for c in PROFILE)
    return f"""
WITH m AS (SELECT *, min(id) OVER (PARTITION BY lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')),
                                             lower(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g'))) AS kept FROM members),
p AS (SELECT kept, count(*) AS purchases, sum(transaction_amount) AS spend FROM (SELECT DISTINCT * FROM purchases) x JOIN m ON m.id = customer_id GROUP BY kept),
g AS (SELECT kept, count(*) AS grants FROM coupon_grants x JOIN m ON m.id = x.customer_id GROUP BY kept),
b AS (SELECT kept, sum(point_amount) AS points FROM point_moves x JOIN m ON m.id = x.customer_id GROUP BY kept),
people AS (SELECT kept, count(*) AS sign_ups, {latest} FROM m GROUP BY kept)
SELECT kept AS id, sign_ups, {', '.join(PROFILE)}, coalesce(purchases, 0) AS purchases, CAST(coalesce(spend, 0) AS DECIMAL(18,2)) AS spend,
       coalesce(grants, 0) AS grants, CAST(coalesce(points, 0) AS BIGINT) AS points_balance
FROM people LEFT JOIN p USING (kept) LEFT JOIN g USING (kept) LEFT JOIN b USING (kept)
"""


MEMBER_MERGE_SQL = _merge_sql()

MEMBER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT customer_id, date_trunc('month', transaction_date) AS month FROM purchases WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM p GROUP BY customer_id),
n AS (SELECT cohort, count(*) AS cohort_members FROM c GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, cohort_members,
       count(*) AS active_members, count(*) / cohort_members AS retention
FROM p JOIN c USING (customer_id) JOIN n USING (cohort) GROUP BY cohort, month, cohort_members
"""

MEMBER_VALUE_SCORES_SQL = """
WITH m AS (SELECT customer_id, max(transaction_date) AS last_purchase, count(*) AS purchases, CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS spend
           FROM (SELECT DISTINCT * FROM purchases) p WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM m
"""
