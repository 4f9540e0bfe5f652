"""Staging: joined purchase details with calendar columns and staging ids.

``build_staging`` is the main load query: the five source tables are joined,
projected to the 34 staging columns, and given ids that rank purchases by
purchase id, continuing after the ids of earlier loads.  Repeated purchase
rows (same id) are copies and are staged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import rows_to_json
from ..operators.ids import assign_ids
from ..operators.relational import preview
from ..operators.staging import distinct_purchases, lookups_are_small, staging_projection, transaction_details
from ..schemas import STAGING_COLUMNS
from ..session import new_workspace, path_exists
from ..sources.tables import retail_sources


def details_from(sources: dict[str, DataFrame], in_ranges: bool = False) -> DataFrame:
    return transaction_details(sources["purchases"], sources["members"], sources["merchants"],
                               sources["outlets"], sources["offers"], in_ranges)


def staged_details(sources: dict[str, DataFrame]) -> DataFrame:
    """Transaction details, one row per staged purchase id."""
    return details_from(sources)


def staged_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Staging business columns (no staging id), one row per staged purchase.

    Reports that only aggregate staging use this form: it skips id
    assignment, whose ordering work they do not need.
    """
    return staging_projection(staged_details(sources))


def build_staging(sources: dict[str, DataFrame], start: int = 1, workspace: str | None = None,
                  keep_purchase_id: bool = False) -> DataFrame:
    """Staging rows with ids ``start, start+1, ...`` in purchase-id order."""
    in_ranges = workspace is not None and lookups_are_small(sources["merchants"], sources["outlets"], sources["offers"])
    projected = staging_projection(details_from(sources, in_ranges), extra=["purchase_id"])
    staged = assign_ids(projected, "purchase_id", start=start, id_col="id", workspace=workspace, in_ranges=in_ranges)
    cols = (["purchase_id"] if keep_purchase_id else []) + ["id"] + STAGING_COLUMNS
    return staged.select(*cols)


# ---------------------------------------------------------------- queries


def transaction_details_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases with their member's demographics, merchant, outlet and coupon terms."""
    return staged_details(retail_sources(spark, sf_dir))


def staging_rows_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 35-column staging table of one load into an empty warehouse."""
    return build_staging(retail_sources(spark, sf_dir), workspace=new_workspace(spark, "staging"))


def staging_ids_query(spark: SparkSession, sf_dir: str, start: int = 1_000_001) -> DataFrame:
    """Staging ids continuing after ``start - 1`` ids already loaded."""
    staged = build_staging(retail_sources(spark, sf_dir), start=start,
                           workspace=new_workspace(spark, "staging-ids"), keep_purchase_id=True)
    return staged.select("purchase_id", F.col("id").alias("staging_id"))


def staging_preview_query(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` staging rows in staging-id order (a top-n, not a sample)."""
    staged = build_staging(retail_sources(spark, sf_dir), workspace=new_workspace(spark, "preview"))
    return preview(staged, n, ["id"])


def staging_json_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each staging row as one JSON object keyed by column name."""
    staged = build_staging(retail_sources(spark, sf_dir), workspace=new_workspace(spark, "staging-json"))
    return staged.select("id", rows_to_json(staged, STAGING_COLUMNS, "json"))


def purchases_not_staged_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases that never reach the warehouse, by the first reason that applies."""
    src = retail_sources(spark, sf_dir)
    return purchases_not_staged(src["purchases"], src["members"], src["merchants"], src["outlets"], src["offers"])


def purchases_not_staged(purchases: DataFrame, members: DataFrame, merchants: DataFrame,
                         outlets: DataFrame, offers: DataFrame) -> DataFrame:
    """Count and amount of unstaged purchases per drop reason.

    Each reference is checked with a left join to the parent's ids only; the
    member join is skew-split like the staging join.
    """
    from ..operators.joins import hot_key_join, lookup_join

    p = distinct_purchases(
        purchases.select(F.col("id").alias("purchase_id"), "customer_id", "coupon_id", "company_id", "shop_id",
                         "transaction_amount"))
    p = hot_key_join(p, members.select(F.col("id").alias("__member")).distinct(), "customer_id", "__member",
                     how="left", key_source=purchases.select("customer_id"))
    p = lookup_join(p, offers.select(F.col("id").alias("__offer")).distinct(),
                    F.col("coupon_id") == F.col("__offer"), "left")
    p = lookup_join(p, merchants.select(F.col("id").alias("__merchant")).distinct(),
                    F.col("company_id") == F.col("__merchant"), "left")
    p = lookup_join(p, outlets.select(F.col("id").alias("__outlet")).distinct(),
                    F.col("shop_id") == F.col("__outlet"), "left")
    reason = (F.when(F.col("customer_id").isNull(), "no_customer")
              .when(F.col("__member").isNull(), "unknown_customer")
              .when(F.col("coupon_id").isNull(), "no_coupon")
              .when(F.col("__offer").isNull(), "unknown_coupon")
              .when(F.col("__merchant").isNull(), "unknown_merchant")
              .when(F.col("__outlet").isNull(), "unknown_outlet"))
    return (p.select(reason.alias("reason"), "transaction_amount")
            .where(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("transaction_amount").cast("decimal(18,2)").alias("amount")))


def stage_new_purchases(spark: SparkSession, sources: dict[str, DataFrame], staging_path: str) -> int:
    """One incremental staging run; returns the number of rows appended."""
    last, seen = 0, None
    if path_exists(spark, staging_path):
        existing = spark.read.parquet(staging_path)
        last = existing.agg(F.max("id")).first()[0] or 0
        seen = existing.select("purchase_id")
    src = dict(sources)
    if seen is not None:
        src["purchases"] = src["purchases"].join(seen, src["purchases"]["id"] == seen["purchase_id"], "left_anti")
    staged = build_staging(src, start=last + 1, workspace=new_workspace(spark, "increment"),
                           keep_purchase_id=True)
    staged.write.mode("append").parquet(staging_path)
    return spark.read.parquet(staging_path).where(F.col("id") > last).count()


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), for tests

# Staged purchase details: purchases naming an existing member, merchant, outlet and
# offer, copies of one purchase counted once.
TRANSACTION_DETAILS_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT p.id AS purchase_id, p.company_id, p.transaction_date, p.transaction_amount, p.payment_method,
       p.collect_point, p.coupon_used, p.coupon_id, p.customer_id, p.shop_id,
       m.gender, m.age_group, m.occupation, m.income_level, m.living_district,
       c.company_name, c.industry_category, c.business_type,
       o.shop_name, o.shop_location,
       f.coupon_name, f.description, f.coupon_value, f.points_required, f.valid_start, f.valid_until,
       f.is_expired, f.company_id AS coupon_company_id, f.created_at
FROM p
JOIN members m ON m.id = p.customer_id
JOIN merchants c ON c.id = p.company_id
JOIN outlets o ON o.id = p.shop_id
JOIN offers f ON f.id = p.coupon_id
"""

# Staging rows of one load into an empty warehouse (id = rank of the purchase id).
STAGING_ROWS_SQL = """
WITH d AS (
WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT p.id AS purchase_id, p.company_id, p.transaction_date, p.transaction_amount, p.payment_method,
       p.collect_point, p.coupon_used, p.coupon_id, p.customer_id, p.shop_id,
       m.gender, m.age_group, m.occupation, m.income_level, m.living_district,
       c.company_name, c.industry_category, c.business_type,
       o.shop_name, o.shop_location,
       f.coupon_name, f.description, f.coupon_value, f.points_required, f.valid_start, f.valid_until,
       f.is_expired, f.company_id AS coupon_company_id, f.created_at
FROM p
JOIN members m ON m.id = p.customer_id
JOIN merchants c ON c.id = p.company_id
JOIN outlets o ON o.id = p.shop_id
JOIN offers f ON f.id = p.coupon_id
)
SELECT CAST(row_number() OVER (ORDER BY purchase_id) AS BIGINT) AS id,
company_id,
       strftime(transaction_date, '%Y-%m') AS transaction_year_month,
       CAST(year(transaction_date) AS INTEGER) AS transaction_year,
       CAST(month(transaction_date) AS INTEGER) AS transaction_month,
       CAST(day(transaction_date) AS INTEGER) AS transaction_day,
       transaction_amount, payment_method,
       collect_point AS collect_point_or_not, coupon_used AS coupon_used_or_not,
       coupon_id AS transaction_coupon_id, customer_id AS transaction_customer_id, shop_id,
       gender AS customer_gender, age_group AS customer_age_group, occupation AS customer_occupation,
       income_level AS customer_income_level, living_district AS customer_living_district,
       company_name, industry_category, business_type, shop_name, shop_location,
       coupon_name, description AS coupon_description, coupon_value, points_required,
       valid_start AS coupon_valid_start, valid_until AS coupon_valid_until,
       is_expired AS coupon_is_expired_or_not, coupon_company_id,
       strftime(created_at, '%Y-%m') AS coupon_created_year_month,
       CAST(year(created_at) AS INTEGER) AS coupon_created_year,
       CAST(month(created_at) AS INTEGER) AS coupon_created_month,
       CAST(day(created_at) AS INTEGER) AS coupon_created_day
FROM d
"""

# Staging ids continuing after one million earlier ids.
STAGING_IDS_SQL = f"""
SELECT purchase_id, CAST(1000000 + row_number() OVER (ORDER BY purchase_id) AS BIGINT) AS staging_id
FROM ({TRANSACTION_DETAILS_SQL}) d
"""

# The first 20 staging rows by id.
STAGING_PREVIEW_SQL = f"""
SELECT * FROM ({STAGING_ROWS_SQL}) s ORDER BY id LIMIT 20
"""

# Unstaged purchases by the first reason that applies.
PURCHASES_NOT_STAGED_SQL = """
WITH p AS (SELECT DISTINCT id, customer_id, coupon_id, company_id, shop_id, transaction_amount FROM purchases),
r AS (
  SELECT p.*, CASE
      WHEN customer_id IS NULL THEN 'no_customer'
      WHEN customer_id NOT IN (SELECT id FROM members) THEN 'unknown_customer'
      WHEN coupon_id IS NULL THEN 'no_coupon'
      WHEN coupon_id NOT IN (SELECT id FROM offers) THEN 'unknown_coupon'
      WHEN company_id NOT IN (SELECT id FROM merchants) THEN 'unknown_merchant'
      WHEN shop_id NOT IN (SELECT id FROM outlets) THEN 'unknown_outlet' END AS reason
  FROM p)
SELECT reason, count(*) AS purchases, CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS amount
FROM r WHERE reason IS NOT NULL GROUP BY reason
"""
