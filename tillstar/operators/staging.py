"""Purchase denormalisation and the staging projection.

A purchase is staged only when its member, merchant, outlet and coupon all
exist: the four joins are inner joins, so purchases with a NULL or unknown
coupon or member never reach the warehouse, and warehouse totals exclude
those sales.  The coupon joins whatever its dates, use flag or merchant.
Personal data (names, e-mails, phones, logins) is never carried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_parts, year_month
from .joins import BROADCAST_LIMIT, GROWING_LIMIT, estimated_bytes, hot_key_join, lookup_join

PURCHASE_COLUMNS = [
    "company_id", "transaction_date", "transaction_amount", "payment_method", "collect_point",
    "coupon_used", "coupon_id", "customer_id", "shop_id",
]
DETAIL_COLUMNS = (
    ["purchase_id"] + PURCHASE_COLUMNS
    + ["gender", "age_group", "occupation", "income_level", "living_district",
       "company_name", "industry_category", "business_type", "shop_name", "shop_location",
       "coupon_name", "description", "coupon_value", "points_required", "valid_start", "valid_until",
       "is_expired", "coupon_company_id", "created_at"]
)


def join_companies(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add merchant name, industry and business type (inner join on company_id)."""
    m = merchants.select(F.col("id").alias("__merchant_id"), "company_name", "industry_category", "business_type")
    return lookup_join(tx, m, tx["company_id"] == m["__merchant_id"]).drop("__merchant_id")


def join_shops(tx: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add outlet name and location (inner join on shop_id)."""
    o = outlets.select(F.col("id").alias("__outlet_id"), "shop_name", "shop_location")
    return lookup_join(tx, o, tx["shop_id"] == o["__outlet_id"]).drop("__outlet_id")


def join_coupons(tx: DataFrame, offers: DataFrame) -> DataFrame:
    """Add the coupon's terms; drops purchases with no or an unknown coupon."""
    c = offers.select(
        F.col("id").alias("__offer_id"), "coupon_name", "description", "coupon_value", "points_required",
        "valid_start", "valid_until", "is_expired", F.col("company_id").alias("coupon_company_id"),
        "created_at",
    )
    return lookup_join(tx, c, tx["coupon_id"] == c["__offer_id"]).drop("__offer_id")


def member_profiles(members: DataFrame) -> DataFrame:
    """Member ids with the five demographics that staging carries."""
    return members.select(F.col("id").alias("__member_id"), "gender", "age_group", "occupation",
                          "income_level", "living_district")


def join_customers(tx: DataFrame, members: DataFrame, key_source: DataFrame | None = None) -> DataFrame:
    """Add the member's five demographics; drops purchases with no or an unknown member.

    Members grow with the data and one guest account holds a large share of
    purchases, so past a small size this join deals hot member ids over all tasks.
    ``key_source`` (the raw purchases' member column) sizes the hot keys.
    """
    return hot_key_join(tx, member_profiles(members), "customer_id", "__member_id", key_source=key_source).drop("__member_id")


def transaction_details(purchases: DataFrame, members: DataFrame, merchants: DataFrame,
                        outlets: DataFrame, offers: DataFrame, in_ranges: bool = False) -> DataFrame:
    """The five-table denormalisation, one row per staged purchase id.

    Repeated purchase rows (same id) are copies and are dropped first, with
    an aggregate that combines copies inside each task before the shuffle,
    so even a hot group of copies never lands whole on one task.  The three
    fixed lookup tables are joined next, as broadcast joins that also drop
    unstaged purchases before the member join shuffles anything.

    With ``in_ranges`` the partitions of the result are ascending ranges of the
    purchase id.  Rows are then moved by id once, while they are narrow, which also
    brings copies together; the lookup tables must pass :func:`lookups_are_small`.
    Members are joined before that only when their join moves rows itself.
    """
    # Copies are identical, so the inner joins' NOT NULL conditions can run
    # before the deduplication; they reach the Parquet scan as pushed filters.
    keys_present = (F.col("customer_id").isNotNull() & F.col("coupon_id").isNotNull()
                    & F.col("company_id").isNotNull() & F.col("shop_id").isNotNull())
    tx = purchases.where(keys_present).select(F.col("id").alias("purchase_id"), *PURCHASE_COLUMNS)
    # Moving rows into ranges works out its input twice, the first time to find the ranges.
    members_first = in_ranges and estimated_bytes(member_profiles(members)) > GROWING_LIMIT
    if members_first:
        tx = join_customers(tx, members, key_source=purchases.select("customer_id"))
    if in_ranges:
        tx = tx.repartitionByRange("purchase_id")
    tx = distinct_purchases(tx)
    tx = join_companies(tx, merchants)
    tx = join_shops(tx, outlets)
    tx = join_coupons(tx, offers)
    if not members_first:
        tx = join_customers(tx, members, key_source=purchases.select("customer_id"))
    return tx.select(*DETAIL_COLUMNS)


def lookups_are_small(*tables: DataFrame) -> bool:
    """Whether joins to all of these tables are broadcast joins, which leave the other side's rows where they are."""
    return all(estimated_bytes(table) <= BROADCAST_LIMIT for table in tables)


def distinct_purchases(df: DataFrame, key: str = "purchase_id") -> DataFrame:
    """One row per purchase id.  Rows sharing an id are copies, so any one is kept.

    Planned as a partial aggregate: each task keeps one row per id before
    the shuffle by id.
    """
    return df.dropDuplicates([key])


def staging_projection(details: DataFrame, extra: list[str | Column] | None = None) -> DataFrame:
    """The 34 staging business columns from transaction details.

    Purchase time and coupon creation time become a ``yyyy-MM`` label plus
    integer year, month and day; the purchase id and time of day are not
    kept, so distinct purchases may give equal rows.  ``extra`` columns are
    kept in front (for example the purchase id used to order staging ids).
    """
    d = details
    cols: list[str | Column] = list(extra or [])
    cols += [
        F.col("company_id"),
        year_month(d["transaction_date"]).alias("transaction_year_month"),
        *date_parts(d["transaction_date"], "transaction"),
        F.col("transaction_amount"),
        F.col("payment_method"),
        F.col("collect_point").alias("collect_point_or_not"),
        F.col("coupon_used").alias("coupon_used_or_not"),
        F.col("coupon_id").alias("transaction_coupon_id"),
        F.col("customer_id").alias("transaction_customer_id"),
        F.col("shop_id"),
        F.col("gender").alias("customer_gender"),
        F.col("age_group").alias("customer_age_group"),
        F.col("occupation").alias("customer_occupation"),
        F.col("income_level").alias("customer_income_level"),
        F.col("living_district").alias("customer_living_district"),
        F.col("company_name"),
        F.col("industry_category"),
        F.col("business_type"),
        F.col("shop_name"),
        F.col("shop_location"),
        F.col("coupon_name"),
        F.col("description").alias("coupon_description"),
        F.col("coupon_value"),
        F.col("points_required"),
        F.col("valid_start").alias("coupon_valid_start"),
        F.col("valid_until").alias("coupon_valid_until"),
        F.col("is_expired").alias("coupon_is_expired_or_not"),
        F.col("coupon_company_id"),
        year_month(d["created_at"]).alias("coupon_created_year_month"),
        *date_parts(d["created_at"], "coupon_created"),
    ]
    return details.select(*cols)
