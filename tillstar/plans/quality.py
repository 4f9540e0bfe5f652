"""Data-quality reports on the operational tables.

They show where raw values disagree with each other before a load: a
purchase naming an outlet of another merchant, or category text that differs
only in case or surrounding space (which the warehouse keeps as distinct keys).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strip_space
from ..operators.joins import lookup_join
from ..operators.staging import distinct_purchases
from ..sources.tables import read_table

# Category columns checked for case and space variants, per table.
CATEGORY_COLUMNS = {
    "members": ["gender", "age_group", "occupation", "income_level", "living_district"],
    "purchases": ["payment_method"],
    "point_moves": ["point_type"],
}


def outlet_merchant_mismatch(purchases: DataFrame, outlets: DataFrame) -> DataFrame:
    """Purchases whose outlet belongs to another merchant than the purchase's company."""
    p = distinct_purchases(purchases.select("id", "company_id", "shop_id", "transaction_amount"), "id")
    o = outlets.select(F.col("id").alias("__outlet"), F.col("company_id").alias("outlet_company_id"))
    joined = lookup_join(p, o, F.col("shop_id") == F.col("__outlet"))
    return (joined.where(F.col("outlet_company_id") != F.col("company_id"))
            .groupBy("company_id", "outlet_company_id")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("transaction_amount").cast("decimal(18,2)").alias("amount")))


def outlet_merchant_mismatch_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases naming an outlet of another merchant, per company pair."""
    return outlet_merchant_mismatch(read_table(spark, sf_dir, "purchases"), read_table(spark, sf_dir, "outlets"))


def text_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw category values that share their trimmed, lower-cased form with another raw value.

    Counts come from a partial aggregate per (table, column, value); only the
    small table of distinct values is then windowed by normalised form.
    """
    parts = []
    for table, columns in CATEGORY_COLUMNS.items():
        df = tables[table]
        if table == "purchases":
            df = distinct_purchases(df.select("id", *columns), "id")
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                    for c in columns]))
        parts.append(df.select(F.lit(table).alias("table_name"), pairs.alias("__p"))
                     .select("table_name", "__p.column_name", "__p.value")
                     .where(F.col("value").isNotNull()))
    values = reduce(lambda a, b: a.unionByName(b), parts)
    counted = (values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("normalised", F.lower(strip_space(F.col("value")))))
    w = Window.partitionBy("table_name", "column_name", "normalised")
    return (counted.withColumn("__spellings", F.count(F.lit(1)).over(w))
            .where(F.col("__spellings") > 1)
            .select("table_name", "column_name", "normalised", "value", "rows"))


def text_variants_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Category values spelled in more than one way (case or surrounding space)."""
    return text_variants({t: read_table(spark, sf_dir, t) for t in CATEGORY_COLUMNS})


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), for tests

OUTLET_MERCHANT_MISMATCH_SQL = """
SELECT p.company_id, o.company_id AS outlet_company_id, count(*) AS purchases,
       CAST(sum(p.transaction_amount) AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT id, company_id, shop_id, transaction_amount FROM purchases) p
JOIN outlets o ON o.id = p.shop_id
WHERE o.company_id <> p.company_id
GROUP BY p.company_id, o.company_id
"""

_VALUES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM "
    + ("(SELECT DISTINCT id, payment_method FROM purchases) x" if t == "purchases" else t)
    + f" WHERE {c} IS NOT NULL"
    for t, cols in CATEGORY_COLUMNS.items() for c in cols)

TEXT_VARIANTS_SQL = f"""
WITH v AS ({_VALUES}),
c AS (SELECT table_name, column_name, value, count(*) AS rows,
             lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS normalised
      FROM v GROUP BY table_name, column_name, value)
SELECT table_name, column_name, normalised, value, rows FROM c
QUALIFY count(*) OVER (PARTITION BY table_name, column_name, normalised) > 1
"""
