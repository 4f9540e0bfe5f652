"""Contract checks over the seven operational tables, and table resets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.contracts import (assert_no_violations, check_foreign_keys, check_lengths, check_not_null,
                                   check_unique, count_reference_violations, count_value_violations)
from ..operators.dimensions import any_null
from ..schemas import CONTRACTS, DIM_COMPANIES, DIMENSIONS, OPERATIONAL_TABLES, warehouse_schemas
from ..session import new_workspace
from ..sources.tables import read_table, stored_schema

RULES = ("not_null", "unique", "foreign_key", "length")
PAYMENT_METHOD_LENGTH = 60


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_not_null(tables[t], t, list(CONTRACTS[t].required)) for t in OPERATIONAL_TABLES])


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_unique(tables[t], t, ["id"]).select("table_name", F.col("id").cast("long"), "copies")
                   for t in OPERATIONAL_TABLES])


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return check_foreign_keys(tables, {t: CONTRACTS[t].references for t in OPERATIONAL_TABLES})


def type_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_lengths(tables[t], t, CONTRACTS[t].max_length)
                   for t in OPERATIONAL_TABLES if CONTRACTS[t].max_length])


def violation_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """28 rows: violations per table and rule (0 when none)."""
    spark = next(iter(tables.values())).sparkSession
    found = [count_value_violations(tables[t], t, list(CONTRACTS[t].required), CONTRACTS[t].max_length)
             for t in OPERATIONAL_TABLES]
    for rule, rows in (("unique", unique_violations(tables)), ("foreign_key", foreign_key_violations(tables))):
        found.append(rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
                     .select("table_name", F.lit(rule).alias("rule"), "violations"))
    grid = spark.createDataFrame([(t, r) for t in OPERATIONAL_TABLES for r in RULES], "table_name string, rule string")
    return (grid.join(F.broadcast(_union(found)), ["table_name", "rule"], "left")
            .select("table_name", "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))


def operational_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, sf_dir, t) for t in OPERATIONAL_TABLES}


def check_before_load(tables: dict[str, DataFrame]) -> None:
    """Raise ``ContractViolation`` if any table breaks its contract."""
    assert_no_violations(violation_counts(tables))


def warehouse_violation_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that each rule of a loaded warehouse covers (``checked``) and rows that break it.

    ``tables`` holds the five dimensions by table name and the fact table as
    ``fact``.  A natural key must be held by one row; keys with a NULL aren't
    covered.  References, named after their column, must name a dimension row
    unless NULL.  Payment methods have a length limit.  Every rule has a row,
    also over empty tables.
    """
    references = {spec.table: {c: DIM_COMPANIES.table for c in spec.company_attrs}
                  for spec in DIMENSIONS if spec.company_attrs}
    references["fact"] = {spec.fact_column: spec.table for spec in DIMENSIONS}
    found = [count_reference_violations(tables, t, columns) for t, columns in references.items()]
    for spec in DIMENSIONS:
        groups = tables[spec.table].where(~any_null(spec.keys)).groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("n"))
        found.append(groups.select(F.lit(spec.table).alias("table_name"), F.lit("natural_key").alias("rule"),
                                   F.col("n").alias("checked"), F.when(F.col("n") > 1, F.col("n")).alias("violations"))
                     .groupBy("table_name", "rule").agg(F.sum("checked").alias("checked"),
                                                        F.sum("violations").alias("violations")))
    too_long = F.char_length("payment_method") > PAYMENT_METHOD_LENGTH
    found.append(tables["fact"].agg(F.count("payment_method").alias("checked"), F.count_if(too_long).alias("violations"))
                 .select(F.lit("fact").alias("table_name"), F.lit("payment_method").alias("rule"), "checked", "violations"))
    rules = [(spec.table, "natural_key") for spec in DIMENSIONS] + [("fact", "payment_method")]
    rules += [(t, column) for t, columns in references.items() for column in columns]
    grid = tables["fact"].sparkSession.createDataFrame(rules, "table_name string, rule string")
    return (grid.join(F.broadcast(_union(found)), ["table_name", "rule"], "left")
            .select("table_name", "rule", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("checked", "violations")]))


# ---------------------------------------------------------------- queries


def not_null_violations_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the operational tables that miss a required value."""
    return not_null_violations(operational_tables(spark, sf_dir))


def unique_violations_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Primary-key values held by more than one row."""
    return unique_violations(operational_tables(spark, sf_dir))


def foreign_key_violations_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """References that point at no existing row."""
    return foreign_key_violations(operational_tables(spark, sf_dir))


def type_violations_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text values longer than their declared limits."""
    return type_violations(operational_tables(spark, sf_dir))


def operational_contract_check_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violation counts per table and rule, as checked before a load."""
    return violation_counts(operational_tables(spark, sf_dir))


def reset_tables(spark: SparkSession, target: str) -> dict[str, str]:
    """Drop and recreate the seven operational and seven warehouse tables, empty.

    Each table is written as an empty Parquet dataset with its declared
    schema; keys, defaults and references live in the contracts and are
    checked by the operators above.  Returns table name to folder.
    """
    schemas: dict[str, T.StructType] = {t: CONTRACTS[t].schema for t in OPERATIONAL_TABLES}
    schemas.update(warehouse_schemas())
    paths = {}
    for name, schema in schemas.items():
        path = f"{target}/{name}"
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def describe_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per column of each table: type, required flag, default, key and reference, and row count."""
    warehouse = warehouse_schemas()
    rows = []
    for name, path in paths.items():
        df = spark.read.parquet(path)
        contract = CONTRACTS.get(name)
        n = df.count()
        declared = contract.schema if contract else warehouse[name]
        for f in declared.fields:
            required = (f.name in contract.required) if contract else f.name == "id"
            default = contract.defaults.get(f.name) if contract else ("now" if f.name == "created_at" else None)
            ref = contract.references.get(f.name) if contract else None
            rows.append((name, f.name, f.dataType.simpleString(), required,
                         None if default is None else str(default), f.name == "id", ref, n))
    schema = ("table_name string, column_name string, data_type string, required boolean, default_value string, "
              "primary_key boolean, references_table string, row_count long")
    return spark.createDataFrame(rows, schema)


def reset_tables_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recreate the fourteen tables empty in a new folder and describe them.

    The operational tables' current columns are checked against the declared
    ones first, so a reset never silently changes a table's shape.
    """
    for t in OPERATIONAL_TABLES:
        stored, declared = stored_schema(spark, sf_dir, t).simpleString(), CONTRACTS[t].schema.simpleString()
        if stored != declared:
            raise ValueError(f"{t}: columns {stored} differ from the declared {declared}")
    return describe_tables(spark, reset_tables(spark, new_workspace(spark, "reset")))


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), for tests

def _not_null_sql() -> str:
    parts = []
    for t in OPERATIONAL_TABLES:
        for c in CONTRACTS[t].required:
            parts.append(f"SELECT '{t}' AS table_name, CAST(id AS BIGINT) AS row_id, '{c}' AS column_name "
                         f"FROM {t} WHERE {c} IS NULL")
    return "\nUNION ALL ".join(parts)


def _unique_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(id AS BIGINT) AS id, count(*) AS copies FROM {t} "
        f"WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1" for t in OPERATIONAL_TABLES)


def _foreign_key_sql() -> str:
    parts = []
    for t in OPERATIONAL_TABLES:
        for c, parent in CONTRACTS[t].references.items():
            parts.append(f"SELECT DISTINCT '{t}' AS table_name, CAST(id AS BIGINT) AS row_id, '{c}' AS column_name, "
                         f"CAST({c} AS BIGINT) AS value FROM {t} WHERE {c} IS NOT NULL "
                         f"AND {c} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)")
    return "\nUNION ALL ".join(parts)


def _length_sql() -> str:
    parts = []
    for t in OPERATIONAL_TABLES:
        for c, n in CONTRACTS[t].max_length.items():
            parts.append(f"SELECT DISTINCT '{t}' AS table_name, CAST(id AS BIGINT) AS row_id, '{c}' AS column_name, "
                         f"CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > {n}")
    return "\nUNION ALL ".join(parts)


# Required values that are missing, one row per row occurrence and column.
NOT_NULL_VIOLATIONS_SQL = _not_null_sql()
# Primary-key values held by several rows.
UNIQUE_VIOLATIONS_SQL = _unique_sql()
# References to no existing parent row.
FOREIGN_KEY_VIOLATIONS_SQL = _foreign_key_sql()
# Text longer than its declared limit, counted in characters.
TYPE_VIOLATIONS_SQL = _length_sql()

OPERATIONAL_CONTRACT_CHECK_SQL = f"""
WITH found AS (
  SELECT table_name, 'not_null' AS rule FROM ({NOT_NULL_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, 'unique' FROM ({UNIQUE_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, 'foreign_key' FROM ({FOREIGN_KEY_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, 'length' FROM ({TYPE_VIOLATIONS_SQL})),
grid AS (SELECT t.table_name, r.rule
         FROM (VALUES {", ".join(f"('{t}')" for t in OPERATIONAL_TABLES)}) t(table_name),
              (VALUES {", ".join(f"('{r}')" for r in RULES)}) r(rule))
SELECT g.table_name, g.rule, count(f.rule) AS violations
FROM grid g LEFT JOIN found f ON f.table_name = g.table_name AND f.rule = g.rule
GROUP BY g.table_name, g.rule
"""
