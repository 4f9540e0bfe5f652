"""Staging to the transactions analytics table, as JSON rows.

Each staging row travels as one JSON object (decimals as quoted text, dates as
ISO text, NULLs kept).  The receiving side decodes every object against the
analytics table's schema; objects that do not decode exactly are not appended
but returned as rejects, so nothing is lost silently.  The whole export is one
distributed job: no rows pass through the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import json_faults, json_to_rows, rows_to_json
from ..schemas import ANALYTICS_TRANSACTIONS, STAGING_COLUMNS
from ..session import materialize, new_workspace, path_exists, small_reads
from ..sources.tables import read_table, retail_sources
from .staging import STAGING_ROWS_SQL, build_staging


def staging_scan(staging: DataFrame, with_id: bool = False) -> DataFrame:
    """The 34 business columns of staging (and its id when asked)."""
    return staging.select(*(["id"] if with_id else []), *STAGING_COLUMNS)


def append_json_rows(rows: DataFrame, payload: str, schema: T.StructType, target: str,
                     keep: list[str] | None = None, rejects: str | None = None,
                     workspace: str | None = None, mode: str = "append",
                     judged: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode JSON objects in ``payload`` under ``schema`` and append the valid ones.

    Returns ``(appended, rejected)``.  Accepted rows (``keep`` columns then the
    schema's columns) are appended to the Parquet table at ``target``;
    rejected rows keep ``keep`` and ``payload`` and, when ``rejects`` is
    given, are appended there too (``mode="overwrite"`` replaces both
    instead).  The decode then runs once: its result is written to ``workspace``
    before the two outputs are split, with the payloads of rejected rows only.
    Without ``rejects``, accepted rows go to ``target`` at once, and ``rows`` are
    decoded again only when some were rejected and those are read.
    ``judged`` then tells how many rows were ``appended`` and ``rejected``, counted on their way.
    """
    spark = rows.sparkSession
    schema = target_schema(spark, target, schema, keep)
    decoded = json_to_rows(rows, payload, schema, keep, "__ok")
    judged = judged or Observation("decoded")
    counted = decoded.observe(judged, F.count_if("__ok").alias("appended"), F.count_if(~F.col("__ok")).alias("rejected"))
    if rejects is None:
        columns = [*(keep or []), *schema.fieldNames()]
        counted.where("__ok").select(*columns).write.mode(mode).parquet(target)
        rejected = decoded.where(~F.col("__ok")).select(*(keep or []), payload)
        return decoded.where("__ok").select(*columns), rejected if judged.get["rejected"] else spark.createDataFrame([], rejected.schema)
    work = workspace or new_workspace(spark, "json-append")
    decoded = materialize(counted.withColumn(payload, F.when(~F.col("__ok"), F.col(payload))), f"{work}/decoded")
    keep_cols = list(keep or [])
    accepted = decoded.where(F.col("__ok")).select(*keep_cols, *schema.fieldNames())
    rejected = decoded.where(~F.col("__ok")).select(*keep_cols, payload)
    # Both outputs read the same decoded rows: write them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [pool.submit(lambda d, p: d.write.mode(mode).parquet(p), accepted, target),
                pool.submit(lambda d, p: d.write.mode(mode).parquet(p), rejected, rejects)]
        for f in done:
            f.result()
    return accepted, rejected


def target_schema(spark: SparkSession, target: str, declared: T.StructType,
                  keep: list[str] | None = None) -> T.StructType:
    """The schema rows are decoded against: the existing table's own columns
    (without the ``keep`` columns) when it exists, else ``declared``."""
    if path_exists(spark, target):
        existing = spark.read.parquet(target).schema
        fields = [f for f in existing.fields if f.name not in set(keep or [])]
        if fields:
            return T.StructType(fields)
    return declared


def run_staging_export(staging: DataFrame, target: str, with_id: bool = False,
                       rejects: str | None = None, judged: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Encode staging rows as JSON and append them to the analytics table at ``target``."""
    cols = (["id"] if with_id else []) + STAGING_COLUMNS
    schema = ANALYTICS_TRANSACTIONS
    if with_id:
        schema = T.StructType([T.StructField("id", T.LongType(), True)] + ANALYTICS_TRANSACTIONS.fields)
    payloads = staging.select(rows_to_json(staging, cols, "payload"))
    return append_json_rows(payloads, "payload", schema, target, rejects=rejects, judged=judged)


def export_new_rows(staging: DataFrame, target: str, rejects: str | None = None) -> int:
    """Export only staging rows with ids above the largest id already exported.

    The analytics table at ``target`` carries the staging id, which is the
    export's memory: a repeated run finds nothing new.  Returns rows appended.
    """
    spark = staging.sparkSession
    last = 0
    if path_exists(spark, target):
        last = spark.read.parquet(target).agg(F.max("id")).first()[0] or 0
    fresh = staging.where(F.col("id") > last)
    judged = Observation("exported")
    with small_reads(spark):
        run_staging_export(fresh, target, with_id=True, rejects=rejects, judged=judged)
    return judged.get["appended"]


def staging_export_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The analytics table after one export of all staging rows into an empty table."""
    staged = build_staging(retail_sources(spark, sf_dir), workspace=new_workspace(spark, "export"))
    target = new_workspace(spark, "analytics")
    run_staging_export(staging_scan(staged), target)
    return spark.read.schema(ANALYTICS_TRANSACTIONS).parquet(target)


FEED_COLUMNS = ["feed_id"]


def load_export_feed(feed: DataFrame, target: str, rejects: str | None = None,
                     mode: str = "append") -> tuple[DataFrame, DataFrame]:
    """Decode received JSON rows; valid ones go to the analytics table, the rest aside."""
    return append_json_rows(feed.select("feed_id", "payload"), "payload", ANALYTICS_TRANSACTIONS, target,
                            keep=FEED_COLUMNS, rejects=rejects, mode=mode)


def export_feed_load_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted feed rows (feed id and the 34 columns), as appended to the analytics table."""
    target = new_workspace(spark, "feed-analytics")
    rejects = new_workspace(spark, "feed-rejects")
    load_export_feed(read_table(spark, sf_dir, "export_feed"), target, rejects)
    return spark.read.parquet(target)


def export_feed_rejects_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed rows that fail to decode, with their feed id and payload."""
    target = new_workspace(spark, "feed-analytics")
    rejects = new_workspace(spark, "feed-rejects")
    _, rejected = load_export_feed(read_table(spark, sf_dir, "export_feed"), target, rejects)
    return rejected


def export_feed_errors_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which value keeps each rejected feed row out of the analytics table, and why."""
    return json_faults(read_table(spark, sf_dir, "export_feed"), "payload", ANALYTICS_TRANSACTIONS, FEED_COLUMNS)


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), for tests

# The analytics table after one export: staging without its id.
STAGING_EXPORT_SQL = f"""
SELECT * EXCLUDE (id) FROM ({STAGING_ROWS_SQL}) s
"""


def _feed_load_sql() -> str:
    """Accepted feed rows, stated with DuckDB's JSON functions: a valid object
    with no unknown key, integers and booleans as JSON tokens that fit,
    amounts as numbers or numeric text with at most two decimals, dates as
    existing ``yyyy-MM-dd`` text."""
    names = ", ".join(f"'{f.name}'" for f in ANALYTICS_TRANSACTIONS.fields)
    checks = ["json_valid(payload)", "json_type(payload) = 'OBJECT'", f"list_has_all([{names}], json_keys(payload))"]
    values = []
    for f in ANALYTICS_TRANSACTIONS.fields:
        n, t = f.name, f.dataType
        raw = f"(payload->>'$.{n}')"
        kind = f"json_type(payload, '$.{n}')"
        present = f"({kind} IS NOT NULL AND {kind} <> 'NULL')"
        if isinstance(t, (T.IntegerType, T.LongType)):
            sql_type = "INTEGER" if isinstance(t, T.IntegerType) else "BIGINT"
            checks.append(f"(NOT {present} OR ({kind} IN ('BIGINT', 'UBIGINT') "
                          f"AND TRY_CAST({raw} AS {sql_type}) IS NOT NULL))")
            values.append(f"CASE WHEN {present} THEN TRY_CAST({raw} AS {sql_type}) END AS {n}")
        elif isinstance(t, T.BooleanType):
            checks.append(f"(NOT {present} OR {kind} = 'BOOLEAN')")
            values.append(f"CASE WHEN {present} THEN CAST({raw} AS BOOLEAN) END AS {n}")
        elif isinstance(t, T.DecimalType):
            checks.append(f"(NOT {present} OR regexp_full_match({raw}, '-?[0-9]{{1,6}}(\\.[0-9]{{1,2}})?'))")
            values.append(f"CASE WHEN {present} THEN TRY_CAST({raw} AS DECIMAL(8,2)) END AS {n}")
        elif isinstance(t, T.DateType):
            checks.append(f"(NOT {present} OR (regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                          f"AND try_strptime({raw}, '%Y-%m-%d') IS NOT NULL))")
            values.append(f"CASE WHEN {present} THEN CAST(try_strptime({raw}, '%Y-%m-%d') AS DATE) END AS {n}")
        else:
            values.append(f"CASE WHEN {present} THEN {raw} END AS {n}")
    return ("SELECT feed_id,\n  " + ",\n  ".join(values) + "\nFROM export_feed\nWHERE "
            + "\n  AND ".join(checks))


# Feed rows accepted into the analytics table.
EXPORT_FEED_LOAD_SQL = _feed_load_sql()

# Feed rows set aside as rejects.
EXPORT_FEED_REJECTS_SQL = f"""
SELECT feed_id, payload FROM export_feed
WHERE feed_id NOT IN (SELECT feed_id FROM ({EXPORT_FEED_LOAD_SQL}) a)
"""


def _feed_errors_sql() -> str:
    """Every key of each valid object, judged by its column's type."""
    of_type = {}
    for f in ANALYTICS_TRANSACTIONS.fields:
        of_type.setdefault(f.dataType.simpleString(), []).append(f"'{f.name}'")
    whole = "kind IN ('BIGINT', 'UBIGINT', 'HUGEINT')"
    number = "regexp_full_match(text, '-?[0-9]+(\\.[0-9]{1,2})?')"
    rules = {
        "int": f"CASE WHEN NOT {whole} THEN 'wrong_value' WHEN TRY_CAST(text AS INTEGER) IS NULL THEN 'out_of_range' END",
        "bigint": f"CASE WHEN NOT {whole} THEN 'wrong_value' WHEN TRY_CAST(text AS BIGINT) IS NULL THEN 'out_of_range' END",
        "boolean": "CASE WHEN kind <> 'BOOLEAN' THEN 'wrong_value' END",
        "string": "CASE WHEN kind <> 'VARCHAR' THEN 'wrong_value' END",
        "date": "CASE WHEN kind <> 'VARCHAR' OR NOT regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                "OR try_strptime(text, '%Y-%m-%d') IS NULL THEN 'wrong_value' END",
        "decimal(8,2)": f"CASE WHEN NOT {number} THEN 'wrong_value' WHEN TRY_CAST(text AS DECIMAL(8,2)) IS NULL THEN 'out_of_range' END",
    }
    cases = " ".join(f"WHEN column_name IN ({', '.join(names)}) THEN {rules[t]}" for t, names in of_type.items())
    return f"""
WITH f AS (SELECT feed_id, CASE WHEN json_valid(payload) THEN payload END AS object FROM export_feed),
k AS (SELECT feed_id, object, unnest(json_keys(object)) AS column_name FROM f WHERE json_type(object) = 'OBJECT'),
v AS (SELECT feed_id, column_name, json_type(object, '$."' || column_name || '"') AS kind, object->>('$."' || column_name || '"') AS text FROM k),
r AS (SELECT feed_id, column_name, kind, CASE {cases} ELSE 'unknown_key' END AS reason FROM v)
SELECT feed_id, column_name, reason FROM r WHERE reason = 'unknown_key' OR (kind <> 'NULL' AND reason IS NOT NULL)
UNION ALL SELECT feed_id, '', 'not_json' FROM f WHERE object IS NULL OR json_type(object) <> 'OBJECT'
"""


EXPORT_FEED_ERRORS_SQL = _feed_errors_sql()
