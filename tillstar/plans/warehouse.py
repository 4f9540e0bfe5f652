"""Loading staging rows into the star schema, batch by batch.

Layout: every warehouse table is a Parquet dataset under ``<target>/<table>``
with one ``batch_id=N`` folder per load.  A load's last step is its entry in the
load log.  Readers and other loads only see batches in the log, so a load that
stopped midway stays hidden, later ones may go ahead, and its retry replaces its
own folders, building on everything loaded meanwhile.  A dimension's current state
is the latest row per id in load order (a touched row is rewritten with its new
``updated_at``); every ``COMPACT_EVERY`` loads it is stored as a snapshot.  One
writer per target is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import ntz_literal
from ..operators.dimensions import any_null, first_rows, key_map, resolve_key, upsert_dimension
from ..operators.joins import broadcast_if_small
from ..schemas import (DIM_COMPANIES, DIM_COUPONS, DIM_CUSTOMERS, DIM_DATES, DIM_SHOPS, DIMENSIONS,
                       FACT_COLUMNS, LOAD_LOG, STAGING_COLUMNS, DimensionSpec, warehouse_schemas)
from ..session import SMALL_GROUPS, list_folders, materialize, new_workspace, path_exists, remove_scratch, scratch_folder
from ..sources.tables import retail_sources
from .staging import STAGING_ROWS_SQL, build_staging

STAGING_TABLE = "staging_transactions"
FACT_TABLE = "fact_transactions_details"
LOG_TABLE = "load_log"
#: Loads between two snapshots of the dimensions.
COMPACT_EVERY = 16
SCHEMAS = warehouse_schemas()
# The stored staging table also keeps each row's source purchase id.
SCHEMAS[STAGING_TABLE] = T.StructType(SCHEMAS[STAGING_TABLE].fields + [T.StructField("purchase_id", T.LongType())])


def _ts(value: dt.datetime | str) -> Column:
    return ntz_literal(value)


def batch_path(target: str, table: str, batch_id: int) -> str:
    return f"{target}/{table}/batch_id={batch_id}"


def load_log(spark: SparkSession, target: str) -> DataFrame:
    """One row per completed load: its place in load order, load time, totals, id ranges and new dimension rows."""
    root = f"{target}/{LOG_TABLE}"
    schema = T.StructType([T.StructField("batch_id", T.LongType()), *LOAD_LOG.fields])
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(root).select(*schema.fieldNames())


def completed_loads(spark: SparkSession, target: str) -> dict[int, Row]:
    """The load log by batch id, in load order: a small row for each load, never table rows."""
    return {row["batch_id"]: row for row in sorted(load_log(spark, target).collect(), key=lambda row: row["load_order"])}


def read_batches(spark: SparkSession, target: str, table: str, batches: Iterable[int]) -> DataFrame:
    """The given batches of a warehouse table, with ``batch_id``."""
    schema = T.StructType(SCHEMAS[table].fields + [T.StructField("batch_id", T.LongType(), True)])
    paths = [batch_path(target, table, b) for b in batches]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{target}/{table}").parquet(*paths)


def current_dimension(spark: SparkSession, target: str, spec: DimensionSpec, keyed_only: bool = False,
                      loads: dict[int, Row] | None = None) -> DataFrame | None:
    """The latest row per dimension id among completed loads; None before the first one.

    With ``keyed_only`` rows whose natural key holds a NULL are left out
    before grouping (a row's key never changes, and such rows can never be
    matched by a later load), so a load does not regroup them.
    """
    loads = completed_loads(spark, target) if loads is None else loads
    if not loads:
        return None
    columns = SCHEMAS[spec.table].fieldNames()
    through = latest_snapshot(spark, target, spec.table) or 0
    later = {b: row["load_order"] for b, row in loads.items() if row["load_order"] > through}
    # Few rows: loads since the last snapshot.
    order = spark.createDataFrame(list(later.items()), "batch_id long, load_order long")
    rows = read_batches(spark, target, spec.table, later).join(F.broadcast(order), "batch_id").select(*columns, "load_order")
    if through:
        snapshot = spark.read.schema(SCHEMAS[spec.table]).parquet(snapshot_path(target, spec.table, through))
        rows = rows.unionByName(snapshot.withColumn("load_order", F.lit(through).cast("long")))
    if keyed_only:
        rows = rows.where(~any_null(spec.keys))
    latest = rows.groupBy("id").agg(F.max_by(F.struct(*columns), F.col("load_order")).alias("__row"))
    return latest.select("__row.*")


def snapshot_path(target: str, table: str, through: int) -> str:
    return f"{target}/{table}_snapshot/through={through}"


def latest_snapshot(spark: SparkSession, target: str, table: str) -> int | None:
    """The place in load order up to which the newest complete snapshot of a dimension reaches."""
    root = f"{target}/{table}_snapshot"
    points = sorted((int(name.split("=", 1)[1]) for name in list_folders(spark, root) if name.startswith("through=")), reverse=True)
    return next((p for p in points if path_exists(spark, f"{snapshot_path(target, table, p)}/_SUCCESS")), None)


def compact_dimensions(spark: SparkSession, target: str) -> None:
    """Store each dimension's current rows as one snapshot.

    Every load rewrites the dimension rows it touches, so the rows that a load reads
    to find current dimensions would grow with the number of loads.  With a snapshot
    it reads that and the loads after it.  A retried load comes after it too,
    whatever its batch id.
    """
    loads = completed_loads(spark, target)
    through = max((row["load_order"] for row in loads.values()), default=0)
    for spec in DIMENSIONS:
        if through > (latest_snapshot(spark, target, spec.table) or 0):
            current = current_dimension(spark, target, spec, loads=loads)
            current.write.mode("overwrite").parquet(snapshot_path(target, spec.table, through))


def read_table_current(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    """A warehouse table as its readers see it (dimensions: latest row per id)."""
    for spec in DIMENSIONS:
        if spec.table == table:
            return current_dimension(spark, target, spec)
    loads = completed_loads(spark, target)
    if not loads:
        return None
    rows = read_batches(spark, target, table, loads)
    return rows.drop("batch_id", "purchase_id") if table == STAGING_TABLE else rows.drop("batch_id")


def _totals() -> list[Column]:
    """What the load log keeps of a batch's staging rows."""
    return [F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("staged_rows"),
            F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast("decimal(18,2)").alias("staged_amount"),
            F.min("purchase_id").alias("first_purchase_id"), F.max("purchase_id").alias("last_purchase_id")]


def _meeting(loads: dict[int, Row], first: str, last: str, lo: int | None, hi: int | None) -> list[int]:
    """Loads whose range of ids meets the one from ``lo`` to ``hi``."""
    return [b for b, row in loads.items() if lo is not None and row[first] is not None and row[first] <= hi and row[last] >= lo]


def _write_batch(df: DataFrame, target: str, table: str, batch_id: int) -> DataFrame:
    cols = SCHEMAS[table].fieldNames()
    path = batch_path(target, table, batch_id)
    df.select(*cols).write.mode("overwrite").options(**SMALL_GROUPS if table == STAGING_TABLE else {}).parquet(path)
    return df.sparkSession.read.schema(SCHEMAS[table]).parquet(path)


def load_warehouse(batch: DataFrame, target: str, batch_id: int, load_time: dt.datetime | str,
                   workspace: str | None = None) -> DataFrame:
    """Apply staging rows (``id`` and the 34 business columns) as batch ``batch_id``.

    ``batch`` should be stored rows (a table read, not an expensive plan),
    since the load reads it once per dimension.  A batch id whose load was
    completed before changes nothing.  Rows whose staging id already has a
    fact in another load are skipped, so replaying a batch under a new id
    adds nothing either; only loads whose id range meets this batch's are
    looked at.  Returns the fact rows written by this batch.
    """
    spark = batch.sparkSession
    loads = completed_loads(spark, target)
    if batch_id in loads:
        return _read_batch(spark, target, FACT_TABLE, batch_id)
    work = workspace or scratch_folder(spark, f"load-{batch_id}")
    when = _ts(load_time)
    purchase = F.col("purchase_id") if "purchase_id" in batch.columns else F.lit(None).cast("long")
    rows = batch.select("id", *STAGING_COLUMNS, purchase.alias("purchase_id"))
    firsts = first_rows(rows, DIMENSIONS, f"{work}/first-rows")
    if loads:
        first_id, last_id = firsts[DIM_COMPANIES.name].agg(F.min("id"), F.max("last_id")).first()
        near = _meeting(loads, "first_id", "last_id", first_id, last_id)
        seen = read_batches(spark, target, FACT_TABLE, near).where(F.col("id").between(first_id, last_id)).select("id")
        if near and not seen.isEmpty():
            rows = materialize(rows.join(seen, "id", "left_anti"), f"{work}/batch")
            firsts = first_rows(rows, DIMENSIONS, f"{work}/first-new-rows")

    key_folders: list[str] = []

    def lookup(left: DataFrame, right: DataFrame, cond) -> DataFrame:
        return left.join(broadcast_if_small(right), cond, "left")

    created = {spec.name: Observation(f"created {spec.name}") for spec in DIMENSIONS}

    def load_dimension(spec: DimensionSpec, first: DataFrame, source: DataFrame) -> DataFrame:
        existing = current_dimension(spark, target, spec, keyed_only=True, loads=loads)
        # Most dimensions have no rows without a full key, and then need no scan of the batch.
        keyless = None if first.where(any_null(spec.keys)).isEmpty() else source
        dim_rows = upsert_dimension(first, existing, spec, when, keyless)
        dim_rows = dim_rows.observe(created[spec.name], F.count_if("is_new").alias("n"))
        # Rows with a NULL in their key can be most of a dimension.  Storing the others apart lets
        # their own size decide whether the key map is broadcast.
        folder = scratch_folder(spark, f"keys-{spec.name}")
        key_folders.append(folder)
        return materialize(key_map(_write_batch(dim_rows, target, spec.table, batch_id), spec), folder)

    companies = load_dimension(DIM_COMPANIES, firsts[DIM_COMPANIES.name], rows)

    def with_company(df: DataFrame, spec: DimensionSpec) -> DataFrame:
        """The company's dimension id in the column where ``spec`` keeps it."""
        return df.withColumns({c: F.col("__company_fk") for c in spec.company_attrs})

    def resolve_company(df: DataFrame) -> DataFrame:
        return resolve_key(df, companies, DIM_COMPANIES, "__company_fk", lookup)

    # A broadcast join to the company key map; cheap to repeat for each later dimension.
    rows = resolve_company(rows)
    # The other four dimensions depend only on the company keys: their jobs
    # are submitted together and share the cluster.
    sources = {}
    for spec in DIMENSIONS[1:]:
        first = firsts[spec.name]
        first = with_company(resolve_company(first), spec) if spec.company_attrs else first
        sources[spec.name] = (spec, first, with_company(rows, spec))
    with ThreadPoolExecutor(max_workers=len(sources)) as pool:
        futures = {name: pool.submit(load_dimension, *source) for name, source in sources.items()}
        maps = {name: f.result() for name, f in futures.items()}
    shops, customers, coupons, dates = (maps[s.name] for s in (DIM_SHOPS, DIM_CUSTOMERS, DIM_COUPONS, DIM_DATES))

    fact = rows.withColumn("company_id", F.col("__company_fk"))
    fact = resolve_key(fact, shops, DIM_SHOPS, "shop_id", lookup)
    fact = resolve_key(fact, customers, DIM_CUSTOMERS, "transaction_customer_id", lookup)
    fact = resolve_key(fact, coupons, DIM_COUPONS, "transaction_coupon_id", lookup)
    fact = resolve_key(fact, dates, DIM_DATES, "transaction_datetimes_id", lookup)
    # Counted where the facts are written, each staging row once.
    totals = Observation("totals")
    fact = fact.observe(totals, *_totals())
    fact = _write_batch(fact.select(*FACT_COLUMNS, when.alias("created_at")), target, FACT_TABLE, batch_id)
    entry = totals.get | {f"new_{name}": counted.get["n"] for name, counted in created.items()}
    order = 1 + max((row["load_order"] for row in loads.values()), default=0)
    log = spark.createDataFrame([entry | {"load_order": order}], T.StructType([f for f in LOAD_LOG if f.name != "load_time"]))
    log.withColumn("load_time", when).coalesce(1).write.mode("overwrite").parquet(batch_path(target, LOG_TABLE, batch_id))
    if order % COMPACT_EVERY == 0:
        compact_dimensions(spark, target)
    for folder in key_folders if workspace else [*key_folders, work]:
        remove_scratch(spark, folder)
    return fact


def is_applied(spark: SparkSession, target: str, batch_id: int) -> bool:
    """Whether a load of this batch id has written all of its tables."""
    return not load_log(spark, target).where(F.col("batch_id") == batch_id).isEmpty()


def _read_batch(spark: SparkSession, target: str, table: str, batch_id: int) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(batch_path(target, table, batch_id))


def append_staging(staged: DataFrame, target: str, batch_id: int, load_time: dt.datetime | str) -> DataFrame:
    """Write staging rows (with ids) as batch ``batch_id`` of the staging table.

    Next to its declared columns the staging table keeps each row's source
    purchase id (NULL when the rows came without one), which is how later
    loads know which purchases are staged already.  A batch whose load was
    completed keeps its rows.
    """
    if is_applied(staged.sparkSession, target, batch_id):
        return _read_batch(staged.sparkSession, target, STAGING_TABLE, batch_id)
    pid = F.col("purchase_id") if "purchase_id" in staged.columns else F.lit(None).cast("long")
    out = staged.select("id", *STAGING_COLUMNS, _ts(load_time).alias("created_at"), pid.alias("purchase_id"))
    return _write_batch(out, target, STAGING_TABLE, batch_id)


def run_transaction_etl(sources: dict[str, DataFrame], target: str, batch_id: int,
                        load_time: dt.datetime | str,
                        contract_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Operational tables to staging, dimensions and fact, as batch ``batch_id``.

    Only purchases not staged by another completed load are staged; their ids
    continue after the largest staging id of the others.  Of earlier loads only
    those are read whose purchase ids meet the range of ``sources``.  Rerunning a
    batch id whose load was completed changes nothing, whatever was loaded since; one
    that stopped midway is written anew.  When ``contract_tables``
    (the seven operational tables) is given, their contracts are checked
    first and the load fails before writing anything if any is broken.
    Returns the fact batch.
    """
    spark = sources["purchases"].sparkSession
    if contract_tables is not None:
        from .checks import check_before_load
        check_before_load(contract_tables)
    loads = completed_loads(spark, target)
    if batch_id in loads:
        return _read_batch(spark, target, FACT_TABLE, batch_id)
    work = scratch_folder(spark, f"etl-{batch_id}")
    start = 1 + max((row["last_id"] or 0 for row in loads.values()), default=0)
    src = dict(sources)
    if loads:
        lo, hi = sources["purchases"].agg(F.min("id"), F.max("id")).first()
        near = _meeting(loads, "first_purchase_id", "last_purchase_id", lo, hi)
        earlier = read_batches(spark, target, STAGING_TABLE, near)
        seen = earlier.where(F.col("purchase_id").isNotNull()).select(F.col("purchase_id").alias("__seen"))
        src["purchases"] = src["purchases"].join(seen, F.col("id") == F.col("__seen"), "left_anti")
    staged = build_staging(src, start=start, workspace=work, keep_purchase_id=True)
    written = append_staging(staged, target, batch_id, load_time)
    fact = load_warehouse(written, target, batch_id, load_time, workspace=work)
    remove_scratch(spark, work)
    return fact


# ---------------------------------------------------------------- queries

ETL_LOAD_TIME = "2023-02-01 00:00:00"
SECOND_LOAD_TIME = "2023-02-02 00:00:00"


def transaction_etl_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact table after one load of all purchases into an empty warehouse."""
    target = new_workspace(spark, "warehouse")
    run_transaction_etl(retail_sources(spark, sf_dir), target, 1, ETL_LOAD_TIME)
    return read_table_current(spark, target, FACT_TABLE).drop("created_at")


def load_once(spark: SparkSession, sf_dir: str) -> str:
    """Load all purchases into a new warehouse; returns its folder."""
    target = new_workspace(spark, "warehouse")
    run_transaction_etl(retail_sources(spark, sf_dir), target, 1, ETL_LOAD_TIME)
    return target


def dimension_query(spark: SparkSession, sf_dir: str, spec: DimensionSpec) -> DataFrame:
    target = load_once(spark, sf_dir)
    dim = read_table_current(spark, target, spec.table)
    return dim.select("id", *spec.keys, *spec.attrs, *spec.company_attrs)


def dim_companies_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Company dimension: one row per company name."""
    return dimension_query(spark, sf_dir, DIM_COMPANIES)


def dim_shops_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shop dimension keyed by name and location."""
    return dimension_query(spark, sf_dir, DIM_SHOPS)


def dim_customers_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer-profile dimension; NULL-holding profiles never merge."""
    return dimension_query(spark, sf_dir, DIM_CUSTOMERS)


def dim_coupons_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coupon dimension keyed by coupon terms."""
    return dimension_query(spark, sf_dir, DIM_COUPONS)


def dim_dates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchase-day dimension."""
    return dimension_query(spark, sf_dir, DIM_DATES)


def split_staging(staged: DataFrame, parts: int) -> list[DataFrame]:
    """Split staging into ``parts`` ordered batches by staging id ranges.

    Batch k holds ids in ``(max * (k-1) // parts, max * k // parts]``.
    """
    top = staged.agg(F.max("id")).first()[0] or 0
    bounds = [top * k // parts for k in range(parts + 1)]
    return [staged.where((F.col("id") > lo) & (F.col("id") <= hi)) for lo, hi in zip(bounds, bounds[1:])]


def load_in_batches(spark: SparkSession, sf_dir: str, parts: int, load_times: list[str],
                    order: list[int] | None = None) -> str:
    """Build staging once, then load its ``parts`` batches into a new warehouse, in id order unless ``order`` is given."""
    target = new_workspace(spark, "warehouse")
    work = new_workspace(spark, "batches")
    staged = build_staging(retail_sources(spark, sf_dir), workspace=work)
    batches = split_staging(staged, parts)
    for run, i in enumerate(order or range(1, parts + 1)):
        written = append_staging(batches[i - 1], target, i, load_times[i - 1])
        load_warehouse(written, target, i, load_times[i - 1], workspace=f"{work}/load{run}")
    return target


def warehouse_batch_load_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact table after loading staging in two ordered batches (ids independent of the split)."""
    target = load_in_batches(spark, sf_dir, 2, [ETL_LOAD_TIME, SECOND_LOAD_TIME])
    return read_table_current(spark, target, FACT_TABLE)


def dimension_touch_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Creation and last-match times of every dimension row across two loads."""
    target = load_in_batches(spark, sf_dir, 2, [ETL_LOAD_TIME, SECOND_LOAD_TIME])
    parts = [current_dimension(spark, target, spec).select(F.lit(spec.name).alias("dimension"), "id",
                                                           "created_at", "updated_at")
             for spec in DIMENSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_multi_batch_query(spark: SparkSession, sf_dir: str, parts: int = 10) -> DataFrame:
    """Fact table after ten ordered batches, each building on the earlier ones."""
    times = [(dt.datetime(2023, 2, 1) + dt.timedelta(days=i)).isoformat(sep=" ") for i in range(parts)]
    target = load_in_batches(spark, sf_dir, parts, times)
    return read_table_current(spark, target, FACT_TABLE).drop("created_at")


def warehouse_replay_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact table after loading batch 1, batch 1 again under the same id, then batch 2."""
    target = load_in_batches(spark, sf_dir, 2, [ETL_LOAD_TIME, SECOND_LOAD_TIME], order=[1, 1, 2])
    return read_table_current(spark, target, FACT_TABLE)


def dimension_usage(spark: SparkSession, target: str) -> DataFrame:
    """Every dimension row with the batch that made it and the number of facts pointing at it.

    A dimension id is the staging id of the row that made it, so its batch is that fact's.
    Facts are counted by key before they meet the dimension, so a hot key costs a row a task.
    """
    facts = read_batches(spark, target, FACT_TABLE, completed_loads(spark, target))
    parts = []
    for spec in DIMENSIONS:
        uses = facts.groupBy(F.col(spec.fact_column).alias("id")).agg(F.count("*").alias("facts"))
        made = current_dimension(spark, target, spec).select("id").join(facts.select("id", "batch_id"), "id")
        parts.append(made.join(uses, "id", "left").select(F.lit(spec.name).alias("dimension"), "id", "batch_id",
                                                          F.coalesce("facts", F.lit(0)).cast("long").alias("facts")))
    return reduce(DataFrame.unionByName, parts)


def star_revenue_by_industry_age(target: str, spark: SparkSession) -> DataFrame:
    """Fact revenue by the company dimension's industry and the customer dimension's age group."""
    fact = read_table_current(spark, target, FACT_TABLE)
    companies = current_dimension(spark, target, DIM_COMPANIES).select(
        F.col("id").alias("__company"), "industry_category")
    customers = current_dimension(spark, target, DIM_CUSTOMERS).select(
        F.col("id").alias("__customer"), "customer_age_group")
    # Pre-aggregate the fact on its two keys, then join the (smaller) groups to the dimensions.
    grouped = (fact.groupBy("company_id", "transaction_customer_id")
               .agg(F.count(F.lit(1)).alias("purchases"),
                    F.sum("transaction_amount").alias("revenue"),
                    F.count(F.when(F.col("coupon_used_or_not"), 1)).alias("coupon_uses")))
    joined = (grouped.join(broadcast_if_small(companies), F.col("company_id") == F.col("__company"))
              .join(customers, F.col("transaction_customer_id") == F.col("__customer")))
    return (joined.groupBy("industry_category", "customer_age_group")
            .agg(F.sum("purchases").cast("long").alias("purchases"),
                 F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
                 F.sum("coupon_uses").cast("long").alias("coupon_uses")))


def star_revenue_by_industry_age_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Star-schema report after one load: revenue by industry and customer age group."""
    return star_revenue_by_industry_age(load_once(spark, sf_dir), spark)


def staging_fact_reconciliation(target: str, spark: SparkSession) -> DataFrame:
    """Staged rows and amounts beside fact rows and amounts, per company and month."""
    staged = (read_table_current(spark, target, STAGING_TABLE)
              .groupBy("company_name", "transaction_year_month")
              .agg(F.count(F.lit(1)).alias("staged_rows"),
                   F.sum("transaction_amount").cast("decimal(18,2)").alias("staged_amount")))
    fact = read_table_current(spark, target, FACT_TABLE)
    per_key = (fact.groupBy("company_id", "transaction_datetimes_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("transaction_amount").alias("amount")))
    companies = current_dimension(spark, target, DIM_COMPANIES).select(F.col("id").alias("__c"), "company_name")
    dates = current_dimension(spark, target, DIM_DATES).select(F.col("id").alias("__d"), "transaction_year_month")
    facts = (per_key.join(broadcast_if_small(companies), F.col("company_id") == F.col("__c"))
             .join(broadcast_if_small(dates), F.col("transaction_datetimes_id") == F.col("__d"))
             .groupBy("company_name", "transaction_year_month")
             .agg(F.sum("n").cast("long").alias("fact_rows"),
                  F.sum("amount").cast("decimal(18,2)").alias("fact_amount")))
    out = staged.join(facts, ["company_name", "transaction_year_month"], "left")
    return out.select("company_name", "transaction_year_month", "staged_rows", "staged_amount",
                      F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
                      F.coalesce("fact_amount", F.lit(0)).cast("decimal(18,2)").alias("fact_amount"))


def staging_fact_reconciliation_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconciliation of staging with the fact table after one load."""
    return staging_fact_reconciliation(load_once(spark, sf_dir), spark)


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), for tests

# Per staging row, the id of each dimension row it maps to: the smallest staging id
# with the same natural key, or its own id when the key holds a NULL.
STAGING_WITH_DIMENSION_IDS_SQL = f"""
WITH s AS ({STAGING_ROWS_SQL})
SELECT s.*,
  CASE WHEN company_name IS NULL THEN id ELSE min(id) OVER (PARTITION BY company_name) END AS company_fk,
  CASE WHEN shop_name IS NULL OR shop_location IS NULL THEN id
       ELSE min(id) OVER (PARTITION BY shop_name, shop_location) END AS shop_fk,
  CASE WHEN customer_gender IS NULL OR customer_age_group IS NULL OR customer_occupation IS NULL
            OR customer_income_level IS NULL OR customer_living_district IS NULL THEN id
       ELSE min(id) OVER (PARTITION BY customer_gender, customer_age_group, customer_occupation,
                                       customer_income_level, customer_living_district) END AS customer_fk,
  CASE WHEN coupon_name IS NULL OR coupon_description IS NULL OR coupon_value IS NULL OR points_required IS NULL
            OR coupon_valid_start IS NULL OR coupon_valid_until IS NULL THEN id
       ELSE min(id) OVER (PARTITION BY coupon_name, coupon_description, coupon_value, points_required,
                                       coupon_valid_start, coupon_valid_until) END AS coupon_fk,
  min(id) OVER (PARTITION BY transaction_year_month, transaction_year, transaction_month, transaction_day)
    AS date_fk
FROM s
"""

# Fact table after one load into an empty warehouse.
TRANSACTION_ETL_SQL = f"""
SELECT id, transaction_amount, payment_method, collect_point_or_not, coupon_used_or_not,
       coupon_fk AS transaction_coupon_id, customer_fk AS transaction_customer_id,
       company_fk AS company_id, shop_fk AS shop_id, date_fk AS transaction_datetimes_id
FROM ({STAGING_WITH_DIMENSION_IDS_SQL}) k
"""

# Company dimension: the first staged row per company name fixes the attributes.
DIM_COMPANIES_SQL = f"""
SELECT min(id) AS id, company_name, arg_min(industry_category, id) AS industry_category,
       arg_min(business_type, id) AS business_type
FROM ({STAGING_ROWS_SQL}) s GROUP BY company_name
"""

# Shop dimension: company of the first staged purchase of that shop.
DIM_SHOPS_SQL = f"""
SELECT shop_fk AS id, shop_name, shop_location, arg_min(company_fk, id) AS company_id
FROM ({STAGING_WITH_DIMENSION_IDS_SQL}) k GROUP BY shop_fk, shop_name, shop_location
"""

# Customer-profile dimension: NULL-holding profiles each keep their own row.
DIM_CUSTOMERS_SQL = f"""
SELECT DISTINCT customer_fk AS id, customer_gender, customer_age_group, customer_occupation,
       customer_income_level, customer_living_district
FROM ({STAGING_WITH_DIMENSION_IDS_SQL}) k
"""

# Coupon dimension: expired flag and company of the first staged row with those terms.
DIM_COUPONS_SQL = f"""
SELECT coupon_fk AS id, coupon_name, coupon_description, coupon_value, points_required, coupon_valid_start,
       coupon_valid_until, arg_min(coupon_is_expired_or_not, id) AS coupon_is_expired_or_not,
       arg_min(company_fk, id) AS coupon_company_id
FROM ({STAGING_WITH_DIMENSION_IDS_SQL}) k
GROUP BY coupon_fk, coupon_name, coupon_description, coupon_value, points_required, coupon_valid_start,
         coupon_valid_until
"""

# Purchase-day dimension.
DIM_DATES_SQL = f"""
SELECT min(id) AS id, transaction_year_month, transaction_year, transaction_month, transaction_day
FROM ({STAGING_ROWS_SQL}) s
GROUP BY transaction_year_month, transaction_year, transaction_month, transaction_day
"""

# Fact table after two ordered batches: as one load, plus each row's batch load time.
WAREHOUSE_BATCH_LOAD_SQL = f"""
WITH k AS ({STAGING_WITH_DIMENSION_IDS_SQL})
SELECT id, transaction_amount, payment_method, collect_point_or_not, coupon_used_or_not,
       coupon_fk AS transaction_coupon_id, customer_fk AS transaction_customer_id,
       company_fk AS company_id, shop_fk AS shop_id, date_fk AS transaction_datetimes_id,
       CASE WHEN id <= (SELECT max(id) FROM k) // 2 THEN TIMESTAMP '2023-02-01 00:00:00'
            ELSE TIMESTAMP '2023-02-02 00:00:00' END AS created_at
FROM k
"""

# Creation and last-match times of each dimension row over the same two batches.
DIMENSION_TOUCH_SQL = f"""
WITH k AS ({STAGING_WITH_DIMENSION_IDS_SQL}),
b AS (SELECT *, CASE WHEN id <= (SELECT max(id) FROM k) // 2 THEN TIMESTAMP '2023-02-01 00:00:00'
                     ELSE TIMESTAMP '2023-02-02 00:00:00' END AS t FROM k)
SELECT 'companies' AS dimension, company_fk AS id, min(t) AS created_at, max(t) AS updated_at FROM b GROUP BY company_fk
UNION ALL SELECT 'shops', shop_fk, min(t), max(t) FROM b GROUP BY shop_fk
UNION ALL SELECT 'customers', customer_fk, min(t), max(t) FROM b GROUP BY customer_fk
UNION ALL SELECT 'coupons', coupon_fk, min(t), max(t) FROM b GROUP BY coupon_fk
UNION ALL SELECT 'dates', date_fk, min(t), max(t) FROM b GROUP BY date_fk
"""

STAR_REVENUE_BY_INDUSTRY_AGE_SQL = f"""
SELECT c.industry_category, k.customer_age_group, count(*) AS purchases,
       CAST(sum(k.transaction_amount) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE k.coupon_used_or_not) AS coupon_uses
FROM ({STAGING_WITH_DIMENSION_IDS_SQL}) k
JOIN ({DIM_COMPANIES_SQL}) c ON c.id = k.company_fk
GROUP BY c.industry_category, k.customer_age_group
"""

STAGING_FACT_RECONCILIATION_SQL = f"""
SELECT company_name, transaction_year_month, count(*) AS staged_rows,
       CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS staged_amount,
       count(*) AS fact_rows, CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS fact_amount
FROM ({STAGING_ROWS_SQL}) s GROUP BY company_name, transaction_year_month
"""

# Replaying a batch leaves the result of loading each batch once.
WAREHOUSE_REPLAY_SQL = WAREHOUSE_BATCH_LOAD_SQL

# Ten ordered batches give the rows of one load.
WAREHOUSE_MULTI_BATCH_SQL = TRANSACTION_ETL_SQL
