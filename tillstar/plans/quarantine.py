"""Loading the warehouse although some source rows are faulty.

A row is set aside for the first of four reasons that holds: a required value is
missing, a text is too long, a reference names no row, or it names a row that is
itself set aside.  Tables are judged parents first, so a fault spreads down the
references to any depth in one pass.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.contracts import ORPHAN_LIMIT
from ..operators.joins import broadcast_if_small
from ..schemas import CONTRACTS, OPERATIONAL_TABLES, TableContract
from ..session import materialize, new_workspace
from . import warehouse as wh
from .checks import operational_tables

#: Reasons in the order in which they count.
REASONS = ("missing", "too_long", "no_parent", "parent_aside")
_MISSING, _TOO_LONG, _NO_PARENT, _PARENT_ASIDE = range(len(REASONS))


def _parents_first(tables: list[str]) -> list[str]:
    done: list[str] = []
    while len(done) < len(tables):
        ready = [t for t in tables if t not in done and set(CONTRACTS[t].references.values()) <= {*done, t}]
        if not ready:
            raise ValueError("tables refer to each other in a circle")
        done += ready
    return done


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _own_faults(rows: DataFrame, contract: TableContract) -> DataFrame:
    """``row_id, rank`` of rows that are faulty by themselves."""
    missing = _any([F.col(c).isNull() for c in contract.required])
    long = _any([F.char_length(c) > n for c, n in contract.max_length.items()])
    rank = F.when(missing, _MISSING).when(long, _TOO_LONG)
    return rows.select(F.col(contract.key).alias("row_id"), rank.alias("rank")).where("rank is not null")


def _reference_faults(rows: DataFrame, contract: TableContract, tables: dict[str, DataFrame], aside: dict[str, DataFrame],
                      folder: str) -> DataFrame:
    """``row_id, rank`` of rows that refer to no row or to one set aside.

    References meet their parents as distinct values, so a hot parent is one row a task.
    Values at fault are few and stored, and their real size decides how rows find them.
    """
    named = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in contract.references]))
    faults = []
    for column, parent in contract.references.items():
        values = rows.select(F.col(column).alias("value")).where("value is not null").distinct()
        known = tables[parent].select(F.col("id").alias("value"), F.lit(False).alias("gone"))
        gone = aside[parent].select(F.col("row_id").alias("value"), F.lit(True).alias("gone"))
        parents = known.unionByName(gone).groupBy("value").agg(F.max("gone").alias("gone"))
        rank = F.when(F.col("gone").isNull(), _NO_PARENT).when(F.col("gone"), _PARENT_ASIDE)
        faults.append(values.join(parents, "value", "left").select(F.lit(column).alias("column_name"), "value", rank.alias("rank")))
    found = materialize(reduce(DataFrame.unionByName, faults).where("rank is not null"), folder)
    references = rows.select(F.col(contract.key).alias("row_id"), named)
    return references.join(broadcast_if_small(found, ORPHAN_LIMIT), ["column_name", "value"]).select("row_id", "rank")


def set_aside(tables: dict[str, DataFrame], quarantine: str) -> dict[str, DataFrame]:
    """Write the faulty rows' ids and reasons below ``quarantine``; returns them by table (``row_id, reason``).

    Copies of one row give one entry.
    """
    spark = next(iter(tables.values())).sparkSession
    aside: dict[str, DataFrame] = {}
    for table in _parents_first(list(tables)):
        contract = CONTRACTS[table]
        faults = _own_faults(tables[table], contract)
        if contract.references:
            folder = f"{new_workspace(spark, 'quarantine')}/{table}"
            faults = faults.unionByName(_reference_faults(tables[table], contract, tables, aside, folder))
        first = faults.groupBy("row_id").agg(F.min("rank").alias("rank"))
        reason = F.element_at(F.array(*map(F.lit, REASONS)), F.col("rank") + 1)
        aside[table] = materialize(first.select("row_id", reason.alias("reason")), f"{quarantine}/{table}")
    return aside


def passing_rows(rows: DataFrame, aside: DataFrame) -> DataFrame:
    """The rows of a table that were not set aside."""
    lost = aside.select(F.col("row_id").alias("__aside"))
    return rows.where("id is not null").join(broadcast_if_small(lost, ORPHAN_LIMIT), F.col("id") == F.col("__aside"), "left_anti")


def run_quarantined_load(tables: dict[str, DataFrame], target: str, quarantine: str, batch_id: int, load_time: dt.datetime | str) -> DataFrame:
    """Set faulty rows aside and load all others as one warehouse batch; returns ``table_name, row_id, reason``."""
    aside = set_aside(tables, quarantine)
    sound = {t: passing_rows(rows, aside[t]) for t, rows in tables.items()}
    wh.run_transaction_etl(sound, target, batch_id, load_time)
    return reduce(DataFrame.unionByName, [rows.select(F.lit(t).alias("table_name"), "row_id", "reason") for t, rows in aside.items()])


def quarantined_load_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rows of the seven operational tables that a load sets aside, and why."""
    tables = operational_tables(spark, sf_dir)
    return run_quarantined_load(tables, new_workspace(spark, "warehouse"), new_workspace(spark, "quarantine"), 1, wh.ETL_LOAD_TIME)


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), for tests


def _quarantined_sql() -> str:
    steps = []
    for table in _parents_first(list(OPERATIONAL_TABLES)):
        contract = CONTRACTS[table]
        rules = [("missing", [f"{c} IS NULL" for c in contract.required]),
                 ("too_long", [f"length({c}) > {n}" for c, n in contract.max_length.items()]),
                 ("no_parent", [f"{c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)" for c, p in contract.references.items()]),
                 ("parent_aside", [f"{c} IN (SELECT row_id FROM aside_{p})" for c, p in contract.references.items()])]
        cases = " ".join(f"WHEN {' OR '.join(tests)} THEN '{reason}'" for reason, tests in rules if tests)
        steps.append(f"aside_{table} AS (SELECT DISTINCT '{table}' AS table_name, id AS row_id, CASE {cases} END AS reason "
                     f"FROM {table} WHERE reason IS NOT NULL)")
    return "WITH " + ",\n".join(steps) + "\n" + " UNION ALL ".join(f"SELECT * FROM aside_{t}" for t in OPERATIONAL_TABLES)


QUARANTINED_LOAD_SQL = _quarantined_sql()
