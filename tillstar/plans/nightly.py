"""The night's work from new purchases and case lines to both analytics tables.

Stages run one after the other, each only once the one before has succeeded.  Every
stage remembers in its own target what it has already taken, so a failed one can be
repeated, and so can the whole night, without adding a row twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import ANALYTICS_TRANSACTIONS, DIMENSIONS
from ..session import path_exists
from ..sources.documents import document_scan
from . import export, stats
from . import warehouse as wh

#: How often a stage is tried before the night fails.
ATTEMPTS = 2
MONEY = "decimal(18,2)"


class StageFailed(RuntimeError):
    """A stage failed every time it was tried; later stages were not started."""


@dataclass(frozen=True)
class Targets:
    """Folders that the night's stages write to."""

    warehouse: str
    transactions: str
    collection: str
    statistics: str

    @classmethod
    def below(cls, root: str) -> Targets:
        return cls(*[f"{root}/{name}" for name in ("warehouse", "transactions", "collection", "statistics")])


def run_in_order(stages: list[tuple[str, Callable[[], object]]], attempts: int = ATTEMPTS) -> None:
    """Run each stage after the one before it, trying one that raises again."""
    for name, stage in stages:
        for attempt in range(1, attempts + 1):
            try:
                stage()
                break
            except Exception as error:  # whatever stops a stage, its repetition starts from what it had stored
                if attempt == attempts:
                    raise StageFailed(name) from error


def run_night(sources: dict[str, DataFrame], case_lines: DataFrame, targets: Targets, night: int, load_time: dt.datetime | str) -> None:
    """Load, export and publish everything that earlier nights have not.

    ``night`` numbers the warehouse load; running a number again changes nothing.
    The statistics table is left alone while its collection is empty.
    """
    spark = case_lines.sparkSession

    def export_staging() -> None:
        export.export_new_rows(wh.read_table_current(spark, targets.warehouse, wh.STAGING_TABLE), targets.transactions)

    def publish() -> None:
        if not document_scan(spark, targets.collection, stats.DOCUMENT).isEmpty():
            stats.run_stats_publish(spark, targets.collection, targets.statistics)

    run_in_order([
        ("warehouse load", lambda: wh.run_transaction_etl(sources, targets.warehouse, night, load_time)),
        ("export", export_staging),
        ("case lines", lambda: stats.ingest_new_lines(case_lines, targets.collection)),
        ("statistics", publish),
    ])


def table_figures(spark: SparkSession, targets: Targets) -> DataFrame:
    """``table_name, row_count, amount`` of every target; only tables of purchases have an amount."""
    def of_files(path: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    sold = {
        "staging": wh.read_table_current(spark, targets.warehouse, wh.STAGING_TABLE),
        "fact": wh.read_table_current(spark, targets.warehouse, wh.FACT_TABLE),
        "transactions": of_files(targets.transactions, ANALYTICS_TRANSACTIONS),
    }
    others = {f"dim_{spec.name}": wh.current_dimension(spark, targets.warehouse, spec) for spec in DIMENSIONS} | {
        "collection": document_scan(spark, targets.collection, stats.DOCUMENT),
        "statistics": of_files(targets.statistics, stats.DOCUMENT),
    }
    amount = F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast(MONEY)
    figures = [rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), total.alias("amount"))
               for tables, total in ((sold, amount), (others, F.lit(None).cast(MONEY))) for name, rows in tables.items()]
    return reduce(DataFrame.unionByName, figures)
