"""Reading the operational tables under their declared schemas.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reading under the
declared ``StructType`` (rather than trusting file metadata) pins the types the
jobs expect; Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One operational table under its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


def stored_schema(spark: SparkSession, root: str, name: str) -> T.StructType:
    """The columns and types that a table's files hold, whatever is declared for it."""
    return spark.read.parquet(table_path(root, name)).schema


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def retail_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five tables a staging load reads."""
    return read_tables(spark, root, "purchases", "members", "merchants", "outlets", "offers")
