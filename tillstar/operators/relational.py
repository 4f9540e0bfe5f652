"""Small relational helpers: SQL over a named DataFrame, and an ordered preview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sql_transform(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Name ``df`` as a temporary view and query it with Spark SQL.

    The view is session-scoped; the query is planned by Catalyst like any
    DataFrame, so filters and projections still reach the scan.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def preview(df: DataFrame, n: int = 20, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (any ``n`` rows without one).

    With an order this is a distributed top-n: each task keeps its best ``n``
    and only those are merged.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)
