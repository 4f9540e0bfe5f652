"""Column generators for repeatable synthetic tables.

Every random draw is a uniform value in [0, 1) hashed from the seed, the
column name and the row id, so a row's values do not depend on how the rows
are partitioned, and a table of any size is produced by ``spark.range`` in
parallel with no data passing through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ntz_literal

_TWO_53 = float(2 ** 53)


def uniform(seed: int, name: str, row_id: Column | None = None) -> Column:
    """A uniform value in [0, 1), fixed by (seed, name, row id).

    The top 53 bits of a 64-bit hash, scaled: exactly representable as a
    double, so the value never rounds up to 1.
    """
    rid = row_id if row_id is not None else F.col("id")
    h = F.xxhash64(F.lit(seed), F.lit(name), rid)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def gen_weighted(values: list[str], weights: list[float], u: Column) -> Column:
    """A category drawn with the given weights (a ``when`` chain over cumulative shares)."""
    total = float(sum(weights))
    expr = None
    acc = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        acc += weight / total
        expr = F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def gen_choice(values: list[str], u: Column) -> Column:
    """One of ``values``, equally likely."""
    idx = (F.floor(u * len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def gen_int(low: int, high: int, u: Column, step: int = 1, include_high: bool = True) -> Column:
    """An integer from ``low`` to ``high`` in steps of ``step``, uniform; the top only if included."""
    count = (high - low) // step + (1 if include_high else 0)
    return (F.lit(low) + F.lit(step) * F.floor(u * count)).cast("long")


def gen_timestamp(begin: dt.datetime, end: dt.datetime, u: Column) -> Column:
    """A whole-second time from ``begin`` to ``end``, both included."""
    seconds = int((end - begin).total_seconds()) + 1
    offset = F.floor(u * seconds).cast("long")
    return F.timestamp_add("SECOND", offset, ntz_literal(begin))


def gen_bool(p: float, u: Column) -> Column:
    """True with probability ``p``."""
    return u < F.lit(p)


def gen_constant(value) -> Column:
    return F.lit(value)


def gen_person(first_names: list[str], last_names: list[str], seed: int, domain: str) -> tuple[Column, Column]:
    """An invented two-word name and a lower-case address at ``domain``."""
    first = gen_choice(first_names, uniform(seed, "first_name"))
    last = gen_choice(last_names, uniform(seed, "last_name"))
    name = F.concat_ws(" ", first, last)
    email = F.lower(F.concat(first, F.lit("."), last, F.lit("."), F.col("id").cast("string"), F.lit("@" + domain)))
    return name, email


def generate_table(spark: SparkSession, rows: int, columns: dict[str, Column], start: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """``rows`` rows with ids ``start..start+rows-1`` and the given generated columns."""
    base = spark.range(start, start + rows, numPartitions=partitions)
    return base.select("id", *[c.alias(name) for name, c in columns.items()])
