"""Ordered, gap-free ids that continue across loads.

A global ``row_number()`` runs in a single task, and
``monotonically_increasing_id`` depends on partitioning.  Instead:

1. split the order key's range into buckets of about equal row counts (at
   least one per task slot), from approximate quantiles of the key; the
   bucket is a fixed function of the key, so the same row always lands in
   the same bucket whatever the partitioning;
2. number rows inside each bucket with a window partitioned by bucket
   (one bucket per task, buckets sized to fit a task);
3. add each bucket's offset, the running total of the row counts of all
   earlier buckets, counted from the key column alone (one row per bucket,
   so the offset table is small by construction and is broadcast).

The result equals ``start - 1 + rank of the key`` for every row.

With a folder for intermediate rows, they are stored there in key order, once.  A row's
id is then its place in its part plus the rows of all earlier parts, which are counted once
and stored too, so nothing is shuffled, sorted or counted again, however often the result is read.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import SMALL_GROUPS, materialize, shuffle_partitions

# Target rows per bucket: one bucket is sorted inside one task.
ROWS_PER_BUCKET = 2_000_000


def _bounds(df: DataFrame, key: str, n_buckets: int) -> list[float]:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    return df.approxQuantile(key, probs, 1.0 / (4 * n_buckets))


def _bucketize(df: DataFrame, key: str, n_buckets: int, out: str, bounds: list[float] | None = None) -> DataFrame:
    if n_buckets <= 1:
        return df.withColumn(out, F.lit(0))
    if bounds is None:
        bounds = _bounds(df, key, n_buckets)
    splits = sorted({float(b) for b in bounds if b is not None})
    splits = [-math.inf] + splits + [math.inf]
    keyed = df.withColumn("__key_double", F.col(key).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="__key_double", outputCol=out).transform(keyed)
    return bucketed.withColumn(out, F.col(out).cast("int")).drop("__key_double")


def _from_stored_order(df: DataFrame, order_key: str, start: int, id_col: str, path: str, in_ranges: bool) -> DataFrame:
    """Store ``df`` in key order at ``path`` and number the rows by their places."""
    ordered = (df if in_ranges else df.repartitionByRange(order_key)).sortWithinPartitions(order_key)
    stored = materialize(ordered.withColumn("__place", F.monotonically_increasing_id()), path, **SMALL_GROUPS)
    # The place holds the part's number above 33 bits for the row's number in it.
    sizes = stored.groupBy(F.shiftright("__place", 33).alias("__part")).agg(F.count("*").alias("__size"))
    # One row per part: a running total over this tiny table is cheap.
    before = F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = materialize(sizes.select("__part", F.coalesce(before, F.lit(0)).alias("__offset")), f"{path}_offsets")
    in_part = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    placed = stored.join(F.broadcast(offsets), F.shiftright("__place", 33) == F.col("__part"))
    return placed.withColumn(id_col, (F.lit(start) + F.col("__offset") + in_part).cast("long")).drop("__place", "__part", "__offset")


def assign_ids(df: DataFrame, order_key: str, start: int = 1, id_col: str = "id",
               workspace: str | None = None, rows_per_bucket: int = ROWS_PER_BUCKET, in_ranges: bool = False) -> DataFrame:
    """Add ``id_col`` = ``start`` + (rank of ``order_key``, from 0).

    ``order_key`` must be a unique, non-NULL integer key (drop copies first
    with an aggregate, which combines them map-side).  When ``workspace`` is
    given the rows are written there in key order, so their producing joins run
    only once, and ``rows_per_bucket`` has no say.  ``in_ranges`` says that the partitions
    of ``df`` are ascending ranges of the key already, which saves moving the rows.
    """
    if workspace is not None:
        return _from_stored_order(df, order_key, start, id_col, f"{workspace}/ids_input", in_ranges)
    # Enough buckets to fill every task slot, and none larger than a task should sort.
    # One pass gives the row count and bounds for one bucket per slot; only an
    # input too big for that many buckets needs a second pass for more bounds.
    parallel = max(shuffle_partitions(df.sparkSession), df.sparkSession.sparkContext.defaultParallelism)
    probs = [i / parallel for i in range(1, parallel)]
    quantiles = F.percentile_approx(order_key, probs, 4 * parallel * 100) if probs else F.lit(None)
    first = df.agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q")).first()
    n = first["n"]
    n_buckets = max(1, min(max(math.ceil(n / rows_per_bucket), parallel), n))
    bounds = first["q"] if n_buckets == parallel and first["q"] is not None else None
    bucketed = _bucketize(df, order_key, n_buckets, "__bucket", bounds)
    # Rows per bucket from the key column alone (a narrow aggregate, no sort).
    sizes = bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    # One row per bucket: a running total over this tiny table is cheap.
    offsets = sizes.select(
        "__bucket",
        (F.sum("__size").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    ).fillna(0, ["__offset"])
    w = Window.partitionBy("__bucket").orderBy(order_key)
    ranked = bucketed.withColumn("__local", F.row_number().over(w))
    result = ranked.join(F.broadcast(offsets), "__bucket").withColumn(
        id_col, (F.lit(start) + F.col("__offset") + F.col("__local") - 1).cast("long")
    )
    return result.drop("__bucket", "__local", "__offset", "__size")
