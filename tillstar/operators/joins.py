"""Join strategies with explicit size checks and skew handling.

* ``broadcast_if_small`` broadcasts a side only when the optimizer's size
  estimate for it is under a bound; otherwise the join stays a shuffle join
  (adaptive execution may still turn it into a broadcast once real sizes are
  known, and splits skewed partitions).
* ``hot_key_join`` handles a large, skewed many-to-one join (purchases to
  members, where one guest account holds a tenth of all purchases): keys that
  are frequent on the large side are counted with a partial aggregate, and their
  rows are dealt over all tasks, each of which gets a copy of the parent row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shuffle_partitions

# Largest side, in bytes as estimated by the optimizer, that may be broadcast.
BROADCAST_LIMIT = 64 * 1024 * 1024
# The same for a side that grows with the data: every broadcast passes through the driver, and jobs repeat it for each batch.
GROWING_LIMIT = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``limit``, else ``df``."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
                limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Many-to-one join of a large table to a lookup table.

    The lookup side is broadcast behind a size check; past the bound the join
    is a shuffle join whose skewed partitions adaptive execution splits.
    """
    return big.join(broadcast_if_small(small, limit), on=on, how=how)


def hot_keys(big: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keys of ``big`` held by at least ``min_rows`` rows.

    A partial (map-side) aggregate, so a hot key costs one row per task before
    the shuffle.  The result has at most ``count(big) / min_rows`` rows.
    """
    return (big.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") >= min_rows).select(key))


def hot_key_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                 how: str = "inner", hot_share: float = 0.5, limit: int = GROWING_LIMIT,
                 key_source: DataFrame | None = None) -> DataFrame:
    """Join ``big`` to ``small`` on ``big_key == small_key`` (many to one),
    dealing out frequent keys so no task receives a hot key's whole group.

    ``small`` must be unique on ``small_key``.  If ``small`` itself is under the
    broadcast bound the join is a plain broadcast join.  Otherwise:

    1. count rows per key and keep keys holding more than ``hot_share`` of
       one shuffle partition's fair share of rows (at most ``partitions / hot_share`` keys);
    2. number the rows of these keys by their content with one of as many parts as there
       are shuffle partitions, and give their parents one copy for each part;
    3. join on key and part, so ``big`` is worked out and shuffled once.

    Key frequencies come from ``key_source`` when given (a single key column
    of a stored table, cheap to count and scan) instead of ``big``, whose plan
    may be expensive; which keys count as hot only affects speed, never the
    result.  ``how`` is ``inner`` or ``left``.
    """
    if estimated_bytes(small) <= limit:
        return big.join(F.broadcast(small), big[big_key] == small[small_key], how)
    spark = big.sparkSession
    parts = shuffle_partitions(spark)
    if key_source is not None:
        source = key_source.select(F.col(key_source.columns[0]).alias(big_key))
    else:
        source = big.select(big_key)
    total = source.count()
    min_rows = max(1, int(total / max(parts, 1) * hot_share))
    hot = F.broadcast(hot_keys(source, big_key, min_rows).withColumnRenamed(big_key, "__hot_key").cache())
    # Rows without a key match nothing, so they may be dealt out like the hot ones.
    dealt = F.col("__hot_key").isNotNull() | F.col(big_key).isNull()
    part = F.when(dealt, F.pmod(F.xxhash64(*big.columns), F.lit(parts)).cast("int")).otherwise(0)
    left = big.join(hot, big[big_key] == F.col("__hot_key"), "left").select(*big.columns, part.alias("__part"))
    every_part = F.when(F.col("__hot_key").isNotNull(), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    right = small.join(hot, small[small_key] == F.col("__hot_key"), "left").select(*small.columns, F.explode(every_part).alias("__small_part"))
    return left.join(right, (F.col(big_key) == F.col(small_key)) & (F.col("__part") == F.col("__small_part")), how).drop("__part", "__small_part")
