"""As-of join: for each left row, the nearest right row of the same key in time.

Spark has no native as-of join, and a plain equi-join on the key followed by
a filter emits every (left, right) pair of a key, which explodes for a hot
key (the guest member holds a tenth of all purchases).  This operator sorts
instead of pairing, in two levels:

1. left and right rows are tagged and unioned, and a window partitioned by
   key *and time bucket* carries the last right row forward to each left
   row, so no window partition is larger than one key's rows in one bucket;
2. left rows that found nothing in their own bucket look up the last right
   row of the nearest earlier bucket, from a table with one row per
   (key, bucket) holding right rows (bounded by the number of buckets per
   key, whatever the row counts).

Backward (``forward=False``): the latest right row with time at or before the
left time.  Forward: the earliest right row at or after it.  Among right rows
with equal times the one with the largest ``right_rank`` wins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import ntz_micros

DAY_MICROS = 86_400_000_000
# Target rows of one key in one time bucket: one window partition per task.
ROWS_PER_BUCKET = 1_000_000


def _micros(ts: Column) -> Column:
    return ntz_micros(ts)


def bucket_width(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """A time-bucket width (microseconds) that keeps the heaviest key's bucket near ``rows_per_bucket``.

    One narrow aggregate over the key and time columns of both sides: the
    largest row count of any key and the overall time span.  A key holding
    a third of all rows gets proportionally narrower buckets, so no window
    partition holds more than about ``rows_per_bucket`` rows of it (for rows
    spread over time).
    """
    sides = (left.select(*keys, _micros(F.col(left_time)).alias("__t"))
             .unionByName(right.select(*keys, _micros(F.col(right_time)).alias("__t"))))
    per_key = sides.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("__t").alias("lo"),
                                       F.max("__t").alias("hi"))
    top, lo, hi = per_key.agg(F.max("n"), F.min("lo"), F.max("hi")).first()
    if not top or lo is None or hi is None:
        return DAY_MICROS
    span = max(hi - lo, 1)
    return max(1_000_000, int(span * rows_per_bucket / top))


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
              right_cols: list[str], forward: bool = False, right_rank: Column | None = None,
              bucket_micros: int | None = None) -> DataFrame:
    """Left rows with ``right_cols`` of their as-of match (NULL when none).

    ``left`` rows with a NULL key or time get no match.  ``right_cols`` must
    not clash with left column names.  ``bucket_micros`` defaults to a width
    sized from the data by ``bucket_width``.
    """
    if bucket_micros is None:
        bucket_micros = bucket_width(left, right, keys, left_time, right_time)
    sign = -1 if forward else 1
    rank = right_rank if right_rank is not None else F.lit(0)
    left_names = left.columns

    l = left.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        (F.lit(sign) * _micros(F.col(left_time))).alias("__t"),
        F.lit(1).alias("__tag"),
        F.lit(None).cast("long").alias("__rank"),
        F.struct(*left_names).alias("__left"),
        F.lit(None).cast(right.select(F.struct(*right_cols).alias("s")).schema["s"].dataType).alias("__right"),
    )
    r = right.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]) & F.col(right_time).isNotNull())
    r = r.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        (F.lit(sign) * _micros(F.col(right_time))).alias("__t"),
        F.lit(0).alias("__tag"),
        rank.cast("long").alias("__rank"),
        F.lit(None).cast(l.schema["__left"].dataType).alias("__left"),
        F.struct(*right_cols).alias("__right"),
    )
    kcols = [f"__k_{k}" for k in keys]
    both = l.unionByName(r).withColumn("__bucket", F.floor(F.col("__t") / F.lit(bucket_micros)))

    # Level 1: within (key, bucket), the last right row at or before each left row.
    w = (Window.partitionBy(*kcols, "__bucket").orderBy("__t", "__tag", "__rank")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    level1 = both.withColumn("__match", F.last("__right", ignorenulls=True).over(w)).where(F.col("__tag") == 1)

    # Level 2: last right row per (key, bucket), carried to later buckets.
    per_bucket = (r.withColumn("__bucket", F.floor(F.col("__t") / F.lit(bucket_micros)))
                  .groupBy(*kcols, "__bucket")
                  .agg(F.max_by("__right", F.struct("__t", "__rank")).alias("__carry"))
                  .withColumn("__tag", F.lit(1)))
    wanted = (level1.where(F.col("__match").isNull()).select(*kcols, "__bucket").distinct()
              .withColumn("__tag", F.lit(0))
              .withColumn("__carry", F.lit(None).cast(per_bucket.schema["__carry"].dataType)))
    w2 = (Window.partitionBy(*kcols).orderBy("__bucket", "__tag")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (wanted.unionByName(per_bucket.select(*kcols, "__bucket", "__tag", "__carry"))
               .withColumn("__prev", F.last("__carry", ignorenulls=True).over(w2))
               .where(F.col("__tag") == 0)
               .select(*kcols, "__bucket", "__prev"))

    joined = level1.join(carried, [*kcols, "__bucket"], "left")
    match = F.coalesce(F.col("__match"), F.col("__prev"))
    return joined.select("__left.*", *[match[c].alias(c) for c in right_cols])
