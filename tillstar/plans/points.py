"""What members could still spend of the points they earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import year_month
from ..sources.tables import read_table


def points_liability_by_month(moves: DataFrame) -> DataFrame:
    """Points earned in each month and what is left of them when the oldest are spent first.

    Everything a member spent comes off their earnings in order of time.  Months are in
    that order too, so earnings first shrink to a row per member and month, and the
    running total that decides what is used up never sees single movements.
    """
    amount = F.col("point_amount").cast("long")
    monthly = moves.groupBy("customer_id", year_month(F.col("transaction_date")).alias("month")).agg(
        F.sum(F.when(amount > 0, amount)).alias("earned"), F.sum(F.when(amount < 0, -amount)).alias("spent"))
    member = Window.partitionBy("customer_id")
    spent = F.coalesce(F.sum("spent").over(member), F.lit(0))
    so_far = F.sum("earned").over(member.orderBy("month"))
    left = F.greatest(F.least("earned", so_far - spent), F.lit(0))
    judged = monthly.select("month", "earned", left.alias("left")).where("earned is not null")
    return judged.groupBy("month").agg(F.sum("earned").alias("earned"), F.sum("left").alias("outstanding"), F.count_if(F.col("left") > 0).alias("members"))


def points_liability_by_month_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Earned and still outstanding points by month of earning."""
    return points_liability_by_month(read_table(spark, sf_dir, "point_moves"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), for tests

# Movement by movement: each earning keeps what total spending leaves of it.
POINTS_LIABILITY_BY_MONTH_SQL = """
WITH e AS (SELECT *, sum(point_amount) OVER (PARTITION BY customer_id ORDER BY transaction_date, id ROWS UNBOUNDED PRECEDING) AS so_far
           FROM point_moves WHERE point_amount > 0),
s AS (SELECT customer_id, -sum(point_amount) AS spent FROM point_moves WHERE point_amount < 0 GROUP BY customer_id),
l AS (SELECT e.*, greatest(least(point_amount, so_far - coalesce(spent, 0)), 0) AS rest FROM e LEFT JOIN s ON s.customer_id = e.customer_id)
SELECT strftime(transaction_date, '%Y-%m') AS month, CAST(sum(point_amount) AS BIGINT) AS earned, CAST(sum(rest) AS BIGINT) AS outstanding,
       count(DISTINCT customer_id) FILTER (rest > 0) AS members
FROM l GROUP BY month
"""
