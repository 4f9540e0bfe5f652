"""Forecasting each outlet's daily revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import ntz_literal
from ..operators.staging import distinct_purchases
from ..sources.tables import read_table

#: Weeks before the forecast that it is learned from.
WEEKS = 26
FIRST_DAY, DAYS = dt.date(2023, 1, 1), 31


def forecast_outlet_revenue(purchases: DataFrame, first_day: dt.date = FIRST_DAY, days: int = DAYS) -> DataFrame:
    """``shop_id, day, revenue`` for each outlet with a purchase before ``first_day`` and each day from then on.

    An outlet's level is its median day over the last weeks, days without a sale
    included, since the median has the least absolute error.  Weekdays differ by a factor that all
    outlets share, so ones with few purchases have it too.  Nothing from ``first_day`` on is read.
    """
    start = ntz_literal(dt.datetime.combine(first_day, dt.time()))
    known = purchases.select("id", "shop_id", "transaction_date", "transaction_amount").where((F.col("transaction_date") < start) & F.col("shop_id").isNotNull())
    day = F.to_date("transaction_date").alias("day")
    daily = distinct_purchases(known, "id").groupBy("shop_id", day).agg(F.sum("transaction_amount").cast("double").alias("sold"))

    begin = first_day - dt.timedelta(weeks=WEEKS)
    past = F.sequence(F.lit(begin), F.lit(first_day - dt.timedelta(days=1)))
    every_day = daily.select("shop_id").distinct().select("shop_id", F.explode(past).alias("day"))
    history = every_day.join(daily, ["shop_id", "day"], "left").select("shop_id", F.dayofweek("day").alias("weekday"), F.coalesce("sold", F.lit(0.0)).alias("sold"))
    # Seven rows.
    weekdays = history.groupBy("weekday").agg(F.avg("sold").alias("mean"))
    weekdays = weekdays.withColumn("overall", F.avg("mean").over(Window.partitionBy()))
    factor = F.when((F.col("overall") > 0) & (F.col("mean") > 0), F.col("mean") / F.col("overall")).otherwise(1.0)
    weekdays = F.broadcast(weekdays.select("weekday", factor.alias("factor")))
    levels = history.join(weekdays, "weekday").groupBy("shop_id").agg(F.median(F.col("sold") / F.col("factor")).alias("level"))
    coming = F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1)))
    planned = levels.select("shop_id", "level", F.explode(coming).alias("day")).withColumn("weekday", F.dayofweek("day"))
    return planned.join(weekdays, "weekday").select("shop_id", "day", (F.col("level") * F.col("factor")).alias("revenue"))


def outlet_sales_forecast_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue expected at each outlet on each day of January 2023."""
    return forecast_outlet_revenue(read_table(spark, sf_dir, "purchases"))
