"""Which coupons go together, whether they raise spending, and how likely they are used."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ntz_literal
from ..operators.joins import lookup_join
from ..operators.staging import distinct_purchases
from ..sources.tables import read_table, read_tables


def coupon_affinity(purchases: DataFrame) -> DataFrame:
    """Pairs of coupons used by the same members, with their lift over chance.

    Purchases shrink to each member's set of used coupons, and members with equal sets
    are counted together; pairs are then made once for each different set.  A set is
    no larger than the number of coupons.
    """
    used = purchases.where("coupon_used and customer_id is not null and coupon_id is not null").select("customer_id", "coupon_id")
    sets = used.groupBy("customer_id").agg(F.sort_array(F.collect_set("coupon_id")).alias("coupons")).groupBy("coupons").agg(F.count("*").alias("members"))

    def pair(a: F.Column, b: F.Column) -> F.Column:
        return F.struct(a.alias("coupon_a"), b.alias("coupon_b"))

    # A coupon beside itself counts the members who use it, and the pair of nulls counts all members.
    pairs = F.flatten(F.transform("coupons", lambda a: F.transform(F.filter("coupons", lambda b: b >= a), lambda b: pair(a, b))))
    everyone = F.array(pair(F.lit(None).cast("long"), F.lit(None).cast("long")))
    counts = sets.select("members", F.inline(F.concat(everyone, pairs))).groupBy("coupon_a", "coupon_b").agg(F.sum("members").alias("members"))
    single = counts.where("coupon_a = coupon_b")
    a = single.select("coupon_a", F.col("members").alias("members_a"))
    b = single.select("coupon_b", F.col("members").alias("members_b"))
    total = counts.where("coupon_a is null").select("members").scalar()
    both = counts.where("coupon_a < coupon_b").withColumnRenamed("members", "members_both")
    joined = both.join(a, "coupon_a").join(b, "coupon_b")
    lift = F.col("members_both").cast("double") * total / (F.col("members_a").cast("double") * F.col("members_b"))
    return joined.select("coupon_a", "coupon_b", "members_a", "members_b", "members_both", lift.alias("lift"))


def coupon_affinity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much more often than chance two coupons are used by the same members."""
    return coupon_affinity(read_table(spark, sf_dir, "purchases"))


def coupon_spend_effect(purchases: DataFrame) -> DataFrame:
    """How much more members spend at a merchant when they use a coupon, each compared with themselves."""
    bought = distinct_purchases(purchases.where("customer_id is not null").select("id", "customer_id", "company_id", "coupon_used", "transaction_amount"), "id")
    amount = F.col("transaction_amount").cast("double")
    difference = F.avg(F.when(F.col("coupon_used"), amount)) - F.avg(F.when(~F.col("coupon_used"), amount))
    members = bought.groupBy("company_id", "customer_id").agg(difference.alias("difference")).where("difference is not null")
    error = F.when(F.count("*") > 1, F.stddev_samp("difference") / F.sqrt(F.count("*")))
    return members.groupBy("company_id").agg(F.count("*").alias("members"), F.avg("difference").alias("effect"), error.alias("std_error"))


def coupon_spend_effect_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average difference in spending with and without a coupon, per merchant."""
    return coupon_spend_effect(read_table(spark, sf_dir, "purchases"))


LEARN_BEFORE = dt.datetime(2022, 11, 1)
_LABELS = ("payment", "collected", "seller")
_NUMBERS = ("coupon_value", "points_required", "own_coupon")


def _with_traits(purchases: DataFrame, offers: DataFrame) -> DataFrame:
    """Purchases naming an offer, once per id, with what the model learns from; nothing is NULL."""
    terms = offers.select(F.col("id").alias("__offer"), "coupon_value", "points_required", F.col("company_id").alias("__issuer"))
    bought = distinct_purchases(purchases.where("coupon_id is not null"), "id")
    known = lookup_join(bought, terms, F.col("coupon_id") == F.col("__offer"))
    return known.select(
        F.col("id").alias("purchase_id"), "transaction_date", F.col("coupon_used").cast("double").alias("used"),
        F.coalesce(F.lower(F.trim("payment_method")), F.lit("")).alias("payment"),
        F.coalesce(F.col("collect_point").cast("string"), F.lit("")).alias("collected"),
        F.coalesce(F.col("company_id").cast("string"), F.lit("")).alias("seller"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("coupon_value", "points_required")],
        F.coalesce(F.col("company_id") == F.col("__issuer"), F.lit(False)).cast("double").alias("own_coupon"))


def predict_coupon_use(purchases: DataFrame, offers: DataFrame, learn_before: dt.datetime = LEARN_BEFORE) -> DataFrame:
    """Probability that the coupon on each purchase from ``learn_before`` on is used.

    A logistic regression learns from all earlier purchases.  They only differ in a few
    traits, so they are first counted by traits and outcome; training then reads those
    weighted rows, however many purchases there are.  The weights found are applied as a
    column expression, in which a label not learned weighs nothing.  Without both outcomes
    among earlier purchases the probability is their share of used coupons, or a half
    without any.  Purchases without a date are scored, not learned from.
    """
    rows = _with_traits(purchases, offers)
    cutoff = ntz_literal(learn_before)
    learned = rows.where((F.col("transaction_date") < cutoff) & F.col("used").isNotNull()).groupBy(*_LABELS, *_NUMBERS, "used").agg(
        F.count("*").cast("double").alias("weight"))
    later = rows.where(~F.coalesce(F.col("transaction_date") < cutoff, F.lit(False)))
    share = learned.agg(F.sum(F.col("used") * F.col("weight")) / F.sum("weight")).first()[0]
    if share in (None, 0.0, 1.0):
        return later.select("purchase_id", F.lit(0.5 if share is None else share).alias("probability"))
    indexed = [f"{c}_index" for c in _LABELS]
    coded = [f"{c}_code" for c in _LABELS]
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(_LABELS), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=coded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*coded, *_NUMBERS], outputCol="features"),
        LogisticRegression(labelCol="used", weightCol="weight", regParam=1e-4),
    ]).fit(learned)
    indexer, encoder, _, regression = model.stages
    weights = iter(regression.coefficients.toArray().tolist())
    score = F.lit(float(regression.intercept))
    for column, labels, size in zip(_LABELS, indexer.labelsArray, encoder.categorySizes):
        of_label = dict(zip(labels, [next(weights) for _ in range(size)]))
        entries = [F.lit(x) for entry in of_label.items() for x in entry]
        score += F.coalesce(F.try_element_at(F.create_map(*entries), F.col(column)), F.lit(0.0))
    for column, weight in zip(_NUMBERS, weights):
        score += F.col(column) * weight
    return later.select("purchase_id", (1 / (1 + F.exp(-score))).alias("probability"))


def coupon_use_prediction_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of coupon use for purchases from November 2022 on."""
    tables = read_tables(spark, sf_dir, "purchases", "offers")
    return predict_coupon_use(tables["purchases"], tables["offers"])


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), for tests

COUPON_AFFINITY_SQL = """
WITH u AS (SELECT DISTINCT customer_id, coupon_id FROM purchases WHERE coupon_used AND customer_id IS NOT NULL AND coupon_id IS NOT NULL),
c AS (SELECT coupon_id, count(*) AS n FROM u GROUP BY coupon_id),
p AS (SELECT a.coupon_id AS coupon_a, b.coupon_id AS coupon_b, count(*) AS members_both
      FROM u a JOIN u b ON a.customer_id = b.customer_id AND a.coupon_id < b.coupon_id GROUP BY 1, 2)
SELECT coupon_a, coupon_b, x.n AS members_a, y.n AS members_b, members_both,
       members_both * (SELECT count(DISTINCT customer_id) FROM u) / (x.n * y.n) AS lift
FROM p JOIN c x ON x.coupon_id = coupon_a JOIN c y ON y.coupon_id = coupon_b
"""

COUPON_SPEND_EFFECT_SQL = """
WITH m AS (SELECT company_id, avg(transaction_amount) FILTER (coupon_used) - avg(transaction_amount) FILTER (NOT coupon_used) AS d
           FROM (SELECT DISTINCT * FROM purchases) p WHERE customer_id IS NOT NULL GROUP BY company_id, customer_id)
SELECT company_id, count(d) AS members, avg(d) AS effect, stddev_samp(d) / sqrt(count(d)) AS std_error FROM m WHERE d IS NOT NULL GROUP BY company_id
"""
