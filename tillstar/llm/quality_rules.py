"""Rejecting documents whose text statistics are outliers among their kind.

For each language and source the usual statistics are estimated by the minimum
covariance determinant: the mean and covariance of the three quarters of documents
that lie closest together, found by repeated concentration steps.  A document far
from them in Mahalanobis distance is rejected.  Bad documents therefore don't
shift what counts as usual, as long as they are the smaller part.  Where a language
has too few documents for an estimate of its own, that of all documents holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, scratch_folder

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
#: Documents with more than this percentage of words in repeated three-word windows fail.
MAX_REPEATED = 50

FEATURES = ("word_length", "symbols", "dup_lines", "repeats")
#: Deviations below these are never unusual; they keep the covariance regular where a statistic is constant.
FLOORS = {"word_length": 0.15, "symbols": 0.12, "dup_lines": 0.12, "repeats": 0.12}
CORE = 0.75
STEPS = 3
#: Squared distance, in units where the core's edge is 5.385 (the 75 % quantile of chi-square with 4 degrees).
CUTOFF = 110.0
_CORE_EDGE = 5.385
#: Sources with fewer documents in a language share one estimate; below that too, the estimate of all documents holds.
MIN_GROUP = 50
#: Level of the estimate over all languages and sources; its language is null.
EVERYTHING = "everything"


def _repeated_places(keys: Column) -> Column:
    """Ascending places of the keys that occur more than once."""
    placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
    following = F.slice(placed, F.lit(2), F.size(keys))
    pairs = F.zip_with(placed, following, lambda a, b: F.when(a["k"] == b["k"], F.array(a["i"], b["i"])))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` to ``docs``.

    Words are runs of non-space characters of the whole ``text``; a null has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    out = docs.select(F.struct("*").alias("row"), "text").withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
    windows = F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    out = out.withColumn("_windows", windows)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = out.withColumn("_lines", lines)
    repeated = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _repeated_places(F.col("_windows")))
    out = out.withColumn("_repeated", F.coalesce(repeated, F.array().cast("array<int>")))
    steps = F.zip_with("_repeated", F.slice("_repeated", F.lit(2), F.greatest(F.size("_repeated"), F.lit(1))), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    return out.select(
        "row.*",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(steps, F.lit(0).cast("long"), lambda n, s: n + s).alias("n_repeat_words"),
    )


def fails_limits() -> Column:
    """Too short, or mostly made of repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _features() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log1p(F.col("word_chars") / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "dup_lines": F.sqrt(10 * F.col("n_dup_lines") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance to the group's centre, by Cholesky factors in plain columns."""
    deviations = [F.col(x) - F.col(f"m_{x}") for x in FEATURES]
    return reduce(lambda a, b: a + b, (z * z for z in _solved(deviations)))


def _solved(deviations: list[Column]) -> list[Column]:
    out: list[Column] = []
    for i in range(len(deviations)):
        rest = reduce(lambda a, b: a - b, (F.col(f"l_{i}{j}") * out[j] for j in range(i)), deviations[i])
        out.append(rest / F.col(f"l_{i}{i}"))
    return out


def _factored(moments: DataFrame) -> DataFrame:
    """Adds the lower Cholesky factor of each group's covariance, floors included."""
    for i, x in enumerate(FEATURES):
        for j in range(i + 1):
            value = F.coalesce(F.col(f"c_{j}{i}"), F.lit(0.0)) + (F.lit(FLOORS[x] ** 2) if i == j else F.lit(0.0))
            value = reduce(lambda a, k: a - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}"), range(j), value)
            moments = moments.withColumn(f"l_{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l_{j}{j}"))
    return moments


def _moments(rows: DataFrame) -> DataFrame:
    means = [F.avg(x).alias(f"m_{x}") for x in FEATURES]
    covariances = [F.covar_pop(FEATURES[j], x).alias(f"c_{j}{i}") for i, x in enumerate(FEATURES) for j in range(i + 1)]
    return _factored(rows.groupBy("lang", "kind").agg(F.count("*").alias("n"), *means, *covariances))


def _start(rows: DataFrame) -> DataFrame:
    """Medians as centre and floors as spread."""
    medians = rows.groupBy("lang", "kind").agg(F.count("*").alias("n"), *[F.percentile_approx(x, 0.5).alias(f"m_{x}") for x in FEATURES])
    return _factored(medians.select("*", *[F.lit(0.0).alias(f"c_{j}{i}") for i in range(len(FEATURES)) for j in range(i + 1)]))


def _beside_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    groups = groups.withColumnsRenamed({"lang": "of_lang", "kind": "of_kind"})
    return rows.join(groups, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("kind").eqNullSafe(F.col("of_kind"))).drop("of_lang", "of_kind")


def usual_statistics(rows: DataFrame) -> DataFrame:
    """Centre, covariance factors and core edge of each language and kind of source.

    ``rows`` has the columns of :data:`FEATURES`, ``lang`` and ``kind``.  Each
    concentration step re-estimates from the rows nearest to the last estimate
    and leaves one row a group.
    """
    groups = _start(rows)
    for step in range(STEPS + 1):
        near = _beside_group(rows, groups).withColumn("distance", _distance())
        edges = near.groupBy("lang", "kind").agg(F.percentile_approx("distance", CORE).alias("edge"))
        groups = materialize(_beside_group(groups.drop("edge"), edges), scratch_folder(rows.sparkSession, "groups"))
        if step < STEPS:
            near = _beside_group(rows, groups).where(_distance() <= F.col("edge"))
            counts = groups.select("lang", "kind", "n")
            groups = _beside_group(_moments(near).drop("n"), counts)
    return groups


def _kinds(stated: DataFrame) -> DataFrame:
    """For each language and source, the ``judged_as`` and ``kind`` whose estimate holds for its documents."""
    sizes = stated.groupBy("lang", "source").agg(F.count_if(~fails_limits()).alias("n"))
    sizes = materialize(sizes.withColumnsRenamed({"lang": "in_lang", "source": "in_source"}), scratch_folder(stated.sparkSession, "sizes"))
    small = sizes.where(F.col("n") < MIN_GROUP).groupBy(F.col("in_lang").alias("small_lang")).agg(F.sum("n").alias("together"))
    own, shared = F.col("n") >= MIN_GROUP, F.col("together") >= MIN_GROUP
    kind = F.struct(
        F.when(own, "source").when(shared, "language").otherwise(EVERYTHING).alias("level"),
        F.when(own, F.col("in_source").cast("string")).alias("name"),
    )
    of_lang = F.when(own | shared, F.col("in_lang"))
    return sizes.join(small, F.col("in_lang").eqNullSafe(F.col("small_lang")), "left").select("in_lang", "in_source", of_lang.alias("judged_as"), kind.alias("kind"))


def judge_quality(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Adds the text statistics, ``base_failed``, ``distance`` and ``kept`` to every row of ``docs``.

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns stay, except
    that those named like an added one are replaced.  ``base_failed`` marks texts
    of under 50 words and those mostly made of repeated phrases; these don't take
    part in the estimates.  The rest are kept unless their distance is beyond the
    cutoff.  Nulls in ``lang`` or ``source`` count as a value of their own.  In each
    language, sources of under 50 documents are judged together, and if they are
    fewer even so, by the estimate over all documents of all languages.

    The statistics are written to the shared work folder once, with the texts
    unless ``keep_text`` is off: filters on them would otherwise repeat the work.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = docs.drop(*added, "base_failed", "distance", "kept")
    stated = text_statistics(docs)
    stated = materialize(stated if keep_text else stated.drop("text"), scratch_folder(docs.sparkSession, "statistics"))
    kinds = materialize(_kinds(stated), scratch_folder(docs.sparkSession, "kinds"))
    alike = F.col("lang").eqNullSafe(F.col("in_lang")) & F.col("source").eqNullSafe(F.col("in_source"))
    slim = stated.select(F.struct("*").alias("row"), "lang", "source", *added)
    sorted_out = slim.join(kinds, alike).select("row", F.col("judged_as").alias("lang"), *added, *[c.alias(x) for x, c in _features().items()], "kind")
    usual = sorted_out.where(~fails_limits()).select("lang", "kind", *FEATURES)
    if not kinds.where(F.col("kind.level") == EVERYTHING).isEmpty():
        everything = F.struct(F.lit(EVERYTHING).alias("level"), F.lit(None).cast("string").alias("name"))
        whole = usual.withColumn("lang", F.lit(None).cast(usual.schema["lang"].dataType)).withColumn("kind", everything)
        usual = usual.where(F.col("kind.level") != EVERYTHING).unionByName(whole)
    groups = usual_statistics(usual)
    groups = groups.withColumnsRenamed({"lang": "of_lang", "kind": "of_kind"})
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("kind").eqNullSafe(F.col("of_kind"))
    distance = _distance() * _CORE_EDGE / F.greatest(F.col("edge"), F.lit(_CORE_EDGE / 4))
    judged = sorted_out.join(groups, same, "left").withColumn("distance", distance)
    outlier = F.coalesce(F.col("distance") > CUTOFF, F.lit(False))
    return judged.select("row.*", fails_limits().alias("base_failed"), "distance", (~fails_limits() & ~outlier).alias("kept"))
