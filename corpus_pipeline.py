"""Preparing a document table for training a language model, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with
their columns; the last one returns token ids.  :func:`run` writes each stage's
result to the shared work folder and reads it back, so a lost executor repeats at
most one stage; the result before it is then removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import bpe, decontamination, near_copies, quality_rules, suffix_dedup
from tillstar.llm.queries import vocabulary_path
from tillstar.session import materialize, remove_scratch, scratch_folder
from tillstar.sources.tables import table_path


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are short, repetitive or unlike the others of their language and source.

    The verdict depends on these columns alone, so rows are found again by a digest
    of them, and the texts need not be stored beside their statistics.
    """
    judged = ["doc_id", "lang", "source", "text"]
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in judged])
    digest = F.struct(F.xxhash64(nulls, *judged).alias("a"), F.xxhash64(F.lit(7), nulls, *judged).alias("b"))
    verdicts = quality_rules.judge_quality(docs.select(digest.alias("digest"), *judged[1:]), keep_text=False)
    rejected = verdicts.where("not kept").select(F.col("digest").alias("rejected"))
    return docs.join(rejected, digest == rejected["rejected"], "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word runs."""
    found = near_copies.near_copies(docs.select("doc_id", "text"), percent=80, shingle_words=5)
    extra = found.where("component_id != doc_id").select(F.col("doc_id").alias("extra")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["extra"], "left_anti")


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that already stand in an earlier document, or earlier in the same one."""
    return _measured(suffix_dedup.without_repeated_bytes(docs))


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents made of benchmark text to a twentieth or more; cut shorter passages out of the rest."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    marked = decontamination.mark_contamination(docs, benchmark).where(~decontamination.is_contaminated())
    return _measured(marked.withColumn("text", F.col("clean")).select(*docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, vocabulary_path())


STAGES = [
    ("quality rules", reject_poor_texts),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", remove_benchmarks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs, before = spark.read.parquet(table_path(folder, "documents")), None
    for name, stage in STAGES[:-1]:
        path = scratch_folder(spark, name.replace(" ", "-"))
        docs = materialize(stage(spark, docs, folder), path)
        if before:
            remove_scratch(spark, before)
        before = path
    return STAGES[-1][1](spark, docs, folder)
