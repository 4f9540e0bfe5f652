"""Ready-made jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import attention_lm, bpe, decontamination, exact_search, main_text, near_copies, quality_rules, sharding, substring_dedup, suffix_dedup, url_filter
from .url_filter import Rule

SHARDS = 8

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary_path() -> str:
    """The rank file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), vocabulary_path())


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because 35 in a row stand elsewhere too."""
    out = substring_dedup.drop_repeated_words(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by shared word shingles."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document, and whether they are a twentieth of its words."""
    out = decontamination.mark_contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return out.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the address of each page."""
    out = url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)
    return out.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document; shards are near equal in bytes."""
    out = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    out = main_text.extract_main_text(_table(spark, folder, "pages"))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a unigram and an attention model."""
    return attention_lm.score_texts(_table(spark, folder, "documents"), bpe.read_ranks(vocabulary_path()))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    out = quality_rules.judge_quality(_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"), keep_text=False)
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes cut from each document because a hundred in a row already stand earlier."""
    out = suffix_dedup.cut_repeated_bytes(_table(spark, folder, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return out.select("doc_id", "n_bytes", removed, F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return exact_search.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
