"""Finding and removing benchmark passages in training documents.

Windows of benchmark words go to every task as a set of fingerprints.  A task
slides the same windows over its documents; each hit is compared word by word
before it counts.  The set has a proven bound: a benchmark larger than it is
taken in slices, and each slice passes over the documents in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fingerprints import ALPHANUMERIC, count_between, find_words, packed, runs, spans, texts_of, window_hashes, word_hashes

WINDOW_WORDS = 13
#: Benchmark text that one broadcast may hold.
SLICE_BYTES = 64 << 20

HITS = "array<struct<start: int, end: int>>"

#: The top 20 bits of a fingerprint choose its place in the quick table.
_SHIFT = np.uint64(44)


class _Windows:
    """All windows of some benchmark items, by length in words and fingerprint."""

    def __init__(self, ids: list[str], column: pa.Array):
        self.ids = ids
        self.texts = texts_of(column).lowered()
        self.words = find_words(self.texts, ALPHANUMERIC)
        hashes = word_hashes(self.texts, self.words)
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.maybe: dict[int, np.ndarray] = {}
        places: dict[int, list[np.ndarray]] = {}
        for a, b in zip(self.words.offsets[:-1], self.words.offsets[1:]):
            if b > a:
                size = min(WINDOW_WORDS, int(b - a))
                places.setdefault(size, []).append(np.arange(a, b - size + 1))
        for size, parts in places.items():
            at = np.concatenate(parts)
            keys = window_hashes(hashes, size)[at]
            order = np.argsort(keys, kind="stable")
            self.by_size[size] = keys[order], at[order]
            self.maybe[size] = np.zeros(1 << 20, bool)
            self.maybe[size][keys >> _SHIFT] = True

    def item(self, word: int) -> int:
        return int(np.searchsorted(self.words.offsets, word, side="right") - 1)

    def spelled(self, word: int, size: int) -> list[bytes]:
        return _spelled(self.texts.data, self.words, word, size)


def _spelled(data: np.ndarray, words, first: int, size: int) -> list[bytes]:
    return [data[a:b].tobytes() for a, b in zip(words.starts[first : first + size], words.ends[first : first + size])]


def _scan(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    bench: _Windows = shared.value
    for batch in batches:
        texts = texts_of(batch.column("text")).lowered()
        words = find_words(texts, ALPHANUMERIC)
        hashes = word_hashes(texts, words)
        before = batch.column("hits")
        shift = np.repeat(words.offsets[:-1], np.diff(before.offsets.to_numpy()))
        first, last = ([before.values.field(i).to_numpy() + shift] for i in (0, 1))
        items = {i: set(x) for i, x in enumerate(batch.column("items").to_pylist()) if x}
        for size, (keys, places) in bench.by_size.items():
            found = window_hashes(hashes, size)
            at = np.flatnonzero(bench.maybe[size][found >> _SHIFT])
            at = at[np.isin(found[at], keys)]
            doc = np.searchsorted(words.offsets, at, side="right") - 1
            whole = at + size <= words.offsets[doc + 1]
            good = []
            for word, row in zip(at[whole].tolist(), doc[whole].tolist()):
                a, b = np.searchsorted(keys, found[word]), np.searchsorted(keys, found[word], side="right")
                spelled = _spelled(texts.data, words, word, size)
                same = [p for p in places[a:b].tolist() if bench.spelled(p, size) == spelled]
                if same:
                    good.append(word)
                    items.setdefault(row, set()).update(bench.ids[bench.item(p)] for p in same)
            first.append(np.array(good, np.int64))
            last.append(first[-1] + size)
        hit = spans(np.concatenate(first), np.concatenate(last), len(words.starts))
        begin, end = runs(hit, words.offsets)
        doc = np.searchsorted(words.offsets, begin, side="right") - 1
        pairs = pa.StructArray.from_arrays([pa.array((x - words.offsets[doc]).astype(np.int32)) for x in (begin, end)], ["start", "end"])
        bounds = np.searchsorted(begin, words.offsets).astype(np.int32)
        columns = {
            "row": batch.column("row"),
            "text": batch.column("text"),
            "n_words": pa.array(words.counts(), pa.int64()),
            "hits": pa.ListArray.from_arrays(pa.array(bounds), pairs),
            "items": pa.array([list(items.get(i, ())) for i in range(len(batch))], pa.list_(pa.string())),
            "clean": _cleaned(batch.column("text"), words, hit),
        }
        yield pa.record_batch(list(columns.values()), list(columns))


def _cleaned(column: pa.Array, words, hit: np.ndarray) -> pa.Array:
    """Texts without their hit words, each cut up to the next word that stays."""
    texts = texts_of(column)
    begin, end = runs(hit, words.offsets)
    if not len(begin):
        return column
    doc = np.searchsorted(words.offsets, begin, side="right") - 1
    after = np.where(end < words.offsets[doc + 1], words.starts[np.minimum(end, len(words.starts) - 1)], texts.offsets[doc + 1])
    gone = spans(words.starts[begin], after, len(texts.data))
    return packed(texts.data[~gone], texts.lengths() - count_between(gone, texts.offsets), pa.string())


def _slices(benchmark: DataFrame) -> Iterator[DataFrame]:
    """The benchmark in parts that each fit a broadcast."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // SLICE_BYTES + 1
    for i in range(count):
        yield benchmark if count == 1 else benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i)


def mark_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where benchmark items occur in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z
    lower-cased.  A window is 13 consecutive words of an item; a shorter item is
    one window.  ``docs`` needs ``text``; all its columns stay, except that those
    named like an added one are replaced.  Added: ``n_words``, ``n_hit``, ``items`` (sorted ids of the items found),
    and ``clean``, the text without the words inside hit windows.  Null texts
    have no words; benchmark rows without an id mark words but are not listed.
    """
    docs = docs.drop("n_words", "n_hit", "items", "clean")
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    row = docs.select(others).schema["row"].dataType.simpleString()
    schema = f"row {row}, text string, n_words long, hits {HITS}, items array<string>, clean string"
    out = docs.select(others, "text", F.expr(f"cast(array() as {HITS}) hits"), F.expr("cast(array() as array<string>) items"))
    for part in _slices(benchmark):
        items = part.select(F.col("item_id").cast("string").alias("item_id"), "text").toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(_Windows(items.column("item_id").to_pylist(), items.column("text")))
        out = out.select("row", "text", "hits", "items").mapInArrow(lambda batches, shared=shared: _scan(batches, shared), schema)
    known = F.array_sort(F.filter("items", lambda i: i.isNotNull()))
    return out.select("row.*", "text", "n_words", _covered(F.col("hits")).alias("n_hit"), known.alias("items"), "clean")


def _covered(hits: Column) -> Column:
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])


def is_contaminated() -> Column:
    """At least a twentieth of the document's words lie in benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
