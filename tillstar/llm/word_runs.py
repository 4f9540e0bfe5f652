"""Finding stretches of text that repeat the same words over and over.

A run is a stretch of words with period ``q`` (words ``q`` apart are equal), at
least ``REPEATS`` periods and ``SHORTEST`` words long, that can't grow on either
side.  By the theory of runs, each one holds a Lyndon word of its period that
is the longest one at its start, under the order of words or the reverse order.  So
there are two candidates a place; each is extended to the right and to the left by
the longest common extension, which suffix trees of the stretch and of its reversal
give in constant time.

Most texts hold no run.  Three words in a row that belong to one stand at least
three times in their text, so trees are built only over stretches of such words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .fingerprints import Texts, Words, combine, count_between, find_words, packed, runs, spans, texts_of, window_hashes, word_hashes
from .suffix_tree import SuffixTree

REPEATS, SHORTEST = 4, 6

RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

#: Text bytes that are looked at together.
PORTION = 8 << 20


def _next_below(ranks: list[int]) -> list[int]:
    """For each place the next one with a smaller value, or the end."""
    out, open_places = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            out[open_places.pop()] = i
        open_places.append(i)
    return out


def find_runs(words: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run in a row of numbers, by start, then period."""
    size = len(words)
    if size < SHORTEST:
        return np.zeros((0, 3), np.int64)
    symbols = np.unique(words, return_inverse=True)[1] + 1
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    ranks = forward.ranks
    ends = np.concatenate([_next_below(ranks.tolist())[:-1], _next_below((-ranks).tolist())[:-1]])
    starts = np.tile(np.arange(size), 2)
    inside = ends < size
    starts, ends = starts[inside], ends[inside]
    right = forward.common(starts, ends)
    # Suffix i of the reversal reads leftwards from word size - 1 - i; the empty one stands before the first word.
    left = backward.common(size - starts, size - ends)
    period = ends - starts
    found = np.column_stack([starts - left, left + period + right, period])
    return np.unique(found[found[:, 1] >= np.maximum(SHORTEST, REPEATS * period)], axis=0)[:, :3]


def _stretches(hashes: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches that can hold runs, each in one text."""
    grams = window_hashes(hashes, 3)
    doc = np.repeat(np.arange(len(words.counts()), dtype=np.uint64), words.counts())
    keys = combine(grams, doc[: len(grams)])
    order = np.argsort(keys)
    heads = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)])
    counts = np.diff(np.append(heads, len(keys)))
    often = order[np.repeat(counts >= 3, counts)]
    starts, ends = runs(spans(often, often + 3, len(hashes)), words.offsets)
    long = ends - starts >= SHORTEST
    return starts[long], ends[long]


def _joined(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, with one space between them."""
    chosen = np.flatnonzero(kept)
    bounds = np.searchsorted(chosen, words.offsets)
    last = bounds[1:][np.diff(bounds) > 0] - 1
    spaced = np.delete(words.ends[chosen], last)
    data = np.array(texts.data)
    data[spaced] = ord(" ")
    mask = spans(words.starts[chosen], words.ends[chosen], len(data))
    mask[spaced] = True
    return packed(data[mask], count_between(mask, texts.offsets), pa.string())


def _collapse(ids: pa.Array, column: pa.Array) -> pa.RecordBatch:
    texts = texts_of(column)
    words = find_words(texts)
    hashes = word_hashes(texts, words)
    found = [np.zeros((0, 3), np.int64)]
    for start, end in zip(*_stretches(hashes, words)):
        found.append(find_runs(hashes[start:end]) + [start, 0, 0])
    start, length, period = np.concatenate(found).T
    gone = spans(start + period, start + length, len(hashes))
    offsets = np.searchsorted(start, words.offsets).astype(np.int32)
    begins = np.repeat(words.offsets[:-1], np.diff(offsets))
    rows = pa.StructArray.from_arrays([pa.array(start - begins), pa.array(length), pa.array(period)], ["start", "length", "period"])
    columns = [ids, pa.array(words.counts(), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), rows), _joined(texts, words, ~gone)]
    return pa.record_batch(columns, ["doc_id", "n_words", "runs", "collapsed"])


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of bounded text size; a longer text stands alone."""
    start = held = 0
    for i, length in enumerate(texts_of(batch.column("text")).lengths().tolist()):
        if held and held + length > PORTION:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += length
    if start < batch.num_rows:
        yield batch.slice(start)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find each text's runs and keep only the first period of each.

    Words are runs of non-space characters, compared as they are.  Returns, for each
    row of ``docs`` (which needs ``doc_id`` and ``text``; other columns are ignored),
    ``n_words``, ``runs`` (``start`` in words from 0, ``length``, ``period``; by start,
    then period) and ``collapsed``: the words that no run holds after its first
    period, joined by single spaces.  A null or empty text has no words and no runs.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _portions(batch):
                yield _collapse(part.column("doc_id"), part.column("text"))

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(work, RESULT)
