"""Removing long byte strings that already stand earlier in the corpus.

Suffixes are compared by their first hundred bytes.  A difference cover picks the
sample: residues modulo 73 such that, for any two positions, some shift below 73
brings both onto the cover.  Two equal windows of 100 bytes therefore share a
covered suffix with at least 28 bytes left in the window.  The corpus is first asked
which covered suffixes begin alike elsewhere.  Only suffixes with such a neighbour are
then compared, in one bucket of the key space at a time, so no task holds more than
its bucket.  Keys are fingerprints: equal suffixes meet in a bucket without being
sorted by alphabet, and no suffix array is built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fingerprints import combine, count_between, eight_bytes, packed, runs, window_hashes
from .repeats import Block, Units, without_repeats

#: A perfect difference set: each shift below PERIOD is the difference of two members.
COVER, PERIOD = (0, 1, 12, 20, 26, 30, 33, 35, 57), 73
WINDOW_BYTES = 100
_CHUNK = 1 << 19

RESULT = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"


class _Suffixes(Units):
    size, sample = WINDOW_BYTES, WINDOW_BYTES - PERIOD + 1

    @property
    def offsets(self) -> np.ndarray:
        return self.texts.offsets

    def samples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        last = max(0, len(self.texts.data) - self.sample + 1)
        at = (np.arange(0, last, PERIOD)[:, None] + np.array(COVER)).ravel()
        at = at[at < last]
        loads = eight_bytes(self.texts.data)
        keys = combine(combine(loads[at], loads[at + 8]), combine(loads[at + 16], loads[at + 20]))
        return at, keys, np.ones(len(at), bool)

    def windows(self, starts: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), np.uint64)
        loads = eight_bytes(self.texts.data)
        for first in range(0, len(self.texts.data), _CHUNK):
            a, b = np.searchsorted(starts, [first, first + _CHUNK])
            if a < b:
                part = loads[first : first + _CHUNK + self.size - 8]
                out[a:b] = window_hashes(part, self.size, 8)[starts[a:b] - first]
        return out


def _cut(block: Block, gone: np.ndarray) -> pa.Table:
    texts = block.texts
    first, last = runs(gone, texts.offsets)
    text = np.searchsorted(texts.offsets, first, side="right") - 1
    begin = texts.offsets[text]
    pairs = pa.StructArray.from_arrays([pa.array(first - begin), pa.array(last - begin)], ["start", "end"])
    ends = np.searchsorted(first, texts.offsets).astype(np.int32)
    lengths = texts.lengths()
    return pa.table(
        {
            "doc_id": block.table.column("doc_id"),
            "n_bytes": pa.array(lengths, pa.int64()),
            "kept": packed(texts.data[~gone], lengths - count_between(gone, texts.offsets), pa.binary()),
            "removed": pa.ListArray.from_arrays(pa.array(ends), pairs),
        }
    )


def cut_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Cut each byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset
    of the same one.  Strings are judged on the input.  Returns, for each row of
    ``docs`` (which needs ``doc_id`` and ``text``; other columns are ignored),
    the bytes kept and the maximal runs removed.  A null text counts as empty and
    an empty table gives an empty result.  Rows that share an id count in the
    order of their texts.
    """
    return without_repeats(docs, _Suffixes, True, _cut, RESULT)


def _cut_texts(block: Block, gone: np.ndarray) -> pa.Table:
    texts = block.texts
    begins = np.flatnonzero((texts.data & 0xC0) != 0x80)  # a character's first byte
    if len(begins):
        gone = np.repeat(np.logical_and.reduceat(gone, begins), np.diff(np.append(begins, len(gone))))
    kept = packed(texts.data[~gone], texts.lengths() - count_between(gone, texts.offsets), pa.string())
    return pa.table({"row": block.table.column("row"), "text": kept, "emptied": pa.array((texts.lengths() > 0) & ~np.diff(np.searchsorted(np.flatnonzero(~gone), texts.offsets)).astype(bool))})


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeats found by :func:`cut_repeated_bytes` taken out of ``text``.

    A character that a cut goes through stays whole.  Documents of which nothing
    is left are dropped; all columns stay.
    """
    others = [c for c in docs.columns if c != "text"]
    row = docs.select(F.struct(*others).alias("row")).schema["row"].dataType.simpleString()
    out = without_repeats(docs, _Suffixes, True, _cut_texts, f"row {row}, text string, emptied boolean", others)
    return out.where("not emptied").select("row.*", "text").select(*docs.columns)
