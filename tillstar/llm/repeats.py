"""Finding windows that stand more than once in a corpus.

Two questions are asked of the corpus (see :mod:`.blocks`).  The first is about
short samples, chosen so that any two equal windows share one.  The second is
about whole windows, and only about those that hold a sample seen elsewhere, so
most of the corpus never sends them.  Copies of whole texts are found by digest
beforehand; only the first of them takes part.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import shuffle_partitions
from . import blocks
from .blocks import INDEXED, REPEATED, Distinct
from .fingerprints import Texts, spans, texts_of, whole_windows

SAMPLES, WINDOWS = 0, 1


class Units(ABC):
    """The texts of one block as a row of units (bytes or words) with windows over them."""

    #: Units in a window, and in a sample.
    size: int
    sample: int

    def __init__(self, texts: Texts):
        self.texts = texts

    @property
    @abstractmethod
    def offsets(self) -> np.ndarray:
        """Where each text's units begin, and the end of the last."""

    @abstractmethod
    def samples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ascending starts of the samples, their fingerprints, and which ones are indexed."""

    @abstractmethod
    def windows(self, starts: np.ndarray) -> np.ndarray:
        """Fingerprints of the windows at the given ascending starts."""


class Block:
    """One block's side of both questions."""

    def __init__(self, table: pa.Table, notes: pa.Table, kind: type[Units], buckets: int):
        self.table = blocks.in_order(table)
        self.number = table.column("block")[0].as_py()
        self.notes, self.buckets = notes, buckets
        self.texts = texts_of(self.table.column("text"))
        self.units = kind(self.texts)
        self.copied, self.later_copy = blocks.copied(notes, self.table.column("doc_id").to_pylist(), self.texts.lengths())
        # Samples only choose what is asked next, so a few dozen bits beyond the bucket's are enough.
        self.bits = min(64, 36 + buckets.bit_length())

    def _samples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, Distinct]:
        at, keys, indexed = self.units.samples()
        text = np.searchsorted(self.units.offsets, at, side="right") - 1
        keep = (at + self.units.sample <= self.units.offsets[text + 1]) & ~self.later_copy[text]
        at, text, keys, indexed = at[keep], text[keep], keys[keep], indexed[keep]
        return at, text, indexed, Distinct(keys >> np.uint64(64 - self.bits))

    def ask_samples(self) -> pa.Table:
        _, _, indexed, distinct = self._samples()
        marks = INDEXED * distinct.any(indexed) + REPEATED * (distinct.counts > 1)
        return blocks.postings(self.number, SAMPLES, distinct.keys, marks, self.buckets, self.bits)

    def _windows(self) -> tuple[np.ndarray, Distinct]:
        at, text, _, distinct = self._samples()
        hit = distinct.spread(blocks.answered(self.notes, SAMPLES, distinct.keys, self.buckets, self.bits))
        at, text = at[hit], text[hit]
        offsets = self.units.offsets
        first = np.maximum(at - (self.units.size - self.units.sample), offsets[text])
        starts = np.flatnonzero(spans(first, at + 1, int(offsets[-1])) & whole_windows(offsets, self.units.size))
        return starts, Distinct(self.units.windows(starts))

    def ask_windows(self) -> pa.Table:
        _, distinct = self._windows()
        marks = INDEXED + REPEATED * (distinct.counts > 1)
        return blocks.postings(self.number, WINDOWS, distinct.keys, marks, self.buckets)

    def repeated(self, only_later: bool) -> np.ndarray:
        """Mask over units: inside a window that also stands elsewhere, or also earlier."""
        starts, distinct = self._windows()
        yes = distinct.spread(blocks.answered(self.notes, WINDOWS, distinct.keys, self.buckets))
        if only_later:
            yes |= distinct.later()
        offsets = self.units.offsets
        whole = (self.later_copy if only_later else self.copied) & (np.diff(offsets) >= self.units.size)
        starts = starts[yes]
        first, last = np.append(starts, offsets[:-1][whole]), np.append(starts + self.units.size, offsets[1:][whole])
        return spans(first, last, int(offsets[-1]))


def without_repeats(
    docs: DataFrame, kind: type[Units], only_later: bool, result: Callable[[Block, np.ndarray], pa.Table], schema: str, carried: Sequence[str] = ()
) -> DataFrame:
    """``result(block, mask)`` for each block, where the mask marks the units in repeated windows.

    ``carried`` columns are in the block's table, as a struct ``row``.
    """
    texts = blocks.text_blocks(docs, carried)
    buckets = shuffle_partitions(docs.sparkSession)

    def ask_samples(table: pa.Table, notes: pa.Table) -> pa.Table:
        return Block(table, notes, kind, buckets).ask_samples()

    def ask_windows(table: pa.Table, notes: pa.Table) -> pa.Table:
        return Block(table, notes, kind, buckets).ask_windows()

    def finish(table: pa.Table, notes: pa.Table) -> pa.Table:
        block = Block(table, notes, kind, buckets)
        return result(block, block.repeated(only_later))

    notes = blocks.copies(texts)
    notes = notes.unionByName(blocks.ask(blocks.beside(texts, notes, ask_samples, blocks.POSTING), blocks.found_elsewhere))
    judge = blocks.found_before if only_later else blocks.found_elsewhere
    notes = notes.unionByName(blocks.ask(blocks.beside(texts, notes, ask_windows, blocks.POSTING), judge))
    return blocks.beside(texts, notes, finish, schema)
