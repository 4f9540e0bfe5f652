"""Removing word sequences that stand more than once in the corpus.

Each document is cut into fixed blocks of 18 words, which form the index.  Every
rolling window of 18 words, of every document, probes it.  A repeat of 35 words
always holds a whole indexed block, so a probe that hits marks where repeats can
be; there each window of 35 words is compared exactly, which extends the hits to
the maximal repeated runs without pairing the places of a common passage.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .fingerprints import Texts, count_between, find_words, packed, spans, window_hashes, word_hashes
from .repeats import Block, Units, without_repeats

WINDOW_WORDS = 35

RESULT = "doc_id long, n_words long, n_removed long, kept string"


class _WordRuns(Units):
    size, sample = WINDOW_WORDS, (WINDOW_WORDS + 1) // 2

    def __init__(self, texts: Texts):
        super().__init__(texts)
        self.words = find_words(texts)

    @property
    def offsets(self) -> np.ndarray:
        return self.words.offsets

    @cached_property
    def hashes(self) -> np.ndarray:
        return word_hashes(self.texts, self.words)

    def samples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = window_hashes(self.hashes, self.sample)
        begin = np.repeat(self.offsets[:-1], self.words.counts())[: len(keys)]
        at = np.arange(len(keys))
        return at, keys, (at - begin) % self.sample == 0

    def windows(self, starts: np.ndarray) -> np.ndarray:
        return window_hashes(self.hashes, self.size)[starts]


def _keep(block: Block, gone: np.ndarray) -> pa.Table:
    texts, words = block.texts, block.units.words
    kept = np.flatnonzero(~gone)
    last = np.searchsorted(kept, words.offsets[1:]) - 1
    last = np.unique(last[np.diff(np.searchsorted(kept, words.offsets)) > 0])
    spaced = np.delete(words.ends[kept], last)  # a separator follows each kept word but a text's last
    data = np.array(texts.data)
    data[spaced] = ord(" ")
    mask = spans(words.starts[kept], words.ends[kept], len(data))
    mask[spaced] = True
    return pa.table(
        {
            "doc_id": block.table.column("doc_id"),
            "n_words": pa.array(words.counts(), pa.int64()),
            "n_removed": pa.array(count_between(gone, words.offsets), pa.int64()),
            "kept": packed(data[mask], count_between(mask, texts.offsets), pa.string()),
        }
    )


def drop_repeated_words(docs: DataFrame) -> DataFrame:
    """Remove every word in a sequence of 35 words that also starts anywhere else.

    Words are runs of non-space characters, compared as they are.  All places of a
    repeat lose it, within one document too, and sequences are judged on the
    input.  Returns, for each row of ``docs`` (which needs ``doc_id`` and ``text``;
    other columns are ignored), the word counts and the kept words joined by
    single spaces.  A null or empty text has no words.
    """
    return without_repeats(docs, _WordRuns, False, _keep, RESULT)
