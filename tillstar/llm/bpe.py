"""Byte-level BPE encoding and decoding of whole corpora with a given vocabulary.

A task gathers the distinct pieces of its texts and replays the merges on all of
them at once: an index from merge rank to the places where that merge applies is
worked off in rank order, and each merge touches only its two neighbours.  A
piece is thus merged once a task however often it occurs.  Pieces don't affect
each other, so the next merges of all pieces within a band of ranks are applied
together, in a few numpy steps.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How texts are cut into pieces before merging; the vocabulary was made with this pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a task remembers; past it, the memory starts anew with the texts at hand.
REMEMBERED = 400_000

#: Ranks that are worked off together, and the length in bytes from which a piece is merged rank by rank.
BAND, LONG = 512, 4096

#: Rank of a pair that is no token.
_NONE = 1 << 30

ENCODED = "doc_id long, n_tokens long, ids array<int>"
CHECKED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> bytes:
    """The vocabulary file: a line for each token, its bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: bytes):
        pairs = (line.split() for line in vocabulary.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.names = {rank: str(rank) for rank in self.tokens}
        self.pieces = regex.compile(PATTERN)
        self.known: dict[str, tuple[int, ...]] = {}
        self.size = max(self.tokens) + 2  # one number more for the gap between pieces
        self.numbers = list(range(self.size))  # remembered ids share these objects
        self.bytes = np.array([self.ranks[bytes([i])] for i in range(256)])
        find = self.ranks.get
        splits = [(find(token[:i]), find(token[i:]), rank) for token, rank in self.ranks.items() for i in range(1, len(token))]
        left, right, rank = np.array([s for s in splits if s[0] is not None and s[1] is not None], np.int64).reshape(-1, 3).T
        order = np.argsort(left * self.size + right)
        self.joined, self.joined_ranks = (left * self.size + right)[order], rank[order]

    def learn(self, pieces: Iterable[str]) -> None:
        """Work out the ids of pieces."""
        short, long = [], []
        for piece in pieces:
            data = piece.encode()
            whole = self.ranks.get(data)
            if whole is None:
                (short if len(data) < LONG else long).append((piece, data))
            else:
                self.known[piece] = (self.numbers[whole],)
        for group, band in ((short, BAND), (long, 1)):
            if group:
                names, data = zip(*group)
                self.known.update(zip(names, self._replay(data, band)))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens makes."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.joined, pairs), len(self.joined) - 1)
        return np.where(self.joined[at] == pairs, self.joined_ranks[at], _NONE) if len(self.joined) else np.full(len(pairs), _NONE)

    def _replay(self, words: Sequence[bytes], band: int) -> list[tuple[int, ...]]:
        """Apply every merge to all words, in each word lowest rank first, leftmost place first."""
        gap = self.size - 1
        lengths = np.array([len(w) for w in words]) + 1  # a gap ends each word
        ends = np.cumsum(lengths)
        tokens = self.bytes[np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)]
        tokens[0] = tokens[ends] = gap
        word = np.repeat(np.arange(len(words) + 1), np.append(1, lengths))
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        ranks = np.append(self._rank(tokens[:-1], tokens[1:]), _NONE)

        places: dict[int, list[np.ndarray]] = {}

        def note(at: np.ndarray) -> None:
            """File places under the band of their merge's rank."""
            bands = ranks[at] // band
            order = np.argsort(bands, kind="stable")
            at, bands = at[order], bands[order]
            cuts = np.flatnonzero(np.append(True, bands[1:] != bands[:-1])[: len(at)]).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(at)]):
                places.setdefault(int(bands[a]), []).append(at[a:b])

        note(np.flatnonzero(ranks < _NONE))
        for now in range(self.size // band + 1):
            limit = (now + 1) * band
            found = places.pop(now, None)
            open_places = np.concatenate(found) if found else np.zeros(0, np.int64)
            while len(open_places := np.unique(open_places[ranks[open_places] < limit])):
                at = self._next(open_places, ranks, word, after)
                gone = after[at]
                follower, leader = after[gone], before[at]
                made = ranks[at]
                left, right = self._rank(tokens[leader], made), self._rank(made, tokens[follower])
                early = np.minimum(left, right) < made  # an earlier merge became possible: it goes first
                if early.any():
                    passed = np.cumsum(early) - early
                    heads = np.searchsorted(word[at], word[at])
                    keep = passed == passed[heads]
                    at, gone, follower, leader, made, left, right = (x[keep] for x in (at, gone, follower, leader, made, left, right))
                tokens[at], tokens[gone] = made, -1
                after[at], before[follower] = follower, at
                ranks[gone] = _NONE
                ranks[leader] = left
                ranks[at] = right
                touched = np.concatenate([leader, at])
                later = (ranks[touched] >= limit) & (ranks[touched] < _NONE)
                note(touched[later])
                open_places = np.concatenate([open_places, touched])
        kept = (tokens >= 0) & (tokens != gap)
        flat = tuple(map(self.numbers.__getitem__, tokens[kept].tolist()))
        cuts = np.cumsum(np.bincount(word[kept], minlength=len(words) + 1)).tolist()
        return [flat[a:b] for a, b in zip(cuts, cuts[1:])]

    @staticmethod
    def _next(places: np.ndarray, ranks: np.ndarray, word: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of ascending places, those where the next merge of their word applies, with an untouched token between any two."""
        mine = word[places]
        heads = np.flatnonzero(np.append(True, mine[1:] != mine[:-1]))
        least = np.repeat(np.minimum.reduceat(ranks[places], heads), np.diff(np.append(heads, len(places))))
        places = places[ranks[places] == least]
        if len(places) == len(heads):
            return places
        follows = np.append(False, places[1:] == after[places[:-1]])  # overlaps the place before, as in a row of equal letters
        order = np.arange(len(places))
        places = places[(order - np.maximum.accumulate(np.where(follows, 0, order))) % 2 == 0]
        near = np.append(False, places[1:] == after[after[places[:-1]]])
        order = np.arange(len(places))
        return places[(order - np.maximum.accumulate(np.where(near, 0, order))) % 2 == 0]

    def encode(self, texts: list[str | None]) -> Iterator[list[int]]:
        """Token ids of each text; a null has none."""
        distinct: dict[str, str] = {}
        cut = []
        for text in texts:
            pieces = self.pieces.findall(text) if text else []
            cut.append(list(map(distinct.setdefault, pieces, pieces)))  # one string for each piece, however often it occurs
        new = [p for p in distinct if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list(distinct)
        self.learn(new)
        ids_of = self.known.__getitem__
        for pieces in cut:
            yield list(chain.from_iterable(map(ids_of, pieces)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes) -> Codec:
    return Codec(vocabulary)


def _portions(batch: pa.RecordBatch, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in parts of some megabytes of text each, a longer text alone."""
    start = held = 0
    lengths = [len(s.as_buffer()) if s.is_valid else 0 for s in batch.column("text")]
    for i, length in enumerate(lengths):
        if held and held + length > size:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += length
    if start < len(lengths):
        yield batch.slice(start)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text.

    ``vocabulary`` is the path of a rank file that the driver can read; its
    content, of fixed size, goes to the tasks.  Special tokens' strings are
    ordinary text.  ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored.  A null or empty text gives no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part in _portions(batch):
                ids = [pa.array(x, pa.int32()) for x in codec.encode(part.column("text").to_pylist())]
                offsets = [0]
                for x in ids:
                    offsets.append(offsets[-1] + len(x))
                values = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays(ids))
                yield pa.record_batch([part.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), values], ["doc_id", "n_tokens", "ids"])

    return _slim(docs).mapInArrow(work, ENCODED)


def _slim(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("cast(doc_id as long) doc_id", "text")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and the decoded ``bytes`` of rows made by :func:`encode`; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            data = [codec.decode(ids.values.to_pylist()) if ids.is_valid else b"" for ids in batch.column("ids")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(data, pa.binary())], ["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(work, "doc_id long, bytes binary")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text in one pass and return digests of both results.

    ``ids_sha256`` is over the decimal ids joined by single spaces.  For checking
    a corpus against another tokenizer without storing its ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        sha = hashlib.sha256
        for batch in batches:
            for part in _portions(batch):
                counts, written, decoded = [], [], []
                for ids in codec.encode(part.column("text").to_pylist()):
                    counts.append(len(ids))
                    written.append(sha(" ".join(map(codec.names.__getitem__, ids)).encode()).hexdigest())
                    decoded.append(sha(codec.decode(ids)).hexdigest())
                yield pa.record_batch([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(written), pa.array(decoded)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _slim(docs).mapInArrow(work, CHECKED)
