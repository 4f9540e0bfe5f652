"""Vectorised fingerprints of words, word windows and byte windows.

Texts stay in the Arrow buffer they arrive in; words are offsets into it and
fingerprints are 64-bit numbers, so a block of documents costs a few numpy
passes and no Python object per word.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
LONG_WORD = 256


def byte_class(separators: bytes) -> np.ndarray:
    """Table that is True for every byte that belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACED = byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Words are runs of ASCII letters, ASCII digits and everything beyond ASCII.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Order-sensitive 64-bit mix of two fingerprint arrays."""
    x = a * _ODD
    x += b
    x ^= x >> np.uint64(32)
    x *= _MIX
    x ^= x >> np.uint64(29)
    return x


@dataclass(frozen=True)
class Texts:
    """UTF-8 bytes of many texts back to back; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lowered(self) -> Texts:
        """A to Z as a to z; every other byte as it is."""
        return Texts(_LOWER[self.data], self.offsets)


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The buffer behind a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string()).cast(pa.large_binary())
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


@dataclass(frozen=True)
class Words:
    """Word spans of many texts: text i holds words ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def find_words(texts: Texts, word_bytes: np.ndarray = SPACED) -> Words:
    """Maximal runs of word bytes; a word never reaches into the next text."""
    inside = word_bytes[texts.data]
    bounds = texts.offsets[:-1][texts.lengths() > 0]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[bounds] = inside[bounds]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[bounds[1:] - 1] = inside[bounds[1:] - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts.offsets))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each position the next eight bytes as one number; zeros follow the end."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    return np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    """One fingerprint a word, from its bytes and length."""
    loads = eight_bytes(texts.data)
    lengths = words.ends - words.starts
    keep = (np.uint64(1) << (np.arange(8, dtype=np.uint64) * np.uint64(8))) - np.uint64(1)
    keep = np.append(keep, np.uint64(0xFFFFFFFFFFFFFFFF))
    out = combine(lengths.astype(np.uint64), loads[words.starts] & keep[np.minimum(lengths, 8)])
    rest = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
    at = 8
    while len(rest):
        left = lengths[rest] - at
        out[rest] = combine(out[rest], loads[words.starts[rest] + at] & keep[np.minimum(left, 8)])
        at += 8
        rest = rest[left > 8]
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = texts.data[words.starts[i] : words.ends[i]].tobytes()
        out[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    return out


def window_hashes(units: np.ndarray, size: int, width: int = 1) -> np.ndarray:
    """Fingerprints of all windows of ``size`` units.

    ``units[i]`` is the fingerprint of the ``width`` units from i on.  Windows are
    doubled until two overlapping ones cover the size, so the cost is logarithmic in it.
    """
    count = len(units) + width - size
    if count <= 0:
        return np.zeros(0, np.uint64)
    while 2 * width <= size:
        units = combine(units[:-width], units[width:])
        width *= 2
    if width == size:
        return units[:count]
    return combine(units[:count], units[size - width : size - width + count])


def spans(starts: np.ndarray, ends: np.ndarray, total: int) -> np.ndarray:
    """Mask over units: True inside any of the given half-open spans."""
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1], dtype=np.int32) > 0


def whole_windows(offsets: np.ndarray, size: int) -> np.ndarray:
    """Mask over units: True where a window of ``size`` units ends inside its own text."""
    return ~spans(np.maximum(offsets[:-1], offsets[1:] - size + 1), offsets[1:], int(offsets[-1]))


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal True runs, split where a new text begins."""
    bounds = offsets[:-1][np.diff(offsets) > 0]
    first = mask.copy()
    first[1:] &= ~mask[:-1]
    first[bounds] = mask[bounds]
    last = mask.copy()
    last[:-1] &= ~mask[1:]
    last[bounds[1:] - 1] = mask[bounds[1:] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def packed(data: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Arrow strings or binaries from bytes back to back and the length of each."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(kind, len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def count_between(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many True entries each text has."""
    before = np.searchsorted(np.flatnonzero(mask), offsets)
    return np.diff(before)
