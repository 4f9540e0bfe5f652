"""Asking a whole corpus about fingerprints, without a row for each fingerprint.

Documents are dealt into blocks of some megabytes by ascending ``doc_id``.  A
block sends each distinct fingerprint once, packed into one binary value for
each bucket of the fingerprint space.  A bucket sorts what all blocks sent and
answers with one bit for each fingerprint, in the order in which it came.  The
block then reads its answers beside its texts.

Because a block sends a fingerprint once however often it holds it, a line or
passage that stands in a third of all documents costs a bucket no more than one
entry a block.  Texts are shuffled by block; plans that ask several questions
read the same shuffle again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shuffle_partitions

#: Text bytes of a block, on average: a task's arrays take some twenty times as much.
BLOCK_BYTES = 8 << 20

#: Quantiles of the ids that the driver asks for, at most; more blocks than that cut the ids between two of them evenly.
QUANTILES = 1024

POSTING = "bucket int, block int, question int, n int, keys binary, marks binary"
ANSWER = "block int, bucket int, question int, n int, marks binary"

#: Marks that a block gives with a fingerprint.
REPEATED, INDEXED = 1, 2

#: Question number of the notes that name copies of whole texts.
COPY = -1


def _block_of(column: Column, bounds: list[float]) -> Column:
    """Number of bounds at or below the value, found through groups of bounds."""
    if not bounds:
        return F.lit(0)
    step = max(1, math.isqrt(len(bounds)))
    groups = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    heads = F.array(*[F.lit(g[0]) for g in groups])
    at = F.size(F.filter(heads, lambda b: b <= column))
    rest = F.element_at(F.array(*[F.array(*[F.lit(b) for b in g]) for g in groups]), F.greatest(at, F.lit(1)))
    return F.when(at > 0, (at - 1) * step + F.size(F.filter(rest, lambda b: b <= column))).otherwise(0)


def text_blocks(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``block, doc_id, text`` of all documents; later blocks hold larger ids only.

    ``carried`` names columns to take along, as a struct ``row``.

    Bounds between blocks are quantiles of the ids, and even cuts between those; they
    steer balance, not results.  Rows without an id share block 0.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(shuffle_partitions(docs.sparkSession), math.ceil(total / BLOCK_BYTES))
    steps = min(count, QUANTILES)
    each = math.ceil(count / steps)
    number = F.col("doc_id").cast("double")
    ids = docs.select(number.alias("id")).where("id is not null")
    edges = sorted(set(ids.approxQuantile("id", [i / steps for i in range(steps + 1)], 0.25 / steps) or [])) if count > 1 else []
    block = _block_of(number, edges[1:-1])
    if each > 1 and len(edges) > 1:
        low, high = (F.get(F.array(*[F.lit(e) for e in part]), block) for part in (edges[:-1], edges[1:]))
        inside = F.floor((number - low) / (high - low) * each)
        block = block * each + F.greatest(F.least(inside, F.lit(each - 1)), F.lit(0))
    block = F.when(number.isNull(), 0).otherwise(block).cast("int")
    return docs.select(block.alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text", *([F.struct(*carried).alias("row")] if carried else []))


def in_order(table: pa.Table) -> pa.Table:
    """Rows of a block by id, then text: the same order in each task that reads them."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def cuts_of(keys: np.ndarray, buckets: int, bits: int) -> np.ndarray:
    edges = [min((i << bits) // buckets, (1 << bits) - 1) for i in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]]).astype(np.int64)


def pack(keys: np.ndarray) -> bytes:
    """Sorted numbers as differences, byte by byte, so that the shuffle's compression bites."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


class Distinct:
    """Distinct keys in ascending order, and the way back to where each came from."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        ranked = keys[self.order]
        self.fresh = np.append(True, ranked[1:] != ranked[:-1])[: len(keys)]
        self.heads = np.flatnonzero(self.fresh)
        self.keys = ranked[self.heads]
        self.counts = np.diff(np.append(self.heads, len(keys)))

    def any(self, flags: np.ndarray) -> np.ndarray:
        """For each distinct key whether one of its places is flagged."""
        return np.logical_or.reduceat(flags[self.order], self.heads) if len(self.heads) else flags[:0]

    def spread(self, yes: np.ndarray) -> np.ndarray:
        """A value for each distinct key, at each of its places."""
        out = np.empty(len(self.order), bool)
        out[self.order] = np.repeat(yes, self.counts)
        return out

    def later(self) -> np.ndarray:
        """True at each place but the first of its key."""
        out = np.empty(len(self.order), bool)
        out[self.order] = ~self.fresh
        return out


def postings(block: int, question: int, keys: np.ndarray, marks: np.ndarray, buckets: int, bits: int = 64, kind: type = np.uint8) -> pa.Table:
    """What one block sends: its distinct ``keys`` in ascending order, each below ``2 ** bits``."""
    cuts = cuts_of(keys, buckets, bits)
    full = np.flatnonzero(np.diff(cuts))
    slices = [slice(cuts[b], cuts[b + 1]) for b in full]
    return pa.table(
        {
            "bucket": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), block), pa.int32()),
            "question": pa.array(np.full(len(full), question), pa.int32()),
            "n": pa.array([s.stop - s.start for s in slices], pa.int32()),
            "keys": pa.array([pack(keys[s]) for s in slices], pa.binary()),
            "marks": pa.array([marks[s].astype(kind).tobytes() if marks[s].any() else b"" for s in slices], pa.binary()),
        }
    )


def _received(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys of a bucket, their marks, and where each block's part begins."""
    counts = table.column("n").to_numpy()
    keys = np.concatenate([unpack(k.as_buffer()) for k in table.column("keys").combine_chunks()])
    marks = [np.frombuffer(m.as_buffer(), np.uint8) if m.as_buffer().size else np.zeros(n, np.uint8) for m, n in zip(table.column("marks").combine_chunks(), counts)]
    return keys, np.concatenate(marks), np.concatenate([[0], np.cumsum(counts)])


def _answers(table: pa.Table, parts: np.ndarray, yes: np.ndarray) -> pa.Table:
    bits = [np.packbits(yes[a:b]).tobytes() if yes[a:b].any() else None for a, b in zip(parts[:-1], parts[1:])]
    out = table.select(["block", "bucket", "question", "n"]).append_column("marks", pa.array(bits, pa.binary()))
    return out.filter(out.column("marks").is_valid())


def found_elsewhere(table: pa.Table) -> pa.Table:
    """Yes where the corpus holds the key at least twice and some block indexed it."""
    if not table.num_rows:
        return pa.Table.from_batches([], _ANSWER)
    keys, marks, parts = _received(table)
    order = np.argsort(keys, kind="stable")
    ranked, marks = keys[order], marks[order]
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    sizes = np.diff(np.append(heads, len(ranked)))
    seen = np.bitwise_or.reduceat(marks, heads)
    shared = ((sizes > 1) | (seen & REPEATED > 0)) & (seen & INDEXED > 0)
    yes = np.empty(len(keys), bool)
    yes[order] = np.repeat(shared, sizes)
    return _answers(table, parts, yes)


def found_before(table: pa.Table) -> pa.Table:
    """Yes where an earlier block holds the key too."""
    if not table.num_rows:
        return pa.Table.from_batches([], _ANSWER)
    table = table.sort_by("block")
    keys, _, parts = _received(table)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    yes = np.empty(len(keys), bool)
    yes[order] = np.append(False, ranked[1:] == ranked[:-1])
    return _answers(table, parts, yes)


_ANSWER = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("question", pa.int32()), ("n", pa.int32()), ("marks", pa.binary())])


def answered(answers: pa.Table, question: int, keys: np.ndarray, buckets: int, bits: int = 64) -> np.ndarray:
    """The answers to a block's ``keys``, given as they were sent."""
    cuts = cuts_of(keys, buckets, bits)
    out = np.zeros(len(keys), bool)
    for bucket, asked, n, marks in zip(*(answers.column(c).to_pylist() for c in ("bucket", "question", "n", "marks"))):
        if asked == question:
            if cuts[bucket + 1] - cuts[bucket] != n:
                raise ValueError(f"bucket {bucket} answered {n} keys, asked {cuts[bucket + 1] - cuts[bucket]}")
            out[cuts[bucket] : cuts[bucket + 1]] = np.unpackbits(np.frombuffer(marks, np.uint8), count=n)
    return out


def ask(sent: DataFrame, how: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Gather postings by bucket and let ``how`` answer them."""
    return sent.groupBy("bucket").applyInArrow(how, ANSWER)


def beside(texts: DataFrame, notes: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work(texts, notes)`` for each block; ``notes`` holds rows with a ``block``."""
    notes = notes.select(F.col("block").alias("noted"), *[c for c in notes.columns if c != "block"])
    return texts.groupBy("block").cogroup(notes.groupBy("noted")).applyInArrow(work, schema)


def _copy_groups(texts: DataFrame) -> DataFrame:
    """Documents whose whole text another one has too, with the smallest id that has it.

    They come from a count by text digest, combined in each task before the
    shuffle.  The documents of a digest are dealt into parts by id, and each part
    meets its group on its own, so a group of any size is no burden.
    """
    digest = [F.xxhash64("text").alias("a"), F.xxhash64(F.lit(7), "text").alias("b")]
    name = F.concat_ws(":", "doc_id", F.octet_length("text")).cast("binary").alias("name")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(shuffle_partitions(texts.sparkSession))).alias("part")
    ids = texts.where("doc_id is not null and octet_length(text) > 0").select("block", "doc_id", name, part, *digest)
    parts = ids.groupBy("a", "b", "part").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    groups = parts.groupBy("a", "b").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.collect_list("part").alias("parts")).where("n > 1")
    return ids.join(groups.select("a", "b", "first", F.explode("parts").alias("part")), ["a", "b", "part"]).drop("part")


def copies(texts: DataFrame) -> DataFrame:
    """An answer-shaped row for each document that has copies.

    ``n`` is 0 for the first document of such a group and 1 for the others; the
    id and text length are in ``marks``.
    """
    later = (F.col("doc_id") > F.col("first")).cast("int")
    return _copy_groups(texts).select("block", F.lit(0).alias("bucket"), F.lit(COPY).alias("question"), later.alias("n"), F.col("name").alias("marks"))


def copy_links(texts: DataFrame) -> DataFrame:
    """``a, b``: each later copy and the first document with its text."""
    return _copy_groups(texts).where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))


def copied(notes: pa.Table, ids: list[int | None], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks over a block's documents: has a copy somewhere; is a later copy."""
    some, later = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
    where = {m.decode(): n for q, n, m in zip(*(notes.column(c).to_pylist() for c in ("question", "n", "marks"))) if q == COPY}
    if where:
        for i, name in enumerate(f"{doc}:{length}" for doc, length in zip(ids, lengths.tolist())):
            if name in where:
                some[i], later[i] = True, where[name] == 1
    return some, later
