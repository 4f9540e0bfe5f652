"""The best inner products of query vectors over a whole table, exactly.

Components are taken as whole numbers, ``floor(256 * x)``, so scores are whole
numbers too and ties are real ties.  The search has three phases, with one cutoff
for all score lists of a query:

1. A vector's components are cut into ``SLICES``; each slice of each part of the
   table ranks its vectors by their score on that slice alone.  The heads of these
   lists are scored in full.  The k-th best full score of a query is a safe floor:
   the k best answers all reach it.
2. The floor goes back to all parts.  A vector whose scores on the slices add up to
   the floor has at least a ``SLICES``-th of it on one slice, so each list hands over
   its entries from there on, and no answer is missed.
3. Only entries handed over get the rest of their score; those below the floor go.

Queries and vectors meet in cells of bounded size, so neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions

SLICES = 2

#: Queries and vectors of one cell, on average, and queries scored at a time.
CELL_QUERIES, CELL_VECTORS, TILE = 8_192, 65_536, 256

#: Below every score.
_NONE = -(1 << 62)

_PACKED = "n int, size int, ids binary, numbers binary"


def _scaled(vector: str) -> Column:
    """``floor(256 * x)`` of each component; null for vectors that take no part."""
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double")))) * 256 + 1
    fits = F.size(vector) * largest * largest < float(1 << 62)
    return F.when((F.size(vector) > 0) & finite & fits, numbers)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of equal length in one row, as two arrays of 64-bit numbers."""
    for batch in batches:
        lists = batch.column("numbers")
        sizes = np.diff(lists.offsets.to_numpy())
        values, starts = lists.values.to_numpy(), lists.offsets.to_numpy()
        ids = batch.column("id").to_numpy()
        rows = []
        for size in np.unique(sizes):
            chosen = np.flatnonzero(sizes == size)
            data = values[starts[chosen][:, None] + np.arange(size)]
            rows.append((len(chosen), int(size), ids[chosen].tobytes(), data.tobytes()))
        if rows:
            columns = list(zip(*rows))
            kinds = pa.int32(), pa.int32(), pa.binary(), pa.binary()
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["n", "size", "ids", "numbers"])


def _unpack(packed: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of each packed row."""
    for size, ids, numbers in zip(packed.column("size").to_pylist(), packed.column("ids").to_pylist(), packed.column("numbers").to_pylist()):
        yield np.frombuffer(ids, np.int64), np.frombuffer(numbers, np.int64).reshape(-1, size)


def _slices(size: int) -> list[slice]:
    cuts = [size * i // SLICES for i in range(SLICES + 1)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _partial(asked: np.ndarray, vectors: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
    """For each slice, the exact scores of all vectors for all queries; the query's own are below all."""
    bound = asked.shape[1] * int(np.abs(asked).max()) * int(np.abs(vectors).max())
    kind = np.float64 if bound < 1 << 53 else np.int64  # doubles are exact up to there, and much faster
    out = [asked[:, s].astype(kind) @ vectors[:, s].T.astype(kind) for s in _slices(asked.shape[1])]
    for scores in out:
        scores[own] = _NONE
    return out


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k greatest of each row, in no order."""
    return np.argpartition(scores, scores.shape[1] - k, axis=1)[:, -k:] if scores.shape[1] > k else np.broadcast_to(np.arange(scores.shape[1]), scores.shape)


def _queries(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    numbers = table.column("numbers").combine_chunks()
    return table.column("query_id").to_numpy(), numbers.flatten().to_numpy().reshape(len(numbers), -1)


def _known_scores(packed: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Phase 1 in a cell: the k best full scores of each query among the heads of the lists."""
    if not packed.num_rows or not queries.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "known": pa.array([], pa.list_(pa.int64()))})
    names, asked = _queries(queries)
    best = np.full((len(names), k), _NONE)
    for ids, vectors in _unpack(packed):
        for a in range(0, len(names), TILE):
            tile = slice(a, a + TILE)
            own = names[tile, None] == ids
            heads = np.sort(np.hstack([_best(scores, k) for scores in _partial(asked[tile], vectors, own)]), axis=1)
            full = np.einsum("qd,qhd->qh", asked[tile], vectors[heads])
            full[np.take_along_axis(own, heads, 1)] = _NONE
            full[:, 1:][heads[:, 1:] == heads[:, :-1]] = _NONE  # stands in several lists
            best[tile] = np.sort(np.hstack([best[tile], full]), axis=1)[:, -k:]
    return pa.table({"query_id": pa.array(names), "known": pa.array([row[row > _NONE].tolist() for row in best], pa.list_(pa.int64()))})


def _answers(packed: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Phases 2 and 3 in a cell: at most k answers a query and packed row, all at or above the floor."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 3]
    if packed.num_rows and queries.num_rows:
        names, asked = _queries(queries)
        floors = queries.column("least").fill_null(_NONE + 1).to_numpy()
        for ids, vectors in _unpack(packed):
            for a in range(0, len(names), TILE):
                tile = slice(a, a + TILE)
                floor = floors[tile]
                partial = _partial(asked[tile], vectors, names[tile, None] == ids)
                share = -(-floor // SLICES)
                query, row = np.nonzero(np.logical_or.reduce([scores >= share[:, None] for scores in partial]))
                score = sum(scores[query, row].astype(np.int64) for scores in partial)
                keep = score >= floor[query]
                query, row, score = query[keep], row[keep], score[keep]
                order = np.lexsort((ids[row], -score, query))
                query, row, score = query[order], row[order], score[order]
                first = np.arange(len(query)) - np.searchsorted(query, query) < k
                found.append((names[tile][query[first]], ids[row[first]], score[first]))
    query, vec, score = (np.concatenate(c) for c in zip(*found))
    return pa.table({"query_id": query, "vec_id": vec, "score": score})


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    ``vectors`` and ``queries`` both hold ``key`` and ``vector``; other columns are
    ignored.  Rows with the query's own key are no answers to it.  Ties go to the
    smaller key.  A query with fewer than ``k`` vectors to compare gets them all.

    Rows without a key take no part, nor vectors that are null, empty, hold a null or
    non-finite component, or one so large that scores would leave 64 bits.  Vectors
    only compare with queries of their length.  Each row of ``vectors`` is an answer of
    its own, repeated or not; of several queries with one key the smallest vector asks.
    """
    def clean(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col(key).cast("long").alias(name), _scaled(vector).alias("numbers")).where(f"{name} is not null and numbers is not null")

    asked = clean(queries, "query_id").groupBy("query_id").agg(F.min("numbers").alias("numbers"))
    counts = vectors.agg(F.count("*")).first()[0], queries.agg(F.count("*")).first()[0]
    blocks = max(1, math.ceil(counts[1] / CELL_QUERIES))
    parts = max(math.ceil(counts[0] / CELL_VECTORS), math.ceil(shuffle_partitions(vectors.sparkSession) / blocks))

    packed = clean(vectors, "id").mapInArrow(_pack, _PACKED)
    packed = packed.select("size", "ids", "numbers", F.pmod(F.xxhash64("ids", "numbers"), F.lit(parts)).alias("part"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def meet(questions: DataFrame, work: Callable[[pa.Table, pa.Table, int], pa.Table], schema: str) -> DataFrame:
        """Run ``work`` for each block of queries beside each part of the vectors."""
        dealt = questions.select("*", F.size("numbers").alias("size"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"),
                                 F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
        cell = ["size", "block", "part"]
        return packed.groupBy(*cell).cogroup(dealt.groupBy(*cell)).applyInArrow(lambda left, right: work(left, right, k), schema)

    known = meet(asked, _known_scores, "query_id long, known array<long>")
    ranked = F.sort_array(F.flatten(F.collect_list("known")), asc=False)
    floors = known.groupBy("query_id").agg(F.try_element_at(ranked, F.lit(k)).alias("least"))
    answers = meet(asked.join(floors, "query_id", "left"), _answers, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
