"""Dealing documents into shards by a consistent-hash ring with bounded loads.

Each shard stands at many points of a ring.  A document's key belongs to the next
point clockwise; when that shard is full, the key goes on to the next shard that
has room.  Shards therefore end nearly equal in bytes, and when one is added,
mostly the keys that it takes over move.

The ring is cut into a fixed number of arcs, and keys move by whole arcs, so the
plan needs one sum per arc, however many documents there are.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from zlib import crc32

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARCS = 1 << 13
POINTS = 128
#: A shard takes this share of bytes beyond an equal part before keys go on.
SLACK = 0.002


def _walks(shards: int) -> list[list[int]]:
    """For each arc the shards in the order in which they follow clockwise."""
    ring = sorted((crc32(f"shard {s} point {p}".encode()), s) for s in range(shards) for p in range(POINTS))
    places = [at for at, _ in ring]
    walks = []
    for arc in range(ARCS):
        start = bisect(places, arc * (1 << 32) // ARCS)
        walk: dict[int, None] = {}
        for i in range(len(ring)):
            walk[ring[(start + i) % len(ring)][1]] = None
            if len(walk) == shards:
                break
        walks.append(list(walk))
    return walks


def _placed(sizes: dict[int, int], shards: int) -> Iterator[tuple[int, int]]:
    """Arc and shard, heaviest arcs first; each overflows clockwise past full shards."""
    room = sum(sizes.values()) / shards * (1 + SLACK)
    loads = [0] * shards
    walks = _walks(shards)
    for arc in sorted(sizes, key=lambda a: (-sizes[a], a)):
        shard = next((s for s in walks[arc] if loads[s] + sizes[arc] <= room), None)
        if shard is None:  # fits nowhere: the least loaded shard stays closest to equal
            shard = min(walks[arc], key=loads.__getitem__)
        loads[shard] += sizes[arc]
        yield arc, shard


def _at(values: list[int], arc: Column) -> Column:
    """Look an arc up in a table that the optimizer folds into one constant."""
    return F.get(F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>"), arc)


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and place of every document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus one.  Slots count from 0 in each
    shard without gaps.  ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored.  Null texts count as empty.  Rows that share an id, or have none,
    are told apart by their text and may part.
    """
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    keyed = keyed.withColumn("arc", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(ARCS)).cast("int"))
    # One row for each arc, thus ARCS rows at most, whatever the size of the input.
    held = {r["arc"]: r for r in keyed.groupBy("arc").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    shard_of, slot_of, filled = [0] * ARCS, [0] * ARCS, [0] * shards
    for arc, shard in sorted(_placed({a: r["size"] for a, r in held.items()}, shards)):
        shard_of[arc], slot_of[arc] = shard, filled[shard]
        filled[shard] += held[arc]["n"]
    within = F.row_number().over(Window.partitionBy("arc").orderBy("doc_id", "text_crc32", "size")) - 1
    arc = F.col("arc")
    return keyed.select("doc_id", "size", "text_crc32", _at(shard_of, arc).cast("int").alias("shard"), (_at(slot_of, arc) + within).alias("slot"))
