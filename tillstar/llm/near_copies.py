"""Linking documents whose sets of word shingles overlap by a given share.

Candidates come from a pigeonhole over the universe of shingles.  Documents are
banded by set size, and each band hashes shingles into a fixed number of segments.
Two sets that reach the threshold differ in so few shingles that a known number of
segments must be equal, or, with fewer segments, differ in one shingle at most.  For
each band the form and number of segments with the least estimated cost is indexed:
whole segments, or segments together with their one-deletion neighbours, which pays
for short texts.  An empty segment is never indexed.  A set with so many of them that
they could be all it shares is dealt over segments anew.

More equal segments than one are sure, so each set leaves out as many of its most
frequent keys as it can without losing a partner.  Documents that share a key that is
left are compared exactly, in tiles of bounded size, and only links that connect
something new leave a tile.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, remove_scratch, scratch_folder, shuffle_partitions
from . import blocks
from .blocks import INDEXED, REPEATED, Distinct
from .components import connected_components
from .fingerprints import combine, find_words, texts_of, window_hashes, word_hashes

#: Words in a shingle, unless a caller names another length.
SHINGLE_WORDS = 4
#: Sets link when 100 times their intersection is at least this many times their union.
PERCENT = 85
#: Sets that one task compares with each other at a time.
TILE = 512
#: How often a set may be dealt over segments anew before its shingles are indexed one by one.
TURNS = 4
#: Cost of a key that stands for a single shingle, in other keys: unrelated texts often share one.
SINGLE = 8

_KEY = pa.struct([("key", pa.int64()), ("turn", pa.int32()), ("spare", pa.int32())])
SETS = "doc_id long, n_shingles long, keys array<struct<key: long, turn: int, spare: int>>, shingles binary"
_SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("keys", pa.list_(_KEY)), ("shingles", pa.binary())])


@lru_cache(maxsize=8)
def _bands(percent: int, largest: int) -> list[int]:
    """Smallest set size of each band; a set's partners are in its own band or a neighbouring one."""
    bounds = [1, 2]
    while bounds[-1] <= largest:
        bounds.append((bounds[-1] - 1) * 100 // percent + 1 if (bounds[-1] - 1) * 100 // percent + 1 > bounds[-1] else bounds[-1] + 1)
    return bounds


def _cost(size: int, segments: int, sure: int, deletions: bool) -> float:
    """Keys that a set of ``size`` shingles is expected to add to the index, over all turns."""
    def holding(n: int) -> float:
        """Expected number of segments with ``n`` shingles."""
        return segments * math.comb(size, n) * segments**-n * (1 - 1 / segments) ** (size - n) if n <= size else 0.0

    poor = holding(0) + (holding(1) if deletions else 0)
    again = math.exp(sure - poor + sure * math.log(poor / sure)) if 0 < poor < sure else float(poor >= sure)
    keys = segments - holding(0) + deletions * size
    single = holding(1) + deletions * 2 * holding(2)
    return (keys + SINGLE * single) / (1 - min(again, 0.99))


@lru_cache(maxsize=4096)
def _plan(smallest: int, largest: int, percent: int) -> tuple[int, int, bool]:
    """Segments of a band, how many of them a linked pair is sure to share, and whether deletions are indexed."""
    differences = largest * (100 - percent) // percent
    steps = sorted({math.ceil(1.2**i) for i in range(64) if 1.2**i <= 2 * differences + 2})
    plans = [(differences + sure, sure, False) for sure in steps]
    if differences:  # two differences in one segment are needed to spoil it
        plans += [(differences // 2 + sure, sure, True) for sure in steps]
    return min(plans, key=lambda plan: _cost(smallest, *plan))


class _Sets:
    """The distinct shingles of each document in a block, and their index keys."""

    def __init__(self, table: pa.Table, notes: pa.Table, percent: int, shingle_words: int):
        self.table = blocks.in_order(table)
        texts = texts_of(self.table.column("text"))
        _, later = blocks.copied(notes, self.table.column("doc_id").to_pylist(), texts.lengths())
        texts = texts.lowered()
        words = find_words(texts)
        hashes = word_hashes(texts, words)
        counts = words.counts()
        shingles = window_hashes(hashes, shingle_words)
        doc = np.repeat(np.arange(len(texts)), counts)
        whole = np.arange(len(shingles)) + shingle_words <= words.offsets[doc[: len(shingles)] + 1]
        doc, shingles = doc[: len(shingles)][whole], shingles[whole]
        short = np.flatnonzero((counts > 0) & (counts < shingle_words))
        alone = [np.bitwise_xor.reduce(combine(hashes[a:b], np.arange(b - a, dtype=np.uint64) + np.uint64(97 * (b - a)))) for a, b in zip(words.offsets[short], words.offsets[short + 1])]
        place = np.searchsorted(doc, short)
        doc, shingles = np.insert(doc, place, short), np.insert(shingles, place, np.array(alone, np.uint64))
        ends = np.searchsorted(doc, np.arange(len(texts) + 1))
        for a, b in zip(ends[:-1], ends[1:]):
            shingles[a:b].sort()
        fresh = np.append(True, (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1]))[: len(doc)]
        self.doc, self.shingles = doc[fresh], shingles[fresh]
        self.sizes = np.bincount(self.doc, minlength=len(texts))
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        bounds = _bands(percent, int(self.sizes.max(initial=1)) + 1)
        band = np.searchsorted(bounds, self.sizes, side="right") - 1
        plans = np.array([_plan(low, high - 1, percent) for low, high in zip(bounds, bounds[1:])], np.int64)
        take = (self.sizes > 0) & ~later
        parts = [part for shift in (0, 1) for part in self._keys(np.where(take, band - shift, -1), plans, shift)]
        self.owner, self.keys, self.turn, self.spare = (np.concatenate(column) for column in zip(*parts))

    def _keys(self, band: np.ndarray, plans: np.ndarray, shift: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Owner, value, turn and owner's spare keys, when documents take part in the given bands (below 0: in none).

        A linked pair shares a filled segment if one of the two has fewer poor segments
        than are sure to be equal.  Only sets with more go on to the next turn, and two
        that both do meet there.  With deletions, a segment of one shingle is poor too.
        """
        for turn in range(TURNS + 1):
            used = band[self.doc] >= 0
            doc, shingles = self.doc[used], self.shingles[used]
            salt = (band[doc] * (TURNS + 1) + turn).astype(np.uint64)
            label = 2 * turn + shift
            if turn == TURNS:
                yield doc, combine(shingles, salt), np.full(len(doc), label), np.zeros(len(doc), np.int64)
                return
            segments, sure, deletions = (np.where(band >= 0, plans[np.maximum(band, 0), i], 0) for i in range(3))
            first = np.concatenate([[0], np.cumsum(segments)])
            place = first[doc] + ((combine(shingles, np.uint64(turn)) >> np.uint64(33)) % segments[doc].astype(np.uint64)).astype(np.int64)
            mixed = combine(shingles, shingles)
            sums = np.zeros(first[-1], np.uint64)
            np.add.at(sums, place, mixed)
            held = np.bincount(place, minlength=first[-1])
            owner = np.repeat(np.arange(len(band)), segments)
            name = combine((band[owner] * (TURNS + 1) + turn).astype(np.uint64), (np.arange(first[-1]) - first[owner]).astype(np.uint64))
            poor = np.bincount(owner, weights=held <= deletions[owner], minlength=len(band)).astype(np.int64)
            spare = np.where(deletions > 0, 0, np.maximum(sure - 1 - poor, 0))
            filled = held > 0
            less = (deletions[doc] > 0) & (held[place] > 1)
            owners = np.concatenate([owner[filled], doc[less]])
            keys = np.concatenate([combine(sums, name)[filled], combine(sums[place[less]] - mixed[less], name[place[less]])])
            yield owners, keys, np.full(len(owners), label), spare[owners]
            band = np.where(poor >= sure, band, -1)
            if (band < 0).all():
                return


def _sets_of(texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Every document's set size; index keys and shingles where another document shares a key."""
    buckets = shuffle_partitions(texts.sparkSession)
    bits = min(64, 36 + buckets.bit_length())
    shift = np.uint64(64 - bits)

    def ask(table: pa.Table, notes: pa.Table) -> pa.Table:
        found = Distinct(_Sets(table, notes, percent, shingle_words).keys >> shift)
        return blocks.postings(table.column("block")[0].as_py(), 0, found.keys, INDEXED + REPEATED * (found.counts > 1), buckets, bits)

    def finish(table: pa.Table, notes: pa.Table) -> pa.Table:
        sets = _Sets(table, notes, percent, shingle_words)
        found = Distinct(sets.keys >> shift)
        hit = found.spread(blocks.answered(notes, 0, found.keys, buckets, bits))
        order = np.argsort(sets.owner[hit], kind="stable")
        owner, *columns = (c[hit][order] for c in (sets.owner, sets.keys.view(np.int64), sets.turn.astype(np.int32), sets.spare.astype(np.int32)))
        bounds = np.searchsorted(owner, np.arange(len(sets.sizes) + 1)).astype(np.int32)
        slim = sets.shingles >> np.uint64(16)
        packed = [blocks.pack(slim[a:b]) if n else None for a, b, n in zip(sets.offsets[:-1], sets.offsets[1:], np.diff(bounds))]
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_KEY)))
        return pa.Table.from_arrays([sets.table.column("doc_id"), pa.array(sets.sizes, pa.int64()), lists, pa.array(packed, pa.binary())], schema=_SETS)

    notes = blocks.copies(texts)
    answers = blocks.ask(blocks.beside(texts, notes, ask, blocks.POSTING), blocks.found_elsewhere)
    return blocks.beside(texts, notes.unionByName(answers), finish, SETS)


def _links(table: pa.Table, percent: int) -> pa.Table:
    """A spanning forest of the links between the sets of one tile."""
    ids = table.column("doc_id").to_pylist()
    sets = [blocks.unpack(s.as_buffer()) for s in table.column("shingles").combine_chunks()]
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sets, sizes, ids = [sets[i] for i in order], sizes[order], [ids[i] for i in order]
    _, names = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    root = np.arange(len(sets))
    present = np.zeros(names.max(initial=0) + 1, np.int32)
    pairs = []
    for i in range(len(sets) - 1):
        end = bisect_right(sizes, sizes[i] * 100 // percent, lo=i + 1)
        if end == i + 1 or (root[i + 1 : end] == root[i]).all():
            continue
        mine = names[offsets[i] : offsets[i + 1]]
        present[mine] = 1
        both = np.add.reduceat(present[names[offsets[i + 1] : offsets[end]]], offsets[i + 1 : end] - offsets[i + 1])
        present[mine] = 0
        for j in np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[i + 1 : end] - both)) + i + 1:
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
                pairs.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})


def _index(sets: DataFrame) -> DataFrame:
    """``doc_id, key, least``: the keys that sets are looked up by, and the smallest id that has each.

    A set leaves out its most frequent keys, as many as it has to spare.  All sets rank
    keys alike, so the rarest key that a linked pair shares is left out by neither.
    The holders of a key are dealt into parts, so a frequent one is no burden to a task.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(shuffle_partitions(sets.sparkSession))).alias("part")
    keys = sets.where("shingles is not null").select("doc_id", part, F.inline("keys"))
    parts = keys.groupBy("key", "part").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("n"))
    whole = parts.groupBy("key").agg(F.min("least").alias("least"), F.max("most").alias("most"), F.sum("n").alias("n"), F.collect_list("part").alias("parts"))
    shared = whole.where("least < most").select("key", "least", "n", F.explode("parts").alias("part"))
    place = F.row_number().over(Window.partitionBy("doc_id", "turn").orderBy(F.desc("n"), "key"))
    return keys.join(shared, ["key", "part"]).withColumn("place", place).where("place > spare").select("doc_id", "key", "least")


def _copies_of(n: str) -> F.Column:
    """How many tiles the sets of a group with ``n`` members go to, all together."""
    return F.col(n) * F.ceil(F.col(n) / (TILE // 2))


def _groups(clusters: DataFrame, index: DataFrame) -> DataFrame:
    """``node, component``: documents to compare with each other.

    These are whole clusters, linked by chains of keys.  A cluster beyond one tile is
    taken key by key where that copies fewer sets; of keys with the same holders, one is enough.
    """
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > TILE)
    held = index.join(clusters.join(sizes, "component"), F.col("doc_id") == F.col("node")).select("node", "key", "component", "n")
    member = F.xxhash64("node").cast("decimal(38,0)")
    keys = held.groupBy("component", "key").agg(F.count("*").alias("held"), F.sum(member).alias("who"), F.max("n").alias("n"))
    keys = keys.groupBy("component", "held", "who").agg(F.min("key").alias("key"), F.max("n").alias("n")).where("held > 1")
    cheaper = keys.groupBy("component").agg(F.sum(_copies_of("held")).alias("cost"), F.max("n").alias("n")).where(F.col("cost") < _copies_of("n"))
    chosen = keys.join(cheaper.select("component"), "component").select("key")
    by_key = held.join(chosen, "key").select("node", F.col("key").alias("component"))
    return clusters.join(cheaper, "component", "left_anti").select("node", "component").union(by_key)


def _tiles(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Members of clusters, dealt so that any two that could link meet in a tile of bounded size.

    A large cluster is cut by size band and, inside a band, by id into parts; each
    part meets the parts of its own band and of the next one.
    """
    band = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(100 / percent))).cast("int")
    members = clusters.join(sets.select("doc_id", "n_shingles"), F.col("node") == F.col("doc_id")).select("doc_id", "component", band.alias("band"))
    counts = members.groupBy("component", "band").agg(F.count("*").alias("n"))
    totals = counts.groupBy("component").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("band", "n"))).alias("held"))

    def parts(band: F.Column) -> F.Column:
        return F.ceil(F.coalesce(F.try_element_at("held", band), F.lit(0)) / (TILE // 2)).cast("int")

    members = members.join(totals, "component")
    part = F.pmod(F.xxhash64("doc_id"), F.greatest(parts(F.col("band")), F.lit(1))).cast("int")

    def meetings(band: F.Column, mine: bool) -> F.Column:
        """This part beside each part of a band; the lower side stands first in the tile's name."""
        others = F.filter(F.sequence(F.lit(0), parts(band)), lambda p: p < parts(band))
        if mine:
            return F.transform(others, lambda p: F.concat_ws(".", band, F.least(p, F.col("part")), band, F.greatest(p, F.col("part"))))
        up = band > F.col("band")
        return F.transform(
            others,
            lambda p: F.when(up, F.concat_ws(".", "band", "part", band, p)).otherwise(F.concat_ws(".", band, p, "band", "part")),
        )

    members = members.withColumn("part", part)
    split = F.concat(meetings(F.col("band"), True), meetings(F.col("band") + 1, False), meetings(F.col("band") - 1, False))
    tile = F.when(F.col("total") <= TILE, F.array(F.lit(""))).otherwise(split)
    placed = members.select(F.col("doc_id").alias("member"), "component", F.explode(tile).alias("tile"))
    return placed.join(sets.select("doc_id", "shingles"), F.col("member") == F.col("doc_id")).select("component", "tile", "doc_id", "shingles")


def near_copies(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    A document's set holds its distinct runs of ``shingle_words`` words, with A to Z
    lower-cased; a text of fewer words is one run, and one without words, or null, has an empty
    set and no links.  Two documents link when their sets' intersection is at least
    ``percent`` of the union.  The component is the smallest id reachable by links.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = blocks.text_blocks(docs)
    large = [scratch_folder(spark, label) for label in ("shingles", "shared-keys")]
    sets = materialize(_sets_of(texts, percent, shingle_words), large[0])
    index = materialize(_index(sets), large[1])
    clusters = connected_components(index.where("doc_id > least").select("doc_id", "least"))
    tiles = _tiles(sets.where("shingles is not null"), _groups(clusters, index), percent)

    def compare(table: pa.Table) -> pa.Table:
        return _links(table, percent)

    links = tiles.groupBy("component", "tile").applyInArrow(compare, "a long, b long")
    same = blocks.copy_links(texts)
    found = connected_components(links.union(same))
    sizes = materialize(sets.select("doc_id", "n_shingles"), scratch_folder(spark, "set-sizes"))
    for folder in large:  # the result reads neither
        remove_scratch(spark, folder)
    worded = sizes.join(found, F.col("doc_id") == F.col("node"), "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return worded.select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
