"""Merkle manifests: one root digest for a dataset, and a proof of membership for each row.

Every row is a leaf.  The leaves of a group, in order, form a binary tree, and the
roots of all groups form a tree of their own.  A node's digest is SHA-256 over its
children's, as lowercase hex text; a node without a sibling is hashed alone.

Digests travel by time-forward processing.  A node's label is its level and place,
and a digest is a message to the parent's label.  Nodes are worked off in label
order from a priority queue, so each finds its children's messages on top.  Between
chunks of ``2 ** levels`` nodes the queue is a stored table that Spark shuffles and
sorts by label; inside a chunk it is a heap.  The same sweep, reversed, sends each
parent's proof back down, and every child puts its own sibling in front of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize, remove_scratch, scratch_folder

#: Levels of the tree that one task works off at a time.
LEVELS = 12

#: One step from a node to its parent: digests that stand before and after it, empty where none do.
STEP = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])
PROOF = T.ArrayType(STEP)

_CHUNK_ROOT = "tree string, place long, total long, digest string"


def digest_of(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text; a null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _nodes(digests: Sequence[str], total: int, levels: int) -> list[list[str]]:
    """All digests above a chunk's nodes, level by level.

    A chunk that is a whole tree ends with one node; a part of one always climbs all its levels.
    """
    above = [list(digests)]
    top = (total - 1).bit_length() if total <= 1 << levels else levels
    queue = [(1, i // 2, i, digest) for i, digest in enumerate(digests)] if top else []
    heapify(queue)
    while queue:
        level, place, _, digest = heappop(queue)
        joined = digest
        while queue and queue[0][:2] == (level, place):
            joined += heappop(queue)[3]
        digest = sha256(joined.encode()).hexdigest()
        if len(above) <= level:
            above.append([])
        above[level].append(digest)
        if level < top:
            heappush(queue, (level + 1, place // 2, place, digest))
    return above


def _climb(table: pa.Table, levels: int) -> pa.Table:
    """The root of one chunk, as a node of the next tree up."""
    table = table.sort_by("place")
    total, place = table.column("total")[0].as_py(), table.column("place")[0].as_py()
    root = _nodes(table.column("digest").to_pylist(), total, levels)[-1][0]
    return pa.table({"tree": table.column("tree").slice(0, 1), "place": [place >> levels], "total": [((total - 1) >> levels) + 1], "digest": [root]})


def _proofs(digests: Sequence[str], total: int, levels: int) -> list[list[tuple[str, str]]]:
    """For each node of a chunk the steps up to the chunk's root, delivered from the root down."""
    arrived: list[tuple[tuple[str, str], ...]] = [()]
    for nodes in reversed(_nodes(digests, total, levels)[:-1]):
        before = [nodes[i - 1] if i % 2 else "" for i in range(len(nodes))]
        after = [nodes[i + 1] if i % 2 == 0 and i + 1 < len(nodes) else "" for i in range(len(nodes))]
        arrived = [(step, *arrived[i // 2]) for i, step in enumerate(zip(before, after))]
    return [list(steps) for steps in arrived]


def _descend(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """A chunk's nodes with their proofs, given the proof of the chunk's root."""
    nodes = nodes.sort_by("place")
    steps = _proofs(nodes.column("digest").to_pylist(), nodes.column("total")[0].as_py(), levels)
    rest = [(s["before"], s["after"]) for s in above.column("proof")[0].as_py()]
    offsets, before, after = [0], [], []
    for mine in steps:
        mine += rest
        before += [s[0] for s in mine]
        after += [s[1] for s in mine]
        offsets.append(len(before))
    flat = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    out = nodes.append_column("proof", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat))
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array([above.column(name)[0].as_py()] * len(nodes), pa.string()))
    return out


def _placed(leaves: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """``leaves`` with each one's ``place`` in its ``tree`` and the tree's ``total``, stored in ``folder``.

    A range shuffle puts all rows in order; a place is then the row's number in its
    partition, less those of other trees, plus the tree's rows in partitions before it.
    """
    in_order = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = materialize(in_order.withColumn("row", F.monotonically_increasing_id()), folder)
    part = F.shiftright("row", 33)
    counts = stored.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    starts = counts.select(F.col("tree").alias("of"), "part", "first", earlier.alias("earlier"), F.sum("n").over(whole).alias("total"))
    placed = stored.join(starts, (F.col("tree") == F.col("of")) & (part == F.col("part")))
    return placed.withColumn("place", F.col("row") - F.col("first") + F.col("earlier")).drop("of", "part", "first", "earlier", "row")


def _grow(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], list[str]]:
    """The nodes given, then the chunk roots above them, until each tree has one; and the folders they read."""
    spark = nodes.sparkSession
    tables, folders = [nodes], []
    while (tables[-1].agg(F.max("total")).first()[0] or 0) > 1 or len(tables) == 1:
        folders.append(scratch_folder(spark, "nodes"))
        chunks = tables[-1].select("tree", "place", "total", "digest").groupBy("tree", F.shiftright("place", levels))
        roots = chunks.applyInArrow(lambda chunk: _climb(chunk, levels), _CHUNK_ROOT)
        tables.append(materialize(roots, folders[-1]))
    return tables, folders


def _deliver(tables: Sequence[DataFrame], roots: DataFrame, levels: int) -> DataFrame:
    """Send proofs from the ``roots`` of trees down through the tables of :func:`_grow`."""
    for nodes in reversed(tables[:-1]):
        schema = T.StructType([*nodes.schema, T.StructField("proof", PROOF), T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType())])
        above = roots.select(F.col("tree").alias("of"), F.col("place").alias("chunk"), "proof", "subroot", "root")
        chunks = nodes.groupBy("tree", F.shiftright("place", levels)).cogroup(above.groupBy("of", "chunk"))
        roots = chunks.applyInArrow(lambda chunk, proof: _descend(chunk, proof, levels), schema)
    return roots


def build_manifest(rows: DataFrame, columns: Sequence[str], group: str, order: str, carried: Sequence[str] = (), levels: int = LEVELS) -> DataFrame:
    """``order, carried..., leaf, subroot, root, proof`` for every row.

    ``leaf`` is the digest of ``columns``.  Trees are made for each value of ``group``
    (text; null is a group of its own and comes first, the others follow bytewise),
    their leaves ascending by ``order``, nulls first; ties go by leaf digest, so
    repeated rows, whose digests are equal, may trade places without changing the root.
    ``proof`` lists the steps from the leaf to the root; see :func:`fold`.  An empty
    table gives no rows.  Columns not named are ignored; carried ones need names of their own.
    """
    spark = rows.sparkSession
    tree = F.when(F.col(group).isNull(), "0").otherwise(F.concat(F.lit("1"), F.col(group)))
    kept = F.struct(F.col(order).alias("order"), *[F.col(c).alias(f"carried_{c}") for c in carried])
    leaves = rows.select(tree.alias("tree"), digest_of(*columns).alias("digest"), kept.alias("kept"))
    placed = _placed(leaves, ["kept.order", "digest"], scratch_folder(spark, "leaves"))
    lower, folders = _grow(placed, levels)
    above = scratch_folder(spark, "subroots")
    subroots = _placed(lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("named"), "digest"), ["named"], above)
    upper, more = _grow(subroots, levels)

    root = upper[-1].select("tree", "place", F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    tops = _deliver(upper, root, levels).select(F.col("named").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    proven = _deliver(lower, materialize(tops, scratch_folder(spark, "roots")), levels)
    for folder in [folders[-1], above, *more]:  # the others are read by the result
        remove_scratch(spark, folder)
    back = [F.col(f"kept.carried_{c}").alias(c) for c in carried]
    return proven.select(F.col("kept.order").alias(order), *back, F.col("digest").alias("leaf"), "subroot", "root", "proof")
