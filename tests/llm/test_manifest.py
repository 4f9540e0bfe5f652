import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillstar.llm import manifest

SCHEMA = "doc_id long, text string, lang string, n_chars long, tree string, place int, digest string, root string"
COLUMNS = ["doc_id", "lang", "n_chars", "text"]


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """Root, and the siblings of each node, level by level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for leaf, i in enumerate(at):
            siblings[leaf] += [pairs[i // 2][1 - i % 2]] if len(pairs[i // 2]) == 2 else []
            at[leaf] = i // 2
        nodes = [_hash(*p) for p in pairs]
    return nodes[0], siblings


def _brute_force(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf([r[0], r[2], r[3], r[1]]))):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([_leaf([r[0], r[2], r[3], r[1]]) for r in groups[g]]) for g in order}
    root, above = _tree([trees[g][0] for g in order])
    return sorted((str(r[0]), _leaf([r[0], r[2], r[3], r[1]]), trees[g][0], root, _hash(*below, *rest))
                  for g, rest in zip(order, above) for r, below in zip(groups[g], trees[g][1]))


@pytest.mark.parametrize("levels", [1, 2, manifest.LEVELS])
def test_matches_brute_force(spark, levels):
    pick = random.Random(1)
    rows = [(i, pick.choice([None, "", "é text", "x" * 5000]), pick.choice(["en", "en", "en", "de", "", "É", None]), pick.choice([None, i])) for i in range(75)]
    rows += [(200, "only one", "fr", 8), (3, "same id", "en", 7), (3, "same id", "en", 7), (None, "no id", "en", 5)]
    pick.shuffle(rows)
    docs = spark.createDataFrame([(*r, "t", 1, "d", "r") for r in rows], SCHEMA)
    out = manifest.build_manifest(docs, COLUMNS, "lang", "doc_id", levels=levels)
    assert out.where(manifest.fold("leaf", "proof") != F.col("root")).count() == 0
    found = out.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest("proof"))
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == _brute_force(rows)


def test_another_leaf_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en", i, "", 0, "", "") for i in range(9)], SCHEMA)
    out = manifest.build_manifest(docs.withColumn("other", manifest.digest_of("doc_id", "lang", F.col("n_chars") + 1, "text")), COLUMNS, "lang", "doc_id", carried=["other"])
    assert out.where(manifest.fold("leaf", "proof") != F.col("root")).count() == 0
    assert out.where(manifest.fold("other", "proof") != F.col("root")).count() == 9


def test_empty_table(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA), COLUMNS, "lang", "doc_id").collect() == []
