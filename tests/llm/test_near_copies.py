import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tillstar.llm import near_copies

from .rows import LOWER, documents, table, words


def _components(rows, percent, n):
    sets = {}
    for doc, text in rows:
        w = [x.translate(LOWER) for x in words(text)]
        sets[doc] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return {doc: (len(s), root[doc]) for doc, s in sets.items()}


@pytest.mark.parametrize("limits", [{}, {"percent": 80, "shingle_words": 5}])
@pytest.mark.parametrize("tile", [4, near_copies.TILE])
def test_components_match_brute_force(spark, monkeypatch, tile, limits):
    monkeypatch.setattr(near_copies, "TILE", tile)
    rows = documents()
    found = near_copies.near_copies(table(spark, rows), **limits).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(rows, limits.get("percent", 85), limits.get("shingle_words", 4))


def test_pipeline_rejects_the_rows_that_the_quality_rules_reject(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    rows = [(1, prose), (1, "too short"), (2, None), (3, "same " * 90), (None, prose), (None, "short"), (4, prose), (4, prose)]
    kept = corpus_pipeline.reject_poor_texts(spark, table(spark, rows), "")
    assert kept.columns == table(spark, rows).columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "4", "None"] and {r.text for r in kept.collect()} == {prose}


def test_pipeline_drops_copies_that_share_four_fifths_of_five_word_runs(spark):
    """One word of fifty changed leaves 41 of 51 five-word runs in common, but only 43 of 51 four-word runs."""
    text = [f"w{i}" for i in range(50)]
    rows = [(1, " ".join(text)), (2, " ".join([*text[:25], "other", *text[26:]])), (3, " ".join(f"v{i}" for i in range(50)))]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, table(spark, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_unrelated_texts_share_no_key_and_linked_ones_do(percent):
    """Keys of segments that happen to be empty would gather all texts in one group."""
    pick = random.Random(percent)
    texts = [" ".join(f"{i}w{n}" for n in range(pick.randint(1, 400))) for i in range(400)]
    changed = [" ".join(words(text)[text.count("w") * (100 - percent) // 100 :]) for text in texts]
    docs = pa.table({"doc_id": range(800), "text": texts + changed})
    notes = pa.table({"question": pa.array([], pa.int32()), "n": pa.array([], pa.int32()), "marks": pa.array([], pa.binary())})
    found = near_copies._Sets(docs, notes, percent, 1)
    holders = {}
    for doc, key in zip(found.owner.tolist(), found.keys.tolist()):
        holders.setdefault(key, set()).add(doc)
    shared = {tuple(sorted(h)) for h in holders.values() if len(h) > 1}
    assert shared == {(i, i + 400) for i in range(400)}
