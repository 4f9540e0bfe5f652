import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillstar.llm import word_runs
from tillstar.llm.suffix_tree import SuffixTree

from .rows import documents, table, words


def _runs(row):
    """Every maximal stretch of each period that has no smaller one."""
    found, size = [], len(row)
    for q in range(1, size // 4 + 1):
        i = 0
        while i + q < size:
            start = i
            while i + q < size and row[i] == row[i + q]:
                i += 1
            length = i - start + q
            if length >= max(6, 4 * q):
                part = row[start : start + length]
                if not any(part[p:] == part[:-p] for p in range(1, q)):
                    found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapsed(row, found):
    gone = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(row) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 5), st.integers(0, 30))
def test_runs_match_brute_force(row, period, more):
    row = row + [row[-period:][i % period] for i in range(more)] if len(row) >= period else row
    assert list(map(tuple, word_runs.find_runs(np.array(row, np.int64)).tolist())) == _runs(row)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=40))
def test_suffix_tree_ranks_and_extensions(row):
    tree = SuffixTree(np.array(row))
    suffixes = [row[i:] for i in range(len(row) + 1)]
    assert np.argsort(tree.ranks).tolist() == sorted(range(len(suffixes)), key=suffixes.__getitem__)
    a, b = np.nonzero(~np.eye(len(suffixes), dtype=bool))
    shared = [next((n for n, (x, y) in enumerate(zip(suffixes[i], suffixes[j])) if x != y), min(map(len, (suffixes[i], suffixes[j])))) for i, j in zip(a, b)]
    assert tree.common(a, b).tolist() == shared


def test_documents_match_brute_force(spark):
    pick = random.Random(2)
    rows = documents()
    for i in range(60):
        part = pick.choices(["la", "La", "é", "x" * 300, "dum"], k=pick.randint(1, 9))
        rows.append((1000 + i, " \n".join(["so", *part * pick.randint(3, 9), *part[: pick.randint(0, 3)], *pick.choices(part, k=4), *part[::-1] * 5])))
    rows += [(2000, "again " * 30_000), (2001, "a b " * 3), (2001, "a b " * 4), (2002, "\x1c a　b " * 4)]
    found = word_runs.collapse_runs(table(spark, rows)).collect()
    assert len(found) == len(rows)
    expected = [(i, words(t), [(0, 30_000, 1)] if i == 2000 else _runs(words(t))) for i, t in rows]
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted((i, len(w), f, _collapsed(w, f)) for i, w, f in expected)


def test_empty_table(spark):
    assert word_runs.collapse_runs(table(spark, [])).collect() == []
