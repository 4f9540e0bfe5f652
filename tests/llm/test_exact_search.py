import math
import random

import pytest

from tillstar.llm import exact_search

SCHEMA = "vec_id long, embedding array<double>, size int, part int, score double"


def _brute_force(rows, asked, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, mine in usable:
        if asked(q):
            scored = sorted((-sum(a * b for a, b in zip(mine, v)), i) for i, v in usable if i != q and len(v) == len(mine))
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def _search(spark, rows, k=5):
    vectors = spark.createDataFrame([(i, v, 1, 2, 3.0) for i, v in rows], SCHEMA)
    return sorted(map(tuple, exact_search.top_products(vectors, vectors.where("vec_id % 7 = 0"), k).collect()))


@pytest.mark.parametrize("cell", [None, 16])
def test_matches_brute_force(spark, monkeypatch, cell):
    if cell:
        monkeypatch.setattr(exact_search, "CELL_QUERIES", cell)
        monkeypatch.setattr(exact_search, "CELL_VECTORS", cell)
    pick = random.Random(3)
    rows = [(i, [pick.gauss(0, 0.3) for _ in range(9)]) for i in range(300)]
    rows += [(i, rows[14][1]) for i in range(300, 340)]  # many exact ties
    rows += [(350, None), (357, []), (364, [1.0, None] * 4 + [0.0]), (371, [math.nan] * 9), (378, [math.inf] * 9), (385, [0.0] * 9), (None, [0.5] * 9)]
    rows += [(392, [1.0, 2.0]), (393, [-3.0, 0.5]), (399, [4.0])]  # other lengths; one has nothing to compare with
    pick.shuffle(rows)
    assert _search(spark, rows) == _brute_force(rows, lambda q: q % 7 == 0, 5)


def test_negative_scores_large_numbers_and_few_rows(spark):
    rows = [(0, [1.0, 1.0]), (1, [-1.0, -1.0]), (2, [-2.0, 0.1]), (7, [3e6, -3e6]), (8, [3e6, 2999999.5])]
    assert _search(spark, rows) == _brute_force(rows, lambda q: q % 7 == 0, 5)


def test_scores_beyond_64_bits_take_no_part_and_empty_tables_work(spark):
    assert _search(spark, [(0, [1.0]), (1, [1e30]), (2, [2.0])]) == [(0, 1, 2, 131072)]
    assert _search(spark, []) == []
