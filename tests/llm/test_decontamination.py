import re

from tillstar.llm import decontamination

from .rows import LOWER, documents, table


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_hits_match_brute_force_in_one_or_many_slices(spark, monkeypatch):
    rows = documents()
    long = max((t for _, t in rows if t), key=len)
    items = [(1, " ".join(_words(long)[50:90])), (2, "ONE, two-three"), (3, None), (4, "?!"), (10, " ".join(_words(long)[70:83])), (None, "ab" * 900)]
    windows = {}
    for item, text in items:
        w = _words(text)
        for i in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(item)
    expected = {}
    for doc, text in rows:
        w, hit, found = _words(text), set(), set()
        for i in range(len(w)):
            for n in {len(k) for k in windows}:
                if i + n <= len(w) and tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        expected[doc] = (len(w), len(hit), sorted(str(i) for i in found if i is not None))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.SLICE_BYTES, 900):
        monkeypatch.setattr(decontamination, "SLICE_BYTES", size)
        out = decontamination.mark_contamination(table(spark, rows), bench).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in out} == expected
        assert all(_words(r.clean) == _words(r.text) or r.n_hit for r in out)
        assert all(len(_words(r.clean)) == r.n_words - r.n_hit for r in out)


def test_empty_benchmark(spark):
    out = decontamination.mark_contamination(table(spark, documents()), spark.createDataFrame([], "item_id long, text string"))
    assert out.where("n_hit > 0").count() == 0
