from collections import Counter

import pytest

from tillstar.llm import blocks, substring_dedup, suffix_dedup

from .rows import documents, table, words


def _bytes_left(rows):
    """Cut, in id order, every byte under a 100-byte string met before; and whole characters only."""
    seen, out = set(), {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        out[doc] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("quantiles, size", [(blocks.QUANTILES, blocks.BLOCK_BYTES), (3, 20_000)])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, quantiles, size):
    monkeypatch.setattr(blocks, "QUANTILES", quantiles)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", size)
    rows = documents()
    expected = _bytes_left(rows)
    found = {r.doc_id: r for r in suffix_dedup.cut_repeated_bytes(table(spark, rows)).collect()}
    assert {i: bytes(r.kept) for i, r in found.items()} == expected
    texts = dict(rows)
    for i, r in found.items():
        data, left, at = (texts[i] or "").encode(), b"", 0
        for span in r.removed:
            left, at = left + data[at : span.start], span.end
        assert left + data[at:] == expected[i]


def test_cut_texts_keep_columns_and_whole_characters(spark):
    rows = documents()
    docs = table(spark, rows)
    out = suffix_dedup.without_repeated_bytes(docs)
    assert out.columns == docs.columns
    expected = _bytes_left(rows)
    kept = {r.doc_id: r.text or "" for r in out.collect()}
    assert all(len(expected[i]) <= len(text.encode()) <= len(expected[i]) + 6 * len(text) for i, text in kept.items())
    assert {i for i, t in rows if not t} <= kept.keys()


def test_repeated_words_match_brute_force(spark):
    rows = documents()
    counts = Counter(tuple(w[i : i + 35]) for w in (words(t) for _, t in rows) for i in range(len(w) - 34))
    expected = {}
    for doc, text in rows:
        w = words(text)
        gone = {j for i in range(len(w) - 34) if counts[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    found = substring_dedup.drop_repeated_words(table(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept or "") for r in found} == expected


def test_blocks_ascend_by_id_and_split_evenly_between_few_quantiles(spark, monkeypatch):
    monkeypatch.setattr(blocks, "QUANTILES", 3)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100)
    docs = spark.createDataFrame([(i * i, "x" * 10) for i in range(1000)] + [(None, "none")], "doc_id long, text string")
    found = blocks.text_blocks(docs).orderBy("doc_id").collect()
    numbers = [r.block for r in found]
    assert numbers == sorted(numbers) and len(set(numbers)) > 60 and max(Counter(numbers).values()) < 120


def test_empty_tables(spark):
    assert suffix_dedup.cut_repeated_bytes(table(spark, [])).count() == 0
    assert substring_dedup.drop_repeated_words(table(spark, [])).count() == 0
