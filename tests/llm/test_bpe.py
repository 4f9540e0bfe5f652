import base64
import os
import random
import tracemalloc
from hashlib import sha256

import pytest
import tiktoken

from tillstar.llm import bpe

from .rows import documents, table


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def peer(vocabulary):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.read_ranks(vocabulary).splitlines())}
    return tiktoken.Encoding("peer", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_match_the_library_and_decode_to_the_text(spark, vocabulary, peer):
    rows = documents() + [(900, "<|endoftext|> it's 12   \x1c\U0001f600\n\n  x"), (900, "same id")]
    encoded = bpe.encode(table(spark, rows), vocabulary)
    assert sorted((r.doc_id, r.ids) for r in encoded.collect()) == sorted((i, peer.encode_ordinary(t or "")) for i, t in rows)
    decoded = bpe.decode(encoded, vocabulary).collect()
    assert sorted((r.doc_id, bytes(r.bytes)) for r in decoded) == sorted((i, (t or "").encode()) for i, t in rows)


def test_digests_match_the_library(spark, vocabulary, peer):
    rows = documents() + [(900, "same id"), (900, "same id"), (901, "\0 \0\0")]
    found = bpe.round_trip_digests(table(spark, rows), vocabulary).collect()
    expected = [(i, peer.encode_ordinary(t or ""), t or "") for i, t in rows]
    assert sorted(map(tuple, found)) == sorted((i, len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(t.encode()).hexdigest()) for i, ids, t in expected)
    assert bpe.round_trip_digests(table(spark, []), vocabulary).collect() == []


def test_memory_starts_anew_and_long_words_merge_alike(vocabulary, peer, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 50)
    monkeypatch.setattr(bpe, "LONG", 200)
    codec, pick = bpe.Codec(bpe.read_ranks(vocabulary)), random.Random(4)
    for _ in range(5):
        texts = [" ".join("".join(pick.choices("aehnrst", k=pick.randint(1, 40))) for _ in range(60)) for _ in range(3)]
        texts += ["again and again " + "ab" * pick.randint(1, 400), "a" * pick.randint(1, 999), "".join(pick.choices("et", k=900)), None]
        assert list(codec.encode(texts)) == [peer.encode_ordinary(t or "") for t in texts]


def test_a_word_is_held_once_however_often_it_occurs(vocabulary):
    codec, texts = bpe.Codec(bpe.read_ranks(vocabulary)), [" word" * 2000] * 100
    tracemalloc.start()
    try:
        assert all(len(ids) == 2000 for ids in codec.encode(texts))
        assert tracemalloc.get_traced_memory()[1] < 5 << 20
    finally:
        tracemalloc.stop()
