import os
import random
import re
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa

from tillstar.llm import attention_lm, bpe, quality_rules

from .rows import LOWER, documents, table, words


def test_statistics_match_brute_force_and_outliers_go(spark):
    pick = random.Random(3)
    rows = documents() + [(i, " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 9))) for _ in range(120))) for i in range(1000, 1150)]
    rows.append((5000, " ".join("$$$%%%###" for _ in range(30)) + " " + " ".join(f"w{i}###" for i in range(60))))
    found = {r.doc_id: r for r in quality_rules.judge_quality(table(spark, rows)).collect()}
    for doc, text in rows:
        w, r = words(text), found[doc]
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    assert not found[5000].kept
    assert all(found[i].kept for i in range(1000, 1150))


def test_outliers_of_rare_languages_go(spark):
    """Made-up texts: a rare language has one full of table bars, beside a large language and on its own."""
    pick = random.Random(6)

    def prose(n):
        return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 9))) for _ in range(n))

    rare = [(i, prose(120), "fr", "web") for i in range(12)] + [(12, " ".join(f"{w} |||| ####" for w in prose(60).split()), "fr", "web")]
    large = [(i, prose(120), "en", "web") for i in range(100, 170)]
    for rows in (rare + large, rare):
        found = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
        assert {r.doc_id for r in found if not r.kept} == {12}


def test_scores(spark):
    """Unigram scores match their definition; context helps on texts in two made-up languages, held out too."""
    pick = random.Random(4)
    tongues = [["".join(pick.choices(letters, k=3)) for _ in range(40)] for letters in ("abcde", "vwxyz")]
    rows = [(i, " ".join(pick.choices(tongues[i % 2], k=60))) for i in range(400)] + [(1000, None), (1001, "AAA never seen")]
    vocabulary = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = {r.doc_id: r for r in attention_lm.score_texts(table(spark, rows), vocabulary).collect()}
    tokens = {i: [w.translate(LOWER) for w in words(t)] + ["\n"] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if crc32(str(i).encode()) % 5 != 1 for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        r = found[i]
        expected = sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert abs(r.base_score - expected) < 1e-6 * abs(expected)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
    held = [r for r in found.values() if r.held_out and r.n_tokens > 10]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_every_training_token_is_studied_once(monkeypatch):
    vocabulary = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = documents()
    tokens = attention_lm._Tokens(pa.table({"doc_id": [i for i, _ in rows], "text": [t for _, t in rows]}), vocabulary)
    ids = tokens.everywhere(tokens.subwords())
    sequence, offsets = tokens.sequence(ids)
    classes = attention_lm._classes(np.bincount(sequence, minlength=attention_lm.IDS))
    weights = attention_lm._first_weights(np.ones(attention_lm.CLASSES))
    seen, gradients = [], attention_lm._gradients
    monkeypatch.setattr(attention_lm, "_gradients", lambda w, windows: seen.append(windows[:, attention_lm.HALF :]) or gradients(w, windows))
    for turn, n, marks in tokens.lessons(ids):
        windows = attention_lm.lesson_windows(marks)
        assert len(windows) == n
        attention_lm.study(weights, classes[windows], turn)
    studied = np.bincount(np.concatenate([x.ravel() for x in seen]), minlength=attention_lm.CLASSES + 1)[: attention_lm.PAD]
    trained = ~np.repeat(tokens.held_out, np.diff(offsets))
    assert studied.tolist() == np.bincount(classes[sequence[trained]], minlength=attention_lm.CLASSES).tolist()


def test_scores_of_empty_and_null_rows(spark):
    vocabulary = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert attention_lm.score_texts(table(spark, []), vocabulary).collect() == []
    found = attention_lm.score_texts(table(spark, [(None, None), (None, "a b"), (1, ""), (1, "")]), vocabulary).collect()
    assert sorted(r.n_tokens for r in found) == [1, 1, 1, 3]
