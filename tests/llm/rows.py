"""Small made-up documents with nulls, ties, repeats and very long texts."""

from __future__ import annotations

import random
import re

LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block int, n int, edge double"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents() -> list[tuple[int, str | None]]:
    """About a hundred texts: originals, exact and near copies, shared passages and odd ones."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéßÀxyz", k=pick.randint(1, 12))) for _ in range(600)]

    def prose(n: int) -> str:
        return pick.choice([" ", "\n", " "]).join(pick.choices(vocabulary, k=n))

    passage = prose(60)
    texts: list[str | None] = [None, "", "   \n\t", "a", "One two THREE", "one two three", "é" * 700, "ab" * 900, "x" * 99, "x" * 100, "x" * 101]
    for i in range(25):
        text = prose(pick.randint(5, 220))
        texts += [text, text] if i % 5 == 0 else [text]
        changed = text.split(" ")
        changed[pick.randrange(len(changed))] = "other"
        texts += [" ".join(changed), prose(20) + " " + passage + "\n" + prose(i)]
    texts.append(prose(9000) + "\r" + passage)
    pick.shuffle(texts)
    return list(enumerate(texts, 3))


def table(spark, rows):
    """Rows as a documents table, with columns named like those that operators use inside."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), 1, 2, 3.0) for i, t in rows], SCHEMA)
