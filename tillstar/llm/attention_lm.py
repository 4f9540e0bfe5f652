"""Scoring texts with a small causal self-attention model over subword ids.

A word's subword id is that of the longest vocabulary token that ends it; the most
frequent ids are classes of their own, the others share some.  Self-attention over
the classes of the words before predicts the next class, and counts over all
training documents give the word's share of its class.  Texts are scored in
overlapping windows: each scores its second half, so every token is scored once
and sees at least half a window of what stands before it.

Word counts, classes and attention weights all learn from the whole of every training
document.  The weights are trained where the data is: documents are dealt over a few
turns, in each turn tasks study every window of their share once, and the weights are
averaged before the next.  More documents thus mean more tasks, not longer ones.
"""

from __future__ import annotations

import base64
import math
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, scratch_folder, shuffle_partitions
from . import blocks
from .blocks import Distinct
from .fingerprints import combine, eight_bytes, find_words, texts_of, word_hashes

CLASSES, WIDTH, HALF = 128, 24, 32
END = 0  # the end token is the only member of its class
PAD = CLASSES
#: Subword ids fit 16 bits; the last two stand for the end of a text and for what lies outside it.
IDS, END_ID, PAD_ID = 1 << 16, (1 << 16) - 2, (1 << 16) - 1
#: Windows that one part studies in all turns together, on average.
LESSON = 160_000
#: Turns between which weights are averaged, windows in a batch, and Adam's step size.
TURNS, BATCH, RATE = 4, 96, 0.01
#: Where a part has few windows, batches shrink, down to the second number, to give a turn so many steps.
STEPS, SMALLEST = 100, 4
#: Blocks that answers carry besides real ones: sums over words, and texts to study.
SUMS, LESSONS = -1, -2
_SUFFIX = 8

SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, known_log double, score double"


@lru_cache(maxsize=2)
def _suffixes(vocabulary: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the vocabulary's short tokens in ascending order, and their ids."""
    pairs = [(base64.b64decode(t), int(i)) for t, i in (line.split() for line in vocabulary.splitlines() if line)]
    pairs = [(t, i) for t, i in pairs if len(t) <= _SUFFIX]
    loads = np.array([int.from_bytes(t, "little") for t, _ in pairs], np.uint64)
    keys = combine(np.array([len(t) for t, _ in pairs], np.uint64), loads)
    order = np.argsort(keys)
    return keys[order], np.array([i % END_ID for _, i in pairs], np.uint16)[order]


class _Tokens:
    """A block's words, with the end token of each text last."""

    def __init__(self, table: pa.Table, vocabulary: bytes):
        self.table = blocks.in_order(table)
        self.texts = texts_of(self.table.column("text")).lowered()
        self.words = find_words(self.texts)
        self.distinct = Distinct(word_hashes(self.texts, self.words))
        self.checks = np.array([crc32(str(i).encode()) for i in self.table.column("doc_id").to_pylist()], np.int64)
        self.held_out = self.checks % 5 == 1
        self.doc = np.repeat(np.arange(len(self.texts)), self.words.counts())
        self._vocabulary = vocabulary

    def subwords(self) -> np.ndarray:
        """The subword id of each distinct word."""
        keys, ids = _suffixes(self._vocabulary)
        first = self.distinct.order[self.distinct.heads]
        ends, lengths = self.words.ends[first], (self.words.ends - self.words.starts)[first]
        loads, out = eight_bytes(self.texts.data), np.zeros(len(first), np.uint16)
        for size in range(1, _SUFFIX + 1):
            at = np.flatnonzero(lengths >= size)
            tail = loads[ends[at] - size] & np.uint64((1 << 8 * size) - 1)
            key = combine(np.full(len(at), size, np.uint64), tail)
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            found = keys[place] == key
            out[at[found]] = ids[place[found]]
        return out

    def everywhere(self, values: np.ndarray) -> np.ndarray:
        """A value for each distinct word, at each of its places."""
        out = np.empty(len(self.distinct.order), values.dtype)
        out[self.distinct.order] = np.repeat(values, self.distinct.counts)
        return out

    def sequence(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all tokens, ends included, and where each text begins."""
        offsets = self.words.offsets + np.arange(len(self.texts) + 1)
        out = np.full(offsets[-1], END_ID, np.uint16)
        out[np.arange(len(ids)) + self.doc] = ids
        return out, offsets

    def lessons(self, ids: np.ndarray) -> list[tuple[int, int, bytes]]:
        """Turn, number of windows and ids of the training documents, each of which is studied in one turn."""
        sequence, offsets = self.sequence(ids)
        turns = np.where(self.held_out, -1, (self.checks >> 8) % TURNS)
        of_tokens, windows = np.repeat(turns, np.diff(offsets)), -(-np.diff(offsets) // HALF)
        return [(turn, int(windows[turns == turn].sum()), sequence[of_tokens == turn].tobytes()) for turn in range(TURNS)]


@dataclass
class Model:
    """Weights of one attention layer; classes are embedded for each role separately."""

    classes: np.ndarray  # id -> class
    weights: dict[str, np.ndarray]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Natural log probability of the second half of each window's tokens."""
        return _forward(self.weights, windows)[0]


def _pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and number of each run of ``HALF`` tokens; a window scores one of them."""
    counts = -(-np.diff(offsets) // HALF)
    doc = np.repeat(np.arange(len(counts)), counts)
    return doc, np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)


def _windows(ids: np.ndarray, offsets: np.ndarray, doc: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of ``2 * HALF`` ids, and the place of each scored token (or -1)."""
    at = (offsets[doc] + (nth - 1) * HALF)[:, None] + np.arange(2 * HALF)
    at[(at < offsets[doc][:, None]) | (at >= offsets[doc + 1][:, None])] = -1
    return np.where(at >= 0, ids[at], np.uint16(PAD_ID)), at[:, HALF:]


def lesson_windows(marks: bytes) -> np.ndarray:
    """All windows of texts given as the ids of their tokens; each text ends with the end token."""
    ids = np.frombuffer(marks, np.uint16)
    offsets = np.append(0, np.flatnonzero(ids == END_ID) + 1)
    return _windows(ids, offsets, *_pieces(offsets))[0]


_ORDER = np.arange(2 * HALF - 1)
#: Query i stands at input HALF - 1 + i and sees itself and what is before it.
_DISTANCE = (np.arange(HALF) + HALF - 1)[None, :] - _ORDER[:, None]


def _forward(w: dict[str, np.ndarray], windows: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Log probabilities, and what the gradients need.

    Attention is held as window, input, query and the output as class, token: sums
    over the axis before the last are much faster than over a short last one.
    """
    inputs, targets = windows[:, :-1], windows[:, HALF:]
    queries = inputs[:, HALF - 1 :]
    q, k, v = w["query"].take(queries, 0), w["key"].take(inputs, 0), w["value"].take(inputs, 0)
    scores = k @ q.transpose(0, 2, 1)
    scores += np.where(_DISTANCE >= 0, w["distance"][np.maximum(_DISTANCE, 0)], np.float32(-1e9))
    scores += np.where(inputs == PAD, np.float32(-1e4), np.float32(0))[:, :, None]
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    hidden = (scores.transpose(0, 2, 1) @ v + w["last"].take(queries, 0)).reshape(-1, WIDTH)
    logits = w["out"].T @ hidden.T
    logits += w["bias"][:, None]
    logits -= logits.max(0)
    flat = np.minimum(targets.reshape(-1), CLASSES - 1)
    chosen = logits[flat, np.arange(len(flat))]
    np.exp(logits, out=logits)
    total = logits.sum(0)
    return (chosen - np.log(total)).reshape(targets.shape), (q, k, v, scores, hidden, logits, total, inputs, queries, flat, targets)


def _by_class(classes: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """For each of the values, its rows summed up by class."""
    flat = classes.reshape(-1)
    order = np.argsort(flat, kind="stable")
    ranked = flat[order]
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    out = np.zeros((len(values), CLASSES + 1, WIDTH), np.float32)
    for sums, value in zip(out, values):
        sums[ranked[heads]] = np.add.reduceat(value.reshape(-1, WIDTH).take(order, 0), heads, 0)
    return list(out)


def _gradients(w: dict[str, np.ndarray], windows: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    logs, (q, k, v, attention, hidden, d, total, inputs, queries, flat, targets) = _forward(w, windows)
    real = (targets != PAD).reshape(-1)
    share = (real / max(1, real.sum())).astype(np.float32)
    d *= share / total
    d[flat, np.arange(len(flat))] -= share
    grad = {"out": (d @ hidden).T, "bias": d.sum(1)}
    dh = (d.T @ w["out"].T).reshape(q.shape)
    ds = v @ dh.transpose(0, 2, 1)
    ds -= (ds * attention).sum(1, keepdims=True)
    ds *= attention
    grad["value"], grad["key"] = _by_class(inputs, attention @ dh, ds @ q)
    grad["last"], grad["query"] = _by_class(queries, dh, ds.transpose(0, 2, 1) @ k)
    grad["distance"] = np.bincount(np.maximum(_DISTANCE, 0).ravel(), (ds.sum(0) * (_DISTANCE >= 0)).ravel(), 2 * HALF).astype(np.float32)
    return -float(logs.reshape(-1)[real].mean()), grad


def _classes(totals: np.ndarray) -> np.ndarray:
    """The class of each id, given how often each occurs."""
    classes = 1 + np.arange(IDS) % (CLASSES // 8)  # rare ids share an eighth of the classes
    own = np.argsort(-totals, kind="stable")[: CLASSES - 1 - CLASSES // 8]
    own = own[totals[own] > 0]
    classes[own] = 1 + CLASSES // 8 + np.arange(len(own))
    classes[END_ID], classes[PAD_ID] = END, PAD
    return classes.astype(np.uint8)


def _first_weights(class_totals: np.ndarray) -> dict[str, np.ndarray]:
    random = np.random.default_rng(7)
    shapes = {name: (CLASSES + 1, WIDTH) for name in ("query", "key", "value", "last")} | {"out": (WIDTH, CLASSES)}
    w = {name: (0.1 * random.standard_normal(shape)).astype(np.float32) for name, shape in shapes.items()}
    w["bias"] = np.log((class_totals + 1) / (class_totals.sum() + CLASSES)).astype(np.float32)
    w["distance"] = np.zeros(2 * HALF, np.float32)
    return w


def study(weights: dict[str, np.ndarray], windows: np.ndarray, turn: int) -> dict[str, np.ndarray]:
    """The weights after one turn: a gradient step for each batch of the shuffled windows of classes."""
    w = {name: x.copy() for name, x in weights.items()}
    order = np.random.default_rng(turn).permutation(len(windows))
    mean, square = ({n: np.zeros_like(x) for n, x in w.items()} for _ in range(2))
    steps = math.ceil(len(windows) / min(BATCH, max(SMALLEST, len(windows) // STEPS)))
    for step, batch in enumerate(np.array_split(order, steps), 1):
        _, grad = _gradients(w, windows[batch])
        rate = np.float32(RATE * min(1, 2 * (1 - (turn * steps + step) / (TURNS * steps + 1))))
        for name, g in grad.items():
            mean[name] += np.float32(0.1) * (g - mean[name])
            square[name] += np.float32(0.01) * (g * g - square[name])
            w[name] -= rate * (mean[name] / (1 - 0.9**step)).astype(np.float32) / (np.sqrt(square[name] / (1 - 0.99**step)).astype(np.float32) + np.float32(1e-6))
    return w


def _turn(dealt: DataFrame, classes: np.ndarray, weights: dict[str, np.ndarray], turn: int) -> dict[str, np.ndarray]:
    """Let each part study its windows from the same weights, and average what they learned by number of windows."""

    def learn(table: pa.Table) -> pa.Table:
        windows = np.concatenate([classes[lesson_windows(marks)] for marks in table.sort_by("bucket").column("marks").to_pylist()])
        after = study(weights, windows, turn)
        return pa.table({"n": pa.array([len(windows)], pa.int64()), "weights": pa.array([np.concatenate([x.ravel() for x in after.values()])], pa.list_(pa.float32()))})

    learned = dealt.where(F.col("question") == turn).groupBy("part").applyInArrow(learn, "n long, weights array<float>")
    mean = F.sum(F.col("col") * F.col("n").cast("double")) / F.sum("n")
    means = learned.select("n", F.posexplode("weights")).groupBy("pos").agg(mean.alias("mean")).toArrow().sort_by("pos")
    if not means.num_rows:  # a few documents may all have other turns
        return weights
    pieces = np.split(means.column("mean").to_numpy().astype(np.float32), np.cumsum([x.size for x in weights.values()])[:-1])
    return {name: piece.reshape(x.shape) for (name, x), piece in zip(weights.items(), pieces)}


def fit(lessons: DataFrame, classes: np.ndarray, class_totals: np.ndarray) -> Model:
    """Train on texts of ids, given as rows ``bucket, question, n, marks``; ``question`` is the turn.

    Only averaged weights, some 16,000 numbers whatever the input, reach the driver.
    """
    weights = _first_weights(class_totals)
    parts = math.ceil((lessons.agg(F.sum("n")).first()[0] or 0) / LESSON)
    dealt = lessons.where("n > 0").select(F.pmod(F.xxhash64("bucket"), F.lit(max(1, parts))).alias("part"), "bucket", "question", "marks")
    for turn in range(TURNS if parts else 0):
        weights = _turn(dealt, classes, weights, turn)
    return Model(classes, weights)


def _totals(table: pa.Table) -> pa.Table:
    """Sum the counts of a bucket's words; answer each block, and sum up each subword id in block ``SUMS``.

    Buckets below 0 hold texts to study, which pass as they are.
    """
    if table.column("bucket")[0].as_py() < 0:
        passed = table.select(["block", "bucket", "question", "n", "marks"])
        return passed.set_column(0, "block", pa.array([LESSONS] * len(passed), pa.int32()))
    sizes = table.column("n").to_numpy()
    keys = np.concatenate([blocks.unpack(k.as_buffer()) for k in table.column("keys").combine_chunks()])
    values = np.concatenate([np.frombuffer(m.as_buffer(), np.uint64) if m.as_buffer().size else np.zeros(n, np.uint64) for m, n in zip(table.column("marks").combine_chunks(), sizes)])
    distinct = Distinct(keys)
    counts, kinds = values >> np.uint64(16), (values & np.uint64(IDS - 1))[distinct.order][distinct.heads].astype(np.int64)
    sums = np.add.reduceat(counts[distinct.order], distinct.heads)
    answer = np.empty(len(keys), np.uint64)
    answer[distinct.order] = np.repeat(sums, distinct.counts)
    ends = np.cumsum(sizes)
    marks = [answer[e - n : e].view(np.uint8).reshape(-1, 8).T.tobytes() for e, n in zip(ends, sizes)]
    out = table.select(["block", "bucket", "question", "n"]).append_column("marks", pa.array(marks, pa.binary()))
    known = sums > 0
    ids, place = np.unique(kinds[known], return_inverse=True)
    columns = {
        "block": np.full(len(ids), SUMS),
        "bucket": np.full(len(ids), table.column("bucket")[0].as_py()),
        "question": ids,
        "n": np.bincount(place, minlength=len(ids)),
        "marks": [str(int(total)).encode() for total in np.bincount(place, sums[known], len(ids))],
    }
    extra = pa.table({name: pa.array(values, out.schema.field(name).type) for name, values in columns.items()})
    return pa.concat_tables([out, extra])


def score_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Log10 probability of every text under a unigram model and the attention model.

    Words are runs of non-space characters with A to Z lower-cased, followed by one
    end token.  Documents whose crc32 of the id as text leaves 1 modulo 5 are held
    out; both models learn from all others.  Returns, for each row of ``docs`` (which
    needs ``doc_id`` and ``text``; other columns are ignored), ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``.  A null or empty text is its end token.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    texts = blocks.text_blocks(docs)
    buckets = shuffle_partitions(spark)

    def count(table: pa.Table) -> pa.Table:
        tokens, block = _Tokens(table, shared.value), table.column("block")[0].as_py()
        ids = tokens.subwords()
        seen = np.bincount(np.repeat(np.arange(len(tokens.distinct.keys)), tokens.distinct.counts), ~tokens.held_out[tokens.doc[tokens.distinct.order]], len(tokens.distinct.keys))
        sent = blocks.postings(block, 0, tokens.distinct.keys, (seen.astype(np.uint64) << np.uint64(16)) + ids, buckets, kind=np.uint64)
        lessons = [{"bucket": -1 - block, "block": block, "question": turn, "n": n, "keys": b"", "marks": marks} for turn, n, marks in tokens.lessons(tokens.everywhere(ids))]
        return pa.concat_tables([sent, pa.Table.from_pylist(lessons, sent.schema)])

    answers = blocks.ask(texts.groupBy("block").applyInArrow(count, blocks.POSTING), _totals)
    answers = materialize(answers, scratch_folder(spark, "words"))
    trained = docs.where("crc32(coalesce(cast(doc_id as string), 'None')) % 5 != 1").count()
    sums = answers.where(F.col("block") == SUMS).groupBy("question").agg(F.sum("n").alias("n"), F.sum(F.col("marks").cast("string").cast("long")).alias("total")).toArrow()
    of_ids = np.zeros((2, IDS))  # distinct words and words in all, for each subword id
    of_ids[:, sums.column("question").to_numpy()] = sums.column("n").to_numpy(), sums.column("total").to_numpy()
    classes = _classes(of_ids[1])
    distinct, total = (np.bincount(classes[:END_ID], x[:END_ID], CLASSES) for x in of_ids)
    n, v = int(total.sum()) + trained, int(distinct.sum()) + (trained > 0)
    in_class = np.log10(total + 0.5 * (distinct + 1))
    model = spark.sparkContext.broadcast(fit(answers.where(F.col("block") == LESSONS), classes, total + trained * (np.arange(CLASSES) == END)))

    def score(table: pa.Table, notes: pa.Table) -> pa.Table:
        fitted, tokens = model.value, _Tokens(table, shared.value)
        cuts = blocks.cuts_of(tokens.distinct.keys, buckets, 64)
        counts = np.zeros(len(tokens.distinct.keys), np.uint64)
        for bucket, marks in zip(notes.column("bucket").to_pylist(), notes.column("marks").combine_chunks()):
            counts[cuts[bucket] : cuts[bucket + 1]] = np.ascontiguousarray(np.frombuffer(marks.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
        ids = tokens.subwords()
        own = np.log10(counts + 0.5)
        base, share = tokens.everywhere(own), tokens.everywhere(own - in_class[fitted.classes[ids]])
        sequence, offsets = tokens.sequence(tokens.everywhere(ids))
        logs = np.zeros(len(sequence))
        doc, nth = _pieces(offsets)
        for i in range(0, len(doc), 256):
            windows, at = _windows(sequence, offsets, doc[i : i + 256], nth[i : i + 256])
            logs[at[at >= 0]] = fitted.log_probabilities(fitted.classes[windows])[at >= 0]
        sizes, total = tokens.words.counts(), len(tokens.texts)

        def each(weights: np.ndarray) -> np.ndarray:
            return np.bincount(tokens.doc, weights, total)

        by_class = np.add.reduceat(logs, offsets[:-1]) / np.log(10)
        columns = [
            tokens.table.column("doc_id"),
            pa.array(tokens.held_out),
            pa.array(sizes + 1, pa.int64()),
            pa.array((each(tokens.everywhere(counts > 0)) + (trained > 0)).astype(np.int64)),
            pa.array(each(base) + np.log10(trained + 0.5)),
            pa.array(by_class + each(share)),
        ]
        return pa.table(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "known_log", "score"])

    scored = blocks.beside(texts, answers.where("block >= 0"), score, SCORES)
    base_score = F.col("known_log") - F.col("n_tokens") * float(np.log10(n + 0.5 * (v + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), base_score.alias("base_score"), "score")
