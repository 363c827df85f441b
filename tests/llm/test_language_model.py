"""Language-model scores: plain word counts, a proper distribution and held-out gain."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kiltie.llm import language_model as L

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows):
    split = {i: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in rows}
    out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in split}
    c = Counter(w for i, own in split.items() if not out[i] for w in own)
    size = math.log10(sum(c.values()) + 0.1 * (len(c) + 1))
    return {i: (out[i], len(own), sum(c[w] > 0 for w in own), sum(c.values()),
                sum(math.log10(c[w] + 0.1) - size for w in own)) for i, own in split.items()}


@pytest.mark.parametrize("frequent", [50, L.FREQUENT])
def test_stored_documents(spark, monkeypatch, frequent):
    monkeypatch.setattr(L, "FREQUENT", frequent)
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).dropDuplicates(["doc_id"])
    df = df.withColumn("word", F.lit(1))
    expected = plain([(r.doc_id, r.text) for r in df.collect()])
    got = L.score_texts(df, L.every_tenth()).collect()
    assert len(got) == len(expected)
    for r in got:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == expected[r.doc_id][:4]
        assert r.base_score == pytest.approx(expected[r.doc_id][4])
    new = [r for r in got if r.held_out]
    assert sum(r.score for r in new) > 0.99 * sum(r.base_score for r in new)


def test_classes_are_a_distribution():
    """After any words, the probabilities of all classes sum to one."""
    rng = np.random.default_rng(1)
    classes = np.arange(L.ENDINGS) % L.CLASSES
    model = L.Model(classes, rng.normal(size=(L.FEATURES * L.ROWS, L.CLASSES)).astype(np.float32))
    for _, row, ids in L.tokens(pa.array(["some words here"])):
        total = 0
        for last in range(L.CLASSES):
            ids[2] = last
            total += 10 ** model.log_class(row, ids)[2]
        assert total == pytest.approx(1, abs=1e-4)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert L.score_texts(none, L.every_tenth()).count() == 0


def test_words_after_a_context_are_a_distribution(spark):
    """Within each class the shares, moved by the weights, sum to one, and features are as frequent as wanted."""
    rng = np.random.default_rng(2)
    classes = rng.integers(0, 3, L.ENDINGS)
    words = {int(w): int(c) for w, c in zip(rng.integers(1 << 40, 1 << 60, 60), rng.integers(1, 30, 60))}
    of = {w: int(classes[w % L.ENDINGS]) for w in words}
    sizes = np.full(L.CLASSES, 1.0)
    for k in range(3):
        sizes[k] = sum(c for w, c in words.items() if of[w] == k) + L.SMOOTH * (sum(of[w] == k for w in words) + 1)
    seen = [(int(rng.integers(5)), list(words)[int(rng.integers(60) ** 2 / 60)]) for _ in range(400)]
    rows = [(True, c, w) for c, w in seen] + [(False, 1, list(words)[0])] * 9
    tables = L.context_weights(spark.createDataFrame(rows, "learn boolean, context long, word long"),
                               spark.createDataFrame(list(words.items()), "word long, c long"), classes, sizes)
    weights = {(r[0], r[1]): r[2] for table in tables for r in table.collect()}
    n, every = Counter(seen), Counter((c, of[w]) for c, w in seen)
    for (context, k), count in every.items():
        rest = weights.get((context, k), 0.0)
        share = {w: (c + L.SMOOTH) / sizes[k] * 10 ** (rest + weights.get((context, w), 0.0)) for w, c in words.items() if of[w] == k}
        assert sum(share.values()) + L.SMOOTH / sizes[k] * 10 ** rest == pytest.approx(1)
        for w in share:
            if n[context, w] >= 2:
                assert share[w] == pytest.approx((n[context, w] - L.DISCOUNT) / count)


def test_every_context_counts(spark):
    """After any two words, and at the start of a text, words that followed there are likelier than others."""
    word = lambda kind, i: f"{kind}{i % 40}on"
    rows = [(n * 40 + i, f"{word('a', i)} {word('b', i)} {word('c', i)}") for n in range(5) for i in range(40)]
    for i in range(40):
        rows += [(1000 + i, f"{word('a', i)} {word('b', i)} {word('c', i)}"), (2000 + i, f"{word('a', i)} {word('b', i)} {word('c', i + 1)}"),
                 (3000 + i, f"{word('a', i)} {word('b', i)}"), (4000 + i, f"{word('a', i)} {word('b', i + 1)}")]
    score = {r.doc_id: r.score for r in L.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 1000).collect()}
    for i in range(40):
        assert score[1000 + i] > score[2000 + i] + 1
        assert score[3000 + i] > score[4000 + i] + 1


def test_groups_and_joins_agree(spark, monkeypatch):
    """Scores do not depend on how contexts are grouped, nor on which are left to joins."""
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"w{k}" for k in (rng.random(rng.integers(0, 60)) ** 3 * 60).astype(int))) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3, "doc_id")
    scores = lambda: {r.doc_id: r.score for r in L.score_texts(df, L.every_tenth()).collect()}
    expected = scores()
    for name, value in {"GROUP": 1000, "PACK": 500, "HEAVY": 100, "FREQUENT": 10}.items():
        monkeypatch.setattr(L, name, value)
    assert len(L._heavy(df.withColumn("learn", F.lit(True)), 10_000)) > 1
    assert scores() == pytest.approx(expected, rel=1e-5)


def test_sums_of_many_arrays(spark):
    from kiltie.llm.hashed_grams import summed
    rows = spark.range(0, 700, 1, 300).select("id").mapInArrow(lambda batches: (pa.record_batch({"values": pa.array(
        [np.array([i, 1.0]).tobytes() for i in b.column("id").to_pylist()], pa.binary())}) for b in batches), "values binary")
    assert summed(rows).tolist() == [700 * 699 / 2, 700] and summed(rows.limit(0)) is None


def test_held_out_gain(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    mean = lambda c: F.sum(c) / F.sum("n_tokens")
    score, base = L.score_texts(df, L.every_tenth()).where("held_out").agg(mean("score"), mean("base_score")).first()
    assert score > base + 0.7 and score > -3.54
