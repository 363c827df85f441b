"""Domain posteriors on held-out labels, and rates against a plain solver."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from kiltie.llm import source_mixing as M


def test_held_out_labels_and_totals(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = F.col("doc_id") % 2 == 0
    got = M.mix_sources(documents, labels.where(seen)).cache()
    share = {r[0]: r[1] for r in got.join(labels.where(~seen), "doc_id").groupBy("toxic").agg(
        F.avg((F.col("p_toxic") > 0.5).cast("int"))).collect()}
    assert share[1] > 0.6 and share[0] < 0.03
    total = got.agg(F.sum("n_tokens")).first()[0]
    for domain, wanted in M.TARGETS.items():
        have = got.agg(F.sum(F.col("n_tokens") * F.col("rate") * F.col(f"p_{domain}"))).first()[0] / total
        assert abs(have - wanted) < 0.004
    copies = got.agg(F.sum(F.col("copies") * F.col("n_tokens"))).first()[0] / total
    assert abs(copies - 1) < 0.03


def _rows(spark):
    rng = np.random.default_rng(2)
    shares = rng.dirichlet([0.3, 0.2, 0.1], 400)
    tokens = rng.integers(0, 900, 400)
    return shares, tokens / tokens.sum(), spark.createDataFrame(
        [(int(t), *map(float, p)) for t, p in zip(tokens, shares)],
        "n_tokens long, p_clean double, p_low_quality double, p_toxic double").cache()


TARGETS = ({"clean": 1, "low_quality": 1, "toxic": 1}, {"clean": 0.9, "low_quality": 0.1})


def _shares(targets):
    wanted = np.array([targets.get(d, 0) for d in M.DOMAINS], dtype=float)
    return wanted / wanted.sum()


def test_rates_meet_the_targets(spark):
    shares, weight, df = _rows(spark)
    for targets in TARGETS:
        rate = np.array([r.rate for r in M.with_rates(df, M.fit_rates(df, targets, within=1e-5)).collect()])
        miss = (rate * weight) @ shares - _shares(targets)
        assert rate.min() >= 0 and np.abs(miss).max() < 0.02


def test_rates_equal_plain_least_squares(spark):
    """Coordinate descent gives the same rates: each in turn is set to its best value, the others held."""
    shares, weight, df = _rows(spark)
    size, even = weight @ shares + M.SMALL, 0.1
    for targets in TARGETS:
        got = M.with_rates(df, M.fit_rates(df, targets, within=1e-8, even=even), even)
        best, miss = np.ones(len(shares)), weight @ shares - _shares(targets)
        for _ in range(200):
            for i in np.flatnonzero(weight):
                slope = shares[i] @ (miss / size) + even * (best[i] - 1)
                new = max(0.0, best[i] - slope / (weight[i] * shares[i] @ (shares[i] / size) + even))
                miss += weight[i] * (new - best[i]) * shares[i]
                best[i] = new
        assert np.abs(np.array([r.rate for r in got.collect()]) - best)[weight > 0].max() < 1e-4
    assert best.min() == 0


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "a", 0), (3, "a", 0)], "doc_id long, text string, rate int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.n_tokens for r in M.mix_sources(df, labels).orderBy("doc_id").collect()] == [0, 0, 1, 1]
    assert M.mix_sources(df.limit(0), labels).count() == 0
