"""Hard negatives against a comparison of all pairs, and the bounds behind them."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiltie.llm import hard_negatives as H


def plain(rows, every, positives=5, negatives=3):
    rows = {i: (label, [math.floor(x * 256) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in rows if i % every == 0):
        scores = sorted((-sum(x * y for x, y in zip(rows[a][1], v)), i) for i, (_, v) in rows.items() if i != a)
        near = [(-s, i) for s, i in scores if rows[i][0] == rows[a][0]][:positives]
        for high, p in near:
            fit = [(-s, i) for s, i in scores if rows[i][0] != rows[a][0] and 50 * high <= -100 * s <= 95 * high][:negatives]
            out |= {(a, p, k, i, high, s) for k, (s, i) in enumerate(fit, 1)}
    return out


SCHEMA = "vec_id long, label int, embedding array<float>"


@pytest.mark.parametrize("block", [H.BLOCK_BYTES, 2000])
def test_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(H, "BLOCK_BYTES", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 11))
    rows = [(i, int(k := rng.integers(4)), [float(np.float32(x)) for x in (centres[k] + rng.normal(size=11)) * rng.choice([0.1, 1])])
            for i in range(-20, 400)]
    rows += [(1000 + i, 2, rows[7][2]) for i in range(12)]  # ties
    rows += [(2000, None, [1.0] * 11), (2010, 1, None), (2020, 1, [None] + [1.0] * 10), (2030, 1, [math.inf] * 11),
             (2040, 1, [math.nan] * 11), (None, 1, [1.0] * 11), (2050, 9, [1.0] * 11), (2060, 1, []), (2070, 2, [1.0, 2.0])]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as anchor", "'x' as vector")
    got = [tuple(r) for r in H.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 10)


def test_few_rows(spark):
    df = spark.createDataFrame([(0, 1, [1.0]), (0, 2, [2.0]), (1, 1, [1.0]), (2, 2, [0.75])], SCHEMA)
    rows = lambda d: [tuple(r) for r in H.hard_negatives(d, F.col("vec_id") == 0).collect()]
    assert rows(df) == [(0, 1, 1, 2, 65536, 49152)] and rows(df.limit(0)) == []


def test_bounds_hold_and_rule_out():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(300, 64)) * rng.choice([1, 5, 200], size=(300, 1)) + rng.normal(size=(300, 1)) * 50)
    scores, widths = vectors @ vectors.T, []
    for size, level in H._levels(H.summaries(vectors), 64):
        low, high = H.bounds(level, level, size)
        assert (low <= scores).all() and (scores <= high).all()
        widths.append((high - low).mean())
    assert len(widths) == 4 and widths == sorted(widths, reverse=True)


def test_far_vectors_are_not_scored():
    import pyarrow as pa
    rng = np.random.default_rng(3)
    near, far = rng.normal(size=(100, 64)) + 100, rng.normal(size=(900, 64))
    table = pa.table({"vec_id": np.arange(10), "label": np.zeros(10, int), "vector": list(near[:10])})
    search = H.Search(table, 64, 5, True)
    for part in (near, far):
        search.add(np.arange(len(part)) + 1000, np.zeros(len(part), int), part, H.summaries(part))
    assert search.exact == 10 * len(near)


def test_stored_vectors(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet"))
    got = {tuple(r) for r in H.hard_negatives(df, F.col("vec_id") % 50 == 0).collect()}
    assert got == plain([(r.vec_id, r.label, r.embedding) for r in df.collect()], 50)
