"""Importance resampling: held-out labels, exact selection and odd rows."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from kiltie.llm.importance_sample import importance_sample, kth_largest


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = F.col("doc_id") % 2 == 0
    got = importance_sample(documents, labels.where(seen)).join(labels.where(~seen), "doc_id").where("toxic = 0")
    share = {r[0]: r[1] for r in got.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert share[1] > 0.98 and share[0] < 0.12


def test_toxic_documents_of_good_quality_are_not_kept(spark):
    rows = [(i, "a b" if i < 60 else "t u") for i in range(120)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(120)], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in importance_sample(df, labels).where("kept").collect()} == set(range(60))


def test_kth_largest(spark):
    rng = random.Random(1)
    values = [rng.choice([rng.gauss(0, 1), 0.5, 1e9 * rng.random()]) for _ in range(9000)]
    df = spark.createDataFrame([(v,) for v in values], "v double").cache()
    for k in (1, 17, 4500, 8999, 9000):
        assert kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, " ", 0)] + [(10 + i, "a b", 0) for i in range(40)] + [(100 + i, "z", 0) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ratio int")
    known = [(10 + i, 1, 0) for i in range(30)] + [(100 + i, 0, None) for i in range(30)]
    labels = spark.createDataFrame(known + [(1, 1, 1), (4, None, 0), (999, 1, 0)], "doc_id long, quality int, toxic int")
    kept = lambda **how: {r.doc_id for r in importance_sample(df, labels, **how).where("kept").collect()}
    assert kept() == {10 + i for i in range(40)}
    assert len(kept(keep=7)) == 7 and kept(keep=7) <= kept()
    assert len(kept(keep=500)) == 80
    assert importance_sample(df, labels.limit(0)).where("kept").count() == 80
    assert importance_sample(df.limit(0), labels).count() == 0
