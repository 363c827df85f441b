"""Stages of the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline as P
from kiltie.llm.source_mixing import TARGETS
from kiltie.session import checkpoint_dir, saved


def test_mixed_corpus_meets_the_targets(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    got = P.mix(spark, documents, folder).cache()
    assert got.where("copies = 0").isEmpty()
    assert got.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copies").alias("copies")).where("n <> copies").isEmpty()
    total = got.agg(F.sum("n_tokens")).first()[0]
    for domain, wanted in TARGETS.items():
        have = got.agg(F.sum(F.col("n_tokens") * F.col(f"p_{domain}"))).first()[0] / total
        assert abs(have - wanted) < 0.02


def test_null_and_repeated_ids_in_all_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    stored = spark.read.parquet(f"{folder}/documents.parquet")
    nameless = stored.where("doc_id % 4 = 1").withColumn("doc_id", F.lit(None).cast("long"))
    docs = stored.where("doc_id % 4 <> 1").union(stored.where("doc_id % 4 = 2")).union(nameless)
    seen = {}
    for name, stage in P.STAGES:
        docs = saved(stage(spark, docs, folder), name)
        seen[name] = {(r.doc_id, r.text): r.n for r in docs.groupBy("doc_id", "text").agg(F.count("*").alias("n")).collect()}
        assert sum(i is None for i, _ in seen[name]) > 0.15 * len(seen[name]), name
    assert any(n == 2 for n in seen["quality"].values())
    assert set(seen["near_duplicates"].values()) == set(seen["secrets"].values()) == {1}
    assert docs.groupBy("doc_id", "text").agg(F.count("*").alias("n"), F.max("copies").alias("copies")).where(
        "n <> copies").isEmpty()


def test_columns_that_clash(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    stored = spark.read.parquet(f"{folder}/documents.parquet")
    taken = {"copies": 7, "rate": 0.5, "copy": "x", "n_tokens": None, "_row": 1, "p_clean": 2, "spans": 3, "_Known": 4, "kept": False}
    docs = {"plain": stored, "clash": stored.withColumns({n: F.lit(v).cast("string") for n, v in taken.items()})}
    for name, stage in P.STAGES:
        docs = {k: saved(stage(spark, d, folder), name) for k, d in docs.items()}
        kept = [sorted((r.doc_id, r.text) for r in d.select("doc_id", "text").collect()) for d in docs.values()]
        assert kept[0] == kept[1] and kept[0], name
        if name != "mixing":
            assert docs["plain"].columns == stored.columns and docs["clash"].columns == stored.columns + list(taken)
    assert docs["clash"].select(*taken).distinct().collect() == [
        tuple(None if v is None else str(v).lower() if v is False else str(v) for v in taken.values())]


def test_only_the_result_is_left(spark):
    folder = checkpoint_dir(spark)
    before = set(os.listdir(folder))
    got = P.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    left = [n for n in set(os.listdir(folder)) - before if n.startswith(tuple(n for n, _ in P.STAGES) + ("numbered",))]
    assert got.count() > 0 and len(left) == 1 and left[0].startswith("mixing")
