"""Removal of repeated passages against a plain search over every window."""

from __future__ import annotations

import hashlib
import os
import random
import re

from kiltie.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, window):
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def result(df, window):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
            for r in remove_repeated_passages(df, window).collect()}


def test_made_up_texts(spark):
    rng = random.Random(4)
    passage = [" ".join(rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(n)) for n in (9, 10, 11, 35)]
    fill = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (900, "é x " + passage[3])]
    rows += [(10 + i, f"{fill(rng.randrange(12))} {passage[i % 4]}\n{fill(rng.randrange(12))}") for i in range(40)]
    rows += [(100 + i, passage[3]) for i in range(5)] + [(200, "same " * 60), (201, "same " * 30), (202, passage[2] * 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("text", "doc_id", "1 as start", "2 as parts")
    for window in (10, 11, 2):
        assert result(df.repartition(5), window) == plain(rows, window)


def test_no_rows(spark):
    assert result(spark.createDataFrame([], "doc_id long, text string"), 50) == {}


def test_stored_documents(spark):
    for scale in ("odd", "sf0.001"):
        df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))
        df = df.dropDuplicates(["doc_id"])
        rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
        assert result(df, 50) == plain(rows, 50)
