"""Benchmark leaks: alignment against a plain table, planted copies and odd rows."""

from __future__ import annotations

import os
import random

from kiltie.llm import decontaminate as D


def plain(item, passage):
    table = [[0.0] * (len(passage) + 1)]
    for w in item:
        row = [0.0]
        for k, p in enumerate(passage):
            row.append(max(0, table[-1][k] + (1 if w == p else -D.GAP), table[-1][k + 1] - D.GAP, row[-1] - D.GAP))
        table.append(row)
    return max(map(max, table))


def test_alignment():
    rng = random.Random(1)
    for _ in range(300):
        item = [rng.choice("abcdef") for _ in range(rng.randrange(1, 15))]
        passage = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 40))]
        score, first, last = D.align(item, passage)
        assert abs(score - plain(item, passage)) < 1e-9
        assert abs(plain(item, passage[first:last]) - score) < 1e-9


def test_edited_copies(spark):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.randrange(15, 50)))) for i in range(30)]
    rows, planted = [], set()
    for i in range(300):
        text = [word() for _ in range(rng.randrange(5, 300))]
        if i % 3 == 0:
            item, own = items[i % 30]
            own = own.split()
            for k in rng.sample(range(len(own)), len(own) // 6):
                own[k] = rng.choice([word(), own[k] + " " + word(), ""])
            at = rng.randrange(len(text))
            text[at:at] = " ".join(own).upper().split() if i % 2 else own
            planted.add((i, item))
        rows.append((i, " ".join(text)))
    rows += [(1000, None), (1001, ""), (1002, "two words")]
    items += [(100, None), (101, "two words"), (102, ""), (None, "a b c d")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as run")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = D.benchmark_leaks(df, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert {r.doc_id for r in D.without_leaks(df, benchmark).collect()} == {i for i, _ in rows} - {i for i, _ in planted}
    assert D.benchmark_leaks(df.limit(0), benchmark).count() == 0 == D.benchmark_leaks(df, benchmark.limit(0)).count()


def test_a_shared_phrase_is_no_seed(spark):
    rng = random.Random(3)
    phrase = "which of the following is true".split()
    text = lambda name, n: " ".join(phrase + [f"{name}{rng.randrange(10**6)}" for _ in range(n)])
    items = [(i, text("item", 6 + i % 30)) for i in range(300)]
    rows = [(i, text("doc", 40)) for i in range(300)]
    kept = items[29][1].split()
    edited = kept[:6] + [w if k % 5 else "other" for k, w in enumerate(kept[6:], 1)]
    rows += [(1000 + i, f"a{i} {' '.join(kept)} b{i}") for i in range(50)]
    rows += [(2000 + i, f"a{i} {' '.join(edited)} b{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    near = {(r.doc_id, r.item_id) for r in D.candidates(df, benchmark, 0.7).collect()}
    assert near == {(i, 29) for i, _ in rows[300:]}
    assert {(r.doc_id, r.item_id) for r in D.benchmark_leaks(df, benchmark).collect()} == near


def test_seeds_keep_every_copy_with_changed_words():
    rng = random.Random(4)
    for _ in range(3000):
        length = rng.randrange(3, 45)
        size = D.SIZES[length >= D.SHORT]
        copy = [k if rng.random() > 0.15 else None for k in range(length)]
        shared = [k for k in range(length - size + 1) if None not in copy[k:k + size]]
        score = D.align(list(map(str, range(length))), list(map(str, copy)))[0] / length
        often = [rng.choice([1, 5, 1000]) for _ in range(length - size + 1)]
        seeds = D.rare_runs(often, list(range(length - size + 1)), size, length, 0.7)
        assert score < 0.7 or set(seeds) & set(shared), (length, copy)


def test_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    spaced = lambda t: f" {' '.join(t.lower().split())} "
    texts = {r.doc_id: spaced(r.text) for r in documents.collect()}
    exact = {(d, r.item_id) for r in benchmark.collect() for d, t in texts.items() if spaced(r.text) in t}
    found = {(r.doc_id, r.item_id) for r in D.benchmark_leaks(documents, benchmark).collect()}
    assert exact and exact <= found and len(found) <= 1.3 * len(exact) + 3
