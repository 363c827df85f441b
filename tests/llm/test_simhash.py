"""SimHash near duplicates against fingerprints and links found one pair at a time."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import xxhash

from kiltie.llm import simhash
from kiltie.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def plain(rows, size=3, bits=2):
    prints = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids = sorted(prints)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:] if (prints[a] ^ prints[b]).bit_count() <= bits]
    found = roots(ids, links)
    return {i: (f"{prints[i]:016x}", found[i]) for i in ids}


def result(df, **how):
    return {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(df, **how).collect()}


def test_made_up_texts(spark):
    rng = random.Random(1)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    rows = [(5, None), (3, ""), (8, " \n"), (9, "One"), (10, "one"), (11, "one two"), (12, "ONE  Two"), (13, "Ä b c d")]
    for i in range(60):
        words = list(base)
        words[rng.randrange(400)] = f"x{i}"
        rows.append((100 + i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as print", "text as root")
    assert result(df) == plain(rows)
    assert result(df.limit(0)) == {}


def test_stored_documents(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    df = df.dropDuplicates(["doc_id"])
    assert result(df) == plain([(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()])


def test_tree_loses_no_close_pair():
    """Random and clustered fingerprints, dealt to many shards and linked inside them."""
    rng = np.random.default_rng(3)
    points = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 3000), dtype=np.uint64)
    points = np.unique(np.concatenate([points, points ^ flips[0], points ^ flips[0] ^ flips[1]]))
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    expected = roots(range(len(points)), np.argwhere(np.triu(near, 1)).tolist())
    tree = simhash.fit_tree(points[::7], 6, 2)
    where = {p: i for i, p in enumerate(points.tolist())}
    links, shards = [], 0
    for _, shard in simhash._deal(tree, points, 2):
        shards += 1
        links += [(where[a], where[b]) for a, b in
                  zip(shard.tolist(), shard[simhash.link_shard(shard, 2)].tolist())]
    assert shards > 16
    assert roots(range(len(points)), links) == expected


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (None, 3)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    df = spark.createDataFrame(links, "a long, b long")
    real = [(a, b) for a, b in links if a is not None and a != b]
    expected = roots({n for link in real for n in link}, real)
    got = {r.node: r.root for r in connected_components(df).collect()}
    assert all(got.get(n, n) == root for n, root in expected.items())
    assert set(got) <= set(expected)
