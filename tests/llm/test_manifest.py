"""The manifest against a plain recursive tree, for groups of many sizes and odd rows."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from kiltie.llm import manifest as M


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(leaves):
    """The top and each leaf's siblings (digests before, after) by level."""
    nodes, at, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, k in enumerate(at):
            first = k - k % 8
            proofs[i].append(("".join(nodes[first:k]), "".join(nodes[k + 1:first + 8])))
            at[i] = k // 8
        nodes = [sha(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops, own = [], {}
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        digests = [leaf(r) for r in ordered]
        top, proofs = tree(digests)
        tops.append(top)
        own[name] = (ordered, digests, proofs)
    root, above = tree(tops)
    return sorted((str(r[0]), d, top, root, sha(*[a + b for a, b in p + up])) for name, top, up in zip(names, tops, above)
                  for r, d, p in zip(*own[name]))


def rows_of(sizes, rng):
    out, number = [], 0
    for group, size in sizes.items():
        for _ in range(size):
            number += rng.randrange(1, 4)
            out.append((number, rng.choice(["a", "", None]), group, rng.choice([None, 7]), rng.choice(["É:1 X", "", None, "b-"])))
    rng.shuffle(out)
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def test_trees_of_many_sizes(spark):
    rng = random.Random(3)
    rows = rows_of({None: 1, "": 8, "de": 9, "en": 64, "É": 65, "fr": 520, "x": 7, "y": 2, "z": 1, "zz": 3}, rng)
    rows += [rows[0], rows[0], (None, None, None, None, None), (None, "b", "en", 1, "t"), (rows[5][0], "twice", rows[5][2], 0, "t")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("received", F.struct(*M.FIELDS))
    got = M.verify_copies(df.selectExpr("*", "1 as leaf", "2 as tree", "3 as low")).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_and_missing_copies(spark):
    rows = rows_of({"de": 30, "en": 100}, random.Random(4))
    changed = F.struct("doc_id", "source", "lang", "n_chars", F.concat(F.coalesce("text", F.lit("")), F.lit(" ")).alias("text"))
    copy = F.when(F.col("doc_id") % 3 == 0, changed).when(F.col("doc_id") % 3 == 1, F.struct(*M.FIELDS))
    got = M.verify_copies(spark.createDataFrame(rows, SCHEMA).withColumn("received", copy)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.verified == (r.doc_id % 3 == 1) and (r.folded_root is None) == (r.doc_id % 3 == 2)


def test_one_row_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a", "en", 1, "t")], SCHEMA)
    only = M.dataset_manifest(df).first()
    assert only.leaf == only.subroot == only.root and only.siblings == []
    assert M.dataset_manifest(df.limit(0)).count() == 0
