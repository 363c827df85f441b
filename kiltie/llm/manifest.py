"""A Merkle manifest of a dataset: one root digest, and for each row the proof that it is part of it.

The rows of a group are the leaves of a tree, in order. Every eight consecutive
nodes make a parent, level by level, until one node is left; these in turn are
the leaves of the tree above all groups. A node is labelled with the interval of
leaf ranks that it covers. So its parent is the node one level up whose interval
holds its own, found by a join within buckets of that level's width, and its
siblings are what the parent's interval holds besides.

A parent has at most eight children, so no task gathers more than that, however
large a group is. Only the leaves are as many as the rows; each level has an
eighth of the nodes of the one below.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiltie.plans.sequences import running_totals
from kiltie.session import saved

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Whether a node covers all leaves of its tree.
WHOLE = "low = 0 and high = size"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and the value, or `-` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(digest: Column, siblings: Column) -> Column:
    """The root that a leaf's digest leads to beside its `siblings`."""
    return F.aggregate(siblings, digest, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def _digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _beside(own: Column, children: Column) -> Column:
    """Digests of the parts of a parent's interval that lie before and after `own`."""
    return F.struct(_digests(F.filter(children, lambda c: c["high"] <= own["low"])).alias("before"),
                    _digests(F.filter(children, lambda c: c["low"] >= own["high"])).alias("after"))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes of a level: the bucket of each, its interval, its digest and its children in order."""
    child = F.struct("low", "high", "digest", "item")
    rows = nodes.groupBy("tree", "size", F.floor(F.col("low") / width).alias("bucket")).agg(
        F.array_sort(F.collect_list(child)).alias("children"))
    only = F.get("children", F.lit(0))
    return rows.select("tree", "size", "bucket", only["low"].alias("low"),
                       F.element_at("children", -1)["high"].alias("high"),
                       F.when(F.col("size") == 1, only["digest"]).otherwise(F.sha2(_digests(F.col("children")), 256))
                       .alias("digest"), "children")


def _grown(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of each level above `leaves` (tree, place, digest, item), and the top of each tree.

    Leaves are ordered by place; equal places by digest. A tree of one leaf has
    that leaf as its top.
    """
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    most = sizes.agg(F.max("size")).first()[0] or 0
    nodes = running_totals(leaves, "tree", ["place", "digest"], []).join(sizes, "tree").select(
        "tree", "size", (F.col("rank") - 1).alias("low"), F.col("rank").alias("high"), "digest", "item")
    levels: list[DataFrame] = []
    while not levels or FAN_OUT ** len(levels) < most:
        levels.append(saved(_parents(nodes, FAN_OUT ** (len(levels) + 1)), "nodes"))
        nodes = levels[-1].where(f"not ({WHOLE})").withColumn("item", F.lit(None).cast("int"))
    tops = reduce(DataFrame.union, [level.where(WHOLE).select("tree", "digest") for level in levels])
    return levels, tops


def _proved(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """digest and item of each leaf, the siblings on its way to the root, subroot and root.

    `tops` has, per tree, subroot, root and `above`: the siblings above its top.
    Each level gets its ancestors from the one above it, which has an eighth of the
    rows, so leaves themselves are never joined.
    """
    known = None
    for k in range(len(levels) - 1, -1, -1):
        own = levels[k]
        rows = own.where(WHOLE).join(tops, "tree").select(*own.columns, "above", "subroot", "root")
        if known is not None:
            parent = known.select(*[F.col(c).alias(f"parent_{c}") for c in ("tree", "bucket", "low", "high", "children", "above")],
                                  "subroot", "root")
            inside = ((F.col("tree") == F.col("parent_tree"))
                      & (F.floor(F.col("low") / FAN_OUT ** (k + 2)) == F.col("parent_bucket"))
                      & (F.col("parent_low") <= F.col("low")) & (F.col("high") <= F.col("parent_high")))
            beside = _beside(F.struct("low", "high"), F.col("parent_children"))
            rows = rows.union(own.where(f"not ({WHOLE})").join(parent, inside).select(
                *own.columns, F.concat(F.array(beside), "parent_above").alias("above"), "subroot", "root"))
        known = rows
    siblings = lambda c: F.when(F.col("size") == 1, F.col("above")).otherwise(
        F.concat(F.array(_beside(c, F.col("children"))), F.col("above")))
    return known.select("subroot", "root", F.explode(F.transform("children", lambda c: F.struct(
        c["digest"].alias("digest"), c["item"].alias("item"), siblings(c).alias("siblings")))).alias("leaf")).select(
        "leaf.*", "subroot", "root")


def dataset_manifest(documents: DataFrame, group: str = "lang", order: str = "doc_id", fields: Sequence[str] = FIELDS,
                     received: str | None = None) -> DataFrame:
    """The digests of each row, and its siblings on the way to the root.

    Returns the column `order`, leaf (the row's digest over `fields`), subroot (the
    top of its group's tree), root, and siblings: per level from the leaf up, the
    joined digests before and after the node. `received` names a struct column
    with a copy of each row's `fields`; its digest is returned as received_leaf,
    NULL where the struct is.

    Groups are ordered by name, bytewise, NULL first; rows by `order`, NULL first.
    Rows that share a place are ordered by digest, and equal rows are leaves of
    their own. An empty table has no rows here. Other columns are ignored.
    """
    copy = F.lit(None).cast("string") if received is None else F.when(
        F.col(received).isNotNull(), row_digest(*[F.col(received)[f] for f in fields]))
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = saved(documents.select(
        tree.alias("tree"), F.col(order).alias("place"), row_digest(*[F.col(f) for f in fields]).alias("digest"),
        F.struct(F.col(order).alias("place"), copy.alias("received")).alias("item")), "leaves")
    levels, tops = _grown(leaves)
    above, top = _grown(saved(tops.select(
        F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.col("tree").alias("item")), "groups"))
    none = F.array().cast("array<struct<before:string,after:string>>")
    roots = _proved(above, top.select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), none.alias("above")))
    upper = saved(roots.select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "root",
                               F.col("siblings").alias("above")), "roots")
    out = _proved(levels, upper).select(
        F.col("item")["place"].alias(order), F.col("digest").alias("leaf"), "subroot", "root", "siblings",
        F.col("item")["received"].alias("received_leaf"))
    return out if received else out.drop("received_leaf")


def verify_copies(documents: DataFrame, received: str = "received") -> DataFrame:
    """Whether the copy of each row, in the struct column `received`, is the row that the manifest covers.

    Returns doc_id, leaf, subroot, root, proof_sha256 (over all siblings from the
    leaf up, left to right), folded_root (what the copy leads to) and verified. A
    row without a copy has a NULL folded_root and is not verified.
    """
    rows = dataset_manifest(documents, received=received)
    beside = F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")
    return rows.withColumn("folded_root", fold(F.col("received_leaf"), F.col("siblings"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
