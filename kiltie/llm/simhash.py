"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a chosen
point: at most the radius inside, the rest outside. By the triangle inequality
two fingerprints within `max_bits` of each other differ by at most that much in
their distance to the point. So a close pair is split only if its inner member
lies less than `max_bits` from the border, and exactly those members are copied
to the outer side. Every close pair then meets in some leaf, whatever points and
radii were chosen.

The top of the tree is fitted on a bounded sample and deals all fingerprints to
shards; inside its shard each task carries the tree on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiltie.llm.components import connected_components
from kiltie.session import saved, ship_package

SAMPLE = 20_000
SHARD = 16_000
LEAF = 1_024


def fingerprint(text: str | None, shingle: int) -> int:
    """Bits set in more than half the XXH64 hashes of the text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    digests = b"".join([xxhash.xxh64_digest(run, 42) for run in map(b" ".join, runs)])
    bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, 64)
    counts = np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(bits)).tobytes(), "big", signed=True)


def _fingerprints(shingle: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "print": pa.array(prints, pa.int64())})
    return read


def _split(points: np.ndarray, max_bits: int) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """Vantage point, radius, and the members of both sides; None if no radius separates them."""
    for vantage in points[np.linspace(0, len(points) - 1, 4).astype(int)]:
        far = np.bitwise_count(points ^ vantage)
        radius = int(np.sort(far)[(len(far) - 1) // 2])
        inside, outside = far <= radius, far > radius - max_bits
        if max(inside.sum(), outside.sum()) < 0.9 * len(points):
            return int(vantage), radius, inside, outside
    return None


def fit_tree(sample: np.ndarray, levels: int, max_bits: int) -> tuple | None:
    """Nested (vantage, radius, inner, outer) of at most `levels` levels; None is a leaf."""
    found = _split(sample, max_bits) if levels > 0 and len(sample) >= 64 else None
    if not found:
        return None
    vantage, radius, inside, outside = found
    return (vantage, radius, fit_tree(sample[inside], levels - 1, max_bits),
            fit_tree(sample[outside], levels - 1, max_bits))


def _deal(tree: tuple | None, points: np.ndarray, max_bits: int, leaf: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    if tree is None:
        yield leaf, points
        return
    vantage, radius, inner, outer = tree
    far = np.bitwise_count(points ^ np.uint64(vantage))
    yield from _deal(inner, points[far <= radius], max_bits, 2 * leaf)
    yield from _deal(outer, points[far > radius - max_bits], max_bits, 2 * leaf + 1)


def _shards(tree: tuple | None, max_bits: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaf, points in _deal(tree, batch.column("print").to_numpy().view(np.uint64), max_bits):
                yield pa.record_batch({"shard": pa.repeat(pa.scalar(leaf, pa.int64()), len(points)),
                                       "print": pa.array(points.view(np.int64))})
    return read


def _close_pairs(points: np.ndarray, at: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs within `max_bits`, a few rows against a leaf at a time."""
    found = _split(points[at], max_bits) if len(at) > LEAF else None
    if found:
        yield from _close_pairs(points, at[found[2]], max_bits)
        yield from _close_pairs(points, at[found[3]], max_bits)
        return
    for first in range(0, len(at), 256):
        rows = at[first:first + 256]
        near = np.bitwise_count(points[rows][:, None] ^ points[at[first:]][None, :]) <= max_bits
        left, right = np.nonzero(near)
        keep = left < right
        yield rows[left[keep]], at[first:][right[keep]]


def link_shard(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of a shard, the position of one that stands for its group."""
    group = np.arange(len(points))
    for left, right in _close_pairs(points, group.copy(), max_bits):
        while len(left):
            a, b = group[left], group[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(group, shorter := group[group]):
                group = shorter
    return group


def _link(max_bits: int):
    def read(shard: pa.Table) -> pa.Table:
        points = shard.column("print").to_numpy()
        group = link_shard(points.view(np.uint64), max_bits)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": points[linked], "b": points[group[linked]]})
    return read


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Each document's SimHash and the smallest document id it is linked to.

    Documents link where their fingerprints differ in at most `max_bits` of 64
    bits, also through others. Returns doc_id, fingerprint (16 hexadecimal
    digits) and component_id.

    Texts are lower-cased (A-Z) and cut into runs of `shingle` words; a shorter
    text is one run. NULL and blank texts have fingerprint 0 and link like any
    other. `doc_id` must be unique and not NULL; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    prints = saved(documents.select("doc_id", "text").mapInArrow(
        _fingerprints(shingle), "doc_id long, print long"), "fingerprints")
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first_doc")), "distinct")
    count = distinct.count()
    every = max(1, -(-count // SAMPLE))
    sample = distinct.where(F.pmod(F.xxhash64("print"), F.lit(every)) == 0).select("print").limit(2 * SAMPLE)
    points = np.sort(np.array([r[0] for r in sample.collect()], dtype=np.int64)).view(np.uint64)
    levels = int(np.ceil(np.log(max(1, count / SHARD)) / np.log(1 / 0.6)))
    tree = fit_tree(points, levels, max_bits)
    links = (distinct.select("print").mapInArrow(_shards(tree, max_bits), "shard long, print long")
             .groupBy("shard").applyInArrow(_link(max_bits), "a long, b long"))
    roots = connected_components(links)
    rooted = saved(distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_doc", F.coalesce("root", "print").alias("root")), "rooted")
    first = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    components = rooted.join(first, "root").select("print", "component_id")
    return prints.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
