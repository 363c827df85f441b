"""Mine hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Scores are inner products of vectors rounded to integers, so they don't depend
on the order of summation. With each vector its segments' means and deviations
are stored. For two vectors, the products of their means plus or minus the
products of their deviations bound the score. Those bounds are refined by halving
segments, from the whole vector to eighths; only vectors that could still enter
some anchor's result are scored exactly.

Vectors are kept in order of label, so that a search for positives meets few
labels at a time, and a label with many rows spans many tasks. Anchors go to the
tasks in blocks of bounded size. A task returns its best few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiltie.session import saved, ship_package

SEGMENTS = 8
#: Bytes of anchors sent to all tasks at a time.
BLOCK_BYTES = 16 << 20
#: Anchors and rows compared at a time within a task.
TILE = 1024
FOUND = "anchor_id long, slot int, vec_id long, score long"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix, padded with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Mean and deviation (root of the summed squares around the mean) of each segment, side by side."""
    parts = vectors.reshape(len(vectors), SEGMENTS, vectors.shape[1] // SEGMENTS)
    means = parts.mean(axis=2)
    return np.concatenate([means, np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))], axis=1)


def coarser(summary: np.ndarray, size: int) -> np.ndarray:
    """The summaries of segments twice as long; `size` is the length of the given ones."""
    means, deviations = np.split(summary, 2, axis=1)
    left, right = means[:, ::2], means[:, 1::2]
    spread = deviations[:, ::2] ** 2 + deviations[:, 1::2] ** 2 + size * (left - right) ** 2 / 2
    return np.concatenate([(left + right) / 2, np.sqrt(spread)], axis=1)


def bounds(one: np.ndarray, other: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each pair of vectors with these summaries."""
    (means, deviations), (other_means, other_deviations) = np.split(one, 2, axis=1), np.split(other, 2, axis=1)
    centre, reach = size * means @ other_means.T, deviations @ other_deviations.T
    slack = 1e-9 * (np.abs(centre) + reach) + 1e-3
    return centre - reach - slack, centre + reach + slack


def _levels(summary: np.ndarray, width: int) -> list[tuple[int, np.ndarray]]:
    """Segment length and summaries, from the whole vector down."""
    out = [(width // SEGMENTS, summary)]
    while out[0][1].shape[1] > 2:
        out.insert(0, (out[0][0] * 2, coarser(out[0][1], out[0][0])))
    return out


class Search:
    """The `most` best rows of each of some anchors in one or more ranges of scores."""

    def __init__(self, anchors: pa.Table, width: int, most: int, same: bool):
        self.ids, self.labels = (anchors.column(n).to_numpy() for n in ("vec_id", "label"))
        column = lambda n, wide: _matrix(anchors.column(n).combine_chunks(), wide)
        self.vectors = column("vector", width)
        self.levels = _levels(summaries(self.vectors), width)
        if same:
            self.low, self.high = np.full((len(self.ids), 1), -np.inf), np.full((len(self.ids), 1), np.inf)
        else:
            given = anchors.column("low").combine_chunks().value_lengths().to_numpy()
            slots = int(given.max(initial=1))
            given = np.arange(slots) < given[:, None]
            self.low, self.high = np.where(given, column("low", slots), np.inf), np.where(given, column("high", slots), -np.inf)
        self.width, self.most, self.same = width, most, same
        self.score = np.full((*self.low.shape, most), -np.inf)
        self.found = np.zeros((*self.low.shape, most), dtype=np.int64)
        self.exact = 0

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summary: np.ndarray) -> None:
        """Compare rows, given in order of id, with all anchors."""
        levels = _levels(summary, self.width)
        wanted = np.flatnonzero(np.isin(self.labels, labels)) if self.same else np.arange(len(self.ids))
        for first in range(0, len(wanted), TILE):
            own, rows = wanted[first:first + TILE], np.arange(len(ids))
            least = np.maximum(self.low[own], self.score[own, :, -1]).min(axis=1, keepdims=True)
            most = self.high[own].max(axis=1, keepdims=True)
            for (size, mine), (_, theirs) in zip(self.levels, levels):
                low, high = bounds(mine[own], theirs[rows], size)
                open_ = (high >= least) & (low <= most)
                anchors = open_.any(axis=1)
                own, least, most, rows = own[anchors], least[anchors], most[anchors], rows[open_.any(axis=0)]
                if not len(own) or not len(rows):
                    break
            else:
                self._score(own, ids[rows], labels[rows], vectors[rows])

    def _score(self, own: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.exact += len(own) * len(ids)
        scores = self.vectors[own] @ vectors.T
        scores[((self.labels[own, None] == labels) != self.same) | (self.ids[own, None] == ids)] = -np.inf
        line = np.arange(len(own))
        for slot in range(self.low.shape[1]):
            inside = np.where((scores >= self.low[own, slot, None]) & (scores <= self.high[own, slot, None]), scores, -np.inf)
            best, found = [self.score[own, slot]], [self.found[own, slot]]
            for _ in range(min(self.most, len(ids))):
                top = inside.argmax(axis=1)
                best.append(inside[line, top, None])
                found.append(ids[top, None])
                inside[line, top] = -np.inf
            best, found = np.concatenate(best, axis=1), np.concatenate(found, axis=1)
            order = np.lexsort((found, -best), axis=1)[:, :self.most]
            self.score[own, slot] = np.take_along_axis(best, order, axis=1)
            self.found[own, slot] = np.take_along_axis(found, order, axis=1)

    def result(self) -> pa.RecordBatch:
        anchor, slot, place = np.nonzero(np.isfinite(self.score))
        return pa.record_batch({"anchor_id": pa.array(self.ids[anchor]), "slot": pa.array(slot, pa.int32()),
                                "vec_id": pa.array(self.found[anchor, slot, place]),
                                "score": pa.array(self.score[anchor, slot, place].astype(np.int64))})


def _best(rows: DataFrame, anchors: DataFrame, width: int, most: int, same: bool) -> DataFrame:
    """anchor_id, slot, vec_id, score and rank of the `most` best rows of each anchor and range of scores."""
    blocks = -(-anchors.count() * width * 8 // BLOCK_BYTES) or 1
    parts = None
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()

        def search(batches: Iterator[pa.RecordBatch], own: pa.Table = own) -> Iterator[pa.RecordBatch]:
            found = Search(own, width, most, same)
            for batch in batches:
                order = np.argsort(batch.column("vec_id").to_numpy(), kind="stable") if not same else np.arange(len(batch))
                ids, labels = (batch.column(n).to_numpy()[order] for n in ("vec_id", "label"))
                vectors, summary = _matrix(batch.column("vector"), width)[order], _matrix(batch.column("summary"), 2 * SEGMENTS)[order]
                for k in range(0, len(ids), TILE):
                    part = slice(k, k + TILE)
                    found.add(ids[part], labels[part], vectors[part], summary[part])
            yield found.result()
        found = rows.mapInArrow(search, FOUND)
        parts = found if parts is None else parts.union(found)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows for which `anchors` is true.

    `vectors` has vec_id, label and embedding. An anchor's positives are the
    `positives` best other rows of its label; for each, the `negatives` best rows of
    other labels are returned whose score is between `low` and `high` percent of the
    positive's. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Components are multiplied by `scale` and rounded down; scores
    are exact below 2^53. Rows with a NULL id, label or vector, or with a NULL or
    non-finite component, take no part. Of rows that share a vec_id the one with the
    smallest label, then vector, is used. Shorter vectors count as padded with zeros.
    """
    ship_package(vectors.sparkSession)
    spark = vectors.sparkSession
    clean = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
                            F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", clean))
    width = -(-(usable.agg(F.max(F.size("vector"))).first()[0] or 1) // SEGMENTS) * SEGMENTS

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(_matrix(batch.column("vector"), width) * scale)
            lists = [pa.ListArray.from_arrays(np.arange(len(m) + 1, dtype=np.int32) * m.shape[1], pa.array(m.ravel()))
                     for m in (whole, summaries(whole))]
            yield pa.record_batch([*batch.columns[:3], *lists], names=["vec_id", "label", "anchor", "vector", "summary"])
    one = F.min(F.struct("label", "vector", "anchor")).alias("row")
    rows = usable.groupBy("vec_id").agg(one).select("vec_id", "row.label", "row.anchor", "row.vector").mapInArrow(
        summarised, "vec_id long, label long, anchor boolean, vector array<double>, summary array<double>")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = saved(rows.repartitionByRange(parts, "label", "vec_id").sortWithinPartitions("label", "vec_id"), "vectors")
    chosen = rows.where("anchor").select("vec_id", "label", "vector")
    near = saved(_best(rows, chosen, width, positives, True), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(
        F.struct("rank", (F.col("score") * low / 100).alias("low"), (F.col("score") * high / 100).alias("high")))).alias("near"))
    ranged = chosen.join(scores, "vec_id").select("vec_id", "label", "vector", "near.low", "near.high")
    far = _best(rows, ranged, width, negatives, False)
    return near.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
                       F.col("score").alias("positive_score")).join(far, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
