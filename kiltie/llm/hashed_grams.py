"""Words, word pairs and word endings of texts as hashed buckets, and sums of arrays over tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiltie.llm.words import Windows, texts

BITS = 15
#: Buckets of single words, then as many of pairs, then as many of endings.
KINDS = 3
BUCKETS = KINDS << BITS


def grams(column: pa.Array) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """Rows of a block, and the row (from 0) and bucket of each of their words, word pairs and endings."""
    shift = np.uint64(64 - BITS)
    for words in texts(column, lower=True):
        hashes, text = words.hashes(), words.text - words.rows.start
        pairs = (Windows(hashes).of(2) >> shift).astype(np.int64) + (1 << BITS)
        inside = text[:len(pairs)] == text[1:len(pairs) + 1]
        endings = (words.byte(2).astype(np.int64) << 8 | words.byte(1)) % (1 << BITS) + (2 << BITS)
        yield (words.rows, np.concatenate([text, text[:len(pairs)][inside], text]),
               np.concatenate([(hashes >> shift).astype(np.int64), pairs[inside], endings]))


#: Arrays that one task, and in the end the driver, adds up at most.
FAN_IN = 16


def summed(rows: DataFrame) -> np.ndarray | None:
    """The sum of all arrays of doubles in the binary column `values`, or None without rows.

    Arrays are added in levels. Each task of a level takes the sums of a fixed
    number of tasks of the one before, however many there are in all, and adds them
    as they arrive, so it holds two arrays at a time.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column("values"):
                own = np.frombuffer(value.as_py())
                total = own.copy() if total is None else total + own
        if total is not None:
            yield pa.record_batch({"values": pa.array([total.tobytes()], pa.binary())})
    tasks = rows.rdd.getNumPartitions()
    rows = rows.select("values").mapInArrow(add, "values binary")
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        rows = rows.withColumn("from", F.spark_partition_id()).repartitionById(
            tasks, F.col("from") % tasks).select("values").mapInArrow(add, "values binary")
    parts = [np.frombuffer(r[0]) for r in rows.collect()]
    return np.sum(parts, axis=0) if parts else None


def labelled_sample(labels: DataFrame, most: int) -> DataFrame:
    """About `most` rows of `labels`, never over twice as many, chosen by a hash of doc_id."""
    labels = labels.where("doc_id is not null and quality is not null").select(
        "doc_id", F.col("quality"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    every = max(1, -(-labels.count() // most))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).limit(2 * most)
