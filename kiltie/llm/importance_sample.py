"""Select documents like a target corpus by importance resampling.

Two generative models over hashed words, word pairs and endings are counted: one of all
documents, one of labelled good ones. The log ratio of the two, averaged over a
text's n-grams, is its importance weight. Adding Gumbel noise to the log weights
and keeping the k largest draws k documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiltie.llm.hashed_grams import BITS, BUCKETS, KINDS, grams, labelled_sample, summed
from kiltie.session import saved, ship_package


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, BUCKETS))
    for batch in batches:
        target = batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
        for rows, text, bucket in grams(batch.column("text")):
            total[0] += np.bincount(bucket, minlength=BUCKETS)
            total[1] += np.bincount(bucket[target[rows.start + text]], minlength=BUCKETS)
    yield pa.record_batch({"values": pa.array([total.tobytes()], pa.binary())})


def log_ratio(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of target over raw probability of each bucket, with one added to every count."""
    def log_share(counts: np.ndarray) -> np.ndarray:
        kinds = counts.reshape(KINDS, 1 << BITS) + 1
        return np.log(kinds / kinds.sum(axis=1, keepdims=True)).ravel()
    return log_share(target) - log_share(raw)


def _weights(ratio: np.ndarray, ids: Sequence[str]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text, bucket in grams(batch.column("text")):
                count = np.bincount(text, minlength=len(rows))
                total = np.bincount(text, weights=ratio[bucket], minlength=len(rows))
                yield pa.record_batch({n: batch.column(n)[rows.start:rows.stop] for n in ids} | {
                    "ratio": pa.array(total / np.maximum(count, 1), mask=count == 0)})
    return read


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a finite double column, found by narrowing a histogram."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while high > low:
        step = (high - low) / 1024
        inside = rows.where(F.col(column).between(low, high))
        if step <= 0 or inside.count() <= 2000:
            return sorted((r[0] for r in inside.select(column).collect()), reverse=True)[k - above - 1]
        bin_of = F.least(F.floor((F.col(column) - low) / step), F.lit(1023))
        found = sorted(inside.groupBy(bin_of.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect(), reverse=True)
        for _, n, low, high in found:
            if above + n >= k:
                break
            above += n
    return low


def _bar(known: list[tuple[float, bool]], loss: float) -> float:
    """The ratio that separates good from other texts best, if a lost good one costs `loss` times more."""
    known = sorted(known)
    good = np.array([g for _, g in known], dtype=float)
    cost = np.concatenate([[0], np.cumsum(good * loss - (1 - good))])
    best = int(np.argmin(cost))
    return known[best][0] if best < len(known) else np.inf


def importance_sample(documents: DataFrame, labels: DataFrame, keep: int | None = None, sample: int = 20_000,
                      scale: float = 300.0, loss: float = 5.0, ids: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Each document's importance ratio and whether it was drawn.

    At most twice `sample` labelled rows are used. The target model is counted on
    half of them, those of quality 1 that are not toxic; the raw model on all
    documents. `keep` is the number drawn; if it is None, it is the number of
    documents whose ratio reaches the bar that separates the other half best, a
    lost good one weighing `loss` times a junk or toxic one. `scale` turns the mean
    ratio into a log weight, as if every text had that many n-grams, so long texts
    are not favoured.

    Returns the columns `ids`, ratio, log_weight and kept. `ids` are long columns,
    doc_id first; more of them tell rows with a NULL or repeated doc_id apart. Texts
    without words have a NULL ratio and are not kept. Noise comes from a hash of the
    first id that is not NULL, so a run can be repeated. Without labelled good rows every text with words is kept.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(*ids, "text")
    known = saved(labelled_sample(labels, sample).withColumn(
        "judge", F.pmod(F.xxhash64("doc_id", F.lit("judge")), F.lit(2)) == 0), "labelled")
    target = known.where("quality = 1 and toxic = 0 and not judge").select("doc_id", F.lit(True).alias("target")).distinct()
    marked = documents.join(F.broadcast(target), "doc_id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))
    totals = summed(marked.mapInArrow(_counts, "values binary"))
    raw, good = totals.reshape(2, BUCKETS) if totals is not None else np.zeros((2, BUCKETS))
    ratio = log_ratio(raw, good) if good.any() else np.zeros(BUCKETS)
    scored = documents.mapInArrow(_weights(ratio, ids), "".join(f"{n} long, " for n in ids) + "ratio double")
    uniform = (F.pmod(F.xxhash64(F.coalesce(*ids), F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = saved(scored.withColumn("log_weight", F.col("ratio") * scale - F.log(-F.log(uniform))), "weights")
    drawable = scored.where("ratio is not null")
    if keep is None:
        rows = drawable.join(F.broadcast(known.where("judge")), "doc_id").select(
            "ratio", F.expr("quality = 1 and toxic = 0").alias("good")).collect()
        keep = drawable.where(F.col("ratio") >= F.lit(float(_bar([tuple(r) for r in rows], loss)))).count() \
            if good.any() else drawable.count()
    keep = min(keep, drawable.count())
    least = kth_largest(drawable, "log_weight", keep) if keep else np.inf
    return scored.withColumn("kept", F.coalesce(F.col("log_weight") >= F.lit(float(least)), F.lit(False)))
