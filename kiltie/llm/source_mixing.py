"""Document rates that bring a corpus to wanted domain shares.

No document belongs wholly to one domain. A softmax classifier, fitted on the
table of labels, gives each document a posterior over domains, and its tokens
count towards every domain by that posterior. Rates say how often each document
is used. They are nonnegative least squares: they minimise the squared misses of
the expected domain token totals, each against the domain's own size, plus a small
weight times the squared distance of the rates from 1. So a target that the
documents can't meet is approached, but never by repeating a few of them without end.

The rates are found by projected gradient steps. A step moves every document's rate
against the misses, by its posterior, and cuts it off at zero. All it needs to know
of other documents is the domain totals, so only those leave the tasks, and the
steps taken so far give back any document's rate from its posterior.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiltie.llm.hashed_grams import BITS, BUCKETS, grams, labelled_sample
from kiltie.session import saved, ship_package

DOMAINS = ("clean", "low_quality", "toxic")
TARGETS = {"clean": 0.97, "low_quality": 0.02, "toxic": 0.01}
#: Weight of even rates against met targets.
EVEN = 1e-4
#: Added to each domain's share when misses are weighed, so that a nearly empty domain doesn't outweigh all others.
SMALL = 0.01


def _present(column: pa.Array) -> Iterator[tuple[range, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of a block, their token counts, and row and bucket of each distinct gram of a text."""
    for rows, text, bucket in grams(column):
        tokens = np.bincount(text[bucket < 1 << BITS], minlength=len(rows))
        found = np.unique(text * BUCKETS + bucket)
        yield rows, tokens, found // BUCKETS, found % BUCKETS


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _, text, bucket in _present(batch.column("text")):
            cuts = np.searchsorted(text, np.arange(len(rows) + 1))
            yield pa.record_batch({
                "domain": batch.column("domain")[rows.start:rows.stop],
                "buckets": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(bucket.astype(np.int32)))})


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _telling(found: np.ndarray, texts: np.ndarray, deviation: float = 4.5) -> np.ndarray:
    """Whether each bucket is in far more texts of some domain than chance would put there.

    `found` counts the texts of each domain that hold a bucket, `texts` all of its texts.
    """
    chance = found.sum(axis=1, keepdims=True) * texts / texts.sum()
    return ((found - chance) / np.sqrt(chance + 0.5)).max(axis=1) > deviation


def _only(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [x[wanted[x]] for x in (np.asarray(b.values) for b in batch.column("buckets"))]
            yield pa.record_batch({"domain": batch.column("domain"), "buckets": pa.array(own, pa.list_(pa.int32()))})
    return pick


def fit_classifier(texts: list[np.ndarray], domains: np.ndarray, epochs: int = 20, batch: int = 128) -> np.ndarray:
    """Softmax weights per bucket and domain; the last row is the bias. Adagrad over small batches."""
    weights = np.zeros((BUCKETS + 1, len(DOMAINS)))
    squares = np.full_like(weights, 1e-2)
    order, rng = np.arange(len(texts)), np.random.default_rng(0)
    for _ in range(epochs):
        rng.shuffle(order)
        for first in range(0, len(order), batch):
            own = order[first:first + batch]
            row = np.repeat(np.arange(len(own)), [len(texts[i]) + 1 for i in own])
            bucket = np.concatenate([np.append(texts[i], BUCKETS) for i in own])
            error = -_softmax(_scores(weights, row, bucket, len(own)))
            error[np.arange(len(own)), domains[own]] += 1
            used, at = np.unique(bucket, return_inverse=True)
            slope = np.stack([np.bincount(at, error[row, k]) for k in range(len(DOMAINS))], axis=1) - 1e-3 * weights[used]
            squares[used] += slope ** 2
            weights[used] += 0.2 * slope / np.sqrt(squares[used])
    return weights


def _scores(weights: np.ndarray, row: np.ndarray, bucket: np.ndarray, rows: int) -> np.ndarray:
    return np.stack([np.bincount(row, weights[bucket, k], minlength=rows) for k in range(len(DOMAINS))], axis=1)


def _posteriors(weights: np.ndarray, keep: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, tokens, text, bucket in _present(batch.column("text")):
                share = _softmax(_scores(weights, text, bucket, len(rows)) + weights[-1])
                yield pa.record_batch({n: batch.column(n)[rows.start:rows.stop] for n in keep} | {"n_tokens": pa.array(tokens)}
                                      | {f"p_{d}": pa.array(share[:, k].copy()) for k, d in enumerate(DOMAINS)})
    return read


def _schema(rows: DataFrame, *added: str) -> T.StructType:
    """The columns of `rows`, then n_tokens, p_{domain} and other doubles."""
    doubles = [T.StructField(n, T.DoubleType()) for n in [*(f"p_{d}" for d in DOMAINS), *added]]
    return T.StructType([*rows.schema.fields, T.StructField("n_tokens", T.LongType()), *doubles])


def domain_weights(documents: DataFrame, labels: DataFrame, sample: int = 10_000) -> np.ndarray:
    """Weights of the domain classifier, fitted on at most twice `sample` labelled rows.

    Only buckets that tell domains apart get weights, so the many others of a long
    text add no noise; nor do they leave the tasks. Without labelled rows, every
    domain is equally likely.
    """
    ship_package(documents.sparkSession)
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).otherwise(0)
    known = saved(labelled_sample(labels, sample).select("doc_id", domain.alias("domain")), "labelled")
    rows = saved(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "domain").mapInArrow(
        _features, "domain int, buckets array<int>"), "labelled_grams")
    texts = np.zeros(len(DOMAINS))
    for k, n in rows.groupBy("domain").count().collect():
        texts[k] = n
    if not texts.any():
        return np.zeros((BUCKETS + 1, len(DOMAINS)))
    found = np.zeros((BUCKETS, len(DOMAINS)))
    counts = rows.select(F.explode("buckets").alias("bucket"), "domain").groupBy("bucket").agg(
        *[F.count_if(F.col("domain") == k).alias(d) for k, d in enumerate(DOMAINS)]).toArrow()
    found[counts.column("bucket").to_numpy()] = np.stack([counts.column(d).to_numpy() for d in DOMAINS], axis=1)
    rows = rows.mapInArrow(_only(_telling(found, texts)), rows.schema).toArrow()
    return fit_classifier([np.asarray(x.values) for x in rows.column("buckets")], rows.column("domain").to_numpy())


def domain_posteriors(documents: DataFrame, weights: np.ndarray, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns `keep`, n_tokens and p_{domain} of each document."""
    return documents.select(*keep, "text").mapInArrow(_posteriors(weights, keep), _schema(documents.select(*keep)))


def _rates(batch: pa.RecordBatch, steps: np.ndarray, even: float) -> tuple[np.ndarray, np.ndarray]:
    """The rates of a batch of posteriors after all `steps`, from 1 each, and where the next step starts.

    It starts a little further along the last move, which needs far fewer steps.
    """
    share = np.stack([batch.column(f"p_{d}").to_numpy() for d in DOMAINS], axis=1)
    further = (1 - np.sqrt(even)) / (1 + np.sqrt(even))
    rates = start = np.ones(len(share))
    for step in steps:
        before, rates = rates, np.maximum(0, start - (share @ step + even * (start - 1)) / (1 + even))
        start = rates + further * (rates - before)
    return rates, start


def _rated(steps: np.ndarray, even: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("rate", pa.array(_rates(batch, steps, even)[0]))
    return add


def with_rates(posteriors: DataFrame, steps: np.ndarray, even: float = EVEN) -> DataFrame:
    """`posteriors` with the column rate that `steps` of `fit_rates` lead to."""
    return posteriors.mapInArrow(_rated(steps, even), T.StructType([*posteriors.schema.fields, T.StructField("rate", T.DoubleType())]))


def _totals(posteriors: DataFrame, steps: np.ndarray, even: float) -> np.ndarray:
    """Expected tokens of each domain after `steps`, and at the start of the next one."""
    names = [f"{point}_{d}" for point in ("rate", "start") for d in DOMAINS]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("n_tokens").to_numpy()
            sums = [float((used * tokens) @ batch.column(f"p_{d}").to_numpy())
                    for used in _rates(batch, steps, even) for d in DOMAINS]
            yield pa.record_batch({n: [x] for n, x in zip(names, sums)})
    rows = posteriors.mapInArrow(add, ", ".join(f"{n} double" for n in names))
    return np.array([x or 0.0 for x in rows.agg(*[F.sum(n) for n in names]).first()]).reshape(2, -1)


def fit_rates(posteriors: DataFrame, targets: dict[str, float] | None = None, most: int = 200,
              within: float = 1e-4, even: float = EVEN) -> np.ndarray:
    """Projected gradient steps, one row each, towards the rates that suit `targets` best.

    `targets` gives each domain's share of all tokens; shares are scaled to sum to
    one. Steps end when one moves no domain's total by more than `within` of all
    tokens, or after `most`. A miss counts against the domain's own share, which
    makes small domains converge as fast as large ones and a step of this length safe.
    """
    targets = targets or TARGETS
    wanted = np.array([max(0.0, targets.get(d, 0.0)) for d in DOMAINS])
    steps = np.zeros((0, len(DOMAINS)))
    have = _totals(posteriors, steps, even)
    total = have[0].sum()
    if not total or not wanted.sum():
        return steps
    wanted, have = wanted / wanted.sum(), have / total
    size = have[0] + SMALL
    while len(steps) < most:
        steps = np.vstack([steps, (have[1] - wanted) / size])
        before, have = have, _totals(posteriors, steps, even) / total
        if np.abs(have - before).max() <= within:
            break
    return steps


def _with_copies(rated: DataFrame, key) -> DataFrame:
    part = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 52)) / float(1 << 52)
    return rated.withColumn("copies", F.floor(F.col("rate") + part))


def mix_sources(documents: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Posterior, rate and whole number of copies of each document.

    Returns doc_id, n_tokens, p_{domain}, rate and copies. `copies` rounds the rate
    up or down by a hash of doc_id, so that totals hold on average and a run can be
    repeated. Texts without words have no tokens; they keep the rate of their
    posterior.
    """
    posteriors = saved(domain_posteriors(documents, domain_weights(documents, labels)), "posteriors")
    return _with_copies(with_rates(posteriors, fit_rates(posteriors, targets)), F.col("doc_id"))


def mix_documents(documents: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """What `mix_sources` returns of each row, doc_id aside, beside the whole row in the struct `document`.

    Texts are read once to find the rates and once more to apply them, so they are
    never shuffled or stored in between. Rows without a doc_id are told apart by their text.
    """
    weights = domain_weights(documents, labels)
    steps = fit_rates(saved(domain_posteriors(documents, weights, keep=()), "posteriors"), targets)
    rows = documents.select(F.struct("*").alias("document"), "text")
    score, rate = _posteriors(weights, ("document",)), _rated(steps, EVEN)
    rated = rows.mapInArrow(lambda batches: rate(score(batches)), _schema(rows.select("document"), "rate"))
    return _with_copies(rated, F.coalesce("document.doc_id", F.xxhash64("document.text")))
