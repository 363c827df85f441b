"""Find documents that hold benchmark items, also edited or paraphrased ones.

Short runs of words of each item are counted in all documents. Runs that are
common in the corpus say little; the rarer ones of an item are its seeds, and a
document that holds a seed is a candidate. The passage around its hits is then
aligned with the item word by word (Smith-Waterman), which tolerates changed,
added and missing words.

How many runs may be left out as common follows from the score a passage needs.
Where two texts share no run, at least every third word (in short items every
second) differs, which limits what that part adds to the score. So a document
can't reach the score by the left-out runs alone, as long as they cover less than
a certain share of the item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiltie.llm.words import Windows, Words, texts, within
from kiltie.session import saved, ship_package

#: Words in a run, for items of fewer than SHORT words and for others.
SIZES = (2, 3)
SHORT = 20
LEAST_WORDS = 3
#: Hashes of runs sent to all tasks at a time: 8 MB.
BLOCK = 1_000_000
GAP = 0.5


def _item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in texts(batch.column("text"), lower=True):
            hashes, length = words.hashes(), np.diff(words.bounds())
            size = np.where(length < SHORT, *SIZES)
            for own in SIZES:
                at = np.flatnonzero(within(words.text, own))
                row = words.text[at] - words.rows.start
                at, row = (x[(size[row] == own) & (length[row] >= LEAST_WORDS)] for x in (at, row))
                yield pa.record_batch({
                    "item_id": batch.column("item_id").take(pa.array(row + words.rows.start)),
                    "run": pa.array(Windows(hashes).of(own)[at].view(np.int64)),
                    "start": pa.array(at - words.bounds()[row]), "size": pa.array(np.full(len(at), own)),
                    "length": pa.array(length[row])})


class Runs:
    """Looks up the runs of words in a text among a sorted set of hashes."""

    def __init__(self, runs: np.ndarray):
        self.runs = np.sort(runs.view(np.uint64))
        self.bits = np.zeros(1 << 24, dtype=bool)
        self.bits[self.runs >> np.uint64(40)] = True

    def within(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, past-the-last word and hash of each run found, in order."""
        windows, parts = Windows(words.hashes()), []
        for size in SIZES:
            found = windows.of(size)
            at = np.flatnonzero(self.bits[found >> np.uint64(40)])
            at = at[np.isin(found[at], self.runs)]
            at = at[words.text[at] == words.text[at + size - 1]]
            parts.append((at, at + size, found[at]))
        at, end, found = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(at, kind="stable")
        return at[order], end[order], found[order]


def _frequencies(runs: Runs):
    """In how many texts of a block each run occurs."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in texts(batch.column("text"), lower=True):
                at, _, found = runs.within(words)
                once = np.unique(np.stack([found, words.text[at].astype(np.uint64)]), axis=1)[0]
                found, n = np.unique(once, return_counts=True)
                yield pa.record_batch({"run": pa.array(found.view(np.int64)), "n": pa.array(n)})
    return read


def rare_runs(often: list[int], starts: list[int], size: int, length: int, least: float) -> list[int]:
    """Positions in `often` of an item's seeds: all runs but the commonest, which alone can't give the score `least`."""
    apart = (size - 1 - GAP) / size
    allowed = (least - apart) / (1 - apart) * length
    covered: set[int] = set()
    order = sorted(range(len(often)), key=lambda k: (-often[k], starts[k]))
    for place, k in enumerate(order):
        covered.update(range(starts[k], starts[k] + size))
        if len(covered) >= allowed:
            return order[place:]
    return []


def _seeds(least: float):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, runs = [], []
            for item in batch.to_pylist():
                found = [(r["n"], r["start"], r["run"]) for r in item["runs"]]
                kept = rare_runs([f[0] for f in found], [f[1] for f in found], item["size"], item["length"], least)
                own = {found[k][2] for k in kept if found[k][0]}
                items += [item["item_id"]] * len(own)
                runs += own
            yield pa.record_batch({"item_id": pa.array(items, pa.int64()), "run": pa.array(runs, pa.int64())})
    return read


def _passages(runs: Runs, reach: int):
    """Passages of each text around runs found in `runs`, `reach` words to both sides."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"doc_id": [], "first_word": [], "passage": [], "runs": []}
            for words in texts(batch.column("text"), lower=True):
                at, end, found = runs.within(words)
                if not len(at):
                    continue
                bounds, own = words.bounds(), words.text[at]
                cuts = np.flatnonzero((np.diff(at) > 2 * reach) | (np.diff(own) > 0)) + 1
                for hits in np.split(np.arange(len(at)), cuts):
                    row = own[hits[0]]
                    low, high = bounds[row - words.rows.start], bounds[row - words.rows.start + 1]
                    first, last = max(low, at[hits[0]] - reach), min(high, end[hits].max() + reach)
                    rows["doc_id"].append(batch.column("doc_id")[row].as_py())
                    rows["first_word"].append(int(first - low))
                    rows["passage"].append(words.data[words.start[first]:words.end[last - 1]].tobytes().decode())
                    rows["runs"].append(np.unique(found[hits]).view(np.int64))
            yield pa.record_batch([pa.array(rows["doc_id"], pa.int64()), pa.array(rows["first_word"], pa.int64()),
                                   pa.array(rows["passage"], pa.string()), pa.array(rows["runs"], pa.list_(pa.int64()))],
                                  names=list(rows))
    return read


def align(item: list, passage: list) -> tuple[float, int, int]:
    """Best local alignment: its score, and the first and past-the-last passage word.

    An equal word scores 1; a changed, added or missing one costs GAP.
    """
    number = {w: i for i, w in enumerate(dict.fromkeys(item))}
    other = np.array([number.get(w, -1) for w in passage])
    along = GAP * np.arange(len(other) + 1)
    score, start = np.zeros(len(other) + 1), np.arange(len(other) + 1)
    best = (0.0, 0, 0)
    for word in item:
        step = np.where(other == number[word], 1.0, -GAP)
        new, begin = score - GAP, start.copy()
        better = score[:-1] + step > new[1:]
        new[1:][better], begin[1:][better] = (score[:-1] + step)[better], start[:-1][better]
        low = new <= 0
        new[low], begin[low] = 0, np.flatnonzero(low)
        lifted = new + along
        top = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted >= top, np.arange(len(new)), 0))
        score, start = top - along, begin[source]
        k = int(np.argmax(score))
        if score[k] > best[0]:
            best = (float(score[k]), int(start[k]), k)
    return best


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for item, passage in zip(batch.column("text").to_pylist(), batch.column("passage").to_pylist()):
            words = item.encode().lower().split()
            score, first, last = align(words, passage.encode().split())
            found.append((score / len(words), first, last))
        score, first, last = zip(*found) if found else ((), (), ())
        start = batch.column("first_word").to_numpy()
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "item_id": batch.column("item_id"), "score": pa.array(score, pa.float64()),
            "start_word": pa.array(start + np.array(first, dtype=np.int64)),
            "end_word": pa.array(start + np.array(last, dtype=np.int64))})


def _over_blocks(documents: DataFrame, runs: DataFrame, read: Callable[[Runs], Callable], schema: str) -> DataFrame:
    """`read` over all documents for each block of the distinct `runs`."""
    distinct = saved(runs.select("run").distinct(), "runs")
    blocks, parts = -(-distinct.count() // BLOCK) or 1, None
    for block in range(blocks):
        own = distinct.where(F.pmod(F.hash("run"), F.lit(blocks)) == block).toArrow().column("run").to_numpy()
        part = documents.mapInArrow(read(Runs(own)), schema)
        parts = part if parts is None else parts.union(part)
    return parts


def candidates(documents: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    """doc_id, item_id, and the item's text beside each passage of the document that holds one of its seeds."""
    items = saved(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        "item_id is not null").dropDuplicates(), "items")
    runs = saved(items.mapInArrow(_item_runs, "item_id long, run long, start long, size long, length long"), "item-runs")
    often = _over_blocks(documents.select("text"), runs, _frequencies, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    counted = runs.join(often, "run", "left").groupBy("item_id", "size", "length").agg(
        F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "start", "run")).alias("runs"))
    seeds = saved(counted.mapInArrow(_seeds(least), "item_id long, run long"), "seeds")
    reach = int(runs.agg(F.max("length")).first()[0] or 1)
    passages = saved(_over_blocks(documents.select("doc_id", "text"), seeds, lambda own: _passages(own, reach),
                                  "doc_id long, first_word long, passage string, runs array<long>"), "passages")
    hits = passages.select("doc_id", "first_word", F.explode("runs").alias("run"))
    pairs = hits.join(seeds, "run").select("doc_id", "first_word", "item_id").distinct()
    return pairs.join(passages.drop("runs"), ["doc_id", "first_word"]).join(items, "item_id").select(
        "doc_id", "item_id", "first_word", "passage", "text")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.7) -> DataFrame:
    """One row per document and benchmark item it holds, with the best aligned passage.

    Returns doc_id, item_id, score, start_word and end_word (exclusive; positions
    in the document's words). The score is that of the alignment divided by the
    item's length: 1 for an exact copy, 0.7 if a fifth of the words are changed.

    Case (A-Z) is ignored. Items of fewer than three words and NULL texts are never
    found. Equal items are all reported.
    """
    ship_package(documents.sparkSession)
    scored = candidates(documents, benchmark, least).mapInArrow(
        _aligned, "doc_id long, item_id long, score double, start_word long, end_word long")
    best = F.max(F.struct("score", -F.col("start_word"), "end_word")).alias("best")
    return scored.where(F.col("score") >= least).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.score", (-F.col("best")["col2"]).alias("start_word"), "best.end_word")


def without_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """`documents` without those that hold a benchmark item; the long column `key` tells rows apart."""
    leaks = benchmark_leaks(documents.select(F.col(key).alias("doc_id"), "text"), benchmark)
    return documents.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti")
