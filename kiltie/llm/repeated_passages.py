"""Remove passages that repeat across documents, found by doubling window lengths.

A long window can only repeat where its parts repeat. So the search starts with
windows of half the length, and only those found in several documents are
extended to the whole length; all other text is never looked at again.

At the first level one short window stands for each long one: the one with the
smallest hash among all that the long window covers. Equal long windows choose
equal short ones, so no repeat is lost, and about one word in thirteen is
shuffled instead of every word. Short windows are compared by one 64-bit hash,
whole ones by another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiltie.llm.words import Windows, Words, mix, texts, within
from kiltie.session import saved, ship_package


def _representatives(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all whole windows inside one text, and the short window that stands for each."""
    short = Windows(hashes).of((window + 1) // 2)
    least, width, covered = short, 1, window - (window + 1) // 2 + 1
    while width < covered:
        step = min(width, covered - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    starts = np.flatnonzero(within(words.text, window))
    return starts, least[starts]


def _joined(words: Words, keep: np.ndarray) -> str:
    return hashlib.sha256(b" ".join(
        [words.data[a:b].tobytes() for a, b in zip(words.start[keep], words.end[keep])])).hexdigest()


def _first_level(window: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = batch.column("text").cast(pa.large_binary())
            for words in texts(batch.column("text")):
                starts, chosen = _representatives(words, words.hashes(), window)
                rows, bounds = words.text[starts], words.bounds()
                new = np.ones(len(chosen), dtype=bool)
                new[1:] = (chosen[1:] != chosen[:-1]) | (rows[1:] != rows[:-1])
                chosen, rows = chosen[new], rows[new]
                cuts = np.searchsorted(rows, np.arange(words.rows.start, words.rows.stop + 1))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[words.rows.start:words.rows.stop],
                    "n_words": pa.array(np.diff(bounds)),
                    "whole_sha256": [hashlib.sha256(b" ".join((plain[i].as_py() or b"").split())).hexdigest()
                                     for i in words.rows],
                    "parts": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()),
                                                      pa.array(chosen.view(np.int64)))})
    return read


def _second_level(window: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column("doc_id"), batch.column("parts")
            for words in texts(batch.column("text")):
                hashes = words.hashes()
                starts, chosen = _representatives(words, hashes, window)
                whole = Windows(mix(hashes + np.uint64(1))).of(window)
                cuts = np.searchsorted(words.text[starts], np.arange(words.rows.start, words.rows.stop + 1))
                bounds = words.bounds()
                for k, row in enumerate(words.rows):
                    repeated = parts[row].values.to_numpy().view(np.uint64)
                    own = slice(cuts[k], cuts[k + 1])
                    at = starts[own][np.isin(chosen[own], repeated)]
                    yield pa.record_batch({
                        "doc_id": pa.repeat(ids[row], len(at)),
                        "start": pa.array(at - bounds[k], pa.int32()),
                        "passage": pa.array(whole[at].view(np.int64))})
    return read


def _remove(window: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, hashes = [], []
            for words in texts(batch.column("text")):
                bounds = words.bounds()
                for k, row in enumerate(words.rows):
                    change = np.zeros(bounds[k + 1] - bounds[k] + 1, dtype=np.int64)
                    starts = batch.column("starts")[row].values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                    keep = np.cumsum(change[:-1]) == 0
                    removed.append(int(len(keep) - keep.sum()))
                    hashes.append(_joined(words, bounds[k] + np.flatnonzero(keep)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_removed": pa.array(removed, pa.int64()),
                                   "kept_sha256": pa.array(hashes, pa.string())})
    return read


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """Keys found in more than one document, with the smallest document id of each.

    Stored, so that a join with them starts from plain rows: Spark can then split
    the rows of a key that a large part of all documents share.
    """
    found = rows.groupBy(key).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    return saved(found.where("first_doc < last_doc").select(key, "first_doc"), "repeated")


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """What is left of each document without passages that an earlier document holds.

    A word goes if any run of `window` words covering it also starts in a
    document with a smaller `doc_id`; runs are judged on the texts as given.
    Returns doc_id, n_words, n_removed and kept_sha256, the hash of the words
    kept, joined by single spaces.

    NULL and blank texts have no words. Texts shorter than a window lose nothing.
    Of equal texts the one with the smallest id stays whole. `doc_id` must be
    unique and not NULL; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    read = saved(documents.mapInArrow(
        _first_level(window), "doc_id long, n_words long, whole_sha256 string, parts array<long>"), "windows")
    parts = read.select("doc_id", F.explode("parts").alias("part"))
    repeated = (parts.join(_in_several(parts, "part"), "part")
                .groupBy("doc_id").agg(F.collect_set("part").alias("parts")))
    candidates = saved(documents.join(repeated, "doc_id"), "candidates")
    passages = saved(candidates.mapInArrow(
        _second_level(window), "doc_id long, start int, passage long"), "passages")
    later = (passages.join(_in_several(passages, "passage"), "passage").where("doc_id > first_doc")
             .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))
    changed = candidates.select("doc_id", "text").join(later, "doc_id").mapInArrow(
        _remove(window), "doc_id long, n_removed long, kept_sha256 string")
    return read.select("doc_id", "n_words", "whole_sha256").join(changed, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
