"""First-wins, append-only loading with several unique keys.

Inserting rows one by one into a table with unique keys, skipping any row that
breaks a NOT NULL column or a key, is a sequential process. It is computed here
in rounds of set operations: a candidate that comes first, by load order, on
every one of its keys is certainly accepted; candidates sharing a key with an
accepted row are certainly refused. Each round accepts at least the earliest
remaining candidate, and real data needs two or three rounds (one for a single
key). Every round is a grouped minimum per key plus joins, so a key shared by
millions of rows is reduced map-side before any shuffle. Rounds are
checkpointed so lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiltie.session import cut_lineage


def missing_required(required: list[str]) -> F.Column:
    """True when any required column is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required], F.lit(False))


def _stored_flags(incoming: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    for key in keys:
        seen = stored.select(key).where(F.col(key).isNotNull()).distinct() \
            .withColumn(f"_stored_{key}", F.lit(True))
        incoming = incoming.join(seen, key, "left")
    return incoming


def first_wins(stored: DataFrame, incoming: DataFrame, keys: list[str], required: list[str],
               order: str = "ingest_ord") -> tuple[DataFrame, DataFrame]:
    """(accepted, refused) incoming rows, as sequential first-wins inserts give them.

    `keys` are single-column unique keys, `order` a column unique per incoming
    row giving load order. `refused` has the incoming columns plus `reason`:
    missing_required, stored_{key}, or duplicate_{key} (an earlier accepted row
    has that key), the first that applies in that order.
    """
    flagged = _stored_flags(incoming.withColumn("_missing", missing_required(required)),
                            stored, keys)
    conflict = reduce(lambda a, b: a | b,
                      [F.coalesce(F.col(f"_stored_{k}"), F.lit(False)) for k in keys])
    flagged = cut_lineage(flagged)
    columns = incoming.columns
    # A filter of the materialised rows: the first round reads them without another copy.
    candidates = flagged.where(~F.col("_missing") & ~conflict).select(*columns)

    accepted_parts = []
    # With one key the first round decides every candidate.
    rounds_left = 1 if len(keys) == 1 else None
    while rounds_left != 0 and not candidates.isEmpty():
        firsts = candidates
        for key in keys:
            first = candidates.groupBy(key).agg(F.min(order).alias(f"_first_{key}"))
            firsts = firsts.join(first, key)
        won = reduce(lambda a, b: a & b, [F.col(order) == F.col(f"_first_{k}") for k in keys])
        accepted = cut_lineage(firsts.where(won).select(*columns))
        accepted_parts.append(accepted)
        if rounds_left is not None:
            rounds_left -= 1
            continue
        for key in keys:
            candidates = candidates.join(accepted.select(key), key, "left_anti")
        candidates = cut_lineage(candidates)

    if accepted_parts:
        accepted = reduce(DataFrame.unionByName, accepted_parts)
    else:
        accepted = incoming.limit(0)

    reason = F.when(F.col("_missing"), F.lit("missing_required"))
    for key in keys:
        reason = reason.when(F.coalesce(F.col(f"_stored_{key}"), F.lit(False)), F.lit(f"stored_{key}"))
    refused = flagged.join(accepted.select(order), order, "left_anti")
    for key in keys:
        earlier = accepted.select(key, F.col(order).alias(f"_won_{key}"))
        refused = refused.join(earlier, key, "left")
    for key in keys:
        reason = reason.when(F.col(f"_won_{key}") < F.col(order), F.lit(f"duplicate_{key}"))
    refused = refused.select(*columns, reason.alias("reason"))
    return accepted, refused
