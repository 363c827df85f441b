"""Votes and comments of stored posts as later crawls saw them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiltie.sources.records import listing_submissions

COUNTS = ["comments", "gilded", "downs", "ups", "score"]


def current_popularity(submissions: DataFrame, responses: DataFrame) -> DataFrame:
    """Every stored post with its counts from the latest listing that showed it.

    The latest listing is the one fetched last, wherever it landed in the log; a
    count it lacks keeps the stored value. A post no listing shows keeps all its
    stored counts, with `n_sightings` 0 and `last_seen` NULL. Sightings cross the
    shuffles as narrow rows, without bodies.
    """
    when = ["fetched_at", "run_id", "seq", "position"]
    seen = listing_submissions(responses, carry=("fetched_at",)).where(F.col("id").isNotNull())
    latest = seen.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_sightings"), F.max(F.struct(*when, *COUNTS)).alias("_last"))
    counts = [F.coalesce(F.col(f"_last.{c}"), F.col(c)).alias(c) for c in COUNTS]
    return submissions.select("id", *COUNTS).join(latest, "id", "left").select(
        F.col("id").alias("submission_id"), *counts,
        F.coalesce("n_sightings", F.lit(0)).cast("bigint").alias("n_sightings"),
        F.col("_last.fetched_at").alias("last_seen"))
