"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiltie.session import saved


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as columns node and root.

    `links` has long columns a and b. Each round hangs a node's larger neighbours
    below its smallest neighbour, then its smaller neighbours too, so components
    turn into stars in about log(nodes) rounds. A component is never held in one
    task: rounds are joins and minimums, written to the shared folder.
    Links with a NULL end or from a node to itself are ignored.
    """
    stars = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = stars.union(stars.select("b", "a"))
        lows = _smallest(both).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lows, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = saved(larger.where("a <> b"), "larger")
        lows = _smallest(larger)
        smaller = larger.join(lows, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = saved(smaller.union(lows.select("a", "low")).distinct(), "stars")
        if after.join(after.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and \
                _smallest(after).count() == after.count():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        stars = after
