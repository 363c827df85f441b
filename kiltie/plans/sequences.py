"""Ordered work within groups that may be very large.

A window partitioned by a group key sorts each group in one task, so one group
holding a third of the rows becomes one task holding a third of the rows.
These helpers range-partition on (group, order) instead: Spark samples the key
distribution, so a hot group is split across many partitions. Work inside a
partition is an ordinary window, and the few rows where a group crosses a
partition boundary are patched from one row per partition (neighbours) or per
(partition, group) (running totals). The ranged rows are checkpointed so the
boundaries and the rows always come from the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiltie.session import cut_lineage


def _ranged(df: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id()))
    return cut_lineage(ranged)


def neighbours(df: DataFrame, group: str, order: list[str], cols: list[str],
               partitions: int | None = None) -> DataFrame:
    """`df` plus `prev_{c}` and `next_{c}`: column `c` of the adjacent rows of the same group.

    Rows are ordered by `order` within `group`; (group, order) must be unique.
    Columns of a neighbour in another group, or of no neighbour, are NULL.
    """
    keys = [group] + order
    carried = [group] + cols
    ranged = _ranged(df, keys, partitions)
    w = Window.partitionBy("_part").orderBy(*keys)
    local = ranged.select(
        "*", F.row_number().over(w).alias("_rn"), F.lead(F.lit(1)).over(w).isNull().alias("_end"),
        F.lag(F.struct(*carried)).over(w).alias("_lag"),
        F.lead(F.struct(*carried)).over(w).alias("_lead"))
    edges = ranged.groupBy("_part").agg(
        F.min_by(F.struct(*carried), F.struct(*keys)).alias("_first"),
        F.max_by(F.struct(*carried), F.struct(*keys)).alias("_last"))
    across = Window.orderBy("_part")
    edges = edges.select("_part", F.lag("_last").over(across).alias("_before"),
                         F.lead("_first").over(across).alias("_after"))
    joined = local.join(F.broadcast(edges), "_part")
    prev = F.when(F.col("_rn") == 1, F.col("_before")).otherwise(F.col("_lag"))
    nxt = F.when(F.col("_end"), F.col("_after")).otherwise(F.col("_lead"))
    joined = joined.withColumn("_prev", prev).withColumn("_next", nxt)
    same_prev = F.col("_prev")[group] == F.col(group)
    same_next = F.col("_next")[group] == F.col(group)
    out = joined.select(
        *df.columns,
        *[F.when(same_prev, F.col("_prev")[c]).alias(f"prev_{c}") for c in cols],
        *[F.when(same_next, F.col("_next")[c]).alias(f"next_{c}") for c in cols])
    return out


def running_totals(df: DataFrame, group: str, order: list[str], values: list[str],
                   partitions: int | None = None) -> DataFrame:
    """`df` plus `rank` (1, 2, ... within the group) and `before_{v}`: sum of `v` over earlier rows.

    (group, order) must be unique; NULL values add nothing.
    """
    keys = [group] + order
    ranged = _ranged(df, keys, partitions)
    w = Window.partitionBy("_part", group).orderBy(*order)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", F.row_number().over(w).alias("_local_rank"),
        *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_local_{v}") for v in values])
    totals = ranged.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), *[F.coalesce(F.sum(v), F.lit(0)).alias(f"_sum_{v}")
                                          for v in values])
    prior = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", group, F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_sum_{v}").over(prior), F.lit(0)).alias(f"_off_{v}")
          for v in values])
    joined = local.join(offsets, ["_part", group])
    return joined.select(
        *df.columns, (F.col("_local_rank") + F.col("_off_n")).alias("rank"),
        *[(F.col(f"_local_{v}") + F.col(f"_off_{v}")).alias(f"before_{v}") for v in values])
