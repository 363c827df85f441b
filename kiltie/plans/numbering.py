"""Consecutive ids in a global order, without gathering rows in one task.

A global `row_number()` runs in a single partition. Instead the rows are range
partitioned on the order key and sorted within each partition, so each row's
position inside its partition comes from `monotonically_increasing_id()`.
Partition sizes (one row per partition, so their number is bounded by the
partition count) give running offsets, which a broadcast join adds back.
The ranged rows are checkpointed first, so a retried task cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiltie.session import cut_lineage

_ROW_BITS = 33


def number_rows(rows: DataFrame, order: Column | str, start: Column | int = 0,
                name: str = "id", partitions: int | None = None) -> DataFrame:
    """`rows` with column `name` = start + 1, start + 2, ... in ascending `order`.

    `order` must be unique per row for the numbering to be reproducible.
    `start` may be a literal or a column of a one-row frame already joined in.
    """
    spark = rows.sparkSession
    order_col = F.col(order) if isinstance(order, str) else order
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (rows.repartitionByRange(n, order_col).sortWithinPartitions(order_col)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged.select(
        "*", F.shiftright("_mid", _ROW_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_row")).drop("_mid"))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    base = F.lit(start) if isinstance(start, int) else start
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (base + F.col("_offset") + F.col("_row") + 1).cast("bigint"))
            .drop("_part", "_row", "_offset"))
