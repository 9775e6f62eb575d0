"""Positional ranks over a global order without funnelling all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehour.sources.workspace import checkpoint_root


def positional_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add 1, 2, ... in ``order``, every row a distinct position.

    The rows are range-partitioned and sorted by Spark; each sorted partition numbers its rows
    locally, and a prefix sum over the per-partition counts (one row per partition) shifts
    them. The sorted data is checkpointed to the session's checkpoint directory first, so both
    passes see the same partitioning and the lineage is cut. ``order`` must be a total order for
    the positions to be reproducible.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    ranked = sorted_df.join(F.broadcast(offsets), "_pid")
    rank = (F.coalesce(F.col("_before"), F.lit(0)) + local + 1).cast("int")
    return ranked.withColumn(name, rank).drop("_pid", "_mono", "_before")
