"""Approximate aggregates with stated error bounds, cheap at any scale."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehour.operators.quality import landing_lag


def approx_distinct_users(silver: DataFrame, group: str = "country", user: str = "uuid",
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL users per group, with exact row counts.

    ``rsd`` is the relative standard deviation of the estimate; sketches merge map-side, so
    only one small sketch per group and task crosses the shuffle.
    """
    return silver.groupBy(group).agg(
        F.approx_count_distinct(user, rsd).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01,
                  exclude_below: float = 0.005, max_error: float = 0.005) -> DataFrame:
    """Frequent values with a guaranteed bound on misses and on count error.

    ``approx_top_k`` keeps a mergeable frequent-items sketch whose counts are off by at most
    3.5 / (counters tracked) of the total. With enough counters for that to be within
    ``min(max_error, (support - exclude_below) / 2)``, the result holds every value whose count
    exceeds ``support`` of the total and none whose count is below ``exclude_below``, and
    ``approx_count`` is within ``max_error`` of the total.
    """
    eps = min(max_error, (support - exclude_below) / 2)
    tracked = math.ceil(3.5 / eps)
    # At most this many values can hold the least share a reported value may have.
    most = math.ceil(1 / exclude_below)
    values = df.select(column).where(F.col(column).isNotNull())
    top_k = F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(max(tracked, most)))
    top = values.agg(top_k.alias("_top"), F.count(column).alias("_total"))
    return (top.select(F.inline("_top").alias("item", "count"), "_total")
            .where(F.col("count") >= (support - eps) * F.col("_total"))
            .select(F.col("item").alias(column), F.col("count").cast("double").alias("approx_count")))


def approx_landing_delay_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per landing day: exact message count and approximate p50, p90, p99 of landing lag.

    ``percentile_approx`` returns values present in the data whose rank is within
    1 / ``accuracy`` of the requested one.
    """
    lag = landing_lag(raw)
    q = F.percentile_approx("lag_seconds", [0.5, 0.9, 0.99], accuracy)
    out = lag.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("messages"), q.alias("_q")
    )
    return out.select(
        "year", "month", "day", "messages",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )
