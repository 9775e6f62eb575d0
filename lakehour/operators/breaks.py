"""Hours at which the level of a series shifts, by optimal partitioning."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehour.profile import HOUR_COLUMNS, MESSAGE_KEY

#: Costs closer than this count as equal.
TOLERANCE = 1e-9


def best_runs(levels: np.ndarray, penalty: float) -> list[int]:
    """Starts of the runs that minimise squared distances to run means plus ``penalty`` per run.

    Of equally good partitions, the one with the fewest runs, then the one whose runs start earliest.
    Works backwards: the best partition of each tail of the series follows from those of shorter tails.
    """
    n = len(levels)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (levels, levels**2))
    cost, runs, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0) + penalty + cost[ends]
        good = np.flatnonzero(total <= total.min() + TOLERANCE)
        at = good[runs[ends[good]].argmin()]
        cost[start], runs[start], following[start] = total[at], runs[ends[at]] + 1, ends[at]
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(following[at])
    return starts


def volume_breaks(messages: DataFrame) -> DataFrame:
    """Runs of landing hours between shifts in the number of distinct messages, one row each.

    Hours are compared with the mean of the same hour of day, which takes the daily cycle out. Hours
    without messages count as zero. Only one number per landing hour reaches the driver, which finds
    the runs; their number grows with time, not with the messages.
    """
    spark = messages.sparkSession
    stamp = F.make_timestamp_ltz(*HOUR_COLUMNS, F.lit(0), F.lit(0), F.lit("UTC"))
    counts = messages.select(*HOUR_COLUMNS, *MESSAGE_KEY).distinct().groupBy(*HOUR_COLUMNS).count()
    found = {r[0]: r[1] for r in counts.select(F.floor(F.unix_seconds(stamp) / 3600), "count").collect()}
    schema = "first long, last long, hours long, messages long, mean_level double"
    rows = []
    if found:
        first = min(found)
        volume = np.array([found.get(hour, 0) for hour in range(first, max(found) + 1)], float)
        means = np.array([volume[(h - first) % 24 :: 24].mean() if (h - first) % 24 < len(volume) else 0.0
                          for h in range(first, first + 24)])
        usual = means[np.arange(len(volume)) % 24]
        levels = np.divide(volume, usual, out=np.zeros_like(volume), where=usual > 0)
        noise = float((np.diff(levels) ** 2).mean() / 2) if len(levels) > 1 else 0.0
        starts = best_runs(levels, 3 * noise * math.log(len(levels)))
        for a, b in zip(starts, [*starts[1:], len(levels)]):
            rows.append((first + a, first + b - 1, b - a, int(volume[a:b].sum()), float(levels[a:b].mean())))
    hour = lambda name: F.timestamp_seconds(F.col(name) * 3600).alias(f"{name}_hour")
    return spark.createDataFrame(rows, schema).select(hour("first"), hour("last"), "hours", "messages", "mean_level")
