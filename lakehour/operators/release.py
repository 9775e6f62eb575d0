"""Groups of users large enough that none of them stands out."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehour.sources.workspace import checkpoint_root


def _sortable(rows: DataFrame, name: str) -> Column:
    """A value as text in the order of the values; NULL stays NULL and counts as the least."""
    if rows.schema[name].dataType.typeName() == "string":
        return F.col(name)
    return F.format_string("%020d", F.col(name).cast("long") + (1 << 40))


def _cuts(rows: DataFrame, attributes: Sequence[str], k: int) -> DataFrame:
    """The most even cut of each group that leaves ``k`` users on both sides, if there is one."""
    sides = F.array(*[F.struct(F.lit(i).alias("attribute"), _sortable(rows, a).alias("value"))
                      for i, a in enumerate(attributes)])
    counts = rows.select("group", "users", F.explode(sides).alias("s")).groupBy("group", "s.attribute", "s.value")
    counts = counts.agg(F.sum("users").alias("users"))
    of_group = Window.partitionBy("group", "attribute")
    below = F.sum("users").over(of_group.orderBy(F.asc_nulls_first("value")))
    counts = counts.select("group", "attribute", "value", below.alias("below"), F.sum("users").over(of_group).alias("all"))
    possible = counts.where((F.col("below") >= k) & (F.col("all") - F.col("below") >= k))
    uneven = F.abs(2 * F.col("below") - F.col("all"))
    return possible.groupBy("group").agg(F.min(F.struct(uneven, "attribute", "value")).alias("cut"))


def anonymous_groups(people: DataFrame, attributes: Sequence[str], k: int = 10) -> DataFrame:
    """Ranges of ``attributes`` (text or whole numbers) that hold at least ``k`` rows each.

    All rows start as one group. Every round cuts each group in two at the most even place of any
    attribute that leaves ``k`` rows on both sides, until no group can be cut. Rounds work on counts
    of distinct values, for all groups at once. Fewer than ``k`` rows give no group. Per attribute,
    ``_from`` and ``_to`` are its least and greatest value in the group, NULL being the least.
    """
    checkpoint_root(people.sparkSession)
    rows = people.groupBy(*attributes).agg(F.count(F.lit(1)).alias("users"))
    rows = rows.withColumn("group", F.lit("")).checkpoint()
    finished = []
    while True:
        cut = rows.join(_cuts(rows, attributes, k), "group", "left").checkpoint()
        finished.append(cut.where("cut is null").drop("cut"))
        open_rows = cut.where("cut is not null")
        if open_rows.isEmpty():
            break
        value = F.get(F.array(*[_sortable(rows, a) for a in attributes]), F.col("cut.attribute"))
        above = value.isNotNull() & (F.col("cut.value").isNull() | (value > F.col("cut.value")))
        rows = open_rows.withColumn("group", F.concat("group", F.when(above, "1").otherwise("0"))).drop("cut")
    ranges = []
    for a in attributes:
        least = F.when(F.count(F.lit(1)) == F.count(a), F.min(a))
        ranges += [least.alias(f"{a}_from"), F.max(a).alias(f"{a}_to")]
    groups = reduce(DataFrame.unionByName, finished).groupBy("group").agg(*ranges, F.sum("users").alias("users"))
    return groups.where(F.col("users") >= k).drop("group")
