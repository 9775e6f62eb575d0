"""Aggregate marts and reports over silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehour.operators.ranking import positional_rank


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULLs never match. Pushed to the scan."""
    return df.filter(F.col(column) == F.lit(value))


def count_by_dimensions(df: DataFrame, dimensions: Sequence[str],
                        count_column: str = "rows") -> DataFrame:
    """Rows per distinct combination of ``dimensions``; NULL is a group of its own."""
    return df.groupBy(*dimensions).agg(F.count(F.lit(1)).alias(count_column))


def count_by_value(df: DataFrame, column: str, count_column: str) -> DataFrame:
    """Rows per distinct value of one column, NULL one group."""
    return count_by_dimensions(df, [column], count_column)


def count_order(value_column: str, count_column: str) -> list:
    """Descending count, then value ascending by code point with NULL last."""
    return [F.col(count_column).desc(), F.col(value_column).asc_nulls_last()]


def sort_by_count(counts: DataFrame, value_column: str, count_column: str,
                  rank_column: str | None = None) -> DataFrame:
    """Order counts by descending count with a deterministic tie-break on the value.

    With ``rank_column`` every row also gets its position 1, 2, ... in that order.
    """
    order = count_order(value_column, count_column)
    if rank_column:
        return positional_rank(counts, order, rank_column)
    return counts.orderBy(*order)


def preview_rows(df: DataFrame, n: int, order: Sequence) -> DataFrame:
    """The first ``n`` rows in a defined order (a distributed top-n)."""
    return df.orderBy(*order).limit(n)


def top_per_group(counts: DataFrame, group: Sequence[str], value_column: str,
                  count_column: str, k: int, rank_column: str = "rank") -> DataFrame:
    """The ``k`` largest counts per group, ranked by count, then value ascending.

    The rank filter lets Spark limit each group inside every task before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*count_order(value_column, count_column))
    ranked = counts.withColumn(rank_column, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_column) <= k)


def distinct_users(df: DataFrame, dimensions: Sequence[str], user_column: str = "uuid") -> DataFrame:
    """Distinct non-NULL users and rows per group.

    Rows are first reduced per (group, user), so a hot user is collapsed inside each task before
    the shuffle, then counted per group.
    """
    per_user = df.groupBy(*dimensions, user_column).agg(F.count(F.lit(1)).alias("_rows"))
    return per_user.groupBy(*dimensions).agg(
        F.count(user_column).alias("users"), F.sum("_rows").cast("bigint").alias("rows")
    )
