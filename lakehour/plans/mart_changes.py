"""Keep the country and gender mart right while other jobs change silver, without recounting it."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakehour.operators.marts import count_by_dimensions
from lakehour.plans.layout import LakeLayout
from lakehour.plans.rewrite import replace_table, restore_table
from lakehour.profile import HOUR_COLUMNS, HOUR_SCHEMA, MART_SCHEMA, SILVER_SCHEMA
from lakehour.sources.folders import LISTING_THREADS, Hour, all_hour_folders, visible_entries
from lakehour.sources.tables import scan_folders, scan_optional_target, sink_partition_overwrite

GROUP = ["country", "gender"]
_BY_HOUR = StructType(HOUR_SCHEMA.fields + MART_SCHEMA.fields)
_SEEN = StructType(HOUR_SCHEMA.fields).add("files", "string")


def _hour_files(spark: SparkSession, root: str) -> dict[Hour, tuple[str, list[str]]]:
    """Per landing hour, a digest of the names and sizes of its files, and its folders."""
    folders = all_hour_folders(spark, root)
    files = lambda folder: sorted(visible_entries(spark, f"{root.rstrip('/')}/{folder.path}"))
    found: dict[Hour, tuple[str, list[str]]] = {}
    with ThreadPoolExecutor(LISTING_THREADS) as pool:
        for folder, entries in zip(folders, pool.map(files, folders)):
            digest, paths = found.get(folder.hour, ("", []))
            digest = hashlib.sha256(f"{digest}{folder.path}{entries}".encode()).hexdigest()
            found[folder.hour] = (digest, [*paths, folder.path])
    return found


def correct_mart(spark: SparkSession, layout: LakeLayout) -> int:
    """Bring the mart up to date with silver; returns the number of hours counted.

    ``<mart>_by_hour`` holds the mart's counts per landing hour and ``<mart>_hours`` the files they came
    from. Hours whose files have changed since, or are gone, are counted again and replace their old
    counts, which takes away what left silver and adds what came. The mart is the sum of these small
    counts, and groups without rows leave it. Every step replaces what it writes and the files are noted
    last, so a run after a stop repeats the same hours and applies no change twice.
    """
    mart = layout.mart.rstrip("/")
    by_hour, seen_path = f"{mart}_by_hour", f"{mart}_hours"
    restore_table(spark, seen_path, _SEEN)
    seen = {tuple(r[:4]): r["files"] for r in scan_optional_target(spark, seen_path, _SEEN).collect()}
    stored = _hour_files(spark, layout.silver)
    changed = {hour for hour in seen.keys() | stored.keys() if seen.get(hour) != stored.get(hour, ("",))[0]}
    if changed:
        folders = [path for hour in changed if hour in stored for path in stored[hour][1]]
        rows = scan_folders(spark, layout.silver, folders, SILVER_SCHEMA)
        counts = count_by_dimensions(rows, [*HOUR_COLUMNS, *GROUP], "users_count")
        # An hour that lost all its rows is replaced too, by a count of none.
        none = spark.createDataFrame([(*hour, None, None, 0) for hour in changed], _BY_HOUR)
        counts = counts.select(*_BY_HOUR.fieldNames()).union(none)
        sink_partition_overwrite(counts.hint("rebalance", *HOUR_COLUMNS), by_hour)
    total = scan_optional_target(spark, by_hour, _BY_HOUR).groupBy(*GROUP)
    total = total.agg(F.sum("users_count").alias("users_count")).where("users_count > 0")
    restore_table(spark, mart, MART_SCHEMA)
    replace_table(total, mart)
    noted = spark.createDataFrame([(*hour, files) for hour, (files, _) in stored.items()], _SEEN)
    replace_table(noted.coalesce(1), seen_path)
    return len(changed)


def mart_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows per country and gender in two states of the mart, and the change between them."""
    sides = before.select(*GROUP, F.col("users_count").alias("b"), F.lit(0).alias("a")).union(
        after.select(*GROUP, F.lit(0), "users_count"))
    sums = sides.groupBy(*GROUP).agg(F.sum("b").alias("users_before"), F.sum("a").alias("users_after"))
    return sums.select(*GROUP, "users_before", (F.col("users_after") - F.col("users_before")).alias("change"), "users_after")
