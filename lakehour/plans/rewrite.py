"""Replace stored tables, or hours of them, by rows derived from what they hold.

New rows are staged completely before anything old goes. A run stopped while it replaces leaves
its staged copy behind, from which the functions here restore what was lost. Staged copies of
stopped runs are kept until someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lakehour.profile import HOUR_COLUMNS, SILVER_SCHEMA
from lakehour.sources.folders import (
    Hour,
    HourFolder,
    hidden_folders,
    hour_folders,
    is_complete,
    remove_own_folder,
)
from lakehour.sources.tables import scan_folders, sink_overwrite, sink_partition_overwrite

STAGING_PREFIX = "_rewrite-"


def folder_schema(schema: StructType) -> StructType:
    """``schema`` with the hour columns as text, which keeps the names of zero-padded folders."""
    return StructType([StructField(f.name, StringType()) if f.name in HOUR_COLUMNS else f
                       for f in schema.fields])


def replace_hours(rows: DataFrame, root: str, folders: Iterable[HourFolder]) -> None:
    """Replace the given hour folders by ``rows``, read with :func:`folder_schema`.

    A folder without rows left keeps one empty file, so its hour still counts as loaded.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    staging = f"{root}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    sink_partition_overwrite(rows.hint("rebalance", *HOUR_COLUMNS), staging)
    filled = {folder.path for folder in hour_folders(spark, staging)}
    sink_partition_overwrite(scan_folders(spark, staging, filled, rows.schema), root)
    nothing = spark.createDataFrame([], rows.drop(*HOUR_COLUMNS).schema)
    for folder in folders:
        if folder.path not in filled:
            sink_overwrite(nothing, f"{root}/{folder.path}")
    remove_own_folder(spark, staging)


def restore_hours(spark: SparkSession, root: str, schema: StructType = SILVER_SCHEMA) -> list[Hour]:
    """Bring back hours that a stopped rewrite had removed but not yet replaced.

    Replacing an hour removes its old files first, so a run stopped at that moment leaves the hour
    only in its ``_rewrite-*`` folder. Hours that the table holds are not touched. Remove those
    folders afterwards, or hours deleted later on purpose would return with the next call.
    """
    root = root.rstrip("/")
    restored = []
    for staging in hidden_folders(spark, root, STAGING_PREFIX):
        held = {folder.hour for folder in hour_folders(spark, root)}
        lost = [folder for folder in hour_folders(spark, staging) if folder.hour not in held]
        if lost:
            rows = scan_folders(spark, staging, [f.path for f in lost], folder_schema(schema))
            sink_partition_overwrite(rows.hint("rebalance", *HOUR_COLUMNS), root)
            restored += [folder.hour for folder in lost]
    return sorted(restored)


def replace_tables(tables: dict[str, DataFrame]) -> None:
    """Replace unpartitioned tables, by path, once the new rows of all are complete."""
    staged = {}
    for path, rows in tables.items():
        path = path.rstrip("/")
        staged[path] = f"{path}{STAGING_PREFIX}{uuid.uuid4().hex}"
        sink_overwrite(rows, staged[path])
    for (path, staging), rows in zip(staged.items(), tables.values()):
        spark = rows.sparkSession
        sink_overwrite(spark.read.schema(rows.schema).parquet(staging), path)
        remove_own_folder(spark, staging)


def replace_table(rows: DataFrame, path: str) -> None:
    """Replace an unpartitioned table by ``rows``, which may be read from it."""
    replace_tables({path: rows})


def restore_table(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Finish replacing a table if a run stopped while doing so; call before any other load."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    if is_complete(spark, path):
        return False
    for staging in hidden_folders(spark, parent, name + STAGING_PREFIX):
        if is_complete(spark, staging):
            sink_overwrite(spark.read.schema(schema).parquet(staging), path)
            return True
    return False
