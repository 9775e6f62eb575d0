"""Raw zone to silver: one hour, every pending hour, every raw hour, and compaction."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehour.operators.ingest import raw_to_silver_rows, resolve_load_time
from lakehour.operators.partitions import hour_files
from lakehour.operators.quality import quarantine
from lakehour.plans.layout import LakeLayout
from lakehour.plans.rewrite import STAGING_PREFIX, folder_schema
from lakehour.profile import HOUR_COLUMNS, RAW_SCHEMA, SILVER_SCHEMA
from lakehour.sources.folders import (
    all_hour_folders,
    Hour,
    HourFolder,
    folders_of_hours,
    hour_folders,
    remove_own_folder,
    visible_entries,
)
from lakehour.sources.tables import (
    scan_folders,
    scan_hour_partition,
    sink_overwrite,
    sink_partition_overwrite,
)


@dataclass
class SilverLoad:
    """What a silver job did: the hours it wrote and the rows it wrote."""

    hours: list[Hour] = field(default_factory=list)
    rows_written: int = 0
    load_time: datetime | None = None


def _write_silver(rows: DataFrame, silver_root: str, hour: Hour | None = None) -> int:
    """Write rows of many hours, or of the one given."""
    # With many hours, rebalance by hour so each hour lands in few, evenly sized files (AQE
    # splits big hours). For a single hour the dedup shuffle already gives one file per output
    # partition, so a second shuffle would buy nothing.
    if hour is None:
        return sink_partition_overwrite(rows.hint("rebalance", *HOUR_COLUMNS), silver_root)
    return sink_partition_overwrite(rows, silver_root, hours=[hour])


def _files_by_folder(spark: SparkSession, root: str, hours: Iterable[Hour]) -> dict[str, set[str]]:
    return {folder.path: {name for name, _ in visible_entries(spark, f"{root}/{folder.path}")}
            for folder in folders_of_hours(spark, root, hours)}


def _write_quarantine(raw: DataFrame, quarantine_root: str, hours: Iterable[Hour]) -> int:
    """Replace the quarantine of all processed hours, also of those without a bad message now."""
    spark, root, hours = raw.sparkSession, quarantine_root.rstrip("/"), list(hours)
    before = _files_by_folder(spark, root, hours)
    bad = quarantine(raw).hint("rebalance", *HOUR_COLUMNS)
    written = sink_partition_overwrite(bad, root)
    after = _files_by_folder(spark, root, hours)
    nothing = spark.createDataFrame([], bad.drop(*HOUR_COLUMNS).schema)
    for folder, files in before.items():
        # A partition overwrite leaves hours without rows as they were.
        if files and files == after.get(folder):
            sink_overwrite(nothing, f"{root}/{folder}")
    return written


def raw_to_silver(spark: SparkSession, layout: LakeLayout, year: int, month: int, day: int,
                  hour: int, load_time: datetime | None = None,
                  with_quarantine: bool = False) -> SilverLoad:
    """Turn one raw landing hour into that hour of silver; safe to rerun.

    The hour's raw directory must exist. Rows are parsed, flattened, stamped with the hour and
    one load time, deduplicated per message, and replace only that hour of silver. Zero rows
    write and clear nothing. With ``with_quarantine`` the hour's messages without a user id
    also replace that hour of the quarantine table.
    """
    lt = resolve_load_time(load_time)
    raw = scan_hour_partition(spark, layout.raw, year, month, day, hour)
    rows = raw_to_silver_rows(raw.drop(*HOUR_COLUMNS), lt, hour=(year, month, day, hour))
    if with_quarantine:
        _write_quarantine(raw, layout.quarantine, [(year, month, day, hour)])
    written = _write_silver(rows, layout.silver, (year, month, day, hour))
    return SilverLoad([(year, month, day, hour)] if written else [], written, lt)


def _folders(spark: SparkSession, table_root: str, table_prefix: str,
             listing: DataFrame | None) -> list[HourFolder]:
    """Hour folders of one table, from storage or from an inventory of the whole lake."""
    if listing is None:
        return hour_folders(spark, table_root)
    prefix = table_prefix.rstrip("/") + "/"
    folder = F.regexp_extract(F.substring("object_key", len(prefix) + 1, 1 << 30), r"^(.*/)", 1)
    rows = hour_files(listing, prefix).select(*HOUR_COLUMNS, folder.alias("folder")).distinct()
    return [HourFolder(tuple(r[:4]), r["folder"]) for r in rows.collect()]


def pending_hour_folders(spark: SparkSession, layout: LakeLayout,
                         listing: DataFrame | None = None) -> list[HourFolder]:
    """Raw folders of the hours silver does not hold, oldest first.

    Directories of both tables are listed, or taken from ``listing``, an inventory of the lake
    with keys relative to its root, as object stores publish for very large buckets. The result
    is bounded by the hours, not the data.
    """
    held = {f.hour for f in _folders(spark, layout.silver, layout.silver_prefix, listing)}
    raw = _folders(spark, layout.raw, layout.raw_prefix, listing)
    return sorted(folder for folder in raw if folder.hour not in held)


def pending_hours(spark: SparkSession, layout: LakeLayout,
                  listing: DataFrame | None = None) -> list[Hour]:
    """Raw hours silver does not hold, in chronological order (a short list of hours)."""
    return sorted({folder.hour for folder in pending_hour_folders(spark, layout, listing)})


def _load_hours(spark: SparkSession, layout: LakeLayout, pending: list[HourFolder],
                load_time: datetime, with_quarantine: bool) -> SilverLoad:
    if not pending:
        return SilverLoad([], 0, load_time)
    hours = {folder.hour for folder in pending}
    raw = scan_folders(spark, layout.raw, [folder.path for folder in pending], RAW_SCHEMA)
    if with_quarantine:
        _write_quarantine(raw, layout.quarantine, hours)
    written = _write_silver(raw_to_silver_rows(raw, load_time), layout.silver)
    # Hours whose raw files hold no rows stay absent from silver.
    loaded = hours & {folder.hour for folder in all_hour_folders(spark, layout.silver)}
    return SilverLoad(sorted(loaded), written, load_time)


def backfill_silver(spark: SparkSession, layout: LakeLayout, load_time: datetime | None = None,
                    with_quarantine: bool = False,
                    listing: DataFrame | None = None) -> SilverLoad:
    """Load every raw hour silver does not hold yet, with one scan and one write.

    Pending hours come from the directories of both tables (or from ``listing``, an inventory of
    the lake), compared as integers; an hour silver holds is never reloaded. The raw scan reads
    exactly the pending folders, and dedup is per hour, so the result equals loading the hours
    one by one. Rerunning after a stop writes only hours still pending; a second run writes
    nothing. Only hours that received rows are reported.
    """
    return _load_hours(spark, layout, pending_hour_folders(spark, layout, listing),
                       resolve_load_time(load_time), with_quarantine)


def rebuild_silver(spark: SparkSession, layout: LakeLayout, load_time: datetime | None = None,
                   with_quarantine: bool = False) -> SilverLoad:
    """Reprocess every raw hour, replacing those silver hours; other hours stay untouched."""
    lt = resolve_load_time(load_time)
    raw = spark.read.schema(RAW_SCHEMA).parquet(layout.raw)
    if with_quarantine:
        _write_quarantine(raw, layout.quarantine,
                          {folder.hour for folder in hour_folders(spark, layout.raw)})
    written = _write_silver(raw_to_silver_rows(raw, lt), layout.silver)
    return SilverLoad([], written, lt)


def backfill_silver_by_hour(spark: SparkSession, layout: LakeLayout,
                            load_time: datetime | None = None) -> list[dict]:
    """Load pending hours one at a time, oldest first, committing each before the next.

    Returns one record per processed hour with its position and rows written. The first failing
    hour stops the run and raises; a rerun resumes at the first hour still pending. Raw folders are
    listed and the load is planned once for all hours; each hour reads its own folders only.
    """
    pending = pending_hour_folders(spark, layout)
    raw = scan_folders(spark, layout.raw, [folder.path for folder in pending], RAW_SCHEMA)
    rows = raw_to_silver_rows(raw, resolve_load_time(load_time))
    done = []
    for seq, hour in enumerate(sorted({folder.hour for folder in pending}), start=1):
        parts = dict(zip(HOUR_COLUMNS, hour))
        of_hour = rows.where(" and ".join(f"{name} = {value}" for name, value in parts.items()))
        done.append({**parts, "seq": seq, "rows_written": _write_silver(of_hour, layout.silver, hour)})
    return done


def _sized_folders(rows: DataFrame, files: dict[str, int]) -> DataFrame:
    """Arrange rows so that a write by hour gives each folder at most its number of files."""
    spark = rows.sparkSession
    wanted = spark.createDataFrame(list(files.items()), "_folder string, _files int")
    folder = F.concat(*[part for c in HOUR_COLUMNS for part in (F.lit(f"{c}="), F.col(c), F.lit("/"))])
    # The share of a row follows from its message, so a task run again gives the same files.
    share = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.col("_files"))
    return (rows.withColumn("_folder", folder).join(wanted, "_folder")
            .repartition("_folder", share).drop("_folder", "_files"))


def compact_silver(spark: SparkSession, silver_root: str,
                   target_file_bytes: int = 128 * 1024 * 1024) -> list[Hour]:
    """Rewrite hours of silver held in more files than their size calls for.

    An hour needs one file for each ``target_file_bytes`` begun; hours with no more than that are
    left alone. Rows are unchanged, and folders keep their names, zero-padded or not. Rows are
    staged in a ``_rewrite-*`` folder of the table, which scans do not see, before they replace
    their hours. The staged rows outlive a run that is stopped, for
    :func:`lakehour.plans.rewrite.restore_hours`. No other job may write the same hours meanwhile.
    """
    root = silver_root.rstrip("/")
    wanted, hours = {}, set()
    for folder in hour_folders(spark, root):
        sizes = [size for _, size in visible_entries(spark, f"{root}/{folder.path}")]
        needed = max(1, math.ceil(sum(sizes) / target_file_bytes))
        if len(sizes) > needed:
            wanted[folder.path] = needed
            hours.add(folder.hour)
    if not wanted:
        return []
    staging = f"{root}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    rows = scan_folders(spark, root, wanted, folder_schema(SILVER_SCHEMA))
    sink_partition_overwrite(_sized_folders(rows, wanted), staging)
    staged = scan_folders(spark, staging, wanted, folder_schema(SILVER_SCHEMA))
    sink_partition_overwrite(_sized_folders(staged, wanted), root)
    remove_own_folder(spark, staging)
    return sorted(hours)


__all__ = [
    "SilverLoad",
    "backfill_silver",
    "backfill_silver_by_hour",
    "compact_silver",
    "pending_hours",
    "raw_to_silver",
    "rebuild_silver",
]
