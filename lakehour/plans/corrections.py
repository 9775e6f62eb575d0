"""Jobs that correct what a lake already holds: late messages, bad payloads, faulty vault loads, erasure.

Each may be run again after a stop. No other job may write the same tables meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakehour.operators import erasure
from lakehour.operators.ingest import raw_to_silver_rows, recovered_profiles
from lakehour.operators.vault import repaired_hub, repaired_satellite
from lakehour.plans.layout import LakeLayout
from lakehour.plans.marts import users_by_country_gender
from lakehour.plans.rewrite import (
    folder_schema,
    replace_hours,
    replace_table,
    restore_hours,
    restore_table,
)
from lakehour.profile import (
    HOUR_COLUMNS,
    HUB_SCHEMA,
    MESSAGE_KEY,
    QUARANTINE_SCHEMA,
    RAW_SCHEMA,
    SATELLITE_SCHEMA,
    SILVER_SCHEMA,
)
from lakehour.sources.folders import Hour, folders_of_hours, hour_folders, remove_own_folder
from lakehour.sources.tables import scan_folders, scan_optional_target, sink_append
from lakehour.sources.workspace import run_folder

SILVER_KEY = HOUR_COLUMNS + MESSAGE_KEY


def _scan_held(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of an hour-partitioned table; none if it does not exist yet."""
    return scan_folders(spark, root, [f.path for f in hour_folders(spark, root)], schema)


def _hours(rows: DataFrame) -> list[Hour]:
    return [tuple(r) for r in rows.select(*HOUR_COLUMNS).distinct().collect()]


def load_late_messages(spark: SparkSession, layout: LakeLayout,
                       load_time: datetime | None = None) -> int:
    """Add raw messages that silver lacks in hours it holds; returns the rows added.

    Such messages landed after their hour was loaded. Stored rows stay as they are, and hours silver
    lacks are left to the backfill. Only message keys are compared; payloads are read in the hours
    that have late messages, and in no others.
    """
    held = hour_folders(spark, layout.silver)
    folders = folders_of_hours(spark, layout.raw, {f.hour for f in held})
    raw = scan_folders(spark, layout.raw, [f.path for f in folders], RAW_SCHEMA)
    silver = scan_folders(spark, layout.silver, [f.path for f in held], SILVER_SCHEMA)
    keys = raw.select(*SILVER_KEY)
    found = run_folder(spark, "late")
    keys.distinct().join(silver.select(*SILVER_KEY), SILVER_KEY, "left_anti").write.parquet(found)
    late = spark.read.schema(keys.schema).parquet(found)
    hours = set(_hours(late))
    raw = scan_folders(spark, layout.raw, [f.path for f in folders if f.hour in hours], RAW_SCHEMA)
    rows = raw_to_silver_rows(raw.join(late, SILVER_KEY, "left_semi"), load_time)
    added = sink_append(rows.hint("rebalance", *HOUR_COLUMNS), layout.silver, HOUR_COLUMNS)
    remove_own_folder(spark, found)
    return added


def replay_quarantine(spark: SparkSession, layout: LakeLayout,
                      load_time: datetime | None = None) -> int:
    """Put the profiles that quarantined messages still yield into silver; returns their number.

    Each replaces the row its message has in silver and leaves the quarantine. Messages that yield no
    profile, or that silver does not hold, stay in quarantine.
    """
    restore_hours(spark, layout.silver)
    restore_hours(spark, layout.quarantine, QUARANTINE_SCHEMA)
    profiles = recovered_profiles(_scan_held(spark, layout.quarantine, QUARANTINE_SCHEMA), load_time)
    folders = folders_of_hours(spark, layout.silver, _hours(profiles))
    paths = [f.path for f in folders]
    held = scan_folders(spark, layout.silver, paths, SILVER_SCHEMA).select(*SILVER_KEY)
    found = run_folder(spark, "recovered")
    profiles.join(held, SILVER_KEY, "left_semi").write.parquet(found)
    recovered = spark.read.schema(SILVER_SCHEMA).parquet(found)
    hours = _hours(recovered)

    def rewrite(root: str, schema: StructType, change: Callable[[DataFrame], DataFrame]) -> None:
        touched = folders_of_hours(spark, root, hours)
        rows = scan_folders(spark, root, [f.path for f in touched], folder_schema(schema))
        replace_hours(change(rows), root, touched)

    def same_message(rows: DataFrame, new: DataFrame):
        # Folder names such as month=03 are text, so hours are compared as numbers.
        hour = [rows[c].cast("int") == new[c] for c in HOUR_COLUMNS]
        return hour + [rows[c] == new[c] for c in MESSAGE_KEY]

    def with_profiles(rows: DataFrame) -> DataFrame:
        new = recovered.withColumn("_found", F.lit(True))
        values = [rows[c] if c in HOUR_COLUMNS
                  else F.when(new["_found"], new[c]).otherwise(rows[c]).alias(c) for c in rows.columns]
        return rows.join(new, same_message(rows, new), "left").select(*values)

    if hours:
        rewrite(layout.silver, SILVER_SCHEMA, with_profiles)
        rewrite(layout.quarantine, QUARANTINE_SCHEMA,
                lambda rows: rows.join(recovered, same_message(rows, recovered), "left_anti"))
    count = recovered.count()
    remove_own_folder(spark, found)
    return count


def repair_vault(spark: SparkSession, hub_path: str, sat_path: str) -> None:
    """Give satellite versions the hash of their attributes and merge repeated rows of both tables.

    Merged rows keep their earliest load time. A table is replaced once its repaired copy is complete.
    """
    for path, schema, repaired in ((hub_path, HUB_SCHEMA, repaired_hub),
                                   (sat_path, SATELLITE_SCHEMA, repaired_satellite)):
        restore_table(spark, path, schema)
        replace_table(repaired(scan_optional_target(spark, path, schema)), path)


def erase_users(spark: SparkSession, layout: LakeLayout, uuids: Iterable[str]) -> DataFrame:
    """Erase users from raw, quarantine, silver and vault, and rebuild the country and gender mart.

    ``uuids`` is a request of some hundred ids at most, since every payload is searched for each;
    blank ids are ignored. Rows without any user id go too when they carry an email of these users.
    They go first: as long as such a row exists, so do the rows that tell whose it is, and a run
    after a stop completes the erasure. ``_rewrite-*`` folders of earlier stopped runs may hold the
    users as well and have to be removed by hand. Returns rows before, erased and after per table.
    """
    ids = sorted({u for u in uuids if u and u.strip()})
    if not ids:
        raise ValueError("no user to erase")
    by_hour = {"raw_messages": (layout.raw, RAW_SCHEMA, erasure.mark_messages),
               "quarantine": (layout.quarantine, QUARANTINE_SCHEMA, erasure.mark_messages),
               "silver_users": (layout.silver, SILVER_SCHEMA, erasure.mark_silver)}
    whole = {"hub_user": (layout.hub, HUB_SCHEMA, erasure.mark_hub),
             "sat_user_profile": (layout.satellite, SATELLITE_SCHEMA, erasure.mark_satellite)}
    for root, schema, _ in by_hour.values():
        restore_hours(spark, root, schema)
    for path, schema, _ in whole.values():
        restore_table(spark, path, schema)

    def stored(name: str) -> DataFrame:
        if name in by_hour:
            return _scan_held(spark, *by_hour[name][:2])
        return scan_optional_target(spark, *whole[name][:2])

    def marked(name: str) -> DataFrame:
        return (by_hour | whole)[name][2](stored(name), ids)

    names = [*by_hour, *whole]
    found = run_folder(spark, "erased")
    # The large tables are searched once; after that, only hours to rewrite are read again.
    counted = {}
    for name in by_hour:
        rows = erasure.marked_counts(marked(name), HOUR_COLUMNS)
        rows.write.parquet(f"{found}/{name}")
        counted[name] = spark.read.schema(rows.schema).parquet(f"{found}/{name}")
    erasure.emails_of_named([*counted.values(), *map(marked, whole)]).write.parquet(f"{found}/emails")
    emails = spark.read.schema("_email string").parquet(f"{found}/emails")
    before = {name: stored(name).count() for name in names}
    erased = dict.fromkeys(names, 0)
    steps = ((lambda rows: erasure.found_by_email(rows, emails),
              lambda rows: erasure.not_found_by_email(rows, emails)),
             (lambda rows: rows.where("_named"), lambda rows: rows.where("not _named")))
    for theirs, others in steps:
        for name, (root, schema, mark) in by_hour.items():
            counts = theirs(counted[name]).groupBy(*HOUR_COLUMNS).agg(F.sum("_rows").alias("rows")).collect()
            touched = folders_of_hours(spark, root, [tuple(r[:4]) for r in counts])
            if touched:
                rows = scan_folders(spark, root, [f.path for f in touched], folder_schema(schema))
                kept = others(mark(rows, ids)).select(*schema.fieldNames())
                replace_hours(kept, root, touched)
            erased[name] += sum(r["rows"] for r in counts)
        for name, (path, schema, _) in whole.items():
            count = theirs(marked(name)).count()
            if count:
                replace_table(others(marked(name)).select(*schema.fieldNames()), path)
            erased[name] += count
    remove_own_folder(spark, found)
    users_by_country_gender(spark, _scan_held(spark, layout.silver, SILVER_SCHEMA), layout.mart)
    return spark.createDataFrame(
        [(name, before[name], erased[name], before[name] - erased[name])
         for name in names if name != "quarantine"],
        "target string, rows_before bigint, rows_erased bigint, rows_after bigint")
