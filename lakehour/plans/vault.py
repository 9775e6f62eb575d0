"""Insert-only Data Vault loads: hub, satellite, and both in one run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehour.functions.hashing import hash_key
from lakehour.functions.timestamps import timestamp_literal
from lakehour.operators.ingest import resolve_load_time, stamp_audit
from lakehour.operators.vault import (
    conform_schema,
    new_hub_keys,
    new_satellite_versions,
    with_hashes,
)
from lakehour.plans.rewrite import replace_tables
from lakehour.profile import ATTRIBUTES, HUB_SCHEMA, RECORD_SOURCE, SATELLITE_SCHEMA
from lakehour.sources.tables import scan_after_write, scan_optional_target, sink_append


@dataclass
class TargetLoad:
    """Rows of one target before a load, rows the load appended, and rows read back after."""

    target: str
    rows_before: int
    rows_added: int
    rows_after: int | None = None


def new_hub_rows(spark: SparkSession, silver: DataFrame, hub_path: str, load_time: datetime) -> DataFrame:
    """Hub rows a load would append: unseen keys, stamped and cast to the hub schema."""
    existing = scan_optional_target(spark, hub_path, HUB_SCHEMA)
    new = new_hub_keys(silver, existing)
    return conform_schema(stamp_audit(new, load_time, "load_dts", RECORD_SOURCE), HUB_SCHEMA)


def new_satellite_rows(spark: SparkSession, silver: DataFrame, sat_path: str,
                       load_time: datetime) -> DataFrame:
    """Satellite rows a load would append: versions absent from all history."""
    existing = scan_optional_target(spark, sat_path, SATELLITE_SCHEMA)
    new = new_satellite_versions(silver, existing)
    return conform_schema(stamp_audit(new, load_time, "load_dts", None), SATELLITE_SCHEMA)


def _count(spark: SparkSession, path: str, schema) -> int:
    return scan_optional_target(spark, path, schema).count()


def load_hub(spark: SparkSession, silver: DataFrame, hub_path: str,
             load_time: datetime | None = None, count_before: bool = True) -> TargetLoad:
    """Append business keys the hub does not hold yet; existing rows never change.

    Keys match null-safely, so a NULL key is added only once and reruns add nothing. A missing
    or empty hub means an initial load; any other read failure raises before anything is
    written. The appended rows are counted during the write; ``count_before`` also counts the
    rows the hub held (``-1`` when skipped).
    """
    lt = resolve_load_time(load_time)
    before = _count(spark, hub_path, HUB_SCHEMA) if count_before else -1
    added = sink_append(new_hub_rows(spark, silver, hub_path, lt), hub_path)
    return TargetLoad("hub_user", before, added)


def load_satellite(spark: SparkSession, silver: DataFrame, sat_path: str,
                   load_time: datetime | None = None, count_before: bool = True) -> TargetLoad:
    """Append attribute versions the satellite has never stored; never update or delete.

    Versions are compared with all history, so a return to an earlier version is not new.
    Hashdiffs render timestamps in UTC whatever the session zone.
    """
    lt = resolve_load_time(load_time)
    before = _count(spark, sat_path, SATELLITE_SCHEMA) if count_before else -1
    added = sink_append(new_satellite_rows(spark, silver, sat_path, lt), sat_path)
    return TargetLoad("sat_user_profile", before, added)


def load_vault(spark: SparkSession, silver: DataFrame, hub_path: str, sat_path: str,
               load_time: datetime | None = None) -> list[TargetLoad]:
    """Load the hub, then the satellite, from the same silver rows with one load time.

    Silver is scanned once per target; counts are taken during the writes; both targets are
    re-read afterwards. A failed run is recovered by rerunning it.
    """
    lt = resolve_load_time(load_time)
    hub = load_hub(spark, silver, hub_path, lt)
    sat = load_satellite(spark, silver, sat_path, lt)
    hub.rows_after = scan_after_write(spark, hub_path, HUB_SCHEMA).count()
    sat.rows_after = scan_after_write(spark, sat_path, SATELLITE_SCHEMA).count()
    return [hub, sat]


def rebuild_vault(silver: DataFrame, hub_path: str, sat_path: str) -> None:
    """Replace hub and satellite by what silver holds, dated by when silver first held it.

    Keys and versions get the earliest ``ingest_dts`` of their rows as load time, so a later vault
    load over the same silver adds nothing. Both tables are built completely beside the old ones
    before either is replaced; :func:`lakehour.plans.rewrite.restore_table` finishes a stopped run.
    """
    hub = silver.groupBy(F.col("uuid").alias("user_bk")).agg(F.min("ingest_dts").alias("load_dts"))
    hub = hub.withColumns({"user_hk": hash_key("user_bk"), "record_source": F.lit(RECORD_SOURCE)})
    versions = silver.groupBy("uuid", *ATTRIBUTES).agg(F.min("ingest_dts").alias("load_dts"))
    versions = with_hashes(versions).groupBy("user_hk", "hashdiff").agg(
        F.min("load_dts").alias("load_dts"), F.min(F.struct(*ATTRIBUTES)).alias("_v"))
    satellite = versions.select("user_hk", "load_dts", "hashdiff", "_v.*")
    replace_tables({hub_path: conform_schema(hub, HUB_SCHEMA),
                    sat_path: conform_schema(satellite, SATELLITE_SCHEMA)})


def loads_frame(spark: SparkSession, loads: list[TargetLoad],
                columns: tuple[str, ...] = ("rows_before", "rows_added", "rows_after")) -> DataFrame:
    """Load reports as a small DataFrame, one row per target."""
    rows = [tuple([t.target] + [getattr(t, c) for c in columns]) for t in loads]
    ddl = "target string, " + ", ".join(f"{c} bigint" for c in columns)
    return spark.createDataFrame(rows, ddl)


def appended_rows(spark: SparkSession, path: str, schema, load_time: datetime) -> DataFrame:
    """The rows of a target stamped with one run's load time, read fresh from storage."""
    return scan_after_write(spark, path, schema).filter(
        F.col("load_dts") == timestamp_literal(resolve_load_time(load_time))
    )
