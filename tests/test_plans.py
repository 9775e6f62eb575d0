"""Laws of the composite jobs on a small lake landed from the sf0.001 tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakehour import jobs, reference_sql
from lakehour.plans import silver as silver_plans
from lakehour.plans import vault as vault_plans
from lakehour.plans.layout import LakeLayout
from lakehour.plans.rewrite import restore_hours
from lakehour.profile import HOUR_COLUMNS, HUB_SCHEMA, SATELLITE_SCHEMA, SILVER_SCHEMA
from lakehour.sources.tables import scan_hours, scan_partitioned_table
from lakehour.streaming import jobs as streams
from tests.conftest import data_dir

T1 = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def land(spark, with_silver=True, with_vault=True) -> LakeLayout:
    tables = data_dir("sf0.001")
    layout = LakeLayout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    raw = jobs.raw(spark, tables).withColumns(
        {c: F.lpad(F.col(c).cast("string"), 2, "0") for c in ["month", "day", "hour"]})
    raw.write.partitionBy(*HOUR_COLUMNS).parquet(layout.raw)
    if with_silver:
        jobs.silver(spark, tables).write.partitionBy(*HOUR_COLUMNS).parquet(layout.silver)
    if with_vault:
        jobs.hub(spark, tables).write.parquet(layout.hub)
        jobs.satellite(spark, tables).write.parquet(layout.satellite)
    return layout


def rows_of(spark, path, schema=SILVER_SCHEMA, drop=("ingest_dts",)):
    df = scan_partitioned_table(spark, path, schema).drop(*drop)
    return sorted(map(tuple, df.collect()), key=repr)


def test_backfill_once_then_nothing(spark):
    layout = land(spark)
    first = silver_plans.backfill_silver(spark, layout, T1)
    assert first.hours and first.rows_written > 0
    second = silver_plans.backfill_silver(spark, layout, T2)
    assert second.hours == [] and second.rows_written == 0


def test_backfill_equals_hour_by_hour(spark):
    a, b = land(spark), land(spark)
    silver_plans.backfill_silver(spark, a, T1)
    done = silver_plans.backfill_silver_by_hour(spark, b, T1)
    assert [d["seq"] for d in done] == list(range(1, len(done) + 1))
    assert rows_of(spark, a.silver) == rows_of(spark, b.silver)


def test_hour_by_hour_plans_once_and_lists_no_other_hour(spark, monkeypatch):
    """Three hours of two made-up messages each."""
    layout, plan, planned = LakeLayout(tempfile.mkdtemp(prefix="run-", dir="/tmp")), silver_plans.raw_to_silver_rows, []
    raw = spark.range(6).selectExpr(
        "'{}' payload", "'k' kafka_key", "0 kafka_partition", "id kafka_offset", "timestamp'2026-03-01' kafka_timestamp",
        "2026 year", "'03' month", "'01' day", "concat('0', id % 3) hour")
    raw.write.partitionBy(*HOUR_COLUMNS).parquet(layout.raw)
    monkeypatch.setattr(silver_plans, "raw_to_silver_rows", lambda *a, **k: planned.append(1) or plan(*a, **k))
    monkeypatch.setattr("lakehour.sources.tables.all_hour_folders", lambda *_: pytest.fail("lists every hour"))
    done = silver_plans.backfill_silver_by_hour(spark, layout, T1)
    assert [(d["hour"], d["seq"], d["rows_written"]) for d in done] == [(0, 1, 2), (1, 2, 2), (2, 3, 2)]
    assert len(planned) == 1 and len(rows_of(spark, layout.silver)) == 6
    assert silver_plans.backfill_silver_by_hour(spark, layout, T2) == []


def test_raw_to_silver_rerun_gives_same_rows(spark):
    layout = land(spark)
    y, m, d, h = silver_plans.pending_hours(spark, layout)[-1]
    silver_plans.raw_to_silver(spark, layout, y, m, d, h, T1)
    once = rows_of(spark, layout.silver)
    silver_plans.raw_to_silver(spark, layout, y, m, d, h, T2)
    assert rows_of(spark, layout.silver) == once
    with pytest.raises(Exception):
        silver_plans.raw_to_silver(spark, layout, 1999, 1, 1, 0, T1)


def test_vault_rerun_adds_nothing_and_batches_equal_one_load(spark):
    whole, parts = land(spark), land(spark)
    silver = jobs.silver(spark, data_dir("sf0.001"))
    loads = vault_plans.load_vault(spark, silver, whole.hub, whole.satellite, T1)
    assert all(t.rows_after == t.rows_before + t.rows_added for t in loads)
    again = vault_plans.load_vault(spark, silver, whole.hub, whole.satellite, T2)
    assert [t.rows_added for t in again] == [0, 0]
    days = [r[0] for r in silver.select("day").distinct().orderBy("day").collect()]
    for lo in range(0, len(days), 10):
        part = silver.filter(F.col("day").isin(days[lo:lo + 10]))
        vault_plans.load_vault(spark, part, parts.hub, parts.satellite, T1)
    for path, schema in [(whole.hub, HUB_SCHEMA), (parts.hub, HUB_SCHEMA)]:
        assert spark.read.schema(schema).parquet(path).count() == \
            spark.read.schema(schema).parquet(whole.hub).count()
    key = ["user_hk", "hashdiff"]
    w = spark.read.schema(SATELLITE_SCHEMA).parquet(whole.satellite).select(*key)
    p = spark.read.schema(SATELLITE_SCHEMA).parquet(parts.satellite).select(*key)
    assert w.exceptAll(p).count() == 0 and p.exceptAll(w).count() == 0


def test_initial_load_into_missing_targets_keys_in_hub(spark):
    layout = land(spark, with_vault=False)
    silver = jobs.silver(spark, data_dir("sf0.001"))
    vault_plans.load_vault(spark, silver, layout.hub, layout.satellite, T1)
    hub = spark.read.schema(HUB_SCHEMA).parquet(layout.hub)
    sat = spark.read.schema(SATELLITE_SCHEMA).parquet(layout.satellite)
    assert hub.filter(F.col("user_hk").isNull()).count() == 1
    assert sat.join(hub, sat.user_hk.eqNullSafe(hub.user_hk), "left_anti").count() == 0


def files_of(root):
    """Data files per hour folder."""
    return Counter(str(f.parent) for f in Path(root).glob("year=*/*/*/*/*.parquet"))


def land_padded(spark, files=3) -> str:
    """Silver rows in several files an hour, in zero-padded folders."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/silver"
    padded = jobs.silver(spark, data_dir("sf0.001")).withColumns(
        {c: F.lpad(F.col(c).cast("string"), 2, "0") for c in ["month", "day", "hour"]})
    for _ in range(files):
        padded.repartition(1).write.mode("append").partitionBy(*HOUR_COLUMNS).parquet(root)
    return root


def test_compaction_reduces_files_and_keeps_rows_and_folders(spark):
    root = land_padded(spark)
    before, rows = files_of(root), rows_of(spark, root, drop=())
    hours = silver_plans.compact_silver(spark, root)
    assert set(before.values()) == {3} and len(hours) == len(before)
    assert files_of(root) == dict.fromkeys(before, 1)
    assert rows_of(spark, root, drop=()) == rows
    assert silver_plans.compact_silver(spark, root) == []
    assert not list(Path(root).glob("_rewrite-*"))


def test_hours_of_a_stopped_compaction_return(spark, monkeypatch):
    root = land_padded(spark, files=2)
    rows = rows_of(spark, root, drop=())
    write, calls = silver_plans.sink_partition_overwrite, []

    def stop_while_replacing(df, target):
        calls.append(target)
        if len(calls) == 1:
            return write(df, target)
        # What a stop between removing an hour and putting its new files in place leaves.
        lost = sorted(Path(root).glob("year=*/*/*/*"))[0]
        lost.rename(lost.parent / "_lost")
        raise RuntimeError("stopped")

    monkeypatch.setattr(silver_plans, "sink_partition_overwrite", stop_while_replacing)
    with pytest.raises(RuntimeError):
        silver_plans.compact_silver(spark, root)
    monkeypatch.undo()
    assert len(rows_of(spark, root, drop=())) < len(rows)
    assert len(restore_hours(spark, root)) == 1
    assert rows_of(spark, root, drop=()) == rows
    assert restore_hours(spark, root) == []


def test_pending_hours_need_no_scan_whatever_the_file_sizes(spark):
    layout = LakeLayout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for hour in range(3):
        folder = Path(layout.raw) / f"year=2026/month=03/day=01/hour=0{hour}"
        folder.mkdir(parents=True)
        with open(folder / "part-0.parquet", "wb") as sparse:
            sparse.truncate(1 << 33)
    held = Path(layout.silver) / "year=2026/month=3/day=1/hour=1"
    held.mkdir(parents=True)
    (held / "part-0.parquet").touch()
    (Path(layout.silver) / "year=2026/month=3/day=1/hour=2").mkdir()
    spark.sparkContext.setJobGroup("pending", "pending hours")
    assert silver_plans.pending_hours(spark, layout) == [(2026, 3, 1, 0), (2026, 3, 1, 2)]
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("pending")


def test_backfill_reports_only_hours_that_received_rows(spark):
    layout = LakeLayout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    raw = jobs.raw(spark, data_dir("sf0.001")).drop(*HOUR_COLUMNS)
    raw.limit(5).write.parquet(f"{layout.raw}/year=2026/month=03/day=01/hour=01")
    raw.limit(0).write.parquet(f"{layout.raw}/year=2026/month=03/day=01/hour=02")
    load = silver_plans.backfill_silver(spark, layout, T1)
    assert load.hours == [(2026, 3, 1, 1)] and load.rows_written > 0
    assert silver_plans.backfill_silver(spark, layout, T1).hours == []


def test_stream_restart_neither_loses_nor_repeats(spark):
    layout = land(spark, with_vault=False)
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    q = streams.stream_raw_to_silver(spark, layout.raw, layout.silver, checkpoint,
                                     max_files_per_trigger=50)
    q.awaitTermination()
    first = rows_of(spark, layout.silver)
    q = streams.stream_raw_to_silver(spark, layout.raw, layout.silver, checkpoint,
                                     max_files_per_trigger=50)
    q.awaitTermination()
    assert rows_of(spark, layout.silver) == first
    fresh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    q = streams.stream_raw_to_silver(spark, layout.raw, layout.silver, fresh,
                                     max_files_per_trigger=7)
    q.awaitTermination()
    assert rows_of(spark, layout.silver) == first


def test_hour_scan_reads_only_its_folders(spark):
    layout = land(spark, with_vault=False)
    (hour, *_) = silver_plans.pending_hours(spark, LakeLayout(layout.root + "/none",
                                                              raw_location=layout.raw))
    y, m, d, h = hour
    scan = scan_hours(spark, layout.raw, [((y * 100 + m) * 100 + d) * 100 + h], jobs.RAW_SCHEMA)
    folder = f"year={y}/month={m:02d}/day={d:02d}/hour={h:02d}/"
    assert scan.inputFiles() and all(folder in f for f in scan.inputFiles())
    assert scan_hours(spark, layout.raw, [1999010100], jobs.RAW_SCHEMA).count() == 0


def test_vault_comparison_matches_sql(spark, duck_for):
    tables = data_dir("odd")
    silver = jobs.silver(spark, tables)
    for make, table, key in [(vault_plans.new_hub_rows, "hub_user", "anti_join_key"),
                             (vault_plans.new_satellite_rows, "sat_user_profile",
                              "anti_join_composite")]:
        sql = f"SELECT count(*) FROM ({reference_sql.QUERIES[key]})"
        expected = duck_for(tables).execute(sql).fetchall()[0][0]
        assert make(spark, silver, f"{tables}/{table}.parquet", T1).count() == expected


def test_quarantine_of_an_hour_is_replaced_when_reprocessed(spark):
    layout = LakeLayout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Payloads made up for the test; the second one is repaired before the second run.
    good, bad = '{"login":{"uuid":"u1"}}', '{"login":'

    def land_hour(hour, payloads):
        rows = [(p, "k", 0, i, T1) for i, p in enumerate(payloads)]
        spark.createDataFrame(rows, "payload string, kafka_key string, kafka_partition int, "
                                    "kafka_offset bigint, kafka_timestamp timestamp") \
            .write.mode("overwrite").parquet(f"{layout.raw}/year=2026/month=03/day=01/hour=0{hour}")

    def quarantined():
        return sorted((r["hour"], r["kafka_offset"], r["reason"])
                      for r in spark.read.parquet(layout.quarantine).collect())

    land_hour(1, [good, bad])
    land_hour(2, [bad, bad])
    silver_plans.backfill_silver(spark, layout, T1, with_quarantine=True)
    assert quarantined() == [(1, 1, "malformed"), (2, 0, "malformed"), (2, 1, "malformed")]
    land_hour(1, [good, good])
    silver_plans.raw_to_silver(spark, layout, 2026, 3, 1, 1, T2, with_quarantine=True)
    assert quarantined() == [(2, 0, "malformed"), (2, 1, "malformed")]
    land_hour(2, [good, bad])
    silver_plans.rebuild_silver(spark, layout, T2, with_quarantine=True)
    assert quarantined() == [(2, 1, "malformed")]


def test_backfill_from_an_inventory_equals_listing(spark):
    from lakehour.sources.listing import storage_listing

    a, b = land(spark), land(spark)
    inventory = storage_listing(spark, b.root).collect()
    listing = spark.createDataFrame(inventory, "object_key string, size_bytes bigint, "
                                               "last_modified timestamp")
    first = silver_plans.backfill_silver(spark, a, T1)
    second = silver_plans.backfill_silver(spark, b, T1, listing=listing)
    assert first.hours == second.hours and first.rows_written == second.rows_written
    assert rows_of(spark, a.silver) == rows_of(spark, b.silver)


def test_hours_in_padded_folders_are_replaced(spark):
    """A silver table that another tool wrote with month=03 keeps its rows when hours are redone."""
    layout = land(spark, with_silver=False, with_vault=False)
    silver_plans.backfill_silver(spark, layout, T1)
    before, padded = rows_of(spark, layout.silver), LakeLayout(f"{layout.root}/padded", raw_location=layout.raw)
    texts = {c: F.lpad(F.col(c).cast("string"), 2, "0") for c in ["month", "day", "hour"]}
    stored = scan_partitioned_table(spark, layout.silver, SILVER_SCHEMA)
    stored.withColumns(texts).write.partitionBy(*HOUR_COLUMNS).parquet(padded.silver)
    folders = sorted(str(p) for p in Path(padded.silver).glob("*/*/*/*"))

    hour = jobs.raw(spark, data_dir("sf0.001")).agg(F.max(F.struct(*HOUR_COLUMNS))).first()[0]
    silver_plans.raw_to_silver(spark, padded, *hour, T2)
    assert rows_of(spark, padded.silver) == before
    silver_plans.rebuild_silver(spark, padded, T2)
    assert rows_of(spark, padded.silver) == before
    assert sorted(str(p) for p in Path(padded.silver).glob("*/*/*/*")) == folders

    # An hour that an earlier load had doubled beside its padded folder is whole again.
    one = scan_partitioned_table(spark, layout.silver, SILVER_SCHEMA).where(
        F.struct(*HOUR_COLUMNS) == F.struct(*map(F.lit, hour)))
    one.write.mode("append").partitionBy(*HOUR_COLUMNS).parquet(padded.silver)
    assert len(rows_of(spark, padded.silver)) > len(before)
    silver_plans.raw_to_silver(spark, padded, *hour, T2)
    assert rows_of(spark, padded.silver) == before
