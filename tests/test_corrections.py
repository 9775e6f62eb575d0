"""Jobs that correct a stored lake, on small lakes. All profiles here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from lakehour.operators import erasure
from lakehour.plans import corrections, rewrite
from lakehour.plans.layout import LakeLayout
from lakehour.plans.silver import rebuild_silver
from lakehour.plans.vault import load_vault
from lakehour.profile import (
    HUB_SCHEMA,
    QUARANTINE_SCHEMA,
    RAW_SCHEMA,
    SATELLITE_SCHEMA,
    SILVER_SCHEMA,
)
from lakehour.sources.tables import scan_partitioned_table, sink_partition_overwrite

T1 = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

ADA = {"gender": "female", "email": "ada@example.org", "name": {"first": "Ada"}}


def messages(spark, payloads, hour=5, keys=None, first=0):
    when = dt.datetime(2026, 3, 1, 5)
    keys = keys or [f"key-{i}" for i in range(len(payloads))]
    rows = [(p if isinstance(p, str) or p is None else json.dumps(p), k, 0, first + i, when, 2026, 3, 1, hour)
            for i, (p, k) in enumerate(zip(payloads, keys))]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def new_lake() -> LakeLayout:
    return LakeLayout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def silver_of(spark, layout):
    rows = scan_partitioned_table(spark, layout.silver).orderBy("hour", "kafka_offset").collect()
    return {(r["hour"], r["kafka_offset"]): r for r in rows}


def test_profiles_return_from_quarantine(spark):
    payloads = [
        {"results": [{**ADA, "login": {"uuid": "u0"}, "dob": "none", "location": {"city": 1.5}}], "info": {}},
        [{**ADA, "login": {"uuid": "u1"}}],
        ADA,
        {"results": [ADA, ADA]},
        [ADA, ADA],
        {"login": {}},
        {"Results": [ADA]},
        '{"results": [' + json.dumps(ADA) + "]} more",
        json.dumps([ADA]) + ', "x": [1]',
        {**ADA, "results": [3]},
        "plain text", "", None, "[]", "5",
        {**ADA, "login": {"uuid": "fine"}},
    ]
    layout = new_lake()
    sink_partition_overwrite(messages(spark, payloads), layout.raw)
    rebuild_silver(spark, layout, T1, with_quarantine=True)
    before = silver_of(spark, layout)
    assert corrections.replay_quarantine(spark, layout, T2) == 4
    after = silver_of(spark, layout)
    changed = {offset: row["uuid"] for (_, offset), row in after.items() if row != before[5, offset]}
    assert changed == {0: "u0", 1: "u1", 2: "key-2", 9: "key-9"}
    assert after[5, 0]["first_name"] == "Ada" and after[5, 0]["city"] == "1.5"
    assert after.keys() == before.keys()
    left = spark.read.schema(QUARANTINE_SCHEMA).parquet(layout.quarantine)
    assert {r[0] for r in left.select("kafka_offset").collect()} == set(range(15)) - {0, 1, 2, 9}
    assert corrections.replay_quarantine(spark, layout, T2) == 0
    assert silver_of(spark, layout) == after


def test_late_messages_join_the_rows_of_their_hour(spark):
    layout = new_lake()
    sink_partition_overwrite(messages(spark, [ADA, ADA]), layout.raw)
    rebuild_silver(spark, layout, T1)
    late = messages(spark, [ADA, "bad"], first=2)
    pending = messages(spark, [ADA], hour=6)
    before = silver_of(spark, layout)
    (late.union(late).union(pending).write.mode("append")
     .partitionBy("year", "month", "day", "hour").parquet(layout.raw))
    assert corrections.load_late_messages(spark, layout, T2) == 2
    after = silver_of(spark, layout)
    assert after.keys() == before.keys() | {(5, 2), (5, 3)}
    assert all(after[key] == row for key, row in before.items())
    assert corrections.load_late_messages(spark, layout, T2) == 0


def erasable_lake(spark) -> LakeLayout:
    """User ``u0`` by key, by payload and by text; their email without any id; and other people."""
    layout = new_lake()
    bob = {"email": "bob@example.org", "name": {"first": "Bob"}}
    payloads = [{**ADA, "login": {"uuid": "u0"}}, "cut off", '{"note": "about u0"', ADA, bob,
                {**bob, "login": {"uuid": "u1"}}, {**ADA, "login": {"uuid": "u2"}}]
    raw = messages(spark, payloads, keys=["u0", "u0", None, None, None, "u1", "u2"])
    only_hers = messages(spark, [{**ADA, "login": {"uuid": "u0"}}], hour=6, keys=["u0"])
    sink_partition_overwrite(raw.union(only_hers), layout.raw)
    rebuild_silver(spark, layout, T1, with_quarantine=True)
    load_vault(spark, scan_partitioned_table(spark, layout.silver), layout.hub, layout.satellite, T1)
    return layout


def offsets(spark, root, schema):
    rows = spark.read.schema(schema).parquet(root).select("hour", "kafka_offset").collect()
    return sorted(tuple(r) for r in rows)


def check_erased(spark, layout):
    assert offsets(spark, layout.raw, RAW_SCHEMA) == [(5, 4), (5, 5), (5, 6)]
    assert offsets(spark, layout.quarantine, QUARANTINE_SCHEMA) == [(5, 4)]
    # Rows of unreadable payloads hold nothing of anyone.
    assert offsets(spark, layout.silver, SILVER_SCHEMA) == [(5, 1), (5, 2), (5, 4), (5, 5), (5, 6)]
    hub = spark.read.schema(HUB_SCHEMA).parquet(layout.hub)
    assert {r["user_bk"] for r in hub.collect()} == {None, "u1", "u2"}
    satellite = spark.read.schema(SATELLITE_SCHEMA).parquet(layout.satellite)
    assert satellite.where("user_hk is null and email = 'ada@example.org'").count() == 0
    mart = spark.read.parquet(layout.mart).agg(F.sum("users_count")).first()[0]
    assert mart == 5


def test_erased_users_leave_every_table(spark):
    layout = erasable_lake(spark)
    report = {r["target"]: tuple(r)[1:] for r in corrections.erase_users(spark, layout, ["u0", ""]).collect()}
    assert report == {"raw_messages": (8, 5, 3), "silver_users": (8, 3, 5), "hub_user": (4, 1, 3),
                      "sat_user_profile": (6, 2, 4)}
    check_erased(spark, layout)
    again = corrections.erase_users(spark, layout, ["u0"]).collect()
    assert {r["rows_erased"] for r in again} == {0}
    # Hours without rows left still count as loaded.
    assert corrections.load_late_messages(spark, layout, T2) == 0


@pytest.mark.parametrize("stop_at", [1, 3, 5])
def test_a_stopped_erasure_is_completed(spark, monkeypatch, stop_at):
    layout = erasable_lake(spark)
    replace, calls = corrections.replace_hours, []

    def stopping(*args):
        calls.append(args)
        if len(calls) > stop_at:
            raise RuntimeError("stopped")
        replace(*args)

    monkeypatch.setattr(corrections, "replace_hours", stopping)
    with pytest.raises(RuntimeError):
        corrections.erase_users(spark, layout, ["u0"])
    monkeypatch.undo()
    corrections.erase_users(spark, layout, ["u0"])
    check_erased(spark, layout)


def test_erasure_searches_payloads_once_where_nothing_is_found(spark, monkeypatch):
    """A user whose id stands only in an escaped form is found; nobody else costs a second search."""
    layout = new_lake()
    escaped = json.dumps({**ADA, "login": {"uuid": "u7"}}).replace("u7", "\\u00757")
    rows = messages(spark, [escaped, {"login": {"uuid": "u1"}}, ADA], keys=["k", "u1", None])
    sink_partition_overwrite(rows, layout.raw)
    searched, mark = [], erasure.mark_messages
    monkeypatch.setattr(erasure, "mark_messages", lambda *a: searched.append(a) or mark(*a))
    reports = [{r["target"]: r["rows_erased"] for r in corrections.erase_users(spark, layout, [user]).collect()}
               for user in ("nobody", "u7")]
    assert [r["raw_messages"] for r in reports] == [0, 2]
    searched.clear()
    corrections.erase_users(spark, layout, ["nobody"])
    assert len(searched) == 2, "messages and quarantine, once each"


def test_repair_merges_and_rehashes_and_survives_a_stop(spark, monkeypatch):
    layout = new_lake()
    hub = [(None, None, T1, "a"), (None, None, T2, "a"), ("h", "u", T2, "a"), ("h", "u", T1, "b")]
    spark.createDataFrame(hub, HUB_SCHEMA).write.parquet(layout.hub)
    values = ("f", "Ada", None, None, None, None, T1, None)
    versions = [("h", T2, "old hash", *values), ("h", T1, "other hash", *values), (None, T1, "x", *values)]
    spark.createDataFrame(versions, SATELLITE_SCHEMA).write.parquet(layout.satellite)

    write, calls = rewrite.sink_overwrite, []

    def stopping(rows, path):
        calls.append(path)
        if len(calls) == 2:
            # What a stop after removing the old table leaves.
            write(rows.limit(0), path)
            (spark.sparkContext._jvm.java.io.File(f"{path}/_SUCCESS")).delete()
            raise RuntimeError("stopped")
        return write(rows, path)

    monkeypatch.setattr(rewrite, "sink_overwrite", stopping)
    with pytest.raises(RuntimeError):
        corrections.repair_vault(spark, layout.hub, layout.satellite)
    monkeypatch.undo()
    for _ in range(2):
        corrections.repair_vault(spark, layout.hub, layout.satellite)
        stored = spark.read.schema(HUB_SCHEMA).parquet(layout.hub).collect()
        assert {(r["user_hk"], r["record_source"]) for r in stored} == {(None, "a"), ("h", "b")}
        repaired = spark.read.schema(SATELLITE_SCHEMA).parquet(layout.satellite).collect()
        assert len(repaired) == 2 and len({r["hashdiff"] for r in repaired}) == 1
        assert {r["load_dts"].day for r in repaired} == {31}
