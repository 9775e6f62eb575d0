"""Scans, sinks and listings on small tables written to a fresh folder per test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakehour.plans.vault import load_hub
from lakehour.profile import HUB_SCHEMA, RAW_SCHEMA
from lakehour.sources.listing import list_table_files, storage_listing
from lakehour.sources.tables import (
    scan_hour_partition,
    scan_optional_target,
    sink_append,
    sink_partition_overwrite,
)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _hub_rows(spark, n):
    rows = [(f"k{i}", f"b{i}", None, "randomuser.api") for i in range(n)]
    return spark.createDataFrame(rows, HUB_SCHEMA)


def test_optional_target_missing_and_empty(spark, folder):
    assert scan_optional_target(spark, f"{folder}/missing", HUB_SCHEMA).count() == 0
    os.makedirs(f"{folder}/empty")
    assert scan_optional_target(spark, f"{folder}/empty", HUB_SCHEMA).count() == 0


def test_optional_target_corrupt_raises(spark, folder):
    path = f"{folder}/hub"
    _hub_rows(spark, 3).write.parquet(path)
    # Deliberately corrupted file, made up for this test.
    with open(f"{path}/part-corrupt.parquet", "wb") as fh:
        fh.write(b"not a parquet file")
    with pytest.raises(Exception):
        scan_optional_target(spark, path, HUB_SCHEMA).count()


def test_append_counts_and_keeps_rows(spark, folder):
    path = f"{folder}/hub"
    _hub_rows(spark, 3).write.parquet(path)
    assert sink_append(_hub_rows(spark, 2).withColumn("user_hk", F.lit("new")), path) == 2
    assert sink_append(_hub_rows(spark, 0), path) == 0
    assert spark.read.schema(HUB_SCHEMA).parquet(path).count() == 5


def test_partition_overwrite_replaces_only_written_hours(spark, folder):
    path = f"{folder}/t"
    df = spark.createDataFrame([(1, 2026, 3, 1, h) for h in range(3)],
                               "v int, year int, month int, day int, hour int")
    sink_partition_overwrite(df, path)
    sink_partition_overwrite(df.filter("hour = 1").withColumn("v", F.lit(9)), path)
    sink_partition_overwrite(df.limit(0), path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("hour", "v").collect())
    assert got == [(0, 1), (1, 9), (2, 1)]


def test_scan_hour_partition_missing_hour_raises(spark, folder):
    raw = spark.createDataFrame([("{}", None, 0, 1, None, 2026, "03", "01", "05")],
                                "payload string, kafka_key string, kafka_partition int, "
                                "kafka_offset bigint, kafka_timestamp timestamp, year int, "
                                "month string, day string, hour string")
    root = f"{folder}/raw"
    raw.write.partitionBy("year", "month", "day", "hour").parquet(root)
    got = scan_hour_partition(spark, root, 2026, 3, 1, 5)
    assert got.schema == RAW_SCHEMA and got.count() == 1
    with pytest.raises(Exception):
        scan_hour_partition(spark, root, 2026, 3, 1, 6).count()


def test_listings_hide_markers_and_staging(spark, folder):
    keys = ["raw/topic1/year=2026/month=03/day=01/hour=01/part-0.parquet",
            "raw/topic1/year=2026/month=03/day=01/hour=02/_SUCCESS",
            "raw/topic1/year=2026/month=03/day=01/hour=03/",
            "raw/topic1/year=2026/month=03/day=01/hour=04/.part-0.crc",
            "raw/topic1/_temporary/0/year=2026/month=03/day=01/hour=05/part-0.parquet",
            "raw/topic10/year=2026/month=03/day=01/hour=06/part-0.parquet"]
    listing = spark.createDataFrame([(k, 1, None) for k in keys],
                                    "object_key string, size_bytes bigint, last_modified timestamp")
    got = [r[0] for r in list_table_files(listing, "raw/topic1/").collect()]
    assert got == [keys[0]]
    for k in keys:
        full = os.path.join(folder, k)
        if k.endswith("/"):
            os.makedirs(full, exist_ok=True)
            continue
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(b"x")
    found = {r[0] for r in list_table_files(storage_listing(spark, folder), "raw/topic1/").collect()}
    assert found == {keys[0]}
    assert storage_listing(spark, f"{folder}/nothing-here").count() == 0


def test_optional_target_incompatible_schema_raises(spark, folder):
    path = f"{folder}/hub"
    spark.createDataFrame([(1, 2)], "user_hk int, user_bk int").write.parquet(path)
    with pytest.raises(Exception):
        scan_optional_target(spark, path, HUB_SCHEMA).collect()


def test_foreign_and_damaged_targets_raise_before_any_write(spark, folder):
    other = f"{folder}/other"
    spark.range(3).write.parquet(other)
    os.makedirs(f"{folder}/damaged")
    open(f"{folder}/damaged/part-0.parquet", "wb").close()
    silver = spark.createDataFrame([("u",)], "uuid string")
    for path in (other, f"{folder}/damaged"):
        before = sorted(os.listdir(path))
        with pytest.raises(Exception):
            load_hub(spark, silver, path)
        assert sorted(os.listdir(path)) == before
