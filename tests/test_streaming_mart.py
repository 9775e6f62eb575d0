"""The streaming mart keeps running counts across restarts; conformance rejects gaps."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lakehour import jobs
from lakehour.operators.vault import conform_schema
from lakehour.plans.marts import country_gender_counts
from lakehour.plans.silver import compact_silver
from lakehour.profile import HOUR_COLUMNS, MART_SCHEMA, SATELLITE_SCHEMA
from lakehour.sources.tables import sink_partition_overwrite
from lakehour.streaming.jobs import stream_users_by_country_gender
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


def test_stream_mart_restart_counts_each_row_once(spark):
    silver = jobs.silver(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, mart, checkpoint = f"{root}/silver", f"{root}/mart", f"{root}/checkpoint"
    days = [r[0] for r in silver.select("day").distinct().orderBy("day").collect()]
    half = silver.filter(F.col("day").isin(days[: len(days) // 2]))
    half.write.partitionBy(*HOUR_COLUMNS).parquet(source)
    stream_users_by_country_gender(spark, source, mart, checkpoint, 20).awaitTermination()
    rest = silver.filter(~F.col("day").isin(days[: len(days) // 2]))
    rest.write.mode("append").partitionBy(*HOUR_COLUMNS).parquet(source)
    stream_users_by_country_gender(spark, source, mart, checkpoint, 20).awaitTermination()
    got = spark_rows(spark.read.schema(MART_SCHEMA).parquet(mart))
    assert_same_rows(got, spark_rows(country_gender_counts(silver)))


def test_stream_mart_follows_rewritten_silver(spark):
    """Compaction and a rebuild write files anew; no row may count twice."""
    silver = jobs.silver(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, mart, checkpoint = f"{root}/silver", f"{root}/mart", f"{root}/checkpoint"

    def run_and_compare(expected):
        stream_users_by_country_gender(spark, source, mart, checkpoint).awaitTermination()
        got = spark_rows(spark.read.schema(MART_SCHEMA).parquet(mart))
        assert_same_rows(got, spark_rows(country_gender_counts(expected)))

    for part in silver.randomSplit([0.5, 0.5], seed=1):
        part.write.mode("append").partitionBy(*HOUR_COLUMNS).parquet(source)
    run_and_compare(silver)
    assert compact_silver(spark, source)
    run_and_compare(silver)
    rebuilt = silver.withColumn("country", F.lit("Norway"))
    sink_partition_overwrite(rebuilt, source)
    run_and_compare(rebuilt)


def test_conform_schema_orders_casts_and_rejects_missing(spark):
    sat = jobs.satellite(spark, data_dir("sf0.001"))
    shuffled = sat.select(*reversed(sat.columns)).withColumn("extra", F.lit(1))
    out = conform_schema(shuffled, SATELLITE_SCHEMA)
    assert out.schema == SATELLITE_SCHEMA
    assert out.count() == sat.count()
    with pytest.raises(Exception):
        conform_schema(sat.drop("hashdiff"), SATELLITE_SCHEMA).schema
