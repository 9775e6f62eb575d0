"""Streaming jobs: raw to silver, silver to vault, silver to the country and gender mart."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakehour.functions.paths import hour_id
from lakehour.operators.ingest import raw_to_silver_rows
from lakehour.operators.marts import count_by_dimensions
from lakehour.plans.vault import load_hub, load_satellite
from lakehour.profile import HOUR_COLUMNS, MART_SCHEMA, MESSAGE_KEY, RAW_SCHEMA, SILVER_SCHEMA
from lakehour.sources.tables import (
    scan_hours,
    scan_optional_target,
    sink_overwrite,
    sink_partition_overwrite,
)

SILVER_KEY = HOUR_COLUMNS + MESSAGE_KEY


def _file_stream(spark: SparkSession, root: str, schema, max_files: int | None,
                 **options: str) -> DataFrame:
    reader = spark.readStream.schema(schema).options(**options)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(root)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _hours_of(batch: DataFrame) -> list[int]:
    """The landing hours (``yyyyMMddHH`` ids) a micro-batch touches."""
    return [r[0] for r in batch.select(hour_id(*HOUR_COLUMNS)).distinct().collect()]


def stream_raw_to_silver(spark: SparkSession, raw_root: str, silver_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = 1000,
                         available_now: bool = True) -> StreamingQuery:
    """Parse raw files into silver as they land, late files for loaded hours included.

    Each micro-batch is parsed, stamped with the batch time and deduplicated per hour, then
    anti-joined with the silver rows of just the hours it touches (a pruned scan), and
    appended partitioned by hour. A message already written for an hour is therefore never
    written again, also when a batch is replayed after a failure.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = raw_to_silver_rows(batch, datetime.now(timezone.utc))
            ids = _hours_of(batch)
            if not ids:
                return
            existing = scan_hours(spark, silver_root, ids, SILVER_SCHEMA)
            new = rows.join(existing.select(*SILVER_KEY), SILVER_KEY, "left_anti")
            (new.hint("rebalance", *HOUR_COLUMNS).write.mode("append")
             .partitionBy(*HOUR_COLUMNS).parquet(silver_root))
        finally:
            batch.unpersist()

    stream = _file_stream(spark, raw_root, RAW_SCHEMA, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now)


def stream_load_vault(spark: SparkSession, silver_root: str, hub_path: str, sat_path: str,
                      checkpoint: str, max_files_per_trigger: int | None = 1000,
                      available_now: bool = True) -> StreamingQuery:
    """Keep hub and satellite current from silver files as they land.

    Each micro-batch loads the hub, then the satellite, against everything the targets hold,
    earlier batches included; null-safe anti-joins make a replayed batch add nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            now = datetime.now(timezone.utc)
            load_hub(spark, batch, hub_path, now, count_before=False)
            load_satellite(spark, batch, sat_path, now, count_before=False)
        finally:
            batch.unpersist()

    stream = _file_stream(spark, silver_root, SILVER_SCHEMA, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now)


def stream_users_by_country_gender(spark: SparkSession, silver_root: str, mart_path: str,
                                   checkpoint: str, max_files_per_trigger: int | None = 1000,
                                   available_now: bool = True) -> StreamingQuery:
    """Running silver row counts per (country, gender), publishing the whole mart each batch.

    New files only tell which hours changed. Those hours are counted again from silver as it is
    now, replace their counts in the table ``<mart_path>_by_hour``, and the mart sums that table.
    Compacting, rebuilding or reloading silver, a restart and a replayed batch therefore neither
    lose nor double-count rows.
    """
    by_hour = f"{mart_path.rstrip('/')}_by_hour"
    schema = StructType([f for f in SILVER_SCHEMA.fields if f.name in HOUR_COLUMNS]
                        + MART_SCHEMA.fields)

    def publish(batch: DataFrame, batch_id: int) -> None:
        stored = scan_hours(spark, silver_root, _hours_of(batch), SILVER_SCHEMA)
        counts = count_by_dimensions(stored, [*HOUR_COLUMNS, "country", "gender"], "users_count")
        sink_partition_overwrite(counts.hint("rebalance", *HOUR_COLUMNS), by_hour)
        total = (scan_optional_target(spark, by_hour, schema).groupBy("country", "gender")
                 .agg(F.sum("users_count").alias("users_count")))
        sink_overwrite(total, mart_path)

    # Files that a compaction replaced before they were read are no loss: their hour has new ones.
    stream = _file_stream(spark, silver_root, SILVER_SCHEMA, max_files_per_trigger,
                          ignoreMissingFiles="true")
    return _start(stream.select(*HOUR_COLUMNS), publish, checkpoint, available_now)
