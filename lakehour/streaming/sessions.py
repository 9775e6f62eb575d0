"""Sessions of user activity, kept up to date from a stream of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lakehour.profile import MESSAGE_KEY, RAW_SCHEMA
from lakehour.sources.folders import is_complete, remove_own_folder, visible_entries
from lakehour.streaming.jobs import _file_stream, _start

SESSION_GAP_MINUTES = 30
SESSION_SCHEMA = StructType([
    StructField("kafka_key", StringType()), StructField("session_start", TimestampType()),
    StructField("session_end", TimestampType()), StructField("messages", LongType())])
_VERSION = "batch-"


def activity(messages: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Messages as short sessions: one per user and stretch of time no longer than the gap.

    Messages of one stretch always belong together, so a user who sends most of all messages leaves
    each task as a few rows.
    """
    stretch = F.floor(F.unix_micros("kafka_timestamp") / (gap_minutes * 60_000_000))
    return messages.groupBy("kafka_key", stretch.alias("_stretch")).agg(
        F.min("kafka_timestamp").alias("session_start"), F.max("kafka_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("messages")).drop("_stretch")


def merged_sessions(sessions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Join sessions of a user that lie no more than the gap apart, or overlap."""
    by_start = Window.partitionBy("kafka_key").orderBy("session_start", "session_end")
    until = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(until) > gap_minutes * 60_000_000
    numbered = sessions.withColumn("_new", F.when(until.isNull() | apart, 1).otherwise(0))
    numbered = numbered.withColumn("_number", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("kafka_key", "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages")).drop("_number")


def _versions(spark: SparkSession, path: str) -> list[int]:
    names = [name for name, _ in visible_entries(spark, path) if name.startswith(_VERSION)]
    return sorted(int(n.removeprefix(_VERSION)) for n in names if is_complete(spark, f"{path}/{n}"))


def read_sessions(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The sessions after the latest complete batch, or after the last one below ``before``."""
    versions = [v for v in _versions(spark, path.rstrip("/")) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], SESSION_SCHEMA)
    return spark.read.schema(SESSION_SCHEMA).parquet(f"{path.rstrip('/')}/{_VERSION}{versions[-1]}")


def stream_user_sessions(spark: SparkSession, raw_root: str, path: str, checkpoint: str,
                         max_files_per_trigger: int | None = 1000, available_now: bool = True,
                         gap_minutes: int = SESSION_GAP_MINUTES) -> StreamingQuery:
    """Group each user's messages into sessions as raw files land; read them by :func:`read_sessions`.

    A session ends when nothing follows for more than ``gap_minutes``. A message counts once however
    often and wherever it is delivered, for which the checkpoint keeps the key of every message. It
    counts however late it lands, also when it joins two sessions. Messages without a key are left out.

    Each micro-batch writes all sessions as a new version, made from the last version before it. A batch
    replayed after a stop thus starts from the same sessions again, and nothing is lost or counted twice.
    Versions older than the last two that this query wrote are removed. Keep batches large.
    """
    path, written = path.rstrip("/"), []

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = read_sessions(spark, path, before=batch_id)
        version = f"{path}/{_VERSION}{batch_id}"
        merged_sessions(known.unionByName(activity(batch, gap_minutes)), gap_minutes).write.mode("overwrite").parquet(version)
        written.append(version)
        if len(written) > 2:
            remove_own_folder(spark, written.pop(0))

    stream = _file_stream(spark, raw_root, RAW_SCHEMA, max_files_per_trigger)
    messages = stream.where("kafka_key is not null").select("kafka_key", "kafka_timestamp", *MESSAGE_KEY)
    return _start(messages.dropDuplicates(MESSAGE_KEY), handle, checkpoint, available_now)
