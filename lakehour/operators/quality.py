"""Ingestion and vault health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakehour.functions.hashing import hash_diff, hash_key
from lakehour.functions.json import parse_payload, payload_problem, top_level_names
from lakehour.functions.timestamps import hour_end, hour_start
from lakehour.profile import ATTRIBUTES, DATE_COLUMNS, DECLARED_FIELDS, HOUR_COLUMNS, MESSAGE_KEY

HOUR_MESSAGE_KEY = HOUR_COLUMNS + MESSAGE_KEY


# Only the user id of a payload, for checks that need nothing else from it.
UUID_SCHEMA = StructType([StructField("login", StructType([StructField("uuid", StringType())]))])


def _uuid(payload: str = "payload"):
    return parse_payload(payload, UUID_SCHEMA)["login"]["uuid"]


def hot_users(raw: DataFrame, top: int = 20) -> DataFrame:
    """The keys sending the most distinct messages, with their share of all distinct messages.

    Messages are deduplicated on (partition, offset) first; the hot key is collapsed by partial
    aggregation inside each task before any shuffle, and the top ``top`` is a distributed
    top-k.
    """
    messages = raw.groupBy(*MESSAGE_KEY).agg(F.max("kafka_key").alias("kafka_key"))
    total = messages.select(F.count(F.lit(1))).scalar()
    per_key = (messages.filter(F.col("kafka_key").isNotNull())
               .groupBy("kafka_key").agg(F.count(F.lit(1)).alias("messages")))
    top_rows = per_key.orderBy(F.col("messages").desc(), F.col("kafka_key").asc()).limit(top)
    w = Window.orderBy(F.col("messages").desc(), F.col("kafka_key").asc())
    return top_rows.select(
        "kafka_key", "messages", (F.col("messages") / total).cast("double").alias("share"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def ingest_hour_profile(raw: DataFrame) -> DataFrame:
    """Per landing hour: deliveries, distinct messages, redeliveries, keyless messages,
    messages without a user id, Kafka partitions seen and the producer-time range."""
    per_message = raw.groupBy(*HOUR_MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("kafka_key").isNull().cast("int")).alias("_keyless"),
        F.max(_uuid().isNull().cast("int")).alias("_no_uuid"),
        F.min("kafka_timestamp").alias("_min_ts"),
        F.max("kafka_timestamp").alias("_max_ts"),
    )
    out = per_message.groupBy(*HOUR_COLUMNS).agg(
        F.sum("_copies").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("_keyless").cast("bigint").alias("keyless"),
        F.sum("_no_uuid").cast("bigint").alias("no_uuid"),
        # A topic has a fixed, small set of Kafka partitions, so the per-hour set is bounded;
        # collecting it avoids the extra shuffle level of a distinct count.
        F.size(F.collect_set("kafka_partition")).cast("bigint").alias("partitions"),
        F.min("_min_ts").alias("min_kafka_timestamp"),
        F.max("_max_ts").alias("max_kafka_timestamp"),
    )
    return out.select(
        *HOUR_COLUMNS, "deliveries", "messages",
        (F.col("deliveries") - F.col("messages")).alias("redelivered"),
        "keyless", "no_uuid", "partitions", "min_kafka_timestamp", "max_kafka_timestamp",
    )


def kafka_offset_gaps(raw: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Missing offset ranges between consecutive present offsets of each Kafka partition.

    Offsets are cut into buckets of ``bucket_size``: gaps inside a bucket come from a window
    over that bucket alone, and gaps between buckets from a window over one summary row per
    bucket, so no task ever holds a whole Kafka partition.
    """
    offsets = raw.select(*MESSAGE_KEY).distinct().withColumn(
        "_b", F.floor(F.col("kafka_offset") / F.lit(bucket_size))
    )
    w_in = Window.partitionBy("kafka_partition", "_b").orderBy("kafka_offset")
    inner = (offsets.withColumn("_next", F.lead("kafka_offset").over(w_in))
             .select("kafka_partition", F.col("kafka_offset").alias("_a"), F.col("_next").alias("_z")))
    bounds = offsets.groupBy("kafka_partition", "_b").agg(
        F.min("kafka_offset").alias("_lo"), F.max("kafka_offset").alias("_hi")
    )
    w_b = Window.partitionBy("kafka_partition").orderBy("_b")
    across = bounds.select(
        "kafka_partition", F.col("_hi").alias("_a"), F.lead("_lo").over(w_b).alias("_z")
    )
    pairs = inner.unionByName(across).filter(F.col("_z") - F.col("_a") > 1)
    return pairs.select(
        "kafka_partition",
        (F.col("_a") + 1).alias("gap_start"),
        (F.col("_z") - 1).alias("gap_end"),
        (F.col("_z") - F.col("_a") - 1).alias("missing"),
    )


def landing_lag(raw: DataFrame) -> DataFrame:
    """Distinct messages per landing hour with ``lag_seconds``: hour end minus producer time."""
    messages = raw.groupBy(*HOUR_MESSAGE_KEY).agg(F.max("kafka_timestamp").alias("kafka_timestamp"))
    end = hour_end(*HOUR_COLUMNS)
    lag = (F.unix_micros(end) - F.unix_micros(F.col("kafka_timestamp"))) / F.lit(1_000_000.0)
    return messages.select(
        *HOUR_COLUMNS, "kafka_timestamp", lag.alias("lag_seconds"),
        (F.col("kafka_timestamp") < hour_start(*HOUR_COLUMNS)).alias("_lagged"),
    )


def consumer_lag_by_hour(raw: DataFrame) -> DataFrame:
    """Per landing hour: messages, maximum and average lag, and messages from earlier hours."""
    return landing_lag(raw).groupBy(*HOUR_COLUMNS).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("lag_seconds").cast("double").alias("max_lag_seconds"),
        F.avg("lag_seconds").cast("double").alias("avg_lag_seconds"),
        F.sum(F.col("_lagged").cast("bigint")).alias("lagged"),
    )


def cross_hour_redeliveries(raw: DataFrame) -> DataFrame:
    """Messages delivered into two or more landing hours, with the first and last hour."""
    start = hour_start(*HOUR_COLUMNS)
    per_hour = raw.groupBy(*MESSAGE_KEY, *HOUR_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    out = per_hour.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min(start).alias("first_hour"),
        F.max(start).alias("last_hour"),
        F.sum("_n").cast("bigint").alias("deliveries"),
    )
    return out.filter(F.col("hours") >= 2)


def payload_field_census(raw: DataFrame) -> DataFrame:
    """How many distinct messages carry each top-level JSON field name, case-sensitively.

    Only payloads that are JSON objects contribute; a field holding JSON null counts.
    """
    fields = raw.select(
        *MESSAGE_KEY,
        F.explode(top_level_names("payload")).alias("field_name"),
    ).distinct()
    counts = fields.groupBy("field_name").agg(F.count(F.lit(1)).alias("messages"))
    return counts.withColumn("declared", F.col("field_name").isin(DECLARED_FIELDS))


def quarantine(raw: DataFrame) -> DataFrame:
    """Distinct messages per hour whose payload yields no user id, with the reason.

    Copies of a message within an hour are identical, so rows are filtered before they are
    deduplicated and only the few bad messages cross the shuffle.
    """
    rows = raw.withColumn("_uuid", _uuid()).filter(F.col("_uuid").isNull())
    rows = rows.dropDuplicates(HOUR_MESSAGE_KEY)
    rows = rows.withColumn("reason", payload_problem("payload", "_uuid"))
    return rows.select(
        *HOUR_MESSAGE_KEY, "kafka_key", "kafka_timestamp", "payload", "reason"
    )


def hub_key_check(hub: DataFrame) -> DataFrame:
    """Three counts: NULL keys, repeated keys (each counted once) and keys that are not the
    hash of their business key."""
    mismatch = F.col("user_hk").isNotNull() & (
        F.col("user_bk").isNull() | (F.col("user_hk") != hash_key("user_bk"))
    )
    rows = hub.select(
        F.col("user_hk").isNull().cast("bigint").alias("_null"),
        mismatch.cast("bigint").alias("_bad"),
    ).agg(F.coalesce(F.sum("_null"), F.lit(0)).alias("null_key"),
          F.coalesce(F.sum("_bad"), F.lit(0)).alias("hash_mismatch"))
    repeated = (hub.filter(F.col("user_hk").isNotNull()).groupBy("user_hk").count()
                .filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("repeated_key")))
    return (
        rows.select(F.lit("null_key").alias("problem"), F.col("null_key").alias("rows"))
        .unionByName(repeated.select(F.lit("repeated_key").alias("problem"),
                                     F.col("repeated_key").alias("rows")))
        .unionByName(rows.select(F.lit("hash_mismatch").alias("problem"),
                                 F.col("hash_mismatch").alias("rows")))
    )


def satellite_orphans(satellite: DataFrame, hub: DataFrame) -> DataFrame:
    """Satellite keys without a hub row, with their version count (aggregated before joining)."""
    versions = (satellite.filter(F.col("user_hk").isNotNull())
                .groupBy("user_hk").agg(F.count(F.lit(1)).alias("versions")))
    return versions.join(hub.select("user_hk"), "user_hk", "left_anti")


def vault_reconcile(silver: DataFrame, hub: DataFrame) -> DataFrame:
    """Distinct business keys in silver, in the hub, in both and in just one of them."""
    s = silver.select(F.col("uuid").alias("_k"), F.lit(1).alias("_s"), F.lit(0).alias("_h"))
    h = hub.select(F.col("user_bk").alias("_k"), F.lit(0).alias("_s"), F.lit(1).alias("_h"))
    keys = (s.unionByName(h).filter(F.col("_k").isNotNull())
            .groupBy("_k").agg(F.max("_s").alias("_s"), F.max("_h").alias("_h")))
    both = (F.col("_s") == 1) & (F.col("_h") == 1)
    return keys.agg(
        F.sum("_s").alias("silver_keys"), F.sum("_h").alias("hub_keys"),
        F.sum(both.cast("int")).alias("both"),
        F.sum(((F.col("_s") == 1) & (F.col("_h") == 0)).cast("int")).alias("silver_only"),
        F.sum(((F.col("_s") == 0) & (F.col("_h") == 1)).cast("int")).alias("hub_only"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ["silver_keys", "hub_keys", "both", "silver_only", "hub_only"]])


def hashdiff_collisions(silver: DataFrame) -> DataFrame:
    """Hashdiffs shared by two or more distinct attribute tuples (NULL compared as a value)."""
    # Distinct tuples first, so each is hashed once.
    tuples = silver.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "hashdiff", hash_diff(ATTRIBUTES, DATE_COLUMNS))
    out = tuples.groupBy("hashdiff").agg(
        F.count(F.lit(1)).alias("tuples"), F.sum("_n").cast("bigint").alias("rows")
    )
    return out.filter(F.col("tuples") >= 2)


def satellite_hash_drift(satellite: DataFrame) -> DataFrame:
    """Stored satellite rows whose hashdiff differs from the UTC hash of their attributes."""
    expected = hash_diff(ATTRIBUTES, DATE_COLUMNS)
    return satellite.select("user_hk", "load_dts", "hashdiff", expected.alias("expected_hashdiff")) \
        .filter(~F.col("hashdiff").eqNullSafe(F.col("expected_hashdiff")))


def satellite_version_counts(satellite: DataFrame) -> DataFrame:
    """Per hub key (NULL one group): versions, distinct hashdiffs, first and last load."""
    return satellite.groupBy("user_hk").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("hashdiff").alias("distinct_hashdiffs"),
        F.min("load_dts").alias("first_load"),
        F.max("load_dts").alias("last_load"),
    )


def silver_hour_reconcile(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Per landing hour of raw or silver: distinct raw messages, silver rows, and messages
    present on only one side, showing late raw rows an hour-level backfill never loaded.

    Both sides are tagged and grouped once by (hour, message), so the comparison is one
    aggregation rather than a full outer join.
    """
    r = raw.select(*HOUR_MESSAGE_KEY, F.lit(1).alias("_r"), F.lit(0).alias("_s"))
    s = silver.select(*HOUR_MESSAGE_KEY, F.lit(0).alias("_r"), F.lit(1).alias("_s"))
    per_message = r.unionByName(s).groupBy(*HOUR_MESSAGE_KEY).agg(
        F.max("_r").alias("_r"), F.sum("_s").alias("_s")
    )
    return per_message.groupBy(*HOUR_COLUMNS).agg(
        F.sum("_r").cast("bigint").alias("raw_messages"),
        F.sum("_s").cast("bigint").alias("silver_rows"),
        F.sum(((F.col("_r") == 1) & (F.col("_s") == 0)).cast("bigint")).alias("missing_in_silver"),
        F.sum(((F.col("_r") == 0) & (F.col("_s") > 0)).cast("bigint")).alias("missing_in_raw"),
    )


def vault_load_history(hub: DataFrame, satellite: DataFrame) -> DataFrame:
    """Per load time: hub and satellite rows stored by that load, and how many had a NULL key.

    Both targets are tagged and grouped once by ``load_dts``; loads that wrote only one of the
    targets show zero for the other.
    """
    h = hub.select("load_dts", F.lit(1).alias("_h"), F.lit(0).alias("_s"),
                   F.col("user_hk").isNull().cast("int").alias("_hn"), F.lit(0).alias("_sn"))
    s = satellite.select("load_dts", F.lit(0).alias("_h"), F.lit(1).alias("_s"), F.lit(0).alias("_hn"),
                         F.col("user_hk").isNull().cast("int").alias("_sn"))
    return h.unionByName(s).groupBy("load_dts").agg(
        F.sum("_h").cast("bigint").alias("hub_rows"),
        F.sum("_s").cast("bigint").alias("satellite_rows"),
        F.sum("_hn").cast("bigint").alias("hub_null_keys"),
        F.sum("_sn").cast("bigint").alias("satellite_null_keys"),
    )
