"""The user-profile feed: schemas, column groups and constants shared by every job.

The feed carries one JSON user profile per Kafka message. Only nine leaves of the payload are
kept; everything else in the payload is ignored.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Constant lineage tag written on silver and hub rows.
RECORD_SOURCE = "randomuser.api"

# Landing-hour partition columns, in directory order.
HOUR_COLUMNS = ["year", "month", "day", "hour"]

# A Kafka message is identified by its partition and offset.
MESSAGE_KEY = ["kafka_partition", "kafka_offset"]

# Raw zone file schema (partition columns come from the directory names).
RAW_FILE_SCHEMA = StructType(
    [
        StructField("payload", StringType()),
        StructField("kafka_key", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_timestamp", TimestampType()),
    ]
)

HOUR_SCHEMA = StructType([StructField(c, IntegerType()) for c in HOUR_COLUMNS])

RAW_SCHEMA = StructType(RAW_FILE_SCHEMA.fields + HOUR_SCHEMA.fields)


# Messages set aside because their payload yields no user id.
QUARANTINE_SCHEMA = StructType(
    [
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_key", StringType()),
        StructField("kafka_timestamp", TimestampType()),
        StructField("payload", StringType()),
        StructField("reason", StringType()),
    ]
    + HOUR_SCHEMA.fields
)


def _struct(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


# The declared part of the JSON payload; unknown fields are ignored when parsing.
PAYLOAD_SCHEMA = StructType(
    [
        StructField("gender", StringType()),
        StructField("email", StringType()),
        StructField("name", _struct("first", "last")),
        StructField("login", _struct("uuid")),
        StructField("location", _struct("country", "city")),
        StructField("registered", _struct("date")),
        StructField("dob", _struct("date")),
    ]
)

# Top-level payload fields the schema declares.
DECLARED_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]

# Silver column name -> path of the payload leaf it comes from.
PAYLOAD_LEAVES = {
    "uuid": "login.uuid",
    "first_name": "name.first",
    "last_name": "name.last",
    "gender": "gender",
    "email": "email",
    "country": "location.country",
    "city": "location.city",
    "registered_date": "registered.date",
    "dob_date": "dob.date",
}

# Columns holding dates, which are parsed from text into timestamps.
DATE_COLUMNS = ["registered_date", "dob_date"]

# The eight profile attributes, in the order the satellite hashdiff joins them.
ATTRIBUTES = [
    "gender",
    "first_name",
    "last_name",
    "email",
    "country",
    "city",
    "registered_date",
    "dob_date",
]

SILVER_SCHEMA = StructType(
    [
        StructField("uuid", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("gender", StringType()),
        StructField("email", StringType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("registered_date", TimestampType()),
        StructField("dob_date", TimestampType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_timestamp", TimestampType()),
    ]
    + HOUR_SCHEMA.fields
    + [
        StructField("ingest_dts", TimestampType()),
        StructField("record_source", StringType()),
    ]
)

SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

HUB_SCHEMA = StructType(
    [
        StructField("user_hk", StringType()),
        StructField("user_bk", StringType()),
        StructField("load_dts", TimestampType()),
        StructField("record_source", StringType()),
    ]
)

SATELLITE_SCHEMA = StructType(
    [
        StructField("user_hk", StringType()),
        StructField("load_dts", TimestampType()),
        StructField("hashdiff", StringType()),
        StructField("gender", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("email", StringType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("registered_date", TimestampType()),
        StructField("dob_date", TimestampType()),
    ]
)

MART_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("gender", StringType()),
        StructField("users_count", LongType()),
    ]
)
