"""Raw messages to silver rows: parse, flatten, stamp and deduplicate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from lakehour.functions.json import parse_payload
from lakehour.functions.timestamps import parse_timestamp, timestamp_literal
from lakehour.profile import (
    ATTRIBUTES,
    DATE_COLUMNS,
    HOUR_COLUMNS,
    MESSAGE_KEY,
    PAYLOAD_LEAVES,
    PAYLOAD_SCHEMA,
    RECORD_SOURCE,
    SILVER_COLUMNS,
)

KAFKA_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_timestamp"]


def resolve_load_time(load_time: datetime | None) -> datetime:
    """One load time per run: the given one, or now (UTC) captured once on the driver."""
    if load_time is None:
        return datetime.now(timezone.utc)
    return load_time if load_time.tzinfo else load_time.replace(tzinfo=timezone.utc)


def _lift_leaves(parsed: DataFrame, keep: Sequence[str], leaves: Mapping[str, str] = PAYLOAD_LEAVES,
                 date_columns: Sequence[str] = DATE_COLUMNS,
                 text_suffix: str = "_text") -> DataFrame:
    cols = []
    for name, path in leaves.items():
        out = name
        if name in date_columns:
            out = name[: -len("_date")] + text_suffix if name.endswith("_date") else name + text_suffix
        cols.append(F.col(f"_p.{path}").alias(out))
    return parsed.select(*cols, *keep)


def flatten_payload(df: DataFrame, keep: Sequence[str] = KAFKA_COLUMNS,
                    leaves: Mapping[str, str] = PAYLOAD_LEAVES,
                    date_columns: Sequence[str] = DATE_COLUMNS,
                    text_suffix: str = "_text", payload: str = "payload") -> DataFrame:
    """Parse the payload once and lift its leaves to named top-level columns.

    ``leaves`` maps output names to dotted paths in the payload. Date leaves stay text here and
    are renamed with ``text_suffix`` in place of ``_date`` (``registered_date`` becomes
    ``registered_text``). Columns in ``keep`` pass through unchanged.
    """
    parsed = df.select(parse_payload(payload, PAYLOAD_SCHEMA).alias("_p"), *keep)
    return _lift_leaves(parsed, keep, leaves, date_columns, text_suffix)


def parse_dates(df: DataFrame, date_columns: Sequence[str] = DATE_COLUMNS,
                text_suffix: str = "_text") -> DataFrame:
    """Turn the date texts left by ``flatten_payload`` into timestamps (NULL when unparseable)."""
    out = []
    for c in df.columns:
        target = next((d for d in date_columns
                       if c == d[: -len("_date")] + text_suffix), None)
        out.append(parse_timestamp(c).alias(target) if target else F.col(c))
    return df.select(*out)


def stamp_partition(df: DataFrame, year: int, month: int, day: int, hour: int) -> DataFrame:
    """Stamp every row with the landing hour it was read from, as four integer columns.

    The hour is where the message landed, never derived from ``kafka_timestamp``.
    """
    values = dict(zip(HOUR_COLUMNS, (year, month, day, hour)))
    return df.withColumns({c: F.lit(int(v)).cast("int") for c, v in values.items()})


def stamp_audit(df: DataFrame, load_time: datetime | None, time_column: str = "ingest_dts",
                record_source: str | None = RECORD_SOURCE) -> DataFrame:
    """Add one load time for the whole run and, optionally, the constant record source.

    The load time is a literal fixed on the driver, so every row, task and stage of the run
    carries the same value.
    """
    cols = {time_column: timestamp_literal(resolve_load_time(load_time))}
    if record_source is not None:
        cols["record_source"] = F.lit(record_source)
    return df.withColumns(cols)


def dedup_messages(df: DataFrame, per_hour: bool = True) -> DataFrame:
    """One row per Kafka message within each landing hour.

    Copies within an hour are identical, so any survivor is right. With ``per_hour`` the hour
    columns are part of the key, so a message redelivered into another hour keeps one row in
    each, exactly as loading hour by hour would.
    """
    keys = (HOUR_COLUMNS if per_hour else []) + MESSAGE_KEY
    return df.dropDuplicates(keys)


def raw_to_silver_rows(raw: DataFrame, load_time: datetime | None,
                       hour: tuple[int, int, int, int] | None = None) -> DataFrame:
    """Silver rows of raw messages: parse, flatten, parse dates, stamp, dedup per hour.

    ``raw`` holds the raw columns plus, unless ``hour`` is given, the four hour columns from
    partition discovery. Bad payloads keep their rows with every profile column NULL.
    """
    keep = KAFKA_COLUMNS + ([] if hour is not None else HOUR_COLUMNS)
    rows = parse_dates(flatten_payload(raw, keep=keep))
    if hour is not None:
        rows = stamp_partition(rows, *hour)
    rows = stamp_audit(rows, load_time)
    return dedup_messages(rows).select(*SILVER_COLUMNS)


def recovered_profiles(bad: DataFrame, load_time: datetime | None) -> DataFrame:
    """Silver rows of quarantined messages whose profile can still be told.

    The profile is the only object of a top-level array or of the array ``results``, else the
    payload itself. A missing user id is taken from the message key. Messages that still lack an
    id, or have nothing but an id, give no row.
    """
    results = StructField("results", ArrayType(PAYLOAD_SCHEMA))
    wrapped = StructType(PAYLOAD_SCHEMA.fields + [results])
    # Payloads set aside as ``not_object`` are valid JSON, so wrapping one cannot complete it.
    text = F.when(F.col("reason") == "not_object",
                  F.concat(F.lit('{"results":'), "payload", F.lit("}")))
    keep = KAFKA_COLUMNS + HOUR_COLUMNS + ["kafka_key"]
    parsed = bad.select(parse_payload(F.coalesce(text, "payload"), wrapped).alias("_w"), *keep)
    sole = F.when(F.size("_w.results") == 1, F.get("_w.results", F.lit(0)))
    whole = F.struct(*[F.col(f"_w.{f.name}").alias(f.name) for f in PAYLOAD_SCHEMA.fields])
    profiles = parsed.select(F.coalesce(sole, whole).alias("_p"), *keep)
    rows = parse_dates(_lift_leaves(profiles, keep))
    rows = rows.withColumn("uuid", F.coalesce("uuid", "kafka_key"))
    rows = rows.dropna(subset=["uuid"]).dropna(how="all", subset=ATTRIBUTES)
    return stamp_audit(rows, load_time).select(*SILVER_COLUMNS)
