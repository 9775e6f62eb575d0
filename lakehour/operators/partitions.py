"""Landing-hour bookkeeping: which hours exist where, which are pending, in what order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehour.functions.paths import format_partition_path, parse_partition_path
from lakehour.operators.ranking import positional_rank
from lakehour.profile import HOUR_COLUMNS
from lakehour.sources.listing import list_table_files

_HOUR_FILE = r"^year=(\d+)/month=(\d+)/day=(\d+)/hour=(\d+)/[^/]+$"


def partition_paths(listing: DataFrame) -> DataFrame:
    """Object keys that encode a landing hour anywhere, with the hour as four integers.

    The first ``year=/month=/day=/hour=/`` match counts and leading zeros are ignored; keys
    without the pattern give no row. Visibility plays no part here.
    """
    parsed = listing.select("object_key", parse_partition_path("object_key").alias("_h"))
    return parsed.filter(F.col("_h").isNotNull()).select(
        "object_key", *[F.col(f"_h.{c}").alias(c) for c in HOUR_COLUMNS]
    )


def hour_files(listing: DataFrame, prefix: str) -> DataFrame:
    """Visible data files directly inside an hour directory under ``prefix``, with their hour."""
    files = list_table_files(listing, prefix)
    rest = F.substring(F.col("object_key"), len(prefix) + 1, 1 << 30)
    hours = [F.regexp_extract(rest, _HOUR_FILE, i).try_cast("int").alias(c)
             for i, c in enumerate(HOUR_COLUMNS, start=1)]
    out = files.filter(rest.rlike(_HOUR_FILE)).select(
        "object_key", *hours, "size_bytes", "last_modified"
    )
    return out.dropna(subset=HOUR_COLUMNS)


def discover_partitions(listing: DataFrame, prefix: str) -> DataFrame:
    """Distinct landing hours holding at least one visible data file under ``prefix``.

    Hours holding only markers, directory-marker keys, hidden files or staging leftovers are not
    listed; an hour holding a zero-row data file is. An empty prefix gives zero rows.
    """
    return hour_files(listing, prefix).select(*HOUR_COLUMNS).distinct()


def pending_partitions(raw_hours: DataFrame, silver_hours: DataFrame) -> DataFrame:
    """Hours in raw and not in silver, compared as integers; silver-only hours are ignored."""
    return raw_hours.select(*HOUR_COLUMNS).subtract(silver_hours.select(*HOUR_COLUMNS))


def sort_partitions(hours: DataFrame, seq_column: str = "seq") -> DataFrame:
    """Number hours 1, 2, ... chronologically, comparing the parts as integers."""
    return positional_rank(hours, [F.col(c).asc() for c in HOUR_COLUMNS], seq_column)


def with_partition_path(hours: DataFrame, prefix: str, path_column: str = "path") -> DataFrame:
    """Add each hour's directory under ``prefix`` with zero-padded month, day and hour."""
    return hours.withColumn(path_column, format_partition_path(prefix, *HOUR_COLUMNS))


def late_files(raw_files: DataFrame, silver: DataFrame) -> DataFrame:
    """Raw files written after silver loaded their hour, which an hour-level diff misses.

    ``raw_files`` comes from :func:`hour_files`. An hour's load time is the latest
    ``ingest_dts`` of its silver rows; hours silver lacks give no rows.
    """
    loaded = silver.groupBy(*HOUR_COLUMNS).agg(F.max("ingest_dts").alias("silver_loaded_at"))
    joined = raw_files.join(loaded, HOUR_COLUMNS)
    return joined.filter(F.col("last_modified") > F.col("silver_loaded_at")).select(
        "object_key", *HOUR_COLUMNS, "last_modified", "silver_loaded_at"
    )
