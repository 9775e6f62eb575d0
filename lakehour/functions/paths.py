"""Landing-hour partition paths: parsing object keys and rendering hour directories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_PATTERN = r"year=(\d+)/month=(\d+)/day=(\d+)/hour=(\d+)/"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_partition_path(path: Column | str) -> Column:
    """Struct ``(year, month, day, hour)`` from the first ``year=/month=/day=/hour=/`` in a path.

    Digits are read as integers, so ``month=03`` and ``month=3`` are equal. A path without the
    pattern, or with a number too large for an integer, gives NULL rather than an error.
    """
    p = _c(path)
    parts = [F.regexp_extract(p, HOUR_PATTERN, i).try_cast("int") for i in range(1, 5)]
    found = p.rlike(HOUR_PATTERN)
    for v in parts:
        found = found & v.isNotNull()
    names = ["year", "month", "day", "hour"]
    return F.when(found, F.struct(*[v.alias(n) for v, n in zip(parts, names)]))


def format_partition_path(prefix: str, year: Column | str, month: Column | str,
                          day: Column | str, hour: Column | str) -> Column:
    """``<prefix>year=Y/month=MM/day=DD/hour=HH/``: year unpadded, the rest two digits."""
    return F.format_string(
        prefix + "year=%d/month=%02d/day=%02d/hour=%02d/", _c(year), _c(month), _c(day), _c(hour)
    )


def hour_id(year: Column | str, month: Column | str, day: Column | str, hour: Column | str) -> Column:
    """One ordered ``bigint`` per landing hour, ``yyyyMMddHH``; usable as a partition filter."""
    return (
        _c(year).cast("bigint") * 1_000_000
        + _c(month).cast("bigint") * 10_000
        + _c(day).cast("bigint") * 100
        + _c(hour).cast("bigint")
    )
