"""Timestamp parsing and rendering that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy[-MM[-dd]] [('T'|' ') HH:mm[:ss[.f{1,6}]]] [Z | +HH:mm | -HH:mm]
_DATE_TEXT = (
    r"^(\d{4}(?:-\d{2}(?:-\d{2})?)?)"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?))?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Parse a date text into a timestamp, NULL for anything unparseable.

    Accepts ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``, optionally followed by ``T`` or one space
    and ``HH:mm``, ``HH:mm:ss`` or ``HH:mm:ss`` with a fraction of up to six digits, optionally
    followed by ``Z`` or an offset ``+HH:mm``/``-HH:mm``. Missing parts take January, the 1st
    and midnight. Text without a zone is UTC whatever the session zone; an offset is converted.
    Surrounding blanks are ignored. Impossible dates (30 February) give NULL, never an error.
    """
    t = F.trim(_c(text))
    date = F.regexp_extract(t, _DATE_TEXT, 1)
    time = F.regexp_extract(t, _DATE_TEXT, 2)
    zone = F.regexp_extract(t, _DATE_TEXT, 3)
    full_date = (
        F.when(F.length(date) == 4, F.concat(date, F.lit("-01-01")))
        .when(F.length(date) == 7, F.concat(date, F.lit("-01")))
        .otherwise(date)
    )
    full_time = (
        F.when(time == "", F.lit("00:00:00"))
        .when(F.length(time) == 5, F.concat(time, F.lit(":00")))
        .otherwise(time)
    )
    full_zone = F.when(zone == "", F.lit("Z")).otherwise(zone)
    canonical = F.concat(full_date, F.lit("T"), full_time, full_zone)
    # An explicit zone makes the cast independent of the session zone.
    return F.when(t.rlike(_DATE_TEXT), canonical.try_cast("timestamp"))


def utc_text(ts: Column | str) -> Column:
    """Render a timestamp as UTC text, whatever the session zone.

    The format is ``yyyy-MM-dd HH:mm:ss``, followed by ``.`` and the fraction without trailing
    zeros when the fraction is non-zero (``05:06:07.120`` renders as ``05:06:07.12``).
    """
    micros = F.unix_micros(_c(ts))
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", micros, epoch).cast("string")


def timestamp_literal(value: datetime) -> Column:
    """A timestamp literal for an exact instant; naive datetimes are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def hour_start(year: Column | str, month: Column | str, day: Column | str, hour: Column | str) -> Column:
    """The UTC start of a landing hour given as four integers."""
    return F.make_timestamp(_c(year), _c(month), _c(day), _c(hour), F.lit(0), F.lit(0), F.lit("UTC"))


def hour_end(year: Column | str, month: Column | str, day: Column | str, hour: Column | str) -> Column:
    """The UTC end of a landing hour (its start plus one hour)."""
    return F.timestamp_add("HOUR", F.lit(1), hour_start(year, month, day, hour))
