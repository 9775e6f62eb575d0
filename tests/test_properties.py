"""Property tests: column functions against plain-Python versions on generated input."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakehour.functions import hash_diff, parse_timestamp, utc_text

_GRAMMAR = re.compile(
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?$",
    re.ASCII,
)


def python_parse(text):
    """The date grammar written out in Python, returning UTC text like ``utc_text``."""
    if text is None:
        return None
    m = _GRAMMAR.match(text.strip(" "))
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo or 1), int(d or 1), int(h or 0), int(mi or 0),
                            int(s or 0), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    if not 1 <= value.year <= 9999:
        return None
    text_out = value.strftime("%Y-%m-%d %H:%M:%S")
    if value.microsecond:
        text_out += "." + f"{value.microsecond:06d}".rstrip("0")
    return text_out


def _two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


dates = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone, pad, cut: (
        " " * pad + (f"{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}")[:cut] + " " * pad),
    st.integers(1000, 2999), _two(0, 13), _two(0, 32), st.sampled_from(["T", " ", "t", "/"]),
    _two(0, 25), _two(0, 60), _two(0, 60),
    st.sampled_from(["", ".1", ".12", ".123456", ".1234567"]),
    st.sampled_from(["", "Z", "+02:00", "-05:30", "+2", "UTC"]),
    st.integers(0, 1), st.integers(1, 40),
)


@settings(max_examples=150, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(dates, st.text(max_size=12), st.none()), min_size=1, max_size=40))
def test_parse_timestamp_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(utc_text(parse_timestamp("t"))).collect()]
    assert got == [python_parse(t) for t in texts]


values = st.one_of(st.none(), st.text(alphabet="ab|é́ ", max_size=4))


@settings(max_examples=100, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(values, values, values), min_size=1, max_size=20))
def test_hash_diff_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(hash_diff(["a", "b", "c"])).collect()]
    expected = [hashlib.sha256("|".join(v for v in r if v is not None).encode()).hexdigest()
                for r in rows]
    assert got == expected
