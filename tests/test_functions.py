"""Column functions on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakehour.functions import (
    format_partition_path,
    hash_diff,
    hash_key,
    parse_partition_path,
    parse_payload,
    parse_timestamp,
    payload_problem,
    utc_text,
)
from lakehour.functions.json import top_level_names
from lakehour.profile import ATTRIBUTES, DATE_COLUMNS


def _parse(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    return [r["p"] for r in df.select(parse_payload("payload").alias("p")).collect()]


# The payloads in these tests are made up for the test.
@pytest.mark.parametrize("payload", [None, "", "   ", "{}", "not json", '{"gender":"m"',
                                     '{"gender":"f","name":{"first":"A"},"location":{"street"',
                                     '{"gender": "f", "name": {"title": "Ms", "last":',
                                     '{"gender":"f",,"email":"x"}',
                                     '[{"gender":"m"}]', '{"results":[{"gender":"m"}],"info":{}}',
                                     "123", "null", '"text"', "{'gender':'m'}",
                                     '{"gender":"m"} junk', '{"gender":"m"}{"gender":"f"}',
                                     '{"gender":"m"},{"gender":"f"}', '{"gender":"m"},"x":1',
                                     '{"gender":"m","x":"a\nb"}', '{"gender":012}',
                                     '{"gender":NaN}', '{"gender":"m"}]'])
def test_non_objects_give_all_null(spark, payload):
    (p,) = _parse(spark, [payload])
    assert p is None or all(v is None for v in p.asDict().values())


def test_field_rules(spark):
    (p,) = _parse(spark, ['{"Gender":"x","gender":0,"email":null,"login":"u-1",'
                          '"location":{"city":53421,"country":"UA"},"name":{"first":"\\u041d"}}'])
    assert p["gender"] == "0"
    assert p["email"] is None
    assert p["login"] is None
    assert p["location"]["city"] == "53421" and p["location"]["country"] == "UA"
    assert p["name"]["first"] == "Н"


def test_numbers_keep_their_text(spark):
    """Also beside strings that look like fields, and in texts far longer than usual."""
    long = '"x":"' + 'a\\"1' * 100_000 + '",'
    first, second = _parse(spark, [
        '{"gender":1.50,"email":"\\"gender\\":5","login":{"uuid":1e2},"name":{"first":-0.10}}',
        "{" + long + '"gender" : 7 , "email":true}'])
    assert first["gender"] == "1.50" and first["login"]["uuid"] == "1e2"
    assert first["email"] == '"gender":5' and first["name"]["first"] == "-0.10"
    assert second["gender"] == "7" and second["email"] == "true"


def test_field_names_and_reasons_of_odd_payloads(spark):
    cases = [('{"a":1,"a":2,"b":null}', ["a", "b"], "no_uuid"), ('{"a":1} junk', None, "malformed"),
             ("12 junk", None, "malformed"), ("12", None, "not_object"), ("null", None, "not_object"),
             ("1,2", None, "malformed"), ("[{}]", None, "not_object"), ("{'a':1}", None, "malformed"),
             ('{"a":"x\ny"}', None, "malformed"), ("{}", [], "no_uuid"), ("", None, "empty"),
             (None, None, "null")]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, payload string")
    rows = df.select(top_level_names("payload").alias("names"),
                     payload_problem("payload", F.lit(None).cast("string")).alias("reason"), "i")
    for r in rows.collect():
        assert (r["names"], r["reason"]) == cases[r["i"]][1:]


@pytest.mark.parametrize("text,expected", [
    ("2015-03-04T05:06:07+02:00", dt.datetime(2015, 3, 4, 3, 6, 7)),
    ("2015-03-04", dt.datetime(2015, 3, 4)),
    ("2015", dt.datetime(2015, 1, 1)),
    ("2015-03", dt.datetime(2015, 3, 1)),
    (" 2015-03-04 05:06 ", dt.datetime(2015, 3, 4, 5, 6)),
    ("1949-07-06T14:55:03.228Z", dt.datetime(1949, 7, 6, 14, 55, 3, 228000)),
    ("2015-03-04T05:06:07.123456-01:30", dt.datetime(2015, 3, 4, 6, 36, 7, 123456)),
    ("", None), ("nope", None), ("N/A", None), ("unknown", None), ("04/03/2015", None),
    ("2015-02-30T00:00:00Z", None), ("2015-03-04T05:06:07.1234567Z", None), (None, None),
])
def test_parse_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(utc_text(parse_timestamp("t")).alias("u")).first()["u"]
    if expected is None:
        assert got is None
    else:
        assert dt.datetime.fromisoformat(got) == expected


def test_parse_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("2015-03-04 05:06:07",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(F.unix_micros(parse_timestamp("t")).alias("m")).first()["m"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == int(dt.datetime(2015, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc).timestamp()) * 10**6


def test_hash_vectors(spark):
    df = spark.createDataFrame([("u-1",), (None,)], "k string")
    keys = [r[0] for r in df.select(hash_key("k")).collect()]
    assert keys == ["a24a7f55f278dd49fb1f99c5507800cb198a5bfe10fe2126cd0b25672152b0da", None]


def test_hashdiff_nulls_collide_and_empty(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), (None, None, None)],
                               "x string, y string, z string")
    h = [r[0] for r in df.select(hash_diff(["x", "y", "z"])).collect()]
    assert h[0] == h[1]
    assert h[2] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_hashdiff_renders_utc_in_any_zone(spark):
    # Made-up attribute values shaped like a real profile.
    row = ("male", "First1", "Customer#000000001", "user1@example.com", "NATION_19", "Alpha",
           dt.datetime(2006, 3, 4, 5, 6, 7, 120000, tzinfo=dt.timezone.utc),
           dt.datetime(1951, 7, 8, 9, 10, 11, tzinfo=dt.timezone.utc))
    schema = ("gender string, first_name string, last_name string, email string, country string, "
              "city string, registered_date timestamp, dob_date timestamp")
    df = spark.createDataFrame([row], schema)
    expected = "569f35e7f5933f3b8290b1eb472389e269b97df59549d9a978efe0447a80a24b"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Europe/Kyiv", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(hash_diff(ATTRIBUTES, DATE_COLUMNS)).first()[0] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_partition_paths(spark):
    df = spark.createDataFrame(
        [("raw/topic1/year=2026/month=03/day=14/hour=07/part-0.parquet",),
         ("x/year=2026/month=3/day=4/hour=7/year=1/month=1/day=1/hour=1/f",),
         ("raw/topic1/year=2026/month=03/",), ("year=99999999999/month=1/day=1/hour=1/f",)],
        "k string")
    got = [r[0] for r in df.select(parse_partition_path("k")).collect()]
    assert tuple(got[0]) == (2026, 3, 14, 7)
    assert tuple(got[1]) == (2026, 3, 4, 7)
    assert got[2] is None and got[3] is None
    paths = spark.createDataFrame([(2026, 3, 4, 7)], "y int, m int, d int, h int").select(
        format_partition_path("raw/topic1/", "y", "m", "d", "h")).first()[0]
    assert paths == "raw/topic1/year=2026/month=03/day=04/hour=07/"


def test_payload_problem(spark):
    rows = [(None, None), ("  ", None), ('{"a":', None), ("[1]", None), ("null", None),
            ("{}", None), ('{"login":{"uuid":"u"}}', "u")]
    df = spark.createDataFrame(rows, "payload string, uuid string")
    got = [r[0] for r in df.select(payload_problem("payload", "uuid")).collect()]
    assert got == ["null", "empty", "malformed", "not_object", "not_object", "no_uuid", None]
