"""Streamed sessions and the corrected mart after stops, replays and late data, on small lakes."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from lakehour.plans import mart_changes
from lakehour.plans.layout import LakeLayout
from lakehour.plans.marts import country_gender_counts
from lakehour.profile import MART_SCHEMA, RAW_SCHEMA, SILVER_SCHEMA
from lakehour.sources.tables import scan_partitioned_table, sink_append, sink_partition_overwrite
from lakehour.profile import HOUR_COLUMNS
from lakehour.streaming import sessions

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def messages(seed: int) -> list[tuple]:
    """(key, minute, offset) of made-up messages, some exactly the gap apart."""
    rng = random.Random(seed)
    rows = [(rng.choice(["a", "b", "c"]), rng.randrange(0, 3000, 10), i) for i in range(120)]
    return rows + [(None, 5, 900)]


def expected(rows: list[tuple]) -> list[tuple]:
    out: list[list] = []
    for key, minute, _ in sorted((r for r in set(rows) if r[0]), key=lambda r: r[:2]):
        if out and out[-1][0] == key and minute - out[-1][2] <= 30:
            out[-1][2:] = [minute, out[-1][3] + 1]
        else:
            out.append([key, minute, minute, 1])
    return [tuple(r) for r in out]


def test_sessions_survive_stops_and_late_messages(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw, path, checkpoint = f"{root}/raw", f"{root}/sessions", f"{root}/checkpoint"
    rows = messages(1)
    minute = lambda m: START + dt.timedelta(minutes=m)

    def land(part: list[tuple], hour: int) -> None:
        cells = [(None, key, 0, offset, minute(m), 2026, 3, 1, hour) for key, m, offset in part]
        spark.createDataFrame(cells, RAW_SCHEMA).coalesce(1).write.mode("append").partitionBy(*HOUR_COLUMNS).parquet(raw)

    def consume() -> list[tuple]:
        sessions.stream_user_sessions(spark, raw, path, checkpoint, max_files_per_trigger=1).awaitTermination()
        since = lambda t: int((t.replace(tzinfo=dt.timezone.utc) - START).total_seconds() // 60)
        utc = sessions.read_sessions(spark, path).withColumns(
            {c: F.to_timestamp_ntz(F.date_format(c, "yyyy-MM-dd HH:mm:ss")) for c in ("session_start", "session_end")})
        return sorted((r.kafka_key, since(r.session_start), since(r.session_end), r.messages) for r in utc.collect())

    land(rows[::2], 1)
    land(rows[::4], 2)  # delivered again in another hour
    assert consume() == expected(rows[::2])
    land(rows[1::2], 1)
    assert consume() == expected(rows)
    # A batch that had been written when its run stopped is replayed from the sessions before it.
    last = sessions._versions(spark, path)[-1]
    assert sessions.read_sessions(spark, path, before=last).count() != sessions.read_sessions(spark, path).count()
    assert consume() == expected(rows)


def test_mart_follows_silver(spark, monkeypatch):
    layout = LakeLayout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    fields = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields}

    def silver(groups: list[tuple]):
        rows = spark.createDataFrame(groups, "hour int, country string, gender string")
        given = {"year": F.lit(2026), "month": F.lit(3), "day": F.lit(1), "hour": F.col("hour"),
                 "country": F.col("country"), "gender": F.col("gender")}
        return rows.select(*[given.get(name, value).alias(name) for name, value in fields.items()])

    def check(counted: int) -> None:
        assert mart_changes.correct_mart(spark, layout) == counted
        stored = spark.read.schema(MART_SCHEMA).parquet(layout.mart)
        recount = country_gender_counts(scan_partitioned_table(spark, layout.silver))
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, recount.collect()))

    sink_partition_overwrite(silver([(1, "Peru", "male"), (1, None, None), (2, "Peru", "male"), (3, "Chad", "female")]), layout.silver)
    check(3)
    check(0)
    sink_append(silver([(2, "Peru", None)]), layout.silver, HOUR_COLUMNS)
    check(1)
    # The only row of a group goes, and a run stops before it has noted which files it counted.
    sink_partition_overwrite(silver([(3, "Peru", "male"), (4, "Mali", "male")]), layout.silver)
    replace = mart_changes.replace_table
    monkeypatch.setattr(mart_changes, "replace_table", lambda rows, path: replace(rows, path) if "_hours" not in path else 1 / 0)
    try:
        mart_changes.correct_mart(spark, layout)
    except ZeroDivisionError:
        pass
    monkeypatch.undo()
    check(2)
    difference = mart_changes.mart_difference(
        spark.createDataFrame([("Chad", None, 3)], MART_SCHEMA), spark.createDataFrame([("Chad", "x", 2)], MART_SCHEMA))
    assert sorted(map(tuple, difference.collect()), key=repr) == [("Chad", "x", 0, 2, 2), ("Chad", None, 3, -3, 0)]
