"""Operators checked against brute-force versions and their stated bounds."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from lakehour import jobs, reference_sql
from lakehour.operators import approx, enrich, history, quality
from lakehour.operators.ranking import positional_rank
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir


def test_profile_history_partitioning_does_not_change_result(spark, duck_for):
    tables = data_dir("odd")
    silver = jobs.silver(spark, tables)
    expected = duck_rows(duck_for(tables), reference_sql.USER_PROFILE_HISTORY)
    for partitions in (None, 1, 7, 64):
        got = spark_rows(history.user_profile_history(silver, partitions=partitions))
        assert_same_rows(got, expected)


def test_profile_history_returning_version(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up profile rows: one user goes A -> B -> A, with a copy of one message in two hours.
    cities = ["A", "A", "B", "A"]
    rows = [("u", c, i % 2, i, t0 + dt.timedelta(hours=i)) for i, c in enumerate(cities)]
    rows.append(("u", "A", 0, 0, t0))
    df = spark.createDataFrame(rows, "uuid string, city string, kafka_partition int, "
                                     "kafka_offset bigint, kafka_timestamp timestamp")
    for c in ["gender", "first_name", "last_name", "email", "country"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ["registered_date", "dob_date"]:
        df = df.withColumn(c, F.lit(None).cast("timestamp"))
    got = history.user_profile_history(df, partitions=3).orderBy("version").collect()
    assert [(r["version"], r["city"]) for r in got] == [(1, "A"), (2, "B"), (3, "A")]
    assert got[0]["valid_to"] == got[1]["valid_from"] and got[2]["valid_to"] is None


def test_offset_gaps_buckets_do_not_change_result(spark, duck_for):
    tables = data_dir("odd")
    raw = jobs.raw(spark, tables)
    expected = duck_rows(duck_for(tables), reference_sql.KAFKA_OFFSET_GAPS)
    for size in (2, 7, 1 << 40):
        assert_same_rows(spark_rows(quality.kafka_offset_gaps(raw, bucket_size=size)), expected)


def test_positional_rank_matches_sorted_positions(spark):
    values = [(random.Random(7).randint(0, 50), f"v{i}") for i in range(500)]
    df = spark.createDataFrame(values, "n int, v string").repartition(5)
    ranked = positional_rank(df, [F.col("n").desc(), F.col("v").asc()], "rank").collect()
    expected = sorted(values, key=lambda t: (-t[0], t[1]))
    got = sorted(((r["n"], r["v"]), r["rank"]) for r in ranked)
    assert sorted(got, key=lambda x: x[1]) == [(e, i + 1) for i, e in enumerate(expected)]


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    names = [f"n{min(int(rng.paretovariate(1.1)), 400)}" for _ in range(20000)] + [None] * 50
    df = spark.createDataFrame([(n,) for n in names], "first_name string").repartition(6)
    got = {r[0]: r[1] for r in approx.heavy_hitters(df, "first_name").collect()}
    truth = Counter(n for n in names if n is not None)
    total = sum(truth.values())
    for name, count in truth.items():
        if count > 0.01 * total:
            assert name in got
        if count < 0.005 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - truth[name]) <= 0.005 * total


def test_approx_distinct_users_within_bounds(spark):
    tables = data_dir("sf0.01")
    silver = jobs.silver(spark, tables)
    approx_rows = {r["country"]: r for r in approx.approx_distinct_users(silver).collect()}
    exact = silver.groupBy("country").agg(F.count_distinct("uuid").alias("u"),
                                          F.count(F.lit(1)).alias("n")).collect()
    for r in exact:
        a = approx_rows[r["country"]]
        assert a["exact_rows"] == r["n"]
        bound = 2 if r["u"] < 40 else 0.05 * r["u"]
        assert abs(a["approx_users"] - r["u"]) <= bound


def test_landing_delay_quantile_ranks(spark):
    raw = jobs.raw(spark, data_dir("sf0.01"))
    lags = {}
    for r in quality.landing_lag(raw).collect():
        lags.setdefault((r["year"], r["month"], r["day"]), []).append(r["lag_seconds"])
    for r in approx.approx_landing_delay_quantiles(raw).collect():
        values = sorted(lags[(r["year"], r["month"], r["day"])])
        n = len(values)
        assert r["messages"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - r[name]) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_gender_from_names_held_out_accuracy(spark):
    silver = jobs.silver(spark, data_dir("sf0.1"))
    usable = silver.filter(enrich.normalized_gender().isNotNull())
    train, held = usable.randomSplit([0.8, 0.2], seed=11)
    model = enrich.learn_gender_by_name(train)
    hidden = held.withColumn("true_gender", enrich.normalized_gender()).withColumn(
        "gender", F.lit(None).cast("string"))
    filled = enrich.fill_gender(hidden, model).join(
        hidden.select("year", "month", "day", "hour", "kafka_partition", "kafka_offset",
                      "true_gender"),
        ["year", "month", "day", "hour", "kafka_partition", "kafka_offset"])
    scored = filled.filter(F.col("gender_source") == "inferred").agg(
        F.avg((F.col("gender_filled") == F.col("true_gender")).cast("double")).alias("acc"),
        F.count(F.lit(1)).alias("n")).first()
    assert scored["n"] > 0 and scored["acc"] >= 0.9


def test_hashdiff_collisions_found_on_built_rows(spark):
    # Made-up attribute tuples: a NULL in different places, and a value holding the separator.
    schema = ("gender string, first_name string, last_name string, email string, "
              "country string, city string, registered_date timestamp, dob_date timestamp")
    rows = [("m", None, "x", None, None, None, None, None),
            ("m", "x", None, None, None, None, None, None),
            ("m", "x", None, None, None, None, None, None),
            ("m|x", None, None, None, None, None, None, None),
            ("f", "y", None, None, None, None, None, None)]
    got = quality.hashdiff_collisions(spark.createDataFrame(rows, schema)).collect()
    assert [(r["tuples"], r["rows"]) for r in got] == [(3, 4)]
