"""Plan checks: reports stay JVM-side, never pair rows, and prune what they scan."""

from __future__ import annotations

import pytest

from lakehour import jobs
from tests.conftest import data_dir
from tests.test_reference_sql import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_reports_have_no_python_and_no_pairing(spark, name):
    plan = plan_of(JOBS[name](spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIRING_NODES), plan


def test_frequent_names_stay_in_the_jvm(spark):
    plan = plan_of(jobs.approx_top_first_names(spark, data_dir("sf0.001")))
    assert "approx_top_k" in plan and not any(node in plan for node in PYTHON_NODES)


def test_missing_names_stay_out_of_the_gender_join(spark):
    from lakehour.operators.enrich import fill_gender, learn_gender_by_name

    # Rows made up for the test.
    silver = spark.createDataFrame(
        [(2026, 3, 1, 1, 0, i, "u", name, gender) for i, (name, gender) in enumerate(
            [("Ann", "female")] * 4 + [(None, None), ("ann ", None), ("Bo", " "), (None, "male")])],
        "year int, month int, day int, hour int, kafka_partition int, kafka_offset long, "
        "uuid string, first_name string, gender string")
    out = fill_gender(silver, learn_gender_by_name(silver))
    got = {r["kafka_offset"]: (r["gender_filled"], r["gender_source"]) for r in out.collect()}
    assert [got[i] for i in range(3, 8)] == [
        ("female", "given"), (None, "unknown"), ("female", "inferred"), (None, "unknown"),
        ("male", "given")]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "isnotnull(lower(trim(first_name" in plan.split("Join LeftOuter")[1]


def test_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(jobs.name_frequency(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,Ukraine)]" in plan
    assert "ReadSchema: struct<first_name:string,country:string>" in plan


def test_top_names_limit_each_country_before_the_shuffle(spark):
    plan = plan_of(jobs.top_names_per_country(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_vault_comparison_is_one_aggregation(spark):
    """History and candidates meet in one shuffle per level, whatever their sizes."""
    import datetime as dt

    from lakehour.plans.vault import new_satellite_rows

    tables = data_dir("sf0.001")
    df = new_satellite_rows(spark, jobs.silver(spark, tables), f"{tables}/sat_user_profile.parquet",
                            dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc))
    plan = plan_of(df)
    assert "Join" not in plan and "BroadcastExchange" not in plan
