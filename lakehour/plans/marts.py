"""Marts rebuilt from silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakehour.operators.marts import count_by_dimensions, count_by_value, filter_equals, sort_by_count
from lakehour.profile import MART_SCHEMA
from lakehour.sources.tables import scan_after_write, sink_overwrite


def country_gender_counts(silver: DataFrame) -> DataFrame:
    """Silver rows per (country, gender), NULL a group and text exact."""
    return count_by_dimensions(silver, ["country", "gender"], "users_count")


def users_by_country_gender(spark: SparkSession, silver: DataFrame, mart_path: str) -> DataFrame:
    """Rebuild the country and gender mart: aggregate once, replace the table, return it."""
    sink_overwrite(country_gender_counts(silver), mart_path)
    return scan_after_write(spark, mart_path, MART_SCHEMA)


def name_frequency(silver: DataFrame, country: str = "Ukraine") -> DataFrame:
    """First names among silver rows of exactly one country, by descending count."""
    counts = count_by_value(filter_equals(silver, "country", country), "first_name", "name_count")
    return sort_by_count(counts, "first_name", "name_count")
