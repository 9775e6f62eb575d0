"""The full refresh: silver, then vault, then mart, in one session with one load time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakehour.operators.ingest import resolve_load_time
from lakehour.plans.layout import LakeLayout
from lakehour.plans.marts import users_by_country_gender
from lakehour.plans.silver import backfill_silver
from lakehour.plans.vault import load_vault
from lakehour.profile import SILVER_SCHEMA
from lakehour.sources.tables import scan_partitioned_table


def refresh_lakehouse(spark: SparkSession, layout: LakeLayout,
                      load_time: datetime | None = None,
                      listing: DataFrame | None = None) -> DataFrame:
    """Backfill pending silver hours, append new hub and satellite rows, replace the mart.

    Steps run in order and an exception stops the later ones; every step is safe to rerun, so
    a rerun after a failure resumes where the lake was left. ``listing`` is an optional
    inventory of the lake used to find pending hours instead of listing storage. Returns the
    rebuilt mart.
    """
    lt = resolve_load_time(load_time)
    backfill_silver(spark, layout, lt, listing=listing)
    silver = scan_partitioned_table(spark, layout.silver, SILVER_SCHEMA)
    load_vault(spark, silver, layout.hub, layout.satellite, lt)
    silver = scan_partitioned_table(spark, layout.silver, SILVER_SCHEMA)
    return users_by_country_gender(spark, silver, layout.mart)
