"""Jobs over a folder of tables stored as ``<folder>/<table>.parquet``.

Each function takes a session and the folder and returns a DataFrame; most are lazy reports
over ``raw_messages``, ``silver_users``, ``hub_user``, ``sat_user_profile`` and
``lake_objects``. Jobs that write (the mart, the quarantine) write under a fresh folder in the
session's checkpoint directory and return what they stored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehour.functions.hashing import hash_diff, hash_key
from lakehour.functions.timestamps import parse_timestamp
from lakehour.operators import (
    approx,
    breaks,
    dependencies,
    enrich,
    history,
    marts,
    partitions,
    quality,
    vault,
)
from lakehour.operators.ingest import dedup_messages, flatten_payload, resolve_load_time, stamp_audit
from lakehour.operators.release import anonymous_groups
from lakehour.operators.spelling import similar_values
from lakehour.plans import marts as mart_plans
from lakehour.plans.vault import new_hub_rows, new_satellite_rows
from lakehour.plans.vault import rebuild_vault as rebuild
from lakehour.profile import (
    ATTRIBUTES,
    DATE_COLUMNS,
    HOUR_COLUMNS,
    HUB_SCHEMA,
    MESSAGE_KEY,
    RAW_SCHEMA,
    SATELLITE_SCHEMA,
    SILVER_SCHEMA,
)
from lakehour.sources.listing import list_table_files
from lakehour.sources import tables
from lakehour.sources.tables import sink_partition_overwrite, table_path
from lakehour.sources.workspace import run_folder

RAW_PREFIX = "raw/topic1/"
SILVER_PREFIX = "silver/users/"
DEFAULT_COUNTRY = "Ukraine"


def read_table(spark: SparkSession, tables_root: str, name: str, schema=None) -> DataFrame:
    """Read ``<tables_root>/<name>.parquet``, with a declared schema when one is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_root, name))


def raw(spark: SparkSession, tables_root: str) -> DataFrame:
    return read_table(spark, tables_root, "raw_messages", RAW_SCHEMA)


def silver(spark: SparkSession, tables_root: str) -> DataFrame:
    return read_table(spark, tables_root, "silver_users", SILVER_SCHEMA)


def hub(spark: SparkSession, tables_root: str) -> DataFrame:
    return read_table(spark, tables_root, "hub_user", HUB_SCHEMA)


def satellite(spark: SparkSession, tables_root: str) -> DataFrame:
    return read_table(spark, tables_root, "sat_user_profile", SATELLITE_SCHEMA)


def lake_objects(spark: SparkSession, tables_root: str) -> DataFrame:
    return read_table(spark, tables_root, "lake_objects")


# ---- marts and reports over silver -------------------------------------------------------

def users_by_country_gender(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rebuild the country and gender mart under the checkpoint directory and return it."""
    mart_path = run_folder(spark, "mart-users-by-country-gender")
    return mart_plans.users_by_country_gender(spark, silver(spark, tables_root), mart_path)


def name_frequency(spark: SparkSession, tables_root: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """First-name counts among silver rows of exactly one country, by descending count."""
    return mart_plans.name_frequency(silver(spark, tables_root), country)


def count_by_dimensions(spark: SparkSession, tables_root: str,
                        dimensions: tuple[str, ...] = ("country", "city")) -> DataFrame:
    """Silver rows per combination of dimension columns."""
    return marts.count_by_dimensions(silver(spark, tables_root), list(dimensions), "rows")


def count_by_value(spark: SparkSession, tables_root: str, column: str = "first_name") -> DataFrame:
    """Silver rows per value of one column."""
    return marts.count_by_value(silver(spark, tables_root), column, "name_count")


def sort_by_count(spark: SparkSession, tables_root: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """First-name counts of one country with their positions in descending-count order."""
    s = marts.filter_equals(silver(spark, tables_root), "country", country)
    counts = marts.count_by_value(s, "first_name", "name_count")
    return marts.sort_by_count(counts, "first_name", "name_count", rank_column="rank")


def preview_rows(spark: SparkSession, tables_root: str, n: int = 20) -> DataFrame:
    """The first ``n`` mart rows by descending count, then country and gender."""
    counts = mart_plans.country_gender_counts(silver(spark, tables_root))
    order = [F.col("users_count").desc(), F.col("country").asc_nulls_last(),
             F.col("gender").asc_nulls_last()]
    return marts.preview_rows(counts, n, order)


def distinct_users_by_country_gender(spark: SparkSession, tables_root: str) -> DataFrame:
    """Distinct users and rows per country and gender."""
    return marts.distinct_users(silver(spark, tables_root), ["country", "gender"])


def top_names_per_country(spark: SparkSession, tables_root: str, k: int = 10) -> DataFrame:
    """The ``k`` most common first names of every country."""
    s = silver(spark, tables_root).filter(
        F.col("country").isNotNull() & F.col("first_name").isNotNull()
    )
    counts = marts.count_by_dimensions(s, ["country", "first_name"], "name_count")
    return marts.top_per_group(counts, ["country"], "first_name", "name_count", k)


def filter_equals(spark: SparkSession, tables_root: str, value: str = DEFAULT_COUNTRY) -> DataFrame:
    """Silver rows of exactly one country."""
    return marts.filter_equals(silver(spark, tables_root), "country", value)


def current_user_profile(spark: SparkSession, tables_root: str) -> DataFrame:
    return history.current_user_profile(silver(spark, tables_root))


def user_profile_history(spark: SparkSession, tables_root: str) -> DataFrame:
    return history.user_profile_history(silver(spark, tables_root))


def approx_distinct_users_by_country(spark: SparkSession, tables_root: str) -> DataFrame:
    return approx.approx_distinct_users(silver(spark, tables_root))


def approx_top_first_names(spark: SparkSession, tables_root: str) -> DataFrame:
    return approx.heavy_hitters(silver(spark, tables_root), "first_name")


def gender_from_first_name(spark: SparkSession, tables_root: str) -> DataFrame:
    """Silver rows with gender filled from first names where it is NULL or unusable."""
    s = silver(spark, tables_root)
    return enrich.fill_gender(s, enrich.learn_gender_by_name(s))


# ---- raw zone --------------------------------------------------------------------------

def hot_users(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.hot_users(raw(spark, tables_root))


def parse_json_payload(spark: SparkSession, tables_root: str) -> DataFrame:
    """The nine declared payload leaves of every distinct message, as text.

    Leaves are extracted before deduplication, so the shuffle carries nine short strings per
    row instead of the whole payload.
    """
    leaves = flatten_payload(raw(spark, tables_root), keep=MESSAGE_KEY, date_columns=())
    leaves = leaves.dropDuplicates(MESSAGE_KEY)
    renamed = {"uuid": "login_uuid", "first_name": "name_first", "last_name": "name_last",
               "country": "location_country", "city": "location_city",
               "registered_date": "registered_date_text", "dob_date": "dob_date_text"}
    return leaves.select(
        *MESSAGE_KEY,
        *[F.col(c).alias(renamed.get(c, c)) for c in
          ["gender", "email", "first_name", "last_name", "uuid", "country", "city",
           "registered_date", "dob_date"]],
    )


def flatten_payload_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Payload leaves under silver names, dates as text, one row per raw row."""
    flat = flatten_payload(raw(spark, tables_root))
    return flat.select("uuid", "first_name", "last_name", "gender", "email", "country", "city",
                       "registered_text", "dob_text", "kafka_partition", "kafka_offset",
                       "kafka_timestamp")


def parse_timestamp_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Registration and birth date texts of every distinct message, with parsed timestamps."""
    flat = flatten_payload(raw(spark, tables_root), keep=MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)
    return flat.select(
        *MESSAGE_KEY, "registered_text", parse_timestamp("registered_text").alias("registered_date"),
        "dob_text", parse_timestamp("dob_text").alias("dob_date"),
    )


def stamp_partition(spark: SparkSession, tables_root: str) -> DataFrame:
    """Kafka coordinates with the landing hour each row was read from."""
    return raw(spark, tables_root).select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", *HOUR_COLUMNS
    )


def stamp_audit_job(spark: SparkSession, tables_root: str,
                    load_time: datetime | None = None) -> DataFrame:
    """Silver message coordinates with one run's load time and the record source."""
    s = silver(spark, tables_root).select("uuid", *MESSAGE_KEY, *HOUR_COLUMNS)
    return stamp_audit(s, resolve_load_time(load_time), "load_dts")


def dedup_messages_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """One raw row per message per landing hour."""
    return dedup_messages(raw(spark, tables_root))


def payload_field_census(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.payload_field_census(raw(spark, tables_root))


def quarantine_bad_payloads(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write messages without a user id to a quarantine table partitioned by hour; return it."""
    path = run_folder(spark, "quarantine")
    bad = quality.quarantine(raw(spark, tables_root))
    sink_partition_overwrite(bad.hint("rebalance", *HOUR_COLUMNS), path)
    schema = ("kafka_partition int, kafka_offset bigint, kafka_key string, "
              "kafka_timestamp timestamp, payload string, reason string, "
              "year int, month int, day int, hour int")
    stored = spark.read.schema(schema).parquet(path)
    return stored.select(*HOUR_COLUMNS, *MESSAGE_KEY, "kafka_key", "kafka_timestamp", "payload",
                         "reason")


def ingest_hour_profile(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.ingest_hour_profile(raw(spark, tables_root))


def cross_hour_redeliveries(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.cross_hour_redeliveries(raw(spark, tables_root))


def kafka_offset_gaps(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.kafka_offset_gaps(raw(spark, tables_root))


def consumer_lag_by_hour(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.consumer_lag_by_hour(raw(spark, tables_root))


def approx_landing_delay_quantiles(spark: SparkSession, tables_root: str) -> DataFrame:
    return approx.approx_landing_delay_quantiles(raw(spark, tables_root))


# ---- object listing ----------------------------------------------------------------------

def list_table_files_job(spark: SparkSession, tables_root: str, prefix: str = RAW_PREFIX) -> DataFrame:
    return list_table_files(lake_objects(spark, tables_root), prefix)


def discover_partitions(spark: SparkSession, tables_root: str, prefix: str = RAW_PREFIX) -> DataFrame:
    return partitions.discover_partitions(lake_objects(spark, tables_root), prefix)


def pending_partitions(spark: SparkSession, tables_root: str) -> DataFrame:
    objects = lake_objects(spark, tables_root)
    return partitions.pending_partitions(
        partitions.discover_partitions(objects, RAW_PREFIX),
        partitions.discover_partitions(objects, SILVER_PREFIX),
    )


def silver_only_hours(spark: SparkSession, tables_root: str) -> DataFrame:
    objects = lake_objects(spark, tables_root)
    return partitions.pending_partitions(
        partitions.discover_partitions(objects, SILVER_PREFIX),
        partitions.discover_partitions(objects, RAW_PREFIX),
    )


def parse_partition_path(spark: SparkSession, tables_root: str) -> DataFrame:
    return partitions.partition_paths(lake_objects(spark, tables_root))


def format_partition_path(spark: SparkSession, tables_root: str) -> DataFrame:
    return partitions.with_partition_path(pending_partitions(spark, tables_root), RAW_PREFIX)


def sort_partitions(spark: SparkSession, tables_root: str) -> DataFrame:
    return partitions.sort_partitions(pending_partitions(spark, tables_root))


def late_raw_files(spark: SparkSession, tables_root: str) -> DataFrame:
    files = partitions.hour_files(lake_objects(spark, tables_root), RAW_PREFIX)
    return partitions.late_files(files, silver(spark, tables_root))


# ---- vault -------------------------------------------------------------------------------

def scan_optional_target(spark: SparkSession, tables_root: str) -> DataFrame:
    """The hub as an optional target: zero rows when missing or empty, an error when unreadable."""
    return tables.scan_optional_target(spark, table_path(tables_root, "hub_user"), HUB_SCHEMA)


def conform_schema(spark: SparkSession, tables_root: str) -> DataFrame:
    return vault.conform_schema(satellite(spark, tables_root), SATELLITE_SCHEMA)


def project_columns(spark: SparkSession, tables_root: str) -> DataFrame:
    return vault.project_columns(silver(spark, tables_root))


def hash_key_job(spark: SparkSession, tables_root: str) -> DataFrame:
    keys = silver(spark, tables_root).select("uuid").distinct()
    return keys.select("uuid", hash_key("uuid").alias("user_hk"))


def hash_diff_job(spark: SparkSession, tables_root: str) -> DataFrame:
    s = silver(spark, tables_root)
    return s.select(*HOUR_COLUMNS, *MESSAGE_KEY,
                    hash_diff(ATTRIBUTES, DATE_COLUMNS).alias("hashdiff"))


def dedup_hub_keys(spark: SparkSession, tables_root: str) -> DataFrame:
    return vault.hub_candidates(silver(spark, tables_root))


def dedup_satellite_versions(spark: SparkSession, tables_root: str) -> DataFrame:
    return vault.satellite_candidates(silver(spark, tables_root), count_column="silver_rows")


def anti_join_key(spark: SparkSession, tables_root: str) -> DataFrame:
    candidates = vault.hub_candidates(silver(spark, tables_root))
    return vault.anti_join_key(candidates, hub(spark, tables_root).select("user_hk"))


def anti_join_composite(spark: SparkSession, tables_root: str) -> DataFrame:
    candidates = vault.satellite_candidates(silver(spark, tables_root))
    existing = satellite(spark, tables_root).select("user_hk", "hashdiff")
    return vault.anti_join_composite(candidates, existing).select("user_hk", "hashdiff")


def count_new_rows(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rows a vault load would append to hub and satellite, counted before any write."""
    s = silver(spark, tables_root)
    lt = resolve_load_time(None)
    n_hub = new_hub_rows(spark, s, table_path(tables_root, "hub_user"), lt).count()
    n_sat = new_satellite_rows(spark, s, table_path(tables_root, "sat_user_profile"), lt).count()
    return spark.createDataFrame([("hub_user", n_hub), ("sat_user_profile", n_sat)],
                                 "target string, new_rows bigint")


def profile_as_of(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every silver message with the profile the vault held for its user at that time."""
    return history.profile_as_of(silver(spark, tables_root), satellite(spark, tables_root))


def user_retention(spark: SparkSession, tables_root: str) -> DataFrame:
    """Users of each first day who come back, by days later."""
    return history.user_retention(silver(spark, tables_root))


def volume_breaks(spark: SparkSession, tables_root: str) -> DataFrame:
    """Runs of landing hours between shifts in message volume."""
    return breaks.volume_breaks(raw(spark, tables_root))


def misspelt_values(spark: SparkSession, tables_root: str) -> DataFrame:
    """City and name spellings within two edits of each other."""
    return similar_values(silver(spark, tables_root), ["first_name", "last_name", "city"])


def attribute_rules(spark: SparkSession, tables_root: str) -> DataFrame:
    """Profile attributes that determine others, at most five percent of the rows aside."""
    return dependencies.attribute_rules(silver(spark, tables_root), ATTRIBUTES)


def release_profiles(spark: SparkSession, tables_root: str, k: int = 10) -> DataFrame:
    """Who the users are, in groups of at least ``k``."""
    users = history.current_user_profile(silver(spark, tables_root))
    day = F.date_from_unix_date(F.floor(F.unix_micros("dob_date") / 86_400_000_000).cast("int"))
    return anonymous_groups(users.withColumn("birth_year", F.year(day)), ["gender", "country", "city", "birth_year"], k)


def rebuild_vault(spark: SparkSession, tables_root: str) -> DataFrame:
    """A satellite rebuilt from silver, with its hub, under the checkpoint directory."""
    folder = run_folder(spark, "rebuilt-vault")
    rebuild(silver(spark, tables_root), f"{folder}/hub_user", f"{folder}/sat_user_profile")
    return tables.scan_after_write(spark, f"{folder}/sat_user_profile", SATELLITE_SCHEMA)


def satellite_version_counts(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.satellite_version_counts(satellite(spark, tables_root))


def satellite_orphans(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.satellite_orphans(satellite(spark, tables_root), hub(spark, tables_root))


def vault_reconcile(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.vault_reconcile(silver(spark, tables_root), hub(spark, tables_root))


def hashdiff_collisions(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.hashdiff_collisions(silver(spark, tables_root))


def satellite_hash_drift(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.satellite_hash_drift(satellite(spark, tables_root))


def hub_key_check(spark: SparkSession, tables_root: str) -> DataFrame:
    return quality.hub_key_check(hub(spark, tables_root))


def silver_hour_reconcile(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per landing hour, raw messages against silver rows and what each side lacks."""
    return quality.silver_hour_reconcile(raw(spark, tables_root), silver(spark, tables_root))


def vault_load_history(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rows each vault load stored in the hub and the satellite, NULL keys counted apart."""
    return quality.vault_load_history(hub(spark, tables_root), satellite(spark, tables_root))
