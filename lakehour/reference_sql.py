"""DuckDB SQL stating what each report over the given tables returns.

Each constant is a query over views named like the tables (``raw_messages``, ``silver_users``,
``hub_user``, ``sat_user_profile``, ``lake_objects``) and returns the same rows as the job of
the same name in :mod:`lakehour.jobs`. Tests run both and compare.
"""

from __future__ import annotations

# -- shared fragments ----------------------------------------------------------------------

# Payload text when it is a JSON object, else NULL.
JSON_OBJECT = (
    "CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' "
    "THEN payload END END"
)

_DATE_RE = (
    r"^(\d{4}(?:-\d{2}(?:-\d{2})?)?)(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?))?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)


def timestamp_from_text(col: str) -> str:
    """SQL parsing a date text the way the library's ``parse_timestamp`` does."""
    t = f"trim({col})"
    d = f"regexp_extract({t}, '{_DATE_RE}', 1)"
    tm = f"regexp_extract({t}, '{_DATE_RE}', 2)"
    z = f"regexp_extract({t}, '{_DATE_RE}', 3)"
    full_date = f"(CASE length({d}) WHEN 4 THEN {d} || '-01-01' WHEN 7 THEN {d} || '-01' ELSE {d} END)"
    full_time = (f"(CASE WHEN {tm} = '' THEN '00:00:00' WHEN length({tm}) = 5 THEN {tm} || ':00' "
                 f"ELSE {tm} END)")
    full_zone = f"(CASE WHEN {z} = '' THEN 'Z' ELSE {z} END)"
    return (f"(CASE WHEN regexp_matches({t}, '{_DATE_RE}') THEN "
            f"TRY_CAST({full_date} || 'T' || {full_time} || {full_zone} AS TIMESTAMPTZ) END)")


def utc_text(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS VARCHAR)"


HASHDIFF = (
    "sha256(concat_ws('|', gender, first_name, last_name, email, country, city, "
    f"{utc_text('registered_date')}, {utc_text('dob_date')}))"
)

ATTRS = "gender, first_name, last_name, email, country, city, registered_date, dob_date"

LEAVES = """
  json_extract_string(j, '$.login.uuid') AS uuid,
  json_extract_string(j, '$.name.first') AS first_name,
  json_extract_string(j, '$.name.last') AS last_name,
  json_extract_string(j, '$.gender') AS gender,
  json_extract_string(j, '$.email') AS email,
  json_extract_string(j, '$.location.country') AS country,
  json_extract_string(j, '$.location.city') AS city,
  json_extract_string(j, '$.registered.date') AS registered_text,
  json_extract_string(j, '$.dob.date') AS dob_text"""

# Raw rows with their payload leaves (dates as text).
RAW_LEAVES = f"SELECT *, {LEAVES} FROM (SELECT *, {JSON_OBJECT} AS j FROM raw_messages)"

# One raw row per message per landing hour.
RAW_PER_HOUR = (
    "SELECT DISTINCT ON (year, month, day, hour, kafka_partition, kafka_offset) * "
    "FROM raw_messages"
)

# One raw row per message.
RAW_PER_MESSAGE = "SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM raw_messages"


def silver_rows_sql(raw_relation: str, load_time_sql: str) -> str:
    """Silver rows of a raw relation: parse, flatten, parse dates, stamp, dedup per hour."""
    return f"""
SELECT uuid, first_name, last_name, gender, email, country, city,
  {timestamp_from_text('registered_text')} AS registered_date,
  {timestamp_from_text('dob_text')} AS dob_date,
  kafka_partition, kafka_offset, kafka_timestamp, year, month, day, hour,
  {load_time_sql} AS ingest_dts, 'randomuser.api' AS record_source
FROM (SELECT *, {LEAVES} FROM (
  SELECT *, {JSON_OBJECT} AS j FROM (
    SELECT DISTINCT ON (year, month, day, hour, kafka_partition, kafka_offset) *
    FROM ({raw_relation}))))"""


def hours_of(prefix: str) -> str:
    """Landing hours holding a visible data file right inside an hour folder under ``prefix``."""
    n = len(prefix)
    rest = f"substr(object_key, {n + 1})"
    pat = r"^year=(\d+)/month=(\d+)/day=(\d+)/hour=(\d+)/[^/]+$"
    return f"""
SELECT DISTINCT
  TRY_CAST(regexp_extract({rest}, '{pat}', 1) AS INTEGER) AS year,
  TRY_CAST(regexp_extract({rest}, '{pat}', 2) AS INTEGER) AS month,
  TRY_CAST(regexp_extract({rest}, '{pat}', 3) AS INTEGER) AS day,
  TRY_CAST(regexp_extract({rest}, '{pat}', 4) AS INTEGER) AS hour
FROM lake_objects
WHERE starts_with(object_key, '{prefix}') AND NOT ends_with(object_key, '/')
  AND NOT regexp_matches({rest}, '(^|/)[_.]') AND regexp_matches({rest}, '{pat}')"""


RAW_HOURS = hours_of("raw/topic1/")
SILVER_HOURS = hours_of("silver/users/")

# -- reports over silver ---------------------------------------------------------------------

USERS_BY_COUNTRY_GENDER = (
    "SELECT country, gender, count(*) AS users_count FROM silver_users GROUP BY country, gender"
)

NAME_FREQUENCY = """
SELECT first_name, count(*) AS name_count FROM silver_users WHERE country = 'Ukraine'
GROUP BY first_name ORDER BY name_count DESC, first_name ASC NULLS LAST"""

COUNT_BY_DIMENSIONS = (
    "SELECT country, city, count(*) AS rows FROM silver_users GROUP BY country, city"
)

COUNT_BY_VALUE = "SELECT first_name, count(*) AS name_count FROM silver_users GROUP BY first_name"

SORT_BY_COUNT = """
SELECT first_name, name_count,
  CAST(row_number() OVER (ORDER BY name_count DESC, first_name ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT first_name, count(*) AS name_count FROM silver_users WHERE country = 'Ukraine'
      GROUP BY first_name)"""

PREVIEW_ROWS = f"""
{USERS_BY_COUNTRY_GENDER}
ORDER BY users_count DESC, country ASC NULLS LAST, gender ASC NULLS LAST LIMIT 20"""

DISTINCT_USERS_BY_COUNTRY_GENDER = """
SELECT country, gender, count(DISTINCT uuid) AS users, count(*) AS rows
FROM silver_users GROUP BY country, gender"""

TOP_NAMES_PER_COUNTRY = """
SELECT * FROM (
  SELECT country, first_name, name_count,
    CAST(row_number() OVER (PARTITION BY country ORDER BY name_count DESC, first_name ASC)
         AS INTEGER) AS rank
  FROM (SELECT country, first_name, count(*) AS name_count FROM silver_users
        WHERE country IS NOT NULL AND first_name IS NOT NULL GROUP BY country, first_name))
WHERE rank <= 10"""

FILTER_EQUALS = "SELECT * FROM silver_users WHERE country = 'Ukraine'"

CURRENT_USER_PROFILE = f"""
SELECT uuid, v.gender, v.first_name, v.last_name, v.email, v.country, v.city,
  v.registered_date, v.dob_date, v.kafka_timestamp, versions_seen
FROM (SELECT uuid,
        arg_max(struct_pack({ATTRS}, kafka_timestamp),
                struct_pack(kafka_timestamp, kafka_partition, kafka_offset)) AS v,
        count(DISTINCT struct_pack({ATTRS})) AS versions_seen
      FROM silver_users WHERE uuid IS NOT NULL GROUP BY uuid)"""

USER_PROFILE_HISTORY = f"""
WITH m AS (
  SELECT DISTINCT ON (uuid, kafka_partition, kafka_offset)
    uuid, kafka_timestamp, kafka_partition, kafka_offset, struct_pack({ATTRS}) AS t
  FROM silver_users WHERE uuid IS NOT NULL
), f AS (
  SELECT *, lag(t) OVER w AS prev FROM m
  WINDOW w AS (PARTITION BY uuid ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
), s AS (
  SELECT * FROM f WHERE prev IS NULL OR prev IS DISTINCT FROM t
)
SELECT uuid,
  CAST(row_number() OVER w AS INTEGER) AS version,
  t.gender, t.first_name, t.last_name, t.email, t.country, t.city, t.registered_date,
  t.dob_date, kafka_timestamp AS valid_from, lead(kafka_timestamp) OVER w AS valid_to
FROM s
WINDOW w AS (PARTITION BY uuid ORDER BY kafka_timestamp, kafka_partition, kafka_offset)"""

# -- raw zone -------------------------------------------------------------------------------

HOT_USERS = """
WITH m AS (SELECT kafka_partition, kafka_offset, max(kafka_key) AS kafka_key
           FROM raw_messages GROUP BY kafka_partition, kafka_offset),
     k AS (SELECT kafka_key, count(*) AS messages FROM m WHERE kafka_key IS NOT NULL
           GROUP BY kafka_key)
SELECT kafka_key, messages, CAST(messages AS DOUBLE) / (SELECT count(*) FROM m) AS share,
  CAST(row_number() OVER (ORDER BY messages DESC, kafka_key ASC) AS INTEGER) AS rank
FROM k ORDER BY messages DESC, kafka_key ASC LIMIT 20"""

PARSE_JSON_PAYLOAD = f"""
SELECT kafka_partition, kafka_offset, gender, email, first_name AS name_first,
  last_name AS name_last, uuid AS login_uuid, country AS location_country,
  city AS location_city, registered_text AS registered_date_text, dob_text AS dob_date_text
FROM (SELECT *, {LEAVES} FROM (SELECT *, {JSON_OBJECT} AS j FROM ({RAW_PER_MESSAGE})))"""

FLATTEN_PAYLOAD = f"""
SELECT uuid, first_name, last_name, gender, email, country, city, registered_text, dob_text,
  kafka_partition, kafka_offset, kafka_timestamp
FROM ({RAW_LEAVES})"""

PARSE_TIMESTAMP = f"""
SELECT kafka_partition, kafka_offset,
  registered_text, {timestamp_from_text('registered_text')} AS registered_date,
  dob_text, {timestamp_from_text('dob_text')} AS dob_date
FROM (SELECT *, {LEAVES} FROM (SELECT *, {JSON_OBJECT} AS j FROM ({RAW_PER_MESSAGE})))"""

STAMP_PARTITION = (
    "SELECT kafka_partition, kafka_offset, kafka_timestamp, year, month, day, hour "
    "FROM raw_messages"
)

DEDUP_MESSAGES = RAW_PER_HOUR

PAYLOAD_FIELD_CENSUS = f"""
SELECT field_name, count(*) AS messages,
  field_name IN ('gender', 'email', 'name', 'login', 'location', 'registered', 'dob') AS declared
FROM (SELECT DISTINCT kafka_partition, kafka_offset, unnest(json_keys(j)) AS field_name
      FROM (SELECT *, {JSON_OBJECT} AS j FROM raw_messages) WHERE j IS NOT NULL)
GROUP BY field_name"""

QUARANTINE_BAD_PAYLOADS = f"""
SELECT year, month, day, hour, kafka_partition, kafka_offset, kafka_key, kafka_timestamp,
  payload,
  CASE WHEN payload IS NULL THEN 'null'
       WHEN regexp_full_match(payload, '\\s*') THEN 'empty'
       WHEN NOT json_valid(payload) THEN 'malformed'
       WHEN NOT regexp_matches(payload, '^\\s*\\{{') THEN 'not_object'
       ELSE 'no_uuid' END AS reason
FROM (SELECT *, json_extract_string({JSON_OBJECT}, '$.login.uuid') AS uuid FROM ({RAW_PER_HOUR}))
WHERE uuid IS NULL"""

INGEST_HOUR_PROFILE = f"""
WITH m AS (
  SELECT year, month, day, hour, kafka_partition, kafka_offset, count(*) AS copies,
    max(CAST(kafka_key IS NULL AS INTEGER)) AS keyless,
    max(CAST(json_extract_string({JSON_OBJECT}, '$.login.uuid') IS NULL AS INTEGER)) AS no_uuid,
    min(kafka_timestamp) AS lo, max(kafka_timestamp) AS hi
  FROM raw_messages GROUP BY ALL)
SELECT year, month, day, hour, sum(copies) AS deliveries, count(*) AS messages,
  sum(copies) - count(*) AS redelivered, sum(keyless) AS keyless, sum(no_uuid) AS no_uuid,
  count(DISTINCT kafka_partition) AS partitions, min(lo) AS min_kafka_timestamp,
  max(hi) AS max_kafka_timestamp
FROM m GROUP BY year, month, day, hour"""

_HOUR_START = "make_timestamptz(year, month, day, hour, 0, 0, 'UTC')"

CROSS_HOUR_REDELIVERIES = f"""
SELECT kafka_partition, kafka_offset,
  count(DISTINCT {_HOUR_START}) AS hours, min({_HOUR_START}) AS first_hour,
  max({_HOUR_START}) AS last_hour, count(*) AS deliveries
FROM raw_messages GROUP BY kafka_partition, kafka_offset
HAVING count(DISTINCT {_HOUR_START}) >= 2"""

KAFKA_OFFSET_GAPS = """
SELECT kafka_partition, kafka_offset + 1 AS gap_start, nxt - 1 AS gap_end,
  nxt - kafka_offset - 1 AS missing
FROM (SELECT kafka_partition, kafka_offset,
        lead(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS nxt
      FROM (SELECT DISTINCT kafka_partition, kafka_offset FROM raw_messages))
WHERE nxt - kafka_offset > 1"""

LANDING_LAG = f"""
SELECT year, month, day, hour, kafka_timestamp,
  (epoch_us({_HOUR_START} + INTERVAL 1 HOUR) - epoch_us(kafka_timestamp)) / 1000000.0
    AS lag_seconds,
  kafka_timestamp < {_HOUR_START} AS lagged
FROM ({RAW_PER_HOUR})"""

CONSUMER_LAG_BY_HOUR = f"""
SELECT year, month, day, hour, count(*) AS messages,
  CAST(max(lag_seconds) AS DOUBLE) AS max_lag_seconds,
  CAST(avg(lag_seconds) AS DOUBLE) AS avg_lag_seconds, sum(CAST(lagged AS BIGINT)) AS lagged
FROM ({LANDING_LAG}) GROUP BY year, month, day, hour"""

# -- object listing -------------------------------------------------------------------------

LIST_TABLE_FILES = """
SELECT object_key, size_bytes, last_modified FROM lake_objects
WHERE starts_with(object_key, 'raw/topic1/') AND NOT ends_with(object_key, '/')
  AND NOT regexp_matches(substr(object_key, 12), '(^|/)[_.]')"""

DISCOVER_PARTITIONS = RAW_HOURS

PENDING_PARTITIONS = f"({RAW_HOURS}) EXCEPT ({SILVER_HOURS})"

SILVER_ONLY_HOURS = f"({SILVER_HOURS}) EXCEPT ({RAW_HOURS})"

_PATH_RE = r"year=(\d+)/month=(\d+)/day=(\d+)/hour=(\d+)/"

PARSE_PARTITION_PATH = f"""
SELECT * FROM (
  SELECT object_key,
    TRY_CAST(regexp_extract(object_key, '{_PATH_RE}', 1) AS INTEGER) AS year,
    TRY_CAST(regexp_extract(object_key, '{_PATH_RE}', 2) AS INTEGER) AS month,
    TRY_CAST(regexp_extract(object_key, '{_PATH_RE}', 3) AS INTEGER) AS day,
    TRY_CAST(regexp_extract(object_key, '{_PATH_RE}', 4) AS INTEGER) AS hour
  FROM lake_objects WHERE regexp_matches(object_key, '{_PATH_RE}'))
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL"""

FORMAT_PARTITION_PATH = f"""
SELECT year, month, day, hour,
  printf('raw/topic1/year=%d/month=%02d/day=%02d/hour=%02d/', year, month, day, hour) AS path
FROM ({PENDING_PARTITIONS})"""

SORT_PARTITIONS = f"""
SELECT year, month, day, hour,
  CAST(row_number() OVER (ORDER BY year, month, day, hour) AS INTEGER) AS seq
FROM ({PENDING_PARTITIONS})"""

LATE_RAW_FILES = f"""
WITH f AS (
  SELECT object_key, last_modified,
    TRY_CAST(regexp_extract(substr(object_key, 12), '^year=(\\d+)/', 1) AS INTEGER) AS year,
    TRY_CAST(regexp_extract(substr(object_key, 12), '/month=(\\d+)/', 1) AS INTEGER) AS month,
    TRY_CAST(regexp_extract(substr(object_key, 12), '/day=(\\d+)/', 1) AS INTEGER) AS day,
    TRY_CAST(regexp_extract(substr(object_key, 12), '/hour=(\\d+)/', 1) AS INTEGER) AS hour
  FROM lake_objects
  WHERE starts_with(object_key, 'raw/topic1/') AND NOT ends_with(object_key, '/')
    AND NOT regexp_matches(substr(object_key, 12), '(^|/)[_.]')
    AND regexp_matches(substr(object_key, 12),
                       '^year=(\\d+)/month=(\\d+)/day=(\\d+)/hour=(\\d+)/[^/]+$')
), s AS (
  SELECT year, month, day, hour, max(ingest_dts) AS silver_loaded_at FROM silver_users
  GROUP BY ALL)
SELECT f.object_key, f.year, f.month, f.day, f.hour, f.last_modified, s.silver_loaded_at
FROM f JOIN s USING (year, month, day, hour) WHERE f.last_modified > s.silver_loaded_at"""

# -- vault ----------------------------------------------------------------------------------

SCAN_OPTIONAL_TARGET = "SELECT user_hk, user_bk, load_dts, record_source FROM hub_user"

CONFORM_SCHEMA = (
    "SELECT user_hk, load_dts, hashdiff, gender, first_name, last_name, email, country, city, "
    "registered_date, dob_date FROM sat_user_profile"
)

PROJECT_COLUMNS = f"SELECT uuid AS user_bk, {ATTRS} FROM silver_users"

HASH_KEY = "SELECT uuid, sha256(uuid) AS user_hk FROM (SELECT DISTINCT uuid FROM silver_users)"

HASH_DIFF = (
    f"SELECT year, month, day, hour, kafka_partition, kafka_offset, {HASHDIFF} AS hashdiff "
    "FROM silver_users"
)

DEDUP_HUB_KEYS = (
    "SELECT sha256(uuid) AS user_hk, uuid AS user_bk FROM (SELECT DISTINCT uuid FROM silver_users)"
)

SAT_CANDIDATES = f"""
SELECT user_hk, hashdiff, v.gender, v.first_name, v.last_name, v.email, v.country, v.city,
  v.registered_date, v.dob_date, silver_rows
FROM (SELECT user_hk, hashdiff, min(struct_pack({ATTRS})) AS v, count(*) AS silver_rows
      FROM (SELECT sha256(uuid) AS user_hk, {HASHDIFF} AS hashdiff, * FROM silver_users)
      GROUP BY user_hk, hashdiff)"""

DEDUP_SATELLITE_VERSIONS = SAT_CANDIDATES

ANTI_JOIN_KEY = f"""
SELECT * FROM ({DEDUP_HUB_KEYS}) c
WHERE NOT EXISTS (SELECT 1 FROM hub_user h WHERE h.user_hk IS NOT DISTINCT FROM c.user_hk)"""

ANTI_JOIN_COMPOSITE = f"""
SELECT user_hk, hashdiff FROM ({SAT_CANDIDATES}) c
WHERE NOT EXISTS (SELECT 1 FROM sat_user_profile s
                  WHERE s.user_hk IS NOT DISTINCT FROM c.user_hk AND s.hashdiff = c.hashdiff)"""

COUNT_NEW_ROWS = f"""
SELECT 'hub_user' AS target, (SELECT count(*) FROM ({ANTI_JOIN_KEY})) AS new_rows
UNION ALL
SELECT 'sat_user_profile', (SELECT count(*) FROM ({ANTI_JOIN_COMPOSITE}))"""

SATELLITE_VERSION_COUNTS = """
SELECT user_hk, count(*) AS versions, count(DISTINCT hashdiff) AS distinct_hashdiffs,
  min(load_dts) AS first_load, max(load_dts) AS last_load
FROM sat_user_profile GROUP BY user_hk"""

SATELLITE_ORPHANS = """
SELECT user_hk, count(*) AS versions FROM sat_user_profile s
WHERE user_hk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hub_user h WHERE h.user_hk = s.user_hk)
GROUP BY user_hk"""

VAULT_RECONCILE = """
WITH s AS (SELECT DISTINCT uuid AS k FROM silver_users WHERE uuid IS NOT NULL),
     h AS (SELECT DISTINCT user_bk AS k FROM hub_user WHERE user_bk IS NOT NULL)
SELECT (SELECT count(*) FROM s) AS silver_keys, (SELECT count(*) FROM h) AS hub_keys,
  (SELECT count(*) FROM s JOIN h USING (k)) AS both,
  (SELECT count(*) FROM s WHERE k NOT IN (SELECT k FROM h)) AS silver_only,
  (SELECT count(*) FROM h WHERE k NOT IN (SELECT k FROM s)) AS hub_only"""

HASHDIFF_COLLISIONS = f"""
SELECT hashdiff, count(*) AS tuples, sum(n) AS rows FROM (
  SELECT {HASHDIFF} AS hashdiff, {ATTRS}, count(*) AS n FROM silver_users GROUP BY ALL)
GROUP BY hashdiff HAVING count(*) >= 2"""

SATELLITE_HASH_DRIFT = f"""
SELECT user_hk, load_dts, hashdiff, expected_hashdiff FROM (
  SELECT user_hk, load_dts, hashdiff, {HASHDIFF} AS expected_hashdiff FROM sat_user_profile)
WHERE hashdiff IS DISTINCT FROM expected_hashdiff"""

HUB_KEY_CHECK = """
SELECT 'null_key' AS problem, count(*) AS rows FROM hub_user WHERE user_hk IS NULL
UNION ALL
SELECT 'repeated_key', count(*) FROM (
  SELECT user_hk FROM hub_user WHERE user_hk IS NOT NULL GROUP BY user_hk HAVING count(*) > 1)
UNION ALL
SELECT 'hash_mismatch', count(*) FROM hub_user
WHERE user_hk IS NOT NULL AND (user_bk IS NULL OR user_hk <> sha256(user_bk))"""

SILVER_HOUR_RECONCILE = """
WITH k AS (
  SELECT year, month, day, hour, kafka_partition, kafka_offset, 1 AS r, 0 AS s FROM raw_messages
  UNION ALL
  SELECT year, month, day, hour, kafka_partition, kafka_offset, 0, 1 FROM silver_users
), m AS (SELECT year, month, day, hour, kafka_partition, kafka_offset, max(r) AS r, sum(s) AS s
         FROM k GROUP BY ALL)
SELECT year, month, day, hour, sum(r) AS raw_messages, sum(s) AS silver_rows,
  sum(CASE WHEN r = 1 AND s = 0 THEN 1 ELSE 0 END) AS missing_in_silver,
  sum(CASE WHEN r = 0 AND s > 0 THEN 1 ELSE 0 END) AS missing_in_raw
FROM m GROUP BY year, month, day, hour"""

VAULT_LOAD_HISTORY = """
SELECT load_dts, sum(h) AS hub_rows, sum(s) AS satellite_rows, sum(hn) AS hub_null_keys,
  sum(sn) AS satellite_null_keys
FROM (SELECT load_dts, 1 AS h, 0 AS s, CAST(user_hk IS NULL AS INTEGER) AS hn, 0 AS sn
      FROM hub_user
      UNION ALL
      SELECT load_dts, 0, 1, 0, CAST(user_hk IS NULL AS INTEGER) FROM sat_user_profile)
GROUP BY load_dts"""

# Query name -> SQL, for the jobs in lakehour.jobs that these state.
PROFILE_AS_OF = f"""
SELECT s.year, s.month, s.day, s.hour, s.kafka_partition, s.kafka_offset, s.uuid, s.kafka_timestamp,
  v.load_dts, v.hashdiff, {", ".join(f"v.{name}" for name in ATTRS.split(", "))}
FROM silver_users s ASOF LEFT JOIN (
  SELECT * FROM sat_user_profile WHERE user_hk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_hk, load_dts ORDER BY hashdiff) = 1) v
ON sha256(s.uuid) = v.user_hk AND s.kafka_timestamp >= v.load_dts"""

USER_RETENTION = """
WITH days AS (SELECT DISTINCT uuid, CAST(timezone('UTC', kafka_timestamp) AS DATE) AS day
              FROM silver_users WHERE uuid IS NOT NULL),
     firsts AS (SELECT uuid, min(day) AS cohort_day FROM days GROUP BY uuid),
     sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM firsts GROUP BY cohort_day)
SELECT cohort_day, day - cohort_day AS days_later, count(*) AS users, cohort_users,
  count(*) / cohort_users AS share
FROM days JOIN firsts USING (uuid) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, days_later, cohort_users"""

REBUILD_VAULT = f"""
SELECT user_hk, min(ingest_dts) AS load_dts, hashdiff, {", ".join(
    f"min(row({ATTRS}))[{i}] AS {name}" for i, name in enumerate(ATTRS.split(", "), 1))}
FROM (SELECT *, sha256(uuid) AS user_hk, {HASHDIFF} AS hashdiff FROM silver_users)
GROUP BY user_hk, hashdiff"""

QUERIES = {
    "users_by_country_gender": USERS_BY_COUNTRY_GENDER,
    "name_frequency": NAME_FREQUENCY,
    "count_by_dimensions": COUNT_BY_DIMENSIONS,
    "count_by_value": COUNT_BY_VALUE,
    "sort_by_count": SORT_BY_COUNT,
    "preview_rows": PREVIEW_ROWS,
    "distinct_users_by_country_gender": DISTINCT_USERS_BY_COUNTRY_GENDER,
    "top_names_per_country": TOP_NAMES_PER_COUNTRY,
    "filter_equals": FILTER_EQUALS,
    "current_user_profile": CURRENT_USER_PROFILE,
    "user_profile_history": USER_PROFILE_HISTORY,
    "hot_users": HOT_USERS,
    "parse_json_payload": PARSE_JSON_PAYLOAD,
    "flatten_payload": FLATTEN_PAYLOAD,
    "parse_timestamp": PARSE_TIMESTAMP,
    "stamp_partition": STAMP_PARTITION,
    "dedup_messages": DEDUP_MESSAGES,
    "payload_field_census": PAYLOAD_FIELD_CENSUS,
    "quarantine_bad_payloads": QUARANTINE_BAD_PAYLOADS,
    "ingest_hour_profile": INGEST_HOUR_PROFILE,
    "cross_hour_redeliveries": CROSS_HOUR_REDELIVERIES,
    "kafka_offset_gaps": KAFKA_OFFSET_GAPS,
    "consumer_lag_by_hour": CONSUMER_LAG_BY_HOUR,
    "list_table_files": LIST_TABLE_FILES,
    "discover_partitions": DISCOVER_PARTITIONS,
    "pending_partitions": PENDING_PARTITIONS,
    "silver_only_hours": SILVER_ONLY_HOURS,
    "parse_partition_path": PARSE_PARTITION_PATH,
    "format_partition_path": FORMAT_PARTITION_PATH,
    "sort_partitions": SORT_PARTITIONS,
    "late_raw_files": LATE_RAW_FILES,
    "scan_optional_target": SCAN_OPTIONAL_TARGET,
    "conform_schema": CONFORM_SCHEMA,
    "project_columns": PROJECT_COLUMNS,
    "hash_key": HASH_KEY,
    "hash_diff": HASH_DIFF,
    "dedup_hub_keys": DEDUP_HUB_KEYS,
    "dedup_satellite_versions": DEDUP_SATELLITE_VERSIONS,
    "anti_join_key": ANTI_JOIN_KEY,
    "anti_join_composite": ANTI_JOIN_COMPOSITE,
    "count_new_rows": COUNT_NEW_ROWS,
    "satellite_version_counts": SATELLITE_VERSION_COUNTS,
    "satellite_orphans": SATELLITE_ORPHANS,
    "vault_reconcile": VAULT_RECONCILE,
    "hashdiff_collisions": HASHDIFF_COLLISIONS,
    "satellite_hash_drift": SATELLITE_HASH_DRIFT,
    "hub_key_check": HUB_KEY_CHECK,
    "silver_hour_reconcile": SILVER_HOUR_RECONCILE,
    "vault_load_history": VAULT_LOAD_HISTORY,
    "profile_as_of": PROFILE_AS_OF,
    "user_retention": USER_RETENTION,
    "rebuild_vault": REBUILD_VAULT,
}
