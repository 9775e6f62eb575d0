"""Data Vault hub and satellite candidates, change detection and conformance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakehour.functions.hashing import hash_diff, hash_key
from lakehour.profile import ATTRIBUTES, DATE_COLUMNS


def project_columns(silver: DataFrame, business_key: str = "uuid",
                    attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """The business key as ``user_bk`` and the satellite attributes, one row per silver row."""
    return silver.select(F.col(business_key).alias("user_bk"), *attributes)


def hub_candidates(silver: DataFrame, business_key: str = "uuid") -> DataFrame:
    """One candidate per distinct business key: ``user_hk`` (SHA-256 hex) and ``user_bk``.

    Keys are deduplicated before hashing, so each distinct key is hashed once. A NULL key forms
    one candidate with a NULL hash key.
    """
    keys = silver.select(F.col(business_key).alias("user_bk")).distinct()
    return keys.select(hash_key("user_bk").alias("user_hk"), "user_bk")


def with_hashes(silver: DataFrame, business_key: str = "uuid",
                attributes: Sequence[str] = ATTRIBUTES,
                timestamp_attributes: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Add ``user_hk`` and ``hashdiff`` (timestamps rendered in UTC) to silver rows."""
    return silver.withColumns({
        "user_hk": hash_key(business_key),
        "hashdiff": hash_diff(list(attributes), timestamp_attributes),
    })


def satellite_candidates(silver: DataFrame, business_key: str = "uuid",
                         attributes: Sequence[str] = ATTRIBUTES,
                         timestamp_attributes: Sequence[str] = DATE_COLUMNS,
                         count_column: str | None = None) -> DataFrame:
    """One candidate version per distinct ``(user_hk, hashdiff)``.

    Rows are first reduced to distinct (key, attribute tuple) with a hash aggregation, so only
    distinct tuples are hashed and a hot key's repeated versions collapse inside each task.
    The attributes come from a single tuple of the group (the least one, for reproducible
    reruns), so they always hash to the group's hashdiff even where different tuples collide.
    A version that returns (A, B, A) forms one group.
    """
    per_tuple = silver.groupBy(business_key, *attributes).agg(F.count(F.lit(1)).alias("_n"))
    hashed = with_hashes(per_tuple, business_key, attributes, timestamp_attributes)
    aggs = [F.min(F.struct(*attributes)).alias("_v")]
    if count_column:
        aggs.append(F.sum("_n").cast("bigint").alias(count_column))
    grouped = hashed.groupBy("user_hk", "hashdiff").agg(*aggs)
    extra = [count_column] if count_column else []
    return grouped.select("user_hk", "hashdiff", *[F.col(f"_v.{a}").alias(a) for a in attributes],
                          *extra)


def _null_safe_anti(candidates: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    ex = existing.select(*[F.col(k).alias(f"_e_{k}") for k in keys])
    cond = None
    for k in keys:
        c = candidates[k].eqNullSafe(ex[f"_e_{k}"])
        cond = c if cond is None else cond & c
    return candidates.join(ex, cond, "left_anti")


def anti_join_key(candidates: DataFrame, existing: DataFrame, key: str = "user_hk") -> DataFrame:
    """Candidates whose key is not in ``existing``, NULL keys matching each other.

    Null-safe equality stays an equi-join, so Spark still picks a hash or sort-merge join; no
    strategy is forced because targets grow without bound.
    """
    return _null_safe_anti(candidates, existing, [key])


def anti_join_composite(candidates: DataFrame, existing: DataFrame,
                        keys: Sequence[str] = ("user_hk", "hashdiff")) -> DataFrame:
    """Candidates whose key tuple occurs nowhere in ``existing`` (all history), null-safely."""
    return _null_safe_anti(candidates, existing, list(keys))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Exactly the columns of ``schema``, in its order and types; a missing column raises."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def unseen(candidates: DataFrame, existing: DataFrame, keys: Sequence[str],
           carry: Sequence[str]) -> DataFrame:
    """One row per key tuple of ``candidates`` that occurs nowhere in ``existing``.

    Candidates and existing keys go through a single aggregation on ``keys`` instead of a
    deduplication followed by an anti-join: one shuffle instead of two, NULL keys grouped
    together (null-safe), and map-side partial aggregation collapses hot keys, such as one user
    repeating the same version, inside each task before anything crosses the network. The
    ``carry`` columns come from one candidate row (the least tuple), so they stay consistent
    with each other.
    """
    value = F.struct(*carry)
    c = candidates.select(*keys, value.alias("_v"), F.lit(1).alias("_new"))
    v_type = c.schema["_v"].dataType
    e = existing.select(*keys, F.lit(None).cast(v_type).alias("_v"), F.lit(0).alias("_new"))
    grouped = c.unionByName(e).groupBy(*keys).agg(
        F.min("_new").alias("_new"), F.min("_v").alias("_v")
    )
    return grouped.filter(F.col("_new") == 1).select(
        *keys, *[F.col(f"_v.{name}").alias(name) for name in carry]
    )


def new_hub_keys(silver: DataFrame, hub: DataFrame, business_key: str = "uuid") -> DataFrame:
    """Distinct business keys of ``silver`` whose hash key the hub does not hold."""
    return unseen(hub_candidates(silver, business_key), hub, ["user_hk"], ["user_bk"])


def new_satellite_versions(silver: DataFrame, satellite: DataFrame,
                           business_key: str = "uuid",
                           attributes: Sequence[str] = ATTRIBUTES,
                           timestamp_attributes: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """``(user_hk, hashdiff)`` versions of ``silver`` absent from all satellite history."""
    tuples = silver.select(business_key, *attributes).distinct()
    hashed = with_hashes(tuples, business_key, attributes, timestamp_attributes)
    return unseen(hashed, satellite, ["user_hk", "hashdiff"], list(attributes))


def repaired_hub(hub: DataFrame) -> DataFrame:
    """One row per hub key, NULL being one key: the row loaded first."""
    others = [c for c in hub.columns if c not in ("user_hk", "load_dts")]
    first = hub.groupBy("user_hk").agg(F.min(F.struct("load_dts", *others)).alias("_r"))
    return first.select("user_hk", "_r.*").select(*hub.columns)


def repaired_satellite(satellite: DataFrame) -> DataFrame:
    """Every version under the hash of its own attributes, once per key, with its first load time."""
    hashed = satellite.withColumn("hashdiff", hash_diff(ATTRIBUTES, DATE_COLUMNS))
    versions = hashed.groupBy("user_hk", "hashdiff").agg(
        F.min("load_dts").alias("load_dts"), F.min(F.struct(*ATTRIBUTES)).alias("_v"))
    return versions.select("user_hk", "hashdiff", "load_dts", "_v.*").select(*satellite.columns)
