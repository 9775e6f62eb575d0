"""Filling in profile attributes from what the rest of silver says."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USABLE_GENDERS = ["male", "female"]


def name_key(column: str = "first_name"):
    """First names compared for learning: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(column)))


def normalized_gender(column: str = "gender"):
    """``male``/``female`` after trimming and lower-casing; NULL for anything else."""
    g = F.lower(F.trim(F.col(column)))
    return F.when(g.isin(USABLE_GENDERS), g)


def learn_gender_by_name(silver: DataFrame, min_rows: int = 3,
                         min_share: float = 0.8) -> DataFrame:
    """Per normalized first name, the majority usable gender when it is clear enough.

    A name is labelled when it has at least ``min_rows`` rows with a usable gender and the
    majority gender holds at least ``min_share`` of them. One row per name crosses the shuffle
    after partial aggregation.
    """
    labelled = silver.select(name_key().alias("name_key"), normalized_gender().alias("g")) \
        .filter(F.col("name_key").isNotNull() & (F.col("name_key") != "") & F.col("g").isNotNull())
    stats = labelled.groupBy("name_key").agg(
        F.sum((F.col("g") == "male").cast("bigint")).alias("male_rows"),
        F.sum((F.col("g") == "female").cast("bigint")).alias("female_rows"),
    )
    total = F.col("male_rows") + F.col("female_rows")
    top = F.greatest("male_rows", "female_rows")
    return stats.select(
        "name_key",
        F.when(F.col("male_rows") >= F.col("female_rows"), F.lit("male"))
        .otherwise(F.lit("female")).alias("inferred_gender"),
        (top / total).cast("double").alias("confidence"),
        total.alias("evidence_rows"),
    ).filter((F.col("evidence_rows") >= min_rows) & (F.col("confidence") >= min_share))


def fill_gender(silver: DataFrame, model: DataFrame) -> DataFrame:
    """Silver rows with ``gender_filled``: the usable given gender, else the learned one.

    ``gender_source`` says which: ``given``, ``inferred`` or ``unknown``. Only rows that lack a
    gender and have a name are joined with the model, so neither missing names nor the names of
    complete rows gather in one task.
    """
    rows = silver.select(
        "year", "month", "day", "hour", "kafka_partition", "kafka_offset", "uuid", "first_name",
        "gender", normalized_gender().alias("_given"), name_key().alias("name_key"))
    needs_model = F.col("_given").isNull() & F.col("name_key").isNotNull()
    joined = rows.where(needs_model).join(model, "name_key", "left")
    complete = rows.where(~needs_model)
    source = (F.when(F.col("_given").isNotNull(), F.lit("given"))
              .when(F.col("inferred_gender").isNotNull(), F.lit("inferred"))
              .otherwise(F.lit("unknown")))
    return joined.unionByName(complete, allowMissingColumns=True).select(
        "year", "month", "day", "hour", "kafka_partition", "kafka_offset", "uuid",
        "first_name", "gender", F.coalesce("_given", "inferred_gender").alias("gender_filled"),
        source.alias("gender_source"), "confidence",
    )
