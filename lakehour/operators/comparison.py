"""Differences between two copies of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehour.profile import HOUR_COLUMNS, MESSAGE_KEY

#: Parts of an hour that are told apart before rows are compared.
BUCKETS = 1024


def _unequal(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Groups whose rows differ between the copies, by sums over hashes of whole rows."""
    sums = [F.sum("_side"), F.sum(F.col("_side") * F.col("_hash").bitwiseAND(0xFFFFFFFF)),
            F.sum(F.col("_side") * F.shiftrightunsigned("_hash", 32))]
    names = ["_rows", "_low", "_high"]
    totals = rows.groupBy(*groups).agg(*[s.alias(n) for s, n in zip(sums, names)])
    return totals.where(" or ".join(f"{n} != 0" for n in names)).select(*groups)


def compare_copies(a: DataFrame, b: DataFrame, partition: Sequence[str] = tuple(HOUR_COLUMNS),
                   key: Sequence[str] = tuple(MESSAGE_KEY)) -> DataFrame:
    """Keys for which ``a`` and ``b`` do not hold the same rows, repeats counted.

    All columns of ``a`` are compared, NULL equal to NULL. ``difference`` is 'missing' if ``b`` has no
    row for the key, 'extra' if ``a`` has none, else 'changed'; ``rows_a`` and ``rows_b`` count the
    key's rows. Partition columns must not be NULL.

    Hashes are summed per partition, then per bucket of the partitions that differ, and only rows of
    buckets that differ are compared. Equal copies thus cost one scan each and no shuffle of rows.
    """
    spark, columns = a.sparkSession, a.columns
    # Hashing skips NULLs, so which values are missing is hashed too.
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    both = a.select(*columns, F.lit(1).alias("_side")).unionByName(b.select(*columns, F.lit(-1).alias("_side")))
    both = both.withColumn("_hash", digest)
    partitions = _unequal(both, partition).collect()
    kinds = both.select(*partition).schema
    suspects = both.join(F.broadcast(spark.createDataFrame(partitions, kinds)), list(partition), "left_semi")
    suspects = suspects.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(BUCKETS)))
    place = [*partition, "_bucket"]
    suspects = suspects.join(_unequal(suspects, place), place, "left_semi")

    in_a, in_b = F.count_if(F.col("_side") == 1), F.count_if(F.col("_side") == -1)
    per_row = suspects.groupBy(*columns).agg(in_a.alias("_a"), in_b.alias("_b"))
    per_key = per_row.groupBy(*partition, *key).agg(
        F.sum("_a").alias("rows_a"), F.sum("_b").alias("rows_b"), F.bool_or(F.col("_a") != F.col("_b")).alias("_differs"))
    difference = F.when(F.col("rows_b") == 0, "missing").when(F.col("rows_a") == 0, "extra").otherwise("changed")
    return per_key.where("_differs").select(*partition, *key, difference.alias("difference"), "rows_a", "rows_b")
