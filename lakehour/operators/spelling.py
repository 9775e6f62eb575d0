"""Pairs of spellings within two edits of each other, without comparing all pairs.

Short values that are two edits apart become equal when up to two characters are taken out of each,
so values meet under all such remainders (deletion neighbourhoods). Of long values, two edits leave
one third of the shorter one as it is, at most two places away in the other, so they meet under those
thirds. Pairs that meet are then measured.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
#: Values of this many characters or more meet under their thirds.
LONG = 24


def _remainders() -> str:
    """Hashes of ``value`` with none, one or two characters taken out."""
    return """array_distinct(flatten(transform(sequence(1, length(value) + 1), i ->
        transform(sequence(i, length(value) + 1), j -> xxhash64(concat(
            substring(value, 1, i - 1), substring(value, i + 1, j - i - 1),
            substring(value, greatest(j, i) + 1)))))))"""


def _thirds(length: str, shifts: str, text: str = "value") -> str:
    """Hashes of the thirds of a value of ``length``, looked for in ``text`` at some ``shifts``."""
    start = f"(k * ({length}) div 3)"
    size = f"((k + 1) * ({length}) div 3 - {start})"
    return f"""flatten(transform(array(0, 1, 2), k -> transform(filter({shifts}, d -> {start} + d >= 0),
        d -> xxhash64(cast({length} as int), k, substring({text}, int({start} + d + 1), int({size}))))))"""


def similar_values(rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Pairs of different values of one column at most two edits apart, with their rows.

    An edit inserts, deletes or replaces one code point. ``value_a`` is the smaller value. Text is
    compared as it is; NULLs are left out.
    """
    named = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]))
    values = rows.select(named.alias("v")).select("v.*").where("value is not null")
    values = values.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("rows"))
    size = "length(value)"
    short = values.where(F.expr(size) < LONG + MOST_EDITS).withColumn("meet", F.explode(F.expr(_remainders())))
    long = values.where(F.expr(size) >= LONG)
    shifts = f"sequence(-{MOST_EDITS}, {MOST_EDITS})"
    own = long.withColumn("meet", F.explode(F.expr(_thirds(size, "array(0)"))))
    partners = F.explode(F.expr(f"flatten(transform(sequence({size} - {MOST_EDITS}, {size}), l -> {_thirds('l', shifts)}))"))
    sought = long.withColumn("meet", partners)

    def met(left: DataFrame, right: DataFrame) -> DataFrame:
        pairs = left.alias("a").join(right.alias("b"), ["attribute", "meet"]).where("a.value != b.value")
        swap = F.col("a.value") > F.col("b.value")
        ends = [F.struct(f"{side}.value", f"{side}.rows") for side in "ab"]
        return pairs.select("attribute", F.when(swap, ends[1]).otherwise(ends[0]).alias("a"),
                            F.when(swap, ends[0]).otherwise(ends[1]).alias("b"))

    ordered = short.alias("a").join(short.alias("b"), ["attribute", "meet"]).where("a.value < b.value")
    ordered = ordered.select("attribute", F.struct("a.value", "a.rows").alias("a"), F.struct("b.value", "b.rows").alias("b"))
    distance = F.levenshtein("a.value", "b.value", MOST_EDITS)
    pairs = ordered.union(met(own, sought)).distinct().withColumn("distance", distance)
    return pairs.where(F.col("distance") >= 0).select(
        "attribute", F.col("a.value").alias("value_a"), F.col("b.value").alias("value_b"), "distance",
        F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b"))
