"""Attributes that determine others, a small share of rows aside."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehour.sources.workspace import checkpoint_root

MAX_ERROR_PERCENT = 5
#: Groups of equal determinants are dealt into this many parts, which are counted in the given steps.
PARTS = 64
STEPS = (0, 8, PARTS)


def _lost_rows(tuples: DataFrame, attributes: Sequence[str], rules: list[tuple], parts: range) -> dict[tuple, int]:
    """For each (determinants, dependent): fewest rows to leave out so that the rule holds.

    Only groups of equal determinants that fall into ``parts`` are counted.
    """
    as_text = {a: F.col(a).cast("string") for a in attributes}
    dependents: dict[tuple, list] = {}
    for i, (given, wanted) in enumerate(rules):
        dependents.setdefault(given, []).append(F.struct(F.lit(i).alias("rule"), as_text[wanted].alias("value")))
    sides = []
    for given, values in dependents.items():
        key = F.array(*[as_text[a] for a in given]).cast("array<string>")
        part = F.pmod(F.xxhash64(key), F.lit(PARTS))
        inside = (part >= parts.start) & (part < parts.stop)
        sides.append(F.when(inside, F.struct(key.alias("given"), F.array(*values).alias("values"))))
    rows = tuples.select(F.explode(F.array_compact(F.array(*sides))).alias("s"), "_n")
    rows = rows.select("s.given", F.explode("s.values").alias("v"), "_n").select("v.rule", "given", "v.value", "_n")
    per_value = rows.groupBy("rule", "given", "value").agg(F.sum("_n").alias("n"))
    lost = per_value.groupBy("rule", "given").agg((F.sum("n") - F.max("n")).alias("n"))
    return {rules[i]: n for i, n in lost.groupBy("rule").agg(F.sum("n")).collect()}


def _holding(tuples: DataFrame, attributes: Sequence[str], rules: Sequence[tuple], most: float) -> dict[tuple, int]:
    """Rows to leave out for each of the rules that hold with at most ``most`` of them.

    Part of the groups often has too many already; the others are then not counted for that rule.
    """
    lost = dict.fromkeys(rules, 0)
    for parts in map(range, STEPS, STEPS[1:]):
        if lost:
            for rule, n in _lost_rows(tuples, attributes, list(lost), parts).items():
                lost[rule] += n
            lost = {rule: n for rule, n in lost.items() if n <= most}
    return lost


def _largest_open(attributes: Sequence[str], wanted: str, known: Sequence[set]) -> list[tuple]:
    """Largest sets of other attributes that hold none of the ``known`` determinants of ``wanted``."""
    others, largest = sorted(set(attributes) - {wanted}), []
    for size in range(len(others), -1, -1):
        for given in combinations(others, size):
            if not any(part <= set(given) for part in known) and not any(set(given) <= set(y) for y in largest):
                largest.append(given)
    return largest


def attribute_rules(rows: DataFrame, attributes: Sequence[str],
                    max_error_percent: int = MAX_ERROR_PERCENT) -> DataFrame:
    """Smallest sets of attributes that determine another, with the share of rows against it.

    A set determines an attribute if at most ``max_error_percent`` of all rows must be left out so that
    rows equal in the set are equal in the attribute; NULL is a value. Sets are tried by size, all of
    one size together over the distinct tuples, and not at all where a part of them suffices. Fewer
    attributes never determine more, so before each size the largest sets still open are tried: where
    one determines nothing, no part of it is counted.
    ``determinants`` are joined by commas in alphabetical order.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    tuples = rows.groupBy(*attributes).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = tuples.agg(F.sum("_n")).first()[0] or 0
    most = max_error_percent * total / 100
    found: dict[tuple, int] = {}
    tried: dict[tuple, int | None] = {}

    def try_rules(rules: list[tuple]) -> None:
        new = [rule for rule in rules if rule not in tried]
        tried.update(dict.fromkeys(new) | _holding(tuples, attributes, new, most))

    for size in range(len(attributes) if total else 0):
        largest = [(given, wanted) for wanted in attributes
                   for given in _largest_open(attributes, wanted, [set(g) for g, w in found if w == wanted])
                   if len(given) >= size]
        try_rules(largest)
        rules = sorted({(given, wanted) for whole, wanted in largest if tried[whole, wanted] is not None
                        for given in combinations(whole, size)})
        rules = [(given, wanted) for given, wanted in rules
                 if not any(n is None and w == wanted and set(given) <= set(g) for (g, w), n in tried.items())]
        if not rules:
            break
        try_rules(rules)
        found |= {rule: tried[rule] for rule in rules if tried[rule] is not None}
    return spark.createDataFrame([(",".join(given), wanted, n / total) for (given, wanted), n in found.items()],
                                 "determinants string, dependent string, error double")
