"""Accounts that belong to one person, found by what their profiles have in common.

Two accounts agree by chance on common values and hardly ever on rare ones. Each value thus counts
by the likelihood ratio of agreement: how often accounts of one person agree on the attribute, over
the share of all accounts that have this value. How often they agree is learned from the data by
expectation maximisation over pairs that share two other attributes; no known pairs are needed.

A combination of values links accounts when its ratios outweigh the odds against a random pair.
Accounts with the same sufficient combination are linked to the smallest of them, so the work grows
with the accounts and a combination held by very many costs one link each, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehour.operators.components import connected_components
from lakehour.sources.workspace import checkpoint_root

#: Sought odds that linked accounts are one person.
SUFFICIENT_ODDS = 100.0
EM_ROUNDS = 50


def agreement_rates(patterns: list[tuple[tuple, int]], chance: Sequence[float]) -> list[float]:
    """How often accounts of one person agree on each attribute, by expectation maximisation.

    ``patterns`` counts pairs by what they agree on: 1, 0, or None where a value is missing.
    ``chance`` is how often unrelated accounts agree.
    """
    rates, share = [0.9] * len(chance), 0.5
    for _ in range(EM_ROUNDS):
        same = [[1.0, 2.0] for _ in rates]  # one pair of each outcome, so that no rate is 0 or 1
        matched = total = 0.0
        for pattern, count in patterns:
            match, other = share, 1 - share
            for agrees, rate, luck in zip(pattern, rates, chance):
                if agrees is not None:
                    match *= rate if agrees else 1 - rate
                    other *= luck if agrees else 1 - luck
            weight = count * match / (match + other)
            matched, total = matched + weight, total + count
            for sums, agrees in zip(same, pattern):
                if agrees is not None:
                    sums[0] += weight * agrees
                    sums[1] += weight
        rates = [agree / known for agree, known in same]
        share = min(max(matched / total, 1e-6), 1 - 1e-6) if total else share
    return rates


def _pair_patterns(profiles: DataFrame, account: str, attributes: Sequence[str],
                   known: Sequence[str]) -> list[tuple[tuple, int]]:
    """Agreement of each account with the smallest one that shares the ``known`` attributes."""
    first = profiles.dropna(subset=list(known)).groupBy(*known).agg(
        F.min(F.struct(account, *attributes)).alias("_first"))
    pairs = profiles.join(first, list(known)).where(F.col(account) != F.col(f"_first.{account}"))
    # What the pairs were chosen by says nothing about how often such values agree.
    agrees = [F.lit(None).cast("int").alias(a) if a in known
              else (F.col(a) == F.col(f"_first.{a}")).cast("int").alias(a) for a in attributes]
    return [(tuple(r[:-1]), r[-1]) for r in pairs.select(*agrees).groupBy(*attributes).count().collect()]


def linked_accounts(profiles: DataFrame, account: str, attributes: Sequence[str],
                    blocks: Sequence[Sequence[str]], odds: float = SUFFICIENT_ODDS) -> DataFrame:
    """``account`` and ``person``, the smallest account found to be the same person's.

    ``profiles`` has a row for each version of an account's ``attributes``, text that is compared
    exactly. ``blocks`` names the combinations of attributes whose pairs the agreement rates are
    learned from. Missing values are no evidence. Accounts without evidence stand alone.
    """
    checkpoint_root(profiles.sparkSession)
    rows = profiles.select(account, *attributes).distinct().checkpoint()
    total = rows.select(account).distinct().count()
    weighted, chance = rows, []
    for name in attributes:
        counts = rows.select(account, name).dropna().distinct().groupBy(name).count()
        counts = counts.select(name, (F.col("count") / max(total, 1)).alias(f"_{name}"))
        chance.append(min(counts.agg(F.sum(F.col(f"_{name}") ** 2)).first()[0] or 0.5, 0.99))
        weighted = weighted.join(counts, name, "left")
    patterns = [p for known in blocks for p in _pair_patterns(rows, account, attributes, known)]
    rates = dict(zip(attributes, agreement_rates(patterns, chance)))

    needed = math.log(odds * max(total, 1))
    weight = {name: F.log(F.lit(rates[name]) / F.col(f"_{name}")) for name in attributes}
    keys = []
    for size in range(1, len(attributes) + 1):
        for chosen in combinations(attributes, size):
            together = reduce(lambda x, y: x + y, [weight[name] for name in chosen])
            least = F.least(*[weight[n] for n in chosen]) if size > 1 else weight[chosen[0]]
            # Larger combinations add nothing where a part of them suffices already.
            sufficient = (together >= needed) & (together - least < needed)
            values = F.array(*[F.when(F.lit(n in chosen), F.col(n)) for n in attributes])
            keys.append(F.when(sufficient, values))
    keyed = weighted.select(account, F.explode(F.array_compact(F.array(*keys))).alias("_key")).distinct()
    smallest = keyed.groupBy("_key").agg(F.min(account).alias("a"), F.count(F.lit(1)).alias("_n"))
    links = keyed.join(smallest.where("_n > 1"), "_key").select("a", F.col(account).alias("b"))
    found = connected_components(links).select(F.col("node").alias(account), F.col("component").alias("person"))
    everyone = rows.select(account).distinct()
    return everyone.join(found, account, "left").select(account, F.coalesce("person", account).alias("person"))
