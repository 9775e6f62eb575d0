"""Analyses of profiles and volumes against brute force on small rows.

All names and accounts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from lakehour import jobs
from lakehour.operators import breaks, dependencies, linkage, people, release, spelling
from lakehour.operators.comparison import compare_copies
from tests.conftest import data_dir

KEY = ["year", "month", "day", "hour", "kafka_partition", "kafka_offset"]


def test_copies_differ_either_way(spark):
    kinds = "year int, month int, day int, hour int, kafka_partition int, kafka_offset long, a string, b string"
    at = lambda offset, a, b, hour=1: (2026, 3, 1, hour, 0, offset, a, b)
    left = spark.createDataFrame([at(1, "x", None), at(2, "x", "y"), at(3, "z", "z"), at(3, "z", "z"), at(4, "q", "q", 2)], kinds)
    right = spark.createDataFrame([at(1, None, "x"), at(2, "x", "y"), at(3, "z", "z"), at(5, "n", "n"), at(5, "n", "n")], kinds)
    rows = lambda frame: sorted((r.kafka_offset, r.difference, r.rows_a, r.rows_b) for r in frame.collect())
    assert rows(compare_copies(left, right)) == [(1, "changed", 1, 1), (3, "changed", 2, 1), (4, "missing", 1, 0), (5, "extra", 0, 2)]
    assert rows(compare_copies(right, left)) == [(1, "changed", 1, 1), (3, "changed", 1, 2), (4, "extra", 0, 1), (5, "missing", 2, 0)]
    assert rows(compare_copies(left, left.repartition(3))) == []


def test_agreement_rates_are_learned():
    rng = random.Random(1)
    rates, chance, counts = [0.95, 0.7], [0.01, 0.3], Counter()
    for _ in range(20_000):
        odds = rates if rng.random() < 0.6 else chance
        counts[tuple(int(rng.random() < p) for p in [*odds, odds[0]])] += 1
    found = linkage.agreement_rates(list(counts.items()), [*chance, chance[0]])
    assert found == pytest.approx([0.95, 0.7, 0.95], abs=0.03)


def test_accounts_of_one_person(spark):
    """Everyone has two accounts, one with a changed name, city or missing birth date."""
    rng = random.Random(2)
    word = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    cities, rows = [word(6) for _ in range(12)], []
    for i in range(300):
        first, last, city, born = word(5), word(8), rng.choice(cities), f"{rng.randint(1950, 2005)}-0{rng.randint(1, 9)}-11"
        rows.append((f"a{i}", first, last, "male", city, born))
        change = i % 3
        rows.append((f"b{i}", f" {first.upper()}", last + "-New" * (change == 0), "male", rng.choice(cities) if change == 1 else city,
                     None if change == 2 else born))
    rows += [("c1", None, None, None, None, None), ("c2", None, None, None, None, None)]
    frame = spark.createDataFrame(rows, "uuid string, first_name string, last_name string, gender string, city string, born string")
    found = {r.uuid: r.person for r in people.linked_users(frame.selectExpr("*", "timestamp(born) dob_date")).collect()}
    right = sum(found[f"b{i}"] == found[f"a{i}"] == f"a{i}" for i in range(300))
    assert len(found) == 602 and right >= 285 and found["c1"] == "c1" and found["c2"] == "c2"


def test_runs_are_optimal():
    rng = np.random.default_rng(3)
    for n, penalty in [(1, 0.0), (8, 0.3), (9, 0.0), (9, 1.5)]:
        levels = rng.integers(0, 3, n).astype(float)
        options = []
        for cuts in itertools.product([0, 1], repeat=n - 1):
            starts = [0, *[i + 1 for i, cut in enumerate(cuts) if cut]]
            runs = [levels[a:b] for a, b in zip(starts, [*starts[1:], n])]
            cost = sum(((run - run.mean()) ** 2).sum() + penalty for run in runs)
            options.append((round(cost, 9), len(starts), starts))
        assert breaks.best_runs(levels, penalty) == min(options)[2]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_similar_spellings(spark):
    rng = random.Random(4)
    values = {"", "a", "é", "é", "ab", "ba", " ab", "Київ", "Киів"}
    for size in (3, 5, 22, 23, 24, 25, 26, 60, 300):
        for _ in range(3):
            value = "".join(rng.choices("abcñ", k=size))
            values.add(value)
            for _ in range(4):
                at = rng.randrange(len(value))
                value = value[:at] + rng.choice(["", "x", value[at], value[at] + "y"]) + value[at + 1 :]
                values.add(value)
    rows = [(v,) for v in values] + [("ab",), (None,)]
    found = spelling.similar_values(spark.createDataFrame(rows, "name string"), ["name"]).collect()
    want = {(a, b): edits(a, b) for a, b in itertools.combinations(sorted(values), 2) if abs(len(a) - len(b)) <= 2}
    assert {(r.value_a, r.value_b): r.distance for r in found} == {pair: d for pair, d in want.items() if d <= 2}
    assert len(found) == len(set(found)) and {r.rows_a for r in found if r.value_a == "ab"} == {2}


def test_attribute_rules(spark):
    rng = random.Random(5)
    rows = [(c := rng.choice("abcdef"), "xyz"[ord(c) % 3] if rng.random() > 0.03 else None, rng.choice("pq"), "k") for _ in range(400)]
    names = ["city", "country", "gender", "kind"]
    found = {(r.determinants, r.dependent): r.error for r in dependencies.attribute_rules(
        spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)), names).collect()}
    want: dict = {}
    for size in range(4):
        for given in itertools.combinations(range(4), size):
            for wanted in set(range(4)) - set(given):
                groups: dict = {}
                for row in rows:
                    groups.setdefault(tuple(row[i] for i in given), Counter())[row[wanted]] += 1
                lost = len(rows) - sum(max(g.values()) for g in groups.values())
                if 20 * lost <= len(rows) and not any(w == wanted and set(part) < set(given) for part, w in want):
                    want[given, wanted] = lost / len(rows)
    assert found == pytest.approx({(",".join(names[i] for i in g), names[w]): e for (g, w), e in want.items()})
    assert ("city", "country") in found and ("", "kind") in found
    assert dependencies.attribute_rules(spark.createDataFrame([], "a string, b string"), ["a", "b"]).count() == 0


def test_attribute_rules_skip_sets_within_one_that_determines_nothing(spark, monkeypatch):
    """Six independent columns: each is tried against all others together, and against no smaller set."""
    rng, names, tried = random.Random(8), list("abcdef"), []
    rows = [tuple(rng.choice("xyz") for _ in names) for _ in range(3000)]
    count = dependencies._lost_rows
    monkeypatch.setattr(dependencies, "_lost_rows", lambda t, a, rules, parts: tried.extend(rules) or count(t, a, rules, parts))
    found = dependencies.attribute_rules(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)), names)
    assert found.count() == 0 and {len(given) for given, _ in tried} == {5}


def test_no_user_stands_out(spark):
    rng, k = random.Random(6), 7
    rows = [(rng.choice(["m", "f", None]), rng.choice("aaaabcd"), rng.choice([None, *range(1950, 2000)])) for _ in range(300)]
    names = ["gender", "city", "year"]
    frame = spark.createDataFrame(rows, "gender string, city string, year int")
    groups = release.anonymous_groups(frame, names, k).collect()
    order = lambda v: (v is not None, v)
    inside = lambda row, g: all(order(g[f"{n}_from"]) <= order(v) <= order(g[f"{n}_to"]) for n, v in zip(names, row))
    members = [[row for row in rows if inside(row, g)] for g in groups]
    assert [len(m) for m in members] == [g.users for g in groups] and sum(map(len, members)) == len(rows)
    for group in members:
        assert len(group) >= k
        for i in range(3):
            for value in {row[i] for row in group}:
                below = sum(order(row[i]) <= order(value) for row in group)
                assert below < k or len(group) - below < k
    assert release.anonymous_groups(frame.limit(k - 1), names, k).count() == 0


def test_jobs_over_tables(spark):
    folder = data_dir("odd")
    runs = jobs.volume_breaks(spark, folder).orderBy("first_hour").collect()
    assert sum(r.messages for r in runs) == jobs.raw(spark, folder).select(*KEY).distinct().count()
    users = jobs.silver(spark, folder).where("uuid is not null").select("uuid").distinct().count()
    assert sum(r.users for r in jobs.release_profiles(spark, folder).collect()) == users
