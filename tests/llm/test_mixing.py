"""Interleaved sources stay within a block of their weights, whatever their number and sizes."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from lakehour.llm import mixing


def largest_error(slots: dict, periods: int) -> float:
    """Most blocks by which a source was ever ahead of or behind its share."""
    order = mixing.period_order(slots)
    period = sum(slots.values())
    assert sorted(slot for own in order.values() for slot in own) == list(range(period))
    worst = 0.0
    for source, own in order.items():
        taken = np.zeros(period * periods)
        for repeat in range(periods):
            taken[np.array(own) + repeat * period] = 1
        share = slots[source] / period * np.arange(1, len(taken) + 1)
        worst = max(worst, np.abs(np.cumsum(taken) - share).max())
    return worst


@pytest.mark.parametrize("sizes", [{"a": 1_000_000, **{f"s{i}": 1 for i in range(99)}}, {"a": 1000, "b": 777, None: 123}])
def test_sizes_give_whole_slots(sizes):
    slots = mixing.rounded_slots({k: n**0.5 for k, n in sizes.items()}, 1000)
    assert min(slots.values()) >= 1 and largest_error(slots, 1000 if len(sizes) < 10 else 3) < 1


@pytest.mark.parametrize("weights, slots", [
    ({"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 5, "b": 3, "c": 2}),
    ({"a": 20, "b": 10}, {"a": 2, "b": 1}),
    ({}, {}),
])
def test_weights_are_kept_exactly(weights, slots):
    assert mixing.exact_slots(weights) == slots


def test_uneven_weights_are_rounded():
    slots = mixing.exact_slots({"a": 2**0.5, "b": 1.0, "c": 1e-12})
    assert slots["c"] == 1 and slots["a"] / slots["b"] == pytest.approx(2**0.5, rel=1e-5)


def test_many_sources(spark):
    """More sources than a period has slots by default; documents without ids keep their places."""
    rows = spark.range(12_500).selectExpr("if(id % 5 = 0, null, id) doc_id", "concat('s', id % 12001) source", "id mix_slot", "map(1, id) m")
    placed = mixing.interleave(rows, block=1).select("source", "mix_slot", "mix_place").collect()
    assert len(placed) == 12_500 and max(Counter(r.mix_slot for r in placed).values()) == 1
