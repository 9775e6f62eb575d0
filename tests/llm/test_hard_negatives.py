"""Mined negatives against scoring every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakehour.llm import hard_negatives as mining

KINDS = "vec_id long, label int, embedding array<float>, id string, part string"


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], KINDS).repartition(3)


def brute_force(rows, every: int) -> list[tuple]:
    usable = [
        (i, label, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, label, v in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor in sorted({r[0] for r in usable if r[0] % every == 0}):
        _, label, vector = min(r for r in usable if r[0] == anchor)
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(anchor, positive, rank, n, -p, -score) for rank, (score, n, _) in enumerate(near, 1)]
    return sorted(out)


def made_up(seed: int, count: int, width: int = 6) -> list[tuple]:
    """Vectors around a few centres, with ties, repeated vectors and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    rows = [(i, int(rng.integers(3)), (centres[i % 4] + rng.normal(size=width) * 0.3).round(1).tolist()) for i in range(count)]
    rows += [(count + i, i % 3, centres[0].round(1).tolist()) for i in range(count // 3)]
    rows += [(1000, 1, None), (1010, None, [1.0]), (None, 1, [1.0]), (1020, 1, [math.nan] * width), (1030, 1, [1.0, None])]
    return [*rows, (1040, 0, [math.inf]), (1050, 1, [2.0, 1.0]), (1060, 2, []), (1070, 0, [-9.0] * width)]


@pytest.mark.parametrize("small", [False, True])
def test_matches_brute_force(spark, monkeypatch, small):
    """The second time with so small blocks, shards and parts that there are many of each."""
    if small:
        for name, value in {"BLOCK_VALUES": 40, "SHARD_VALUES": 300, "PART_VALUES": 30, "ZONES_TOGETHER": 2, "STRIP": 3}.items():
            monkeypatch.setattr(mining, name, value)
    rows = made_up(1, 200)
    found = mining.hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 10) and len(found) > 100


def test_repeated_anchor_and_empty_table(spark):
    assert mining.hard_negatives(frame(spark, []), F.lit(True)).count() == 0
    rows = [(0, 1, [1.0, 0.0]), (0, 0, [1.0, 0.5]), (1, 0, [1.0, 0.1]), (2, 1, [1.0, 0.0]), (3, 1, [0.9, 0.0])]
    found = mining.hard_negatives(frame(spark, rows), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 10)


def test_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = mining.curve_keys(cells, 3)
    path = cells[np.lexsort(keys.T[::-1])]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold():
    rng = np.random.default_rng(2)
    vectors, points = rng.normal(size=(20, 5)), rng.normal(size=(50, 5))
    least, most = mining.score_bounds(vectors, points.min(axis=0)[None], points.max(axis=0)[None])
    scores = vectors @ points.T
    assert (scores >= least - 1e-9).all() and (scores <= most + 1e-9).all()


def test_blocks_out_of_reach_are_not_chosen(spark, monkeypatch):
    """Far clusters cannot hold an anchor's negatives, so their blocks are left out."""
    monkeypatch.setattr(mining, "BLOCK_VALUES", 40)
    rng = np.random.default_rng(3)
    rows = [(i, i % 2, ([5.0, 0.0] if i < 100 else [0.0, 5.0]) + rng.normal(size=2) * 0.05) for i in range(200)]
    rows = [(i, label, v.tolist()) for i, label, v in rows]
    written = []
    folder = mining.run_folder
    monkeypatch.setattr(mining, "run_folder", lambda s, name: written.append(folder(s, name)) or written[-1])
    found = mining.hard_negatives(frame(spark, rows), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 1000)
    chosen = [spark.read.parquet(path).count() for path in written if "needed" in path]
    assert max(chosen) <= spark.read.parquet(written[0]).count() / 2 + 1
