"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Candidates are ordered along a Hilbert curve through vector space and stored as Parquet blocks, so
that a block holds near vectors. The smallest and largest value of each dimension (a zone map) bound
every score an anchor can reach in a block, by interval arithmetic. An anchor's windows, the ranges
of scores it looks for, thus decide which blocks must be read for it.

Vectors are compared as whole numbers, ``floor(scale * x)`` of each component, so that scores are
exact up to 2**53 and ties are real. A shorter vector counts as one that ends in zeros.

Rows without an id or label, and rows whose vector is null or holds a null or non-finite component,
take no part. Repeated rows count as often as they occur, but an anchor is never paired with rows of
its own id; if several rows share an anchor's id, the one with the smallest label and vector is the
anchor. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakehour.sources.workspace import run_folder

#: Vector components per block, per shard of neighbouring blocks searched by one task, and per part
#: of anchors held by one task.
BLOCK_VALUES = 1 << 16
SHARD_VALUES = 1 << 20
PART_VALUES = 1 << 22
#: Shards whose zone maps are compared with a part of anchors at once.
ZONES_TOGETHER = 64
#: Anchors scored against a block at once.
STRIP = 256
#: Steps of each dimension that the curve tells apart, as a power of two.
CURVE_BITS = 4

_BLOCK = (
    "shard int, block int, ids array<long>, labels array<long>, vectors array<double>, low array<double>, "
    "high array<double>, anchors array<struct<id: long, label: long, vector: array<double>, floor: double>>"
)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def curve_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of whole numbers below ``2**bits`` on a Hilbert curve, as big-endian bytes."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turn
    planes = [(axes >> bit) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with any point of each box."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest finite scores of each row and their ids, equal scores by id; ``ids`` ascend."""
    scores = scores.copy()
    rows = np.arange(len(scores))
    best, names = np.full((len(scores), k), -np.inf), np.zeros((len(scores), k), np.int64)
    for i in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        best[:, i], names[:, i] = scores[rows, at], ids[at]
        scores[rows, at] = -np.inf
    return best, names


class Search:
    """The best rows for each anchor's windows, kept while blocks go by.

    ``lows`` and ``highs`` hold a column per window; unused windows are empty ranges.
    """

    def __init__(self, ids, labels, vectors, lows, highs, k: int, same_label: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lows, self.highs, self.k, self.same_label = lows, highs, k, same_label
        self.scores = np.full((*lows.shape, k), -np.inf)
        self.found = np.zeros((*lows.shape, k), np.int64)

    def read(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        least, most = score_bounds(self.vectors, low[None], high[None])
        wanted = (most >= np.maximum(self.lows, self.scores[:, :, -1])) & (least <= self.highs)
        anchors = np.flatnonzero(wanted.any(axis=1))
        for start in range(0, len(anchors), STRIP):
            strip = anchors[start : start + STRIP]
            scores = self.vectors[strip] @ vectors.T
            fits = (self.labels[strip, None] == labels) == self.same_label
            scores[~fits | (self.ids[strip, None] == ids)] = -np.inf
            for window in range(self.lows.shape[1]):
                self._keep(strip, window, scores, ids)

    def _keep(self, strip: np.ndarray, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        low = np.maximum(self.lows[strip, window], self.scores[strip, window, -1])
        inside = (scores >= low[:, None]) & (scores <= self.highs[strip, window][:, None]) & (scores > -np.inf)
        better = np.flatnonzero(inside.any(axis=1))
        if not len(better):
            return
        best, names = top(np.where(inside[better], scores[better], -np.inf), ids, self.k)
        at = strip[better]
        best = np.concatenate([self.scores[at, window], best], axis=1)
        names = np.concatenate([self.found[at, window], names], axis=1)
        order = np.lexsort((names, -best), axis=1)[:, : self.k]
        self.scores[at, window] = np.take_along_axis(best, order, 1)
        self.found[at, window] = np.take_along_axis(names, order, 1)

    def results(self) -> pa.Table:
        anchor, window, place = np.nonzero(self.scores > -np.inf)
        columns = [self.ids[anchor], window.astype(np.int32), self.found[anchor, window, place], self.scores[anchor, window, place]]
        return pa.table(columns, names=["anchor_id", "window", "id", "score"])


def _packed(rows: pa.Table, shard: int, block: int, width: int, positives: int) -> pa.RecordBatch:
    """One block of candidates, with its zone map and the anchors among them.

    Each anchor brings along a score that its last positive reaches at least.
    """
    rows = rows.sort_by("id")
    ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], width)
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    own = np.flatnonzero(rows["is_anchor"].to_numpy(zero_copy_only=False))
    ranges = np.full((len(own), 1), -np.inf), np.full((len(own), 1), np.inf)
    search = Search(ids[own], labels[own], vectors[own], *ranges, positives, True)
    search.read(ids, labels, vectors, low, high)
    anchors = [
        {"id": int(ids[i]), "label": int(labels[i]), "vector": vectors[i], "floor": float(floor)}
        for i, floor in zip(own, search.scores[:, 0, -1])
    ]
    cells = {"shard": shard, "block": block, "ids": ids, "labels": labels, "vectors": vectors.ravel(), "low": low, "high": high}
    kinds = [pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.float64())] * 3]
    found = pa.struct({"id": pa.int64(), "label": pa.int64(), "vector": pa.list_(pa.float64()), "floor": pa.float64()})
    arrays = [pa.array([value], kind) for value, kind in zip(cells.values(), kinds)]
    return pa.RecordBatch.from_arrays([*arrays, pa.array([anchors], pa.list_(found))], [*cells, "anchors"])


def _stored_blocks(vectors: DataFrame, anchor: Column, scale: int, positives: int) -> tuple[DataFrame, int, int]:
    """The blocks of all usable rows as a stored table, the number of shards and of dimensions."""
    unusable = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
    ).where("id is not null and label is not null and vector is not null").where(~unusable)
    size = rows.agg(
        F.count("*"), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    ).first()
    count, width = size[0], max(size[1] or 0, 1)
    least, step = size[2] or 0.0, max((size[3] or 0.0) - (size[2] or 0.0), 1e-300) / (1 << CURVE_BITS)
    shards = max(1, -(-count * width // SHARD_VALUES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch["vector"], width)
            cells = np.clip((values - least) / step, 0, (1 << CURVE_BITS) - 1).astype(np.int64)
            keys = [key.tobytes() for key in curve_keys(cells, CURVE_BITS)]
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(values) + 1, dtype=np.int32) * width), pa.array(np.floor(scale * values).ravel())
            )
            columns = [batch["id"], batch["label"], lists, batch["is_anchor"], pa.array(keys, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "is_anchor", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, most = TaskContext.get().partitionId(), 0, max(1, BLOCK_VALUES // width)
        waiting: list = []
        for batch in batches:
            waiting.append(batch)
            rows = pa.Table.from_batches(waiting)
            while len(rows) >= most:
                yield _packed(rows[:most], shard, block, width, positives)
                rows, block = rows[most:], block + 1
            waiting = rows.to_batches()
        if waiting:
            yield _packed(pa.Table.from_batches(waiting), shard, block, width, positives)

    placed = rows.mapInArrow(place, "id long, label long, vector array<double>, is_anchor boolean, place binary")
    ordered = placed.repartitionByRange(shards, "place", "id").sortWithinPartitions("place", "id").drop("place")
    path = run_folder(vectors.sparkSession, "blocks")
    ordered.mapInArrow(pack, _BLOCK).write.parquet(path)
    return vectors.sparkSession.read.parquet(path), shards, width


def _window_matrix(windows: pa.ChunkedArray, bound: str, width: int, missing: float) -> np.ndarray:
    out = np.full((len(windows), width), missing)
    for row, ranges in zip(out, windows):
        for i, window in enumerate(ranges.as_py()):
            row[i] = window[bound]
    return out


def _search_blocks(
    asks: DataFrame, blocks: DataFrame, shards: int, parts: int, width: int, windows: int, k: int, same_label: bool
) -> DataFrame:
    """(anchor_id, window, nth, id, score): the first ``k`` rows in each window of each anchor.

    ``asks`` has part, id, label, vector and windows, an array of (low, high).
    """

    def anchors_of(asks: pa.Table) -> Search:
        lows = _window_matrix(asks["windows"], "low", windows, np.inf)
        highs = _window_matrix(asks["windows"], "high", windows, -np.inf)
        vectors = matrix(asks["vector"], width)
        return Search(asks["id"].to_numpy(), asks["label"].to_numpy(), vectors, lows, highs, k, same_label)

    def choose(asks: pa.Table, zones: pa.Table) -> pa.Table:
        wanted = np.zeros(len(zones), bool)
        if len(asks):
            search = anchors_of(asks)
            low, high = matrix(zones["low"], width), matrix(zones["high"], width)
            for start in range(0, len(asks), STRIP):
                part = slice(start, start + STRIP)
                least, most = score_bounds(search.vectors[part], low, high)
                for window in range(windows):
                    reached = (most >= search.lows[part, window, None]) & (least <= search.highs[part, window, None])
                    wanted |= reached.any(axis=0)
        return zones.select(["part", "shard", "block"]).filter(pa.array(wanted))

    def read(asks: pa.Table, blocks: pa.Table) -> pa.Table:
        search = anchors_of(asks)
        for i in range(len(blocks)):
            ids, labels, low, high = (
                blocks[name][i].values.to_numpy(zero_copy_only=False) for name in ("ids", "labels", "low", "high")
            )
            search.read(ids, labels, blocks["vectors"][i].values.to_numpy().reshape(-1, width), low, high)
        return search.results()

    together = F.expr(f"int(shard div {ZONES_TOGETHER})").alias("zones")
    zones = blocks.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), together, "shard", "block", "low", "high")
    spread = asks.withColumn("zones", F.explode(F.sequence(F.lit(0), F.lit((shards - 1) // ZONES_TOGETHER))))
    needed = spread.groupBy("part", "zones").cogroup(zones.groupBy("part", "zones")).applyInArrow(
        choose, "part int, shard int, block int"
    )
    path = run_folder(blocks.sparkSession, "needed-blocks")
    needed.write.parquet(path)
    needed = blocks.sparkSession.read.parquet(path)

    chosen = blocks.drop("anchors").join(needed, ["shard", "block"])
    spread = asks.join(needed.select("part", "shard").distinct(), "part")
    found = spread.groupBy("part", "shard").cogroup(chosen.groupBy("part", "shard")).applyInArrow(
        read, "anchor_id long, window int, id long, score double"
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives of every row of ``vectors`` (vec_id, label, embedding) for which ``anchor`` holds.

    An anchor's positives are the ``positives`` rows of its label with the highest scores; equal scores
    go by id. For each positive, the first ``negatives`` rows of other labels that score at most as
    high and at least ``least_percent`` of that are returned: ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    blocks, shards, width = _stored_blocks(vectors, anchor, scale, positives)
    anchors = blocks.select("shard", F.explode("anchors").alias("anchor")).groupBy("anchor.id").agg(
        F.min(F.struct("anchor.label", "anchor.vector", "anchor.floor", "shard")).alias("a")
    )
    parts = max(1, min(shards, -(-anchors.count() * width // PART_VALUES)))
    part = F.expr(f"int(a.shard * {parts}L div {shards})").alias("part")
    window = F.array(F.struct(F.col("a.floor").alias("low"), F.lit(float("inf")).alias("high")))
    asks = anchors.select(part, "id", "a.label", "a.vector", window.alias("windows"))
    found = _search_blocks(asks, blocks, shards, parts, width, 1, positives, True)
    path = run_folder(vectors.sparkSession, "positives")
    found.select("anchor_id", (F.col("nth") - 1).alias("window"), "id", "score").write.parquet(path)
    best = vectors.sparkSession.read.parquet(path)

    window = F.struct("window", F.ceil(F.col("score") * least_percent / 100).cast("double").alias("low"), F.col("score").alias("high"))
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(window)).alias("windows"))
    asks = asks.drop("windows").join(windows, "id").select("part", "id", "label", "vector", "windows")
    found = _search_blocks(asks, blocks, shards, parts, width, positives, negatives, False)
    return found.alias("n").join(best.alias("p"), ["anchor_id", "window"]).select(
        "anchor_id",
        F.col("p.id").alias("positive_id"),
        F.col("nth").alias("rank"),
        F.col("n.id").alias("negative_id"),
        F.col("p.score").cast("long").alias("positive_score"),
        F.col("n.score").cast("long").alias("negative_score"),
    )
