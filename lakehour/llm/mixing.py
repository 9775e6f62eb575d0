"""Interleave sources so that every prefix of the result keeps close to target weights.

Each source is cut into blocks of documents. A source with weight w owes its i-th block (from 0)
between the slots floor(i / w) and ceil((i + 1) / w): a release time and a deadline. Filling each
slot with the released block of the earliest deadline keeps every source less than one block away
from its weight at all times (Pfair scheduling).

Weights are whole slots of a period, so the order of one period repeats and only that order is
worked out beforehand; blocks find their slot by arithmetic, in parallel. Weights whose ratios are
fractions with a common denominator of up to ``MAX_PERIOD_SLOTS`` are kept exactly, others are rounded
to that many parts of the whole. ``mix_weight`` is the weight that each source keeps to. When a source
runs out, its slots stay empty and the others go on in their order, so no document is dropped.

A null source is a source of its own. Sources missing from the given weights, or with no positive
weight, raise an error if they have documents. Repeated rows each keep a place.
"""

from __future__ import annotations

import heapq
import json
import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_DOCUMENTS = 50
#: Slots of a period when sources count by their size; more if there are many sources.
PERIOD_SLOTS = 1000
MAX_PERIOD_SLOTS = 1_000_000
#: More sources than this are refused: the order of one period is held in memory.
MAX_SOURCES = 100_000
#: Documents numbered together; a large source spreads over many such buckets.
BUCKET_DOCUMENTS = 5_000


def rounded_slots(weights: dict, period: int) -> dict:
    """Slots of each source in a period of about ``period`` slots, at least one."""
    total = sum(weights.values())
    return {k: max(1, round(period * w / total)) for k, w in weights.items()}


def exact_slots(weights: dict) -> dict:
    """The fewest slots that keep the ratios of ``weights`` exactly, or nearly if that takes too many."""
    parts = {k: Fraction(str(w)) for k, w in weights.items()}
    unit = math.lcm(*(part.denominator for part in parts.values()))
    slots = {k: int(part * unit) for k, part in parts.items()}
    common = math.gcd(*slots.values())
    if sum(slots.values()) > MAX_PERIOD_SLOTS * common:
        return rounded_slots(weights, MAX_PERIOD_SLOTS)
    return {k: n // common for k, n in slots.items()}


def period_order(slots: dict) -> dict:
    """The slots that each source fills in one period, by earliest deadline among released blocks."""
    period = sum(slots.values())
    waiting = [(0, -(-period // n), str(k), 0, k) for k, n in slots.items()]
    heapq.heapify(waiting)
    ready: list = []
    order: dict = {k: [] for k in slots}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, deadline, name, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, i, k))
        _, name, i, k = heapq.heappop(ready)
        order[k].append(slot)
        if i + 1 < slots[k]:
            n = slots[k]
            heapq.heappush(waiting, ((i + 1) * period // n, -(-(i + 2) * period // n), name, i + 1, k))
    return order


def interleave(
    documents: DataFrame, weights: dict | None = None, block: int = BLOCK_DOCUMENTS, period: int = PERIOD_SLOTS
) -> DataFrame:
    """Add ``mix_slot``, the slot of each document's block, ``mix_place``, its place in the block, and
    ``mix_weight``, the share of slots its source has.

    Ordered by slot and place, the documents follow ``weights`` (source to weight, in any unit). Without
    weights, sources count by about the square root of their documents, which favours small ones, in
    whole slots of a period.
    Existing columns of these names are replaced.
    """
    plain = [f"`{c}`" for c in documents.columns if c not in ("mix_slot", "mix_place", "mix_weight")]
    # Rows without an id are told apart by their content.
    hashed = [f"`{name}`" for name, kind in documents.dtypes if "map<" not in kind]
    tie = F.when(F.col("doc_id").isNull(), F.xxhash64(*hashed)).alias("tie")
    rows = documents.select(F.struct(*plain).alias("row"), F.col("source").alias("mix_source"), "doc_id", tie)
    sizes = {r["source"]: r["count"] for r in documents.groupBy("source").count().limit(MAX_SOURCES + 1).collect()}
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    if weights is not None and (missing := [k for k in sizes if not weights.get(k, 0) > 0]):
        raise ValueError(f"no positive weight for {missing}")
    if weights is None:
        slots = rounded_slots({k: n**0.5 for k, n in sizes.items()}, max(period, 2 * len(sizes)))
    else:
        slots = exact_slots({k: weights[k] for k in sizes})
    order = period_order(slots)
    entries = json.dumps([{"mix_source": k, "slots": v} for k, v in order.items()])
    period = sum(map(len, order.values()))

    buckets = max(1, sum(sizes.values()) // BUCKET_DOCUMENTS)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "tie"), F.lit(buckets)))
    kind = f"array<struct<mix_source: {documents.schema['source'].dataType.simpleString()}, slots: array<int>>>"
    plan = documents.sparkSession.range(1).select(F.inline(F.from_json(F.lit(entries), kind)))
    counts = rows.groupBy("mix_source", "bucket").count()
    before = Window.partitionBy("mix_source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("mix_source", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    numbered = rows.withColumn(
        "number", F.row_number().over(Window.partitionBy("mix_source", "bucket").orderBy("doc_id", "tie")) - 1
    )
    numbered = numbered.alias("n").join(
        starts.alias("s"), F.expr("n.mix_source <=> s.mix_source and n.bucket = s.bucket")
    ).select("row", "n.mix_source", (F.col("start") + F.col("number")).alias("number"))
    placed = numbered.alias("n").join(F.broadcast(plan.alias("p")), F.expr("n.mix_source <=> p.mix_source"))
    nth = F.expr(f"number div {block}")
    slot = F.expr(f"(number div {block}) div size(slots)") * period + F.get("slots", (nth % F.size("slots")).cast("int"))
    place = (F.col("number") % block).cast("int")
    weight = F.size("slots") / F.lit(max(period, 1))
    return placed.select("row.*", slot.alias("mix_slot"), place.alias("mix_place"), weight.alias("mix_weight"))
