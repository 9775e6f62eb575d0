"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

A fingerprint bit is set when more than half of the text's shingle hashes set it. Texts with
equal fingerprints collapse to one first. The distinct fingerprints form a binary trie that is
joined with itself: pairs of nodes descend together, adding up the bits in which they differ,
and a pair is dropped as soon as it exceeds the allowed distance.

To spread the join over the cluster, the trie is built once for each of ``distance + 1`` bands
of bits, with that band's bits on top. Two fingerprints within the distance agree on at least
one whole band, so each subtrie below a band only needs to be joined with itself. A subtrie too
large for one task is taken further down by Spark first: each of its fingerprints goes to the
node pairs of the next bits that it can still match, again and again until the pieces fit.

Null and empty texts have fingerprint zero and link like any other. Every document row is kept;
rows that repeat a doc_id belong to the component of that id.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehour.operators.components import connected_components
from lakehour.llm.words import blocks
from lakehour.sources.workspace import run_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
#: Fingerprints that one task joins at a time; larger subtries are split.
SUBTRIE_ROWS = 20_000
STEP_BITS = 8
_BLOCK_BYTES = 1 << 20


def _majorities(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of hashes, the bits set in more than half of each group.

    Four bits are counted at once in 16-bit lanes, over parts of at most 2**15 hashes.
    """
    parts = -(-counts // 2**15)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(np.cumsum(counts) - counts, parts) + within * 2**15
    groups = np.cumsum(parts) - parts
    lanes = np.uint64(0x0001000100010001)
    out = np.zeros(len(counts), np.uint64)
    for shift in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & lanes, starts)
        for lane in range(0, 64, 16):
            ones = np.add.reduceat((sums >> np.uint64(lane)) & np.uint64(0xFFFF), groups).astype(np.int64)
            out |= (2 * ones > counts).astype(np.uint64) << np.uint64(shift + lane)
    return out


def fingerprints(texts: pa.Array, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text over its runs of ``width`` lower-cased (A-Z) words."""
    out = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for start, stop in blocks(texts, _BLOCK_BYTES):
        hashes, at, counts = [], [], []
        for t, text in enumerate(texts[start:stop].to_pylist(), start):
            words = (text or "").encode().lower().split()
            if not words:
                continue
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            last = ends[width - 1 :] if len(words) >= width else ends[-1:]
            first = [0, *(ends[: len(last) - 1] + 1).tolist()]
            at.append(t)
            counts.append(len(last))
            hashes += [digest(joined[a:b], SEED) for a, b in zip(first, last.tolist())]
        if at:
            out[at] = _majorities(np.array(hashes, np.uint64), np.array(counts))
    return out


def bands(distance: int) -> list[tuple[int, int]]:
    """(first bit, bits) of ``distance + 1`` bands that cover 64 bits."""
    edges = [64 * k // (distance + 1) for k in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def trie_pairs(codes: np.ndarray, group: np.ndarray, side: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs within ``distance`` bits in the same group: self pairs in one-sided groups, else across sides.

    ``side`` is 0 throughout a group that is joined with itself, and 1 or 2 where two subtries
    are joined. Node pairs are ranges of the sorted codes; all pairs of one depth descend at once.
    """
    order = np.lexsort((codes, side, group))
    codes, group, side = codes[order], group[order], side[order]
    turn = np.flatnonzero((group[1:] != group[:-1]) | (side[1:] != side[:-1])) + 1
    low, high = np.concatenate([[0], turn]), np.concatenate([turn, [len(codes)]])
    own = np.flatnonzero(side[low] == 0)
    left = np.flatnonzero((side[low[:-1]] == 1) & (side[low[1:]] == 2) & (group[low[:-1]] == group[low[1:]]))
    a0, a1 = np.concatenate([low[own], low[left]]), np.concatenate([high[own], high[left]])
    b0, b1 = np.concatenate([low[own], low[left + 1]]), np.concatenate([high[own], high[left + 1]])
    errors = np.zeros(len(a0), np.int64)
    for bit in range(63, -1, -1):
        # Where the codes of a node turn from 0 to 1 at this bit.
        ones = np.concatenate([[0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = (a0 == b0) & (a1 == b1)
        parts = [(a0, a, b0, b, errors, None), (a, a1, b, b1, errors, None), (a0, a, b, b1, errors + 1, None), (a, a1, b0, b, errors + 1, ~same)]
        kept = []
        for p0, p1, q0, q1, e, also in parts:
            alive = (p1 > p0) & (q1 > q0) & (e <= distance)
            alive &= ~((p0 == q0) & (p1 == q1) & (p1 - p0 == 1))
            if also is not None:
                alive &= also
            kept.append([x[alive] for x in (p0, p1, q0, q1, e)])
        a0, a1, b0, b1, errors = (np.concatenate(x) for x in zip(*kept))
        if not len(a0):
            break
    return order[a0], order[b0]


def _descend(rows: DataFrame, depth: int, distance: int) -> DataFrame:
    """Send each fingerprint of a node pair to the child node pairs of the ``STEP_BITS`` bits below ``depth``.

    ``errors`` counts the bits in which the nodes of a pair differ; it never exceeds ``distance``.
    """
    flips = [sum(1 << b for b in c) for n in range(distance + 1) for c in combinations(range(STEP_BITS), n)]
    child = F.shiftright(F.shiftleft("code", depth), 64 - STEP_BITS).bitwiseAND((1 << STEP_BITS) - 1)
    moved = rows.withColumn("own", child).withColumn("flip", F.explode(F.array(*[F.lit(f) for f in flips])))
    moved = moved.withColumn("errors", F.col("errors") + F.bit_count("flip")).where(F.col("errors") <= distance)
    moved = moved.withColumn("other", F.col("own").bitwiseXOR(F.col("flip")))
    first = F.when(F.col("side") == 0, F.least("own", "other")).when(F.col("side") == 1, F.col("own")).otherwise(F.col("other"))
    second = F.when(F.col("side") == 0, F.greatest("own", "other")).when(F.col("side") == 1, F.col("other")).otherwise(F.col("own"))
    side = F.when((F.col("side") == 0) & (F.col("own") == F.col("other")), 0).when(
        F.col("side") == 0, F.when(F.col("own") < F.col("other"), 1).otherwise(2)
    ).otherwise(F.col("side"))
    return moved.select("fp", "code", F.xxhash64("node", first, second).alias("node"), side.alias("side"), "errors")


def near_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of the distinct long values in ``prints.fp`` that differ in at most ``distance`` bits."""
    rotated = [
        # The band's bits come first; the code holds the bits below them.
        F.struct(
            F.xxhash64(F.lit(k), F.shiftrightunsigned(F.expr(f"rotated{k}"), 64 - bits)).alias("node"),
            F.shiftleft(F.expr(f"rotated{k}"), bits).alias("code"),
        )
        for k, (_, bits) in enumerate(bands(distance))
    ]
    for k, (first, _) in enumerate(bands(distance)):
        turned = F.col("fp") if not first else F.shiftleft("fp", first).bitwiseOR(F.shiftrightunsigned("fp", 64 - first))
        prints = prints.withColumn(f"rotated{k}", turned)
    rows = prints.select("fp", F.explode(F.array(*rotated)).alias("r")).select(
        "fp", "r.code", "r.node", F.lit(0).alias("side"), F.lit(0).alias("errors")
    )
    pieces, depth = [], 0
    while True:
        rows = rows.checkpoint()
        sizes = rows.groupBy("node").agg(F.count("*").alias("n"), F.min("side").alias("low"), F.max("side").alias("high"))
        large = sizes.where(F.col("n") > SUBTRIE_ROWS)
        if depth >= 40 or large.isEmpty():
            pieces.append(rows)
            break
        pieces.append(rows.join(large, "node", "left_anti"))
        # A pair of nodes of which one is empty has nothing to join.
        split = rows.join(large.where("low = 0 or low < high"), "node", "left_semi")
        rows, depth = _descend(split, depth, distance), depth + STEP_BITS
    total = None
    for piece in pieces:
        total = piece if total is None else total.unionByName(piece)
    groups = max(1, total.count() // SUBTRIE_ROWS)

    def join(part: pd.DataFrame) -> pd.DataFrame:
        fp = part.fp.to_numpy()
        a, b = trie_pairs(part.code.to_numpy().view(np.uint64), part.node.to_numpy(), part.side.to_numpy(), distance)
        near = np.bitwise_count((fp[a] ^ fp[b]).view(np.uint64)) <= distance
        a, b = fp[a[near]], fp[b[near]]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    part = F.pmod("node", F.lit(groups))
    return total.groupBy(part.alias("part")).applyInPandas(join, "a long, b long").distinct()


def near_duplicate_components(documents: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, n_links, component_id) of every document.

    ``n_links`` counts the other distinct fingerprints within ``distance`` bits; the smallest
    doc_id of all documents reachable over such links names the component.
    """
    spark = documents.sparkSession
    simhash = F.arrow_udf(lambda texts: pa.array(fingerprints(texts, width).view(np.int64)), "long")
    folder = run_folder(spark, "fingerprints")
    documents.select("doc_id", simhash("text").alias("fp")).write.parquet(folder)
    prints = spark.read.parquet(folder)
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    pairs = near_pairs(distinct.select("fp"), distance).checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("fp")).groupBy("fp").agg(F.count("*").alias("n_links"))
    classes = connected_components(pairs).withColumnRenamed("node", "fp")
    labelled = distinct.join(classes, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = labelled.join(smallest, "component").join(ends, "fp", "left")
    return prints.join(known, "fp").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
    )


def one_per_component(documents: DataFrame, width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row, with all its columns, of each component: the smallest doc_id's, or the first if none has one.

    Rows are told apart by a key of their own, so it doesn't matter if ids are missing or repeated.
    """
    folder = run_folder(documents.sparkSession, "numbered-documents")
    # Stored, since the numbers could differ if they were made again.
    documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    numbered = documents.sparkSession.read.parquet(folder)
    key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "row")
    components = near_duplicate_components(numbered.select(key.alias("doc_id"), "document.text"), width, distance)
    kept = components.where("doc_id.row = component_id.row").select("doc_id.row")
    return numbered.join(kept, "row", "left_semi").select("document.*")
