"""Find passages that near-duplicate each other across documents.

The elements of a text are its shingles. Under one hash function, all stretches of a text that
have the same smallest shingle hash form a compact window: every stretch that holds the shingle
and stays between the nearest smaller ones to its left and right. Those windows are the nodes of
the Cartesian tree of the hashes; only windows wide enough for a passage are kept, about two per
passage length. Two passages that share most shingles fall into windows of the same smallest hash
under most hash functions.

Windows with the same smallest hash are joined where their common stretch is long enough for a
passage. The words around the shared shingle are then compared, and the passage is reported if its
shingles are similar enough.

To avoid pairing everything that shares a common passage, windows are not paired with each other
but with the first document that shares the smallest shingle and another one a few words away.
Copies of a passage thus all link to one of them, in rows that grow with the number of copies.

That first document may hold only part of what others share, or be less like one copy than another
copy is. Stretches of the text are therefore matched whole in a second step, each with the first
document that has it. Where a window has no passage in common with its first document, these are all
stretches of passage length and all shorter runs as long as the shortest one that two similar
passages can have in common. Where it has one, a few such runs within that passage and over both its
ends are enough to meet those of the others.

Texts are lower-cased (A-Z). Null, empty and short texts have no passages. Rows that repeat a
doc_id count as one document; repeated passages within a document are not reported.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehour.llm.words import Words, blocks, mix
from lakehour.sources.folders import remove_own_folder
from lakehour.sources.workspace import run_folder

SHINGLE_WORDS = 5
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
HASH_FUNCTIONS = 4
#: Shingles between the smallest one and the other one that windows are matched by.
REACH = 12
#: Words compared to either side of the shared shingle; longer passages are found piece by piece.
CONTEXT_WORDS = 200
#: Words to skip in each text where an edit interrupts a passage, smallest first.
_EDITS = [(1, 1), (1, 0), (0, 1), (2, 2), (2, 0), (0, 2), (3, 3), (3, 0), (0, 3)]
#: What matches of two documents that lie close together have in common.
_NEARBY = ["doc_id", "other_id", "shift", "stretch"]


def compact_windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(low, centre, high) of the windows of at least ``width`` hashes within each text.

    Every stretch of hashes that holds ``centre`` and lies in ``low``..``high`` (inclusive) has
    its smallest hash there. ``bounds`` gives where each text's hashes start and end.
    """
    n = len(hashes)
    if n < width:
        return (np.zeros(0, np.int64),) * 3
    # The smallest hash, with its place, of all stretches of ``width`` hashes, by doubling.
    place = np.arange(n)
    span = 1
    while 2 * span <= width:
        right = place[span:]
        place = np.where(hashes[right] < hashes[place[: len(right)]], right, place[: len(right)])
        span *= 2
    if span < width:
        right = place[width - span :]
        place = np.where(hashes[right] < hashes[place[: len(right)]], right, place[: len(right)])
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    whole = text[: n - width + 1] == text[width - 1 :]
    centres = np.unique(place[whole])
    # Nearest smaller hashes: both neighbours of a wide node in the Cartesian tree are wide nodes.
    low, high = bounds[text[centres]].tolist(), (bounds[text[centres] + 1] - 1).tolist()
    stack: list[int] = []
    values, owner, at = hashes[centres].tolist(), text[centres].tolist(), centres.tolist()
    for i, value in enumerate(values):
        while stack and (owner[stack[-1]] != owner[i] or values[stack[-1]] > value):
            top = stack.pop()
            if owner[top] == owner[i]:
                high[top] = at[i] - 1
        if stack:
            low[i] = at[stack[-1]] + 1
        stack.append(i)
    return np.array(low, np.int64), centres, np.array(high, np.int64)


def _windows(functions: int, width: int):
    """Windows of each document, keyed by the smallest shingle and another one, by turns left and right of it."""

    def find(batches):
        for batch in batches:
            for start, stop in blocks(batch["text"]):
                shingles, bounds = Words(batch["text"][start:stop], lower=True).shingles(SHINGLE_WORDS)
                text = np.repeat(np.arange(stop - start), np.diff(bounds))
                for function in range(functions):
                    mixed = mix(shingles ^ mix(np.array([function + 1], np.uint64)))
                    low, centre, high = compact_windows(mixed, bounds, width)
                    other = centre + (REACH if function % 2 else -REACH)
                    inside = (other >= low) & (other <= high)
                    low, centre, high, other = (x[inside] for x in (low, centre, high, other))
                    keys = mix(mixed[centre] + shingles[other])
                    reach = (np.minimum(x, width).astype(np.int16) for x in (centre - low, high - centre))
                    columns = [keys.view(np.int64), (centre - bounds[text[centre]]).astype(np.int32), *reach]
                    ids = batch["doc_id"].take(pa.array(text[centre] + start))
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "key", "place", "before", "after"])

    return find


def common_run(similarity: float, width: int) -> int:
    """Shingles in a row, ``width`` at most, that two passages of this similarity share at least.

    An edit leaves nine shingles or more that only one passage has, so n edits need
    9n * similarity / (1 - similarity) common ones. Those lie in n + 1 runs, two for the fewest each.
    """
    odds = similarity / max(1 - similarity, 1e-9)
    return max(1, min(width, math.floor(9 * odds / 2 + 1e-6)))


def _stretches(lengths: set[int]):
    """The stretches of shingles that a text's ``starts`` name by length and range, by a hash of the whole stretch."""

    def find(batches):
        for batch in batches:
            for start, stop in blocks(batch["text"]):
                shingles, bounds = Words(batch["text"][start:stop], lower=True).shingles(SHINGLE_WORDS)
                text, sizes = np.repeat(np.arange(stop - start), np.diff(bounds)), np.diff(bounds)
                wanted = {length: np.zeros(len(shingles) + 1, np.int64) for length in lengths}
                for i, starts in enumerate(batch["starts"][start:stop].to_pylist()):
                    for part in starts:
                        wanted[part["length"]][bounds[i] + min(max(part["first"], 0), sizes[i])] += 1
                        wanted[part["length"]][bounds[i] + min(max(part["last"] + 1, 0), sizes[i])] -= 1
                for length in lengths:
                    if len(shingles) < length:
                        continue
                    hashes, span = mix(shingles), 1
                    while span < length:
                        step = min(span, length - span)
                        hashes = mix(mix(hashes[:-step]) + hashes[step:])
                        span += step
                    inside = text[: len(hashes)] == text[length - 1 :]
                    at = np.flatnonzero(inside & (np.cumsum(wanted[length])[: len(hashes)] > 0))
                    ids = batch["doc_id"].take(pa.array(text[at] + start))
                    places = (at - bounds[text[at]]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([ids, pa.array(hashes[at].view(np.int64)), pa.array(places)], ["doc_id", "key", "place"])

    return find


def _starts(pairs: DataFrame, compared: DataFrame, width: int, run: int) -> DataFrame:
    """Where the stretches start by which each document is matched whole (``starts``)."""
    part = lambda length, first, last: F.struct(F.lit(length).alias("length"), first.cast("int").alias("first"), last.cast("int").alias("last"))
    found = compared.where("v is not null")
    low, high = F.col("first") - width + 1, F.col("last")
    around = F.array(part(width, low, high), part(run, low, high + width - run))
    left_over = pairs.join(found, _NEARBY, "left_anti").select("doc_id", F.explode(around).alias("part"))
    # Runs start at the same places of a passage in all documents that share it with the same other one, and
    # in that one as well, so copies still have just one link each.
    words = run + SHINGLE_WORDS - 1
    step = words // 2

    def within(doc_id: str, start: str, end: str) -> DataFrame:
        inner = F.sequence(F.col(start) - F.col("v.other_start") % step - step, F.col(end) - 1, F.lit(step))
        at = F.explode(F.concat(inner, F.array(F.col(start) - 1, F.col(end) + 1 - words)))
        return found.select(doc_id, at.alias("at")).select(doc_id, part(run, F.col("at"), F.col("at")).alias("part"))

    runs = within("doc_id", "v.start_word", "v.end_word").union(within("other_id", "v.other_start", "v.other_end"))
    return left_over.union(runs).groupBy("doc_id").agg(F.collect_set("part").alias("starts"))


def _excerpts(batches):
    """The words around each of a text's places, and which word of them is the place."""
    for batch in batches:
        rows = zip(batch["doc_id"], batch["text"], batch["places"].to_pylist())
        out = []
        for doc_id, text, places in rows:
            words = text.as_py().encode().lower().split()
            for place in places:
                first = max(0, place - CONTEXT_WORDS)
                out.append((doc_id, place, place - first, b" ".join(words[first : place + CONTEXT_WORDS])))
        if out:
            ids, places, at, words = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.as_py() for i in ids], batch["doc_id"].type), pa.array(places, pa.int32()), pa.array(at, pa.int32()), pa.array(words, pa.binary())],
                ["doc_id", "place", "at", "words"],
            )


def _runs_nearby(a: list[bytes], b: list[bytes], x: int, y: int, step: int) -> list[tuple[int, int, int]]:
    """Runs of equal words (place in a, place in b, words), walking from x and y and over edits of up to three words."""
    runs = []
    while True:
        length = 0
        while 0 <= x < len(a) and 0 <= y < len(b) and a[x] == b[y]:
            x, y, length = x + step, y + step, length + 1
        runs.append((x, y, length) if step > 0 else (x + 1, y + 1, length))
        for dx, dy in _EDITS:
            u, v = x + dx * step, y + dy * step
            ahead = SHINGLE_WORDS * step
            if min(u, v, u + ahead, v + ahead) >= -1 and u + ahead <= len(a) and v + ahead <= len(b):
                if all(a[u + k * step] == b[v + k * step] for k in range(SHINGLE_WORDS)):
                    x, y = u, v
                    break
        else:
            return [(x - n, y - n, n) for x, y, n in runs] if step > 0 else runs[::-1]


def _chained_runs(a: list[bytes], b: list[bytes], shift: int) -> list[tuple[int, int, int]]:
    """Runs of equal words in the same order in both texts (place in a, place in b, words).

    Shingles that both texts hold are chained as long as their places ascend in both, however many
    words lie between them; of a repeated shingle, the one nearest to ``shift`` words away counts.
    """
    places: dict = {}
    for j, shingle in enumerate(zip(*(b[k:] for k in range(SHINGLE_WORDS)))):
        places.setdefault(shingle, []).append(j)
    matched = []
    for i, shingle in enumerate(zip(*(a[k:] for k in range(SHINGLE_WORDS)))):
        if found := places.get(shingle):
            matched.append((i, found[0] if len(found) == 1 else min(found, key=lambda j: abs(j - i - shift))))
    # Longest ascending chain: per length, the match that ends a chain of it at the smallest place.
    ends: list[int] = []
    last: list[int] = []
    before = []
    for n, (_, j) in enumerate(matched):
        length = bisect_left(ends, j)
        before.append(last[length - 1] if length else -1)
        ends[length : length + 1], last[length : length + 1] = [j], [n]
    chain, n = [], last[-1] if last else -1
    while n >= 0:
        chain.append(matched[n])
        n = before[n]
    runs: list[tuple[int, int, int]] = []
    for i, j in reversed(chain):
        if runs and i - runs[-1][0] == j - runs[-1][1] == runs[-1][2] - SHINGLE_WORDS + 1:
            runs[-1] = (*runs[-1][:2], runs[-1][2] + 1)
        else:
            runs.append((i, j, SHINGLE_WORDS))
    return runs


def _shingles(words: list[bytes]) -> set:
    return set(zip(*(words[k:] for k in range(SHINGLE_WORDS))))


def _longest_similar(a: list[bytes], b: list[bytes], runs: list, shortest: int, threshold: float):
    """The longest stretch from one run's start to another's end whose shingles are similar enough."""
    spans = [
        (runs[i][0], runs[j][0] + runs[j][2], runs[i][1], runs[j][1] + runs[j][2], sum(max(0, r[2] - SHINGLE_WORDS + 1) for r in runs[i : j + 1]))
        for i in range(len(runs))
        for j in range(i, len(runs))
    ]
    for a0, a1, b0, b1, equal in sorted(spans, key=lambda s: s[0] - s[1]):
        size = a1 - a0 + b1 - b0 - 2 * (SHINGLE_WORDS - 1)
        if a1 - a0 < shortest:
            break
        # Repeated shingles can only make the sets more alike than this count, so it is a first test.
        if b1 - b0 >= shortest and equal >= 0.9 * threshold * (size - equal):
            p, q = _shingles(a[a0:a1]), _shingles(b[b0:b1])
            similarity = len(p & q) / len(p | q)
            if similarity >= threshold:
                return a0, a1, b0, b1, similarity
    return None


def common_passage(left: bytes, right: bytes, at_left: int, at_right: int, shortest: int, threshold: float):
    """The longest near-duplicate passage near a shared run of words: word ranges in both texts, and similarity.

    Words are first aligned to both sides of the shared run, over small edits. Where that gives no
    passage, the texts are aligned by all shingles they share, which bridges edits of any length. If
    all that aligns isn't similar enough as a whole, the longest part of it that is gets reported.
    """
    a, b = left.split(), right.split()
    before, after = _runs_nearby(a, b, at_left - 1, at_right - 1, -1), _runs_nearby(a, b, at_left, at_right, 1)
    (x, y, n), (_, _, m) = before[-1], after[0]
    found = _longest_similar(a, b, [*before[:-1], (x, y, n + m), *after[1:]], shortest, threshold)
    # Passages that are similar enough share at least this part of the shortest one's shingles.
    if found or len(_shingles(a) & _shingles(b)) < 0.9 * threshold * (shortest - SHINGLE_WORDS + 1):
        return found
    return _longest_similar(a, b, _chained_runs(a, b, at_right - at_left), shortest, threshold)


def repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, similarity: float = MIN_SIMILARITY, functions: int = HASH_FUNCTIONS
) -> DataFrame:
    """Passages that two documents share.

    Columns: doc_id, other_id, start_word, end_word, other_start, other_end (ends are exclusive)
    and similarity (Jaccard, of five-word shingles).
    """
    spark = documents.sparkSession
    width = min_words - SHINGLE_WORDS + 1
    folder = run_folder(spark, "passages")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    schema = f"doc_id {id_type}, key long, place int, before short, after short"
    texts.mapInArrow(_windows(functions, width), schema).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")

    common = F.least("before", "o.before") + F.least("after", "o.after") + 1
    matches = _with_first(windows, "before", "after").withColumn("wide", common >= width)
    _nearby_pairs(matches).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    remove_own_folder(spark, f"{folder}/windows")
    _compared(texts, pairs.where("place is not null"), min_words, similarity).write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")

    run = common_run(similarity, width)
    starts = texts.join(_starts(pairs, compared, width, run), "doc_id")
    stretches = starts.mapInArrow(_stretches({width, run}), f"doc_id {id_type}, key long, place int")
    stretches.write.parquet(f"{folder}/stretches")
    matches = _with_first(spark.read.parquet(f"{folder}/stretches")).withColumn("wide", F.lit(True))
    known = compared.where("v is not null").select(*_NEARBY)
    _nearby_pairs(matches).join(known, _NEARBY, "left_anti").write.parquet(f"{folder}/whole-pairs")
    whole = _compared(texts, spark.read.parquet(f"{folder}/whole-pairs"), min_words, similarity)
    return compared.union(whole).where("v is not null").select("doc_id", "other_id", "v.*").distinct()


def _with_first(windows: DataFrame, *extent: str) -> DataFrame:
    """Each window with that of the first other document (``o``) that has its key."""
    first = F.min(F.struct("doc_id", "place", *extent)).alias("o")
    shared = windows.groupBy("key").agg(first, F.max("doc_id").alias("last")).where("last > o.doc_id").select("key", "o")
    return windows.join(shared, "key").where(F.col("doc_id") > F.col("o.doc_id"))


def _nearby_pairs(matches: DataFrame) -> DataFrame:
    """One row for all matches of two documents that lie close together, at nearly the same distance in both.

    ``place`` and ``other_place`` are those of the first match wide enough for a passage, null if
    none is; ``first`` and ``last`` bound the places of all.
    """
    shift = F.floor((F.col("place") - F.col("o.place")) / CONTEXT_WORDS)
    stretch = F.floor(F.col("place") / CONTEXT_WORDS)
    pairs = matches.groupBy("doc_id", F.col("o.doc_id").alias("other_id"), shift.alias("shift"), stretch.alias("stretch")).agg(
        F.min(F.when(F.col("wide"), F.struct("place", F.col("o.place").alias("other")))).alias("p"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    return pairs.select(*_NEARBY, "p.place", F.col("p.other").alias("other_place"), "first", "last")


def _compared(texts: DataFrame, pairs: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """``pairs`` with the passage found around their places (``v``), null if there is none."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    places = pairs.select("doc_id", "place").union(pairs.select("other_id", "other_place")).distinct()
    places = places.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    excerpts = texts.join(places, "doc_id").mapInArrow(_excerpts, f"doc_id {id_type}, place int, at int, words binary")
    others = excerpts.select(*[F.col(c).alias(f"other_{c}") for c in ("place", "at", "words")], F.col("doc_id").alias("other_id"))
    names = ["start_word", "end_word", "other_start", "other_end", "similarity"]

    def verify(left: pa.Array, right: pa.Array, at_left: pa.Array, at_right: pa.Array, place: pa.Array, other_place: pa.Array) -> pa.Array:
        out = []
        columns = (left, right, at_left, at_right, place, other_place)
        for words, other_words, at, other_at, x, y in zip(*(c.to_pylist() for c in columns)):
            found = common_passage(words, other_words, at, other_at, min_words, similarity)
            if found:
                a, b = x - at, y - other_at
                found = dict(zip(names, (found[0] + a, found[1] + a, found[2] + b, found[3] + b, found[4])))
            out.append(found)
        return pa.array(out, pa.struct([(n, pa.float64() if n == "similarity" else pa.int32()) for n in names]))

    kind = "start_word int, end_word int, other_start int, other_end int, similarity double"
    check = F.arrow_udf(verify, kind)
    both = pairs.join(excerpts, ["doc_id", "place"]).join(others, ["other_id", "other_place"])
    found = check("words", "other_words", "at", "other_at", "place", "other_place")
    return both.select(*_NEARBY, found.alias("v"))
