"""Find equal texts by comparing short recipes instead of moving the texts.

Each text is cut into chunks where its own bytes say so, so that equal stretches of different texts
give equal chunks. A text's recipe is the ordered list of its chunks' identifiers, 64-bit hashes
that are verified over the corpus: an identifier stands for one chunk if all chunks that carry it
have the same SHA-256 digest. Texts with equal recipes of verified identifiers are equal. Should an
identifier ever stand for different chunks, the texts that hold it are told apart by their chunks'
digests as well.

Texts are read once and never shuffled; recipes take about half a percent of their size.

A null text is an empty one, and empty texts are equal. Rows without an id take part and count as
smaller than all others; rows repeated with the same id are copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehour.llm.words import blocks
from lakehour.sources.workspace import run_folder

#: A chunk ends where this many bits of the rolling hash are zero: every 2,048 bytes on average.
CUT_BITS = 11
SHORTEST_CHUNK = 256
LONGEST_CHUNK = 16_384
#: The rolling hash covers this many bytes, a power of two.
WINDOW_BYTES = 16
#: Copies of one text are counted and labelled in this many independent parts.
PARTS = 256
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)


def chunk_ends(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where chunks end in the texts ``data[edges[t]:edges[t + 1]]``, in order.

    Cuts depend on the bytes before them within the text, except that no chunk is longer than
    ``LONGEST_CHUNK``. Every text ends a chunk, and an empty one has none.
    """
    rolling, width = _BYTE_VALUES[data], 1
    while width < WINDOW_BYTES:
        rolling[width:] += rolling[:-width] << np.uint32(width)
        width *= 2
    found = np.flatnonzero((rolling >> np.uint32(32 - CUT_BITS)) == 0) + 1
    # Hashes that reach back into the text before don't count, nor do cuts too close behind another.
    starts = edges[np.searchsorted(edges, found) - 1]
    inside = found - starts >= WINDOW_BYTES
    found, starts = found[inside], starts[inside]
    found = found[found - np.maximum(np.roll(found, 1) * (np.arange(len(found)) > 0), starts) >= SHORTEST_CHUNK]
    cuts = np.union1d(found, edges[1:])
    cuts = cuts[cuts > 0]
    lengths = np.diff(cuts, prepend=0)
    pieces = -(-lengths // LONGEST_CHUNK)
    nth = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces) + 1
    return np.minimum(np.repeat(cuts - lengths, pieces) + nth * LONGEST_CHUNK, np.repeat(cuts, pieces))


def recipes(texts: pa.Array, identifier=xxhash.xxh3_64_intdigest) -> pa.Array:
    """Each text's chunks in order, as (id, digest) pairs."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    ends = chunk_ends(data, edges)
    view = memoryview(data)
    chunks = [view[a:b] for a, b in zip(np.concatenate([[0], ends[:-1]]), ends)]
    ids = np.fromiter(map(identifier, chunks), np.uint64, len(chunks)).view(np.int64)
    digests = pa.array([hashlib.sha256(chunk).digest() for chunk in chunks], pa.binary())
    parts = pa.StructArray.from_arrays([pa.array(ids), digests], ["id", "digest"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(ends, edges, side="right").astype(np.int32)), parts)


def copy_groups(documents: DataFrame, identifier=xxhash.xxh3_64_intdigest) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``group_size`` rows have this row's text. The one with the largest id stays; of several with that
    id, one. ``identifier`` gives a chunk's 64-bit identifier.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch["text"]):
                rows = batch.slice(start, stop - start)
                columns = [rows["doc_id"], rows["text_sha256"], recipes(rows["text"], identifier)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_sha256", "chunks"])

    texts = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"), "text")
    schema = f"doc_id {kind}, text_sha256 string, chunks array<struct<id: long, digest: binary>>"
    path = run_folder(spark, "recipes")
    texts.mapInArrow(cut, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)

    chunks = rows.select("row", F.explode("chunks").alias("chunk")).select("row", "chunk.*")
    clashes = chunks.select("id", "digest").distinct().groupBy("id").count().where("count > 1")
    unclear = chunks.join(clashes, "id", "left_semi").select("row").distinct().withColumn("unclear", F.lit(True))
    recipe = rows.join(unclear, "row", "left").select(
        "doc_id",
        "row",
        "text_sha256",
        F.col("chunks.id").alias("ids"),
        F.when(F.col("unclear"), F.col("chunks.digest")).alias("digests"),
        F.pmod(F.xxhash64("row"), F.lit(PARTS)).alias("part"),
    )
    # Copies are counted per part first, and each part joins its own row: no task holds a whole group.
    same = ["ids", "digests"]
    counted = recipe.groupBy(*same, "part").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("n"))
    groups = counted.groupBy(*same).agg(
        F.max("last").alias("last"), F.sum("n").alias("group_size"), F.collect_set("part").alias("parts")
    )
    groups = groups.withColumn("part", F.explode("parts"))
    joined = recipe.alias("r").join(
        groups.alias("g"), F.expr("r.ids = g.ids and r.digests <=> g.digests and r.part = g.part")
    )
    return joined.select(
        "r.doc_id",
        F.col("g.last.doc_id").alias("keep_id"),
        "g.group_size",
        (F.col("g.last.row") == F.col("r.row")).alias("kept"),
        "r.text_sha256",
    )
