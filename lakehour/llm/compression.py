"""Quality rules on how well a text compresses, beside basic counts of words and repeats.

Boilerplate and looping text compresses far below ordinary prose, keys and binary dumps far
above. A text is kept when the zstandard ratio (compressed bytes / bytes) of the whole text and
of each of its fixed chunks lies inside a band; the band of the whole text depends on its
length, since short texts compress less. The last chunk ends with the text, so that no part of a
text is left out; texts shorter than a chunk are judged as a whole only.

Null and empty texts have no words and fail the basic rule. Repeated rows each get their row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehour.llm.words import Words, mix, per_block

#: Texts below this many bytes, lowest and highest ratio allowed. Long English prose, legal texts
#: included, lies between 0.33 and 0.42, text that loops every few hundred words below 0.1.
BANDS = (
    (128, 0.30, 2.00),
    (256, 0.40, 1.10),
    (1024, 0.46, 0.90),
    (4096, 0.38, 0.75),
    (16384, 0.30, 0.70),
    (2**62, 0.27, 0.65),
)
CHUNK_BYTES = 2048
CHUNK_BAND = (0.30, 0.80)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " ratio double, lowest_chunk double, highest_chunk double"
)
_SPACES = " \t\n\v\f\r"
_IS_SYMBOL = np.zeros(256, np.int64)
_IS_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 1
_STARTS_CHARACTER = np.ones(256, np.int64)
_STARTS_CHARACTER[0x80:0xC0] = 0
_STARTS_WORD_CHARACTER = _STARTS_CHARACTER.copy()
_STARTS_WORD_CHARACTER[[ord(c) for c in _SPACES]] = 0


def repeated_words(words: Words, width: int = 3) -> np.ndarray:
    """Per text, the words inside runs of ``width`` words that the text holds at least twice."""
    runs, bounds = words.shingles(width)
    counts = words.counts
    text = np.repeat(np.arange(len(counts)), np.diff(bounds))
    full = counts[text] >= width
    first_word = np.arange(len(runs)) - bounds[text] + words.first[text]
    keys = mix(runs + mix(text.astype(np.uint64) + np.uint64(1)))[full]
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    at = first_word[full][repeated]
    marked = np.zeros(len(words.starts) + 1, np.int64)
    for k in range(width):
        marked[at + k] = 1
    total = np.concatenate([[0], np.cumsum(marked)])
    return total[words.first[1:]] - total[words.first[:-1]]


def duplicate_lines(text: str | None) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _measure(words: Words, texts: pa.Array) -> pa.StructArray:
    data, edges = words.data, words.edges

    def per_text(weights):
        total = np.concatenate([[0], np.cumsum(weights[data])])
        return total[edges[1:]] - total[edges[:-1]]

    squeeze = zstandard.ZstdCompressor(level=3).compress
    ratios = np.ones((len(texts), 3))
    for t in range(len(texts)):
        text = data[edges[t] : edges[t + 1] - 1].data
        if len(text):
            whole = len(squeeze(text)) / len(text)
            chunks = [
                len(squeeze(text[at : at + CHUNK_BYTES])) / CHUNK_BYTES
                for at in {*range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES), len(text) - CHUNK_BYTES}
            ] if len(text) >= CHUNK_BYTES else [0.5]
            ratios[t] = whole, min(chunks), max(chunks)
    columns = [
        words.counts,
        per_text(_STARTS_WORD_CHARACTER),
        per_text(_IS_SYMBOL),
        np.array([duplicate_lines(t) for t in texts.to_pylist()], np.int64),
        repeated_words(words),
        *ratios.T,
    ]
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)


def text_measures(texts: pa.Array) -> pa.Array:
    """Counts and compression ratios of each text."""
    parts = per_block(texts, _measure)
    return pa.concat_arrays(parts) if parts else pa.array([], _measure(Words(texts), texts).type)


def judge_compression(documents: DataFrame) -> DataFrame:
    """Per document its counts, ratios, ``base_failed`` and ``kept``; from ``doc_id`` and ``text``."""
    measure = F.arrow_udf(text_measures, SCHEMA)
    size = F.octet_length("text")
    low, high = F.lit(BANDS[-1][1]), F.lit(BANDS[-1][2])
    for limit, lowest, highest in reversed(BANDS[:-1]):
        low = F.when(size < limit, lowest).otherwise(low)
        high = F.when(size < limit, highest).otherwise(high)
    measured = documents.select("doc_id", size.alias("n_bytes"), low.alias("low"), high.alias("high"), measure("text").alias("m"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    in_band = F.col("ratio").between(F.col("low"), F.col("high")) & (
        (F.col("lowest_chunk") >= CHUNK_BAND[0]) & (F.col("highest_chunk") <= CHUNK_BAND[1])
    )
    return (
        measured.select("doc_id", "low", "high", "m.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & in_band)
        .drop("low", "high")
    )
