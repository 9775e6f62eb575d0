"""Score texts by prediction by partial matching over their bytes.

A text is read as its lower-cased (A-Z) words with one space between them and an end mark, so the
kind and amount of white space has no influence. The model is a trie of byte contexts of that
running text. A byte is predicted from the longest context that was seen; if that context never saw
the byte, the model escapes to the next shorter one, leaving out all bytes the longer one has
already ruled out. Contexts have up to six bytes. Those of a word's first two bytes reach back to the
last three of the word before; those of later bytes start at the space before the word.

A text's probability is thus the product of its words' openings, each with the end of the word
before, and of the rest of each word. Distinct openings and words are counted and scored once, in a
table that grows with the corpus. Common ones reach the documents as a table of bounded size; all
others are looked up by a join.

All contexts of the corpus count, however rare. They stay in a table, dealt out by the last three
bytes of the context: a context's shorter forms are then in the same part, but for those of less
than three bytes, whose number is bounded and which go to every part. Null and empty texts hold just
the end mark. Repeated rows each get their row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehour.llm.words import Words, blocks, mix
from lakehour.sources.workspace import run_folder

MAX_ORDER = 6
#: Contexts that one task holds as a trie, and distinct tokens that one task scores, on average.
PART_CONTEXTS = 500_000
PART_WORDS = 400_000
#: Tokens that are at least one in so many of the corpus are sent to every task; there can't be more than twice as many of them.
COMMON_SHARE = 1_000_000
END = b"\n"
_END_HASH = np.int64(-1)
#: Bytes of the word before that an opening's contexts may hold, and what stands for them where a text starts.
REACH = 3
START = b"\n" * REACH
#: Leading bytes that are context only, of openings (end of a word, space, two bytes) and of words (space, word, space).
OPENING, WORD = REACH + 1, 3


def _stream(tokens: list[bytes], given: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The tokens' bytes; place of each in its token; its token; whether it is to be predicted."""
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    owner = np.repeat(np.arange(len(tokens)), sizes)
    place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
    return np.frombuffer(b"".join(tokens), np.uint8), place, owner, place >= given[owner]


def _keys(data: np.ndarray, order: int) -> np.ndarray:
    """For each byte, itself and the ``order`` bytes before it as one number that tells orders apart."""
    keys = data.astype(np.int64) | (np.int64(order + 1) << 56)
    for k in range(1, order + 1):
        keys[k:] |= data[:-k].astype(np.int64) << (8 * k)
    return keys


def longest_keys(tokens: list[bytes], given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to predict with the longest context it has, as numbers, and the token it belongs to.

    The first ``given`` bytes of each token are context only.
    """
    data, place, owner, predicted = _stream(tokens, given)
    keys = np.zeros(len(data), np.int64)
    for order in range(1, MAX_ORDER + 1):
        fits = place == order if order < MAX_ORDER else place >= order
        keys[fits] = _keys(data, order)[fits]
    return keys[predicted], owner[predicted]


def context_counts(tokens: list[bytes], given: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each byte follows each context in tokens that occur ``counts`` times."""
    data, place, owner, predicted = _stream(tokens, given)
    keys, totals = [], []
    for order in range(MAX_ORDER + 1):
        seen = predicted & (place >= order)
        found, at = np.unique(_keys(data, order)[seen], return_inverse=True)
        keys.append(found)
        totals.append(np.bincount(at, counts[owner[seen]], len(found)).astype(np.int64))
    return np.concatenate(keys), np.concatenate(totals)


class Trie:
    """Byte contexts with their counts, made of the keys and totals of ``context_counts``."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], counts[order]
        above = (self.keys >> 8) & ((1 << 48) - 1) | (self.keys >> 56 << 56)
        self.contexts, first = np.unique(above, return_index=True)
        ends = np.append(first, len(self.keys))
        self.totals = np.add.reduceat(self.counts, first) if len(first) else np.zeros(0, np.int64)
        self.distinct = np.diff(ends)
        # What the next shorter context counts for the bytes that this one has ruled out.
        level = (self.keys >> 56) - 1
        shorter = (self.keys & ((np.int64(1) << (8 * np.maximum(level, 1))) - 1)) | (np.maximum(level, 1) << 56)
        there, at = self._find(self.keys, shorter)
        masses = np.where(there, self.counts[at] if len(at) else 0, 0)
        self.excluded = np.add.reduceat(masses, first) if len(first) else np.zeros(0, np.int64)
        self.max_order = int(level.max()) if len(level) else -1

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return table[at] == keys, at

    def log10_chances(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the chance of each byte in its context, both given as one number."""
        longest = (keys >> 56) - 1
        out = np.zeros(len(keys))
        left = np.arange(len(keys))
        ruled_out = np.full(len(keys), -1)
        for order in range(self.max_order, -1, -1):
            fits = left[longest[left] >= order]
            short = keys[fits] & ((np.int64(1) << (8 * order + 8)) - 1) | (np.int64(order + 1) << 56)
            known, context = self._find(self.contexts, (short >> 8) & ((1 << 48) - 1) | (np.int64(order + 1) << 56))
            fits, short, context = fits[known], short[known], context[known]
            longer = ruled_out[fits]
            total = self.totals[context] - np.where(longer >= 0, self.excluded[longer], 0)
            distinct = self.distinct[context] - np.where(longer >= 0, self.distinct[longer], 0)
            hit, at = self._find(self.keys, short)
            chance = np.where(hit, 2 * self.counts[at] - 1, distinct) / np.maximum(2 * total, 1)
            out[fits] += np.log10(np.where(chance > 0, chance, 1))
            ruled_out[fits] = context
            done = np.zeros(len(keys), bool)
            done[fits[hit]] = True
            left = left[~done[left]]
        known_bytes = self.distinct[0] if len(self.distinct) else 0
        out[left] -= np.log10(257 - known_bytes)
        return out

    def log10_probability(self, tokens: list[bytes], given: np.ndarray) -> np.ndarray:
        """log10 of the probability of each token's bytes after the given ones."""
        keys, owner = longest_keys(tokens, given)
        return np.bincount(owner, self.log10_chances(keys), len(tokens))


def _signed_hashes(words: Words) -> np.ndarray:
    return words.hashes().view(np.int64)


def _openings(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The opening of every word and end mark as a number of its bytes without the space, and its text."""
    texts = np.arange(len(words.edges) - 1)
    text_of = np.repeat(texts, words.counts + 1)
    at = np.arange(len(words.starts)) + words.text_of
    sizes = words.ends - words.starts
    byte = lambda k, place: np.where(sizes > k, words.padded[np.where(sizes > k, place, 0)], 32).astype(np.int64)
    before = np.full(len(text_of), int.from_bytes(START))
    before[at + 1] = byte(2, words.ends - 3) << 16 | byte(1, words.ends - 2) << 8 | byte(0, words.ends - 1)
    first = np.full(len(text_of), END[0] << 8)
    first[at] = byte(0, words.starts) << 8 | byte(1, words.starts + 1)
    return before << 16 | first, text_of


def _opening_hashes(openings: np.ndarray) -> np.ndarray:
    return mix(mix(openings.view(np.uint64) + np.uint64(1))).view(np.int64)


def _spelled(opening: int) -> bytes:
    text = opening.to_bytes(REACH + 2)
    return text[:REACH] + b" " + (END if text[REACH:] == END + b"\0" else text[REACH:])


def _count_tokens(batches):
    """(token, given, hash, n) of each batch's words and openings; n counts only rows marked for training."""
    for batch in batches:
        texts, train = batch["text"], batch["train"].to_numpy(zero_copy_only=False).astype(bool)
        for start, stop in blocks(texts, 16 << 20):
            words, marked = Words(texts[start:stop], lower=True), train[start:stop]
            hashes, first, at = np.unique(_signed_hashes(words), return_index=True, return_inverse=True)
            n_words = np.bincount(at, marked[words.text_of], len(hashes))
            text = words.data.tobytes()
            found = [b" %b " % text[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            openings, text_of = _openings(words)
            openings, at = np.unique(openings, return_inverse=True)
            n_openings = np.bincount(at, marked[text_of], len(openings))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*found, END, *map(_spelled, openings.tolist())], pa.binary()),
                    pa.array(np.repeat([WORD, OPENING], [len(found) + 1, len(openings)])),
                    pa.array(np.concatenate([hashes, [_END_HASH], _opening_hashes(openings)])),
                    pa.array(np.concatenate([n_words, [marked.sum()], n_openings]).astype(np.int64)),
                ],
                ["token", "given", "hash", "n"],
            )


def _count_contexts(batches):
    for batch in batches:
        batch = batch.filter(pc.greater(batch["n"], 0))
        if batch.num_rows:
            keys, counts = context_counts(batch["token"].to_pylist(), batch["given"].to_numpy(), batch["n"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])


def _token_chances(tokens: DataFrame, contexts: DataFrame, n_tokens: int) -> DataFrame:
    """(hash, n, word_n, log_chance) of each distinct token (word_n: 0 for openings), by all of ``contexts`` (key, n)."""
    spark = tokens.sparkSession
    folder = run_folder(spark, "token-chances")
    tokens = tokens.withColumn("part", F.pmod("hash", F.lit(n_tokens // PART_WORDS + 1)))

    def needed(table: pa.Table) -> pa.Table:
        keys = np.unique(longest_keys(table["token"].to_pylist(), table["given"].to_numpy())[0])
        return pa.table({"part": pa.repeat(table["part"][0], len(keys)), "key": keys})

    tokens.groupBy("part").applyInArrow(needed, "part long, key long").write.parquet(f"{folder}/needed")
    wanted = spark.read.parquet(f"{folder}/needed")

    # Numbers of contexts of three bytes and more start here.
    longer = 4 << 56
    short = contexts.where(F.col("key") < longer).toArrow()
    short_keys, short_counts = short["key"].to_numpy(), short["n"].to_numpy()

    def chances(table: pa.Table) -> pa.Table:
        keys, n = table["key"].to_numpy(), table["n"].to_numpy()
        seen = n > 0
        trie = Trie(np.concatenate([short_keys, keys[seen]]), np.concatenate([short_counts, n[seen]]))
        return pa.table({"key": keys[~seen], "chance": trie.log10_chances(keys[~seen])})

    rows = contexts.where(F.col("key") >= longer).select("key", "n").union(wanted.select("key", F.lit(0).cast("long")).distinct())
    ending = F.shiftright("key", 8).bitwiseAND(0xFFFFFF)
    dealt = rows.groupBy(F.pmod(F.xxhash64(ending), F.lit(contexts.count() // PART_CONTEXTS + 1)).alias("ending"))
    known = wanted.join(dealt.applyInArrow(chances, "key long, chance double"), "key")

    def total(table: pa.Table, found: pa.Table) -> pa.Table:
        keys, owner = longest_keys(table["token"].to_pylist(), table["given"].to_numpy())
        found = found.sort_by("key")
        at = np.searchsorted(found["key"].to_numpy(), keys)
        sums = np.bincount(owner, found["chance"].to_numpy()[at], len(table))
        return table.select(["hash", "n", "word_n"]).append_column("log_chance", pa.array(sums))

    both = tokens.groupBy("part").cogroup(known.groupBy("part"))
    return both.applyInArrow(total, "hash long, n long, word_n long, log_chance double")


def _score_documents(common: tuple[np.ndarray, ...]):
    """Sums over the common tokens of each row, and the hashes of its other tokens."""
    table, log_count, known, log_chance = common

    def score(batches):
        for batch in batches:
            texts = batch["text"]
            for start, stop in blocks(texts):
                words = Words(texts[start:stop], lower=True)
                openings, text = _openings(words)
                text = np.concatenate([words.text_of, text])
                order = np.argsort(text, kind="stable")
                text, hashes = text[order], np.concatenate([_signed_hashes(words), _opening_hashes(openings)])[order]
                distinct, where = np.unique(hashes, return_inverse=True)
                there, at = Trie._find(table, distinct)
                there, at = there[where], at[where]
                sums = [
                    np.bincount(text[there], values[at[there]], stop - start) if len(table) else np.zeros(stop - start)
                    for values in (log_count, known, log_chance)
                ]
                rest = np.bincount(text[~there], minlength=stop - start)
                offsets = np.concatenate([[0], np.cumsum(rest)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"][start:stop],
                        pa.array(words.counts + 1),
                        *map(pa.array, sums),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[~there])),
                    ],
                    ["row", "n_tokens", "log_count", "known", "log_chance", "rare"],
                )

    return score


def score_texts(documents: DataFrame, train: Column) -> DataFrame:
    """Score every document by a model of those for which ``train`` is true.

    Returns doc_id, held_out, n_tokens (words and the end mark), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by single word counts, add-one
    smoothed) and score (log10 probability by the trie).
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "language-model")
    rows = documents.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))

    counted = rows.select("text", "train").mapInArrow(_count_tokens, "token binary, given long, hash long, n long")
    counted = counted.groupBy("token", "given", "hash").agg(F.sum("n").alias("n"))
    word_n = F.when(F.col("given") == WORD, F.col("n")).otherwise(0)
    counted.withColumn("word_n", word_n).write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    size = tokens.agg(F.sum("word_n"), F.count(F.when(F.col("word_n") > 0, 1)), F.count("*")).first()
    total, vocabulary, n_tokens = (int(x or 0) for x in size)

    contexts = tokens.select("token", "given", "n").mapInArrow(_count_contexts, "key long, n long")
    contexts.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")
    _token_chances(tokens, contexts, n_tokens).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    top = scored.where((F.col("n") > 0) & (F.col("n") >= total / COMMON_SHARE)).toArrow().sort_by("hash")
    n = top["word_n"].to_numpy()
    common = top["hash"].to_numpy(), np.log10(n + 1), (n > 0).astype(float), top["log_chance"].to_numpy()
    ends = (scored.where(F.col("hash") == int(_END_HASH)).select("n").first() or (0,))[0]

    sums = "row struct<doc_id: {0}, held_out: boolean>, n_tokens long, log_count double, known double, log_chance double, rare array<long>"
    kept = rows.select("text", F.struct("doc_id", (~F.col("train")).alias("held_out")).alias("row"))
    kept = kept.mapInArrow(_score_documents(common), sums.format(documents.schema["doc_id"].dataType.simpleString()))
    kept.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    kept = spark.read.parquet(f"{folder}/documents")

    rare = kept.select("id", F.explode("rare").alias("hash")).join(scored, "hash")
    rare = rare.groupBy("id").agg(
        F.sum(F.log10(F.col("word_n") + 1)).alias("rare_count"),
        F.sum((F.col("word_n") > 0).cast("long")).alias("rare_known"),
        F.sum("log_chance").alias("rare_chance"),
    )
    zero = lambda name: F.coalesce(name, F.lit(0))
    scale = float(np.log10(total + vocabulary + 1))
    return kept.drop("rare").join(rare, "id", "left").select(
        "row.doc_id",
        "row.held_out",
        "n_tokens",
        (F.col("known").cast("long") + zero("rare_known") + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_count") + zero("rare_count") + float(np.log10(ends + 1)) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("log_chance") + zero("rare_chance")).alias("score"),
    )
