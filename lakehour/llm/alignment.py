"""Align the tokens of two tokenizers over the same texts.

Tokens of both tokenizers cover the same bytes. Tokens whose byte ranges overlap belong together;
the groups this gives are the smallest spans that both tokenizers cut alike. Groups are found by
pointer jumping: every token points to the overlapping token that ends farthest to the right, and
doubling all pointers at once leads each token to the last one of its group in logarithmically
many steps.

Neither tokenizer joins what a single space parts, so a text is the sequence of its stretches
between such spaces, and a task aligns each distinct stretch once.

Over a corpus, each linked pair of token ids is counted by the documents that hold it, which shows
which token of one vocabulary stands for which of the other. Documents are encoded in blocks that
number their distinct pairs, so only those pairs, not every link, travel to be counted.

A text that a tokenizer does not give back byte for byte (normalised characters, dropped blanks)
has no tokens, nor has a null or empty text. Repeated rows each count as a document, and rows
without an id are kept. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehour.llm.words import Words, blocks
from lakehour.sources.workspace import run_folder

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
#: Bytes of text that share one numbering of linked pairs, and bytes whose groups are printed at once.
BLOCK_BYTES = 8 << 20
STEP_BYTES = 1 << 20
#: How byte-level BPE cuts a text before merging.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: First bytes of characters before which both tokenizers start a token if a single space precedes:
#: printable ASCII, and letters of two bytes.
_STARTS_TOKEN = np.zeros(256, bool)
_STARTS_TOKEN[[*range(0x21, 0x7F), *range(0xC3, 0xCC), *range(0xCE, 0xE0)]] = True


class Stretches(Words):
    """Texts cut at every single space before which both tokenizers end a token."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        data = self.data
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 0x20) & (data[:-2] > 0x20) & _STARTS_TOKEN[data[2:]]
        cut[self.edges[1:] - 1] = True
        self.ends = np.flatnonzero(cut)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1]) if len(self.ends) else self.ends
        self.first = np.searchsorted(self.starts, self.edges)

    def distinct(self) -> tuple[list[str], np.ndarray]:
        """The distinct stretches and, for each stretch, its place among them."""
        _, first, places = np.unique(self.hashes(), return_index=True, return_inverse=True)
        view = self.data.tobytes()
        return [view[a:b].decode() for a, b in zip(self.starts[first], self.ends[first])], places


class Tokens:
    """The tokens of consecutive texts: ids, and the number of tokens of each text."""

    def __init__(self, lists: list[list[int]]):
        self.counts = np.fromiter(map(len, lists), np.int64, len(lists))
        self.ids = np.fromiter(chain.from_iterable(lists), np.int32, int(self.counts.sum()))

    def only(self, kept: np.ndarray) -> None:
        """Take the tokens of all other texts away."""
        self.ids = self.ids[np.repeat(kept, self.counts)]
        self.counts = np.where(kept, self.counts, 0)


class ByteTokenizer:
    """Byte-level BPE read from a tokenizer's JSON file; special tokens are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        # Bytes that print stand for themselves, the others for the characters from U+0100 on.
        printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printed]
        byte_of = {chr(b): b for b in printed} | {chr(0x100 + i): b for i, b in enumerate(others)}
        special = {token["content"] for token in content.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> Tokens:
        return Tokens([self.encoding.encode_ordinary(" " + text) for text in texts])


class PieceTokenizer:
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        if self.model.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        plain = not (self.model.is_control(i) or self.model.is_unknown(i))
        return piece.replace("▁", " ").encode() if plain else b""

    def encode(self, texts: list[str]) -> Tokens:
        return Tokens(self.model.encode(texts, num_threads=1))


class Vocabulary:
    """A tokenizer with lookup tables of its tokens' bytes and printed ids."""

    def __init__(self, tokenizer):
        self.encode = tokenizer.encode
        self.bytes = pa.array(tokenizer.bytes, pa.large_binary())
        self.lengths = np.array([len(b) for b in tokenizer.bytes], np.int64)
        self.size = len(tokenizer.bytes)


@lru_cache(2)
def _vocabularies(folder: str) -> tuple[Vocabulary, Vocabulary]:
    return (
        Vocabulary(ByteTokenizer(os.path.join(folder, BYTE_BPE))),
        Vocabulary(PieceTokenizer(os.path.join(folder, PIECE_BPE))),
    )


def _joined(values: pa.Array, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked values one after the other as bytes, and where each starts and the last ends."""
    taken = values.take(pa.array(picks))
    _, offsets, data = taken.buffers()
    offsets = np.frombuffer(offsets, np.int64)[taken.offset : taken.offset + len(taken) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def _spells(vocabulary: Vocabulary, tokens: Tokens, texts: list[bytes]) -> np.ndarray:
    """Which texts their tokens' bytes give back exactly."""
    data, offsets = _joined(vocabulary.bytes, tokens.ids)
    edges = offsets[np.concatenate([[0], np.cumsum(tokens.counts)])]
    view = data.tobytes()
    return np.array([view[a:b] == text for a, b, text in zip(edges[:-1], edges[1:], texts)], bool)


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the token of B that ends its group.

    The ends of both ascend and close with the same value; each token starts where the one before
    it ends. Every token points to the farthest-reaching token that overlaps it, and pointers are
    doubled until none moves.
    """
    n = len(ends_a)
    b_at_end_of_a = np.searchsorted(ends_b, ends_a)
    a_at_end_of_b = np.searchsorted(ends_a, ends_b)
    own = np.arange(len(ends_b))
    pointers = np.concatenate([n + b_at_end_of_a, np.where(ends_a[a_at_end_of_b] > ends_b, a_at_end_of_b, n + own)])
    while True:
        farther = pointers[pointers]
        if np.array_equal(farther, pointers):
            return pointers[:n] - n, pointers[n:] - n
        pointers = farther


class AlignedTexts:
    """Texts aligned one after the other.

    Per text: ``n_a``, ``n_b``, ``n_groups``, ``n_links``, and ``groups``, its groups printed as
    ``a1,a2|b1;a3|b2,b3;``. ``links`` holds the linked id pairs of all texts, each as one number.
    """

    def __init__(self, texts: list[str], a: Vocabulary, b: Vocabulary):
        spaced = [b" " + text.encode() for text in texts]
        left, right = a.encode(texts), b.encode(texts)
        self.exact = _spells(a, left, spaced) & _spells(b, right, spaced)
        left.only(self.exact)
        right.only(self.exact)
        self.n_a, self.n_b = left.counts, right.counts
        ends_a, ends_b = np.cumsum(a.lengths[left.ids]), np.cumsum(b.lengths[right.ids])
        text_ends = np.cumsum(np.where(self.exact, [len(t) for t in spaced], 0))

        cuts = np.union1d(ends_a, ends_b)
        self.links = left.ids[np.searchsorted(ends_a, cuts)] * np.int64(b.size) + right.ids[np.searchsorted(ends_b, cuts)]
        self.n_links = np.diff(np.searchsorted(cuts, text_ends, side="right"), prepend=0)

        last_a, last_b = last_of_group(ends_a, ends_b)
        closing = last_b == np.arange(len(last_b))
        self.n_groups = np.diff(np.searchsorted(ends_b[closing], text_ends, side="right"), prepend=0)
        self.groups = self._printed(left, right, last_a, last_b, closing)

    def _printed(self, left: Tokens, right: Tokens, last_a, last_b, closing) -> pa.Array:
        # A's tokens of a group go before B's, so each moves on by the other's tokens before it.
        ends = np.flatnonzero(closing)
        first_b = np.concatenate([[0], ends + 1])
        picks = np.empty(len(last_a) + len(last_b), np.int64)
        closes_a = np.append(last_a[1:] != last_a[:-1], True) if len(last_a) else closing
        picks[np.arange(len(last_a)) + first_b[np.searchsorted(ends, last_a)]] = left.ids * 3 + closes_a
        picks[np.arange(len(last_b)) + np.searchsorted(last_a, last_b, side="right")] = right.ids * 3 + closing * 2
        data, offsets = _joined(_printed_ids(int(picks.max(initial=0)) // 3 + 1), picks)
        edges = offsets[np.concatenate([[0], np.cumsum(left.counts + right.counts)])]
        buffers = [None, pa.py_buffer(edges.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())]
        return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)


@lru_cache(4)
def _printed_ids(size: int) -> pa.Array:
    """Each id followed by a comma, a bar and a semicolon in turn."""
    return pa.array([f"{i}{mark}".encode() for i in range(size) for mark in ",|;"], pa.large_binary())


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all runs of ``counts`` numbers from ``starts``, in order."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def align_block(texts: pa.Array, a: Vocabulary, b: Vocabulary) -> tuple[dict, np.ndarray, np.ndarray]:
    """Align the texts of one block.

    Returns columns with a value per text, the distinct linked pairs of the block by how often they
    occur, and how many texts hold each. ``links`` packs the places of a text's pairs in that list.
    """
    cut = Stretches(texts)
    distinct, stretches = cut.distinct()
    known = AlignedTexts(distinct, a, b)
    first_link = np.cumsum(known.n_links) - known.n_links
    pairs, codes = np.unique(known.links, return_inverse=True)
    uses = np.repeat(np.bincount(stretches, minlength=len(distinct)), known.n_links)
    frequent = np.argsort(-np.bincount(codes, uses, len(pairs)), kind="stable")
    rank = np.empty(len(pairs), np.int32)
    rank[frequent] = np.arange(len(pairs))
    codes = rank[codes]

    columns: dict = {name: [] for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links")}
    holders = np.zeros(len(pairs), np.int64)
    packer = zstandard.ZstdCompressor(1)
    latest = np.zeros(len(pairs), np.int64)
    for start, stop, size in zip(cut.first[:-1], cut.first[1:], np.diff(cut.edges)):
        parts = stretches[start:stop]
        if size == 1 or not known.exact[parts].all():
            parts = parts[:0]
        for name in ("n_a", "n_b", "n_groups", "n_links"):
            columns[name].append(int(getattr(known, name)[parts].sum()))
        own = codes[_runs(first_link[parts], known.n_links[parts])]
        places = np.arange(len(own))
        latest[own] = places
        holders[own[latest[own] == places]] += 1
        columns["links"].append(packer.compress(own.tobytes()))
        columns["groups_sha256"].append(_digest(known.groups, parts))
    return columns, pairs[frequent], holders


def _digest(groups: pa.Array, parts: np.ndarray) -> str:
    """SHA-256 of the groups of the given stretches, without the last separator."""
    if not len(parts):
        return ""
    digest = hashlib.sha256()
    for start in range(0, len(parts), STEP_BYTES):
        data, offsets = _joined(groups, parts[start : start + STEP_BYTES])
        last = start + STEP_BYTES >= len(parts)
        digest.update(data[offsets[0] : offsets[-1] - last])
    return digest.hexdigest()


_STATISTICS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _encoded(documents: DataFrame, tokenizers: str | None) -> DataFrame:
    """Every document aligned, in blocks; the first row of a block carries the block's pairs."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {_STATISTICS}, links binary, block long, pairs array<long>, holders array<long>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _vocabularies(folder)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, stop in blocks(batch["text"], BLOCK_BYTES):
                columns, pairs, holders = align_block(batch["text"][start:stop], a, b)
                others = [None] * (stop - start - 1)
                columns["block"] = [block] * (stop - start)
                columns["pairs"] = pa.array([pairs, *others], pa.list_(pa.int64()))
                columns["holders"] = pa.array([holders, *others], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][start:stop], **columns})
                block += 1

    path = run_folder(documents.sparkSession, "alignment")
    documents.select("doc_id", "text").mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    return documents.sparkSession.read.parquet(path)


def _block_pairs(encoded: DataFrame) -> DataFrame:
    """(block, code, pair, holders): the numbered pairs of every block."""
    rows = encoded.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "holders")))
    return rows.select("block", F.col("pos").alias("code"), "col.pairs", "col.holders").withColumnRenamed("pairs", "pair")


def _pair_counts(encoded: DataFrame, size_b: int) -> DataFrame:
    """(pair, documents, best): documents that hold each pair, and whether no other pair of its A token has more."""
    counts = _block_pairs(encoded).groupBy("pair").agg(F.sum("holders").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.expr(f"pair div {size_b}")))
    return counts.withColumn("best", F.col("documents") == most)


def _size_b(tokenizers: str | None) -> int:
    return PieceTokenizer(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_BPE)).model.get_piece_size()


def linked_tokens(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """(token_a, token_b, documents, best): token ids that overlap in some document, and in how many.

    ``best`` marks the pairs that most documents hold among those of the same ``token_a``.
    ``tokenizers`` is the folder of the vocabulary files on every machine, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    size = _size_b(tokenizers)
    counts = _pair_counts(_encoded(documents, tokenizers), size)
    return counts.select(
        F.expr(f"int(pair div {size})").alias("token_a"), F.expr(f"int(pair % {size})").alias("token_b"), "documents", "best"
    )


def aligned_documents(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """How the two tokenizers' tokens align in each document.

    Per document: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` (pairs of overlapping
    tokens), ``n_best`` (links that are the best for their A token, as in :func:`linked_tokens`),
    ``count_sum`` (documents that hold the link's pair, summed over links) and ``groups_sha256``,
    the digest of the groups' ids. ``tokenizers`` is as in :func:`linked_tokens`.
    """
    encoded = _encoded(documents, tokenizers)
    counts = _pair_counts(encoded, _size_b(tokenizers))
    known = _block_pairs(encoded).join(counts, "pair")
    known = known.select(F.col("block").alias("of_block"), "code", "documents", "best")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def total(rows: pa.Table, known: pa.Table) -> pa.Table:
        documents, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        code = known["code"].to_numpy()
        documents[code], best[code] = known["documents"].to_numpy(), known["best"].to_numpy()
        links = [np.frombuffer(zstandard.decompress(x.as_py()), np.int32) for x in rows["links"]]
        return (
            rows.drop_columns(["block", "links"])
            .append_column("n_best", pa.array([int(best[x].sum()) for x in links], pa.int64()))
            .append_column("count_sum", pa.array([int(documents[x].sum()) for x in links], pa.int64()))
        )

    rows = encoded.drop("pairs", "holders").groupBy("block").cogroup(known.groupBy("of_block"))
    return rows.applyInArrow(total, f"doc_id {kind}, {_STATISTICS}, n_best long, count_sum long")
