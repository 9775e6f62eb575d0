"""Aligned tokens against a token-by-token comparison of byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from lakehour.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = ["the", "tokenization", "naïve", "Überraschung", "слово", "x1", "12345", "don't", "...", "(a)", "日本", "🙂", "é"]
ODD = [None, "", " ", "a", " lead", "trail ", "two  blanks", "a\tb\nc \n d", "<|endoftext|> and </s>", "▁", "ﬁ ½ Ⅳ", "\x1c a \x1f b\xa0c",
       "no" * 3000, "a\r\nb", "same text", "same text"]


def texts() -> list:
    rng = random.Random(5)
    return ODD + ["".join(w + rng.choice([" ", " ", " ", "  ", "\n", ""]) for w in rng.choices(WORDS, k=40)) for _ in range(30)]


def token_ranges(tokenizer, model, text: str):
    """Both tokenizers' (id, start, end) in bytes, or two empty lists."""
    spaced = (" " + text).encode()
    byte_of = {c: b for b, c in enumerate(alignment_bytes())}
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = model.encode(text)
    bytes_a = [bytes(byte_of[c] for c in tokenizer.id_to_token(i)) for i in a]
    pieces = [model.id_to_piece(i) for i in b]
    bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if not text or b"".join(bytes_a) != spaced or b"".join(bytes_b) != spaced:
        return [], []
    spans = lambda ids, parts: [(i, e - len(p), e) for i, p, e in zip(ids, parts, accumulate(map(len, parts)))]
    return spans(a, bytes_a), spans(b, bytes_b)


def alignment_bytes() -> str:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [c for c in range(256) if 0x21 <= c <= 0x7E or 0xA1 <= c <= 0xAC or c >= 0xAE]
    hidden = iter(range(256, 512))
    return "".join(chr(c) if c in shown else chr(next(hidden)) for c in range(256))


def brute_force(rows: list) -> dict:
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_BPE))
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECE_BPE))
    aligned = {i: token_ranges(tokenizer, model, text or "") for i, text in rows}
    links = {i: [(x[0], y[0]) for x in a for y in b if max(x[1], y[1]) < min(x[2], y[2])] for i, (a, b) in aligned.items()}
    documents = Counter(pair for pairs in links.values() for pair in set(pairs))
    highest: dict = {}
    for (a, _), n in documents.items():
        highest[a] = max(n, highest.get(a, 0))
    out = {}
    for i, (a, b) in aligned.items():
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        inside = lambda tokens, low, high: ",".join(str(t[0]) for t in tokens if low < t[2] <= high)
        groups = ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *cuts], cuts))
        best = sum(documents[p] == highest[p[0]] for p in links[i])
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        out[i] = (len(a), len(b), len(cuts), len(links[i]), digest, best, sum(documents[p] for p in links[i]))
    return out, documents


def test_matches_brute_force(spark):
    rows = list(enumerate(texts()))
    frame = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, block string").repartition(3)
    want, documents = brute_force(rows)
    got = {r[0]: tuple(r)[1:] for r in alignment.aligned_documents(frame, FOLDER).collect()}
    assert got == want and sum(n[0] > 0 for n in got.values()) > 30
    pairs = {(r.token_a, r.token_b): r.documents for r in alignment.linked_tokens(frame).collect()}
    assert pairs == dict(documents)


def test_empty_table_and_missing_ids(spark):
    kinds = "doc_id long, text string"
    assert alignment.aligned_documents(spark.createDataFrame([], kinds)).count() == 0
    rows = alignment.aligned_documents(spark.createDataFrame([(None, "one two"), (None, None)], kinds)).collect()
    assert sorted(r.n_a for r in rows) == [0, 2]
