"""The text operators on small rows against brute force, with nulls, empty and repeated rows.

All texts, credentials and insults here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from lakehour.llm import (
    compression,
    decontaminate,
    language_model,
    licenses,
    mixing,
    passages,
    quality_model,
    secrets,
    simhash,
    toxicity,
)
from lakehour.operators import components
from lakehour.llm.words import Words, blocks

RANDOM = random.Random(7)
VOCABULARY = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 9))) for _ in range(3000)]


def prose(words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def frame(spark, texts, **columns):
    """Documents with ids from 0, and optional further columns."""
    kinds = "doc_id long, text string" + "".join(f", {c} string" for c in columns)
    rows = list(zip(range(len(texts)), texts, *columns.values()))
    return spark.createDataFrame(rows, kinds)


ODD = [None, "", " \n\t", "one", "One two", "é ü x", "same text here", "same text here", "word " * 3000]


def test_words_match_python_split():
    texts = pa.array([*ODD, prose(300, 1)])
    words = Words(texts, lower=True)
    for t, text in enumerate(texts.to_pylist()):
        want = (text or "").encode().lower().split()
        got = [words.data[words.starts[i] : words.ends[i]].tobytes() for i in range(words.first[t], words.first[t + 1])]
        assert got == want
    by_word = {}
    for i, h in enumerate(words.hashes().tolist()):
        assert by_word.setdefault(h, words.data[words.starts[i] : words.ends[i]].tobytes()) == words.data[words.starts[i] : words.ends[i]].tobytes()
    assert [b for a, b in blocks(texts, 10)][-1] == len(texts)
    assert list(blocks(pa.array([], pa.string()))) == []


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_definition():
    texts = [*ODD, *(prose(n, n) for n in (3, 4, 50, 400))]
    assert simhash.fingerprints(pa.array(texts)).tolist() == [slow_fingerprint(t) for t in texts]


@pytest.mark.parametrize("limit", [20_000, 20])
def test_near_pairs_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "SUBTRIE_ROWS", limit)
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**62, 12)
    flips = [(1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (25, 2))]
    values = sorted({int(s) ^ f for s in seeds for f in (0, *flips)} | {0, -1})
    found = simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert {(r.a, r.b) for r in found} == want and len(found) == len(want)


def test_near_pairs_split_large_subtries(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTRIE_ROWS", 100)
    rng = np.random.default_rng(4)
    # All agree on the upper half; many also agree on the byte below it.
    values = sorted({(5 << 32) | int(v) for v in [*rng.integers(0, 2**32, 600), *rng.integers(0, 2**12, 600)]})
    found = simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if (a ^ b).bit_count() <= 2}
    assert {(r.a, r.b) for r in found} == want and len(found) == len(want)


def test_near_duplicates_cover_every_row(spark):
    long = prose(400, 5)
    docs = frame(spark, [*ODD, long, long.replace(" ", "  "), prose(400, 6)], component_id=["x"] * 12)
    rows = {r.doc_id: r for r in simhash.near_duplicate_components(docs).collect()}
    assert len(rows) == 12
    assert rows[0].component_id == rows[1].component_id == rows[2].component_id == 0
    assert rows[0].fingerprint == "0" * 16
    assert rows[7].component_id == 6 and rows[10].component_id == 9 and rows[11].component_id == 11
    kept = simhash.one_per_component(docs.union(docs))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows.values()}
    assert simhash.near_duplicate_components(docs.limit(0)).count() == 0


def test_one_per_component_without_usable_ids(spark):
    texts = [prose(200, n) for n in range(5)]
    # Missing ids, and different texts under one id.
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[4]), (None, texts[1])]
    kept = simhash.one_per_component(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, t) for i, t in rows[:5])


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(500, n) for n in range(501, 560)] + [(n, n + 1) for n in range(600, 640)]
    parent = {}

    def root(n):
        while parent.setdefault(n, n) != n:
            n = parent[n]
        return n

    for a, b in edges:
        if a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: root(n) for n in parent}


def slow_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, duplicates = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(repeated)


def test_compression_counts_and_verdicts(spark):
    noise = "".join(random.Random(2).choices("".join(map(chr, range(33, 127))), k=6000))
    spaced = " ".join(noise[i : i + 7] for i in range(0, 6000, 7))
    lines = "a b\na b\n \n \nc# é|\na b"
    texts = [*ODD, lines, prose(600, 3), spaced, "all work and no play " * 80]
    rows = {r.doc_id: r for r in compression.judge_compression(frame(spark, texts, ratio=["x"] * len(texts))).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == slow_measures(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert [rows[i].kept for i in (10, 11, 12)] == [True, False, False]


def test_chunks_reach_the_end_of_a_text():
    looping = "la " * 667
    texts = [prose(1500, 1)[:8192] + looping, prose(500, 2)[:500] + looping, prose(1500, 3)[:8200]]
    lowest = [m["lowest_chunk"] for m in compression.text_measures(pa.array(texts)).to_pylist()]
    assert max(lowest[:2]) < compression.CHUNK_BAND[0] < lowest[2]


def test_contained_items(spark):
    items = [prose(n, 100 + n) for n in (3, 12, 40, 80)]
    part = " ".join(items[3].split()[:74])
    half = " ".join(items[2].split()[:20])
    texts = [*ODD, *(f"{prose(5000, i)} {t.upper()} {prose(90, i)}" for i, t in enumerate([*items, part, half]))]
    bench = spark.createDataFrame([(f"i{n}", t) for n, t in enumerate([*items, None, "", items[1]])], "item_id string, text string")
    docs = frame(spark, texts, item_id=["x"] * len(texts))
    found = {(r.doc_id, r.item_id): r.containment for r in decontaminate.contained_items(docs, bench).collect()}
    assert set(found) == {(9, "i0"), (10, "i1"), (10, "i6"), (11, "i2"), (12, "i3"), (13, "i3")}
    assert found[13, "i3"] == pytest.approx(70 / 76)
    left = decontaminate.without_items(docs, bench)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {*range(9), 14}
    assert decontaminate.contained_items(docs, bench.limit(0)).count() == 0


ASSIGN = re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def slow_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
    return sorted(found)


def test_secret_spans(spark):
    key, digits = "AKIA" + "Q7Z" * 5, "0f3a" * 10
    texts = [
        *ODD,
        f'é token = "{digits}" and {key} x',
        "Password: short, passwd=token=longenough1 api-key=abcdefghijk apikey='abcdefgh'",
        f"{digits}{key}{digits[:31]} AKIAAKIA{key}",
        "hqW8xZ0pLr5TvB2nKc9y",
        "ordinaryidentifiername",
    ]
    train = [(digits, True), (key, True), ("hqX7zQ9wLp3TvR5n", True), *((w, False) for w in VOCABULARY)]
    ratios = secrets.character_ratios(spark.createDataFrame(train, "value string, random boolean"))
    docs = frame(spark, texts)
    rows = docs.select("doc_id", secrets.secret_spans(F.col("text"), ratios).alias("s")).collect()
    for r in rows:
        assert [(s.start, s.kind, s.end) for s in r.s if s.kind < 3] == slow_spans(texts[r.doc_id])
    by_id = {r.doc_id: [s.kind for s in r.s] for r in rows}
    assert by_id[12] == [3] and by_id[13] == []
    assert {r.doc_id for r in secrets.without_secrets(docs, ratios).collect()} == {*range(9), 13}
    assert secrets.without_secrets(docs.limit(0)).count() == 0


def test_secrets_in_texts_with_many_matches(spark):
    rng = random.Random(5)
    key = lambda n: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789", k=n))
    parts = lambda: [f"token={key(20)}.{key(20)}", "0f3a" * 9, key(24), "\u00e9 word", f"{key(17)}secret={key(9)}", f"passwd: {key(5)}"]
    texts = [" ".join(p for _ in range(n) for p in rng.sample(parts(), 6)) for n in (1, 40, 250)]
    everything = [0.0 if 0 in divmod(i, 128) else 1.0 for i in range(128 * 128)]
    rows = frame(spark, texts).select("doc_id", secrets.secret_spans(F.col("text"), everything).alias("s")).collect()
    for r in rows:
        fixed = slow_spans(texts[r.doc_id])
        runs = [(m.start(), 3, m.end()) for m in re.finditer(secrets.RUN, texts[r.doc_id])]
        apart = [run for run in runs if not any(s < run[2] and run[0] < e for s, _, e in fixed)]
        assert apart and [(s.start, s.kind, s.end) for s in r.s] == sorted(fixed + apart)


def test_interleaving_keeps_to_weights(spark):
    weights = {"a": 5, "b": 3, None: 1, "c": 1}
    rows = [(i, s, "x") for i, s in enumerate(s for s, n in (("a", 1000), ("b", 600), (None, 200), ("c", 210)) for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_slot string")
    placed = mixing.interleave(docs, weights, block=10).orderBy("mix_slot", "mix_place").collect()
    assert sorted(r.doc_id for r in placed) == list(range(len(rows)))
    slots = {r.mix_slot: r.source for r in placed}
    seen = Counter()
    for slot in range(200):
        seen[slots[slot]] += 1
        assert all(abs(seen[s] - (slot + 1) * w / 10) < 1 for s, w in weights.items())
    assert mixing.interleave(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.interleave(docs, {"a": 1})


def test_license_texts(spark):
    mit = next(t for k, t in licenses.KNOWN_TEXTS if k == "MIT" and "granted" in t)
    texts = [*ODD, "Copyright (c) 2020 Somebody\n" + mit.upper().replace(". ", ".\n"), "intro\nlicenced under the Apache Licence version 2.0\nmore"]
    found = [(r.doc_id, r.line, r.license) for r in licenses.license_matches(frame(spark, texts, license=["x"] * 11)).collect()]
    assert sorted(found) == [(9, 0, "MIT"), (10, 2, "Apache-2.0")]


def test_language_model_against_counts(spark):
    texts = [*ODD, *(prose(60, i) for i in range(30)), "entirely unseen wordings zzzz"]
    docs = frame(spark, texts, score=["x"] * len(texts))
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 35).collect()}
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    count = Counter(w for t in tokens[:35] for w in t)
    total, size = sum(count.values()), len(count)
    for i, words in enumerate(tokens):
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(words), sum(w in count for w in words), total, i >= 35)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + size + 1)) for w in words))
        assert r.score < 0
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_rare_contexts_count_in_large_corpora(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_CONTEXTS", 3000)
    monkeypatch.setattr(language_model, "PART_WORDS", 500)
    texts = ["common " * 500_000, "", *(prose(100, i) for i in range(30)), "unseen wordings zzzz \u00e9"]
    docs = frame(spark, texts)
    rows = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 32).collect()}
    want = slow_log10_chances(texts, texts[:32])
    for i in range(1, len(texts)):
        assert rows[i] == pytest.approx(want[i])


def bytes_in_context(text):
    """Each byte of the running text with what stands before it, as far back as its contexts may reach."""
    words = [*(text or "").encode().lower().split(), b"\n"]
    out = []
    for i, word in enumerate(words):
        before = (b"  " + words[i - 1])[-3:] if i else b"\n\n\n"
        spelled = word if word == b"\n" else word + b" "
        out += [((before if p < 2 else b"") + b" " + spelled[:p], spelled[p]) for p in range(len(spelled))]
    return out


def slow_log10_chances(texts, training):
    """Prediction by partial matching with dictionaries of contexts."""
    counts = {}
    for (before, byte), n in Counter(b for text in training for b in bytes_in_context(text)).items():
        for order in range(min(len(before), 6) + 1):
            counts.setdefault(before[len(before) - order :], Counter())[byte] += n

    def chance(before, byte):
        log, ruled_out = 0.0, set()
        for order in range(min(len(before), 6), -1, -1):
            after = counts.get(before[len(before) - order :])
            if after is None:
                continue
            left = {b: n for b, n in after.items() if b not in ruled_out}
            if byte in left:
                return log + math.log10((2 * left[byte] - 1) / (2 * sum(left.values())))
            if left:
                log += math.log10(len(left) / (2 * sum(left.values())))
            ruled_out |= set(after)
        return log - math.log10(257 - len(ruled_out))

    known = {b: chance(*b) for text in texts for b in set(bytes_in_context(text))}
    return [sum(known[b] for b in bytes_in_context(text)) for text in texts]


def test_word_order_counts(spark):
    rng = random.Random(8)
    # Each word can only be followed by a few others, as in a language.
    follows = {w: rng.choices(VOCABULARY[:300], k=2) for w in VOCABULARY[:300]}
    texts = []
    for _ in range(120):
        words = [rng.choice(VOCABULARY[:300])]
        while len(words) < 200:
            words.append(rng.choice(follows[words[-1]]))
        texts.append(" ".join(words))
    mixed = [" ".join(rng.sample(t.split(), 200)) for t in texts[100:]]
    rows = language_model.score_texts(frame(spark, [*texts, *mixed]), F.col("doc_id") < 100).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert all(scores[i] > scores[i + 20] for i in range(100, 120))


def test_trie_follows_word_frequencies():
    counts = {b"abba": 3, b"abc": 1, b"cab": 2, b"bb": 5}
    given = np.ones(4, np.int64)
    spell = lambda *words: [b" %b " % w for w in words]
    trie = language_model.Trie(*language_model.context_counts(spell(*counts), given, np.array(list(counts.values()))))
    chances = dict(zip(counts, 10 ** trie.log10_probability(spell(*counts), given)))
    assert sum(chances.values()) < 1
    assert sorted(counts, key=counts.get) == sorted(counts, key=chances.get)
    unseen = 10 ** trie.log10_probability(spell(b"cb", b"zzz"), given)
    assert chances[b"bb"] > unseen[0] > unseen[1] > 0


def test_common_passages_and_windows(spark):
    hashes = np.random.default_rng(0).integers(0, 2**63, 300).astype(np.uint64)
    bounds, width = np.array([0, 120, 120, 130, 300]), 20
    low, centre, high = passages.compact_windows(hashes, bounds, width)
    want = set()
    for a, b in zip(bounds, bounds[1:]):
        for i in range(a, b):
            x, y = i, i
            while x > a and hashes[x - 1] > hashes[i]:
                x -= 1
            while y < b - 1 and hashes[y + 1] > hashes[i]:
                y += 1
            if y - x + 1 >= width:
                want.add((x, i, y))
    assert set(zip(low.tolist(), centre.tolist(), high.tolist())) == want

    shared, other = prose(70, 50), prose(55, 51)
    edited = shared.split()
    edited[20:21] = ["changed"]
    texts = [*ODD, f"{prose(300, 1)} {shared} {prose(80, 2)}", f"{other} {shared.upper()}", " ".join(edited), f"{prose(90, 3)} {other}", prose(500, 4)]
    docs = frame(spark, texts, place=["x"] * len(texts))
    found = {(r.doc_id, r.other_id): r for r in passages.repeated_passages(docs).collect()}
    linked = {frozenset(pair) for pair in found}
    assert {frozenset((9, 10)), frozenset((10, 12))} <= linked and any(11 in pair for pair in linked)
    assert not any(pair & {*range(8), 13} for pair in linked)
    row = found[10, 9]
    assert (row.start_word, row.end_word, row.other_start, row.other_end) == (55, 125, 300, 370)
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_toxicity_learns_insults():
    rng = random.Random(4)
    insults = ["blorkhead", "snivgrub"]
    texts = [prose(80, i) for i in range(400)]
    labels = [i % 2 for i in range(400)]
    texts = [t.replace(" ", f" {rng.choice(insults)} ", 1) if y else t for t, y in zip(texts, labels)]
    model = toxicity.train(pa.array(texts), labels)
    unseen = [prose(80, 1000 + i) for i in range(40)]
    clean = model.probability(pa.array([*unseen, None, ""]))
    toxic = model.probability(pa.array([f"{t} {w}" for t, w in zip(unseen, ["blorkhead", "Snivgrub!", "blor-khead", "snivvgrub"] * 10)]))
    assert (clean < 0.3).mean() > 0.95 and (toxic >= 0.3).mean() > 0.95
    assert len(toxicity.train(pa.array(["a"]), [1]).probability(pa.array(["b", None]))) == 2


def test_quality_trees_learn_statistics():
    texts = [prose(100, i) if i % 2 else f"{prose(4, i)} " * 25 for i in range(300)]
    trees = quality_model.train(pa.array(texts), [i % 2 for i in range(300)])
    scores = trees.score(quality_model.statistics(pa.array([prose(120, 999), "buy now " * 60, None, ""])))
    assert scores[0] > 0.7 > 0.3 > scores[1] and scores[2] == scores[3]
    assert len(quality_model.train(pa.array([], pa.string()), []).score(quality_model.statistics(pa.array(["a"])))) == 1


def test_canonical_license_ignores_layout():
    assert len({licenses.canonical(t) for t in ("The  Licence,\n(v2)", "the license v2", "THE LICENSE \u201cv2\u201d")}) == 1


PUBLISHED = Path("/usr/share/common-licenses")


@pytest.mark.skipif(not PUBLISHED.is_dir(), reason="needs the licence texts of the operating system")
def test_published_licenses_are_known(spark):
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "MPL-2.0": "MPL-2.0", "BSD": "BSD-3-Clause"}
    texts = {name: (PUBLISHED / name).read_text() for name in names if (PUBLISHED / name).exists()}
    # Other line breaks, and no title.
    wrapped = ["Copyright 2020 Somebody\n" + t.upper().replace("\n", "\r\n") for t in texts.values()]
    found = licenses.license_matches(frame(spark, [*texts.values(), *wrapped])).where("line = 0").collect()
    assert {r.doc_id: r.license for r in found} == dict(enumerate([names[n] for n in texts] * 2))


def test_license_titles_and_copyright_lines():
    body = next(t for k, t in licenses.KNOWN_TEXTS if k == "MIT" and "granted" in t)
    split = body.replace("AUTHORS OR COPYRIGHT", "AUTHORS OR\nCOPYRIGHT")
    for title in ("", "MIT License\n\n", "The MIT License (MIT)\n\n"):
        assert licenses.canonical(f"{title}Copyright (c) 2020 Somebody\n\n{split}") == licenses.canonical(body)
    assert licenses.canonical("MIT License\n") == b"mit license"
    assert licenses.canonical("Licensed under the MIT License.\nmore") != licenses.canonical("more")
