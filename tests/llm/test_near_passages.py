"""Passages that differ by edits of any length, and long prose under the compression rules.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from lakehour.llm import compression, passages

RANDOM = random.Random(11)
VOCABULARY = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 9))) for _ in range(3000)]


def words(count: int, seed: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


def jaccard(a: list[str], b: list[str]) -> float:
    p, q = ({tuple(x[i : i + 5]) for i in range(len(x) - 4)} for x in (a, b))
    return len(p & q) / len(p | q)


@pytest.mark.parametrize("inserted, removed", [(6, 0), (0, 7), (5, 4), (1, 1)])
def test_edits_of_any_length(spark, inserted, removed):
    """Pairs of documents share a 90-word passage but for one edit in its middle."""
    texts, pairs = [], 40
    for i in range(pairs):
        passage = words(90, i)
        edited = passage[:45] + words(inserted, 1000 + i) + passage[45 + removed :]
        assert jaccard(passage, edited) >= 0.8
        texts += [words(120, 2000 + i) + passage + words(60, 3000 + i), words(30, 4000 + i) + edited + words(90, 5000 + i)]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    linked = {frozenset((r.doc_id, r.other_id)) for r in found}
    assert linked <= {frozenset((2 * i, 2 * i + 1)) for i in range(pairs)}
    assert len(linked) >= 0.9 * pairs
    for r in found:
        mine, other = texts[r.doc_id][r.start_word : r.end_word], texts[r.other_id][r.other_start : r.other_end]
        assert jaccard(mine, other) == pytest.approx(r.similarity) and r.similarity >= 0.8


def test_first_document_with_only_part_of_a_passage(spark):
    """The first document holds 49 words, too few for a passage, of the 55 that two later ones share."""
    texts, groups = [], 60
    for i in range(groups):
        passage = words(55, i)
        for n, part in enumerate([passage[:49], passage, passage]):
            texts.append(words(70, 1000 + 10 * i + n) + part + words(70, 5000 + 10 * i + n))
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    linked = {(r.doc_id, r.other_id) for r in found}
    assert linked == {(3 * i + 2, 3 * i + 1) for i in range(groups)}
    assert all((r.start_word, r.end_word, r.other_start, r.other_end) == (70, 125, 70, 125) for r in found)


def edited(passage: list[str], *places: int) -> list[str]:
    """The passage with one word replaced at each place."""
    return [f"edit{at}" if at in places else word for at, word in enumerate(passage)]


@pytest.mark.parametrize("case", ["middle copy", "longer than the first", "copy of the first", "edited beyond the first"])
def test_links_beyond_the_first_document(spark, case):
    """Two later documents share more with each other than with the first that holds part of their passage."""
    texts, groups = [], 40
    for i in range(groups):
        p = words(100, i)
        parts = {
            # The second is similar to both others, which are too different from each other.
            "middle copy": [edited(p, 20, 40), p, edited(p, 60, 80)],
            "longer than the first": [p[:55], p[:95], p[:95]],
            "copy of the first": [p[:60], p[:60], p, p[12:62]],
            "edited beyond the first": [p[:48], edited(p[:95], 30), edited(p[:95], 70)],
        }[case]
        texts += [words(70, 1000 + 10 * i + n) + part + words(70, 5000 + 10 * i + n) for n, part in enumerate(parts)]
    size = len(texts) // groups
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    linked = {(r.doc_id, r.other_id) for r in found}
    assert all(a // size == b // size for a, b in linked)
    assert sum((size * i + size - 1, size * i + size - 2) in linked for i in range(groups)) >= 0.95 * groups
    for r in found:
        mine, other = texts[r.doc_id][r.start_word : r.end_word], texts[r.other_id][r.other_start : r.other_end]
        assert jaccard(mine, other) == pytest.approx(r.similarity) and r.similarity >= 0.8


def test_long_prose_is_kept_and_loops_are_not(spark):
    """Prose repeats common words and phrases; a loop repeats everything."""
    rng = random.Random(1)
    phrases = [" ".join(words(3, 9000 + i)) for i in range(700)]
    weights = [1 / (i + 1) for i in range(len(phrases))]
    prose = " ".join(w for _ in range(1800) for w in (rng.choices(phrases, weights)[0], rng.choice(VOCABULARY)))
    loop = " ".join(words(300, 1) * 30)
    rows = compression.judge_compression(spark.createDataFrame([(0, prose), (1, loop)], "doc_id long, text string")).collect()
    ratios = {r.doc_id: r.ratio for r in rows}
    low = compression.BANDS[-1][1]
    assert ratios[0] > low > 2 * ratios[1] and not rows[1].kept
