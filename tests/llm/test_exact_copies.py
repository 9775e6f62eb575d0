"""Equal texts against grouping by the text itself."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from lakehour.llm import exact_copies


def texts_of(seed: int) -> list:
    """Made-up texts: long ones that share most of their bytes, copies, odd ones."""
    rng = random.Random(seed)
    base = "".join(rng.choices("abcdefg é\n", k=40_000))
    edited = base[:20_000] + "X" + base[20_001:]
    return [base, edited, base, base + " ", None, "", "short", "short ", "short", "a" * 50_000, "a" * 50_001, base[::-1]]


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(-1 if doc_id is None else doc_id)
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    return sorted(
        (-1 if i is None else i, max(groups[t or ""]), len(groups[t or ""]), digest(t)) for i, t in rows
    )


@pytest.mark.parametrize("bits", [64, 3])
def test_groups_equal_texts(spark, bits):
    """With identifiers of three bits, most stand for several chunks."""
    rows = [*enumerate(texts_of(1)), (None, "short"), (None, "alone"), (3, texts_of(1)[3])]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, kept string, row int")
    identifier = lambda chunk: int(hashlib.md5(chunk).hexdigest(), 16) % 2**bits
    found = exact_copies.copy_groups(frame.repartition(3), identifier).collect()
    number = lambda value: -1 if value is None else value
    got = sorted((number(r.doc_id), number(r.keep_id), r.group_size, r.text_sha256) for r in found)
    assert got == expected(rows)
    assert sum(r.kept for r in found) == len({text or "" for _, text in rows})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_empty_table(spark):
    assert exact_copies.copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_recipes_do_not_depend_on_neighbours():
    texts = [t for t in texts_of(2) if t]
    alone = [exact_copies.recipes(pa.array([t])).to_pylist()[0] for t in texts]
    for seed in range(5):
        order = random.Random(seed).sample(range(len(texts)), len(texts))
        together = exact_copies.recipes(pa.array([texts[i] for i in order])).to_pylist()
        assert together == [alone[i] for i in order]


def test_chunks_follow_content():
    """An inserted character changes the chunks around it and leaves the others alone."""
    base = "".join(random.Random(3).choices("abcdefgh ", k=200_000))
    before, after = exact_copies.recipes(pa.array([base, base[:90_000] + "!" + base[90_000:]])).to_pylist()
    shared = {c["id"] for c in before} & {c["id"] for c in after}
    assert len(before) > 50 and len(shared) > len(before) - 4


def test_chunk_ends_cover_texts():
    data = np.frombuffer(b"".join((t or "").encode() for t in texts_of(4)), np.uint8)
    edges = np.cumsum([0, *[len((t or "").encode()) for t in texts_of(4)]])
    ends = exact_copies.chunk_ends(data, edges)
    assert set(edges[1:]) - {0} <= set(ends) and (np.diff(ends, prepend=0) > 0).all()
    assert np.diff(ends, prepend=0).max() <= exact_copies.LONGEST_CHUNK
