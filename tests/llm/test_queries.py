"""The operators applied to stored tables: columns, held-out splits and digests, with odd rows.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from lakehour.llm import queries
from tests.llm.test_text_operators import ODD, prose, slow_measures, slow_spans

KEY = "AKIA" + "Q7Z" * 5
TEXTS = [*ODD, *(prose(80, i) for i in range(20)), f"é token = '{'0f3a' * 10}' and {KEY}", f"{'ab12' * 8} {KEY} password: short"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "web" if i % 3 else None) for i, t in enumerate(TEXTS)] + [(None, TEXTS[10], "web")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    return path


def remainder(doc_id, parts):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % parts == 2


def test_secret_strings(spark, folder):
    names = ("assign", "access", "hex")
    rows = queries.secret_strings(spark, folder).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        want = slow_spans(TEXTS[10 if r.doc_id is None else r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == n for _, k, _ in want) for n in range(3))
        listed = [f"{names[k]}:{start}:{end}" for start, k, end in want]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) | {""}


def test_language_model_scores(spark, folder):
    rows = queries.language_model_scores(spark, folder).collect()
    assert len(rows) == len(TEXTS) + 1 and all(r.score < 0 for r in rows)
    assert [r.held_out for r in rows] == [remainder(r.doc_id, 7) for r in rows]
    trained = [t for i, t in enumerate(TEXTS) if not remainder(i, 7)] + [TEXTS[10]]
    assert {r.train_tokens for r in rows} == {sum(len((t or "").encode().split()) + 1 for t in trained)}


def test_compression_rules(spark, folder):
    for r in queries.compression_rules(spark, folder).where("doc_id is not null").collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == slow_measures(TEXTS[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_equal_texts(spark, folder):
    rows = {r.doc_id: r for r in queries.equal_texts(spark, folder).where("doc_id is not null").collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert rows[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert rows[6].keep_id == 7 and rows[7].kept and not rows[6].kept and rows[6].group_size == 2


def test_every_document_gets_a_row(spark, folder):
    for query in (queries.near_duplicate_documents, queries.source_mix):
        found = query(spark, folder).select(F.count("*").alias("n"), F.count_distinct("doc_id").alias("ids")).first()
        assert (found.n, found.ids) == (len(TEXTS) + 1, len(TEXTS))
