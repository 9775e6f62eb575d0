"""The corpus pipeline, stage by stage and as a whole, with nulls, repeated rows and empty tables.

All texts, insults and credentials here are made up for the tests.
"""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import prose

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = range(200)
INSULTED = range(200, 300)
ITEM = prose(30, 9001)
NO_WORDS = {400, 401, 402}


def insulted(number: int) -> str:
    return f"{prose(40, number)} you {('blorkhead', 'snivgrub')[number % 2]} {prose(40, 500 + number)}"


TEXTS = {
    **{i: prose(80, i) for i in CLEAN},
    **{i: insulted(i) for i in INSULTED},
    310: prose(80, 0),
    311: prose(80, 1).upper(),
    320: f"{prose(60, 320)} {ITEM} {prose(60, 321)}",
    330: f"{prose(60, 330)} AKIA{'Q7Z' * 5} {prose(20, 331)}",
    400: None,
    401: "",
    402: " \n\t",
}


def documents(spark, texts):
    rows = [(i, t, "en", ("web", "books", None)[(i or 0) % 3], len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables in which the last tenth of the insults carries no label."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [*TEXTS.items(), (None, prose(80, 7001)), (None, prose(80, 7002)), (5, TEXTS[5])]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i in INSULTED)) for i in [*CLEAN, *INSULTED[:90]]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(0, ITEM), (1, None), (2, ""), (2, ITEM)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def apply(spark, name, folder, texts):
    """Sorted ids that a stage keeps of ``texts``; all stages but the last keep the columns of documents."""
    docs = documents(spark, texts)
    kept = STAGES[name](spark, docs, folder)
    assert set(docs.columns) <= set(kept.columns)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert kept.columns == docs.columns
    assert STAGES[name](spark, docs.limit(0), folder).count() == 0
    return sorted((r.doc_id for r in kept.collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go(spark, folder):
    texts = [*((i, TEXTS[i]) for i in [*CLEAN[:50], *INSULTED[90:], *NO_WORDS]), (None, prose(80, 7001)), (5, TEXTS[5])]
    assert apply(spark, "toxicity", folder, texts) == sorted([*CLEAN[:50], 5, *NO_WORDS]) + [None]


def test_one_of_each_group_of_copies_stays(spark, folder):
    texts = [*((i, TEXTS[i]) for i in [0, 1, 2, 310, 311, *NO_WORDS]), (None, prose(80, 7001)), (None, prose(80, 7002)), (2, TEXTS[2])]
    assert apply(spark, "near duplicates", folder, texts) == [0, 1, 2, 400, None, None]


def test_documents_with_benchmark_items_go(spark, folder):
    texts = [*((i, TEXTS[i]) for i in [0, 1, 320, *NO_WORDS]), (None, TEXTS[320]), (None, TEXTS[2]), (1, TEXTS[1])]
    assert apply(spark, "benchmark decontamination", folder, texts) == [0, 1, 1, *sorted(NO_WORDS), None]


def test_documents_with_credentials_go(spark, folder):
    texts = [*((i, TEXTS[i]) for i in [0, 1, 330, *NO_WORDS]), (None, TEXTS[330]), (None, TEXTS[2]), (1, TEXTS[1])]
    assert apply(spark, "secrets", folder, texts) == [0, 1, 1, *sorted(NO_WORDS), None]


def test_the_mix_keeps_every_document(spark, folder):
    texts = [*((i, TEXTS[i]) for i in [*CLEAN[:30], *NO_WORDS]), (None, TEXTS[2]), (1, TEXTS[1])]
    assert apply(spark, "source mix", folder, texts) == sorted([*CLEAN[:30], 1, *NO_WORDS]) + [None]


def test_whole_pipeline(spark, folder):
    kept = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    assert sorted(i for i in kept if i is not None) == [*CLEAN, 400]
    assert kept.count(None) == 2


def test_pipeline_over_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
