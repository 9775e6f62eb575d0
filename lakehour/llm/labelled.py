"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[pa.Array, list[int]]:
    """Texts and 0/1 labels of at most ``per_class`` labelled documents of each class.

    The documents with the smallest hash of their id are taken, so the sample is the same on
    every run. Rows without a label are left out; a null text is an empty one.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    known = known.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    ids = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        ids = part if ids is None else ids.union(part)
    rows = documents.select("doc_id", "text").join(ids, "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id")
    table = rows.select(F.coalesce("text", F.lit("")).alias("text"), "label").toArrow().combine_chunks()
    texts = table["text"]
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return texts, table["label"].to_pylist()
