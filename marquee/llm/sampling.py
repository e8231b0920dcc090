"""Deterministic, bounded-size samples for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from marquee.llm.frames import sanitize_text


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring values other than 0 and 1 and resolving conflicts to 1."""
    parsed_df = labels.select("doc_id", col(label_col).try_cast("int").alias("label"))
    valid_df = parsed_df.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` labelled documents, returning ``doc_id``, ``label`` and the full ``text``.

    IDs are sampled by hash and broadcast first, so the corpus is scanned but only the sample is shuffled.
    """
    sampled_labels = (
        binary_labels(labels, label_col)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(
        F.max(sanitize_text()).alias("text")
    )
