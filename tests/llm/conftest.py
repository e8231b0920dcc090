"""Shared table fixtures for the corpus tests."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import LABELS_SCHEMA, create_documents_df, generate_text


def _write(
    spark: SparkSession,
    data_dir: Path,
    docs: list[tuple],
    labels: list[tuple],
    vectors: list[tuple],
) -> str:
    create_documents_df(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return _write(spark, tmp_path_factory.mktemp("no-corpus"), [], [], [])


@pytest.fixture(scope="session")
def odd_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write a synthetic corpus: IDs 0-59 are clean, 60-69 are low quality, the rest are duplicates and edge cases."""
    footer = "\n" + generate_text("footer", 8).replace("\n", " ")
    docs = [
        (i, generate_text(i, 150, lang) + footer * (i % 2), lang, "s")
        for i, lang in enumerate(["bb", "aa"] * 30)
    ]
    docs += [
        (i, generate_text(i, 80).replace(" ", "### "), "aa", "s") for i in range(60, 70)
    ]
    docs += [
        (70, docs[1][1], "aa", "s"),
        (71, docs[2][1] + " gel", "bb", "s"),
        (72, generate_text(72, 9000), None, None),
        (73, None, "aa", "s"),
        (74, "", None, "s"),
        (75, " \n\t", "aa", None),
        (76, "12345 678", "aa", "s"),
    ]
    labels = [(i, int(i < 60), None) for i in range(70)] + [(73, None, 1), (999, 1, 0)]
    return _write(spark, tmp_path_factory.mktemp("odd-corpus"), docs, labels, [])
