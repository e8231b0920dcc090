"""Test the k-NN quality classifier. Low-quality examples are generated by corrupting synthetic text."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm.quality_classifier import QualityClassifier, knn_vote
from tests.llm.corpus import (
    LABELS_SCHEMA,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def example(number: int) -> tuple[int, str]:
    """Return a (doc_id, text) row, corrupting the text in one of three ways if `number` is odd."""
    text = generate_text(number, 30 + number)
    corrupted = {
        1: text.replace(" ", "$$$ "),
        3: text.upper().replace(" ", "!! "),
        5: f"{text.split()[0]} " * number,
    }
    return number, corrupted.get(number % 6, text)


@pytest.fixture(scope="module")
def classifier(spark):
    docs = create_documents_df(
        spark,
        [*map(example, range(60, 300)), example(60), (300, None), (None, "no id")],
    )
    label_rows = [(i, 1 - i % 2, None) for i in range(60, 301)] + [
        (60, 1, 0),
        (61, None, 0),
        (None, 1, 0),
    ]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    return QualityClassifier.fit(
        with_clashing_columns(docs, "quality"), labels, max_examples=200
    )


def test_classifies_unseen_texts_with_bounded_model_size(spark, classifier):
    assert classifier.examples.shape == (200, 48)
    actual = collect_by_id(
        classifier.score(create_documents_df(spark, map(example, range(20, 60))))
    )
    assert all(row["predicted"] == 1 - doc_id % 2 for doc_id, row in actual.items())


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, classifier):
    long_text = generate_text(0, 80_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, long_text[:9000] + long_text.replace(" ", "$$$ ")),
        (None, long_text[:900]),
    ]
    actual = collect_by_id(
        classifier.score(
            with_clashing_columns(
                create_documents_df(spark, rows + rows[3:4]), "score", "predicted"
            )
        )
    )
    assert [actual[i]["score"] for i in (1, 2, 3)] == [0, 0, 0]
    assert [actual[i]["predicted"] for i in (4, 5, None)] == [1, 0, 1]


def test_rejects_only_empty_texts_without_training_examples(spark):
    docs = create_documents_df(spark, [(1, "words"), (2, "")])
    actual = collect_by_id(
        QualityClassifier.fit(docs, spark.createDataFrame([], LABELS_SCHEMA)).score(
            docs
        )
    )
    assert (actual[1]["score"], actual[2]["score"]) == (0.5, 0)


def test_knn_vote_weights_by_similarity_and_includes_ties():
    cosines = np.array(
        [[0.8, 0.4, 0.1, 0.0], [0.9, 0.3, 0.3, 0.3], [-0.5, 0.0, -0.1, -0.9]]
    )
    assert knn_vote(
        cosines, np.array([1, 0, 1, 0]), neighbours=2, sharpness=1
    ) == pytest.approx([2 / 3, 2 / 3, 0])
