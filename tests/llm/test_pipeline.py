"""Test the corpus pipeline end to end and stage by stage."""

from __future__ import annotations

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marquee.llm.queries import WORD_VOCABULARY, vocabulary_file
from marquee.runtime import checkpoint
from tests.llm.corpus import create_documents_df, generate_text, with_clashing_columns
from tests.rows import collect_records

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, generate_text(3, 200)),
    (3, generate_text(3, 200)),
    (None, generate_text(4, 200)),
    (5, generate_text(5, 30_000)),
]
EXPECTED_RETAINED_IDS = {
    "quality_classifier": [3, 3, None, 5],
    "language_id": [3, 3, None, 5],
    "line_dedup": [1, 2, 3, 3, None, 5],
    "jaccard_join": [1, 2, 3, 5],
    "sequence_packing": [1, 2, 3, 3, None, 5],
}


def test_pipeline_filters_deduplicates_and_packs_documents(
    spark, odd_corpus_dir, tmp_path
):
    corpus_pipeline.main([odd_corpus_dir, f"{tmp_path}/sequences"])
    token_counts = Counter()
    for sequence in collect_records(spark.read.parquet(f"{tmp_path}/sequences")):
        token_counts.update(dict(zip(sequence["doc_ids"], sequence["lengths"])))
    tokenizer = Tokenizer.from_file(str(vocabulary_file(WORD_VOCABULARY)))
    assert token_counts.keys() == {*range(60), 72}
    assert (
        token_counts[1]
        == len(tokenizer.encode(generate_text(1, 150), add_special_tokens=False)) + 1
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=EXPECTED_RETAINED_IDS
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_corpus_dir, name, stage
):
    docs = with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_ROWS),
        "score",
        "predicted",
        "rejected",
        "n_lines",
        "piece",
    )
    result = stage(spark, docs, odd_corpus_dir)
    assert Counter(
        row["doc_id"] for row in collect_records(result) if not row.get("piece")
    ) == Counter(EXPECTED_RETAINED_IDS[name])
    assert (
        name == "sequence_packing"
        or result.dtypes == create_documents_df(spark, []).dtypes
    )
    assert stage(spark, create_documents_df(spark, []), odd_corpus_dir).collect() == []


def test_keeps_one_of_five_duplicate_articles_on_small_host(spark, odd_corpus_dir):
    rows = [
        (i, generate_text(i if i >= 5 else "article", 150), "aa", "small")
        for i in range(100)
    ]
    docs = create_documents_df(spark, rows)
    for _, stage in corpus_pipeline.STAGES[2:]:
        docs = checkpoint(stage(spark, docs, odd_corpus_dir))
    assert sorted(row["doc_id"] for row in collect_records(docs)) == [0, *range(5, 100)]


def test_stages_handle_ties_and_threshold_boundaries(spark, odd_corpus_dir):
    def run_stage(stage, *rows: tuple) -> list[dict]:
        return sorted(
            collect_records(
                stage(spark, create_documents_df(spark, rows), odd_corpus_dir)
            ),
            key=lambda row: row["doc_id"],
        )

    # No dictionary contains Greek, so the compressed size is the same for every language.
    assert [
        row["doc_id"]
        for row in run_stage(
            corpus_pipeline.keep_clear_language, (1, "ω"), (2, generate_text(2, 50))
        )
    ] == [2]

    pages = [
        (i, f"page {i}" + "\nfive" * (i < 5) + "\nsix" * (i < 6)) for i in range(250)
    ]
    assert (
        run_stage(corpus_pipeline.remove_boilerplate, *pages)[0]["text"]
        == "page 0\nfive"
    )

    # Nested sets of 100, 80 and 63 shingles: Jaccard similarity is exactly 0.8 for the first two, lower for the last two.
    nested = [
        (i, " ".join(map(str, range(size + 4)))) for i, size in enumerate((100, 80, 63))
    ]
    assert [
        row["doc_id"]
        for row in run_stage(corpus_pipeline.remove_near_duplicates, *nested)
    ] == [0, 2]

    assert [
        row["offset"]
        for row in run_stage(corpus_pipeline.pack_sequences, (2, "a"), (1, "b"))
    ] == [0, 2]
