"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the standard tables, which are
used to train the two classifiers. All stages except the last return only the columns of ``documents``.
Empty input produces empty output. Documents are never dropped for a null ``lang``, ``source`` or ``n_chars``.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT`` to write one row per training sequence.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from marquee.llm import queries
from marquee.llm.jaccard_join import drop_near_duplicates
from marquee.llm.line_dedup import drop_boilerplate_lines
from marquee.llm.packing import assemble_sequences, pack_documents
from marquee.runtime import build_session, scratch_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words.

    Texts are not truncated, the score threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    return (
        queries.fitted_quality_classifier(spark, sf_dir)
        .score(docs)
        .where("predicted = 1")
        .select(*COLUMNS)
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or an ambiguous language prediction, such as a tie.

    A null ``lang`` is filled with the prediction. Texts are not truncated, and duplicate rows are kept or dropped
    together.
    """
    accepted_df = (
        queries.fitted_language_identifier(spark, sf_dir)
        .identify(docs)
        .where(~col("rejected"))
    )
    return accepted_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, recompute ``n_chars``, and drop boilerplate-only documents.

    Duplicate pages and rows are counted once and all retained, so that the next stage can keep one of them. Null and
    empty texts are also retained, as are lines exactly at the ratio threshold. Texts are not truncated.
    """
    cleaned_df = drop_boilerplate_lines(
        docs.select(*COLUMNS), host="source", copies_once=True
    )
    only_boilerplate = (col("n_dropped_lines") > 0) & ~col("text").rlike(r"\S")
    return (
        cleaned_df.where(~only_boilerplate)
        .withColumn("n_chars", length("text").cast("long"))
        .select(*COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by the Jaccard similarity of their five-word shingles, keeping the lowest id.

    The 0.8 threshold is inclusive, and texts are not truncated. Duplicate rows collapse to one, rows with a null id
    are dropped, and all documents with null text or no words are retained.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), width=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    Null text is treated as empty, and long texts are split into full-length chunks plus a remainder. Duplicate rows
    are packed separately, and ties in chunk length are broken by ascending id.
    """
    vocabulary = queries.vocabulary_file(queries.WORD_VOCABULARY)
    return pack_documents(
        docs, vocabulary, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT, by_word=True
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_clear_language),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    """Write the training sequences of a folder of tables as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
