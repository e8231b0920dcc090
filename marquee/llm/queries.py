"""Queries that run each corpus operator on the standard tables, given a Spark session and a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding). Vocabularies are read from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    flatten,
    length,
    lit,
    sha2,
)

from marquee.llm.byte_bpe import ByteBpe
from marquee.llm.embedding_dedup import find_embedding_duplicates
from marquee.llm.jaccard_join import jaccard_components
from marquee.llm.language import LanguageIdentifier
from marquee.llm.licenses import scan_licenses
from marquee.llm.line_dedup import drop_boilerplate_lines
from marquee.llm.merkle import MerkleManifest, combine_hashes
from marquee.llm.packing import pack_pieces, estimate_shard_count, tokenize_into_pieces
from marquee.llm.prefix_trie import PrefixTrie
from marquee.llm.quality_classifier import QualityClassifier
from marquee.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    with_text_statistics,
)
from marquee.llm.sharding import shard_records, rendezvous_shard
from marquee.llm.toxicity import ToxicityScorer
from marquee.runtime import checkpoint

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard Parquet tables from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a file's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, using the CRC32 of its ID so other systems can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def fitted_language_identifier(
    spark: SparkSession, data_dir: str
) -> LanguageIdentifier:
    """Fit a dictionary-based language identifier, holding out fold 1 of 3."""
    return LanguageIdentifier.fit(
        read_table(spark, data_dir, "documents").where(~in_fold(3, 1))
    )


def fitted_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier, holding out the labels in fold 0 of 5."""
    train_labels = read_table(spark, data_dir, "labels").where(~in_fold(5, 0))
    return QualityClassifier.fit(read_table(spark, data_dir, "documents"), train_labels)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in more than 2% of a source's documents."""
    cleaned_df = drop_boilerplate_lines(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and their most restrictive category."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("licenses", " ").alias("licenses"),
        "license_category",
        array_join("unmatched_sentences", " ").alias("unmatched_sentences"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Documents marked ``held_out`` are excluded from training."""
    predictions_df = fitted_language_identifier(spark, data_dir).identify(
        read_table(spark, data_dir, "documents")
    )
    return predictions_df.select(
        "doc_id",
        in_fold(3, 1).alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "rejected",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents, linking pairs with three-word shingle Jaccard similarity >= 0.9."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each piece's position and a checksum of its token IDs."""
    docs = read_table(spark, data_dir, "documents")
    vocab_path = vocabulary_file(WORD_VOCABULARY, tokenizer_dir)
    pieces_df = tokenize_into_pieces(
        docs, vocab_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    checksums_df = pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(
        checksums_df, SEQUENCE_TOKENS, estimate_shard_count(docs, SEQUENCE_TOKENS)
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of documents marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    scored_df = ToxicityScorer.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    ).score(docs)
    n_clauses = array_size("clauses").alias("n_clauses")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        n_clauses,
        "clause_weight",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and apply the quality rules calibrated for its language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    stats_df = checkpoint(with_text_statistics(docs).drop("text"))
    evaluated_df = apply_cutoffs(
        stats_df, calibrate_cutoffs(stats_df, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = array_join("failed_rules", " ").alias("failed_rules")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings using a cosine similarity threshold of 0.95."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels of documents marked ``held_out`` are excluded from training."""
    scored_df = fitted_quality_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored_df.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted"
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    tokenizer = ByteBpe.from_file(vocabulary_file(BYTE_VOCABULARY, tokenizer_dir))
    return tokenizer.decode(
        tokenizer.encode(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, and report which shard it would map to with nine."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    checksums_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = shard_records(checksums_df.withColumn("law", lit("key")), NUM_SHARDS)
    return sharded_df.withColumn(
        "grown_shard", rendezvous_shard("doc_id", NUM_SHARDS + 1)
    )


def audit_report(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Verify each document in ``replica`` against the Merkle manifest of ``original``, including a proof digest."""
    audited_df = MerkleManifest.build(original).audit(replica)
    proof_digest = combine_hashes(flatten("proof.siblings")).alias("proof_sha256")
    return audited_df.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return each node of the conversation prefix trie, with a digest of the list of conversations ending there."""
    count_cols = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes_df = PrefixTrie.build(turns, conv_ids).with_end_digests()
    return nodes_df.select(
        "conv_id", "depth", "parent_conv_id", *count_cols, "ends_sha256"
    )
