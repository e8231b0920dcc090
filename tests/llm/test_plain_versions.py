"""Test corpus queries against per-document Python reference implementations and check for label leakage."""

from __future__ import annotations

import re
import struct
from collections import Counter, defaultdict
from hashlib import sha256
from math import ceil, comb, log2
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from marquee.llm import language, line_dedup, quality_classifier, quality_rules, queries
from marquee.llm.byte_bpe import ByteBpe
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_by_id
from tests.rows import collect_records, values


def assign_fold(doc_id: int, folds: int) -> int:
    return crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def docs(spark, odd_corpus_dir) -> dict[int, dict]:
    return collect_by_id(queries.read_table(spark, odd_corpus_dir, "documents"))


@pytest.mark.parametrize("broadcast", [0, line_dedup.BROADCAST_LINES])
def test_line_dedup(spark, odd_corpus_dir, docs, monkeypatch, broadcast):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", broadcast)
    lines = {
        doc_id: doc["text"].split("\n")
        for doc_id, doc in docs.items()
        if doc["text"] is not None
    }
    page_counts = Counter(doc["source"] for doc in docs.values())
    doc_freq = Counter(
        (docs[doc_id]["source"], line)
        for doc_id in lines
        for line in {*map(str.strip, lines[doc_id])} - {""}
    )
    boilerplate = {
        (site, line)
        for (site, line), count in doc_freq.items()
        if count >= 5 and 50 * count > page_counts[site]
    }
    retained = {
        doc_id: [
            line
            for line in lines[doc_id]
            if (docs[doc_id]["source"], line.strip()) not in boilerplate
        ]
        for doc_id in lines
    }
    expected = [
        (doc_id, "\n".join(retained[doc_id]) if doc_id in retained else None)
        for doc_id in sorted(docs)
    ]
    assert (
        boilerplate
        and values(queries.line_dedup(spark, odd_corpus_dir), "doc_id", "text")
        == expected
    )


def test_language_id(spark, odd_corpus_dir, docs):
    dictionaries = queries.fitted_language_identifier(
        spark, odd_corpus_dir
    ).dictionaries
    words = {
        doc_id: re.findall(r"[^\W\d_]+", (doc["text"] or "").lower())
        for doc_id, doc in docs.items()
    }
    for lang, dictionary in dictionaries.items():
        train_ids = [
            doc_id
            for doc_id, doc in docs.items()
            if doc["lang"] == lang and assign_fold(doc_id, 3) != 1
        ]
        doc_freq, entries = (
            Counter(word for doc_id in train_ids for word in set(words[doc_id])),
            dictionary.decode().split(),
        )
        assert sorted(entries) == sorted(doc_freq) and [
            doc_freq[word] for word in entries
        ] == sorted(doc_freq.values())

    def get_compressed_size(text: bytes, dictionary: bytes) -> int:
        compress = language._make_compressor(dictionary).compress
        padding = b" " * 32
        sizes = (
            len(compress(padding + text[start : start + 4096] + b" "))
            for start in range(0, len(text), 4096)
        )
        return sum(max(size - len(compress(padding)), 1) for size in sizes)

    for doc_id, row in collect_by_id(
        queries.language_id(spark, odd_corpus_dir)
    ).items():
        sizes = {
            lang: get_compressed_size(" ".join(words[doc_id]).encode(), dictionary)
            for lang, dictionary in dictionaries.items()
        }
        margin = 1 - min(sizes.values()) / max(sizes.values()) if words[doc_id] else 0
        assert row["lang_pred"] == (
            min(sizes, key=sizes.get) if words[doc_id] else "und"
        )
        assert (row["score"], row["held_out"]) == (
            pytest.approx(margin / (margin + 0.01)),
            assign_fold(doc_id, 3) == 1,
        )


def test_quality_classifier(spark, odd_corpus_dir, docs):
    labels = collect_by_id(
        queries.read_table(spark, odd_corpus_dir, "labels").dropna(subset="quality")
    )
    texts = {doc_id: pa.array([doc["text"] or ""]) for doc_id, doc in docs.items()}
    shapes = quality_classifier._build_shape_table()
    term_vectors = {
        doc_id: quality_classifier.term_vectors(text, shapes)[0]
        for doc_id, text in texts.items()
    }
    train_ids = [
        doc_id for doc_id in docs if doc_id in labels and assign_fold(doc_id, 5) != 0
    ]
    train_matrix = np.array([term_vectors[doc_id] for doc_id in train_ids])
    idf = np.log((1 + len(train_matrix)) / (1 + (train_matrix > 0).sum(axis=0))) + 1
    components = np.linalg.svd(
        [row / np.linalg.norm(row) for row in train_matrix * idf], full_matrices=False
    )[2][:48]
    latent = {
        doc_id: components @ (vector * idf)
        for doc_id, vector in term_vectors.items()
        if vector.any()
    }
    unit_vectors = {
        doc_id: vector / np.linalg.norm(vector) for doc_id, vector in latent.items()
    }

    def compute_knn_score(doc_id: int) -> float:
        nearest = sorted(
            (unit_vectors[doc_id] @ unit_vectors[train_id], labels[train_id]["quality"])
            for train_id in train_ids
        )[-15:]
        return sum(cosine**16 * label for cosine, label in nearest) / sum(
            cosine**16 for cosine, _ in nearest
        )

    for doc_id, row in collect_by_id(
        queries.quality_classifier(spark, odd_corpus_dir)
    ).items():
        assert row["score"] == pytest.approx(
            compute_knn_score(doc_id) if doc_id in unit_vectors else 0, abs=1e-4
        )
        assert (row["predicted"], row["held_out"]) == (
            row["score"] >= 0.3,
            assign_fold(doc_id, 5) == 0,
        )


def test_quality_rules(spark, medium_dir):
    stats = collect_by_id(
        quality_rules.with_text_statistics(
            queries.read_table(spark, medium_dir, "documents")
        )
    )
    labels = {
        doc_id: row["quality"]
        for doc_id, row in collect_by_id(
            queries.read_table(spark, medium_dir, "labels")
        ).items()
    }
    ratios = {
        doc_id: {
            rule: row[numerator] / row[denominator]
            for rule, (numerator, denominator) in quality_rules.RULES.items()
        }
        for doc_id, row in stats.items()
        if not row["base_failed"]
    }
    train_ids = {
        doc_id
        for doc_id in ratios
        if doc_id in labels and xxh64_intdigest(struct.pack("<q", doc_id), 42) % 4 == 0
    }

    candidate_cutoffs = {}
    for rule in quality_rules.RULES:
        bin_by_id = {
            doc_id: ceil(8 * log2(max(ratios[doc_id][rule], 2**-8)))
            for doc_id in train_ids
        }
        bins = sorted(set(bin_by_id.values()))
        gains = [
            (
                sum(
                    1 - 26 * labels[doc_id]
                    for doc_id in train_ids
                    if bin_by_id[doc_id] >= upper
                ),
                2 ** ((upper - 1 + lower) / 16),
            )
            for lower, upper in zip(bins, bins[1:])
        ]
        candidate_cutoffs |= {
            rule: cutoff for gain, cutoff in sorted(gains)[-1:] if gain > 0
        }

    def fails_any_rule(doc_id: int, slack: float) -> bool:
        return any(
            ratios[doc_id][rule] > cutoff * slack
            for rule, cutoff in candidate_cutoffs.items()
        )

    def compute_p_value(doc_ids: list[int], slack: float) -> float:
        n_rejected = sum(fails_any_rule(doc_id, slack) for doc_id in doc_ids)
        return sum(
            comb(len(doc_ids), k) * 0.05**k * 0.95 ** (len(doc_ids) - k)
            for k in range(n_rejected + 1)
        )

    holdouts = defaultdict(list)
    for doc_id in ratios.keys() - train_ids:
        if labels.get(doc_id) == 1:
            holdouts[stats[doc_id]["lang"]].append(doc_id)
    validated_slack = {
        lang: slack
        for lang, doc_ids in holdouts.items()
        for slack in reversed(quality_rules.SLACK_FACTORS)
        if compute_p_value(doc_ids, slack) <= 0.05 / len(holdouts)
    }
    retained_ids = {
        doc_id
        for doc_id in ratios
        if not fails_any_rule(
            doc_id, validated_slack.get(stats[doc_id]["lang"], np.inf)
        )
    }
    assert retained_ids != ratios.keys()
    assert {
        row["doc_id"]
        for row in collect_records(queries.quality_rules(spark, medium_dir))
        if row["kept"]
    } == retained_ids


def test_sequence_packing_checksums(spark, odd_corpus_dir, docs):
    tokenizer = Tokenizer.from_file(
        str(queries.vocabulary_file(queries.WORD_VOCABULARY))
    )
    expected = []
    for doc_id, doc in sorted(docs.items()):
        ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        expected += [
            (doc_id, start, crc32(ids[start : start + 4096]))
            for start in range(0, len(ids), 4096)
        ]
    assert (
        values(
            queries.sequence_packing(spark, odd_corpus_dir),
            "doc_id",
            "start",
            "ids_crc32",
        )
        == expected
    )


def test_byte_bpe_encoded_and_decoded_digests(spark, odd_corpus_dir, docs):
    codec = ByteBpe.from_file(queries.vocabulary_file(queries.BYTE_VOCABULARY))
    encoded = collect_by_id(
        codec.encode(queries.read_table(spark, odd_corpus_dir, "documents"))
    )
    for doc_id, row in collect_by_id(queries.byte_bpe(spark, odd_corpus_dir)).items():
        ids, text = encoded[doc_id]["ids"], docs[doc_id]["text"] or ""
        digests = [
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        ]
        assert [row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]] == [
            len(ids),
            *digests,
        ]


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [
        (queries.language_id, 3, 1),
        (queries.toxicity, 3, 1),
        (queries.quality_classifier, 5, 0),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, small_dir, tmp_path, query, folds, fold
):
    held_out = queries.in_fold(folds, fold)
    changes = {
        "documents": {"lang": lit("xx")},
        "labels": {name: 1 - col(name) for name in ("quality", "toxic")},
    }
    for table, columns in changes.items():
        flipped = {
            name: when(held_out, value).otherwise(col(name))
            for name, value in columns.items()
        }
        queries.read_table(spark, small_dir, table).withColumns(flipped).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    result = query(spark, small_dir)
    assert_same_rows(query(spark, str(tmp_path)), result)
    assert all(
        is_held_out == (assign_fold(doc_id, folds) == fold)
        for doc_id, is_held_out in values(result, "doc_id", "held_out")
    )
