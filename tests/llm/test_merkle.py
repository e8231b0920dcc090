"""Test Merkle manifests against full reference trees built in pure Python."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from marquee.llm.merkle import MerkleManifest
from marquee.llm.queries import audit_report
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.llm.plain_trees import (
    digest,
    compute_root_from_proof,
    compute_leaf_hash,
    build_merkle_proofs,
)
from tests.rows import collect_records

# Covers a skewed source, sources at and one above the default arity, and two names that sort differently in UTF-16.
SOURCE_SIZES = {
    "hot": 530,
    "full": 16,
    "over": 17,
    None: 3,
    "": 1,
    "Ａ": 2,
    "😀": 1,
} | {f"lone{n}": 1 for n in range(12)}
SOURCES = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
ROWS = [
    (i * 7 % 601, f"Text {i} é", "aa", source, i) for i, source in enumerate(SOURCES)
]
EDGE_CASE_ROWS = [
    (700, None, None, "hot"),
    (701, "", "", "hot", 0),
    (702, generate_text(0, 40_000), "aa", "hot"),
    (-5, "Below zero", "aa", "hot"),
    (None, "No id", "aa", "hot"),
    *[(703, "Repeated", "aa", "hot")] * 70,
    (703, "Tied", "aa", "hot"),
]


def sort_by_leaf_position(proofs: list[dict]) -> list[dict]:
    return sorted(
        proofs, key=lambda row: [step["place"] for step in reversed(row["proof"])]
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(
        create_documents_df(spark, ROWS + EDGE_CASE_ROWS),
        "hash",
        "tree",
        "parent",
        "leaf",
        "proof",
    )


@pytest.fixture(scope="module")
def manifest(docs):
    return MerkleManifest.build(docs)


@pytest.mark.parametrize(("arity", "stride"), [(16, 2), (16, 1), (2, 4), (3, 3)])
def test_proofs_match_reference_tree_for_any_stride(docs, arity, stride):
    actual = MerkleManifest.build(docs, arity, stride)
    expected = build_merkle_proofs(collect_records(docs), arity)
    assert sort_by_leaf_position(
        collect_records(actual.proofs())
    ) == sort_by_leaf_position(expected)
    assert actual.root() == expected[0]["root"]


def test_only_every_second_level_is_stored(manifest):
    n_sources = len(SOURCE_SIZES)
    assert [tier.count() for tier in manifest.tiers] == [
        len(ROWS + EDGE_CASE_ROWS),
        n_sources + 2,
        n_sources,
    ]


def test_reloaded_manifest_returns_proofs_for_requested_ids(
    spark, docs, manifest, tmp_path
):
    manifest.save(str(tmp_path / "manifest"))
    requested_ids = spark.createDataFrame(zip([0, 0, 702, 4242]), "id long")
    actual = collect_records(
        MerkleManifest.load(spark, str(tmp_path / "manifest")).proofs(requested_ids)
    )
    assert sort_by_leaf_position(actual) == sort_by_leaf_position(
        [
            row
            for row in build_merkle_proofs(collect_records(docs))
            if row["doc_id"] in (0, 702)
        ]
    )


def test_audit_flags_only_modified_and_missing_records(docs, manifest):
    changes = {
        "text": expr(
            "CASE WHEN doc_id = 7 OR text = 'Tied' THEN 'Other' WHEN doc_id = 700 THEN '' ELSE text END"
        ),
        "source": expr("if(doc_id <=> 14, 'full', source)"),
    }
    modified_docs = docs.withColumns(changes).where("NOT doc_id <=> 21")
    audited = collect_records(manifest.audit(modified_docs))
    failed = {row["doc_id"]: row for row in audited if not row["verified"]}
    assert (
        len(audited) == len(ROWS + EDGE_CASE_ROWS)
        and sum(not row["verified"] for row in audited) == 5
    )
    assert failed.keys() == {7, 14, 21, 700, 703} and failed[21]["folded_root"] is None
    assert failed[7]["folded_root"] == compute_root_from_proof(
        compute_leaf_hash(collect_records(modified_docs.where("doc_id = 7"))[0]),
        failed[7]["proof"],
    )


def test_single_record_root_equals_leaf_hash(spark):
    single_doc = create_documents_df(spark, ROWS[:1])
    leaf_hash = compute_leaf_hash(collect_records(single_doc)[0])
    hashes = dict.fromkeys(("leaf", "subroot", "root", "folded_root"), leaf_hash)
    assert collect_by_id(audit_report(single_doc, single_doc)) == {
        0: {"doc_id": 0, "proof_sha256": digest(), "verified": True} | hashes
    }


def test_empty_table_has_no_root(spark):
    empty_manifest = MerkleManifest.build(create_documents_df(spark, []))
    assert (
        empty_manifest.root() is None
        and empty_manifest.audit(create_documents_df(spark, ROWS[:1])).collect() == []
    )


def test_build_raises_when_subtree_exceeds_row_size_limit(docs):
    with pytest.raises(ValueError, match="subtree"):
        MerkleManifest.build(docs, stride=4)
