"""Test rendezvous sharding against a Python reference, and which records move on resharding."""

from __future__ import annotations

from collections import defaultdict
from math import log
from zlib import crc32

import pytest
from xxhash import xxh64_intdigest

from marquee.llm import queries
from marquee.llm.sharding import (
    assign_shards,
    moved_records,
    shard_records,
    write_shards,
)
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.rows import collect_records, values

WEIGHTS = {0: 1.0, 1: 3.0, 5: 0.5, 9: 0.0, 12: 1.5}
SPARK_SEED = 42


def select_shard(key: object, weights: dict[int, float]) -> int:
    seed = SPARK_SEED if key is None else xxh64_intdigest(str(key).encode(), SPARK_SEED)

    def compute_score(shard: int) -> float:
        return (
            -log(
                ((xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12) + 0.5)
                / 2**52
            )
            / weights[shard]
        )

    return min((shard for shard in weights if weights[shard]), key=compute_score)


def ids_by_shard(sharded_rows: list[dict]) -> dict[int, list]:
    """Return each shard's document IDs in slot order, asserting that slots are consecutive from 0."""
    shards = defaultdict(list)
    for row in sorted(sharded_rows, key=lambda row: row["slot"]):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row["doc_id"])
    return shards


@pytest.fixture(scope="module")
def many(spark):
    return spark.range(60_000).toDF("doc_id")


def test_edge_case_rows_are_sharded_by_key_with_unique_slots(spark):
    rows = [(i, "text") for i in range(-5, 200)] + [
        (300, None),
        (301, ""),
        (2**62, generate_text(0, 40_000)),
    ]
    rows += [(7, "text")] * 100 + [(None, "one"), (None, "other")]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "SHARD", "slot", "row", "number", "_slice"
    )
    sharded_rows = collect_records(shard_records(docs_df, WEIGHTS))
    assert sorted(
        (str(row["doc_id"]), str(row["text"])) for row in sharded_rows
    ) == sorted((str(i), str(t)) for i, t in rows)
    assert all(
        row["shard"] == select_shard(row["doc_id"], WEIGHTS) for row in sharded_rows
    )
    assert all(
        row["a.b"] == row["row"] == row["_slice"] == "mine" and "SHARD" not in row
        for row in sharded_rows
    )
    hot_shard_doc_ids = ids_by_shard(sharded_rows)[select_shard(7, WEIGHTS)]
    assert hot_shard_doc_ids[hot_shard_doc_ids.index(7) :][:101] == [7] * 101


def test_shard_sizes_are_proportional_to_weights(many):
    sizes = dict(assign_shards(many, WEIGHTS).groupBy("shard").count().collect())
    assert sizes == pytest.approx(
        {shard: 10_000 * weight for shard, weight in WEIGHTS.items() if weight},
        rel=0.04,
    )


@pytest.mark.parametrize(
    ("after", "end", "shard", "share"),
    [
        (WEIGHTS | {20: 2.0}, "to_shard", 20, 2 / 8),
        (WEIGHTS | {0: 2.0}, "to_shard", 0, 2 / 7 - 1 / 6),
        (WEIGHTS | {12: 0.0}, "from_shard", 12, 1.5 / 6),
    ],
)
def test_resharding_moves_minimal_fraction_of_records(many, after, end, shard, share):
    moved_counts = dict(
        moved_records(many, WEIGHTS, after).groupBy(end).count().collect()
    )
    assert moved_counts == pytest.approx({shard: 60_000 * share}, rel=0.04)


def test_sharding_is_independent_of_key_type_and_partitioning(many):
    subset_df = many.where("doc_id < 500")
    string_key_df = shard_records(
        subset_df.selectExpr("string(doc_id) AS doc_id").repartition(7), 4
    )
    long_key_df = string_key_df.withColumn("doc_id", string_key_df.doc_id.cast("long"))
    assert values(long_key_df, *string_key_df.columns) == values(
        shard_records(subset_df, 4), *string_key_df.columns
    )


def test_write_shards_writes_each_record_once(spark, many, tmp_path):
    write_shards(many.where("doc_id < 500"), str(tmp_path / "shards"), WEIGHTS)
    written_rows = values(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard"
    )
    assert written_rows == [(key, select_shard(key, WEIGHTS)) for key in range(500)]


@pytest.mark.parametrize(
    "shards", [0, {}, {0: 0.0}, {0: -1.0, 1: 2.0}, {0: float("nan")}, {0: float("inf")}]
)
def test_rejects_invalid_weights(many, shards):
    with pytest.raises(ValueError, match="weights"):
        assign_shards(many, shards)


def test_sharding_query_checksums_full_text_and_moves_records_only_to_new_shard(
    spark, odd_corpus_dir
):
    docs = collect_by_id(queries.read_table(spark, odd_corpus_dir, "documents"))
    rows = collect_records(queries.sharding(spark, odd_corpus_dir))
    assert sorted(sum(ids_by_shard(rows).values(), [])) == sorted(docs)
    for row in rows:
        content = (docs[row["doc_id"]]["text"] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(content) + 1,
            crc32(content),
            "key",
        )
        assert row["shard"] == select_shard(row["doc_id"], dict.fromkeys(range(8), 1.0))
        assert row["grown_shard"] in (row["shard"], 8)
    assert any(row["grown_shard"] == 8 for row in rows)
