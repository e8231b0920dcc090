"""Test lattice LSH deduplication against a brute-force all-pairs comparison, using random vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if

from marquee.llm import embedding_dedup
from marquee.llm.embedding_dedup import find_embedding_duplicates
from marquee.llm.frames import map_groups
from marquee.llm.lattice import (
    E8_ROOTS,
    nearest_point,
    plan_hashing,
    unit_vectors,
    probe_cell_ids,
)
from tests.llm.corpus import find_connected_components, with_clashing_columns
from tests.rows import values

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_vectors_with_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each input unit vector, generate a random unit vector with exactly the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_e8_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_point(points)
    assert len(E8_ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and np.isin(
        (nearest % 1).sum(axis=1), (0, 4)
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T).max() <= 1


@pytest.mark.parametrize("vectors", [10, 100_000, 10**9])
def test_pairs_at_threshold_collide_regardless_of_table_size(vectors):
    rng = np.random.default_rng(1)
    base_vectors = unit_vectors(rng.standard_normal((300, 64)))
    hash_plan = plan_hashing(vectors, 0.95, 0.99, 6, seed=0)
    base_cells = probe_cell_ids(base_vectors, hash_plan)
    paired_cells = probe_cell_ids(
        make_vectors_with_cosine(base_vectors, 0.95, rng), hash_plan
    )
    assert (
        (base_cells == paired_cells[:, :, :1]) | (paired_cells == base_cells[:, :, :1])
    ).any(axis=(1, 2)).mean() >= 0.97
    assert (probe_cell_ids(base_vectors[7:8], hash_plan) == base_cells[7]).all()


def test_finds_links_with_high_recall_and_no_double_counting(spark):
    rng = np.random.default_rng(2)
    base_vectors = unit_vectors(rng.standard_normal((300, 64)))
    cluster = make_vectors_with_cosine(np.tile(base_vectors[0], (200, 1)), 0.999, rng)
    above_threshold = make_vectors_with_cosine(base_vectors[1:150], 0.951, rng)
    below_threshold = make_vectors_with_cosine(base_vectors[150:], 0.949, rng)
    vectors = np.vstack(
        [
            cluster,
            cluster[:3],
            cluster[:3],
            base_vectors,
            above_threshold,
            below_threshold,
            make_vectors_with_cosine(above_threshold[:20], 0.96, rng),
        ]
    )
    rows = list(
        enumerate((vectors * 2.0 ** (np.arange(len(vectors)) % 2)[:, None]).tolist())
    )
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    ids, n_links, component_ids, is_kept = np.array(
        values(
            find_embedding_duplicates(embeddings_df, tile_vectors=48), *RESULT_COLUMNS
        )
    ).T

    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    expected = np.array(
        [
            *find_connected_components(
                range(len(vectors)), np.argwhere(adjacency).tolist()
            ).values()
        ]
    )
    assert (n_links[:207] == 206).all() and (n_links <= adjacency.sum(axis=1)).all()
    assert n_links[207:].sum() >= 0.97 * adjacency[207:].sum()
    assert (expected[component_ids] == expected).all() and (
        component_ids == expected
    ).mean() >= 0.99
    assert (is_kept == (component_ids == ids)).all()


def test_cluster_with_borderline_members_has_no_links_below_threshold(cluster_like):
    rng = np.random.default_rng(3)
    centre = np.tile(unit_vectors(rng.standard_normal((1, 4))), (150, 1))
    vectors = np.vstack(
        [
            make_vectors_with_cosine(centre, cosine, rng)
            for cosine in (0.999, 0.988, 0.987, 0.97)
        ]
    )
    embeddings_df = cluster_like.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    n_links = np.array(
        values(
            find_embedding_duplicates(embeddings_df, tile_vectors=128), *RESULT_COLUMNS
        )
    )[:, 1]
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert expected.min() < len(vectors) - 100
    assert (n_links <= expected).all() and n_links.sum() >= 0.99 * expected.sum()


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    cluster_size = 4000
    cluster_tile_counts = []
    base_vectors = unit_vectors(rng.standard_normal((2 * cluster_size + 1, 32)))
    vectors = np.vstack(
        [
            make_vectors_with_cosine(
                np.tile(base_vectors[0], (cluster_size, 1)), 0.995, rng
            ),
            base_vectors[1:],
        ]
    )

    def spy_map_groups(df, keys, *args):
        if "vector" in df.columns:
            tiles = df.groupBy(*keys).agg(
                count_if(col("vec_id") >= cluster_size).alias("strangers")
            )
            cluster_tile_counts.append(tiles.where("strangers = 0").count())
        return map_groups(df, keys, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", spy_map_groups)
    embeddings_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    actual = values(find_embedding_duplicates(embeddings_df), *RESULT_COLUMNS)
    assert actual == [
        (i, cluster_size - 1, 0, i == 0) if i < cluster_size else (i, 0, i, True)
        for i in range(3 * cluster_size)
    ]
    assert cluster_tile_counts == [0]


def test_anisotropic_vectors_have_low_shuffle_volume_and_high_recall(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    n_vectors = 8000
    shuffled_counts = []
    base_vectors = make_vectors_with_cosine(
        np.tile(unit_vectors(np.ones((1, 64))), (n_vectors, 1)), 0.7**0.5, rng
    )
    vectors = np.vstack(
        [base_vectors, make_vectors_with_cosine(base_vectors[:400], 0.9501, rng)]
    )

    def spy_map_groups(df, *args):
        shuffled_counts.append(df.count() * ("vector" in df.columns))
        return map_groups(df, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", spy_map_groups)
    embeddings_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    assert (
        find_embedding_duplicates(embeddings_df)
        .where(f"vec_id = component_id + {n_vectors}")
        .count()
        >= 0.97 * 400
    )
    assert sum(shuffled_counts) < 2 * n_vectors


def test_invalid_and_mismatched_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3.0, 4.0]),
    ]
    rows += [(23, [3.0, 4.0, 0.0]), (24, [-3.0, -4.0]), (None, [3.0, 4.0])]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    actual = values(
        find_embedding_duplicates(
            with_clashing_columns(embeddings_df, "vector", "kept", "digest")
        ),
        *RESULT_COLUMNS,
    )
    singletons = [(i, 0, i, True) for i in (*range(12), 23, 24)]
    assert actual == sorted(
        [*singletons, (20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    )
