"""Test the Jaccard join against a brute-force comparison of Python sets, using synthetic texts."""

from __future__ import annotations

import random
import string
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, length

from marquee.llm import jaccard_join
from marquee.llm.components import connected_components
from marquee.llm.jaccard_join import (
    JoinBatchSizes,
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from marquee.llm.set_relations import (
    IndexEntries,
    make_family,
    min_required_overlap,
    intersection_sizes,
    probe_lists,
)
from marquee.llm.shingle_sets import build_ordered_sets
from marquee.llm.tallies import initial_bucket_span
from marquee.llm.text import lengths_to_offsets
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    find_connected_components,
    split_words,
    with_clashing_columns,
)
from tests.rows import values

TINY_JOIN_SIZES = JoinBatchSizes(
    block_bytes=20_000, family_members=6, list_entries=10, side_members=20
)
examples = settings(max_examples=60, deadline=None, database=None)


def shingles(text: str | None, width: int) -> frozenset[tuple]:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(
    sets: dict[int, frozenset], threshold: float
) -> dict[tuple[int, int], float]:
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def make_near_duplicate_corpus() -> list[tuple[int, str | None]]:
    """Generate a large near-duplicate cluster, edit chains, exact duplicates, texts sharing a passage and short texts."""
    rng = random.Random(3)

    def apply_random_edits(words: list[str], n_edits: int) -> list[str]:
        words = list(words)
        for _ in range(n_edits):
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 2)] = rng.choices(
                "uvw", k=rng.randint(0, 2)
            )
        return words

    original = generate_text("crowd", 120).split()
    passage = generate_text("passage", 60).split()
    texts = [
        apply_random_edits(original, rng.randint(0, 4))
        + passage[: rng.choice([0, 0, 9])]
        for _ in range(120)
    ]
    for chain in range(5):
        texts.append(generate_text(chain, 90).split())
        texts += [apply_random_edits(texts[-1], 1)]
        for _ in range(14):
            texts.append(apply_random_edits(texts[-1], 1))
    texts += [
        passage + generate_text(("own", i), rng.randint(1, 12)).split()
        for i in range(40)
    ]
    texts += [rng.choices("xyXÉé", k=rng.randint(0, 7)) for _ in range(60)]
    ids = rng.sample(range(-(2**40), 2**40), len(texts) + 1)
    return list(
        zip(ids, [*(rng.choice([" ", "\t\n"]).join(words) for words in texts), None])
    )


@pytest.mark.parametrize(
    ("width", "threshold", "sizes"),
    [(3, 0.9, TINY_JOIN_SIZES), (5, 0.8, JoinBatchSizes()), (1, 0.5, TINY_JOIN_SIZES)],
)
def test_components_match_brute_force(spark, width, threshold, sizes):
    rows = make_near_duplicate_corpus()
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    expected = find_connected_components(
        sets, list(find_similar_pairs(sets, threshold))
    )
    components = jaccard_components(
        create_documents_df(spark, rows), width, threshold, sizes
    )
    actual = values(components, "doc_id", "n_shingles", "component_id")
    assert actual == [
        (doc_id, len(sets[doc_id]), expected[doc_id]) for doc_id in sorted(sets)
    ]


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = make_near_duplicate_corpus()
    sets = {doc_id: shingles(text, 3) for doc_id, text in rows}
    min_ids = {
        members: doc_id
        for doc_id, members in sorted(sets.items(), reverse=True)
        if members
    }
    expected = find_similar_pairs(
        {doc_id: members for members, doc_id in min_ids.items()}, 0.9
    )
    expected |= {
        (min_ids[members], doc_id): 1.0
        for doc_id, members in sets.items()
        if min_ids.get(members, doc_id) != doc_id
    }
    actual = values(
        jaccard_pairs(create_documents_df(spark, rows), 3, 0.9, TINY_JOIN_SIZES),
        "left_id",
        "right_id",
        "jaccard",
    )
    assert actual == [(*pair, score) for pair, score in sorted(expected.items())]


def test_shuffle_size_scales_linearly_for_templated_pages(spark, monkeypatch):
    rng = random.Random(4)
    original_compare = jaccard_join._compare
    shuffle_bytes = []

    def generate_page() -> str:
        changed = rng.sample(range(5, 300, 10), 6)
        return " ".join(
            f"{'slot' if position in changed else 'word'}{position}"
            for position in range(300)
        )

    def compare_spy(tiles, *args):
        shuffle_bytes.append(
            tiles.select(explode("sets")).agg(F.sum(length("col"))).first()[0]
        )
        return original_compare(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    pages = [generate_page() for _ in range(4000)]
    results = [
        jaccard_components(create_documents_df(spark, enumerate(texts)), 3, 0.93)
        for texts in (pages[:1000], pages)
    ]
    assert shuffle_bytes[1] < 5 * shuffle_bytes[0]

    # Each differing slot changes 3 of a page's 298 shingles, so matching pages differ in at most two slots.
    slots = np.array(
        [[word.startswith("slot") for word in text.split()] for text in pages[:1000]],
        np.float32,
    )
    expected = find_connected_components(
        range(1000), np.argwhere(slots @ slots.T >= 5).tolist()
    )
    assert dict(values(results[0], "doc_id", "component_id")) == expected


@pytest.mark.parametrize("fan", [3, 8])
def test_multi_stage_shuffle_matches_direct_shuffle(spark, fan):
    docs = create_documents_df(spark, make_near_duplicate_corpus())
    direct, multi_stage = (
        collect_by_id(build_ordered_sets(docs, 3, Fraction(9, 10), 4000, fan_out))
        for fan_out in (4096, fan)
    )
    assert (
        multi_stage == direct
        and sum(row["shared"] is not None for row in direct.values()) > 100
    )


@pytest.mark.parametrize(
    ("buckets", "span"),
    [(1, 1), (4096, 1), (4097, 4096), (12_500_000, 4096), (10**9, 4096**2)],
)
def test_bucket_span_bounds_output_rows_per_block(buckets, span):
    assert initial_bucket_span(buckets, 4096) == span and buckets / span <= 4096


def test_deduplication_handles_edge_cases_and_similarity_at_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    long_text = generate_text("long", 80_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, " ".join(words[3:])),
        (None, " ".join(words)),
    ]
    rows += [
        (4, None),
        (5, None),
        (6, ""),
        (7, "same"),
        (7, "same"),
        (7, "other"),
        (8, "SAME"),
    ]
    rows += [
        (9, long_text),
        (10, long_text + " end"),
        (11, long_text[:300_000] + generate_text("tail", 40_000)),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "component_id", "size", "block", "_place"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = values(deduplicated, "doc_id", "text")
    assert [doc_id for doc_id, _ in actual] == [1, 3, 4, 5, 6, 7, 9, 11]
    assert dict(actual)[7] == "same"


def test_components_of_path_and_star_graphs_across_partitions(cluster_like):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((700, leaf) for leaf in range(200, 700)),
        (900, 900),
        (700, 200),
    ]
    actual = collect_by_id(
        connected_components(cluster_like.createDataFrame(edges, "src long, dst long")),
        "node",
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(range(201, 701), 200)
    assert {node: row["component_id"] for node, row in actual.items()} == expected


sets_strategy = st.lists(
    st.frozensets(st.integers(-6, 6), min_size=1), min_size=1, max_size=6
)


@examples
@given(sets_strategy, sets_strategy)
def test_family_intersection_sizes_are_exact(left_sets, right_sets):
    def build_family(sets):
        return make_family(
            np.arange(len(sets)),
            np.array([*map(len, sets)]),
            [np.array([*members]) for members in sets],
        )

    left = build_family(left_sets)
    assert intersection_sizes(left, build_family(right_sets)).tolist() == [
        [len(a & b) for b in right_sets] for a in left_sets
    ]
    assert (
        np.triu(intersection_sizes(left, left), 1)
        == np.triu([[len(a & b) for b in left_sets] for a in left_sets], 1)
    ).all()


index_lists_strategy = st.lists(
    st.builds(
        IndexEntries,
        st.integers(20, 30),
        st.integers(0, 6),
        st.integers(0, 9),
        st.integers(0, 3),
    )
)


@examples
@given(
    st.lists(index_lists_strategy, min_size=1, max_size=4), st.sampled_from([3, 2**18])
)
def test_probe_lists_matches_brute_force_positional_filter(posting_lists, batch_size):
    threshold = Fraction(4, 5)
    expected = {
        tuple(sorted((a.family, b.family)))
        for entries in posting_lists
        for a, b in combinations(entries, 2)
        if a.side != b.side and a.family != b.family
        if min(a.size - a.position, b.size - b.position)
        >= min_required_overlap(a.size, b.size, threshold)
    }
    entries = IndexEntries(*np.array(sum(posting_lists, []), np.int64).reshape(-1, 4).T)
    with patch("marquee.llm.set_relations._PAIRS_AT_ONCE", batch_size):
        actual = [
            *probe_lists(
                entries, lengths_to_offsets([*map(len, posting_lists)]), threshold
            )
        ]
    assert {pair for low, high in actual for pair in zip(low, high)} == expected


def test_probe_lists_skips_same_side_pairs():
    # All but one entry are on the same side; enumerating those pairs would take hours.
    families = np.arange(500_000)
    entries = IndexEntries(
        np.full_like(families, 100),
        np.zeros_like(families),
        families,
        np.sign(families),
    )
    low, high = np.hstack(
        [*probe_lists(entries, lengths_to_offsets([len(families)]), Fraction(4, 5))]
    )
    assert not low.any() and np.array_equal(np.sort(high), families[1:])
