"""Tests for approximate, nested and parameterized reports."""

from __future__ import annotations

from math import ceil, floor

import pytest

from marquee.operators.lists import rerank_slots
from marquee.operators.responses import ALGORITHMS_USED, ITEM_FIELDS
from marquee.queries import catalog, engagement, requests
from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import collect_ranked_lists, collect_records, values


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_approximate_active_user_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    users = dict(
        connect_duckdb(data_dir)
        .sql(
            "SELECT floor(epoch(ts) / 3600), list(user_id) FROM impressions GROUP BY 1"
        )
        .fetchall()
    )
    rows = {
        row["hour_start"].timestamp() / 3600: row
        for row in collect_records(engagement.active_users_approx(spark, data_dir))
    }
    assert rows.keys() == users.keys()
    for hour, row in rows.items():
        exact = len(set(users[hour])), len(
            {user for lag in range(24) for user in users.get(hour - lag, ())}
        )
        assert (row["hourly_users"], row["users_24h"]) == pytest.approx(exact, rel=0.03)


@pytest.mark.parametrize("genre", ["Action", "action", "", "Opera"])
def test_browse_by_genre_matches_filtered_full_result(spark, awkward_dir, genre):
    pages = catalog.browse_catalog(spark, awkward_dir, limit=3)
    assert_same_rows(
        catalog.browse_catalog(spark, awkward_dir, genre, 3),
        pages.where(pages.genre == genre),
    )


@pytest.mark.parametrize("limit", [0, 101])
def test_rejects_out_of_range_page_size(spark, awkward_dir, limit):
    with pytest.raises(ValueError, match="from 1 to 100"):
        catalog.browse_catalog(spark, awkward_dir, limit=limit)


def test_builds_response_for_every_result_including_empty_ones(spark, awkward_dir):
    items = collect_ranked_lists(
        requests.flatten_sections(spark, awkward_dir), "result_id"
    )
    responses = collect_records(requests.build_responses(spark, awkward_dir))
    assert sorted(response["result_id"] for response in responses) == [1, 3, 50, 60, 61]
    for response in responses:
        expected = [
            {name: item[name] for name in ITEM_FIELDS}
            for item in items.get(response["result_id"], [])
        ]
        assert response["recommendations"] == expected
        assert response["metadata"]["total_recommendations"] == len(expected)
        assert response["metadata"]["algorithms_used"] == ALGORITHMS_USED


def test_rerank_slots_assigns_consecutive_ranks_across_pages(spark):
    rows = [(1, slot, 7, 100 + slot) for slot in (9, 2, 3, 3, 20, 21, 1)] + [
        (2, 30, 7, 5)
    ]
    slots = spark.createDataFrame(
        rows, "list_id int, slot int, user_id int, movie_id int"
    )
    expected = [(1, 1), (2, 2), (3, 3), (9, 4), (20, 5), (21, 6), (30, 1)]
    assert values(rerank_slots(slots, page_size=3), "slot", "rank") == expected
