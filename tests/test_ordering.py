"""Tests for running aggregates and percentiles over groups that span many partitions, and for skewed joins."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    spark_partition_id,
    when,
    xxhash64,
)

from marquee.operators import joins
from marquee.operators.joins import semi_join, skew_join
from marquee.operators.ordering import (
    dense_index,
    exact_percentiles,
    number_rows,
    with_running_aggregates,
)
from tests.rows import values

_random = Random(1)
ROWS = [
    (
        _random.choice(["hot", "hot", None, f"k{step % 40}"]),
        step,
        _random.choice([None, -4, 1, 1, 9]),
    )
    for step in range(400)
]
GROUPS = {key: [row for row in ROWS if row[0] == key] for key, _, _ in ROWS}


@pytest.fixture
def rows(cluster_like):
    return cluster_like.createDataFrame(ROWS, "key string, step int, value bigint")


@pytest.mark.parametrize(("fold", "plain"), [(F.sum, sum), (F.max, max)])
def test_running_aggregates_span_partitions(rows, fold, plain):
    def combine(acc, value):
        return (
            plain(x for x in (acc, value) if x is not None)
            if (acc, value) != (None, None)
            else None
        )

    expected = []
    for group in GROUPS.values():
        running_values = list(accumulate((value for _, _, value in group), combine))
        expected += [
            (row[1], value, running_values[-1])
            for row, value in zip(group, running_values)
        ]
    result = with_running_aggregates(rows, ["key"], ["step"], ["value"], fold)
    assert values(result, "step", "running_value", "total_value") == sorted(expected)


def test_row_numbering_without_partition_keys(rows):
    numbered = number_rows(rows, [], [desc("step")], "number", size="size")
    assert values(numbered, "step", "number", "size") == [
        (step, 400 - step, 400) for step in range(400)
    ]
    assert values(dense_index(rows.dropna(), "value", "index"), "value", "index") == [
        (-4, 0),
        (1, 1),
        (9, 2),
    ]


def test_percentiles_match_numpy(rows):
    counts = rows.groupBy("key", (col("step") % 37 / 4).alias("size")).count()
    quantiles = {"least": 0.0, "median": 0.5, "p99": 0.99, "most": 1.0}
    result = exact_percentiles(counts, ["key"], "size", quantiles).collect()
    assert len(result) == len(GROUPS)
    for key, count, *percentiles in result:
        sizes = [step % 37 / 4 for _, step, _ in GROUPS[key]]
        assert (count, percentiles) == (
            len(sizes),
            pytest.approx(np.quantile(sizes, list(quantiles.values()))),
        )


@pytest.mark.parametrize("salt_by", [None, "step"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(rows, how, salt_by):
    lookup = rows.where("step % 3 = 0").groupBy("key").count()
    expected = rows.join(lookup, "key", how)
    assert values(
        skew_join(rows, lookup, ["key"], how, salt_by), *expected.columns
    ) == values(expected, *expected.columns)


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (100, False)])
def test_semi_join_broadcasts_keys_only_below_threshold(
    rows, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", limit)
    filtered = semi_join(rows, rows.where("step < 5"), ["step"])
    assert values(filtered, "step") == [(step,) for step in range(5)]
    assert (
        "Broadcast" in filtered._jdf.queryExecution().executedPlan().toString()
    ) == broadcast


@pytest.mark.parametrize("salt_by", [None, "id"])
def test_skew_join_splits_hot_key_across_partitions(cluster_like, salt_by):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    facts = cluster_like.range(0, 90_000, 1, 30).select(
        xxhash64("id").alias("id"), key.alias("key")
    )
    lookup = facts.groupBy("key").agg(F.min("id").alias("lowest"))

    def get_max_hot_rows_per_partition(joined):
        stats = joined.groupBy(spark_partition_id()).agg(
            count_if(col("key") == -1), F.max("id"), F.max("lowest")
        )
        return max(row[1] for row in stats.collect())

    assert get_max_hot_rows_per_partition(facts.join(lookup, "key")) == 30_000
    assert (
        get_max_hot_rows_per_partition(
            skew_join(facts, lookup, ["key"], salt_by=salt_by)
        )
        <= 12_000
    )
