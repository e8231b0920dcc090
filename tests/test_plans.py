"""Tests that query plans avoid forbidden operators and that scans read only the required data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from marquee.operators.joins import fanout_join
from marquee.operators.ratings import KEY_COLUMNS
from marquee.operators.requests import Audience
from marquee.queries.index import all_queries
from marquee.recommenders.collaborative import recommend_item_cf, recommend_user_cf
from marquee.recommenders.content import recommend_content
from marquee.recommenders.model import Model

# Joins without a join key compare all row pairs, and non-vectorized Python UDFs run row by row.
FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
SKEW_JOIN_CONFIG_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["recommend", "movie_click_report"])
def test_plans_have_no_cross_joins_or_row_wise_udfs(
    spark, awkward_dir, monkeypatch, name
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(rows: DataFrame) -> DataFrame:
        plans.append(get_executed_plan(rows))
        return original_checkpoint(rows)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    assert not checkpoint_spy(all_queries()[name](spark, awkward_dir)).isEmpty()
    assert not FORBIDDEN_OPERATORS.findall("".join(plans))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("request_rate", "ReadSchema: struct<ts:timestamp>"),
        ("error_log_search", "StringContains(line,ERROR)"),
        ("trending", "TakeOrderedAndProject(limit=10"),
        ("trending_by_genre", "10, Partial"),
        ("browse_catalog", "20, Partial"),
    ],
)
def test_projections_filters_and_limits_are_pushed_down(
    spark, awkward_dir, name, expected
):
    assert expected in get_executed_plan(all_queries()[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name",
    ["normalize_genres", "validate_requests", "flatten_sections", "popularity_score"],
)
def test_row_wise_queries_do_not_shuffle(spark, awkward_dir, name):
    assert "Exchange" not in get_executed_plan(all_queries()[name](spark, awkward_dir))


@pytest.fixture
def session(spark: SparkSession) -> SparkSession:
    """Simulate a caller-provided session with 12 shuffle partitions and the library's skew join config unset."""
    session = spark.newSession()
    session.conf.unset(SKEW_JOIN_CONFIG_KEY)
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def task_loads(rows: DataFrame) -> list[int]:
    return [count for _, count in rows.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    ("key", "salt_by"), [("user_id", "movie_id"), ("movie_id", "user_id")]
)
def test_fanout_join_splits_hot_key_across_partitions(session, key, salt_by):
    ratings = session.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id", "if(id % 3 = 1, 0, id) AS movie_id"
    )
    neighbours = session.range(9000 * 5).selectExpr(
        f"id div 5 AS {key}", "id AS neighbour_id"
    )
    partition_sizes = task_loads(fanout_join(ratings, neighbours, key, salt_by))
    assert (
        sum(partition_sizes) == 9000 * 5
        and max(partition_sizes) < 2 * sum(partition_sizes) / 12
    )
    assert session.conf.get(SKEW_JOIN_CONFIG_KEY) == "true"


def recommend_by_favourites(ratings: DataFrame, model: Model) -> DataFrame:
    profiles = ratings.selectExpr(
        "user_id AS request_id",
        "user_id",
        "10 AS k",
        "array()::array<long> AS liked",
        "rating_count AS seen_count",
    )
    return recommend_content(
        Audience(profiles.distinct(), ratings, ratings.drop("rating")), model
    )


@pytest.mark.parametrize(
    "recommend", [recommend_user_cf, recommend_item_cf, recommend_by_favourites]
)
def test_recommenders_balance_partitions_with_skewed_user_and_movie(
    session, monkeypatch, recommend
):
    size = 36_000
    ratings = session.range(size).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id",
        "if(id % 3 = 1, 1, id) AS movie_id",
        "5D AS rating",
        f"if(id % 3 = 0, {size // 3}, 1) AS rating_count",
    )
    neighbours = session.range(3 * size).selectExpr(
        "id div 3 AS owner",
        "id % 3 + 1 AS rank",
        f"(owner + rank) % {size} AS neighbour_id",
        "0.5D AS similarity",
    )
    key_by_table = {
        "user_similarity": "user_id",
        "item_similarity": "movie_id",
        "content_similarity": "movie_id",
    }
    tables = {
        name: neighbours.withColumnRenamed("owner", key)
        for name, key in key_by_table.items()
    }
    model = Model(
        None,
        None,
        tables=tables
        | {"ratings": ratings, "catalog": session.range(size).toDF("movie_id")},
    )

    # The fan-out join's output is the DataFrame that gets aggregated by user and movie.
    original_group_by = type(ratings).groupBy
    fanout_dfs = []

    def group_by_spy(rows: DataFrame, *keys: str):
        if all(isinstance(key, str) for key in keys) and set(keys) == set(KEY_COLUMNS):
            fanout_dfs.append(rows)
        return original_group_by(rows, *keys)

    monkeypatch.setattr(type(ratings), "groupBy", group_by_spy)
    recommend(ratings, model)
    (partition_sizes,) = map(task_loads, fanout_dfs)
    assert (
        sum(partition_sizes) >= 2 * size
        and max(partition_sizes) < sum(partition_sizes) / 5
    )
