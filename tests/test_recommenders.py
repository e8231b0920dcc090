"""End-to-end recommendation tests: routing, section composition, model persistence and custom recommenders."""

from __future__ import annotations

from math import ceil
from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest
from pyspark.sql.functions import raise_error

from marquee import Model, ModelStore, ModelUnavailable, Router, Settings, recommend
from marquee.config import TaskMemoryLimits
from marquee.examples.most_fans import MostLikedRecommender
from marquee.operators.content_similarity import content_similarity
from marquee.operators.lists import concat_sections, limit_recommendations, scan_chart
from marquee.operators.rating_similarity import user_similarity
from marquee.operators.requests import get_valid_requests
from marquee.operators.responses import SCORE_COLUMNS
from marquee.plans.training import describe_model
from marquee.queries import recommendations
from marquee.queries.common import build_unfitted_model
from marquee.queries.statements import load_statement, prepend_ctes
from marquee.runtime import checkpoint
from marquee.sources.inputs import read_input
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.dense import DenseModel
from tests.rows import collect_ranked_lists, collect_records, values


@pytest.fixture(scope="module")
def audience(spark, model, awkward_dir):
    return Router(model).audience(
        get_valid_requests(read_input(spark, awkward_dir, "rec_requests"))
    )


def get_lists_by_request(
    data_dir: str, cte_name: str, order_by: str
) -> dict[int, list[int]]:
    query = prepend_ctes(
        f"SELECT request_id, list(movie_id ORDER BY {order_by}) FROM {cte_name} GROUP BY ALL",
        cte_name,
    )
    return dict(connect_duckdb(data_dir).sql(query).fetchall())


def test_valid_requests_get_recommendations_from_routed_strategy(
    answers, model, awkward_dir
):
    unseen = get_lists_by_request(awkward_dir, "unseen_chart", "place")
    content = get_lists_by_request(awkward_dir, "recommend_content", "rank")
    expected = get_lists_by_request(
        awkward_dir, "recommend_cold_start", "rank"
    ) | get_lists_by_request(awkward_dir, "recommend_hybrid", "rank")
    reference_model = DenseModel(model.matrix)
    actual = collect_ranked_lists(answers, "request_id")
    routes = (
        connect_duckdb(awkward_dir).sql(load_statement("routed_requests")).fetchall()
    )
    for request_id, user_id, k, _, strategy in routes:
        if strategy == "collaborative_primary" and request_id in unseen:
            primary = reference_model.picks(user_id, unseen[request_id])[
                : ceil(7 * k / 10)
            ]
            expected[request_id] = list(
                dict.fromkeys(
                    primary + content.get(request_id, []) + unseen[request_id]
                )
            )[:k]
        assert all(
            (row["user_id"], row["strategy"]) == (user_id, strategy)
            for row in actual.get(request_id, [])
        )
    assert len({route[-1] for route in routes}) == 3
    assert {
        request_id: [row["movie_id"] for row in rows]
        for request_id, rows in actual.items()
    } == expected


def test_recommendations_include_movie_details_reason_and_score(answers, awkward_dir):
    projection = (
        "movie_id, (title, coalesce(vote_average, 0), genres, coalesce(overview, ''))"
    )
    movies = dict(
        connect_duckdb(awkward_dir)
        .sql(load_statement("clean_catalog"))
        .select(projection)
        .fetchall()
    )
    rows = collect_records(answers)
    for row in rows:
        assert (
            row["title"],
            row["vote_average"],
            row["genres"],
            row["overview"],
        ) == movies[row["movie_id"]]
        assert (
            row["section"]
            and row["recommendation_reason"]
            and any(row[score] is not None for score in SCORE_COLUMNS)
        )
    assert any(
        row["recommendation_reason"].startswith("Because you liked Movie")
        for row in rows
    )


def test_loaded_and_fitted_models_give_same_recommendations(
    spark, answers, awkward_dir
):
    assert_same_rows(recommendations.recommend(spark, awkward_dir), answers)


def test_approximate_search_matches_exact_on_small_tables(spark, answers, awkward_dir):
    assert_same_rows(recommendations.recommend_approx(spark, awkward_dir), answers)


def test_recommendations_from_approximate_neighbours_are_close_to_exact(
    spark, medium_dir
):
    exact = build_unfitted_model(spark, medium_dir)
    limits = TaskMemoryLimits(vectors=64)
    approx_settings = Settings(approximate=True, recall=0.8)
    tables = exact.prepare("catalog", "ratings", "chart", "factors") | {
        "user_similarity": checkpoint(
            user_similarity(exact.matrix, approx_settings, limits)
        ),
        "content_similarity": checkpoint(
            content_similarity(
                exact.item_features, exact.catalog, approx_settings, limits
            )
        ),
    }
    audience = Router(exact).audience(
        get_valid_requests(read_input(spark, medium_dir, "rec_requests"))
    )
    routers = Router(exact), Router(Model(None, None, tables=tables))
    for route in ("collaborative_primary", "hybrid"):
        expected, actual = (
            set(values(router.rank(audience, route), "request_id", "movie_id"))
            for router in routers
        )
        assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
            expected
        )
    assert actual != expected


def test_scan_chart_with_small_page_size(audience, model, awkward_dir):
    expected = """
        SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY place)::INT AS rank, movie_id
        FROM unseen_chart QUALIFY rank <= k"""
    actual = scan_chart(audience, model.chart, page_size=4).select(
        "request_id", "rank", "movie_id"
    )
    assert_matches_sql(actual, prepend_ctes(expected, "unseen_chart"), awkward_dir)


def test_sections_preserve_order_and_deduplicate_by_first_occurrence(spark):
    def make_section(*movie_ids):
        rows = [
            (1, 3, rank, movie_id) for rank, movie_id in enumerate(movie_ids, start=1)
        ]
        return spark.createDataFrame(
            rows, "request_id int, k int, rank int, movie_id int"
        )

    actual = limit_recommendations(
        concat_sections({"first": make_section(9, 5), "second": make_section(5, 7, 1)})
    )
    assert values(actual, "rank", "movie_id", "source") == [
        (1, 9, "first"),
        (2, 5, "first"),
        (3, 7, "second"),
    ]


def test_custom_recommenders_can_serve_every_route(audience, model):
    router = Router(model)
    with pytest.raises(ValueError, match="unknown strategy"):
        router.register("editorial", MostLikedRecommender())
    for strategy in ("popularity", "hybrid", "collaborative_primary"):
        router.register(strategy, MostLikedRecommender())
    assert values(
        router.recommend(audience).select("section").distinct(), "section"
    ) == [("Recommended for you",)]


def test_empty_input_returns_no_recommendations(spark, model, empty_dir):
    assert recommend(
        get_valid_requests(read_input(spark, empty_dir, "rec_requests")), model
    ).isEmpty()


def test_loading_missing_model_raises_clear_error(spark, tmp_path):
    with pytest.raises(ModelUnavailable, match="train one first"):
        ModelStore(spark, str(tmp_path)).load()


def test_failed_training_keeps_previous_model_version(spark, model, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    tables = ("chart", "vocabulary")
    store.save(
        Model(None, None, Settings(stop_words=("the",)), model.prepare(*tables)), tables
    )
    failing_tables = {
        "chart": model.chart,
        "vocabulary": model.vocabulary.withColumn(
            "idf", raise_error("lost").cast("double")
        ),
    }
    with pytest.raises(Exception, match="lost"):
        store.save(Model(None, None, tables=failing_tables), tables)
    loaded = store.load(tables=tables)
    assert (loaded.version, loaded.settings) == (1, Settings(stop_words=("the",)))


@pytest.mark.parametrize(
    ("lost", "complaint"),
    [("factors", "lacks its table factors"), ("part-00000*", "is incomplete")],
)
def test_rejects_corrupted_model(spark, model_dir, tmp_path, lost, complaint):
    corrupted_dir = copytree(
        Path(model_dir), tmp_path / "copy", ignore=ignore_patterns(lost)
    )
    with pytest.raises(ModelUnavailable, match=complaint):
        ModelStore(spark, str(corrupted_dir)).load()
