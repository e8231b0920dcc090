"""Test that serving a single strategy limits neighbour search to the requests routed to it."""

from __future__ import annotations

from marquee.operators.requests import HYBRID, strategy, get_valid_requests
from marquee.queries import recommendations
from marquee.recommenders import model as models
from marquee.recommenders.content import get_content_seeds
from marquee.recommenders.router import Router
from marquee.sources.inputs import read_input
from tests.rows import values


def test_recommend_hybrid_searches_only_seeds_of_hybrid_requests(
    spark, model, answers, awkward_dir, monkeypatch
):
    original_search = models.content_similarity
    searched_seeds = set()

    def search_spy(*args, seeds):
        searched_seeds.update(values(seeds, "movie_id"))
        return original_search(*args, seeds=seeds)

    monkeypatch.setattr(models, "content_similarity", search_spy)
    recommendations_df = recommendations.recommend_hybrid(spark, awkward_dir)
    columns = ("request_id", "rank", "movie_id")
    assert values(recommendations_df, *columns) == values(
        answers.where(answers.strategy == HYBRID), *columns
    )
    audience = Router(model).audience(
        get_valid_requests(read_input(spark, awkward_dir, "rec_requests"))
    )
    assert searched_seeds == set(
        values(
            get_content_seeds(
                audience.where(strategy(model.settings) == HYBRID), model
            ),
            "movie_id",
        )
    )
