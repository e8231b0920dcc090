"""Test content features and popularity scores against hand-computed values."""

from __future__ import annotations

from math import log

import pytest

from marquee import Settings
from marquee.operators.features import fit_vocabulary, numeric_features, tfidf
from marquee.operators.popularity import popularity_score
from tests.rows import create_input_df, values


@pytest.fixture
def movies(spark):
    rows = [
        (1, "One", "aa bb", "[]", None, 8.0, 0, 100.0),
        (2, "Two", "AA", "[]", None, 6.0, 1000, 50.0),
        (3, "Three", "aa cc, cc", "[]", None, 4.0, 500, 0.0),
    ]
    return create_input_df(spark, "movies", rows)


@pytest.mark.parametrize("max_terms", [2000, 500_000])
def test_tfidf_with_broadcast_or_shuffled_vocabulary(movies, max_terms):
    settings = Settings(max_terms=max_terms)
    weights = values(
        tfidf(movies, fit_vocabulary(movies, settings), settings),
        "movie_id",
        "term",
        "weight",
    )
    assert [weight for *_, weight in weights] == pytest.approx(
        [0.508542, 0.861037, 1, 0.283217, 0.959056], abs=1e-6
    )


def test_stop_words_do_not_count_towards_max_terms(movies):
    assert values(
        fit_vocabulary(movies, Settings(max_terms=1, stop_words=("aa",))), "term"
    ) == [("cc",)]


def test_popularity_and_quality_scores(movies):
    popularity = dict(values(popularity_score(movies), "movie_id", "popularity_score"))
    quality = dict(values(numeric_features(movies), "movie_id", "quality_score"))
    assert popularity == pytest.approx({1: 0.7, 2: 0.65, 3: 0.15})
    assert quality == pytest.approx({1: 0, 2: 6 * log(1000), 3: 4 * log(500)})


def test_constant_signals_scale_to_zero(movies):
    assert values(
        popularity_score(movies.where("movie_id = 2")), "popularity_score"
    ) == [(0.0,)]
