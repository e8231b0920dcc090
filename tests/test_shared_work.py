"""Tests that multiple loaded instances of a model reuse cached steps when serving the same requests."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from marquee.queries import recommendations
from marquee.recommenders import router
from marquee.recommenders.shared import StepCache


def test_degraded_models_rank_each_route_once(spark, model, awkward_dir, monkeypatch):
    calls = []

    def spy_on(name: str) -> None:
        original = getattr(router, name)
        monkeypatch.setattr(
            router, name, lambda *args: calls.append(name) or original(*args)
        )

    expected = {
        "build_audience": 1,
        "recommend_hybrid": 1,
        "recommend_diverse": 1,
        "recommend_cold_start": 3,
    }
    for name in expected:
        spy_on(name)
    monkeypatch.setattr(
        recommendations.training,
        "train_model",
        lambda *args: args[2].load(args[2].save(model)),
    )
    assert (
        recommendations.serve_degraded(spark, awkward_dir)
        .select("missing")
        .distinct()
        .count()
        == 4
    )
    assert Counter(calls) == expected


def test_step_cache_hit_requires_same_tables_and_settings(spark, model):
    moved = model.replacing()
    tuned = model.replacing()
    unsaved = model.replacing(chart=model.chart)
    moved.stored["chart"] = {"folder": "elsewhere"}
    tuned.settings = replace(model.settings, lead_percent=50)
    cache = StepCache(spark.range(1))
    models = [model, moved, tuned, unsaved, model.replacing(factors=model.factors)]
    results = [
        cache.once("step", variant, {"chart"}, lambda variant=variant: variant)
        for variant in models
    ]
    assert results == [model, moved, tuned, unsaved, model]
