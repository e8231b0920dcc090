"""Test that a model published for lookup matches the fitted model and prunes buckets when scanning large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marquee import ModelStore, recommend
from marquee.operators.joins import look_up
from marquee.operators.requests import get_valid_requests
from marquee.plans.training import publish_for_lookup
from marquee.recommenders.model import LOOKUP_KEYS
from marquee.sources.inputs import read_input
from tests.compare import assert_same_rows
from tests.rows import values


@pytest.fixture(scope="module")
def published(spark, model, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("lookup") / "it's a model")
    publish_for_lookup(model, ModelStore(spark, model_dir))
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    # Spark prunes buckets either way, but the plan only reports the count for bucketed scans (one task per bucket).
    session.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    return ModelStore(session, model_dir).load()


@pytest.fixture(scope="module")
def requests(published, awkward_dir):
    return get_valid_requests(read_input(published.spark, awkward_dir, "rec_requests"))


def test_published_model_matches_fitted_model_recommendations(
    published, requests, answers
):
    assert_same_rows(recommend(requests, published), answers)
    assert published.spark.catalog.listTables() == []


def test_single_request_scans_only_matching_buckets(
    published, requests, answers, monkeypatch
):
    request_filter = f"request_id = {answers.dropna(subset='collab_score').agg(F.min('request_id')).first()[0]}"
    dataframe_cls, plans = type(requests), []

    def with_plan_capture(action):
        return lambda df: plans.append(
            df._jdf.queryExecution().executedPlan().toString()
        ) or action(df)

    with monkeypatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
            )
        recommendations_df = recommend(
            requests.where(request_filter), published
        ).checkpoint()
    assert_same_rows(recommendations_df, answers.where(request_filter))
    for table, key in LOOKUP_KEYS.items():
        scans = re.findall(rf"FileScan .*/{table}\].*", "\n".join(plans))
        unpruned = [
            scan
            for scan in scans
            if not re.search(rf"(In|EqualTo)\({key},.*SelectedBucketsCount", scan)
        ]
        assert scans and not unpruned, "\n".join(unpruned)
        assert key != "user_id" or any(
            "SelectedBucketsCount: 1 out of 16" in scan for scan in scans
        )


def test_lookup_returns_no_rows_for_unknown_or_null_ids(published, model):
    ids_df = published.spark.createDataFrame(zip([7, 7, 4242, None]), "id bigint")
    assert_same_rows(
        published.look_up("ratings", ids_df), model.ratings.where("user_id = 7")
    )
    assert published.look_up("user_similarity", ids_df.where("id > 7")).isEmpty()
