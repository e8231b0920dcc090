"""Tests for settings validation, the shared directory and concurrent jobs."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from marquee import Settings
from marquee.runtime import (
    CHECKPOINT_SETTING,
    checkpoint,
    run_concurrently,
    scratch_folder,
    shared_folder,
)
from marquee.sources.database import open_database
from tests.rows import values


@pytest.mark.parametrize(
    "changes",
    [
        {"n_factors": 0},
        {"min_similarity": 1.5},
        {"hybrid_from": 11},
        {"blend_weights": [1, 2]},
        {"factors": 5},
        {"cutoff": "5"},
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        Settings.from_dict(changes)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - before and checkpointed_df.count() == 3
    assert str(checkpoint_dir) in scratch_folder(spark, "test")


def test_cluster_does_not_fall_back_to_local_dir_or_embedded_database():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(cluster)
    with pytest.raises(RuntimeError, match="database"), open_database(cluster):
        pass


def test_concurrent_jobs_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, [lambda: sc.getLocalProperty("spark.jobGroup.id"), lambda: 2]
        ) == ["nightly", 2]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
