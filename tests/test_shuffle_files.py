"""Tests for shuffle file cleanup on executor disks after a step completes."""

from __future__ import annotations

from pathlib import Path
from time import monotonic, sleep

from marquee.runtime import checkpoint


def test_checkpoint_removes_only_its_own_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    before = list_shuffle_files()
    df = spark.range(1000).repartition(3, "id")
    checkpointed_df = checkpoint(df)
    deadline = monotonic() + 20
    while list_shuffle_files() - before and monotonic() < deadline:
        sleep(0.1)
    assert not list_shuffle_files() - before

    caller_df = checkpointed_df.repartition(2, "id")
    assert sorted(row.id for row in caller_df.collect()) == list(range(1000))
    checkpoint(caller_df)
    sleep(1)
    assert list_shuffle_files() - before
