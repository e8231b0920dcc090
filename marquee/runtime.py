"""Spark session setup, shared storage, reliable checkpointing and parallelism helpers."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from functools import partial
from math import ceil
from posixpath import normpath
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

_SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _SKEW_SETTING: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state may not fit on the heap while processing a backlog.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Training runs hundreds of distinct stages; the default cache of 100 classes would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # AQE regenerates the plan description after every stage. In the default mode, that takes longer than small stages.
    "spark.sql.ui.explainMode": "simple",
    # With per-session class loaders, each stream would recompile code that other streams have already compiled.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_FOLDER_LOCK = threading.Lock()
_CLEANUP_LOCK = threading.Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one with the recommended settings. Omit ``master`` under ``spark-submit``."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    builder = SparkSession.builder.appName("marquee").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization even if it adds a shuffle, unless the session already configures it."""
    if spark.conf.get(_SKEW_SETTING, None) is None:
        spark.conf.set(_SKEW_SETTING, "true")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and f"{normpath(urlparse(configured_dir).path)}/" not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory so that they survive executor loss.

    Upstream shuffle files are never read again, so Spark deletes them immediately. If left to garbage collection,
    shuffle files from every step of a long job would accumulate on disk.
    """
    return _create_checkpoint(rows, current_checkpoint_scope())[0]


class CheckpointScope:
    """Context manager that deletes its checkpoints on exit, including those created via ``run_concurrently``.

    Spark itself deletes checkpoints only during a later garbage collection, and only if configured to. DataFrames that
    depend on these checkpoints must not be used after the scope exits.
    """

    def __enter__(self) -> CheckpointScope:
        self._removals: list[Callable[[], object]] = []
        self._token = _CHECKPOINT_SCOPE.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _CHECKPOINT_SCOPE.reset(self._token)
        while self._removals:
            self._removals.pop()()


_CHECKPOINT_SCOPE: ContextVar[CheckpointScope | None] = ContextVar(
    "scratch", default=None
)


def current_checkpoint_scope() -> CheckpointScope | None:
    """Return the active checkpoint scope, if any."""
    return _CHECKPOINT_SCOPE.get()


def result_of(compute_fn: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``compute_fn`` and delete its intermediate checkpoints."""
    return result_in_scope(current_checkpoint_scope(), compute_fn)


def result_in_scope(
    scope: CheckpointScope | None, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``result_of``, but keep the result until ``scope`` exits. With ``None``, it outlives all scopes."""
    with CheckpointScope():
        return _create_checkpoint(compute_fn(), scope)[0]


class RollingCheckpoint:
    """Checkpoints the state of an iterative algorithm, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._remove_last: Callable[[], object] = lambda: None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state, then delete the previous checkpoint."""
        checkpointed_df, delete_fn = _create_checkpoint(
            rows, current_checkpoint_scope()
        )
        self._remove_last()
        self._remove_last = delete_fn
        return checkpointed_df


def _create_checkpoint(
    rows: DataFrame, scope: CheckpointScope | None
) -> tuple[DataFrame, Callable[[], object]]:
    """Checkpoint ``rows`` and return the result with a callback that deletes the new checkpoint's directory."""
    spark = rows.sparkSession
    shared_folder(spark)
    checkpointed_df = _with_shuffle_cleanup(rows).checkpoint()
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    delete_fn = partial(
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete, path, True
    )
    if scope is not None:
        scope._removals.append(delete_fn)
    return checkpointed_df, delete_fn


def _with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return a copy whose shuffle files are deleted after its first action, unless cleanup is explicitly configured."""
    conf = rows.sparkSession.conf
    with _CLEANUP_LOCK:
        if conf.get(_CLEANUP_SETTING, None) is not None:
            return rows
        # A DataFrame captures this setting at creation. Set it only for the copy, as the caller's may run twice.
        conf.set(_CLEANUP_SETTING, "true")
        try:
            return rows.select("*")
        finally:
            conf.unset(_CLEANUP_SETTING)


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a compute-bound stage, regardless of its input size in bytes."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def part_count(
    spark: SparkSession, total_size: int, min_size: int, max_size: int
) -> int:
    """Return a partition count that respects ``max_size``, splitting down to about ``min_size`` to use idle cores."""
    return max(
        ceil(total_size / max_size), min(total_size // min_size + 1, core_count(spark))
    )


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Submit independent Spark jobs concurrently so that one job's stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
