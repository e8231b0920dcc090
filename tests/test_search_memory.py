"""Tests for per-task memory usage of exact neighbour search."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from marquee.kernels.prefixes import prefix_matches


def test_shard_merge_peak_memory_is_proportional_to_output_size():
    rng = np.random.default_rng(0)
    num_rows = 20_000
    k = 50

    def make_shard(shard_id: int) -> pa.RecordBatch:
        fields = [
            np.arange(num_rows) + shard_id * num_rows,
            np.arange(num_rows) % (num_rows // k),
            rng.random(num_rows),
        ]
        cells = pa.StructArray.from_arrays(fields, ["id", "column", "weight"])
        constants = {"tile": 0, "shard": shard_id, "crowded": False, "floor": 0.0}
        cell_lists = pa.ListArray.from_arrays(
            np.arange(num_rows + 1, dtype=np.int32), cells
        )
        return pa.record_batch(
            {
                **{name: np.full(num_rows, value) for name, value in constants.items()},
                "cells": cell_lists,
            }
        )

    shards = [make_shard(shard_id) for shard_id in (-1, 0, 1)]
    tracemalloc.start()
    try:
        num_matches = sum(map(len, prefix_matches(iter(shards), k)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_matches == num_rows * k and peak_bytes < 64 * num_matches
