"""Tests that streaming jobs converge to the batch result regardless of arrival order or interruptions."""

from __future__ import annotations

import json
from random import Random

import pytest

from marquee import Table
from marquee.sources.inputs import stream_input
from marquee.sources.schemas import INPUT_SCHEMAS
from marquee.streaming import clicks, feedback, monitoring
from tests.awkward import awkward_tables
from tests.rows import timestamp_at, append_input_file, create_input_df, values


def split_into_batches(table_name: str, num_batches: int) -> list[list[tuple]]:
    rows = Random(2).sample(
        awkward_tables()[table_name], len(awkward_tables()[table_name])
    )
    return [rows[i::num_batches] for i in range(num_batches)]


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def follow(spark, landing):
    return lambda name: stream_input(spark, str(landing), name)


def append_log_file(folder, _, rows) -> None:
    folder.mkdir(exist_ok=True)
    (folder / f"{len(list(folder.iterdir()))}.log").write_text(
        "".join(f"{line}\n" for _, line in rows)
    )


def test_files_read_per_micro_batch_stay_bounded(spark, landing, out, monkeypatch):
    def run_stream() -> None:
        reader = spark.readStream.schema(INPUT_SCHEMAS["api_calls"]).option(
            "maxFilesPerTrigger", 1
        )
        monitoring.track_windows(
            reader.parquet(str(landing / "api_calls.parquet")), out, delay=0
        ).awaitTermination()

    # This API call closes the window that all the others fall in, so each is late and must be merged into the table.
    append_input_file(
        landing,
        "api_calls",
        [(-1, timestamp_at(hours=1), "one", "client", "/", 200, 1.0)],
    )
    run_stream()
    for i in range(30):
        append_input_file(
            landing,
            "api_calls",
            [(i, timestamp_at(seconds=i), "one", "client", "/", 200, 1.0)],
        )
    original_matching = Table.matching
    file_counts = []

    def matching_spy(*args):
        matched_df = original_matching(*args)
        file_counts.append(len(matched_df.inputFiles()))
        return matched_df

    monkeypatch.setattr(Table, "matching", matching_spy)
    run_stream()
    assert values(out["windowed_metrics"].read(), "requests") == [(1,), (30,)]
    assert len(file_counts) == 30 and max(file_counts) <= 9


def test_click_is_reattributed_to_late_impression(spark, landing, follow, out):
    def run_stream():
        movies = create_input_df(spark, "movies", [(1, "Film")])
        clicks.track_click_through(
            follow("impressions"), follow("feedback"), movies, out
        ).awaitTermination()
        return values(out["click_through"].read(), "strategy", "clicked")

    append_input_file(
        landing, "impressions", [(1, timestamp_at(hours=-2), 5, "early", 1, 1)]
    )
    append_input_file(
        landing, "feedback", [(1, timestamp_at(hours=3), 5, "Film", "clicked")]
    )
    assert run_stream() == [("early", 1)]
    append_input_file(
        landing, "impressions", [(2, timestamp_at(hours=2), 5, "late", 1, 1)]
    )
    assert run_stream() == [("early", 0), ("late", 1)]
