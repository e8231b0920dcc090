"""Tests that windowed counts use expiring state for open windows and the history store for closed ones."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from marquee.runtime import SESSION_DEFAULTS, STATE_STORE_SETTING
from marquee.sources.inputs import stream_input
from marquee.sources.warehouse import Warehouse
from marquee.streaming.history import HistoryStore
from marquee.streaming.windows import WindowedAggregator
from tests.rows import timestamp_at, append_input_file, values


class CallCounter:
    """Counts API calls by minute and path, restarting the streaming query on every send."""

    def __init__(self, out, landing) -> None:
        self.out = out
        self.landing = landing
        self.state_rows = 0

    def send(self, *calls: tuple[datetime, str], crash: bool = False) -> list[tuple]:
        emitted_rows = []

        def collect_batch(counts_df, _) -> None:
            emitted_rows.extend(
                values(counts_df, "window_start", "path", "count", "added", "late")
            )
            if crash:
                raise RuntimeError("stopped")

        if calls:
            append_input_file(
                self.landing,
                "api_calls",
                [(0, ts, "one", None, path) for ts, path in calls],
            )
        calls_df = stream_input(self.out.spark, str(self.landing), "api_calls").select(
            "ts", "path"
        )
        query = WindowedAggregator(self.out, "count", 60, 120).count(
            calls_df, "state/counts", collect_batch
        )
        query.awaitTermination()
        self.state_rows = query.lastProgress["stateOperators"][0]["numRowsTotal"]
        return emitted_rows


@pytest.fixture
def counter(spark, tmp_path) -> CallCounter:
    """Return a counter using the recommended on-disk state store. Other tests use the faster in-memory one."""
    session = spark.newSession()
    session.conf.set(STATE_STORE_SETTING, SESSION_DEFAULTS[STATE_STORE_SETTING])
    return CallCounter(Warehouse(session, str(tmp_path / "out")), tmp_path / "landing")


def test_open_windows_skip_history_and_closed_windows_are_evicted_from_state(
    counter, monkeypatch
):
    monkeypatch.delattr(HistoryStore, "matching")
    assert (
        len(
            counter.send(
                *((timestamp_at(minutes=minute), "/") for minute in range(500))
            )
        )
        == 500
    )
    assert counter.state_rows == 3

    # Minute 497 is the oldest open window, and this same batch closes it.
    assert counter.send(
        (timestamp_at(minutes=497), "/"), (timestamp_at(minutes=900), "/")
    ) == [
        (timestamp_at(minutes=497), "/", 2, 1, False),
        (timestamp_at(minutes=900), "/", 1, 1, False),
    ]
    assert counter.state_rows == 1


def test_late_rows_are_counted_exactly_once_after_replay(counter):
    counter.send(
        (timestamp_at(), "/a"),
        (timestamp_at(seconds=59), "/a"),
        (timestamp_at(minutes=3), "/a"),
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        counter.send(
            (timestamp_at(), "/a"),
            (timestamp_at(), "/b"),
            (timestamp_at(minutes=3), "/a"),
            crash=True,
        )
    assert counter.send() == [
        (timestamp_at(), "/a", 3, 1, True),
        (timestamp_at(), "/b", 1, 1, True),
        (timestamp_at(minutes=3), "/a", 2, 1, False),
    ]
    assert counter.send((timestamp_at(), "/a"), (timestamp_at(), "/a")) == [
        (timestamp_at(), "/a", 5, 2, True)
    ]


def test_clock_skew_does_not_drop_rows(counter):
    past_ts = datetime(1960, 1, 1, tzinfo=UTC)
    future_ts = datetime(2200, 1, 1, tzinfo=UTC)
    calls = [(past_ts, "/"), (timestamp_at(), "/"), (future_ts, "/")]
    counter.send(*calls)
    assert counter.send(*calls) == [
        (past_ts, "/", 2, 1, True),
        (timestamp_at(), "/", 2, 1, True),
        (future_ts, "/", 2, 1, False),
    ]
