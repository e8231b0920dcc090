"""Tests for the parsers on hand-picked inputs. All records, including malformed ones, are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col
from marquee.functions.text import parse_string_list, terms
from marquee.functions.times import parse_date, parse_instant
from marquee.operators.catalog import parse_pages
from tests.rows import timestamp_at, create_input_df, collect_records, values


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input string to its expected value."""

    def assert_cases(expression, cases: dict) -> None:
        df = spark.createDataFrame(zip(cases), "text string").withColumn(
            "value", expression(col("text"))
        )
        assert {row["text"]: row["value"] for row in collect_records(df)} == cases

    return assert_cases


def test_parses_genre_lists(check):
    malformed = [
        None,
        "",
        "Action",
        "['A',]",
        "['A' 'B']",
        "['A'] x",
        "[1]",
        "[null]",
        "('A',)",
        r"['\q']",
        "[print('x')]",
    ]
    cases = {
        """ [ "Children's" ,'say "hi"', ' A ' ] """: ["Children's", 'say "hi"', " A "],
        r"""['it\'s', "it\'s", 'é\\', 'a\nb', '],[']""": [
            "it's",
            "it's",
            "é\\",
            "a\nb",
            "],[",
        ],
        str(["x\\" * 20_000] * 3): ["x\\" * 20_000] * 3,
        str(["A"] * 20_000): ["A"] * 20_000,
    }
    check(parse_string_list, cases | {text: [] for text in malformed})


def test_tokenizes_text(check):
    check(
        terms,
        {
            "A it's R2-D2\tÉTÉ_2 МОСТ 東京 🎬🎬 𝐀": [
                "it",
                "r2",
                "d2",
                "été_2",
                "мост",
                "東京",
            ],
            "": [],
        },
    )


def test_parses_dates_and_timestamps(check):
    invalid_dates = [
        "2023-02-29",
        "1994",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "0000-01-01",
        None,
    ]
    check(parse_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates))
    timestamps = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2025-03-09T04:30:00.25+02:00": datetime(
            2025, 3, 9, 2, 30, 0, 250_000, tzinfo=UTC
        ),
    }
    check(
        parse_instant,
        timestamps
        | dict.fromkeys(
            ["2025-06-31T00:00:00", "2025-06-30T24:00:00", "2025-06-30", "now"]
        ),
    )


def test_parse_pages_preserves_large_counts_and_json_types(spark):
    entries = [
        '{"id": 1, "title": "Many", "vote_count": 9007199254740993}',
        r'"{\"id\": 2, \"title\": \"Quoted\"}"',
        '{"id": 3, "title": {"x": 1}}',
        r'{"id": 4, "title": "{\"x\":1}", "overview": ["a"], "vote_count": "12"}',
    ]
    parsed = parse_pages(
        create_input_df(
            spark,
            "catalog_pages",
            [(1, timestamp_at(), f'{{"results": [{", ".join(entries)}]}}')],
        )
    )
    assert values(
        parsed.where("reason IS NULL"), "movie_id", "title", "overview", "vote_count"
    ) == [
        (1, "Many", None, 9007199254740993),
        (4, '{"x":1}', None, None),
    ]
    assert values(parsed.dropna(subset="reason"), "position", "reason") == [
        (1, "entry has no integer id"),
        (2, "entry has no title"),
    ]
