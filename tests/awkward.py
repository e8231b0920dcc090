"""Small edge-case input tables: nulls, ties, duplicates, skewed keys, boundary values and malformed text.

All data is synthetic, including the addresses, user names and corrupted lines.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from functools import cache
from random import Random

from tests.rows import timestamp_at

GUEST, BLOCKBUSTER = 7, 101
NOW = datetime(2025, 7, 1, tzinfo=UTC)

_WORDS = "storm harbour night robot love war dragon city x 42 état МОСТ 東京 snake_case Heist heist".split()
_GENRES = [
    "['Action']",
    "['Action', 'Drama']",
    '["Drama","War","Action"]',
    """['Comedy', "Children's"]""",
    r"""[ 'Children\'s' , "Fábula" ]""",
    "['Drama', 'Drama']",
    "['action', '']",
    "[]",
    "['Action', 'Dra",
    "Action|War",
    None,
]
_MOVIE_IDS = [BLOCKBUSTER, -3, 5_000_000_001, *range(200, 272)]
_USER_IDS = [GUEST, -1, 6_000_000_001, *range(20, 85)]


def _make_title(movie_id: int) -> str:
    return "Twin" if 200 <= movie_id < 204 else f"Movie {movie_id}"


def _movies(rng: Random) -> list[tuple]:
    rows = []
    for movie_id in _MOVIE_IDS[:-12]:
        overview = rng.choice(
            [" ".join(rng.choices(_WORDS, k=rng.randint(1, 9)))] * 8
            + [None, "", "🎬" * 201]
        )
        date = rng.choice(
            ["2001-02-03", "2024-02-29", "2023-02-29", "1994", "", " 2001-02-03", None]
        )
        vote_stats = rng.choice([None, 5.9, 6.0, 7.5, 7.5, 9.0]), rng.choice(
            [None, 0, 1, 40, 40, 9000]
        )
        rows.append(
            (
                movie_id,
                _make_title(movie_id),
                overview,
                rng.choice(_GENRES),
                date,
                *vote_stats,
                rng.choice([None, 2.0, 80.5]),
            )
        )
    tied_movies = [
        (movie_id, _make_title(movie_id), "robot war", "['Action']", None, 8.0, 40, 2.0)
        for movie_id in _MOVIE_IDS[-12:-1]
    ]
    return [*rows, *tied_movies, (_MOVIE_IDS[-1], "")]


def _make_ratings(rng: Random) -> list[tuple]:
    rows = [
        (GUEST, movie_id, rng.choice([2.0, 4.0, 5.0]), timestamp_at(days=-9))
        for movie_id in _MOVIE_IDS[:-4]
    ]
    for user_id in _USER_IDS[1:-3]:
        rows.append((user_id, BLOCKBUSTER, 5.0, timestamp_at(days=-30)))
        for movie_id in rng.choices(
            [*_MOVIE_IDS[:-2], 999], k=rng.choice([0, 1, 2, 4, 8, 12, 25])
        ):
            rating = rng.choice(
                [None, 0.5, 8.0, 1.0, 2.5, 3.0, 4.0, 4.0, 4.5, 5.0, 5.0, 3.7]
            )
            rows.append(
                (user_id, movie_id, rating, timestamp_at(days=-rng.randint(0, 3)))
            )
    return rows + rows[::9]


def _make_requests(rng: Random) -> list[tuple]:
    titles = [*map(_make_title, _MOVIE_IDS), "movie 101", " Twin", ""]
    rows = []
    for request_id in range(1, 121):
        user_id = (
            GUEST if request_id % 3 == 0 else rng.choice([*_USER_IDS, 12345, None])
        )
        liked = rng.choice(
            [None, [], rng.choices(titles, k=2), rng.choices(titles, k=4), ["Unknown"]]
        )
        genres = rng.choice(
            [None, [], ["Action"], ["Drama", "Children's", "Drama"], [""], ["Opera"]]
        )
        rows.append(
            (
                request_id,
                timestamp_at(hours=request_id // 2),
                user_id,
                liked,
                genres,
                rng.choice([None, 1, 3, 10, 50]),
            )
        )
    edge_cases = [
        ([None], [], 5),
        ([], ["War", None], 5),
        ([], [], 0),
        ([], [], 51),
        (titles, ["Action"], 10),
    ]
    return rows + [
        (200 + index, timestamp_at(), 12345, *params)
        for index, params in enumerate(edge_cases)
    ]


def _make_cached_lists(requests: list[tuple]) -> list[tuple]:
    latest_by_user = {row[2]: row for row in requests[:120] if row[2] is not None}
    rows = [
        (900, [], [], 10, NOW - timedelta(seconds=299), ["Kept"]),
        (901, [], [], 10, NOW - timedelta(seconds=300), []),
    ]
    for index, (_, _, user_id, liked, genres, count) in enumerate(
        list(latest_by_user.values())[5:]
    ):
        liked = (liked or []) + ["Other"] * (index % 4 == 0)
        rows.append(
            (
                user_id,
                liked,
                genres or [],
                count or 10,
                NOW - timedelta(seconds=299 + index % 3),
                ["Old"],
            )
        )
    return rows


def _make_impressions(rng: Random) -> list[tuple]:
    rows = []
    for list_id in range(1, 151):
        user_id = GUEST if list_id % 3 == 0 else rng.choice(_USER_IDS[:8])
        list_fields = (
            list_id,
            timestamp_at(hours=6 * rng.randint(0, 16)),
            user_id,
            rng.choice(["popularity", "hybrid", "Hybrid", None]),
        )
        rows += [
            (*list_fields, rng.choice([BLOCKBUSTER, 999, *_MOVIE_IDS[:9]]), slot)
            for slot in rng.sample(range(1, 9), 6)
        ]
    return rows + rows[::7]


def _make_feedback(rng: Random) -> list[tuple]:
    rows = []
    for event_id in range(1, 401):
        ts = timestamp_at(
            hours=6 * rng.randint(0, 20), microseconds=rng.choice([0, 0, 0, -1, 1])
        )
        user_id = (
            GUEST
            if event_id % 3 == 0
            else rng.choice([*_USER_IDS[:8], _USER_IDS[-1], None])
        )
        title = rng.choice(
            [
                *map(_make_title, _MOVIE_IDS[:11]),
                _make_title(BLOCKBUSTER),
                "Twin ",
                "",
                None,
            ]
        )
        action = rng.choice(
            [
                "clicked",
                "clicked",
                "clicked",
                "watched",
                "rated",
                "dismissed",
                "Clicked",
                "",
                None,
            ]
        )
        rows.append(
            (
                event_id,
                ts,
                user_id,
                title,
                action,
                rng.choice([None, None, None, 1.0, 4.0, 5.0, 0.0, 5.5]),
            )
        )
    return [
        *rows,
        *rows[::6],
        (
            2**62,
            timestamp_at(days=-40_000),
            1,
            'A "long"\n\\ title 🎬' * 3000,
            "rated",
            None,
        ),
    ]


def _make_api_calls(rng: Random) -> list[tuple]:
    return [
        (
            call_id,
            (
                timestamp_at()
                if call_id % 3 == 0
                else timestamp_at(
                    minutes=rng.choice([-1, 4, 5, 60, 1440]),
                    milliseconds=rng.choice([0, -1]),
                )
            ),
            rng.choice(["api-1", "api-1", "api-2"]),
            rng.choice(["192.0.2.1", None]),
            rng.choice(
                ["/recommendations", "/recommendations", "/movies", "/Movies", ""]
            ),
            rng.choice([200, 200, 200, 399, 400, 499, 500, 600, None]),
            rng.choice(
                [None, 0.0, 5.0, 10.0, 10.1, 10000.0, 29000.5, rng.uniform(1, 300)]
            ),
            rng.choice(["hybrid", "Hybrid", "unknown", None]),
        )
        for call_id in rng.sample(range(300), 300)
    ] + [(300, timestamp_at(days=9), "api-3", None, "/health")]


def make_access_line(
    client: str = "192.0.2.8",
    time: str = "22/Jun/2025:00:00:07 +0000",
    **overrides: str,
) -> str:
    """Build an access log line with optional field overrides."""
    fields = {
        "user": "-",
        "request": "GET /movies?limit=5 HTTP/2.0",
        "status": "200",
        "rt": "0.045",
        "urt": "0.044",
        **overrides,
    }
    return (
        f'{client} - {fields["user"]} [{time}] "{fields["request"]}" {fields["status"]} 812 "-" '
        f'"demo/1.0 \\x22a\\x22" "-" rt={fields["rt"]} uct="0.001" uht="-" urt="{fields["urt"]}"'
    )


def _make_access_lines(rng: Random) -> list[str]:
    targets = ["/movies", "/feedback/x?", "/recommendations?a=?", "/healthz", "/Movies"]
    equivalent_times = [
        "22/Jun/2025:00:00:07 +0000",
        "22/Jun/2025:05:30:07 +0530",
        "21/Jun/2025:17:00:07 -0700",
    ]
    lines = [
        make_access_line(
            rng.choice(["192.0.2.8", "2001:db8::1"]),
            rng.choice(
                [
                    *equivalent_times,
                    "22/Jun/2025:00:05:00 +0000",
                    "23/Jun/2025:23:59:59 +0000",
                ]
            ),
            request=f"GET {rng.choice(targets)} HTTP/1.1",
            status=rng.choice(["200", "404", "503"]),
            rt=rng.choice(["0.001", "0.045", "12", f"{rng.random():.3f}"]),
        )
        for _ in range(200)
    ]
    edge_cases = [
        make_access_line(user="night shift", urt="-, 0.044"),
        make_access_line(urt="0.5, 0.25"),
        make_access_line(request="\\x16\\x03"),
    ]
    malformed = [
        "",
        make_access_line()[:70],
        make_access_line() + " x",
        make_access_line(time="31/Jun/2025:00:00:00 +0000"),
        make_access_line(status="20"),
    ]
    return lines + edge_cases + malformed


def _make_service_lines(rng: Random) -> list[str]:
    lines = []
    for _ in range(150):
        ts = timestamp_at(
            days=rng.choice([0, 1, 6, 7, 15]),
            minutes=rng.choice([0, 59, 60]),
            microseconds=rng.choice([0, 25]),
        )
        event = {
            "timestamp": ts.replace(tzinfo=None).isoformat(),
            "user_id": rng.choice(_USER_IDS[:9]),
        }
        recommendation = {
            "strategy": rng.choice(["hybrid", "unknown", None]),
            "num_recommendations": 3,
            "inference_time_ms": 1.25,
        }
        feedback = {
            "movie_title": rng.choice(["ERROR é", "📊 Recommendation Event: {}"]),
            "action": "rated",
            "rating": 4,
        }
        prefix, details = rng.choice(
            [
                ("📊 Recommendation Event: ", recommendation),
                ("👍 Feedback Event: ", feedback),
            ]
        )
        lines.append(prefix + json.dumps(event | details))
    malformed = [
        lines[0][:-1],
        lines[1] + " junk",
        " " + lines[2],
        lines[3].replace("2025-0", "2025-2"),
    ]
    malformed += [
        lines[4].replace('"user_id"', '"user_id": "7", "was"'),
        "👍 Feedback Event: [1]",
    ]
    error_lines = [
        f"❌ Recommendation error for user {suffix}"
        for suffix in ("7: a: b", "8: a: b", "-1: ", "7:", "x: a", "7: A: b ")
    ]
    return [
        *lines,
        *malformed,
        *error_lines,
        "ERROR:    worker gave up",
        "TERROR",
        "an Error",
        "",
    ]


def _make_catalog_pages() -> list[tuple]:
    def make_page(*entries: object) -> str:
        return json.dumps({"page": 1, "results": entries})

    new_movie = {
        "id": 777,
        "title": "Né",
        "overview": "Robot robot city zzz",
        "genres": ["War"],
        "vote_average": 7,
        "vote_count": 3,
    }
    existing_movie = {
        "id": 260,
        "title": _make_title(260),
        "overview": "robot war",
        "genres": ["Action"],
    }
    return [
        (
            5,
            timestamp_at(),
            make_page(
                {**new_movie, "title": "Lower fetch"},
                {"id": BLOCKBUSTER, "title": "Renamed", "release_date": "2020-02-30"},
            ),
        ),
        (
            6,
            timestamp_at(),
            make_page(
                {**new_movie, "title": "Earlier entry"},
                new_movie,
                {**new_movie, "title": "  "},
                5,
                None,
                {"id": "8", "title": "Text id"},
            ),
        ),
        (
            9,
            timestamp_at(hours=-1),
            make_page(
                {**new_movie, "title": "Older"},
                {"id": 778, "title": "Bare", "vote_average": "n/a", "genres": None},
            ),
        ),
        (
            10,
            timestamp_at(),
            make_page(
                {
                    **existing_movie,
                    "vote_average": 8.0,
                    "vote_count": 40,
                    "popularity": 2.0,
                    "artwork": {"w": 1},
                }
            ),
        ),
        (
            11,
            timestamp_at(),
            make_page(
                {"id": 1.5, "title": "Fraction"},
                {"id": 2**70, "title": "Huge"},
                {"title": "No id"},
                {"id": 779},
            ),
        ),
        (12, timestamp_at(), make_page()),
        (13, timestamp_at(hours=1), make_page(new_movie)[:-2]),
        (14, timestamp_at(hours=1), make_page(new_movie) + "<html>"),
        (15, timestamp_at(), '{"error": "too many calls"}'),
        (16, timestamp_at(), None),
    ]


def _make_rating_lines() -> list[str]:
    tied_ts = int(timestamp_at(days=-30).timestamp())
    valid_lines = [
        f"20,101,5,{tied_ts}",
        f"21,101,1.0,{tied_ts + 1}",
        "30, 205 ,4.5, 1700000000\r",
        "30,205,2,1700000000",
        "5000000009,999,3,0",
    ]
    invalid_lines = [
        "user_id,movie_id,rating,timestamp",
        "",
        "1;2;3;4",
        "1,2,3",
        "1,2,3,4,5",
        "1,2,0.5,4",
        "1,2,NaN,4",
        "1,2,3e0,4",
    ]
    return [
        *valid_lines,
        *valid_lines[:2],
        *invalid_lines,
        "-1,2,3,4",
        "1,99999999999999999999,3,4",
        "1,2,3,1700000000000",
        "1,2\r,3,4",
        "١,2,3,4",
    ]


def _make_sectioned_lists() -> list[tuple]:
    first_movie = {
        "title": "A",
        "vote_average": 7.0,
        "genres": ["War", None],
        "recommendation_reason": "",
        "collab_score": 1.0,
    }
    sections = [
        {"title": "One", "reason": "because", "movies": [first_movie, None]},
        None,
        {"title": "Hollow"},
        {"movies": [first_movie, {"title": "B", "similarity_score": 0.9}]},
    ]
    populated_rows = [
        (
            count,
            timestamp_at(microseconds=count),
            GUEST,
            count,
            0.045249,
            "hybrid",
            sections,
        )
        for count in (1, 3, 50)
    ]
    return [
        *populated_rows,
        (60, timestamp_at(), 8, 5, 0.0, None, None),
        (61, timestamp_at(), 8, 5, 1.0, "", []),
    ]


@cache
def awkward_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows for every input table, keyed by table name."""
    rng = Random(5)
    requests = _make_requests(rng)
    service_log_rows = [
        (index, f"api-{index % 2}", line)
        for index, line in enumerate(_make_service_lines(rng))
    ]
    return {
        "movies": _movies(rng),
        "catalog_pages": _make_catalog_pages(),
        "ratings": _make_ratings(rng),
        "external_ratings": list(enumerate(_make_rating_lines())),
        "rec_requests": requests,
        "cached_lists": _make_cached_lists(requests),
        "sectioned_lists": _make_sectioned_lists(),
        "impressions": _make_impressions(rng),
        "feedback": _make_feedback(rng),
        "api_calls": _make_api_calls(rng),
        "access_log": list(enumerate(_make_access_lines(rng))),
        "service_log": service_log_rows + service_log_rows[::4],
    }
