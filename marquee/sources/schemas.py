"""Explicit schemas for all inputs. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TEXTS = ArrayType(StringType())
_TIME = TimestampType()


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_SCORED_MOVIE_SCHEMA = _build_struct(
    title=_TEXT,
    vote_average=_DOUBLE,
    genres=_TEXTS,
    overview=_TEXT,
    recommendation_reason=_TEXT,
    similarity_score=_DOUBLE,
    predicted_rating=_DOUBLE,
    collab_score=_DOUBLE,
    popularity_score=_DOUBLE,
)

INPUT_SCHEMAS = {
    "movies": _build_struct(
        movie_id=_LONG,
        title=_TEXT,
        overview=_TEXT,
        genres=_TEXT,
        release_date=_TEXT,
        vote_average=_DOUBLE,
        vote_count=_LONG,
        popularity=_DOUBLE,
    ),
    "catalog_pages": _build_struct(fetch_id=_LONG, fetched_at=_TIME, payload=_TEXT),
    "ratings": _build_struct(user_id=_LONG, movie_id=_LONG, rating=_DOUBLE, ts=_TIME),
    "external_ratings": _build_struct(line_id=_LONG, line=_TEXT),
    "rec_requests": _build_struct(
        request_id=_LONG,
        ts=_TIME,
        user_id=_LONG,
        liked_movies=_TEXTS,
        preferred_genres=_TEXTS,
        num_recommendations=_INT,
    ),
    "cached_lists": _build_struct(
        user_id=_LONG,
        liked_movies=_TEXTS,
        preferred_genres=_TEXTS,
        num_recommendations=_INT,
        cached_at=_TIME,
        titles=_TEXTS,
    ),
    "sectioned_lists": _build_struct(
        result_id=_LONG,
        ts=_TIME,
        user_id=_LONG,
        num_recommendations=_INT,
        inference_seconds=_DOUBLE,
        strategy=_TEXT,
        sections=ArrayType(
            _build_struct(
                title=_TEXT, reason=_TEXT, movies=ArrayType(_SCORED_MOVIE_SCHEMA)
            )
        ),
    ),
    "impressions": _build_struct(
        list_id=_LONG,
        ts=_TIME,
        user_id=_LONG,
        strategy=_TEXT,
        movie_id=_LONG,
        slot=_INT,
    ),
    "feedback": _build_struct(
        event_id=_LONG,
        ts=_TIME,
        user_id=_LONG,
        movie_title=_TEXT,
        action=_TEXT,
        rating=_DOUBLE,
    ),
    "api_calls": _build_struct(
        call_id=_LONG,
        ts=_TIME,
        replica=_TEXT,
        client=_TEXT,
        path=_TEXT,
        status=_INT,
        latency_ms=_DOUBLE,
        strategy=_TEXT,
    ),
    "access_log": _build_struct(line_id=_LONG, line=_TEXT),
    "service_log": _build_struct(line_id=_LONG, replica=_TEXT, line=_TEXT),
}

# A response page from the metadata supplier, and a single result entry. Counts may be serialized as floats, e.g. 12.0.
SUPPLIER_PAGE_SCHEMA = _build_struct(results=_TEXTS)
SUPPLIER_MOVIE_SCHEMA = _build_struct(
    id=_LONG,
    title=_TEXT,
    overview=_TEXT,
    genres=_TEXTS,
    release_date=_TEXT,
    vote_average=_DOUBLE,
    vote_count=_DOUBLE,
    popularity=_DOUBLE,
)

# JSON events in the service log: the common fields, and the fields specific to each event type.
LOG_EVENT_SCHEMA = _build_struct(timestamp=_TEXT, user_id=_LONG)
EVENT_DETAIL_SCHEMAS = {
    "recommendation": _build_struct(
        strategy=_TEXT, num_recommendations=_INT, inference_time_ms=_DOUBLE
    ),
    "feedback": _build_struct(movie_title=_TEXT, action=_TEXT, rating=_DOUBLE),
}
