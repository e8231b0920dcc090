"""Movie catalog operators: type normalization, supplier page ingestion, title resolution and browse pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    explode_outer,
    get,
    length,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    struct,
    substring,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType

from marquee.functions.json import json_type, parse_object
from marquee.functions.text import once, coalesce_to_empty_array, parse_string_list
from marquee.functions.times import parse_date
from marquee.operators.joins import skew_join
from marquee.operators.ordering import top_n
from marquee.sources.schemas import SUPPLIER_MOVIE_SCHEMA, SUPPLIER_PAGE_SCHEMA

DETAIL_COLUMNS = (
    "title",
    "overview",
    "genres",
    "release_date",
    "vote_average",
    "vote_count",
    "popularity",
)

# Browse pages: default and maximum number of movies, and the overview truncation length in characters.
PAGE_SIZE = 20
MAX_PAGE_SIZE = 100
TEASER_LENGTH = 200

# Version of a fetched entry. Fields are compared in order, and the highest version takes precedence.
VERSION_STAMP_SCHEMA = "struct<fetched_at: timestamp, fetch_id: bigint, position: int>"


def normalize_genres(movies: DataFrame) -> DataFrame:
    """Convert ``genres`` to a non-null array. Accepts an array or its string representation."""
    genres = col("genres")
    is_string = isinstance(movies.schema["genres"].dataType, StringType)
    return movies.withColumn(
        "genres",
        parse_string_list(genres) if is_string else coalesce_to_empty_array(genres),
    )


def clean_catalog(movies: DataFrame) -> DataFrame:
    """Normalize the stored catalog's types: parse genres as arrays and release dates as dates (null if invalid)."""
    typed = normalize_genres(movies).withColumn(
        "release_date", parse_date(col("release_date").cast("string"))
    )
    return typed.select("movie_id", *DETAIL_COLUMNS)


def deduplicate_movies(raw_movies: DataFrame) -> DataFrame:
    """Deduplicate a raw export by id, keeping the row with the most votes. Drop rows missing an id or title."""
    valid_movies = raw_movies.where(col("movie_id").isNotNull() & (trim("title") != ""))
    return top_n(
        valid_movies, ["movie_id"], [desc_nulls_last("vote_count"), *DETAIL_COLUMNS], 1
    ).drop("rank")


def explode_genres(movies: DataFrame, *columns: str) -> DataFrame:
    """Return one row per movie and distinct ``genre``, with the requested ``columns``."""
    genre = explode_outer(array_distinct("genres")).alias("genre")
    return (
        normalize_genres(movies)
        .select("movie_id", genre, *columns)
        .where(col("genre").isNotNull())
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse supplier pages into one row per entry, plus one row per invalid page.

    ``reason`` is null for a valid entry. Otherwise it holds the validation error, and ``raw`` the rejected input.
    """
    page, movie = col("page"), col("movie")
    page_error = (
        when(col("payload").isNull(), "page is empty")
        .when(page.isNull(), "page is not a JSON object")
        .when(page["results"].isNull(), "page has no results array")
    )
    results = try_variant_get(try_parse_json("payload"), "$.results", "array<variant>")
    entry_json = when(get("quoted", "position"), None).otherwise(col("entry"))
    entries = (
        pages.withColumn(
            "page", once(parse_object(col("payload"), SUPPLIER_PAGE_SCHEMA))
        )
        .withColumn(
            "quoted",
            once(transform(results, lambda entry: json_type(entry) == "STRING")),
        )
        .withColumns(
            {
                "reason": page_error,
                "payload": when(page_error.isNotNull(), col("payload")),
            }
        )
        .select("*", posexplode_outer(page["results"]).alias("position", "entry"))
        .dropna(how="all", subset=["position", "reason"])
        .withColumn("movie", once(parse_object(entry_json, SUPPLIER_MOVIE_SCHEMA)))
        .withColumn("typed_entry", once(try_parse_json(entry_json)))
    )

    def get_scalar_field(name: str) -> Column:
        is_nested = json_type(
            try_variant_get("typed_entry", f"$.{name}", "variant")
        ).isin("OBJECT", "ARRAY")
        return when(is_nested, None).otherwise(movie[name])

    # Parsing as a double validates that the count is numeric, but loses precision for large values.
    exact_vote_count = try_variant_get("typed_entry", "$.vote_count", "bigint")
    vote_count = coalesce(exact_vote_count, movie["vote_count"].try_cast("bigint"))
    title_missing = trim(coalesce(get_scalar_field("title"), lit(""))) == ""
    entry_error = when(movie["id"].isNull(), "entry has no integer id").when(
        title_missing, "entry has no title"
    )
    output_columns = {
        **{name: movie[name] for name in DETAIL_COLUMNS},
        "movie_id": movie["id"],
        "overview": get_scalar_field("overview"),
        "genres": coalesce_to_empty_array(movie["genres"]),
        "release_date": parse_date(movie["release_date"]),
        "vote_count": when(movie["vote_count"].isNotNull(), vote_count),
        "reason": coalesce("reason", entry_error),
        "raw": when(entry_error.isNotNull(), coalesce("entry", "payload")),
    }
    return entries.withColumns(output_columns).select(
        "fetch_id", "fetched_at", "position", *output_columns
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each movie's latest valid ``parse_pages`` entry by ``stamp``, without merging fields across entries."""
    version = struct("fetched_at", "fetch_id", "position")
    latest_entry = max_by(
        struct(*DETAIL_COLUMNS, "fetched_at", version.alias("stamp")), version
    )
    valid_entries = entries.where(col("reason").isNull())
    return (
        valid_entries.groupBy("movie_id")
        .agg(latest_entry.alias("entry"))
        .select("movie_id", "entry.*")
    )


def detect_catalog_changes(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return fetched movies that differ from the cleaned stored catalog, with ``change`` 'inserted' or 'updated'."""
    before = col("before")
    return (
        fetched.join(
            stored.select("movie_id", struct(*DETAIL_COLUMNS).alias("before")),
            "movie_id",
            "left",
        )
        .where(~struct(*DETAIL_COLUMNS).eqNullSafe(before))
        .select(
            "movie_id",
            *DETAIL_COLUMNS,
            when(before.isNull(), "inserted").otherwise("updated").alias("change"),
        )
    )


def resolve_titles(
    df: DataFrame, movies: DataFrame, title_col: str, row_id_col: str
) -> DataFrame:
    """Add ``movie_id`` by exact title match on ``title_col``, or null if there is no match.

    Duplicate titles resolve to the movie with the most votes, then the lowest id.
    The join is salted by ``row_id_col`` to spread skewed titles across tasks.
    """
    vote_count = col("vote_count")
    best_match_id = min_by(
        "movie_id", struct(vote_count.isNull(), bitwise_not(vote_count), "movie_id")
    )
    title_lookup = movies.groupBy(col("title").alias(title_col)).agg(
        best_match_id.alias("movie_id")
    )
    return skew_join(df, title_lookup, [title_col], "left", salt_by=row_id_col).select(
        *df.columns, "movie_id"
    )


def attach_metadata(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Enrich final recommendations with title, average vote, genres and overview."""
    metadata = normalize_genres(movies).select(
        "movie_id", "title", "vote_average", "genres", "overview"
    )
    return skew_join(recommendations, metadata, ["movie_id"])


def filter_genre(movies: DataFrame, genre: str | None = None) -> DataFrame:
    """Filter movies by exact genre match. Return all movies if ``genre`` is None or empty."""
    movies = normalize_genres(movies)
    return movies.where(array_contains("genres", genre)) if genre else movies


def filter_quality(movies: DataFrame, min_vote: float) -> DataFrame:
    """Return movies whose ``vote_average`` is at least ``min_vote``."""
    return movies.where(col("vote_average") >= min_vote)


def _top_rated_order(limit: int) -> list[Column]:
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must lie from 1 to {MAX_PAGE_SIZE}, not {limit}")
    return [col("vote_average").desc_nulls_last(), col("movie_id")]


def top_rated(movies: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the ``limit`` top-rated movies without a full sort of the catalog."""
    return movies.orderBy(*_top_rated_order(limit)).limit(limit)


def project_catalog(pages: DataFrame) -> DataFrame:
    """Project ranked catalog rows to the browse page schema, truncating long overviews."""
    overview = col("overview")
    truncated = concat(substring(overview, 1, TEASER_LENGTH), lit("..."))
    return pages.select(
        "genre",
        "rank",
        "movie_id",
        "title",
        "vote_average",
        "genres",
        "release_date",
        when(length(overview) > TEASER_LENGTH, truncated)
        .otherwise(overview)
        .alias("overview"),
        count("*").over(Window.partitionBy("genre")).cast("int").alias("total_count"),
    )


def browse_catalog(
    movies: DataFrame, genre: str | None = None, limit: int = PAGE_SIZE
) -> DataFrame:
    """Build browse pages of the ``limit`` top-rated movies.

    If ``genre`` is given, build only that page ('' selects the unfiltered page). Otherwise, build all pages.
    """
    order = _top_rated_order(limit)
    if genre is None:
        eligible = normalize_genres(movies)
        pages = array_union(array_compact("genres"), array(lit("")))
    else:
        eligible = top_rated(filter_genre(movies, genre), limit)
        pages = array(lit(genre))
    # Rank on ids and votes only, then join the overviews to the small top-N result.
    candidates = eligible.select(
        explode_outer(pages).alias("genre"), "movie_id", "vote_average"
    )
    top_movies = top_n(candidates, ["genre"], order, limit).drop("vote_average")
    return project_catalog(normalize_genres(movies.join(top_movies, "movie_id")))
