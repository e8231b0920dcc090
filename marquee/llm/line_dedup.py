"""Boilerplate removal: drop lines that appear on too large a fraction of a site's pages."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    get,
    lit,
    lower,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.llm.frames import unused_column_names, look_up, with_struct_fields
from marquee.operators.joins import semi_join, skew_join
from marquee.runtime import checkpoint

# Maximum number of boilerplate hashes to broadcast. A per-site limit also applies, as each page scans its site's list.
BROADCAST_LINES = 1_000_000
_LINES_PER_SITE = 2048
_PADDING = " \t\x0b\x0c\r"


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def _split_lines() -> Column:
    return split(col("text").cast("string"), "\n")


def _line_hashes() -> Column:
    """Hash each line after trimming whitespace. Blank lines map to null."""
    trimmed = transform(_split_lines(), lambda line: btrim(line, lit(_PADDING)))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _find_boilerplate(
    docs: DataFrame, site: Column, ratio: float, min_pages: int, copies_once: bool
) -> DataFrame:
    """Return the ``site`` and ``line`` hashes of boilerplate. Counts are pre-aggregated to avoid skew from hot keys."""
    pages = docs.select(
        site.alias("site"), array_distinct(array_compact(_line_hashes())).alias("lines")
    )
    if copies_once:
        pages = checkpoint(pages.withColumn("lines", sort_array("lines")).distinct())
    site_totals = pages.groupBy("site").agg(count("*").alias("site_pages"))
    lines = pages.select("site", explode_outer("lines").alias("line")).dropna()
    repeated_lines = (
        lines.groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    exceeds_ratio = col("pages") > col("site_pages") * lit(Decimal(str(ratio)))
    return (
        skew_join(repeated_lines, site_totals, ["site"])
        .where(exceeds_ratio)
        .select("site", "line")
    )


def _with_boilerplate_positions(
    docs: DataFrame, site: Column, boilerplate: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` with the positions of each page's boilerplate lines."""
    size_stats = (
        boilerplate.groupBy("site")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
    )
    total_lines, max_site_lines = size_stats.first()
    if total_lines <= BROADCAST_LINES and max_site_lines <= _LINES_PER_SITE:
        hashes_by_site = boilerplate.groupBy(col("site").alias("key")).agg(
            collect_list("line").alias("value")
        )

        def find_positions(hashes: Column, matches: Column) -> Column:
            return array_compact(
                transform(hashes, lambda x, pos: when(array_contains(matches, x), pos))
            )

        positions = _evaluate_once(
            _line_hashes(),
            lambda hashes: _evaluate_once(
                array_intersect(name, hashes),
                lambda matches: find_positions(hashes, matches),
            ),
        )
        return look_up(docs, site, broadcast(hashes_by_site), name).withColumn(
            name, positions
        )

    page_key = struct("doc_id", xxhash64(site, "text").alias("content"))
    # Compute the page key first. In the same select as posexplode, the page would be rehashed for every line.
    pages = docs.select(page_key.alias("key"), site.alias("site"), "text")
    lines = pages.select(
        "key", "site", posexplode(_line_hashes()).alias("place", "line")
    )
    matches = semi_join(lines.dropna(), boilerplate, ["site", "line"])
    return look_up(
        docs,
        page_key,
        matches.groupBy("key").agg(collect_set("place").alias("value")),
        name,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def drop_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    ratio: float = 0.02,
    min_pages: int = 5,
    copies_once: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of the pages with the same ``host``.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all their text. Lines are
    split on ``\\n``, trimmed and compared by 64-bit hash. They are counted once per page, and every occurrence is
    removed. All rows and columns are returned, with ``n_lines`` and ``n_dropped_lines`` added or replaced.

    Blank lines are always kept. A null text stays null and has no lines; a page with only boilerplate becomes empty.
    Pages with a null host are grouped as one site. Every row counts as a page, including duplicates and rows with a
    null ``doc_id``. With ``copies_once``, a site's pages are deduplicated by their set of lines before counting, so
    that a duplicated article is not treated as boilerplate. A line at exactly ``ratio`` is kept. Pages are never
    truncated. Empty input returns no rows.

    If the boilerplate set is small enough, it is broadcast and no text is shuffled. Otherwise texts are shuffled once,
    by page key. All other shuffles carry hashes.
    """
    site, (positions_col,) = xxhash64(host), unused_column_names(docs, "dropped")
    annotated = _with_boilerplate_positions(
        docs,
        site,
        checkpoint(_find_boilerplate(docs, site, ratio, min_pages, copies_once)),
        positions_col,
    )
    dropped_positions = coalesce(col(positions_col), array())

    def rebuild_text(all_lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), array_size(all_lines) - 1), dropped_positions
        )
        return struct(
            array_join(
                transform(kept_positions, lambda pos: get(all_lines, pos)), "\n"
            ).alias("text"),
            zeroifnull(array_size(all_lines)).cast("long").alias("n_lines"),
            array_size(dropped_positions).cast("long").alias("n_dropped_lines"),
        )

    return with_struct_fields(
        annotated, _evaluate_once(_split_lines(), rebuild_text)
    ).drop(positions_col)
