"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import collect_records

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

SYLLABLES = {
    "aa": "ka lo mi nu ta re shi wa pon ke".split(),
    "bb": "brü sch ung eit ver gel pf tz ach ö".split(),
    "cc": "да ни ко пре сто ви ж ля мы ро".split(),
}


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(repr(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``documents`` DataFrame, padding missing trailing columns with nulls."""
    return spark.createDataFrame(
        [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS_SCHEMA
    )


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus others likely to cause name collisions or quoting errors."""
    edge_case_names = ("a.b", "_salt", "_words", "_dropped", "key", "value", "label")
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*names, *edge_case_names))
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int | None, dict]:
    """Collect rows into a dict keyed by ID, asserting that rows with the same ID are equal."""
    rows_by_id: dict[int | None, dict] = {}
    for row in collect_records(df):
        assert rows_by_id.setdefault(row[key], row) == row
    return rows_by_id


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its connected component by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    while unresolved_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unresolved_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
