"""Test text statistics against a Python reference, and cutoff calibration on synthetic statistics."""

from __future__ import annotations

import random
from collections import Counter
from math import exp, fsum, lgamma, log

import pytest
from pyspark.sql.functions import col

from marquee.llm import quality_rules
from marquee.llm.quality_rules import (
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    with_text_statistics,
)
from tests.llm.corpus import (
    LABELS_SCHEMA,
    collect_by_id,
    create_documents_df,
    generate_text,
    split_words,
    with_clashing_columns,
)

SYMBOL_RATIOS = {"symbols_per_word": ("n_symbols", "n_words")}
STATISTICS_SCHEMA = (
    "doc_id long, lang string, n_symbols long, n_words long, base_failed boolean"
)


def compute_text_statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_word_count,
        "base_failed": len(words) < 50 or 2 * repeated_word_count > len(words),
    }


def test_text_statistics_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        *"aA#<😀\xa0 \x1c\r\x0b",
        " a",
        " b ",
        "\n",
        "\n",
    ]
    unique_words = [f"w{i}" for i in range(45)]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(300)]
    texts += [
        None,
        "a",
        "a a",
        "a a a",
        "a a a a",
        " ".join(unique_words + unique_words[:15]),
        " ".join(unique_words + unique_words[:16]),
    ]
    texts += [generate_text(0, 60_000), "spam " * 60_000]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "no id")]
    )
    actual = collect_by_id(
        with_text_statistics(with_clashing_columns(docs_df, "n_words", "base_failed"))
    )
    assert len(actual) == len(texts) + 1
    for row in actual.values():
        assert (
            compute_text_statistics(row["text"]).items() <= row.items()
            and row["_words"] == "mine"
        )


def test_binomial_cdf_matches_exact_sum(spark):
    def compute_exact_cdf(k: int, n: int) -> float:
        log_coefficients = (
            lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) for i in range(k + 1)
        )
        return fsum(
            exp(log_coefficient + i * log(0.05) + (n - i) * log(0.95))
            for i, log_coefficient in enumerate(log_coefficients)
        )

    cases_df = spark.createDataFrame(
        [(0, 59), (1, 1), (3, 200), (4096, 83_000), (9_900, 200_000)], "k long, n long"
    )
    for k, n, actual in cases_df.select(
        "k", "n", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        assert actual == pytest.approx(compute_exact_cdf(k, n), rel=1e-7)


def test_calibration_relaxes_cutoffs_per_stratum_and_omits_strata_with_too_few_labels(
    spark,
):
    rng = random.Random(1)
    groups = [
        ("plain", 1, 4000, 0, 100),
        ("plain", 0, 4000, 130, 900),
        (None, 1, 600, 0, 240),
        ("rare", 1, 30, 0, 100),
    ]
    samples = [
        (lang, label, rng.randint(low, high))
        for lang, label, count, low, high in groups
        for _ in range(count)
    ]
    rows = [
        (i, lang, symbol_count, 1000, False)
        for i, (lang, _, symbol_count) in enumerate(samples)
    ]
    label_rows = [(i, label, None) for i, (_, label, _) in enumerate(samples)] + [
        (0, None, None),
        (None, 1, None),
    ]
    statistics_df = spark.createDataFrame(rows + rows[-30:] * 20, STATISTICS_SCHEMA)
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    cutoffs_df = calibrate_cutoffs(
        statistics_df, labels_df, false_rejection_cost=1.0, rules=SYMBOL_RATIOS
    )

    actual = collect_by_id(cutoffs_df, "stratum")
    assert actual.keys() == {"plain", None}
    assert all(row["p_value"] <= 0.05 / 3 for row in actual.values())
    assert (
        actual["plain"]["slack"] == 1
        and 0.1 <= dict(actual["plain"]["cutoffs"])["symbols_per_word"] <= 0.16
    )
    assert 0.95 * 0.24 <= dict(actual[None]["cutoffs"])["symbols_per_word"] <= 0.4


@pytest.mark.parametrize(("limit", "shuffled"), [(2**20, False), (10, True)])
def test_apply_cutoffs_handles_boundary_values_and_missing_cutoffs(
    cluster_like, monkeypatch, capsys, limit, shuffled
):
    monkeypatch.setattr(quality_rules, "_BROADCAST_BYTES", limit)
    cutoffs = [(lang, {"symbols_per_word": 0.25}) for lang in ("en", None)]
    cutoffs = cluster_like.createDataFrame(
        cutoffs, "stratum string, cutoffs map<string, double>"
    )
    rows = [
        (1, "en", 25, 100, False),
        (2, "en", 26, 100, False),
        (3, None, 26, 100, False),
        (4, "xx", 99, 100, False),
    ]
    statistics_df = cluster_like.createDataFrame(
        [*rows, rows[0], (None, "en", 0, 0, True)], STATISTICS_SCHEMA
    )
    result_df = apply_cutoffs(
        with_clashing_columns(statistics_df, "kept", "cutoffs", "stratum"),
        cutoffs,
        rules=SYMBOL_RATIOS,
    )
    actual = collect_by_id(result_df)
    assert {i: row["kept"] for i, row in actual.items()} == {
        1: True,
        2: False,
        3: False,
        4: True,
        None: False,
    }
    assert (actual[1]["failed_rules"], actual[2]["failed_rules"]) == (
        [],
        ["symbols_per_word"],
    )
    result_df.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == shuffled
