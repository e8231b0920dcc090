"""Quality rules with cutoffs calibrated to give a statistical bound on the false rejection rate.

Calibration follows "learn then test" (Angelopoulos et al., 2021). A quarter of the labelled documents is used to fit a
candidate cutoff for each rule. The rest form the holdout set: in each stratum, an exact binomial test determines how
far the candidates must be relaxed to bound the false rejection rate. All logic uses DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from math import log
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    desc,
    exp,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    ln,
    log1p,
    log2,
    map_from_entries,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.llm.frames import (
    unused_column_names,
    look_up,
    sanitize_text,
    with_struct_fields,
)
from marquee.llm.sampling import binary_labels
from marquee.runtime import checkpoint

_WORD = r"[^\x20\x09-\x0D]+"

# Each rule is a (numerator, denominator) pair of statistics. Higher ratios indicate lower quality.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capitals_per_word": ("n_capital_runs", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}

# Multipliers used to relax the candidate cutoffs.
SLACK_FACTORS = (1.0, 1.05, 1.1, 1.2, 1.35, 1.5, 2.0, 3.0, 5.0, 10.0)

_LEVELS_PER_DOUBLING = 8
_SMALLEST_VALUE = 2.0**-8
_TERM_BATCH_SIZE = 4096
_BROADCAST_BYTES = 16 * 2**20

Rules = Mapping[str, tuple[str, str]]


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = array_size(words) - 2
    slices = [
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    return when(
        n_trigrams > 1,
        sort_array(arrays_zip(*slices, sequence(lit(1), n_trigrams).alias("place"))),
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def matches_at(trigram: Column, index: Column) -> Column:
        other = get(trigrams, index)
        return (
            (trigram["c"] == other["c"])
            & (trigram["b"] == other["b"])
            & (trigram["a"] == other["a"])
        )

    repeated = F.filter(
        trigrams,
        lambda trigram, i: matches_at(trigram, i - 1) | matches_at(trigram, i + 1),
    )
    positions = flatten(
        transform(
            repeated, lambda trigram: sequence(trigram["place"], trigram["place"] + 2)
        )
    )
    return coalesce(array_size(array_distinct(positions)), lit(0))


def with_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50
) -> DataFrame:
    """Add or replace ``base_failed`` and the statistics used by the rules, computed over the full ``text``.

    Words are delimited by ASCII whitespace. The columns are:

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    - ``n_capital_runs``: runs of two or more uppercase letters.
    - ``base_failed``: whether the text is too short or too repetitive, regardless of stratum.

    Null or empty text has zero counts and fails. The cost per text is dominated by sorting its trigrams.
    """
    text_col, words_col, lines_col, trigrams_col = unused_column_names(
        docs, "text", "words", "lines", "windows"
    )
    words_df = docs.withColumn(text_col, sanitize_text()).withColumn(
        words_col, regexp_extract_all(text_col, lit(_WORD), 0)
    )
    trigrams_df = with_struct_fields(
        words_df, struct(_sorted_trigrams(col(words_col)).alias(trigrams_col))
    )
    lines_df = trigrams_df.withColumn(
        lines_col, F.filter(split(text_col, "\n"), lambda line: line.rlike(_WORD))
    )
    counts = {
        "n_words": array_size(words_col),
        "word_chars": length(array_join(words_col, "")),
        "n_symbols": regexp_count(text_col, lit("[#*$%&|<>]")),
        "n_lines": array_size(lines_col),
        "n_dup_lines": array_size(lines_col) - array_size(array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_words(col(trigrams_col)),
        "n_capital_runs": regexp_count(text_col, lit(r"\p{Lu}{2,}")),
    }
    stats_df = with_struct_fields(
        lines_df,
        struct(*(count.cast("long").alias(name) for name, count in counts.items())),
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeated_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | is_repetitive
    return stats_df.drop(text_col, words_col, lines_col, trigrams_col).withColumn(
        "base_failed", base_failed
    )


def _build_rule_map(rules: Rules, value_fn: Callable[[str], Column]) -> Column:
    return create_map(*(expr for name in rules for expr in (lit(name), value_fn(name))))


def _rule_ratio(rules: Rules, name: str) -> Column:
    return zeroifnull(try_divide(*rules[name]))


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space with bounded memory."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + ln((trials - k + 1) / k)
            + log(probability / (1 - probability))
        )
        log_total = greatest(log_term, acc["total"]) + log1p(
            exp(-F.abs(log_term - acc["total"]))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    def add_batch(acc: Column, start: Column) -> Column:
        return aggregate(
            sequence(start, least(successes, start + _TERM_BATCH_SIZE - 1)),
            acc,
            add_term,
        )

    log_p_zero = trials * log(1 - probability)
    initial = struct(log_p_zero.alias("term"), log_p_zero.alias("total")).cast(
        "struct<term: double, total: double>"
    )
    batch_starts = sequence(lit(1), successes, lit(_TERM_BATCH_SIZE))
    return exp(
        when(
            successes > 0, aggregate(batch_starts, initial, add_batch)["total"]
        ).otherwise(log_p_zero)
    )


def _propose_cutoffs(examples_df: DataFrame, false_rejection_cost: float) -> DataFrame:
    """Return a single row mapping each rule to the cutoff that maximizes its cost-weighted gain.

    Cutoffs lie midway between consecutive non-empty bins on a log scale. Rules with no positive gain are omitted.
    """
    level = ceil(log2(greatest("value", lit(_SMALLEST_VALUE))) * _LEVELS_PER_DOUBLING)
    values_df = examples_df.select("label", explode("values").alias("rule", "value"))
    bin_gain = F.sum(when(col("label") == 0, 1.0).otherwise(-false_rejection_cost))
    bins_df = values_df.groupBy("rule", level.alias("level")).agg(
        bin_gain.alias("worth")
    )

    rule_window = Window.partitionBy("rule").orderBy(desc("level"))
    midpoint = (col("level") - 1 + lead("level").over(rule_window)) / 2
    gains_df = bins_df.select(
        "rule",
        F.sum("worth").over(rule_window).alias("gain"),
        F.pow(lit(2.0), midpoint / _LEVELS_PER_DOUBLING).alias("cutoff"),
    )
    best_df = (
        gains_df.where("gain > 0")
        .dropna()
        .groupBy("rule")
        .agg(F.max(struct("gain", "cutoff")).alias("best"))
    )
    return best_df.agg(map_from_entries(collect_list(struct("rule", "best.cutoff"))))


def calibrate_cutoffs(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    false_rejection_cost: float = 25.0,
    rules: Rules = RULES,
) -> DataFrame:
    """Find the strictest cutoffs per stratum that meet the false rejection bound, using all labelled documents.

    With probability at least ``1 - error_probability``, simultaneously across all strata, the combined rules reject at
    most ``max_false_rejection`` of the good documents (label 1) that pass the base rules. A Bonferroni correction is
    applied across strata. Relaxing cutoffs never increases rejections, so the slack factors within a stratum form a
    fixed-sequence test and need no further correction. When fitting candidate cutoffs, a good document has
    ``false_rejection_cost`` times the weight of a bad one.

    Returns ``stratum``, ``n_holdout``, ``slack``, ``n_rejected``, ``p_value`` and ``cutoffs``, a map keyed by rule.
    Strata with too few labels to reach significance are omitted. Null is treated as its own stratum. Null labels are
    ignored, and duplicate rows are counted once.
    """
    input_cols = sorted({column for ratio in rules.values() for column in ratio})
    passing_df = statistics.where(~col("base_failed")).select(
        "doc_id", col(stratum_col).alias("stratum"), *input_cols
    )
    labelled_df = checkpoint(
        passing_df.join(binary_labels(labels, label_col), "doc_id").distinct()
    )
    examples_df = labelled_df.withColumn(
        "values", _build_rule_map(rules, lambda name: _rule_ratio(rules, name))
    )
    is_train = pmod(xxhash64("doc_id"), lit(4)) == 0
    candidate_cutoffs = checkpoint(
        _propose_cutoffs(examples_df.where(is_train), false_rejection_cost)
    ).scalar()

    def relax_cutoffs(slack: Column) -> Column:
        return transform_values("proposal", lambda _, cutoff: cutoff * slack)

    holdout_df = examples_df.where(~is_train & (col("label") == 1)).withColumn(
        "proposal", candidate_cutoffs
    )
    rejection_counts = [
        struct(
            lit(slack).alias("slack"),
            count_if(_fails_any_rule(rules, relax_cutoffs(lit(slack)))).alias(
                "n_rejected"
            ),
        )
        for slack in SLACK_FACTORS
    ]
    strata_df = holdout_df.groupBy("stratum").agg(
        F.count("*").alias("n_holdout"), array(*rejection_counts).alias("trials")
    )
    tests_df = (
        strata_df.select("stratum", "n_holdout", inline("trials"))
        .where(col("n_rejected") < max_false_rejection * col("n_holdout"))
        .withColumn(
            "p_value",
            binomial_cdf(col("n_rejected"), col("n_holdout"), max_false_rejection),
        )
    )
    significant_df = tests_df.where(
        col("p_value") * strata_df.agg(F.count("*")).scalar() <= error_probability
    )
    min_slack_test = F.min(struct("slack", "n_rejected", "p_value")).alias("test")
    strictest_df = significant_df.groupBy("stratum", "n_holdout").agg(min_slack_test)
    selected_df = strictest_df.select(
        "stratum", "n_holdout", "test.*", candidate_cutoffs.alias("proposal")
    )
    return checkpoint(
        selected_df.withColumn("cutoffs", relax_cutoffs(col("slack"))).drop("proposal")
    )


def _exceeds_cutoff(rules: Rules, name: str, cutoffs: Column) -> Column:
    return _rule_ratio(rules, name) > try_element_at(cutoffs, lit(name))


def _fails_any_rule(rules: Rules, cutoffs: Column) -> Column:
    return reduce(or_, (_exceeds_cutoff(rules, name, cutoffs) for name in rules))


def apply_cutoffs(
    statistics: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Rules = RULES,
) -> DataFrame:
    """Add or replace ``failed_rules`` and ``kept``, which is true if a row passes all calibrated and base rules.

    A value equal to its cutoff passes. Strata without cutoffs use only the base rules. Every row is evaluated,
    including duplicates. The cutoffs table is broadcast to avoid a shuffle if its measured size is within the limit.
    Empty input returns no rows.
    """
    (cutoffs_col,) = unused_column_names(statistics, "cutoffs")
    lookup_df = cutoffs.select(
        col("stratum").alias("key"), col("cutoffs").alias("value")
    )
    if (
        lookup_df.agg(zeroifnull(F.sum(octet_length(to_json(struct("*")))))).first()[0]
        <= _BROADCAST_BYTES
    ):
        lookup_df = broadcast(lookup_df)
    failed_rules = array_compact(
        array(
            *(
                when(_exceeds_cutoff(rules, rule, col(cutoffs_col)), rule)
                for rule in rules
            )
        )
    )
    evaluated_df = (
        look_up(statistics, col(stratum_col), lookup_df, cutoffs_col)
        .withColumn("failed_rules", failed_rules)
        .drop(cutoffs_col)
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & (array_size("failed_rules") == 0)
    )
