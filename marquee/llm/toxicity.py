"""Toxicity scoring based on clauses matched by a weighted grammar.

"You are an idiot", "you are not an idiot" and "he called me an idiot" contain the same insult but get very different
weights. Labelled data is used to learn additional insults, in any language, and to calibrate weights to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_size,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sqrt,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from marquee.llm.frames import with_computed_columns, sanitize_text
from marquee.llm.sampling import labelled_sample
from marquee.llm.text import (
    LETTER,
    NUMBER,
    SPACE,
    byte_classes,
    class_table,
    to_binary_array,
    flatten,
)
from marquee.llm.toxicity_grammar import (
    ABUSIVE_SYMBOLS,
    ALPHABET,
    END,
    LEXICON,
    MILD_SYMBOLS,
    ABUSE_LABELS,
    clause_grammar,
)
from marquee.operators.ordering import top_n
from marquee.runtime import checkpoint

_WORD, _NEWLINE, _INSULT, _QUOTE, _PAUSE = map(
    ALPHABET.index, ("word", "newline", "insult", "quote", "pause")
)
_IS_ABUSIVE, _IS_MILD, _IS_DETERMINER = (
    np.isin(ALPHABET, symbols)
    for symbols in (ABUSIVE_SYMBOLS, MILD_SYMBOLS, ("article", "owner"))
)
_CLASSES = {
    word: ALPHABET.index(symbol)
    for symbol, words in LEXICON.items()
    for word in words.split()
} | {"\n": _NEWLINE}

_STEM_LENGTHS = (5, 7)
_STANDARD_ERRORS = 2.5
_PRIOR_STRENGTH = 1.0


def _tokens(
    texts: pa.Array, char_class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return lowercase tokens (words, punctuation and newlines), per-text token offsets and per-text word counts."""
    data, offsets = flatten(pc.utf8_lower(texts))
    classes = byte_classes(data, char_class_table)
    in_word = (classes == LETTER) | (classes == NUMBER)
    is_boundary = np.append(data & 0xC0 != 0x80, True)
    is_boundary[1:-1] &= ~(in_word[1:] & in_word[:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = (classes[boundaries[:-1]] != SPACE) | (
        data[boundaries[:-1]] == ord("\n")
    )
    starts = boundaries[:-1][is_token]
    n_words = np.diff(np.searchsorted(starts[in_word[starts]], offsets))
    return (
        to_binary_array(data, boundaries).filter(is_token).view(pa.large_string()),
        np.searchsorted(starts, offsets),
        n_words,
    )


def _classify_tokens(
    tokens: pa.Array, offsets: np.ndarray, insults: list[str], stems: list[str]
) -> np.ndarray:
    """Map each token to its grammar symbol, reclassifying unknown or mild words as insults if they match a learned term.

    A mild word after an article or possessive, as in "your trash", keeps its class and is left to the grammar.
    """
    dict_encoded = tokens.dictionary_encode()
    lexicon_indices = pc.index_in(
        dict_encoded.dictionary, pa.array(list(_CLASSES), pa.large_string())
    ).fill_null(len(_CLASSES))
    is_learned = pc.is_in(dict_encoded.dictionary, pa.array(insults, pa.large_string()))
    for length in {len(stem) for stem in stems}:
        prefixes = pc.utf8_slice_codeunits(dict_encoded.dictionary, 0, length)
        is_learned = pc.or_(
            is_learned, pc.is_in(prefixes, pa.array(stems, pa.large_string()))
        )
    symbols = np.array([*_CLASSES.values(), _WORD], np.uint8)[
        lexicon_indices.to_numpy()
    ][dict_encoded.indices.to_numpy()]

    candidates = np.flatnonzero(
        is_learned.to_numpy(zero_copy_only=False)[dict_encoded.indices.to_numpy()]
    )
    lacks_determiner = ~_IS_DETERMINER[symbols[candidates - 1]] | np.isin(
        candidates, offsets
    )
    symbols[
        candidates[
            (symbols[candidates] == _WORD)
            | (_IS_MILD[symbols[candidates]] & lacks_determiner)
        ]
    ] = _INSULT
    return symbols


def _replace_unpaired_quotes(symbols: np.ndarray) -> list[int]:
    """Replace a line's unclosed quote with a pause, so the rest of the line is not discounted as reported speech."""
    line_symbols = symbols.tolist()
    quote_indices = np.flatnonzero(symbols == _QUOTE)
    if len(quote_indices) % 2:
        line_symbols[quote_indices[-1]] = _PAUSE
    return line_symbols


def _match_clauses(
    symbols: list[int], arcs: list[list[tuple]]
) -> Iterator[tuple[int, int, str, float]]:
    """Run the grammar over one line and yield the token range, pattern and weight of each abusive clause."""
    state, start, tags, weight = 0, 0, (), 1.0
    for position, symbol in enumerate([*symbols, _NEWLINE]):
        state, output, arc_weight = arcs[state][symbol]
        weight *= arc_weight
        if output:
            tags = {*tags, *output}
            if END in tags:
                if tags & ABUSE_LABELS:
                    yield start, position, " ".join(
                        sorted(tags - {END})
                    ).lower(), weight
                start, tags, weight = position + 1, (), 1.0


def _find_abusive_clauses(
    tokens: pa.Array, symbols: np.ndarray, offsets: np.ndarray, arcs: list[list[tuple]]
) -> list[list[dict]]:
    """Return the abusive clauses of each text. Lines without an abusive word cannot match and are skipped."""
    line_offsets = np.union1d(offsets, np.flatnonzero(symbols == _NEWLINE))
    candidate_lines = (
        np.unique(
            np.searchsorted(line_offsets, np.flatnonzero(_IS_ABUSIVE[symbols]), "right")
        )
        - 1
    )
    clauses = [[] for _ in offsets[1:]]
    for line_start, line_end in zip(
        line_offsets[candidate_lines], line_offsets[candidate_lines + 1], strict=True
    ):
        line_tokens = tokens[line_start:line_end].to_numpy(zero_copy_only=False)
        clauses[np.searchsorted(offsets, line_start, "right") - 1] += [
            {
                "words": " ".join(line_tokens[start:end]),
                "pattern": pattern,
                "weight": weight,
            }
            for start, end, pattern, weight in _match_clauses(
                _replace_unpaired_quotes(symbols[line_start:line_end]), arcs
            )
        ]
    return clauses


def _build_feature_matrix(weight: np.ndarray, density: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(weight)), np.log1p(weight), np.log1p(density)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_coefficients(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards ``prior``, by Newton's method with backtracking line search."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        penalty = _PRIOR_STRENGTH * np.square(coefficients - prior).sum() / 2
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty

    coefficients = prior
    for _ in range(50):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            break
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
    return coefficients


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep one example per MinHash near-duplicate group, so their rare words are not all mistaken for insults."""
    n_shingles = greatest(array_size("words") - 3, lit(1))
    shingles = arrays_zip(
        *(F.slice("words", start, n_shingles) for start in range(1, 5))
    )
    for seed in range(2):
        min_hash = array_min(
            transform(shingles, lambda shingle: xxhash64(lit(seed), shingle))
        )
        examples = top_n(
            examples.withColumn("lowest", min_hash), ["lowest"], ["doc_id"], 1
        )
    return examples.drop("lowest", "rank")


def _wilson_lower_bound_exceeds(
    successes: Column, trials: Column, threshold: float
) -> Column:
    """Check whether the Wilson score lower bound for ``successes`` out of ``trials`` exceeds ``threshold``."""
    return successes - trials * threshold > _STANDARD_ERRORS * sqrt(
        trials * threshold * (1 - threshold)
    )


def _prefix_stems(word: Column) -> Column:
    return array_compact(
        array(
            *(when(F.length(word) >= n, substring(word, 1, n)) for n in _STEM_LENGTHS)
        )
    )


def _explode_distinct_terms(terms: Column) -> Column:
    return explode(array_distinct(terms)).alias("term")


def _learn_insults(
    sample: DataFrame, min_documents: int, max_terms: int
) -> tuple[frozenset[str], frozenset[str]]:
    """Return the words and stems whose toxic rate is significantly above the midpoint between the base rate and 1.

    A stem must occur in at least three distinct word forms in toxic documents.
    """
    tokenized = sample.withColumn(
        "words", regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    ).drop("text")
    toxic_examples = checkpoint(_drop_near_duplicates(tokenized.where("label = 1")))
    doc_terms = (
        tokenized.where("label = 0")
        .unionByName(toxic_examples)
        .select("label", _explode_distinct_terms(col("words")))
    )
    word_counts = checkpoint(
        doc_terms.groupBy("term").agg(
            F.sum("label").alias("toxic"), count("*").alias("total")
        )
    )
    base_rate = (
        word_counts.agg(try_divide(F.sum("toxic"), F.sum("total"))).first()[0] or 0.0
    )

    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("total").alias("total")]
    by_stem = word_counts.withColumn(
        "term", explode(_prefix_stems(col("term")))
    ).groupBy("term")
    stem_counts = (
        by_stem.agg(*sum_exprs, count_if(col("toxic") > 0).alias("forms"))
        .where("forms >= 3")
        .drop("forms")
    )
    stem_doc_freq = (
        toxic_examples.select(
            _explode_distinct_terms(F.flatten(transform("words", _prefix_stems)))
        )
        .groupBy("term")
        .count()
    )
    stem_counts = stem_counts.join(
        stem_doc_freq.where(col("count") >= min_documents), "term", "left_semi"
    )
    word_counts = word_counts.where(col("toxic") >= min_documents)
    terms = word_counts.withColumn("stem", lit(False)).unionByName(
        stem_counts.withColumn("stem", lit(True))
    )
    selected = (
        terms.where(
            _wilson_lower_bound_exceeds(col("toxic"), col("total"), (1 + base_rate) / 2)
        )
        .limit(max_terms + 1)
        .collect()
    )
    if len(selected) > max_terms:
        raise ValueError(
            f"the labels teach more than {max_terms} insults; raise max_terms if tasks can hold them"
        )
    return frozenset(row.term for row in selected if not row.stem), frozenset(
        row.term for row in selected if row.stem
    )


@dataclass(frozen=True)
class ToxicityScorer:
    """Toxicity model with learned insults, stems and logistic coefficients. The defaults suit plain English."""

    insults: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    coefficients: tuple[float, float, float] = (-4.0, 3.0, 1.5)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_examples: int = 16_384,
        min_documents: int = 3,
        max_terms: int = 20_000,
    ) -> ToxicityScorer:
        """Fit a scorer on the full text of at most ``max_examples`` documents labelled 1 (toxic) or 0 in ``labels``.

        Each learned insult must occur in at least ``min_documents`` toxic documents after near-duplicate removal.
        The terms are broadcast, so learning more than ``max_terms`` raises ``ValueError``. Other label values are
        ignored, and the defaults are kept if there are no valid labels.
        """
        sample = checkpoint(labelled_sample(docs, labels, label_col, max_examples))
        scorer = cls(*_learn_insults(sample, min_documents, max_terms))
        scored = (
            scorer.score(sample)
            .select("doc_id", "label", "clause_weight", "clause_density")
            .toArrow()
        )
        _, targets, weight, density = (
            column.to_numpy() for column in scored.sort_by("doc_id").columns
        )
        coefficients = _fit_coefficients(
            _build_feature_matrix(weight, density),
            targets,
            np.array(scorer.coefficients),
        )
        return replace(scorer, coefficients=tuple(coefficients.tolist()))

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add or replace ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and the clause columns.

        ``clauses`` lists the words, pattern and weight of every match in the full ``text``. The score is a logistic
        function of ``clause_weight`` (their total weight) and ``clause_density`` (roughly the weight per 100 words),
        so a single abusive word does not flag a long text.

        Null and empty texts have no clauses and score the same as any other text without a match. Rows, including
        duplicates, are scored independently and without a shuffle. Empty input returns no rows.
        """
        model = (
            sorted(self.insults),
            sorted(self.stems),
            clause_grammar(),
            class_table(),
        )
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
        coefficients = np.array(self.coefficients)

        def score_batch(texts: pa.Array) -> tuple:
            insults, stems, arcs, char_class_table = broadcast_model.value
            tokens, offsets, n_words = _tokens(texts, char_class_table)
            clauses = _find_abusive_clauses(
                tokens, _classify_tokens(tokens, offsets, insults, stems), offsets, arcs
            )
            weight = np.array(
                [
                    sum(clause["weight"] for clause in doc_clauses)
                    for doc_clauses in clauses
                ],
                np.float64,
            )
            density = 100 * weight / (n_words + 25)
            scores = _sigmoid(
                _build_feature_matrix(weight, density) @ coefficients
            ).round(9)
            return (
                scores,
                (scores >= threshold).astype(np.int32),
                weight,
                density,
                clauses,
            )

        output_schema = """
            score double, predicted int, clause_weight double, clause_density double,
            clauses array<struct<words: string, pattern: string, weight: double>>
        """
        return with_computed_columns(docs, sanitize_text(), score_batch, output_schema)
