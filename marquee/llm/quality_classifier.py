"""Score document quality by a k-nearest-neighbour vote over labelled examples in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marquee.llm.frames import with_computed_columns, sanitize_text
from marquee.llm.sampling import labelled_sample
from marquee.llm.text import (
    byte_classes,
    class_table,
    to_binary_array,
    flatten,
    owners,
    shingle_hashes,
    word_hashes,
)

# Character groups that get their own shape class, in addition to the four base character classes.
_EXTRA_SHAPE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:'\"-()", b"!?", b"\n")
_NUM_SHAPES = 4 + len(_EXTRA_SHAPE_CLASSES)
_WORD_BUCKETS = 256
_FREQUENCY_LEVELS = 12
NUM_TERMS = _NUM_SHAPES**3 + _WORD_BUCKETS + 2 * _FREQUENCY_LEVELS

_BLOCK_ROWS = 512
_TIE_TOLERANCE = 1e-9


def _build_shape_table() -> np.ndarray:
    table = class_table().copy()
    for shape, characters in enumerate(_EXTRA_SHAPE_CLASSES, 4):
        table[list(characters)] = shape
    return table


def _sqrt_term_frequencies(
    n_rows: int,
    row_idx: np.ndarray,
    terms: np.ndarray,
    n_terms: int,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies, a unit vector independent of text length."""
    term_counts = np.bincount(
        row_idx * n_terms + terms, counts, n_rows * n_terms
    ).reshape(n_rows, n_terms)
    return np.sqrt(term_counts / np.maximum(term_counts.sum(axis=1, keepdims=True), 1))


def _count_hashes(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    keys, counts = np.unique(
        owners(bounds) << 48 | (hashes >> np.uint64(16)).astype(np.int64),
        return_counts=True,
    )
    return keys >> 48, counts


def _log2_bucket(values: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(values).astype(np.int64), _FREQUENCY_LEVELS - 1)


def term_vectors(texts: pa.Array, shape_table: np.ndarray) -> np.ndarray:
    """Build a term vector for each text from four feature groups.

    The groups are character shape trigrams, hashed words, bucketed relative word frequencies and bucketed three-word
    shingle counts. A text with no words maps to the zero vector.
    """
    n_rows = len(texts)
    data, bounds = flatten(texts)
    shapes = byte_classes(data, shape_table).astype(np.uint16)
    trigrams = shapes.copy()
    for _ in range(2):
        trigrams[1:] = trigrams[:-1] * _NUM_SHAPES
        trigrams[bounds[bounds < len(data)]] = 0
        trigrams += shapes

    hashes, word_bounds = word_hashes(texts)
    n_words = np.diff(word_bounds)
    word_rows, word_counts = _count_hashes(hashes, word_bounds)
    shingle_rows, shingle_counts = _count_hashes(
        *shingle_hashes(hashes, word_bounds, 3)
    )
    feature_groups = [
        _sqrt_term_frequencies(n_rows, owners(bounds), trigrams, _NUM_SHAPES**3),
        _sqrt_term_frequencies(
            n_rows,
            owners(word_bounds),
            (hashes % _WORD_BUCKETS).astype(np.int64),
            _WORD_BUCKETS,
        ),
        _sqrt_term_frequencies(
            n_rows,
            word_rows,
            _log2_bucket(n_words[word_rows] / word_counts),
            _FREQUENCY_LEVELS,
            word_counts,
        ),
        _sqrt_term_frequencies(
            n_rows,
            shingle_rows,
            _log2_bucket(shingle_counts),
            _FREQUENCY_LEVELS,
            shingle_counts,
        ),
    ]
    return np.hstack(feature_groups) * (n_words > 0)[:, None]


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts.slice(start, _BLOCK_ROWS) for start in range(0, len(texts), _BLOCK_ROWS)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def knn_vote(
    cosines: np.ndarray, labels: np.ndarray, neighbours: int, sharpness: float
) -> np.ndarray:
    """Return the mean label of each row's nearest neighbours (columns), weighted by ``cosine ** sharpness``.

    Columns tied with the k-th neighbour are included. Rows with no positive cosine similarity score 0.
    """
    kth = cosines.shape[1] - min(neighbours, cosines.shape[1])
    cutoff = np.maximum(
        np.partition(cosines, kth, axis=1)[:, kth, None] - _TIE_TOLERANCE,
        _TIE_TOLERANCE,
    )
    row, column = np.nonzero(cosines >= cutoff)
    weights = (cosines[row, column] / cosines.max(axis=1)[row]) ** sharpness
    positive, total = (
        np.bincount(row, votes, len(cosines))
        for votes in (weights * labels[column], weights)
    )
    return positive / np.maximum(total, 1e-300)


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN classifier holding the term-to-latent-space projection and the examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 4096,
        dimensions: int = 48,
    ) -> QualityClassifier:
        """Fit on the full text of at most ``max_examples`` documents that ``labels`` marks as 1 (good) or 0.

        Terms are weighted by inverse document frequency and reduced with a truncated SVD. The model holds at most
        ``(max_examples + NUM_TERMS) * dimensions`` values, regardless of corpus size.
        """
        shape_table = _build_shape_table()

        def vectorize(texts: pa.Array) -> tuple:
            vectors = np.vstack(
                [term_vectors(block, shape_table) for block in _blocks(texts)]
            ).astype(np.float32)
            return (
                to_binary_array(vectors.ravel(), np.arange(len(texts) + 1) * NUM_TERMS),
            )

        sample = labelled_sample(docs, labels, label_col, max_examples)
        table = (
            with_computed_columns(sample, col("text"), vectorize, "terms binary")
            .drop("text")
            .toArrow()
            .sort_by("doc_id")
        )
        terms = np.frombuffer(b"".join(table["terms"].to_pylist()), np.float32).reshape(
            -1, NUM_TERMS
        )
        idf = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1
        tfidf = _normalize_rows(terms * idf)
        eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        projection = (
            idf[:, None]
            * eigenvectors[:, eigenvalues > _TIE_TOLERANCE][:, -dimensions:]
        )
        return cls(
            projection,
            _normalize_rows(terms @ projection),
            table["label"].to_numpy().astype(np.float64),
        )

    def score(
        self,
        docs: DataFrame,
        threshold: float = 0.3,
        neighbours: int = 15,
        sharpness: float = 16,
    ) -> DataFrame:
        """Add or replace ``score`` (0 to 1) and ``predicted``, which is 1 where the score is at least ``threshold``.

        The examples are broadcast and each full ``text`` is compared with all of them, one block of rows at a time,
        with no shuffle. Null texts and texts with no words score 0. If the model has no examples, all other texts score
        0.5. Examples tied with the k-th neighbour all vote. Rows are scored independently, so duplicates get the same
        score. An empty input returns no rows.
        """
        sc = docs.sparkSession.sparkContext
        broadcast = sc.broadcast(
            (self.projection, self.examples, self.labels, _build_shape_table())
        )

        def score_block(texts: pa.Array) -> np.ndarray:
            projection, examples, labels, shape_table = broadcast.value
            terms = term_vectors(texts, shape_table)
            if not len(examples):
                return terms.any(axis=1) / 2
            return knn_vote(
                _normalize_rows(terms @ projection) @ examples.T,
                labels,
                neighbours,
                sharpness,
            )

        def score_batch(texts: pa.Array) -> tuple:
            scores = np.concatenate(
                [score_block(block) for block in _blocks(texts)]
            ).round(9)
            return scores, (scores >= threshold).astype(np.int32)

        return with_computed_columns(
            docs, sanitize_text(), score_batch, "score double, predicted int"
        )
