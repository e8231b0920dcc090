"""Configuration for training, routing and evaluation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

_COUNTS = (
    "max_terms",
    "neighbours",
    "n_factors",
    "min_interactions",
    "min_neighbour_ratings",
    "hybrid_from",
    "collaborative_from",
    "blend_depth",
    "cutoff",
)
_RANGES = {
    "min_similarity": (1e-6, 1),
    "min_vote": (0, 10),
    "recall": (0.01, 1),
    "genre_weight": (1e-6, 1e6),
    "liked_rating": (1, 5),
    "lead_percent": (1, 100),
    "holdout_percent": (1, 99),
}


@dataclass(frozen=True)
class Settings:
    """Tunable recommender parameters. Values are validated on construction, before any job runs."""

    # Popularity: weights for the trending signal, the vote average and the vote count.
    popularity_weights: tuple[float, float, float] = (0.4, 0.3, 0.3)

    # Content: vocabulary options, genre weight, and the thresholds for qualifying as a content neighbour.
    max_terms: int = 2000
    stop_words: tuple[str, ...] = ()
    genre_weight: float = 2.0
    min_similarity: float = 0.3
    min_vote: float = 6.0

    # Neighbour tables. Exact search can take quadratic time. Approximate search makes about 1,000-2,000 comparisons
    # per row, and stops once it reaches the target ``recall``.
    neighbours: int = 50
    approximate: bool = False
    recall: float = 0.9

    # Collaborative filtering: minimum ratings per user for training and for neighbour-based recommendations.
    n_factors: int = 50
    min_interactions: int = 3
    min_neighbour_ratings: int = 5

    # Routing: minimum rating counts for the hybrid and the mainly collaborative strategies.
    hybrid_from: int = 3
    collaborative_from: int = 10

    # Recommendation lists: the leading section's share, and the collaborative, content and popularity blend weights.
    lead_percent: int = 70
    blend_weights: tuple[float, float, float] = (0.4, 0.4, 0.2)
    blend_depth: int = 50

    # Evaluation: the minimum rating that counts as a like, the holdout percentage, and k for top-k metrics.
    liked_rating: float = 4.0
    holdout_percent: int = 20
    cutoff: int = 5

    def __post_init__(self) -> None:
        for name in _COUNTS:
            value = getattr(self, name)
            if not isinstance(value, int) or value < 1:
                raise ValueError(
                    f"{name} must be a positive whole number, not {value!r}"
                )
        for name, (low, high) in _RANGES.items():
            value = getattr(self, name)
            if not isinstance(value, int | float) or not low <= value <= high:
                raise ValueError(f"{name} must lie from {low} to {high}, not {value!r}")
        for name in ("popularity_weights", "blend_weights"):
            weights = getattr(self, name)
            if len(weights) != 3 or min(weights) < 0:
                raise ValueError(
                    f"{name} must be three weights of 0 or more, not {weights!r}"
                )
        if self.hybrid_from > self.collaborative_from:
            raise ValueError("hybrid_from must not exceed collaborative_from")

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, rejecting unknown keys so that typos are not silently ignored."""
        unknown_keys = sorted(set(values) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        return cls(
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in values.items()
            }
        )


@dataclass(frozen=True)
class TaskMemoryLimits:
    """Per-task memory limits for matrix jobs. These do not affect the results of exact computations."""

    # Maximum movie or user vectors on each side of a comparison.
    vectors: int = 8192
    # Maximum ratings on each side of a sparse comparison.
    ratings: int = 2_000_000
    # Maximum ratings multiplied by latent factors at once; also the maximum history length before splitting.
    block: int = 250_000


DEFAULTS = Settings()
APPROXIMATE = Settings(approximate=True)
TASK_SIZES = TaskMemoryLimits()
