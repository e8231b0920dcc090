"""Alternating least squares (ALS) matrix factorization for explicit ratings and implicit feedback (clicks, watches)."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    when,
    zeroifnull,
)

from marquee.config import DEFAULTS, TASK_SIZES, TaskMemoryLimits
from marquee.functions.scores import dot
from marquee.kernels.products import Objective
from marquee.operators.factorization import BlockMatrix
from marquee.operators.feedback import (
    CLICKED,
    DISMISSED,
    WATCHED,
    filter_movie_feedback,
)
from marquee.operators.joins import skew_join
from marquee.operators.ratings import MAX_RATING, MIN_RATING, KEY_COLUMNS, rating_counts
from marquee.operators.vector_search import find_top_unseen, with_zero_vectors
from marquee.runtime import RollingCheckpoint, checkpoint, run_concurrently

# A user's or movie's bias is estimated as if it had this many additional ratings with zero residual.
_BIAS_PRIOR = 2.0
_BIAS_PASSES = 2
# Weight of a watch event relative to a click.
_WATCH_WEIGHT = 3.0


def fit_factors(
    ratings: DataFrame,
    n_factors: int,
    objective: Objective,
    iterations: int,
    sizes: TaskMemoryLimits = TASK_SIZES,
) -> tuple[DataFrame, DataFrame]:
    """Fit user and movie factors with ALS and return them as two DataFrames, each with a ``vector`` column.

    MLlib's ALS keeps all ratings of a user or movie in one task. This version splits long histories across tasks.
    Every half-iteration after the first sends each block the vectors it needs: at most one per rating in the block.
    """
    ratings = checkpoint(ratings.select(*KEY_COLUMNS, "rating"))
    if ratings.isEmpty():
        vector = array().cast("array<double>").alias("vector")
        return ratings.select("user_id", vector), ratings.select("movie_id", vector)

    def build_matrix_and_routes(df: DataFrame) -> tuple[BlockMatrix, DataFrame]:
        matrix = BlockMatrix(
            skew_join(df, rating_counts(df), ["user_id"], salt_by="movie_id"), sizes
        )
        return matrix, checkpoint(matrix.movie_routes())

    def init_factors(movie_id: Column) -> Column:
        original_id = movie_id.cast(ratings.schema["movie_id"].dataType)
        return array(
            *(
                F.hash(original_id, lit(factor)) / 2**31 / sqrt(n_factors)
                for factor in range(n_factors)
            )
        )

    spark = ratings.sparkSession
    transposed = ratings.toDF("movie_id", "user_id", "rating")
    matrices_and_routes = run_concurrently(
        spark,
        [
            lambda: build_matrix_and_routes(ratings),
            lambda: build_matrix_and_routes(transposed),
        ],
    )
    (by_user, movie_routes), (by_movie, user_routes) = matrices_and_routes
    run_concurrently(
        spark,
        [
            lambda: by_user.address_rows(user_routes),
            lambda: by_movie.address_rows(movie_routes),
        ],
    )
    user_checkpoint = RollingCheckpoint()
    movie_checkpoint = RollingCheckpoint()
    movie_factors = None
    for _ in range(iterations):
        fitted = (
            by_user.start_rows(init_factors, objective)
            if movie_factors is None
            else by_user.fit_rows(movie_factors, objective)
        )
        user_factors = user_checkpoint.advance(fitted)
        movie_factors = movie_checkpoint.advance(
            by_movie.fit_rows(user_factors, objective)
        )
    return user_factors.drop("blocks").toDF("user_id", "vector"), movie_factors.drop(
        "blocks"
    ).toDF("movie_id", "vector")


def _join_side_value(
    pairs: DataFrame, lookup: DataFrame, side: str, output_col: str
) -> DataFrame:
    """Left-join the per-user or per-movie value in ``lookup`` onto ``pairs`` as ``output_col``."""
    join_key = f"{side}_id"
    salt_col = "movie_id" if side == "user" else "user_id"
    return skew_join(
        pairs, lookup.toDF(join_key, output_col), [join_key], "left", salt_by=salt_col
    )


def _fit_biases(train: DataFrame, global_mean: float) -> tuple[DataFrame, DataFrame]:
    """Estimate user and movie biases relative to the global mean rating."""

    def estimate_bias(df: DataFrame, key: str) -> DataFrame:
        residual_sum = F.sum(col("rating") - global_mean - col("known"))
        return checkpoint(
            df.groupBy(key).agg(
                (residual_sum / (count("*") + _BIAS_PRIOR)).alias("bias")
            )
        )

    train_with_user_bias = train.withColumn("known", lit(0.0))
    for _ in range(_BIAS_PASSES):
        movie_biases = estimate_bias(train_with_user_bias, "movie_id")
        user_biases = estimate_bias(
            _join_side_value(train, movie_biases, "movie", "known"), "user_id"
        )
        train_with_user_bias = _join_side_value(train, user_biases, "user", "known")
    return user_biases, movie_biases


def predict_ratings(
    train: DataFrame,
    pairs: DataFrame,
    n_factors: int = DEFAULTS.n_factors,
    regularization: float = 0.15,
    iterations: int = 5,
) -> DataFrame:
    """Fit a model on the ``train`` ratings and add ``predicted_rating``, in stars, to each user-movie pair.

    The prediction is the global mean plus the user and movie biases plus the dot product of their factors (Koren et
    al., "Matrix Factorization Techniques for Recommender Systems", 2009). Missing biases and factors contribute 0.
    """
    global_mean = train.agg(avg("rating")).first()[0] or (MIN_RATING + MAX_RATING) / 2
    user_biases, movie_biases = _fit_biases(train, global_mean)

    def with_baseline(df: DataFrame) -> DataFrame:
        with_biases = _join_side_value(
            _join_side_value(df, user_biases, "user", "user_bias"),
            movie_biases,
            "movie",
            "movie_bias",
        )
        return with_biases.withColumn(
            "baseline", global_mean + zeroifnull("user_bias") + zeroifnull("movie_bias")
        )

    residuals = with_baseline(train).withColumn(
        "rating", col("rating") - col("baseline")
    )
    user_factors, movie_factors = fit_factors(
        residuals, n_factors, Objective(regularization), iterations
    )
    joined = skew_join(
        with_baseline(pairs), user_factors.toDF("user_id", "taste"), ["user_id"], "left"
    )
    joined = skew_join(
        joined, movie_factors.toDF("movie_id", "traits"), ["movie_id"], "left"
    )
    prediction = col("baseline") + zeroifnull(dot("taste", "traits"))
    clipped = least(greatest(prediction, lit(MIN_RATING)), lit(MAX_RATING))
    return joined.select(*pairs.columns, clipped.alias("predicted_rating"))


def recommend_implicit(
    feedback: DataFrame,
    movies: DataFrame,
    k: int = 10,
    n_factors: int = 8,
    confidence: float = 10.0,
    regularization: float = 0.5,
    iterations: int = 5,
) -> DataFrame:
    """Recommend the top ``k`` movies for each user with at least one click or watch.

    Movies the user has already clicked, watched or dismissed are excluded. The model follows Hu et al.,
    "Collaborative Filtering for Implicit Feedback Datasets" (2008).
    """
    action = col("action")
    event_weight = (
        when(action == CLICKED, 1.0)
        .when(action == WATCHED, _WATCH_WEIGHT)
        .otherwise(0.0)
    )
    events = filter_movie_feedback(
        feedback, movies, action.isin(CLICKED, WATCHED, DISMISSED)
    )
    interactions = checkpoint(
        events.groupBy(*KEY_COLUMNS).agg(log1p(F.sum(event_weight)).alias("rating"))
    )
    objective = Objective(regularization, confidence)
    user_factors, movie_factors = fit_factors(
        interactions.where(col("rating") > 0), n_factors, objective, iterations
    )
    catalog = with_zero_vectors(
        movies.select("movie_id"), movie_factors, "movie_id", n_factors
    )
    return find_top_unseen(
        user_factors.withColumn("depth", lit(k)),
        catalog,
        interactions.select(*KEY_COLUMNS),
    )
