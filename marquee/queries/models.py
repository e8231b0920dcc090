"""Queries that train on the catalog and ratings: nearest neighbours, latent factors and full models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from marquee.config import APPROXIMATE, DEFAULTS, Settings
from marquee.operators import als, rating_similarity, vector_search
from marquee.operators import content_similarity as content
from marquee.operators.factorization import explode_factors
from marquee.operators.joins import skew_join, union_by_name
from marquee.operators.ratings import KEY_COLUMNS
from marquee.plans import training, updates
from marquee.queries.common import create_warehouse, build_unfitted_model
from marquee.queries.ratings import holdout_split
from marquee.recommenders.model import LOOKUP_KEYS, Model
from marquee.runtime import CheckpointScope, checkpoint
from marquee.sources.inputs import read_input, read_inputs


def _build_rating_model(spark: SparkSession, data_dir: str) -> Model:
    return Model(None, read_input(spark, data_dir, "ratings"))


def content_similarity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each movie's nearest well-rated neighbours by content similarity."""
    model = Model(read_input(spark, data_dir, "movies"), None, settings)
    return content.content_similarity(model.item_features, model.catalog, settings)


def content_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate content neighbours, trading some recall to avoid comparing all movies in a genre."""
    return content_similarity(spark, data_dir, APPROXIMATE)


def user_similarity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each user's nearest neighbours by rating similarity."""
    return rating_similarity.user_similarity(
        _build_rating_model(spark, data_dir).matrix, settings
    )


def user_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate user neighbours, trading some recall to avoid comparing all raters of a popular movie."""
    return user_similarity(spark, data_dir, APPROXIMATE).drop("shared_movies")


def item_similarity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each movie's nearest neighbours by rating similarity."""
    return rating_similarity.item_similarity(
        _build_rating_model(spark, data_dir).matrix, settings
    )


def item_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate movie neighbours, trading some recall to avoid comparing all of a very active user's movies."""
    return item_similarity(spark, data_dir, APPROXIMATE).drop("shared_users")


def fit_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the singular values of the rating matrix and each movie's loadings."""
    return explode_factors(_build_rating_model(spark, data_dir).factors)


def latent_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours in latent factor space, even if they have no raters in common."""
    return vector_search.latent_similarity(_build_rating_model(spark, data_dir).factors)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out ratings with predictions from a model trained on the earlier ratings."""
    split = checkpoint(holdout_split(spark, data_dir))
    train, test = (
        split.where(col("split") == label).select(*KEY_COLUMNS, "rating")
        for label in ("train", "test")
    )
    return als.predict_ratings(train, test)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, and return the size of each component."""
    store = training.model_store(create_warehouse(spark))
    return training.describe_model(
        training.train_model(*read_inputs(spark, data_dir, "movies", "ratings"), store)
    )


def _build_models_before_and_after_feedback(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[Model, Model]:
    store = training.model_store(create_warehouse(spark))
    with CheckpointScope():
        old_version = store.save(
            build_unfitted_model(spark, data_dir), ("catalog", "ratings", *tables)
        )
    new_version = updates.apply_feedback(read_input(spark, data_dir, "feedback"), store)
    return store.load(old_version, tables), store.load(new_version, tables)


def update_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply feedback to the saved user and movie neighbours, and return them with their previous ranks."""

    def union_neighbours(model: Model) -> DataFrame:
        tables = {"user": model.user_similarity, "item": model.item_similarity}
        columns = ("kind", "id", "rank", "neighbour_id", "similarity", "shared")
        return union_by_name(
            df.select(lit(kind), "*").toDF(*columns) for kind, df in tables.items()
        )

    before, after = map(
        union_neighbours,
        _build_models_before_and_after_feedback(
            spark, data_dir, "user_similarity", "item_similarity"
        ),
    )
    join_keys = ["kind", "id", "neighbour_id"]
    joined = after.join(
        before.select(*join_keys, col("rank").alias("previous_rank")), join_keys, "left"
    )
    return joined.select(*after.columns, "previous_rank")


def update_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply feedback to the saved latent factors, and return each loading with its previous value."""
    before, after = (
        model.factors
        for model in _build_models_before_and_after_feedback(spark, data_dir, "factors")
    )
    joined = after.join(
        before.select("movie_id", col("loadings").alias("previous")), "movie_id", "left"
    )
    return explode_factors(joined, previous_loading="previous")


def add_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly fetched movies to the saved model and return its content neighbours, flagging the added movies."""
    warehouse = create_warehouse(spark)
    tables = ("catalog", "vocabulary", "item_features", "content_similarity")
    store = training.model_store(warehouse)
    with CheckpointScope():
        store.save(Model(read_input(spark, data_dir, "movies"), None), tables)
    model = store.load(
        updates.add_movies(
            read_input(spark, data_dir, "catalog_pages"), store, warehouse
        ),
        tables,
    )
    new_flags = model.catalog.select("movie_id", col("stamp").isNotNull()).toDF(
        "neighbour_id", "new_neighbour"
    )
    neighbours = model.content_similarity
    flagged = skew_join(
        neighbours,
        new_flags.where("new_neighbour"),
        ["neighbour_id"],
        "left",
        salt_by="movie_id",
    )
    return flagged.select(*neighbours.columns, "new_neighbour").fillna(
        {"new_neighbour": False}
    )


def publish_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a model for lookup and return each id's entries: user ratings, user neighbours and movie neighbours."""
    store = training.model_store(create_warehouse(spark))
    with CheckpointScope():
        model = training.publish_for_lookup(
            build_unfitted_model(spark, data_dir), store
        )

    def group_entries(
        name: str, order_col: str, id_col: str, score_col: str
    ) -> DataFrame:
        entry = struct(
            order_col, col(id_col).alias("ids"), col(score_col).alias("scores")
        )
        sorted_entries = sort_array(collect_list(entry)).alias("entries")
        grouped = (
            getattr(model, name)
            .groupBy(col(LOOKUP_KEYS[name]).alias("id"))
            .agg(sorted_entries)
        )
        return grouped.select(
            lit(name).alias("lookup"), "id", "entries.ids", "entries.scores"
        )

    neighbour_lookups = [
        group_entries(name, "rank", "neighbour_id", "similarity")
        for name in ("user_similarity", "content_similarity")
    ]
    return union_by_name(
        [group_entries("ratings", "movie_id", "movie_id", "rating"), *neighbour_lookups]
    )
