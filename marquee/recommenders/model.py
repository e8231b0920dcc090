"""The recommender model: a set of lazily fitted tables that are saved and loaded together."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping
from copy import copy
from dataclasses import asdict, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from marquee.config import DEFAULTS, Settings
from marquee.operators import features, popularity, rating_similarity
from marquee.operators.catalog import VERSION_STAMP_SCHEMA, normalize_genres
from marquee.operators.content_similarity import content_similarity
from marquee.operators.factorization import fit_svd
from marquee.operators.joins import look_up
from marquee.operators.ratings import (
    current_ratings,
    interaction_matrix,
    with_rating_counts,
)
from marquee.runtime import run_concurrently, current_checkpoint_scope, result_in_scope
from marquee.sources.buckets import bucket_count, read_bucketed, write_bucketed
from marquee.sources.versions import VersionedFolder

# Tables in a saved model, grouped by the input they are derived from.
CATALOG_TABLES = (
    "catalog",
    "overviews",
    "chart",
    "genre_charts",
    "vocabulary",
    "tfidf",
    "item_features",
    "content_similarity",
)
RATING_TABLES = ("ratings", "user_similarity", "item_similarity", "factors")
ALL_TABLES = CATALOG_TABLES + RATING_TABLES

# Lookup key for each large table from which a request reads only a few rows.
LOOKUP_KEYS = {
    "ratings": "user_id",
    "user_similarity": "user_id",
    "content_similarity": "movie_id",
    "overviews": "movie_id",
}

_CATALOG_COLUMNS = (
    "movie_id",
    "title",
    "genres",
    "vote_average",
    "vote_count",
    "popularity",
)
_LOG = logging.getLogger(__name__)


class ModelUnavailable(RuntimeError):
    """Raised when a required model is missing or incomplete."""


def _table(fit_fn: Callable[[Model], DataFrame]) -> property:
    """Turn a method into a model table property that is fitted on first access and then cached."""
    return property(lambda model: model._fitted(fit_fn), doc=fit_fn.__doc__)


class Model:
    """The tables fitted from a movie catalog and a rating history.

    Tables are fitted lazily, so a job computes only the ones it uses. ``tables`` supplies precomputed tables,
    and an input may be ``None`` if no remaining table needs to be fitted from it.

    On a loaded model, ``stored`` holds each table's storage metadata and ``missing`` names the unavailable tables.
    """

    def __init__(
        self,
        movies: DataFrame | None,
        history: DataFrame | None,
        settings: Settings = DEFAULTS,
        tables: Mapping[str, DataFrame] | None = None,
        version: int | None = None,
    ) -> None:
        self.settings, self.version = settings, version
        self._movies = movies
        self._history = history
        self._tables = dict(tables or {})
        self.stored: dict[str, dict[str, Any]] = {}
        self.missing: frozenset[str] = frozenset()
        self._focus: dict[str, DataFrame] = {}
        self._focused_tables: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        # Tie table checkpoints to the model's scope, regardless of which step reads them first.
        self._scratch = self._focus_scratch = current_checkpoint_scope()
        self.spark = next(
            df for df in (movies, history, *self._tables.values()) if df is not None
        ).sparkSession

    @_table
    def catalog(self) -> DataFrame:
        """Movie metadata with genre arrays and ``popularity_score``, excluding overviews.

        Movies added after training carry the version ``stamp`` of their catalog entry.
        """
        movies = normalize_genres(self._movies.select(*_CATALOG_COLUMNS)).withColumn(
            "stamp", lit(None).cast(VERSION_STAMP_SCHEMA)
        )
        return popularity.popularity_score(movies, self.settings.popularity_weights)

    @property
    def overviews(self) -> DataFrame:
        """Movie overview text, stored separately so that the many steps that do not need it avoid scanning it."""
        return (
            self._tables["overviews"]
            if self._movies is None
            else self._movies.select("movie_id", "overview")
        )

    @_table
    def chart(self) -> DataFrame:
        """The catalog ranked in trending order."""
        return popularity.trending_chart(self.catalog)

    @_table
    def genre_charts(self) -> DataFrame:
        """Movies ranked in trending order within each genre."""
        return popularity.genre_charts(self.catalog)

    @_table
    def vocabulary(self) -> DataFrame:
        """Overview terms with their inverse document frequencies."""
        return features.fit_vocabulary(self.overviews, self.settings)

    @_table
    def tfidf(self) -> DataFrame:
        """TF-IDF vectors of the movie overviews."""
        return features.tfidf(self.overviews, self.vocabulary, self.settings)

    @_table
    def item_features(self) -> DataFrame:
        """The combined content feature vector of each movie."""
        return features.item_features(
            *self.prepare("catalog", "tfidf").values(), self.settings.genre_weight
        )

    @_table
    def content_similarity(self) -> DataFrame:
        """Each movie's nearest neighbours by content similarity."""
        seeds = self._focus.get("content_similarity")
        return content_similarity(
            self.item_features, self.catalog, self.settings, seeds=seeds
        )

    @_table
    def ratings(self) -> DataFrame:
        """The current rating for each user and movie, with the user's ``rating_count``."""
        return with_rating_counts(current_ratings(self._history))

    @property
    def matrix(self) -> DataFrame:
        """The user-item interaction matrix used for collaborative filtering."""
        return interaction_matrix(self.ratings, self.settings.min_interactions)

    @_table
    def user_similarity(self) -> DataFrame:
        """Each user's nearest neighbours by rating similarity."""
        return rating_similarity.user_similarity(
            self.matrix, self.settings, users=self._focus.get("user_similarity")
        )

    @_table
    def item_similarity(self) -> DataFrame:
        """Each movie's nearest neighbours by rating similarity."""
        return rating_similarity.item_similarity(self.matrix, self.settings)

    @_table
    def factors(self) -> DataFrame:
        """The latent factors of the movies."""
        return fit_svd(self.matrix, self.settings.n_factors)

    def prepare(self, *names: str) -> dict[str, DataFrame]:
        """Fit the given tables concurrently and return them keyed by name."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, [partial(getattr, self, name) for name in names]
                ),
            )
        )

    def has(self, name: str) -> bool:
        """Return whether the table has been loaded or fitted."""
        return name in self._tables

    def replacing(self, **tables: DataFrame) -> Model:
        """Return a model with the given tables replaced. Other tables are shared and keep their storage metadata."""
        model = Model(self._movies, self._history, self.settings, self._tables | tables)
        model.stored = {
            name: metadata
            for name, metadata in self.stored.items()
            if name not in tables
        }
        return model

    def look_up(self, name: str, ids: DataFrame) -> DataFrame:
        """Return the rows matching ``ids`` from a loaded table in ``LOOKUP_KEYS``. Unknown ids are ignored."""
        return look_up(
            self._tables[name], ids.toDF(LOOKUP_KEYS[name]), LOOKUP_KEYS[name]
        )

    @property
    def is_for_lookup(self) -> bool:
        """Whether the model was saved with bucketed tables, allowing key lookups without a full scan."""
        return any("buckets" in metadata for metadata in self.stored.values())

    def focused_on(self, users: DataFrame, seeds: DataFrame) -> Model:
        """Return a view for one audience that computes neighbours only for the given user and movie ids.

        Precomputed neighbours are looked up instead. All other tables are shared with this model. A view cannot be
        saved.
        """
        view = copy(self)
        view._focus, view._focused_tables = {
            "user_similarity": users,
            "content_similarity": seeds,
        }, {}
        view._focus_scratch = current_checkpoint_scope()
        return view

    @property
    def is_whole(self) -> bool:
        """Whether the neighbour tables cover all users and movies."""
        return not self._focus

    def variant(self, shared_tables: tuple[str, ...], **overrides: Any) -> Model:
        """Return a model with overridden settings that reuses ``shared_tables``, which must not depend on them."""
        return Model(
            self._movies,
            self._history,
            replace(self.settings, **overrides),
            self.prepare(*shared_tables),
        )

    def _fitted(self, fit_fn: Callable[[Model], DataFrame]) -> DataFrame:
        name = fit_fn.__name__
        if name in self.missing:
            raise ModelUnavailable(
                f"model version {self.version} lacks its table {name}"
            )
        with self._locks.setdefault(name, threading.Lock()):
            tables = self._focused_tables if name in self._focus else self._tables
            if name not in tables:
                compute_fn = (
                    partial(self.look_up, name, self._focus[name])
                    if self.has(name)
                    else partial(fit_fn, self)
                )
                tables[name] = result_in_scope(
                    self._focus_scratch if name in self._focus else self._scratch,
                    compute_fn,
                )
            return tables[name]


class ModelStore:
    """A folder of numbered model versions. A version becomes visible only after all of its tables are written."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def latest_version(self) -> int | None:
        """Return the latest published version number, or ``None`` if there is none."""
        return latest.number if (latest := self._folder.newest()) else None

    def save(
        self,
        model: Model,
        tables: tuple[str, ...] = ALL_TABLES,
        label: str = "",
        for_lookup: bool = False,
    ) -> int:
        """Fit any remaining tables, publish the model and return its version. A ``label`` makes the save idempotent.

        Tables loaded from this store are referenced by path instead of being rewritten. With ``for_lookup``, the
        tables in ``LOOKUP_KEYS`` are bucketed and sorted, at the cost of one shuffle each.
        """
        if not model.is_whole:
            raise ValueError("a model that is focused on one audience cannot be saved")
        manifest: dict[str, Any] = {"settings": asdict(model.settings), "tables": {}}
        root = f"{self._folder.path}/"

        def write_table(folder: str, name: str) -> None:
            metadata = model.stored.get(name)
            should_bucket = for_lookup and name in LOOKUP_KEYS
            if (
                metadata is None
                or not metadata["folder"].startswith(root)
                or (should_bucket and "buckets" not in metadata)
            ):
                df = getattr(model, name)
                metadata = {
                    "folder": f"{folder}/{name}",
                    "schema": df.schema.jsonValue(),
                    "rows": df.count(),
                }
                if should_bucket:
                    metadata["buckets"] = bucket_count(metadata["rows"])
                    write_bucketed(
                        df, metadata["folder"], LOOKUP_KEYS[name], metadata["buckets"]
                    )
                else:
                    df.write.parquet(metadata["folder"])
            manifest["tables"][name] = metadata | {
                "folder": metadata["folder"].removeprefix(root)
            }

        def write_tables(folder: str) -> None:
            run_concurrently(
                self._spark, [partial(write_table, folder, name) for name in tables]
            )

        return self._folder.publish("model", label, manifest, write_tables).number

    def load(
        self,
        version: int | None = None,
        tables: tuple[str, ...] | None = ALL_TABLES,
        fallback: bool = False,
    ) -> Model:
        """Load a version (the latest by default), validating each table's row count against the manifest.

        ``tables`` names the tables to load. Pass ``None`` to load every table saved with the version.

        An incomplete model raises ``ModelUnavailable``. With ``fallback``, absent or incomplete tables are logged and
        listed in ``missing`` instead, and the router falls back to popular movies for strategies that need them.
        """
        published = self._folder.newest(version)
        if published is None or version not in (None, published.number):
            description = "model" if version is None else f"model version {version}"
            raise ModelUnavailable(
                f"no {description} has been published at {self._folder.path}; train one first"
            )
        manifest = self._folder.manifest(published)
        table_metadata = {
            name: metadata | {"folder": f"{self._folder.path}/{metadata['folder']}"}
            for name, metadata in manifest["tables"].items()
        }
        tables = tuple(table_metadata) if tables is None else tables

        def read_table(name: str) -> DataFrame | None:
            error_message = f"the model at {published.folder} lacks its table {name}"
            if name in table_metadata and self._folder.exists(
                table_metadata[name]["folder"]
            ):
                df = self._read(name, table_metadata[name])
                if df.count() == table_metadata[name]["rows"]:
                    return df
                error_message = (
                    f"the table {name} of the model at {published.folder} is incomplete"
                )
            if not fallback:
                raise ModelUnavailable(error_message)
            _LOG.warning(error_message)
            return None

        read_results = zip(
            tables,
            run_concurrently(
                self._spark, [partial(read_table, name) for name in tables]
            ),
        )
        loaded = {name: df for name, df in read_results if df is not None}
        if not loaded:
            raise ModelUnavailable(
                f"the model at {published.folder} lacks all of its tables"
            )
        model = Model(
            None,
            None,
            Settings.from_dict(manifest["settings"]),
            loaded,
            published.number,
        )
        model.stored, model.missing = {
            name: table_metadata[name] for name in loaded
        }, frozenset(tables).difference(loaded)
        return model

    def _read(self, name: str, place: Mapping[str, Any]) -> DataFrame:
        schema = StructType.fromJson(place["schema"])
        if "buckets" in place:
            return read_bucketed(
                self._spark,
                place["folder"],
                schema,
                LOOKUP_KEYS[name],
                place["buckets"],
            )
        return self._spark.read.schema(schema).parquet(place["folder"])
