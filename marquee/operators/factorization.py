"""Truncated singular value decomposition of the rating matrix, with matrix and factors both distributed.

MLlib's SVD collects all movie factors on the driver. This implementation uses randomized subspace iteration
(Halko et al., 2011) with the shifts of Feng et al., "Faster Randomized SVD with Dynamic Shifts" (2024). Only
square matrices about twice as wide as the number of factors are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from marquee.config import DEFAULTS, TASK_SIZES, TaskMemoryLimits
from marquee.kernels import products
from marquee.operators.tiles import hash_bucket, run_tiles
from marquee.runtime import (
    RollingCheckpoint,
    checkpoint,
    run_concurrently,
    part_count,
    task_count,
)

FACTORS_SCHEMA = (
    "movie_id bigint, loadings array<double>, singular_values array<double>"
)

_OVERSAMPLING = 24
_MAX_PASSES = 30
_USUAL_SHRINKING, _SLOWEST_SHRINKING = 0.6, 0.9
_DITHER = 1e-3 / 2**63
_SMALLEST_BLOCK = 20_000
# When vectors are split into slabs: ratings per block and values per slab, as multiples of ``TaskMemoryLimits.block``.
_BLOCK_GROWTH, _SLAB_NUMBERS = 20, 40
_FAN_IN = 64
# Singular values below this fraction of the largest are rounding noise and do not count toward the matrix's rank.
_NOISE_THRESHOLD = 1e-12


class BlockMatrix:
    """A user-by-movie matrix partitioned into blocks of bounded size, for multiplying with DataFrames of vectors.

    The input is ratings with their user's ``rating_count``. A user's ratings stay in one block unless they exceed
    its size limit. Each block receives only the vectors it needs and pre-aggregates its products before any shuffle.

    A vector takes as much memory as a hundred ratings, and small blocks need one for every two ratings. So when the
    vector ``width`` is given, blocks are fewer and larger, and each task multiplies one block by a *slab* (a slice of
    the vector dimensions). ``fit_rows`` needs full vectors, so it requires a matrix built without a ``width``.
    """

    def __init__(
        self,
        cells: DataFrame,
        sizes: TaskMemoryLimits = TASK_SIZES,
        width: int | None = None,
    ) -> None:
        spark = cells.sparkSession
        stats = cells.agg(
            count("*"), F.max("rating_count"), approx_count_distinct("movie_id")
        )
        self.size, max_user_ratings, n_movies = stats.first()
        self._has_split_rows = (max_user_ratings or 0) > sizes.block
        # Movie vectors dominate task memory. With few movies, larger blocks fit and fewer copies are shuffled.
        capacity = sizes.block if n_movies > sizes.block else 4 * sizes.block
        self._homes = part_count(spark, self.size, _SMALLEST_BLOCK, capacity)
        self.tasks = min(self._homes, task_count(spark))
        n_blocks = (
            self._homes
            if width is None
            else self.size // (_BLOCK_GROWTH * sizes.block) + 1
        )

        # Users split across blocks get a separate range of block IDs, after the regular blocks.
        self._count = 2 * n_blocks if self._has_split_rows else n_blocks
        n_splits = F.ceil(col("rating_count") / sizes.block)
        block_id = (
            hash_bucket("user_id", n_blocks) + hash_bucket("movie_id", n_splits)
        ) % n_blocks + (n_splits > 1).cast("int") * n_blocks
        typed_columns = (
            col("user_id").cast("bigint"),
            col("movie_id").cast("bigint"),
            col("rating").cast("double"),
        )
        bucketed = cells.select(
            block_id.alias("tile"), *typed_columns, (n_splits == 1).alias("whole")
        )
        packed = _group_by_tile(bucketed, self._count).applyInArrow(
            products.pack_block, products.PIECES_SCHEMA
        )
        self._packings = RollingCheckpoint()
        self._blocks = self._packings.advance(packed)

        self._slabs = 1
        if width is not None:
            if n_blocks > 1:
                movies_per_block = self._blocks.groupBy("block").agg(
                    F.sum(F.size("movies")).alias("movies")
                )
                n_movies = movies_per_block.agg(F.max("movies")).first()[0]
            n_tiles = part_count(
                spark, self.size, _SMALLEST_BLOCK, _BLOCK_GROWTH * sizes.block
            )
            self._slabs = min(
                max(
                    ceil(n_tiles / n_blocks),
                    ceil(n_movies * width / (_SLAB_NUMBERS * sizes.block)),
                ),
                width,
            )

    def times(self, movie_vectors: DataFrame) -> DataFrame:
        """Compute ``A X``: for each user ``id``, the sum of rating times ``vector`` over the movies that have one."""
        kernel = partial(products.block_product, transposed=False)
        routed = self.movie_routes().join(movie_vectors, "id")
        return self._sum(self._apply(self._blocks, routed, kernel)).drop("blocks")

    def address_rows(self, routes: DataFrame) -> None:
        """Store with each user the ``blocks`` that need their vector: the ``movie_routes`` of the transposed matrix.

        Fitted vectors are then emitted with their routes, which avoids an extra shuffle to join the two.
        """
        user_routes = self._blocks.select(
            "block", "piece", explode("users").alias("id")
        ).join(routes, "id")
        sorted_routes = sort_array(collect_list(struct("id", "blocks")))
        piece_routes = user_routes.groupBy("block", "piece").agg(
            sorted_routes["blocks"].alias("routes")
        )
        with_routes = self._blocks.join(piece_routes, ["block", "piece"], "left")
        self._blocks = self._packings.advance(
            with_routes.withColumn("routes", coalesce("routes", array()))
        )

    def fit_rows(
        self, movie_vectors: DataFrame, objective: products.Objective
    ) -> DataFrame:
        """For each user ``id``, solve for the ``vector`` that minimizes the objective, given all movie vectors.

        Input and output vectors include their destination ``blocks``, so ``address_rows`` must be called first. A user
        split across blocks is solved from the sum of those blocks' normal equations.
        """
        return self._fit(
            movie_vectors, objective, partial(self._apply, routed=movie_vectors)
        )

    def start_rows(
        self, init_vector: Callable[[Column], Column], objective: products.Objective
    ) -> DataFrame:
        """Like ``fit_rows``, but each block generates its movie vectors from their IDs, so none are shuffled."""
        n_reducers = self._homes

        def apply_kernel(
            blocks: DataFrame, kernel: Callable[..., pa.Table], schema: str
        ) -> DataFrame:
            # Generate the vectors after the sort required for grouping, where they could otherwise spill to disk.
            partitioned = _repartition_by_tile(
                _replicate_across_slabs(blocks, 1), self._count
            ).sortWithinPartitions("tile")
            with_vectors = partitioned.withColumn(
                "vectors", flatten(transform("movies", init_vector))
            )
            return with_vectors.groupBy("tile").applyInArrow(
                lambda pieces: kernel(pieces, None, homes=n_reducers), schema
            )

        return self._fit(
            self.movie_routes().select(init_vector(col("id")).alias("vector")),
            objective,
            apply_kernel,
        )

    def random_sketch(self, width: int) -> DataFrame:
        """Compute ``A' R`` for a fixed pseudo-random ``R``: one vector per movie, with the blocks containing it."""
        slabs = min(self._slabs, width)
        n_reducers = self._homes
        sketch = _group_by_tile(
            _replicate_across_slabs(self._blocks, slabs), self._count * slabs
        ).applyInArrow(
            lambda pieces: products.random_product(pieces, width, slabs, n_reducers),
            products.PARTIAL_BUNDLES_SCHEMA,
        )
        return self._sum(sketch)

    def movie_routes(self) -> DataFrame:
        """Return each movie ``id`` with the ``blocks`` that contain it."""
        block_movies = self._blocks.select("block", explode("movies").alias("id"))
        return block_movies.groupBy("id").agg(collect_list("block").alias("blocks"))

    def refine(
        self, sketch: DataFrame, rotation: np.ndarray, shift: float
    ) -> DataFrame:
        """Compute ``(A'A - shift) X rotation`` for a sketch ``X``."""
        partials = self._apply(
            self._blocks,
            sketch,
            partial(products.gram_product, shift=shift),
            rotation=rotation,
        )
        if self._has_split_rows:
            # Users split across blocks need an aggregation between the two multiplications.
            split_blocks = self._blocks.where("NOT whole")
            user_partials = self._apply(
                split_blocks,
                sketch,
                partial(products.block_product, transposed=False),
                rotation=rotation,
            )
            movie_partials = self._apply(
                split_blocks,
                checkpoint(self._sum(user_partials)),
                partial(products.block_product, transposed=True),
            )
            partials = partials.unionByName(movie_partials)
        return self._sum(partials)

    def _fit(
        self,
        vectors: DataFrame,
        objective: products.Objective,
        apply_kernel: Callable[..., DataFrame],
    ) -> DataFrame:
        """Solve least squares per user. ``apply_kernel`` runs a kernel on blocks with their movies' ``vectors``."""
        if self._slabs > 1:
            raise ValueError(
                "least squares need whole vectors, so pack the matrix without a width"
            )
        if objective.confidence is not None:
            r_factor = _compute_r_factor(vectors, self.tasks)
            objective = objective._replace(gram=r_factor.T @ r_factor)
        kernel = partial(products.least_squares, objective=objective)
        solved = apply_kernel(
            self._blocks.where("whole"),
            kernel=kernel,
            schema=products.ROUTED_VECTORS_SCHEMA,
        )
        if self._has_split_rows:
            split_blocks = self._blocks.where("NOT whole")
            equations = self._sum(
                apply_kernel(
                    split_blocks, kernel=kernel, schema=products.PARTIAL_BUNDLES_SCHEMA
                )
            )
            split_vectors = equations.mapInArrow(
                partial(products.solve, objective=objective), products.VECTORS_SCHEMA
            )
            routes = (
                split_blocks.select(inline(arrays_zip("users", "routes")))
                .toDF("id", "blocks")
                .dropDuplicates(["id"])
            )
            solved = solved.unionByName(split_vectors.join(routes, "id"))
        return solved

    def _apply(
        self,
        blocks: DataFrame,
        routed: DataFrame,
        kernel: Callable[..., pa.Table],
        schema: str = products.PARTIAL_BUNDLES_SCHEMA,
        rotation: np.ndarray | None = None,
    ) -> DataFrame:
        bundle = partial(products.bundle_vectors, slabs=self._slabs, rotation=rotation)
        inputs = _replicate_across_slabs(blocks, self._slabs), routed.mapInArrow(
            bundle, products.BUNDLES_SCHEMA
        )
        return run_tiles(
            *inputs,
            partial(kernel, homes=self._homes),
            schema,
            self._count * self._slabs,
        )

    def _sum(self, partials: DataFrame) -> DataFrame:
        return _group_by_tile(partials, self._homes).applyInArrow(
            products.sum_vectors, products.ROUTED_VECTORS_SCHEMA
        )


def _repartition_by_tile(rows: DataFrame, n_tiles: int) -> DataFrame:
    return rows.repartitionById(min(n_tiles, task_count(rows.sparkSession)), "tile")


def _group_by_tile(rows: DataFrame, n_tiles: int) -> GroupedData:
    return _repartition_by_tile(rows, n_tiles).groupBy("tile")


def _replicate_across_slabs(blocks: DataFrame, slabs: int) -> DataFrame:
    return blocks.withColumn(
        "tile", explode(sequence(col("block") * slabs, (col("block") + 1) * slabs - 1))
    )


def _rotate(vectors: DataFrame, rotation: np.ndarray) -> DataFrame:
    return vectors.mapInArrow(
        partial(products.rotate, rotation=rotation), vectors.schema
    )


def _compute_r_factor(vectors: DataFrame, n_tasks: int) -> np.ndarray:
    """Compute R of a tall matrix's QR decomposition by tree-reducing the R factors of its partitions."""
    schema = "vector array<double>"
    r_factors = vectors.select("vector").mapInArrow(products.triangular_factor, schema)
    while n_tasks > _FAN_IN:
        n_tasks = ceil(n_tasks / _FAN_IN)
        r_factors = r_factors.repartition(n_tasks, "vector").mapInArrow(
            products.triangular_factor, schema
        )
    return np.linalg.qr(np.stack(r_factors.toArrow()["vector"].to_numpy()), mode="r")


def _tall_skinny_svd(vectors: DataFrame, n_tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values of a tall matrix and the rotation that maps it to its left singular vectors."""
    _, values, right_vectors = np.linalg.svd(
        _compute_r_factor(vectors, n_tasks), full_matrices=False
    )
    significant = values > values[0] * _NOISE_THRESHOLD
    return values[significant], right_vectors[significant].T / values[significant]


def _estimate_remaining_error(estimates: list[np.ndarray], warm: bool) -> float:
    """Estimate the remaining relative error of the singular values, assuming geometric convergence.

    Measuring the convergence rate takes two deltas. After a ``warm`` start, the first delta already follows the
    geometric decay, so a typical rate is assumed until there is a second.
    """
    deltas = [
        np.abs(1 - before / after).max() for before, after in pairwise(estimates[-3:])
    ]
    if len(deltas) < 2:
        return (
            deltas[0] * _USUAL_SHRINKING / (1 - _USUAL_SHRINKING)
            if deltas and warm
            else np.inf
        )
    previous, latest = deltas
    rate = (
        min(latest / previous, _SLOWEST_SHRINKING) if previous else _SLOWEST_SHRINKING
    )
    return latest * rate / (1 - rate)


def _iterate_until_converged(
    blocks: BlockMatrix, start: DataFrame, n_factors: int, tolerance: float, warm: bool
) -> DataFrame:
    """Run subspace iteration until the leading singular values converge. ``start`` has one vector per movie."""
    sketch_checkpoint = RollingCheckpoint()
    sketch = sketch_checkpoint.advance(start)
    _, rotation = _tall_skinny_svd(sketch, blocks.tasks)
    shift, estimates = 0.0, []
    for _ in range(_MAX_PASSES):
        sketch = sketch_checkpoint.advance(blocks.refine(sketch, rotation, shift))
        values, rotation = _tall_skinny_svd(sketch, blocks.tasks)
        estimates.append(np.sqrt(values + shift)[:n_factors])
        if len(values) < _subspace_size(n_factors):
            # The vectors span the row space. The values are exact once the previous pass's vectors also lie in it.
            if len(estimates) > warm:
                break
        elif _estimate_remaining_error(estimates, warm) <= tolerance:
            break
        else:
            shift = max(shift, (values[-1] + shift) / 2)
    else:
        raise ArithmeticError(
            f"singular values were not within {tolerance:g} after {_MAX_PASSES} passes"
        )
    return _rotate(sketch.drop("blocks"), rotation[:, :n_factors]).select(
        col("id").alias("movie_id"),
        col("vector").alias("loadings"),
        lit(estimates[-1]).alias("singular_values"),
    )


def _subspace_size(n_factors: int) -> int:
    return 2 * n_factors + _OVERSAMPLING


def fit_svd(
    matrix: DataFrame,
    n_factors: int = DEFAULTS.n_factors,
    tolerance: float = 0.01,
    sizes: TaskMemoryLimits = TASK_SIZES,
) -> DataFrame:
    """Return each movie's ``loadings`` on the top components, along with their ``singular_values``.

    Missing entries count as 0 and the data is not centred. A lower-rank matrix yields fewer components. Iterates
    until the estimated relative error of every singular value is within ``tolerance``, and raises
    ``ArithmeticError`` if the values do not converge.
    """
    blocks = BlockMatrix(matrix, sizes, _subspace_size(n_factors))
    if not blocks.size:
        return matrix.sparkSession.createDataFrame([], FACTORS_SCHEMA)
    return _iterate_until_converged(
        blocks,
        blocks.random_sketch(_subspace_size(n_factors)),
        n_factors,
        tolerance,
        warm=False,
    )


def update_svd(
    factors: DataFrame,
    matrix: DataFrame,
    changed_rows: DataFrame,
    n_factors: int = DEFAULTS.n_factors,
    tolerance: float = 0.01,
    sizes: TaskMemoryLimits = TASK_SIZES,
) -> DataFrame:
    """Like ``fit_svd``, but warm-started from the ``factors`` fitted before the user updates in ``changed_rows``.

    The new components lie close to the span of the old ones and of those rows (Zha and Simon, 1999). So the iteration
    starts from the saved loadings, extended with a sketch of only the changed rows, and usually needs half the passes.
    """
    builders = [
        partial(BlockMatrix, rows, sizes, _subspace_size(n_factors))
        for rows in (matrix, changed_rows)
    ]
    blocks, changed_blocks = run_concurrently(matrix.sparkSession, builders)
    saved_width = factors.agg(F.max(F.size("loadings"))).first()[0] or 0
    sketch_width = _subspace_size(n_factors) - saved_width

    def fill_null_vector(name: str, size: int) -> Column:
        return coalesce(name, array_repeat(lit(0.0), size))

    # Add slight noise to fill the directions a small update leaves unused; they speed up convergence of the others.
    dithered = transform(
        fill_null_vector("vector", sketch_width),
        lambda x, i: x + xxhash64("id", i) * _DITHER,
    )
    start = (
        blocks.movie_routes()
        .join(factors.select(col("movie_id").alias("id"), "loadings"), "id", "left")
        .join(changed_blocks.random_sketch(sketch_width).drop("blocks"), "id", "left")
        .select(
            "id",
            "blocks",
            concat(fill_null_vector("loadings", saved_width), dithered).alias("vector"),
        )
    )
    return _iterate_until_converged(blocks, start, n_factors, tolerance, warm=True)


def truncate_factors(factors: DataFrame, n_factors: int) -> DataFrame:
    """Keep the first ``n_factors`` components without refitting."""
    return factors.withColumns(
        {name: F.slice(name, 1, n_factors) for name in ("loadings", "singular_values")}
    )


def explode_factors(factors: DataFrame, **extra_arrays: str) -> DataFrame:
    """Explode to one row per ``component`` and movie. ``extra_arrays`` maps output names to other arrays to index."""
    exploded = factors.select("*", posexplode("loadings").alias("offset", "loading"))
    singular_value = get("singular_values", "offset").alias("singular_value")
    entries = [
        get(column, "offset").alias(name) for name, column in extra_arrays.items()
    ]
    return exploded.select(
        (col("offset") + 1).alias("component"),
        "movie_id",
        singular_value,
        "loading",
        *entries,
    )


def compute_user_vectors(
    ratings: DataFrame, factors: DataFrame, sizes: TaskMemoryLimits = TASK_SIZES
) -> DataFrame:
    """Compute each user's ``vector`` in factor space as the rating-weighted sum of their movies' loadings."""
    loadings = factors.select(
        col("movie_id").alias("id"), col("loadings").alias("vector")
    )
    width = factors.agg(F.max(F.size("loadings"))).first()[0] or 1
    return (
        BlockMatrix(ratings, sizes, width)
        .times(loadings)
        .withColumnRenamed("id", "user_id")
    )
