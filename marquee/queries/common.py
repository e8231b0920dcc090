"""Shared setup helpers for queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from marquee.config import DEFAULTS, Settings
from marquee.recommenders.model import Model
from marquee.runtime import scratch_folder
from marquee.sources.inputs import read_inputs
from marquee.sources.warehouse import Warehouse


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse in an empty output directory on shared storage."""
    return Warehouse(spark, scratch_folder(spark, "output"))


def build_unfitted_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Model:
    """Build a model from the catalog and ratings in ``data_dir``. Its tables are fitted lazily."""
    return Model(*read_inputs(spark, data_dir, "movies", "ratings"), settings)
