"""Marquee: movie recommendations and related analytics on PySpark."""

from marquee.config import Settings
from marquee.recommenders.model import Model, ModelStore, ModelUnavailable
from marquee.recommenders.router import Algorithm, Router, recommend
from marquee.runtime import build_session
from marquee.sources.table import Table

__all__ = [
    "Algorithm",
    "Model",
    "ModelStore",
    "ModelUnavailable",
    "Router",
    "Settings",
    "Table",
    "build_session",
    "recommend",
]
