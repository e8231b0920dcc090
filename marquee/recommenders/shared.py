"""Cache intermediate results when serving one request batch from several saved models that share tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Set
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark.sql import DataFrame

from marquee.recommenders.model import Model

T = TypeVar("T")


class StepCache:
    """Cached step results for one batch of ``requests``, valid within the ``CheckpointScope`` the cache is created in.

    Published tables are immutable, so a step that reads the same folders with the same settings has the same result.
    """

    def __init__(self, requests: DataFrame) -> None:
        self.requests = requests
        self._context = copy_context()
        self._results: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    def once(
        self,
        step: Hashable,
        model: Model,
        tables: Set[str],
        compute_fn: Callable[[], T],
    ) -> T:
        """Memoize ``compute_fn``, which must read only the given model ``tables``. Unsaved tables bypass the cache."""
        if not tables <= model.stored.keys():
            return compute_fn()
        cache_key = (
            step,
            model.settings,
            frozenset(model.stored[name]["folder"] for name in tables),
        )
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._results:
                self._results[cache_key] = self._context.copy().run(compute_fn)
            return self._results[cache_key]
