"""Memoization of column expressions shared across query plans."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a column expression builder per SparkContext. Its arguments must be hashable.

    Every Column method is a JVM call, and the cleaning rules make several hundred. Without caching, a streaming query
    would repeat them for each micro-batch. Callers must not mutate a returned list or dict.
    """

    @lru_cache(maxsize=32)
    def build_cached(_context: SparkContext, *args) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args) -> Built:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
