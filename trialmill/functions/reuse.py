"""Memoize column expressions. Columns are immutable, and building each node costs a JVM call."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize `build` per SparkContext, since a Column is only valid in the JVM that created it."""

    @lru_cache(maxsize=16)
    def build_cached(_: SparkContext, *args, **kwargs) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return build_cached(SparkContext._active_spark_context, *args, **kwargs)

    return wrapper
