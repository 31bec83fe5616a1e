"""Column expressions for arrays that may be null or empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    get,
    lit,
    transform,
    when,
)


def size_or_zero(items: Column) -> Column:
    """Return the array size, or 0 if the array is null."""
    return coalesce(array_size(items), lit(0))


def join_or_default(items: Column, separator: str, default: str) -> Column:
    """Join the non-null elements in order, or return `default` for a null or empty array."""
    return when(array_size(items) > 0, array_join(items, separator)).otherwise(default)


def first_or_default(items: Column, default: str) -> Column:
    """Return the first element, or `default` for a null or empty array."""
    return when(array_size(items) > 0, get(items, 0)).otherwise(default)


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[..., Column]
) -> Column:
    """Apply `func` to each sliding window of `window_size` consecutive elements.

    Pass a plain column reference as `items`, since it is evaluated repeatedly.
    """
    window_ends = F.slice(items, window_size, array_size(items))
    return transform(
        window_ends,
        lambda _, i: func(*[get(items, i + offset) for offset in range(window_size)]),
    )
