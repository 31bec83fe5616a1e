"""Exact quantiles from value counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute `n_values` and an interpolated quantile of `value_col` for each named fraction, per key.

    Values are aggregated into a histogram before sorting, so a key's cost depends on its number of
    distinct values rather than its row count. That suits bounded measures such as days. The values
    must not be null.
    """
    key_window = Window.partitionBy(*keys)
    histogram = df.groupBy(*keys, value_col).count()
    cumulative_counts = histogram.withColumns(
        {
            "_through": F.sum("count").over(key_window.orderBy(value_col)),
            "_n": F.sum("count").over(key_window),
        }
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, col(value_col)))

    def quantile(fraction: float) -> Column:
        position = (col("_n") - 1) * float(fraction)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_counts.groupBy(*keys).agg(
        F.max("_n").alias("n_values"),
        *[quantile(fraction).alias(name) for name, fraction in fractions.items()],
    )
