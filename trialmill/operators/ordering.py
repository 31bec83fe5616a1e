"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from trialmill.operators.joins import lookup_join, get_shuffle_partitions
from trialmill.sources.scratch import materialize


def with_running_totals_by_range(
    df: DataFrame, keys: Sequence[str], order: str | Column, value_cols: Sequence[str]
) -> DataFrame:
    """Add `running_<name>`, the inclusive cumulative sum per key, for each of `value_cols`.

    A plain window would sort a whole key in one task. Instead, rows are range-partitioned and
    summed within each partition, then offset by the totals of the preceding partitions.
    """
    partitioned = df.repartitionByRange(get_shuffle_partitions(df), *keys, order)
    # Range boundaries are sampled, so materialize before anything depends on them.
    partitioned = materialize(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    )
    range_keys = [*keys, "_range"]
    offset_window = Window.partitionBy(*keys).orderBy("_range")
    local_window = Window.partitionBy(*range_keys).orderBy(order)

    def range_offset(name: str) -> Column:
        return (F.sum(name).over(offset_window) - col(name)).alias(f"_before_{name}")

    range_totals = partitioned.groupBy(*range_keys).agg(
        *[F.sum(c).alias(c) for c in value_cols]
    )
    local_sums = partitioned.withColumns(
        {f"running_{c}": F.sum(c).over(local_window) for c in value_cols}
    )
    joined = lookup_join(
        local_sums,
        range_totals.select(*range_keys, *map(range_offset, value_cols)),
        range_keys,
        "left",
    )
    running_totals = {
        f"running_{c}": col(f"running_{c}") + col(f"_before_{c}") for c in value_cols
    }
    return joined.withColumns(running_totals).select(*df.columns, *running_totals)
