"""Deduplicate, filter and rank rows."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

Order = Sequence[str | Column]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest `order_by` per key, plus `aggregates` over the key's rows.

    Unlike `dropDuplicates`, the result doesn't depend on partitioning. Partial aggregation runs
    before the shuffle, so a hot key costs one row per task. Null keys are grouped like any other.
    """
    return _one_per_key(df, keys, order_by, min_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Like `first_per_key`, but return the row with the highest `order_by`."""
    return _one_per_key(df, keys, order_by, max_by, aggregates)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark applies limits of up to 1,000 in every task before the shuffle, which avoids sending all
    of a key's rows to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def sort_and_number_rows(report: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort an aggregated report and add `row_no`, so that its order survives any export.

    The numbering runs in a single partition: use it on small aggregates, never on detail rows.
    """
    row_no = (monotonically_increasing_id() + 1).cast("int")
    return (
        report.repartition(1)
        .sortWithinPartitions(*order_by)
        .withColumn("row_no", row_no)
    )


def with_all_labels(report: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Return one report row per label, with nulls for labels missing from the report."""
    labels_df = report.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels)))
    )
    return labels_df.toDF(column).join(report, column, "left")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns, such as parsed dates, without predicate pushdown.

    The optimizer pushes `where` below a projection by inlining each column's expression at every
    reference, which parses the same text repeatedly. A generator is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(1))))).drop("_kept")


def drop_nulls_without_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the computed `columns`, without predicate pushdown."""
    return filter_without_pushdown(
        df, reduce(and_, (col(name).isNotNull() for name in columns))
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters cannot make Spark re-evaluate it."""
    return df.withColumn(name, explode(array(expr)))


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_func: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    columns = df.columns
    selected_row = agg_func(
        struct(*[name for name in columns if name not in keys]), struct(*order_by)
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    grouped = df.groupBy(*keys).agg(selected_row.alias("_chosen"), *agg_exprs)
    return grouped.selectExpr(
        *[f"`{name}`" if name in keys else f"_chosen.`{name}`" for name in columns],
        *aggregates,
    )
