"""Helpers for adding columns to a caller's DataFrame without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from trialmill.operators.rows import with_column_evaluated_once


def unique_column_name(df: DataFrame, candidate: str = "_spare") -> str:
    """Return a column name that is not in `df`, ignoring the case of existing columns."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns of the same names."""
    temp_name = unique_column_name(df)
    fields = {name: col(temp_name)[name] for name in field_names}
    return (
        with_column_evaluated_once(df, temp_name, struct_col)
        .withColumns(fields)
        .drop(temp_name)
    )


def join_as_struct(
    df: DataFrame, lookup_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Left join `lookup_df` on `key` (null-safe), adding the matched row as the struct `name`.

    Only `lookup_df` can be broadcast, and adaptive query execution can split a skewed key in `df`.
    """
    struct_df = lookup_df.select(struct(*lookup_df.columns).alias(name))
    return df.join(struct_df, col(key).eqNullSafe(col(name)[key]), "left")
