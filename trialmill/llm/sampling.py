"""Deterministic, bounded-size sampling for fitting models and indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def hash_uniform(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def sample_by_hash(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Return the `limit` rows with the lowest hash of `key_cols`, or all rows if there are fewer.

    A plain sort and limit would collect `limit` rows from every task. Filtering out high hash
    values first means that little more than twice the limit is collected in total.
    """
    sample_key = hash_uniform(*key_cols)
    return (
        df.filter(sample_key * df.count() < 2 * limit + 100)
        .orderBy(sample_key)
        .limit(limit)
    )
