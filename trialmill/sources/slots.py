"""Hash bucketing for key lookups that avoid a full table scan.

Keys are hashed into a fixed number of buckets, and files are sorted by bucket. Parquet statistics,
dictionaries and Bloom filters can then skip row groups and pages without a requested bucket.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

BUCKET_COL = "_slot"
NUM_BUCKETS = 1 << 16
# Above this many buckets, nearly every row group matches and filtering only adds overhead.
MAX_FILTER_BUCKETS = 4_096


def build_bucket_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """Return a writer that adds `BUCKET_COL`, sorts by it and enables a Bloom filter on it."""
    bucketed = (
        df.withColumn(BUCKET_COL, _hash_bucket(key))
        .hint("rebalance", BUCKET_COL)
        .sortWithinPartitions(BUCKET_COL)
    )
    bloom = {"enabled": True, "fpp": 0.1 / MAX_FILTER_BUCKETS}
    options = {
        f"parquet.bloom.filter.{name}#{BUCKET_COL}": value
        for name, value in bloom.items()
    }
    return bucketed.write.options(**options).option(
        "parquet.bloom.filter.adaptive.enabled", True
    )


def build_bucket_filter(keys_df: DataFrame, key: str) -> Column:
    """Return a `BUCKET_COL` predicate matching at least the rows whose key is in `keys_df`."""
    buckets = [
        str(n)
        for (n,) in keys_df.select(_hash_bucket(key))
        .distinct()
        .take(MAX_FILTER_BUCKETS + 1)
    ]
    if not 0 < len(buckets) <= MAX_FILTER_BUCKETS:
        return lit(bool(buckets))
    return expr(f"{BUCKET_COL} IN ({', '.join(buckets)})")


def _hash_bucket(key: str) -> Column:
    return pmod(F.hash(key), lit(NUM_BUCKETS))
