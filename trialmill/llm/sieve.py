"""Prefilter rows before a join's shuffle with a bounded-size bitmap (single-hash Bloom filter)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    transform,
    xxhash64,
)

from trialmill.llm.columns import unique_column_name

_BITS_PER_KEY = 32
# Spark builds bitmaps in pages of this many bits. The total size is capped at 32 MB.
_PAGE_BITS = 1 << 15
MAX_PAGES = 1 << 13


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return all rows whose `key` is in the materialized `keys_df`, plus some false positives.

    If there are too many keys for the bitmap, the only effect is a higher false positive rate.
    """
    return split_by_key_filter(df, keys_df, key, max_pages)[0]


def split_by_key_filter(
    df: DataFrame, keys_df: DataFrame, key: str, max_pages: int = MAX_PAGES
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches (see `prefilter_by_keys`) and definite non-matches."""
    n_pages = min(
        math.ceil((keys_df.count() + 1) * _BITS_PER_KEY / _PAGE_BITS), max_pages
    )
    position = pmod(xxhash64(key), lit(n_pages * _PAGE_BITS))
    page = floor(position / _PAGE_BITS)
    bit = (position % _PAGE_BITS).cast("int")
    page_col = unique_column_name(df, "_page")
    bitmap_col = unique_column_name(df, "_bitmap")
    pages = keys_df.groupBy(page.alias(page_col)).agg(
        bitmap_construct_agg(bit).alias(bitmap_col)
    )

    def read_word(index: Column) -> Column:
        return conv(F.hex(substring(bitmap_col, 8 * index + 1, lit(8))), 16, -10).cast(
            "long"
        )

    # A binary page would be copied for every row, while an array is read in place.
    words = transform(sequence(lit(0), lit(_PAGE_BITS // 64 - 1)), read_word)
    pages = broadcast(pages.withColumn(bitmap_col, words))
    # The 64-bit words are big-endian, so XOR with 56 reverses the byte index.
    is_set = getbit(get(bitmap_col, shiftright(bit, 6)), (bit % 64).bitwiseXOR(56)) == 1
    might_match = (page == col(page_col)) & is_set.eqNullSafe(True)
    return df.join(pages, might_match, "semi"), df.join(pages, might_match, "anti")
