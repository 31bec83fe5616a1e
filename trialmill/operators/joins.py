"""Skew-tolerant joins that distribute a hot key across tasks. None forces a broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    xxhash64,
)

from trialmill.functions.text import ascii_lower
from trialmill.operators.rows import filter_without_pushdown


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if the join has shuffled both
    sides itself and nothing downstream relies on its partitioning, which rules out the usual join
    of a DataFrame to its own aggregate. Null-safe keys hash differently from plain ones, so this
    join always qualifies. Spark still broadcasts a small `lookup_df`, but never `df`.
    """
    if how == "inner":
        # Spark may broadcast either side of an inner join, and underestimates exploded rows.
        joined = lookup_join(
            df, lookup_df.withColumn("_found", lit(True)), keys, "left"
        )
        return filter_without_pushdown(joined, col("_found")).drop("_found")
    key_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly prevents AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1_000
) -> DataFrame:
    """Perform a salted many-to-many inner join that distributes each key's output across tasks.

    AQE detects skew from a join's input, which here is small relative to its output. Both sides
    must therefore carry their key's row counts as `n_left` and `n_right`. Each key's pairs are
    split into square tiles: a row is hashed to one band and replicated to every tile in that band.
    """

    def n_bands(side: str) -> Column:
        return ceil(col(f"n_{side}") / tile_rows)

    tile_keys = [*keys, "_left_band", "_right_band"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.withColumn(f"_{side}_band", pmod(xxhash64(*df.columns), n_bands(side)))
            .withColumn(
                f"_{other_side}_band",
                explode(sequence(lit(0), n_bands(other_side) - 1)),
            )
            .drop("n_left", "n_right")
            .repartition(get_shuffle_partitions(df), *tile_keys)
            .hint("merge")
        )

    pairs = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left"), tile_keys
    )
    return pairs.drop("_left_band", "_right_band")


def keyword_join(
    df: DataFrame, text_col: str, keywords: DataFrame, keyword_col: str
) -> DataFrame:
    """Left-join each row to the keywords that occur anywhere in its text, ignoring ASCII case.

    The text's n-grams of up to three characters are joined to keyword prefixes, and then the full
    keyword is checked. This is an equi-join, so the keyword table may be of any size. Every row
    also appears once with null keyword columns, so grouping by row drops none.
    """
    ngrams = [
        regexp_extract_all("_text", lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in (1, 2, 3)
    ]
    anchors = array_distinct(concat(lit([""]), *ngrams))
    texts = df.withColumn("_text", ascii_lower(coalesce(text_col, lit(""))))
    search_terms = keywords.withColumn("_needle", ascii_lower(col(keyword_col))).filter(
        "_needle != ''"
    )
    return (
        lookup_join(
            texts.withColumn("_anchor", explode(anchors)),
            search_terms.withColumn("_anchor", F.left("_needle", lit(3))),
            ["_anchor"],
            "left",
        )
        .filter((col("_anchor") == "") | col("_text").contains(col("_needle")))
        .drop("_text", "_anchor", "_needle")
    )
