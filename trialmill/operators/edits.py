"""Link texts that are one edit apart, without pairwise comparison.

Both operators take distinct texts with long `node` ids and return `node`, `other` edges. They
generate a key for every single-character or single-word deletion and match texts on those keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    concat,
    explode,
    first,
    get,
    lag,
    length,
    lit,
    sequence,
    split,
    substr,
    when,
    xxhash64,
)

from trialmill.operators.joins import lookup_join


def find_char_edit_edges(texts: DataFrame, text_col: str) -> DataFrame:
    """Return edges connecting texts that differ by one character insertion, deletion or substitution.

    Texts that yield the same variant after a deletion at the same position differ only there, and
    a text equal to that variant is one deletion from each of them. Each such clique is returned
    as a path or a star, which preserves connectivity with one edge per text.
    """
    text, position = col(text_col), col("place")
    # Position 0 deletes nothing and represents the original text.
    variant = concat(F.left(text, position - 1), substr(text, position + 1))
    variants = (
        texts.select(
            "node", text_col, explode(sequence(lit(0), length(text))).alias("place")
        ).select("node", "place", variant.alias("stem"))
        # Replace the variant with two 64-bit hashes: no collision is expected in 10^15 texts.
        .selectExpr(
            "node", "place", "xxhash64(1, stem) AS high", "xxhash64(2, stem) AS low"
        )
    )
    variant_window = Window.partitionBy("high", "low").orderBy("place", "node")
    running_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    neighbour = when(
        first("place").over(running_window) == 0, first("node").over(running_window)
    ).when(
        lag("place").over(variant_window) == position, lag("node").over(variant_window)
    )
    return variants.select("node", neighbour.alias("other")).filter(
        col("node") != col("other")
    )


def find_word_deletion_edges(
    texts: DataFrame, text_col: str, min_words: int
) -> DataFrame:
    """Link each text to those obtained by deleting one word, if at least `min_words` words remain.

    Texts must be words separated by single spaces. A text's fingerprint is the XOR of its bigram
    hashes, so a deletion changes only three terms and the cost is linear in the text's length.
    Fingerprint matches are verified against the actual texts.
    """

    def hash_bigram(left: Column, right: Column) -> Column:
        return xxhash64(get("padded", left), lit(" "), get("padded", right))

    n_words = col("n_words")
    position = col("place")
    fingerprint = aggregate(
        sequence(lit(0), n_words),
        lit(0).cast("long"),
        lambda acc, index: acc.bitwiseXOR(hash_bigram(index, index + 1)),
    )
    fingerprinted = (
        texts.select("node", text_col)
        .withColumn("padded", split(concat(lit(" "), text_col, lit(" ")), " "))
        .withColumn("n_words", array_size("padded") - 2)
        .withColumn("fingerprint", fingerprint)
    )
    deletion_fingerprint = (
        col("fingerprint")
        .bitwiseXOR(hash_bigram(position - 1, position))
        .bitwiseXOR(hash_bigram(position, position + 1))
        .bitwiseXOR(hash_bigram(position - 1, position + 1))
    )
    deletions = (
        fingerprinted.filter(n_words > min_words)
        .withColumn("place", explode(sequence(lit(1), n_words)))
        # Skip consecutive duplicate words: deleting any one of them gives the same text.
        .filter(get("padded", position) != get("padded", position - 1))
        .select(
            "node",
            "place",
            (n_words - 1).alias("n_words"),
            deletion_fingerprint.alias("fingerprint"),
        )
    )
    targets = fingerprinted.select(
        "n_words",
        "fingerprint",
        col("node").alias("other"),
        col(text_col).alias("shorter"),
    )
    candidates = lookup_join(deletions, targets, ["fingerprint", "n_words"])
    remaining_words = F.filter(
        split(text_col, " "), lambda _, index: index + 1 != position
    )
    return (
        candidates.join(texts.select("node", text_col), "node")
        .filter(array_join(remaining_words, " ") == col("shorter"))
        .select("node", "other")
    )
