"""Item co-occurrence and frequent pair mining over array columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    posexplode,
    sha2,
    sort_array,
    to_json,
)

from trialmill.operators.joins import lookup_join


def explode_item_pairs(
    df: DataFrame, items_col: str, a_col: str, b_col: str, spread: bool = False
) -> DataFrame:
    """Explode each array into one row per item pair, where `a_col` precedes `b_col` in the array.

    With `spread`, repartition by the first item and its index to distribute pairing across tasks.
    """
    exploded = df.select("*", posexplode(items_col).alias("_index", a_col))
    suffixes = exploded.withColumn(
        items_col, F.slice(items_col, col("_index") + 2, array_size(items_col))
    )
    if spread:
        suffixes = suffixes.repartition(a_col, "_index")
    return suffixes.withColumn(b_col, explode(items_col)).drop(items_col, "_index")


def find_frequent_pairs(
    baskets: DataFrame, min_support: int, large_basket_size: int = 200
) -> DataFrame:
    """Return pairs `a` < `b` with support of at least `min_support`, summing every other column.

    `baskets` has one row per distinct sorted `items` array, with its row count in `support`, so a
    common basket is expanded only once. Baskets larger than `large_basket_size` are first pruned
    of items too rare to be in any frequent pair, then expanded across multiple tasks.
    """
    measure_cols = [name for name in baskets.columns if name != "items"]
    is_large = array_size("items") > large_basket_size
    pairs = explode_item_pairs(baskets.filter(~is_large), "items", "a", "b")
    if not baskets.filter(is_large).isEmpty():
        frequent_items = (
            compute_item_support(baskets)
            .filter(col("support") >= min_support)
            .select("item")
        )
        basket_items = baskets.filter(is_large).select(
            sha2(to_json("items"), 256).alias("basket"), *measure_cols, "items"
        )
        basket_items = basket_items.withColumn("item", explode("items")).drop("items")
        pruned = (
            lookup_join(basket_items, frequent_items, ["item"], "left_semi")
            .groupBy("basket", *measure_cols)
            .agg(sort_array(collect_list("item")).alias("items"))
            .drop("basket")
        )
        pairs = pairs.unionByName(
            explode_item_pairs(pruned, "items", "a", "b", spread=True)
        )
    totals = pairs.groupBy("a", "b").agg(
        *[F.sum(name).alias(name) for name in measure_cols]
    )
    return totals.filter(col("support") >= min_support)


def compute_item_support(baskets: DataFrame) -> DataFrame:
    """Return each `item` with the total `support` of the baskets that contain it."""
    basket_items = baskets.select(explode("items").alias("item"), "support")
    return basket_items.groupBy("item").agg(F.sum("support").alias("support"))
