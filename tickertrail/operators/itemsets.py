"""Level-wise (Apriori) mining of frequent itemsets of bounded size (Agrawal and Srikant, 1994).

MLlib's FP-growth cannot limit the itemset size: five copies of one 60-item basket would produce
2^60 itemsets. It also shuffles all baskets containing a popular item to a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
)

from tickertrail.operators.joins import salted_join
from tickertrail.sources.scratch import materialize

BLOCK_ITEMS = 32


def frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int
) -> list[DataFrame]:
    """Return a DataFrame of ``itemset`` and ``support`` for each size from 1 to ``max_size``.

    ``baskets`` has a unique ``basket`` id, its sorted, distinct ``items`` and its ``weight``, the
    number of times it occurs. A candidate is generated only if both of its parent itemsets are
    frequent, and its support is aggregated map-side before the shuffle.
    """
    candidates = _explode_items(baskets.withColumn("prefix", F.slice("items", 1, 0)))
    levels = []
    for size in range(1, max_size + 1):
        supports = candidates.groupBy("prefix", "item").agg(
            F.sum("weight").alias("support")
        )
        frequent = supports.filter(col("support") >= min_support)
        if size < max_size:
            frequent = materialize(frequent)
            branches = _prune_branches(candidates, frequent)
            # Final-level candidates are only counted; earlier ones are read again for pruning.
            candidates = _extend_branches(
                branches if size + 1 == max_size else materialize(branches)
            )
        levels.append(frequent.select(_extended_prefix().alias("itemset"), "support"))
    return levels


def itemsets_of_sizes(baskets: DataFrame, min_support: int, sizes: range) -> DataFrame:
    """Return the frequent itemsets of the given ``sizes`` as a single DataFrame."""
    levels = frequent_itemsets(baskets, min_support, max(sizes))
    return reduce(DataFrame.unionByName, [levels[size - 1] for size in sizes])


def _prune_branches(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Collect the items that form a frequent itemset with each basket's prefix, if at least two do.

    A large basket yields one branch per block of items. A branch holds the items from its block
    onwards, but only the first ``n_own`` are extended, which splits the basket's work across tasks.
    """
    pruned = salted_join(
        candidates, frequent, ["prefix", "item"], ["basket"], "left_semi"
    )
    item_block = floor(col("position") / BLOCK_ITEMS)
    return (
        pruned.withColumn("block", explode(sequence(lit(0), item_block)))
        .groupBy("basket", "weight", "prefix", "block")
        .agg(
            sort_array(collect_list("item")).alias("items"),
            count_if(col("block") == item_block).cast("int").alias("n_own"),
        )
        .filter((F.size("items") > 1) & (col("n_own") > 0))
    )


def _extend_branches(branches: DataFrame) -> DataFrame:
    """Extend the prefix by each of the first ``n_own`` items and pair it with every later item."""
    block_items = F.slice("items", 1, col("n_own"))
    exploded = branches.select("*", posexplode(block_items).alias("position", "item"))
    suffix = F.slice("items", col("position") + 2, F.size("items"))
    return _explode_items(
        exploded.withColumns({"prefix": _extended_prefix(), "items": suffix})
    )


def _explode_items(branches: DataFrame) -> DataFrame:
    item = posexplode_outer("items").alias("position", "item")
    return branches.select("basket", "weight", "prefix", item).filter(
        col("item").isNotNull()
    )


def _extended_prefix() -> Column:
    return concat("prefix", array("item"))
