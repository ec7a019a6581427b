"""Exact item co-occurrence that scales to baskets containing most of the catalogue.

Pair generation is quadratic in basket size, and most pairs in a very large basket occur nowhere
else. Prefix filtering prunes them (Chaudhuri, Ganti and Kaushik, ICDE 2006): two items that share n
baskets must also co-occur outside the n - 1 largest baskets of each. An item's largest baskets are
therefore excluded from candidate generation and only probed for candidates from other baskets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize

# Up to this basket size, a self-join is cheaper than prefix filtering. Does not affect results.
LARGE_BASKET_SIZE = 64


def pair_occurrences(
    basket_items: DataFrame,
    min_support: int,
    scope: Sequence[str] = (),
    large_basket: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return every `basket` of each pair `item_a` < `item_b` in at least `min_support` baskets.

    `basket_items` must be materialized, distinct (`basket`, `item`) rows. Less frequent pairs may
    also be returned. Each group of `scope` column values is processed independently. Items below
    the minimum support cannot be in a frequent pair, so they are pruned before pair generation.
    """
    basket_keys = [*scope, "basket"]
    item_keys = [*scope, "item"]
    frequent_items = (
        basket_items.groupBy(*item_keys).count().filter(F.col("count") >= min_support)
    )
    basket_items = materialize(
        lookup_join(basket_items, frequent_items, *item_keys, how="semi")
    )
    basket_sizes = basket_items.groupBy(*basket_keys).agg(F.count("*").alias("size"))
    oversized_baskets = basket_sizes.filter(F.col("size") > large_basket)
    if oversized_baskets.isEmpty():
        return _join_pairs(basket_items, basket_items, basket_keys)

    size_window = Window.partitionBy(*scope, "item").orderBy(F.desc("size"), "basket")
    ranked = lookup_join(basket_items, oversized_baskets, *basket_keys).withColumn(
        "place", F.row_number().over(size_window)
    )
    suffix_items = materialize(
        ranked.filter(F.col("place") < min_support).select(basket_items.columns)
    )
    prefix_items = materialize(
        basket_items.join(suffix_items, basket_items.columns, "left_anti")
    )
    prefix_pairs = materialize(
        _join_pairs_in_blocks(prefix_items, basket_keys, large_basket)
    )

    candidates = prefix_pairs.drop("basket").distinct()
    a_probes = lookup_join(
        candidates, _rename_item(suffix_items, "item_a"), *scope, "item_a"
    )
    b_probes = lookup_join(
        candidates, _rename_item(suffix_items, "item_b"), *scope, "item_b"
    )
    return union_all(
        [
            prefix_pairs,
            a_probes.join(
                _rename_item(basket_items, "item_b"),
                [*basket_keys, "item_b"],
                "left_semi",
            ),
            b_probes.join(
                _rename_item(prefix_items, "item_a"),
                [*basket_keys, "item_a"],
                "left_semi",
            ),
        ]
    )


def frequent_pairs(occurrences: DataFrame, min_support: int) -> DataFrame:
    """Count `baskets` per pair from `pair_occurrences` and keep pairs that meet `min_support`."""
    pair_keys = [name for name in occurrences.columns if name != "basket"]
    pair_counts = occurrences.groupBy(pair_keys).agg(F.count("*").alias("baskets"))
    return pair_counts.filter(F.col("baskets") >= min_support)


def frequent_sets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return frequent itemsets of size 2 to `max_size` as sorted `items` with a `baskets` count.

    A frequent itemset is the union of two smaller ones that differ only in their last item. Each
    level therefore searches for pairs among the last items of itemsets sharing a prefix (`stem`).
    """
    if max_size < 2:
        raise ValueError("a set has at least two members")
    basket_items = basket_items.withColumn("stem", F.array().cast("array<bigint>"))
    extended_prefix = F.array_append("stem", F.col("item_a"))
    levels = []
    for size in range(2, max_size + 1):
        occurrences = pair_occurrences(basket_items, min_support, scope=["stem"])
        levels.append(materialize(frequent_pairs(occurrences, min_support)))
        if size < max_size:
            next_items = lookup_join(
                occurrences, levels[-1], "stem", "item_a", "item_b"
            )
            next_items = next_items.select(
                extended_prefix.alias("stem"), "basket", F.col("item_b").alias("item")
            )
            basket_items = materialize(next_items)
    items = F.array_append(extended_prefix, F.col("item_b"))
    return union_all(levels).select(items.alias("items"), "baskets")


def _rename_item(basket_items: DataFrame, new_name: str) -> DataFrame:
    return basket_items.withColumnRenamed("item", new_name)


def _join_pairs(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    joined = _rename_item(left, "item_a").join(_rename_item(right, "item_b"), keys)
    return joined.filter(F.col("item_a") < F.col("item_b"))


def _join_pairs_in_blocks(
    basket_items: DataFrame, basket_keys: list[str], block_size: int
) -> DataFrame:
    """Generate pairs with a salted self-join that splits large baskets across tasks.

    A basket can remain large after prefix filtering if it overlaps other large baskets.
    """
    block_counts = basket_items.groupBy(*basket_keys).agg(
        F.ceil(F.count("*") / block_size).alias("strips")
    )
    with_block_counts = lookup_join(basket_items, block_counts, *basket_keys)
    replicated = with_block_counts.withColumn(
        "strip", F.explode(F.sequence(F.lit(0), F.col("strips") - 1))
    )
    salted = with_block_counts.withColumn(
        "strip", F.pmod(F.xxhash64("item"), F.col("strips"))
    )
    keys = [*basket_keys, "strips", "strip"]
    return _join_pairs(replicated, salted.hint("merge"), keys).drop("strips", "strip")
