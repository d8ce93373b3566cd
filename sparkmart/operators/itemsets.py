"""Exact, level-wise frequent itemset mining.

Candidates are generated only from two frequent itemsets that differ in their last item and occur in the same basket.
Baskets stay in long format throughout and are never collected into arrays.

A very wide basket, such as a catch-all transaction id, would still produce a quadratic number of pairs. However, a
frequent itemset occurs in at least ``min_support`` baskets, so it must also occur outside the ``min_support - 1``
widest baskets of each of its subsets. Those baskets are therefore excluded from candidate generation and used only
to count support for candidates generated from other baskets.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.operators.partitioning import hint_no_broadcast
from sparkmart.workspace import materialize, materialize_and_count

WIDE_BASKET_ITEMS = 128

_OCCURRENCE_COLUMNS = ["prefix", "item", "basket"]
_PAIR_KEY = ["prefix", "item", "partner"]


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int | None = None,
    wide_items: int = WIDE_BASKET_ITEMS,
) -> DataFrame:
    """Return every itemset that occurs in at least ``min_support`` baskets, as ``items`` (ascending) and ``support``.

    ``basket_items`` must hold distinct, non-null (``basket``, ``item``) rows and is read several times.
    """
    wide_baskets, wide_count = materialize_and_count(
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("width"))
        .filter(F.col("width") > wide_items)
    )
    empty_prefix = F.array().cast(
        f"array<{basket_items.schema['item'].dataType.simpleString()}>"
    )
    occurrences = basket_items.select(empty_prefix.alias("prefix"), "item", "basket")

    levels = []
    while True:
        support_counts = occurrences.groupBy("prefix", "item").agg(
            F.count("*").alias("support")
        )
        frequent, frequent_count = materialize_and_count(
            support_counts.filter(F.col("support") >= min_support)
        )
        levels.append(frequent)
        # Apriori property: a frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if frequent_count <= len(levels) or len(levels) == max_size:
            break
        pruned = materialize(
            occurrences.join(frequent, ["prefix", "item"], "left_semi")
        )
        pairs = (
            _generate_pairs_with_skew_handling(
                pruned, wide_baskets, min_support, wide_items
            )
            if wide_count
            else _generate_pairs(pruned, pruned)
        )
        occurrences = pairs.select(
            F.array_append("prefix", F.col("item")).alias("prefix"),
            F.col("partner").alias("item"),
            "basket",
        )
    itemsets = reduce(DataFrame.unionByName, levels)
    return itemsets.select(
        F.array_append("prefix", F.col("item")).alias("items"), "support"
    )


def _as_partners(occurrences: DataFrame) -> DataFrame:
    return occurrences.withColumnRenamed("item", "partner")


def _generate_pairs(
    occurrences: DataFrame, partners: DataFrame, *extra_join_keys: str
) -> DataFrame:
    joined = occurrences.join(
        hint_no_broadcast(_as_partners(partners)),
        ["basket", "prefix", *extra_join_keys],
    )
    return joined.filter(F.col("item") < F.col("partner")).select(*_PAIR_KEY, "basket")


def _generate_pairs_with_skew_handling(
    occurrences: DataFrame, wide_baskets: DataFrame, min_support: int, wide_items: int
) -> DataFrame:
    """Return all occurrences of every potentially frequent pair without self-joining the widest baskets."""
    width_window = Window.partitionBy("prefix", "item").orderBy(
        F.desc("width"), "basket"
    )
    ranked = occurrences.join(wide_baskets, "basket").withColumn(
        "rank", F.row_number().over(width_window)
    )
    excluded = materialize(
        ranked.filter(F.col("rank") < min_support).select(*_OCCURRENCE_COLUMNS)
    )
    included = occurrences.join(excluded, _OCCURRENCE_COLUMNS, "left_anti")

    # Salt the self-join: split the rest of each wide basket into buckets of about ``wide_items`` items per join key.
    num_salts = F.coalesce(F.ceil(F.col("width") / wide_items), F.lit(1))
    with_width = included.join(wide_baskets, "basket", "left")
    salted = with_width.select(
        *_OCCURRENCE_COLUMNS, F.pmod(F.xxhash64("item"), num_salts).alias("lane")
    )
    replicated = with_width.select(
        *_OCCURRENCE_COLUMNS,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane"),
    )
    pairs = materialize(_generate_pairs(salted, replicated, "lane"))

    candidates = pairs.select(*_PAIR_KEY).distinct()
    excluded_item_pairs = candidates.join(excluded, ["prefix", "item"]).join(
        hint_no_broadcast(_as_partners(occurrences)),
        ["prefix", "partner", "basket"],
        "left_semi",
    )
    excluded_partner_pairs = candidates.join(
        _as_partners(excluded), ["prefix", "partner"]
    ).join(hint_no_broadcast(included), _OCCURRENCE_COLUMNS, "left_semi")
    return pairs.unionByName(
        materialize(excluded_item_pairs.unionByName(excluded_partner_pairs))
    )
