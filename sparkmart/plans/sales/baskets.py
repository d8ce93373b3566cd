"""Market basket analysis and basket counts. A basket is the set of sales lines that share a ``trans_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import week_start
from sparkmart.functions.numbers import safe_divide
from sparkmart.operators.itemsets import find_frequent_itemsets
from sparkmart.sources.tables import read_retail
from sparkmart.workspace import materialize, scratch_folder

MIN_PAIR_BASKETS = 5
MIN_ITEMSET_BASKETS = 20

# A HyperLogLog sketch of 2**13 registers takes at most 8 KB and has a standard error of about 1.2%.
SKETCH_LOG2_REGISTERS = 13


def get_basket_items(sales: DataFrame) -> DataFrame:
    """Return the distinct (``basket``, ``item``) rows, ignoring quantity, store and date."""
    valid_lines = sales.filter(F.isnotnull("trans_id") & F.isnotnull("prod_key"))
    return materialize(
        valid_lines.select(
            F.col("trans_id").alias("basket"), F.col("prod_key").alias("item")
        ).distinct()
    )


def find_pair_associations(
    sales: DataFrame, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    basket_items = get_basket_items(sales)
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    itemsets = find_frequent_itemsets(basket_items, min_baskets, max_size=2)
    first_item = F.get("items", 0)
    second_item = F.get("items", 1)
    item_support = itemsets.filter(second_item.isNull()).select(first_item, "support")
    pair_support = (
        itemsets.filter(second_item.isNotNull())
        .select(first_item, second_item, "support")
        .toDF("prod_a", "prod_b", "pair_baskets")
    )
    return (
        pair_support.join(item_support.toDF("prod_a", "a_baskets"), "prod_a")
        .join(item_support.toDF("prod_b", "b_baskets"), "prod_b")
        .select(
            *pair_support.columns,
            "a_baskets",
            "b_baskets",
            safe_divide("pair_baskets", "a_baskets").alias("confidence")
        )
        .withColumn(
            "lift", F.col("confidence") * safe_divide(total_baskets, "b_baskets")
        )
    )


def find_itemsets(
    sales: DataFrame, min_baskets: int = MIN_ITEMSET_BASKETS
) -> DataFrame:
    """Return all product itemsets, of any size, that occur in at least ``min_baskets`` baskets."""
    return find_frequent_itemsets(get_basket_items(sales), min_baskets).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("itemset"),
        F.size("items").alias("item_count"),
        F.col("support").alias("basket_count"),
    )


def build_basket_sketches(sales: DataFrame) -> DataFrame:
    """Compute an exact ``line_count`` and a HyperLogLog ``sketch`` of basket ids per store and week."""
    return (
        sales.filter(
            F.isnotnull("trans_id") & F.isnotnull("store_key") & F.isnotnull("trans_dt")
        )
        .groupBy("store_key", week_start("trans_dt").alias("week_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("trans_id", SKETCH_LOG2_REGISTERS).alias("sketch"),
        )
    )


def estimate_basket_counts(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct baskets per store and week, per store, per week and overall."""
    level_name = F.get(
        F.lit(["store_week", "store", "week", "all"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("store_key", "week_start")
        .agg(
            level_name.alias("level_name"),
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("baskets"),
        )
        .select("level_name", "store_key", "week_start", "line_count", "baskets")
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are frequently bought together."""
    return find_pair_associations(*read_retail(spark, data_dir, "sales"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products that are frequently bought together."""
    return find_itemsets(*read_retail(spark, data_dir, "sales"))


def approx_basket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per store and week to Parquet, then use them to estimate basket counts at every level."""
    sketches = build_basket_sketches(*read_retail(spark, data_dir, "sales"))
    path = scratch_folder(spark, "basket-summaries")
    sketches.write.parquet(path)
    return estimate_basket_counts(spark.read.schema(sketches.schema).parquet(path))
