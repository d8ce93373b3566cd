"""Revenue and margin over time, by store hierarchy, brand and store-product."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.dates import month_start, week_start
from sparkmart.functions.numbers import divide_if_positive, totals
from sparkmart.plans.dimensions import join_dimension
from sparkmart.plans.metrics.pairs import align_date_column
from sparkmart.plans.stock.days import (
    STORE_PRODUCT_KEY,
    drop_null_key_sales,
    store_product_window,
)
from sparkmart.sources.tables import read_retail

HIERARCHY = ("market_key", "submarket_key", "store_key")

# Rollup level names, indexed by the number of leading hierarchy keys in the grouping set.
LEVELS = ("all", "market", "submarket", "store")


def compute_weekly_revenue(sales: DataFrame) -> DataFrame:
    """Sum ``sales_amt`` by store, product and ``week_start``."""
    return (
        drop_null_key_sales(sales)
        .groupBy(*STORE_PRODUCT_KEY, week_start("trans_dt").alias("week_start"))
        .agg(*totals("sales_amt"))
    )


def roll_up_markets(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate monthly line and basket counts, revenue, cost and margin at every store hierarchy level.

    A basket ID can occur in several stores, so distinct basket counts are not additive. Each basket is
    attributed to its first store within each group of each level. This makes the counts additive, so the
    rollup runs over store totals rather than over four copies of all baskets.
    """
    store_baskets = (
        sales.filter(F.isnotnull("trans_dt"))
        .groupBy(month_start("trans_dt").alias("month_start"), "trans_id", "store_key")
        .agg(F.count("*").alias("line_count"), *totals("sales_amt", "sales_cost"))
    )
    # Each window partition has one row per store in which the basket ID occurs.
    basket_window = Window.partitionBy("month_start", "trans_id").orderBy(*HIERARCHY)
    basket_counts, is_first = [], F.isnull("previous")
    for level, key in zip(LEVELS, (None, *HIERARCHY)):
        if key:
            is_first |= ~F.col(key).eqNullSafe(F.col("previous")[key])
        basket_counts.append(
            F.count_if(is_first & F.isnotnull("trans_id")).alias(f"{level}_baskets")
        )
    store_totals = (
        join_dimension(
            store_baskets, stores, "store_key", "market_key", "submarket_key"
        )
        .withColumn("previous", F.lag(F.struct(*HIERARCHY)).over(basket_window))
        .groupBy("month_start", *HIERARCHY)
        .agg(*totals("line_count", "sales_amt", "sales_cost"), *basket_counts)
    )

    depth = len(HIERARCHY) - F.bit_count(F.grouping_id())
    grouping_sets = [
        ("month_start", *HIERARCHY[:num_keys]) for num_keys in range(len(LEVELS))
    ]
    return (
        store_totals.groupingSets(grouping_sets, "month_start", *HIERARCHY)
        .agg(
            F.get(F.lit(list(LEVELS)), depth).alias("level_name"),
            F.get(
                F.array(*(F.sum(f"{level}_baskets") for level in LEVELS)), depth
            ).alias("baskets"),
            *totals("line_count", "sales_amt", "sales_cost"),
        )
        .select(
            "month_start",
            "level_name",
            *HIERARCHY,
            "line_count",
            "baskets",
            "sales_amt",
            "sales_cost",
        )
        .withColumn("margin", F.col("sales_amt") - F.col("sales_cost"))
    )


def compare_weekly_revenue(sales: DataFrame) -> DataFrame:
    """Compare weekly store-product revenue with the prior week, the trailing four weeks and 52 weeks earlier."""

    def sum_revenue(start_weeks_ago: int, end_weeks_ago: int) -> Column:
        window = store_product_window("week_start").rangeBetween(
            -7 * start_weeks_ago, -7 * end_weeks_ago
        )
        return F.sum("sales_amt").over(window)

    comparison = compute_weekly_revenue(sales).withColumns(
        {
            "previous_week_amt": sum_revenue(1, 1),
            "year_ago_amt": sum_revenue(52, 52),
            "trailing_4w_amt": sum_revenue(3, 0),
        }
    )
    return comparison.withColumn(
        "year_ratio", divide_if_positive("sales_amt", "year_ago_amt")
    )


def compute_brand_margins(
    sales: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate revenue, margin and shipping cost by brand (trimmed and lowercased) and quarter.

    ``mismatched_lines`` counts the lines whose recorded margin differs from revenue minus cost.
    """
    amount_aggs = totals("sales_amt", "sales_mgrn", "ship_cost")
    is_mismatched = F.col("sales_mgrn") != F.col("sales_amt") - F.col("sales_cost")
    product_totals = (
        join_dimension(sales, align_date_column(calendar), "trans_dt", "yr_qtr_num")
        .groupBy("prod_key", "yr_qtr_num")
        .agg(*amount_aggs, F.count_if(is_mismatched).alias("mismatched_lines"))
    )
    brands = products.withColumn(
        "brand", F.nullif(F.lower(F.trim("brand_name")), F.lit(""))
    )
    return (
        join_dimension(product_totals, brands, "prod_key", "brand")
        .groupBy("brand", "yr_qtr_num")
        .agg(
            F.count("prod_key").alias("products"),
            *amount_aggs,
            divide_if_positive(F.sum("sales_mgrn"), F.sum("sales_amt")).alias(
                "margin_rate"
            ),
            *totals("mismatched_lines"),
        )
    )


def sales_market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales, margin and basket counts per store, submarket, market and in total."""
    return roll_up_markets(*read_retail(spark, data_dir, "sales", "store"))


def sales_week_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly revenue per store and product, compared with earlier weeks."""
    return compare_weekly_revenue(*read_retail(spark, data_dir, "sales"))


def brand_margin_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, margin and shipping cost per brand and calendar quarter."""
    return compute_brand_margins(
        *read_retail(spark, data_dir, "sales", "product", "calendar")
    )
