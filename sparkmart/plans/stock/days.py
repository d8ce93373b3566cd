"""Stock and sales aggregated to one row per store, product and date.

This is the base layer for the stock reports. Pre-aggregation reduces duplicates and key skew before the shuffle.
Each store-product ends up with at most one row per calendar day, which bounds the size of its window partition.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkmart.functions.numbers import zero_if_null, totals
from sparkmart.operators.partitioning import partial_aggregate, estimate_num_partitions

STORE_PRODUCT_KEY = ["store_key", "prod_key"]
STOCK_DAY_KEY = [*STORE_PRODUCT_KEY, "cal_dt"]

_SALES_MEASURES = ("sales_qty", "sales_amt")


def drop_null_key_sales(sales: DataFrame) -> DataFrame:
    """Drop sales lines with a null store, product or date."""
    return sales.filter(
        F.isnotnull("store_key") & F.isnotnull("prod_key") & F.isnotnull("trans_dt")
    )


def drop_null_key_inventory(inventory: DataFrame) -> DataFrame:
    """Drop inventory rows with a null store, product or date."""
    return inventory.filter(
        F.isnotnull("store_key") & F.isnotnull("prod_key") & F.isnotnull("cal_dt")
    )


def stock_days(inventory: DataFrame) -> DataFrame:
    """Deduplicate inventory to one row per store, product and date.

    Duplicates resolve to the maximum of each column, so a flag is true if any row sets it. The result has
    size-bounded partitions keyed by store-product, so windows and aggregations on that key need no further shuffle.
    """
    out_of_stock_flag = F.col("out_of_stock_flg")
    column_exprs = {
        "on_hand": F.col("inventory_on_hand_qty"),
        "on_order": F.col("inventory_on_order_qty"),
        "waste_qty": F.col("waste_qty"),
        "next_delivery_dt": F.col("next_delivery_dt"),
        "is_out": out_of_stock_flag.eqNullSafe(1),
        "is_flagged_in_stock": out_of_stock_flag.eqNullSafe(0),
        "is_promoted": F.col("promotion_flg").eqNullSafe(True),
    }
    max_aggs = (F.max(expr).alias(name) for name, expr in column_exprs.items())
    return (
        partial_aggregate(drop_null_key_inventory(inventory), STOCK_DAY_KEY, *max_aggs)
        .repartition(estimate_num_partitions(inventory), *STORE_PRODUCT_KEY)
        .groupBy(*STOCK_DAY_KEY)
        .agg(*(F.max(name).alias(name) for name in column_exprs))
        .withColumn("waste_qty", zero_if_null("waste_qty"))
    )


def get_daily_stock_counts(inventory: DataFrame) -> DataFrame:
    """Apply ``stock_days`` to the rows with a non-null on-hand quantity."""
    return stock_days(inventory.filter(F.isnotnull("inventory_on_hand_qty")))


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Compute partial sums of ``sales_qty`` and ``sales_amt`` by store, product and ``cal_dt``.

    Duplicate lines and returns are included. See ``partial_aggregate``.
    """
    sales_lines = drop_null_key_sales(sales).select(
        *STORE_PRODUCT_KEY, F.col("trans_dt").alias("cal_dt"), *_SALES_MEASURES
    )
    return partial_aggregate(sales_lines, STOCK_DAY_KEY, *totals(*_SALES_MEASURES))


def with_daily_sales(
    daily_stock: DataFrame, sales: DataFrame, num_partitions: int
) -> DataFrame:
    """Add ``sales_qty`` and ``sales_amt`` to each daily stock row, defaulting to 0 if nothing was sold.

    The inputs are unioned and shuffled into ``num_partitions`` partitions by store-product, so windows and
    aggregations on that key need no further shuffle.
    """
    unioned = daily_stock.withColumn("is_stock_day", F.lit(True)).unionByName(
        aggregate_daily_sales(sales), allowMissingColumns=True
    )
    # first() is deterministic here: each group has at most one stock row, and stock columns are null in sales rows.
    stock_aggs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in (*STOCK_DAY_KEY, *_SALES_MEASURES)
    )
    merged = (
        unioned.repartition(num_partitions, *STORE_PRODUCT_KEY)
        .groupBy(*STOCK_DAY_KEY)
        .agg(*stock_aggs, *totals(*_SALES_MEASURES))
    )
    return merged.filter("is_stock_day").drop("is_stock_day")


def store_product_window(day: str = "cal_dt") -> WindowSpec:
    """Return a window partitioned by store-product and ordered by date. Range offsets are in calendar days."""
    return Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(F.unix_date(day))


def previous_day_value(column: Column | str) -> Column:
    """Return the store-product's ``column`` value on the previous calendar day, or null if that day has no row."""
    window = store_product_window()
    return F.when(
        F.lag("cal_dt").over(window) == F.date_sub("cal_dt", 1),
        F.lag(column).over(window),
    )


def next_day_value(column: Column | str) -> Column:
    """Return the store-product's ``column`` value on the next calendar day, or null if that day has no row."""
    window = store_product_window()
    return F.when(
        F.lead("cal_dt").over(window) == F.date_add("cal_dt", 1),
        F.lead(column).over(window),
    )


def trailing(
    column: Column,
    window_days: int,
    *,
    skip: int = 0,
    day: str = "cal_dt",
    aggregate: Callable[[Column], Column] = F.sum
) -> Column:
    """Compute a rolling sum (or count) of ``column`` per store-product.

    The window spans ``window_days`` calendar days and ends ``skip`` days before the current row. Spark recomputes
    a sliding frame for every row, whereas the difference of two running totals takes a single pass.
    """
    end_total, start_total = (
        zero_if_null(
            aggregate(column).over(
                store_product_window(day).rangeBetween(
                    Window.unboundedPreceding, -offset
                )
            )
        )
        for offset in (skip, skip + window_days)
    )
    return end_total - start_total
