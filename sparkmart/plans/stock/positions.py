"""Stock positions per week, per day and before each sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import month_start, week_start
from sparkmart.functions.numbers import (
    zero_if_null,
    safe_divide,
    divide_if_positive,
    total,
    totals,
)
from sparkmart.operators.asof import join_last_before
from sparkmart.operators.partitioning import estimate_num_partitions
from sparkmart.plans.stock.days import (
    STORE_PRODUCT_KEY,
    get_daily_stock_counts,
    previous_day_value,
    drop_null_key_sales,
    store_product_window,
    stock_days,
    with_daily_sales,
)
from sparkmart.sources.tables import read_retail


def compute_weekly_positions(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute sales, closing stock and weeks of supply by week, store and product.

    Unlike the pair-based metrics, this counts each sale and each stock day once and keeps weeks without sales.
    """
    count_date = F.when(F.isnotnull("on_hand"), F.col("cal_dt"))
    weekly_stock = (
        stock_days(inventory)
        .groupBy(week_start("cal_dt").alias("week_start"), *STORE_PRODUCT_KEY)
        .agg(
            F.count("*").cast("int").alias("stock_days"),
            F.count_if("is_out").cast("int").alias("out_of_stock_days"),
            F.max_by("on_hand", count_date).alias("closing_on_hand"),
            F.max_by("on_order", count_date).alias("closing_on_order"),
        )
    )
    weekly_sales = (
        drop_null_key_sales(sales)
        .groupBy(week_start("trans_dt").alias("week_start"), *STORE_PRODUCT_KEY)
        .agg(*totals("sales_qty", "sales_amt"))
    )
    in_stock_days = F.col("stock_days") - F.col("out_of_stock_days")
    return (
        weekly_sales.join(weekly_stock, ["week_start", *STORE_PRODUCT_KEY], "full")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in (
                    "sales_qty",
                    "sales_amt",
                    "stock_days",
                    "out_of_stock_days",
                )
            }
        )
        .withColumn(
            "in_stock_percentage", safe_divide(100 * in_stock_days, "stock_days")
        )
        .withColumn(
            "weeks_of_supply", divide_if_positive("closing_on_hand", "sales_qty")
        )
    )


def forward_fill_stock(inventory: DataFrame) -> DataFrame:
    """Forward-fill stock counts to one row per store-product and day, from its first count to its last."""
    days_to_next = F.datediff(F.lead("cal_dt").over(store_product_window()), "cal_dt")
    return (
        get_daily_stock_counts(inventory)
        .withColumn("last_stale_day", zero_if_null(days_to_next - 1))
        .withColumn("days_stale", F.explode(F.sequence(F.lit(0), "last_stale_day")))
        .select(
            *STORE_PRODUCT_KEY,
            F.date_add("cal_dt", "days_stale").alias("cal_dt"),
            "on_hand",
            F.col("cal_dt").alias("counted_on"),
            "days_stale",
        )
    )


def with_opening_stock(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """As-of join each sales line to the latest stock count before its date, with no lookback limit.

    ``exceeds_stock`` flags the lines whose quantity is greater than that count.
    """
    sales_lines = sales.select("trans_id", *STORE_PRODUCT_KEY, "trans_dt", "sales_qty")
    stock_counts = get_daily_stock_counts(inventory).select(
        *STORE_PRODUCT_KEY,
        F.col("cal_dt").alias("counted_on"),
        F.col("on_hand").alias("opening_on_hand"),
    )
    joined = join_last_before(
        sales_lines, stock_counts, STORE_PRODUCT_KEY, day="trans_dt", since="counted_on"
    )
    return joined.withColumn(
        "exceeds_stock", F.col("sales_qty") > F.col("opening_on_hand")
    )


def reconcile_flows(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute implied receipts and shrinkage by store, product and month.

    Between counts on consecutive days, stock should fall by sales and waste. Any surplus is treated as a
    receipt, and any shortfall as shrinkage.
    """
    balance = (
        F.col("on_hand")
        - previous_day_value("on_hand")
        + F.col("waste_qty")
        + F.col("sales_qty")
    )
    return (
        with_daily_sales(
            get_daily_stock_counts(inventory),
            sales,
            estimate_num_partitions(sales, inventory),
        )
        .withColumn("balance", balance)
        .filter(F.isnotnull("balance"))
        .groupBy(*STORE_PRODUCT_KEY, month_start("cal_dt").alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("checked_days"),
            total("sales_qty").alias("sold_qty"),
            total("waste_qty").alias("waste_qty"),
            total(F.when(F.col("balance") > 0, F.col("balance"))).alias("received_qty"),
            total(F.when(F.col("balance") < 0, -F.col("balance"))).alias("lost_qty"),
        )
    )


def weekly_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly fact table of sales, closing stock and weeks of supply."""
    return compute_weekly_positions(*read_retail(spark, data_dir, "sales", "inventory"))


def inventory_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated, gap-filled daily stock series."""
    return forward_fill_stock(*read_retail(spark, data_dir, "inventory"))


def sales_opening_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sales line with its opening stock."""
    return with_opening_stock(*read_retail(spark, data_dir, "sales", "inventory"))


def stock_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily stock changes with sales and waste."""
    return reconcile_flows(*read_retail(spark, data_dir, "sales", "inventory"))
