"""Replenishment orders, postponed deliveries and promotion lift."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.defaults import RUN_DATE
from sparkmart.functions.numbers import zero_if_null, safe_divide, divide_if_positive
from sparkmart.operators.partitioning import estimate_num_partitions
from sparkmart.plans.stock.days import (
    STORE_PRODUCT_KEY,
    STOCK_DAY_KEY,
    previous_day_value,
    drop_null_key_inventory,
    drop_null_key_sales,
    stock_days,
    with_daily_sales,
)
from sparkmart.sources.tables import read_retail

DEMAND_WEEKS = 4


def list_shortfalls(sales: DataFrame, inventory: DataFrame, as_of: date) -> DataFrame:
    """Return store-products whose latest stock plus open orders is below their four-week average weekly demand."""
    start_date = as_of - timedelta(weeks=DEMAND_WEEKS) + timedelta(days=1)
    position = F.struct(
        F.col("cal_dt").alias("stock_date"),
        F.col("inventory_on_hand_qty").alias("on_hand"),
        zero_if_null("inventory_on_order_qty").alias("on_order"),
    )
    latest_positions = (
        drop_null_key_inventory(inventory)
        .filter(
            F.col("cal_dt").between(start_date, as_of)
            & F.isnotnull("inventory_on_hand_qty")
        )
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(F.max(position).alias("position"))
        .select(*STORE_PRODUCT_KEY, "position.*")
    )
    demand = (
        drop_null_key_sales(sales)
        .filter(F.col("trans_dt").between(start_date, as_of))
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(F.sum("sales_qty").alias("sold_28d"))
    )
    weekly_demand = F.col("sold_28d") / DEMAND_WEEKS
    shortfall = weekly_demand - F.col("on_hand") - F.col("on_order")
    return (
        latest_positions.join(demand, STORE_PRODUCT_KEY)
        .filter((weekly_demand > 0) & (shortfall > 0))
        .withColumn("weeks_of_supply", safe_divide("on_hand", weekly_demand))
        .withColumn("order_qty", F.ceil(shortfall).try_cast("bigint"))
    )


def find_postponed_orders(inventory: DataFrame) -> DataFrame:
    """Return the days on which an open order's delivery date is later than the one reported the previous day."""
    is_same_order = F.col("on_order") == previous_day_value("on_order")
    return (
        stock_days(inventory)
        .filter((F.col("on_order") > 0) & F.isnotnull("next_delivery_dt"))
        .withColumn(
            "old_date", F.when(is_same_order, previous_day_value("next_delivery_dt"))
        )
        .filter(F.col("next_delivery_dt") > F.col("old_date"))
        .select(
            *STOCK_DAY_KEY,
            "old_date",
            F.col("next_delivery_dt").alias("new_date"),
            F.datediff("next_delivery_dt", "old_date").alias("days_added"),
            "on_order",
            F.col("is_out").alias("is_out_of_stock"),
        )
    )


def compare_promotion_days(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare each product's stock days, stock-outs and mean daily units on and off promotion.

    ``lift`` is the ratio of promoted to baseline mean daily units.
    """
    segments = {"promo": F.col("is_promoted"), "base": ~F.col("is_promoted")}
    return (
        with_daily_sales(
            stock_days(inventory), sales, estimate_num_partitions(sales, inventory)
        )
        .groupBy("prod_key")
        .agg(
            *(
                F.count_if(condition).alias(f"{segment}_days")
                for segment, condition in segments.items()
            ),
            *(
                F.count_if(condition & F.col("is_out")).alias(f"{segment}_out_days")
                for segment, condition in segments.items()
            ),
            *(
                safe_divide(
                    F.sum(F.when(condition, F.col("sales_qty"))), F.count_if(condition)
                ).alias(f"{segment}_mean_qty")
                for segment, condition in segments.items()
            ),
        )
        .withColumn("lift", divide_if_positive("promo_mean_qty", "base_mean_qty"))
    )


def replenishment_list(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Report the quantities each store should order to cover one week of demand."""
    return list_shortfalls(*read_retail(spark, data_dir, "sales", "inventory"), as_of)


def delivery_postponements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each postponement of a scheduled delivery."""
    return find_postponed_orders(*read_retail(spark, data_dir, "inventory"))


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's mean daily sales and stock-out days on and off promotion."""
    return compare_promotion_days(*read_retail(spark, data_dir, "sales", "inventory"))
