"""Thirteen sales and inventory metrics over the pairs defined in ``sparkmart.plans.metrics.pairs``, in two layouts.

================================  ==========================================================================
``sum_sales_qty``                 quantity sold
``sum_sales_amt``                 revenue
``avg_price``                     revenue divided by quantity, rounded half away from zero
``stock_level``                   on-hand quantity, summed once per pair
``order_level``                   on-order quantity, summed once per pair
``sales_cost``                    cost of goods sold
``in_stock_store_percentage``     100 * (1 - mean out-of-stock flag)
``low_stock_level``               number of pairs with on-hand quantity below quantity sold
``potential_low_stock_level``     revenue minus on-hand quantity, summed over the pairs flagged out of stock
``no_stock_impact``               revenue of the pairs flagged out of stock
``low_stock_instance``            depends on the layout
``no_stock_instance``             depends on the layout
``on_hand_stock_weekly_supply``   on-hand quantity divided by quantity sold
================================  ==========================================================================

Sums are exact. All-null sums, overflow and division by zero return null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.numbers import (
    as_column,
    in_stock_percentage,
    money_ratio,
    safe_divide,
)
from sparkmart.operators.partitioning import estimate_num_partitions
from sparkmart.plans.metrics.pairs import (
    STOCK_STATE_COLUMNS,
    WEEKLY_KEY,
    aggregate_pairs_by_day,
    aggregate_pairs_by_stock_state,
)
from sparkmart.sources.tables import read_retail

_PUBLISHED_DECIMAL = "decimal(18,2)"


def _common_metrics(agg_fn: Callable[[str], Column]) -> dict[str, Column]:
    """Build the first ten metric expressions from pair totals. ``agg_fn`` rolls a total up to the output grain."""
    return {
        "sum_sales_qty": agg_fn("sum_sales_qty").try_cast(_PUBLISHED_DECIMAL),
        "sum_sales_amt": agg_fn("sum_sales_amt").try_cast(_PUBLISHED_DECIMAL),
        "avg_price": money_ratio(
            agg_fn("sum_sales_amt"), agg_fn("sum_sales_qty")
        ).try_cast(_PUBLISHED_DECIMAL),
        "stock_level": agg_fn("stock_level").cast("double"),
        "order_level": agg_fn("order_level").cast("double"),
        "sales_cost": agg_fn("sales_cost").try_cast(_PUBLISHED_DECIMAL),
        "in_stock_store_percentage": in_stock_percentage(
            agg_fn("flag_sum"), agg_fn("flagged_pairs")
        ),
        "low_stock_level": agg_fn("low_pairs"),
        "potential_low_stock_level": agg_fn("out_margin").cast("double"),
        "no_stock_impact": agg_fn("out_revenue").cast("double"),
    }


def _alias_metrics(metrics: dict[str, Column]) -> list[Column]:
    return [metric.alias(name) for name, metric in metrics.items()]


def compute_weekly_metrics(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame, week: str = "wk_num"
) -> DataFrame:
    """Compute the metrics with one row per week, store and product.

    ``week`` names the calendar column to group by: ``wk_num`` merges the same week across years, while ``yr_wk_num``
    keeps years separate. The two instance metrics count the low-stock pairs and the pairs flagged out of stock.
    """
    metrics = _common_metrics(F.try_sum)
    metrics["low_stock_instance"] = metrics["low_stock_level"]
    metrics["no_stock_instance"] = F.sum("out_pairs")
    metrics["on_hand_stock_weekly_supply"] = safe_divide(
        F.try_sum("stock_level"), F.try_sum("sum_sales_qty")
    )
    num_partitions = estimate_num_partitions(sales, inventory)
    daily_totals = aggregate_pairs_by_day(
        sales,
        inventory,
        calendar.select("cal_dt", F.col(week).alias("wk_num")),
        num_partitions,
    )
    weekly_groups = daily_totals.repartition(num_partitions, *WEEKLY_KEY).groupBy(
        *WEEKLY_KEY
    )
    return weekly_groups.agg(*_alias_metrics(metrics)).withColumnRenamed("wk_num", week)


def compute_two_level_metrics(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the metrics in the daily job's output layout, which has a finer grain than week, store and product.

    The first ten metrics are computed per *stock state*: week, store, product, quantity sold, on-hand quantity
    and out-of-stock flag. Within a week, store and product, states with identical values for all ten are merged
    into one row. Both instance metrics count the merged states, and weeks of supply uses one on-hand quantity
    and one sold quantity per state.
    """
    metrics = _common_metrics(as_column)
    state_metrics = aggregate_pairs_by_stock_state(sales, inventory, calendar).select(
        *WEEKLY_KEY, *STOCK_STATE_COLUMNS, *_alias_metrics(metrics)
    )
    return state_metrics.groupBy(*WEEKLY_KEY, *metrics).agg(
        F.count("*").alias("low_stock_instance"),
        F.count("*").alias("no_stock_instance"),
        safe_divide(F.try_sum("inventory_on_hand_qty"), F.try_sum("sales_qty")).alias(
            "on_hand_stock_weekly_supply"
        ),
    )


def inventory_metrics_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the thirteen metrics by week, store and product."""
    return compute_weekly_metrics(
        *read_retail(spark, data_dir, "sales", "inventory", "calendar")
    )


def inventory_metrics_by_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the thirteen metrics by year-week, store and product."""
    return compute_weekly_metrics(
        *read_retail(spark, data_dir, "sales", "inventory", "calendar"),
        week="yr_wk_num"
    )


def inventory_metrics_two_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics in the daily job's layout directly from the warehouse tables."""
    return compute_two_level_metrics(
        *read_retail(spark, data_dir, "sales", "inventory", "calendar")
    )
