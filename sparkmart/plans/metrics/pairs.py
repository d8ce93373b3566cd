"""Joins and aggregations over the sales, inventory and calendar tables.

A *pair* is a sales line joined to an inventory row on store, product and date, and to a calendar row on date.
Null join keys never match, and duplicate rows or keys cause join fan-out.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.numbers import times, total
from sparkmart.operators.partitioning import (
    hint_no_broadcast,
    partial_aggregate,
    estimate_num_partitions,
)
from sparkmart.sources.tables import read_retail

SALE_DAY_KEY = ["store_key", "prod_key", "trans_dt"]
WEEKLY_KEY = ("wk_num", "store_key", "prod_key")

# Columns used for comparison or grouping within a day, rather than summed.
STOCK_STATE_COLUMNS = ("sales_qty", "inventory_on_hand_qty", "out_of_stock_flg")


def align_date_column(df: DataFrame) -> DataFrame:
    """Rename the inventory or calendar date column to match the sales join key."""
    return df.withColumnRenamed("cal_dt", "trans_dt")


def join_sales_inventory(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per pair. Both fact table scans feed the join directly so that Spark can split skewed keys."""
    return (
        sales.join(hint_no_broadcast(align_date_column(inventory)), SALE_DAY_KEY)
        .join(align_date_column(calendar), "trans_dt")
        .select(
            "trans_id",
            *SALE_DAY_KEY,
            "sales_qty",
            "sales_amt",
            "inventory_on_hand_qty",
            "inventory_on_order_qty",
            "out_of_stock_flg",
            "wk_num",
            "yr_wk_num",
        )
    )


def _count_calendar_rows(calendar: DataFrame) -> DataFrame:
    return (
        align_date_column(calendar)
        .groupBy("trans_dt", "wk_num")
        .agg(F.count("*").alias("calendar_rows"))
    )


def _aggregate_by_quantity(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Union both fact tables and partially aggregate by store, product, day, source, ``quantity`` and ``flag``.

    ``amount`` holds revenue for sales lines and on-order quantity for inventory rows.
    """
    column_names = (*SALE_DAY_KEY, "is_stock", "quantity", "flag", "amount", "cost")
    sales_facts = sales.select(
        *SALE_DAY_KEY, F.lit(False), "sales_qty", F.lit(None), "sales_amt", "sales_cost"
    ).toDF(*column_names)
    inventory_columns = (
        "inventory_on_hand_qty",
        "out_of_stock_flg",
        "inventory_on_order_qty",
    )
    inventory_facts = align_date_column(inventory).select(
        *SALE_DAY_KEY, F.lit(True), *inventory_columns, F.lit(None)
    )
    facts = sales_facts.union(inventory_facts).dropna(subset=SALE_DAY_KEY)
    group_keys = (*SALE_DAY_KEY, "is_stock", "quantity", "flag")
    partial_totals = partial_aggregate(
        facts,
        group_keys,
        F.count("*"),
        F.count("amount"),
        F.try_sum("amount"),
        F.try_sum("cost"),
    )
    return partial_totals.toDF(*group_keys, "rows", "priced_rows", "amount", "cost")


def _aggregate_daily_facts(partial_totals: DataFrame) -> DataFrame:
    """Compute sales totals, inventory totals and ``low_pairs`` per store, product and day.

    ``low_pairs`` counts pairs with on-hand quantity below quantity sold. It is derived from a running count of
    inventory rows ordered by quantity, evaluated at each sales row.
    """
    is_stock = F.col("is_stock")
    is_out_of_stock = F.col("flag") == 1
    row_count = F.col("rows")
    non_null_qty_count = F.when(F.isnotnull("quantity"), row_count)
    units = times("quantity", row_count)
    cumulative_window = (
        Window.partitionBy(*SALE_DAY_KEY)
        .orderBy("quantity", is_stock)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    count_exprs = {
        "lines": F.when(~is_stock, row_count),
        "priced_lines": F.when(~is_stock, F.col("priced_rows")),
        "low_pairs": F.when(~is_stock, non_null_qty_count * F.col("lower_stock_rows")),
        "stock_rows": F.when(is_stock, row_count),
        "out_rows": F.when(is_out_of_stock, row_count),
        "counted_out_rows": F.when(is_out_of_stock, non_null_qty_count),
        "flagged_rows": F.when(F.isnotnull("flag"), row_count),
        "flag_sum": F.col("flag") * row_count,
    }
    sum_exprs = {
        "sold": F.when(~is_stock, units),
        "revenue": F.when(~is_stock, F.col("amount")),
        "cost": F.col("cost"),
        "on_hand": F.when(is_stock, units),
        "on_hand_when_out": F.when(is_out_of_stock, units),
        "on_order": F.when(is_stock, F.col("amount")),
    }
    with_running_count = partial_totals.withColumn(
        "lower_stock_rows",
        F.sum(F.when(is_stock, non_null_qty_count)).over(cumulative_window),
    )
    return with_running_count.groupBy(*SALE_DAY_KEY).agg(
        *(total(expr).alias(name) for name, expr in count_exprs.items()),
        *(F.try_sum(expr).alias(name) for name, expr in sum_exprs.items()),
    )


def aggregate_pairs_by_day(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Aggregate pairs per store, product, date and ``wk_num``, at a cost linear in the number of input rows.

    The fact tables are never joined: each table's sums are multiplied by the matching row counts of the others.
    Duplicates are pre-aggregated before the shuffle, and the partition count scales with the input to bound partition
    size. A sum is null if all its inputs are null or if it overflows. Callers that have already run
    ``estimate_num_partitions`` on both fact tables can pass the result as ``num_partitions``.
    """
    partial_totals = _aggregate_by_quantity(sales, inventory).repartition(
        num_partitions or estimate_num_partitions(sales, inventory), *SALE_DAY_KEY
    )
    matched_totals = _aggregate_daily_facts(partial_totals).filter(
        "lines > 0 AND stock_rows > 0"
    )
    daily_totals = matched_totals.join(_count_calendar_rows(calendar), "trans_dt")

    def scale_by_calendar_rows(count_column: str) -> Column:
        return F.col(count_column) * F.col("calendar_rows")

    def when_out_of_stock(value: Column) -> Column:
        fallback = F.when(F.col("stock_rows") > F.col("out_rows"), 0)
        return F.coalesce(F.when(F.col("out_rows") > 0, value), fallback)

    # Only pairs with non-null revenue and on-hand quantity contribute to the difference.
    out_of_stock_margin = F.try_subtract(
        times("revenue", scale_by_calendar_rows("counted_out_rows")),
        times("on_hand_when_out", scale_by_calendar_rows("priced_lines")),
    )
    metrics = {
        "pair_count": scale_by_calendar_rows("lines") * F.col("stock_rows"),
        "low_pairs": scale_by_calendar_rows("low_pairs"),
        "out_pairs": scale_by_calendar_rows("lines") * F.col("out_rows"),
        "flagged_pairs": scale_by_calendar_rows("lines") * F.col("flagged_rows"),
        "flag_sum": scale_by_calendar_rows("lines") * F.col("flag_sum"),
        "sum_sales_qty": times("sold", scale_by_calendar_rows("stock_rows")),
        "sum_sales_amt": times("revenue", scale_by_calendar_rows("stock_rows")),
        "sales_cost": times("cost", scale_by_calendar_rows("stock_rows")),
        "stock_level": times("on_hand", scale_by_calendar_rows("lines")),
        "order_level": times("on_order", scale_by_calendar_rows("lines")),
        "out_revenue": when_out_of_stock(
            times("revenue", scale_by_calendar_rows("out_rows"))
        ),
        "out_margin": when_out_of_stock(out_of_stock_margin),
    }
    return daily_totals.select(
        *SALE_DAY_KEY,
        "wk_num",
        *(metric.alias(name) for name, metric in metrics.items()),
    )


def aggregate_pairs_by_stock_state(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate pairs like ``aggregate_pairs_by_day``, but per week, store, product and ``STOCK_STATE_COLUMNS``.

    Duplicates are pre-aggregated, so the join yields one row per day and distinct stock state. Each of those
    states requires an output row anyway.
    """
    sales_agg = sales.groupBy(*SALE_DAY_KEY, "sales_qty").agg(
        F.count("*").alias("lines"),
        F.count("sales_amt").alias("priced_lines"),
        F.try_sum("sales_amt").alias("revenue"),
        F.try_sum("sales_cost").alias("cost"),
    )
    inventory_agg = align_date_column(inventory).groupBy(
        *SALE_DAY_KEY, "inventory_on_hand_qty", "out_of_stock_flg"
    )
    inventory_agg = inventory_agg.agg(
        F.count("*").alias("stock_rows"),
        F.try_sum("inventory_on_order_qty").alias("on_order"),
    )

    sales_fanout, inventory_fanout = (
        F.col(name) * F.col("calendar_rows") for name in ("stock_rows", "lines")
    )
    daily_totals = sales_agg.join(hint_no_broadcast(inventory_agg), SALE_DAY_KEY).join(
        _count_calendar_rows(calendar), "trans_dt"
    )
    state_totals = daily_totals.groupBy(*WEEKLY_KEY, *STOCK_STATE_COLUMNS).agg(
        F.sum(F.col("lines") * sales_fanout).alias("pair_count"),
        F.sum(F.col("priced_lines") * sales_fanout).alias("priced_pairs"),
        F.try_sum(times("revenue", sales_fanout)).alias("sum_sales_amt"),
        F.try_sum(times("cost", sales_fanout)).alias("sales_cost"),
        F.try_sum(times("on_order", inventory_fanout)).alias("order_level"),
    )

    pair_count = F.col("pair_count")
    on_hand_qty = F.col("inventory_on_hand_qty")
    out_of_stock_flag = F.col("out_of_stock_flg")
    revenue_minus_on_hand = F.try_subtract(
        "sum_sales_amt", times(on_hand_qty, "priced_pairs")
    )
    return state_totals.withColumns(
        {
            "low_pairs": F.when(on_hand_qty < F.col("sales_qty"), pair_count).otherwise(
                0
            ),
            "flagged_pairs": F.when(out_of_stock_flag.isNotNull(), pair_count),
            "flag_sum": out_of_stock_flag * pair_count,
            "sum_sales_qty": times("sales_qty", pair_count),
            "stock_level": times(on_hand_qty, pair_count),
            "out_revenue": F.when(
                out_of_stock_flag == 1, F.col("sum_sales_amt")
            ).otherwise(0),
            "out_margin": F.when(
                out_of_stock_flag == 1, revenue_minus_on_hand
            ).otherwise(0),
        }
    )


def join_inventory_calendar(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join each inventory row to every calendar row with the same date."""
    return inventory.join(calendar, "cal_dt").select(
        *inventory.columns, "wk_num", "yr_wk_num"
    )


def sales_inventory_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sales line to its same-day inventory position and calendar week."""
    return join_sales_inventory(
        *read_retail(spark, data_dir, "sales", "inventory", "calendar")
    )


def calendar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inventory row to its calendar week."""
    return join_inventory_calendar(
        *read_retail(spark, data_dir, "inventory", "calendar")
    )
