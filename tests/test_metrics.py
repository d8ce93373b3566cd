"""Tests for the sales and inventory metrics against hand-computed expected values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkmart.jobs.export import snapshot_as_of
from sparkmart.jobs.metrics import compute_daily_totals, metrics_backfill
from sparkmart.operators import partitioning
from sparkmart.plans.metrics.inventory_metrics import (
    inventory_metrics_weekly,
    compute_two_level_metrics,
    compute_weekly_metrics,
)
from sparkmart.plans.metrics.pairs import aggregate_pairs_by_day
from tests.builders import DAY, to_multiset, sale, stock, table, write_table
from tests.plans import measure_max_task_rows, get_physical_plan


def build_inputs(spark, sales, inventory, weeks=(30,)):
    calendar = [{"cal_dt": DAY, "wk_num": week} for week in weeks]
    rows_by_table = {
        "retail_sales": sales,
        "retail_inventory": inventory,
        "retail_calendar": calendar,
    }
    return [table(spark, name, rows) for name, rows in rows_by_table.items()]


def write_inputs(data_dir, product_keys):
    """Write one sales row and one inventory row per product, plus the calendar, as one file per table."""
    write_table(data_dir, "retail_sales", [sale(prod_key=key) for key in product_keys])
    write_table(
        data_dir, "retail_inventory", [stock(prod_key=key) for key in product_keys]
    )
    write_table(data_dir, "retail_calendar", [{"cal_dt": DAY, "wk_num": 30}])


def test_computes_all_weekly_metrics(spark):
    sales = [
        sale(sales_qty=10, sales_amt=25, sales_cost=8),
        sale(sales_qty=2, sales_amt=6),
        sale(store_key=None),
    ]
    inventory = [
        stock(inventory_on_hand_qty=9, inventory_on_order_qty=4, out_of_stock_flg=1),
        stock(store_key=None),
    ]
    (actual,) = compute_weekly_metrics(*build_inputs(spark, sales, inventory)).collect()
    assert actual.asDict() == {
        "wk_num": 30,
        "store_key": 1,
        "prod_key": 1,
        "sum_sales_qty": 12,
        "sum_sales_amt": 31,
        "avg_price": Decimal("2.58"),
        "stock_level": 18,
        "order_level": 8,
        "sales_cost": 8,
        "in_stock_store_percentage": 0,
        "low_stock_level": 1,
        "potential_low_stock_level": 13,
        "no_stock_impact": 31,
        "low_stock_instance": 1,
        "no_stock_instance": 2,
        "on_hand_stock_weekly_supply": 1.5,
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_overflow_and_missing_flags_return_null(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    input_dfs = build_inputs(
        spark, [sale(sales_qty=0, sales_amt=10**16)], [stock(out_of_stock_flg=None)]
    )
    metric_cols = (
        "sum_sales_amt",
        "avg_price",
        "sales_cost",
        "in_stock_store_percentage",
        "on_hand_stock_weekly_supply",
    )
    assert to_multiset(
        compute_two_level_metrics(*input_dfs), "no_stock_impact", *metric_cols
    ) == {(0, None, None, None, None, None): 1}


def test_two_level_metrics_merge_groups_with_equal_values(spark):
    previous_day = DAY.replace(day=29)
    sales = [sale(sales_qty=1, sales_amt=5)] * 2 + [
        sale(trans_dt=previous_day, sales_qty=2, sales_amt=10)
    ]
    inventory = [
        stock(inventory_on_hand_qty=3),
        stock(cal_dt=previous_day, inventory_on_hand_qty=6),
    ]
    *fact_dfs, _ = build_inputs(spark, sales, inventory)
    calendar_df = table(
        spark,
        "retail_calendar",
        [{"cal_dt": day, "wk_num": 30} for day in (previous_day, DAY)],
    )
    result_df = compute_two_level_metrics(*fact_dfs, calendar_df)
    assert to_multiset(
        result_df, "sum_sales_qty", "low_stock_instance", "on_hand_stock_weekly_supply"
    ) == {(2, 2, 3.0): 1}


def test_duplicate_join_keys_multiply_totals_without_join_explosion(spark):
    def replicate_rows(df):
        return df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(200_000)))
        ).drop("copy")

    sales_df, inventory_df, calendar_df = build_inputs(
        spark, [sale()], [stock(out_of_stock_flg=1)], weeks=(30, 30)
    )
    result_df = compute_weekly_metrics(
        replicate_rows(sales_df), replicate_rows(inventory_df), calendar_df
    )
    assert to_multiset(result_df, "sum_sales_qty", "no_stock_instance") == {
        (80 * 10**9, 80 * 10**9): 1
    }


def test_distinct_same_day_quantities_are_compared_without_join_explosion(spark):
    num_rows = 100_000
    sales_df, inventory_df, calendar_df = build_inputs(spark, [sale()], [stock()])
    quantities = F.explode(
        F.sequence(F.lit(1), F.lit(num_rows)).cast("array<decimal(38,2)>")
    )
    result_df = compute_weekly_metrics(
        sales_df.withColumn("sales_qty", quantities),
        inventory_df.withColumn("inventory_on_hand_qty", quantities),
        calendar_df,
    )
    assert to_multiset(result_df, "low_stock_level", "sum_sales_amt") == {
        (num_rows * (num_rows - 1) // 2, 10 * num_rows**2): 1
    }


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables):
    metrics_plan = get_physical_plan(inventory_metrics_weekly(spark, small_tables))
    assert not any(
        unused_col in metrics_plan
        for unused_col in ("trans_id", "ship_cost", "waste_qty", "cal_type_desc")
    )
    assert f"LessThanOrEqual(trans_dt,{DAY})" in get_physical_plan(
        snapshot_as_of(spark, small_tables)
    )


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_aggregation_task_count_scales_with_row_count(
    spark, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(partitioning, "SORTED_ROWS_PER_TASK", 40)
    monkeypatch.setattr(partitioning, "COMBINED_ROWS_PER_TASK", 20)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    product_keys = range(20 * num_tasks)
    daily_df = aggregate_pairs_by_day(
        *build_inputs(
            spark,
            *(
                [make_row(prod_key=key) for key in product_keys]
                for make_row in (sale, stock)
            ),
        )
    )
    actual = daily_df.select(
        "prod_key", "pair_count", F.spark_partition_id().alias("task")
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (key, 1) for key in product_keys
    )
    assert len({row.task for row in actual}) == num_tasks


def test_salting_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "COMBINED_ROWS_PER_TASK", 100)
    skewed_df = spark.range(
        800 * spark.sparkContext.defaultParallelism, numPartitions=16
    ).select(F.lit(1).alias("key"))
    partition_sizes = to_multiset(
        partitioning.repartition_with_salt(skewed_df, "key").select(
            F.spark_partition_id()
        )
    )
    assert (
        partition_sizes.total() == skewed_df.count()
        and max(partition_sizes.values()) < partition_sizes.total() / 2
    )


def test_weekly_metrics_aggregate_daily_totals_across_small_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "SORTED_ROWS_PER_TASK", 2)
    num_rows = 2 * spark.sparkContext.defaultParallelism + 1
    sales = [sale(sales_qty=qty) for qty in range(num_rows)]
    inventory = [stock(inventory_on_hand_qty=0)] * num_rows
    result_df = compute_weekly_metrics(*build_inputs(spark, sales, inventory))
    assert f", {num_rows}), REPARTITION_BY_NUM" in get_physical_plan(result_df)
    assert to_multiset(result_df, "sum_sales_amt", "low_stock_level") == {
        (10 * num_rows**2, num_rows * (num_rows - 1)): 1
    }


def test_backfill_materializes_daily_totals_as_one_file_per_task(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "SORTED_ROWS_PER_TASK", 40)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    product_keys = range(20 * num_tasks)
    daily_df = compute_daily_totals(
        *build_inputs(
            spark,
            *(
                [make_row(prod_key=key) for key in product_keys]
                for make_row in (sale, stock)
            ),
        ),
        until=DAY,
    )
    assert len(daily_df.inputFiles()) == num_tasks
    assert to_multiset(daily_df, "prod_key", "sum_sales_amt") == to_multiset(
        (key, 10) for key in product_keys
    )


def test_partial_aggregate_caps_subtotals_per_key_and_preserves_totals(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_PARTS", 4)
    skewed_df = spark.range(1600, numPartitions=16).select(
        F.when(F.col("id") % 2 == 0, 1).alias("key")
    )
    assert to_multiset(
        partitioning.partial_aggregate(skewed_df, ["key"], F.count("*"))
    ) == {(1, 200): 4, (None, 200): 4}


def test_weekly_metrics_keep_rows_per_task_bounded(spark, tmp_path, rows_per_task):
    product_keys = range(10 * rows_per_task)
    actual = []
    write_inputs(tmp_path, product_keys)
    max_task_rows = measure_max_task_rows(
        spark,
        lambda: actual.extend(inventory_metrics_weekly(spark, str(tmp_path)).collect()),
    )
    assert max_task_rows < 1.5 * rows_per_task
    assert to_multiset(
        (row.prod_key, row.sum_sales_amt) for row in actual
    ) == to_multiset((key, 10) for key in product_keys)


def test_backfill_keeps_rows_per_task_bounded(spark, tmp_path, rows_per_task):
    product_keys = range(10 * rows_per_task)
    actual = []
    write_inputs(tmp_path, product_keys)
    max_task_rows = measure_max_task_rows(
        spark,
        lambda: actual.extend(metrics_backfill(spark, str(tmp_path), DAY).collect()),
    )
    assert max_task_rows < 1.5 * rows_per_task
    assert to_multiset(
        (row.run_date, row.prod_key, row.pair_count) for row in actual
    ) == to_multiset((DAY, key, 1) for key in product_keys)
