"""Test the join of daily inventory with sales and its partitioning across tasks."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.models.stockout import build_stockout_examples, stockout_risk
from sparkmart.operators import partitioning
from sparkmart.plans.stock.days import stock_days, with_daily_sales
from tests.builders import DAY, to_multiset, sale, stock, table, write_table
from tests.plans import measure_max_task_rows

PREVIOUS_DAY = DAY.replace(day=DAY.day - 1)


def test_daily_sales_join_partitions_by_listing_with_requested_partition_count(spark):
    product_keys = range(200)
    inventory_rows = [
        stock(prod_key=key, cal_dt=day)
        for key in product_keys
        for day in (PREVIOUS_DAY, DAY)
    ]
    inventory = table(spark, "retail_inventory", inventory_rows)
    sales = table(
        spark,
        "retail_sales",
        [sale(prod_key=key) for key in (*product_keys, *product_keys, -1, None)],
    )
    rows = (
        with_daily_sales(stock_days(inventory), sales, 11)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    actual = to_multiset(
        (row.prod_key, row.cal_dt, row.on_hand, row.on_order, row.sales_qty)
        for row in rows
    )
    assert actual == to_multiset(
        (key, day, 5, None, qty)
        for key in product_keys
        for day, qty in ((PREVIOUS_DAY, 0), (DAY, 2))
    )
    assert len({row.task for row in rows}) == 11
    assert len({(row.prod_key, row.task) for row in rows}) == len(product_keys)


def test_stockout_examples_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "SORTED_ROWS_PER_TASK", 60)
    monkeypatch.setattr(partitioning, "COMBINED_ROWS_PER_TASK", 40)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    product_keys = range(20 * num_tasks)
    inventory_rows = [
        stock(prod_key=key, cal_dt=day)
        for key in product_keys
        for day in (PREVIOUS_DAY, DAY)
    ]
    sales = table(
        spark,
        "retail_sales",
        [sale(prod_key=key, trans_dt=PREVIOUS_DAY) for key in product_keys],
    )
    examples_df = build_stockout_examples(
        sales, table(spark, "retail_inventory", inventory_rows)
    )
    actual = examples_df.select(
        "prod_key", "cal_dt", "daily_qty", F.spark_partition_id().alias("task")
    ).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (key, PREVIOUS_DAY, 1) for key in product_keys
    )
    assert len({row.task for row in actual}) == num_tasks


def test_stockout_risk_bounds_rows_per_task_in_every_stage(
    spark, tmp_path, rows_per_task
):
    product_keys = range(5 * rows_per_task)
    actual = []
    inventory_rows = [stock(prod_key=key, cal_dt=PREVIOUS_DAY) for key in product_keys]
    inventory_rows += [
        stock(prod_key=key, out_of_stock_flg=key % 2) for key in product_keys
    ]
    write_table(tmp_path, "retail_inventory", inventory_rows)
    write_table(
        tmp_path,
        "retail_sales",
        [sale(prod_key=key, trans_dt=PREVIOUS_DAY) for key in product_keys],
    )
    max_task_rows = measure_max_task_rows(
        spark,
        lambda: actual.extend(
            stockout_risk(spark, str(tmp_path), PREVIOUS_DAY).collect()
        ),
    )
    assert max_task_rows < 1.5 * rows_per_task
    assert to_multiset(
        (row.prod_key, row.out_next_day) for row in actual
    ) == to_multiset((key, key % 2 == 1) for key in product_keys)


def test_same_day_rows_are_aggregated_across_input_splits(spark):
    def make_partitioned_df(table_name, *rows):
        return reduce(
            DataFrame.union, (table(spark, table_name, [row]) for row in rows)
        )

    recount = stock(inventory_on_hand_qty=7, out_of_stock_flg=1, waste_qty=-2)
    inventory = make_partitioned_df(
        "retail_inventory", stock(), recount, stock(inventory_on_hand_qty=None)
    )
    sales = make_partitioned_df(
        "retail_sales", sale(), sale(sales_qty=3, sales_amt=None), sale(sales_qty=-1)
    )
    daily_df = with_daily_sales(stock_days(inventory), sales, 3)
    metric_cols = (
        "on_hand",
        "waste_qty",
        "is_out",
        "is_flagged_in_stock",
        "is_promoted",
        "sales_qty",
        "sales_amt",
    )
    assert to_multiset(daily_df, *metric_cols) == {(7, -2, True, True, False, 3, 20): 1}
