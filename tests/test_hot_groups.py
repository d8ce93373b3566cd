"""Data skew tests, with hot keys large enough that a quadratic join would not finish."""

from random import Random

from pyspark.sql import functions as F

from sparkmart.plans.fleet.spacing import find_bunching
from sparkmart.plans.sales.baskets import find_pair_associations
from sparkmart.sources.tables import read_table
from sparkmart.streaming.low_stock import stream_low_stock_sales
from tests.builders import (
    MORNING_MS,
    to_multiset,
    report,
    sale,
    stock,
    table,
    write_table,
)
from tests.comparison import assert_matches_definition

HOT_GROUP_SIZE = 150_000


def test_non_alerting_sales_and_stock_duplicates_are_not_joined(spark, tmp_path):
    write_table(
        tmp_path,
        "retail_sales",
        [sale(sales_qty=1)] * HOT_GROUP_SIZE + [sale(sales_qty=3)],
    )
    write_table(
        tmp_path,
        "retail_inventory",
        [stock()] * HOT_GROUP_SIZE + [stock(inventory_on_hand_qty=2)] * 2,
    )
    result_df = stream_low_stock_sales(spark, str(tmp_path))
    assert to_multiset(result_df, "sales_qty", "inventory_on_hand_qty", "alert") == {
        (3, 2, "low_stock"): 2
    }


def test_oversized_basket_is_included_in_pair_counts(spark):
    large_basket_df = spark.range(HOT_GROUP_SIZE).select(
        F.lit(0).alias("trans_id"), F.col("id").alias("prod_key")
    )
    small_baskets_df = table(
        spark,
        "retail_sales",
        [sale(trans_id=i, prod_key=key) for i in range(1, 5) for key in (7, 8)],
    )
    result_df = find_pair_associations(
        small_baskets_df.unionByName(large_basket_df, allowMissingColumns=True)
    )
    assert to_multiset(result_df) == {(7, 8, 5, 5, 5, 1, 1): 1}


def test_colocated_fleet_breaks_nearest_neighbor_ties_by_lowest_id(spark):
    rng = Random(2)
    rows = [
        report(i, id=i, event_time=MORNING_MS + rng.randrange(60_000))
        for i in range(HOT_GROUP_SIZE // 3)
    ]
    result_df = (
        find_bunching(table(spark, "bus_status", rows))
        .groupBy("nearest_id", "nearest_m")
        .count()
    )
    assert to_multiset(result_df) == to_multiset([(0, 0, len(rows) - 1), (1, 0, 1)])


def test_pruning_dense_locations_preserves_results(spark, tmp_path):
    rng = Random(4)
    rows = [
        report(
            i,
            id=rng.randrange(60),
            lat=rng.choice([45.0, 45.0, 45.0, 45.000001, 45 + rng.random() / 200]),
            event_time=MORNING_MS + rng.randrange(600) * 1000,
        )
        for i in range(700)
    ]
    write_table(tmp_path, "bus_status", rows)
    result_df = find_bunching(read_table(spark, str(tmp_path), "bus_status"), crowd=10)
    assert_matches_definition(result_df, "bus_bunching", str(tmp_path))
