"""Stock-out episodes, lost sales estimates and stock transfer candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.numbers import money_ratio
from sparkmart.operators.latest import earliest_per_key
from sparkmart.operators.nearest import NearestSearch
from sparkmart.operators.partitioning import estimate_num_partitions
from sparkmart.plans.stock.days import (
    STORE_PRODUCT_KEY,
    STOCK_DAY_KEY,
    next_day_value,
    store_product_window,
    stock_days,
    trailing,
    with_daily_sales,
)
from sparkmart.sources.tables import read_retail
from sparkmart.workspace import materialize

BASELINE_DAYS = 28


def find_stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Return one row per run of consecutive out-of-stock days for each store-product. A missing day ends a run."""
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    episode_key = F.date_sub("cal_dt", F.row_number().over(store_product_window()))
    is_restocked = F.max_by("is_followed_by_stock", "cal_dt")
    return (
        stock_days(inventory)
        .withColumn("is_followed_by_stock", next_day_value("is_flagged_in_stock"))
        .filter("is_out")
        .withColumn("episode", episode_key)
        .groupBy(*STORE_PRODUCT_KEY, "episode")
        .agg(
            F.min("cal_dt").alias("start_date"),
            F.max("cal_dt").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.when(is_restocked, "restocked").otherwise("unknown").alias("ended_by"),
            (F.min_by("on_order", "cal_dt") > 0).eqNullSafe(True).alias("had_order"),
        )
        .drop("episode")
    )


def estimate_lost_sales(
    sales: DataFrame, inventory: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Estimate each out-of-stock day's revenue shortfall against the mean of recent in-stock days."""
    in_stock_revenue = F.when(~F.col("is_out"), F.col("sales_amt"))
    baseline_columns = {
        "baseline_amt": trailing(in_stock_revenue, baseline_days, skip=1),
        "baseline_days": trailing(
            in_stock_revenue, baseline_days, skip=1, aggregate=F.count
        ).cast("int"),
    }
    shortfall = F.col("expected_amt") - F.col("sales_amt")
    return (
        with_daily_sales(
            stock_days(inventory), sales, estimate_num_partitions(sales, inventory)
        )
        .withColumns(baseline_columns)
        .filter("is_out")
        .withColumn("expected_amt", money_ratio("baseline_amt", "baseline_days"))
        .select(
            *STOCK_DAY_KEY,
            F.col("sales_amt").alias("actual_amt"),
            "baseline_days",
            "expected_amt",
            F.when(shortfall < 0, 0).otherwise(shortfall).alias("lost_amt"),
        )
    )


def find_nearest_stocked_stores(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """For each out-of-stock day, find the nearest store with the product on hand that day, if any."""
    coordinates = stores.select("store_key", "latitude", "longitude").dropna()
    store_locations = earliest_per_key(
        coordinates, ["store_key"], ["latitude", "longitude"]
    ).select(
        "store_key",
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
    )
    product_day_key = ["prod_key", "cal_dt"]
    stockout_keys = (
        inventory.filter(F.col("out_of_stock_flg") == 1)
        .select(*product_day_key)
        .distinct()
    )
    daily_stock = materialize(
        stock_days(inventory)
        .join(stockout_keys, product_day_key, "left_semi")
        .select(*STOCK_DAY_KEY, "on_hand", "is_out")
        .join(store_locations, "store_key", "left")
    )

    stockout_days = daily_stock.filter("is_out").select(*STOCK_DAY_KEY, "lat", "lon")
    donor_stores = (
        daily_stock.filter(~F.col("is_out") & (F.col("on_hand") > 0))
        .drop("is_out")
        .dropna()
    )
    search = NearestSearch(
        on=product_day_key,
        probe_key=STOCK_DAY_KEY,
        target_columns=["store_key", "on_hand"],
    )
    matches = search.run(stockout_days.dropna(), donor_stores).select(
        *STOCK_DAY_KEY, "nearest"
    )
    return stockout_days.join(matches, STOCK_DAY_KEY, "left").select(
        *STOCK_DAY_KEY,
        F.col("nearest.store_key").alias("donor_store_key"),
        F.col("nearest.on_hand").alias("donor_on_hand"),
        "nearest.distance_km",
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run of consecutive out-of-stock days."""
    return find_stockout_episodes(*read_retail(spark, data_dir, "inventory"))


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the estimated revenue lost on each out-of-stock day."""
    return estimate_lost_sales(*read_retail(spark, data_dir, "sales", "inventory"))


def stock_transfer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nearest store with stock available to transfer for each stock-out."""
    return find_nearest_stocked_stores(
        *read_retail(spark, data_dir, "inventory", "store")
    )
