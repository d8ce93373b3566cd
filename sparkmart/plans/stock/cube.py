"""Availability and waste cube over the product, store and promotion dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.numbers import in_stock_percentage, totals
from sparkmart.plans.dimensions import join_dimension
from sparkmart.sources.tables import read_retail

CUBE_DIMENSIONS = ("category_key", "store_type_cd", "promotion_flg")


def build_stock_cube(
    inventory: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate availability and waste over every subset of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is the grouping ID: bit values 4, 2 and 1 mark the rolled-up dimensions. Rows are
    pre-aggregated to the cube's finest grain, so only those aggregates are expanded into the eight grouping sets.
    """
    product_totals = (
        join_dimension(inventory, stores, "store_key", "store_type_cd")
        .groupBy("prod_key", "store_type_cd", "promotion_flg")
        .agg(
            F.count("*").alias("row_count"),
            F.count("out_of_stock_flg").alias("flags"),
            *totals("out_of_stock_flg", "waste_qty"),
        )
    )
    measures = totals("row_count", "flags", "out_of_stock_flg", "waste_qty")
    base_totals = (
        join_dimension(product_totals, products, "prod_key", "category_key")
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*measures)
    )
    return (
        base_totals.cube(*CUBE_DIMENSIONS)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *measures)
        .withColumn(
            "in_stock_percentage", in_stock_percentage("out_of_stock_flg", "flags")
        )
        .select(
            "rolled_up",
            *CUBE_DIMENSIONS,
            "row_count",
            "in_stock_percentage",
            "waste_qty",
        )
    )


def category_stock_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report in-stock percentage and waste by product category, store type and promotion."""
    return build_stock_cube(
        *read_retail(spark, data_dir, "inventory", "product", "store")
    )
