"""Estimate each product's price elasticity of demand from daily sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.numbers import safe_divide
from sparkmart.plans.stock.days import STORE_PRODUCT_KEY, drop_null_key_sales
from sparkmart.sources.tables import read_retail

MIN_OBSERVATIONS = 30


def fit_elasticities(
    sales: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Fit the least-squares slope of log quantity on log price per product, with store fixed effects.

    The slope is the within-store sum of cross-products divided by the within-store sum of squares, each totalled over
    stores, so three aggregations fit all products at once. It is null if no store ever changed the product's price.
    """
    observations = (
        drop_null_key_sales(sales)
        .filter((F.col("sales_qty") > 0) & (F.col("sales_price") > 0))
        .groupBy(*STORE_PRODUCT_KEY, "trans_dt")
        .agg(
            F.log(F.sum("sales_qty")).alias("y"), F.min(F.log("sales_price")).alias("x")
        )
    )
    price_varies = F.min("x") < F.max("x")
    per_store = observations.groupBy(*STORE_PRODUCT_KEY).agg(
        F.count("*").alias("observations"),
        F.when(price_varies, F.regr_sxy("y", "x")).alias("covariation"),
        F.when(price_varies, F.regr_sxx("y", "x")).alias("variation"),
    )
    per_product = per_store.groupBy("prod_key").agg(
        F.sum("observations").alias("observations"),
        F.count("*").alias("stores"),
        safe_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
    )
    return per_product.filter(F.col("observations") >= min_observations)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price elasticity of each product with at least ``MIN_OBSERVATIONS`` store-days of sales."""
    return fit_elasticities(*read_retail(spark, data_dir, "sales"))
