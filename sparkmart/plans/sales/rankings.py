"""Product rankings and ABC classification by revenue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.numbers import safe_divide, divide_if_positive, total
from sparkmart.operators.ranking import with_cumulative_sum
from sparkmart.plans.dimensions import join_dimension
from sparkmart.plans.sales.revenue import compute_weekly_revenue
from sparkmart.sources.tables import read_retail

# A product gets the first class whose threshold exceeds the revenue percentage of all higher-ranked products, else C.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def rank_top_products(
    sales: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue per store and week, with their share of the store's weekly revenue.

    Spark applies the rank limit within each task before the shuffle, so even a large store shuffles only a few rows.
    """
    store_week_key = ["week_start", "store_key"]
    revenue = compute_weekly_revenue(sales)
    rank_window = Window.partitionBy(*store_week_key).orderBy(
        F.desc("sales_amt"), "prod_key"
    )
    top_products = revenue.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).filter(F.col("rank_no") <= top_n)
    store_totals = revenue.groupBy(*store_week_key).agg(
        F.sum("sales_amt").alias("store_amt")
    )
    return join_dimension(
        top_products.join(store_totals, store_week_key),
        products,
        "prod_key",
        "prod_name",
    ).select(
        *store_week_key,
        "rank_no",
        "prod_key",
        "prod_name",
        "sales_amt",
        divide_if_positive("sales_amt", "store_amt").alias("revenue_share"),
    )


def classify_products(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and compute their cumulative revenue share and ABC class."""
    revenue = (
        sales.filter(F.isnotnull("prod_key"))
        .groupBy("prod_key")
        .agg(total("sales_amt").alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    ranked = with_cumulative_sum(revenue, [F.desc("revenue"), "prod_key"], "revenue")
    preceding_revenue = F.col("cumulative") - F.col("revenue")
    class_exprs = (
        F.when(preceding_revenue * 100 < F.col("grand_total") * threshold, name)
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    )
    return ranked.select(
        "prod_key",
        "revenue",
        "rank_no",
        safe_divide("cumulative", "grand_total").alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def top_products_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per store and week."""
    return rank_top_products(*read_retail(spark, data_dir, "sales", "product"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue to set inventory priorities."""
    return classify_products(*read_retail(spark, data_dir, "sales"))
