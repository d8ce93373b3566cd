"""Running aggregates over the sales stream, with each change upserted into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from sparkmart.functions.numbers import safe_divide, totals
from sparkmart.plans.dimensions import join_dimension
from sparkmart.plans.metrics.pairs import align_date_column
from sparkmart.schemas import AMOUNT, BIGINT, DOUBLE, INT, build_schema
from sparkmart.sinks.revised import VersionedTable
from sparkmart.sources.tables import read_retail, stream_table
from sparkmart.streaming.runner import Run, cached
from sparkmart.workspace import scratch_folder

CATEGORY_WEEK_KEY = {"yr_wk_num": INT, "store_key": BIGINT, "category_key": BIGINT}
WEEKLY_MEASURES = {
    "line_count": BIGINT,
    "sales_qty": AMOUNT,
    "sales_amt": AMOUNT,
    "sales_cost": AMOUNT,
}

# A frequent-items sketch with this many counters has an error below 0.09% of a store's line items. A threshold of
# 0.9% on the estimated share therefore includes every product with at least 1%, and none with less than 0.8%.
TRACKED_PRODUCTS = 3072
LISTED_SHARE = 0.009
MAX_LISTED_PRODUCTS = 125


def category_week_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark,
        path,
        build_schema(**CATEGORY_WEEK_KEY, **WEEKLY_MEASURES, avg_price=DOUBLE),
        keys=list(CATEGORY_WEEK_KEY),
    )


def start_weekly_sales(
    sales: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    table: VersionedTable,
    run: Run,
) -> StreamingQuery:
    """Maintain a ``category_week_table`` by adding each batch to the affected totals and upserting them."""
    sum_exprs = totals(*WEEKLY_MEASURES)

    def upsert_batch(batch: DataFrame, token: str) -> None:
        # Pre-aggregate per product before joining the product dimension, which may be too large to broadcast.
        line_items = join_dimension(
            batch.withColumn("line_count", F.lit(1)),
            align_date_column(calendar),
            "trans_dt",
            "yr_wk_num",
        )
        product_totals = line_items.groupBy("yr_wk_num", "store_key", "prod_key").agg(
            *sum_exprs
        )
        categorized = join_dimension(
            product_totals, products, "prod_key", "category_key"
        )
        with cached(
            categorized.groupBy(*CATEGORY_WEEK_KEY).agg(*sum_exprs)
        ) as batch_totals:
            existing_totals = table.read_keys(batch_totals).select(
                *batch_totals.columns
            )
            updated_totals = (
                batch_totals.union(existing_totals)
                .groupBy(*CATEGORY_WEEK_KEY)
                .agg(*sum_exprs)
            )
            table.merge(
                updated_totals.withColumn(
                    "avg_price", safe_divide("sales_amt", "sales_qty")
                ),
                token,
            )

    projected_sales = sales.select(
        "trans_dt", "store_key", "prod_key", "sales_qty", "sales_amt", "sales_cost"
    )
    return run.start(projected_sales, "weekly-sales", upsert_batch)


def best_seller_table(spark: SparkSession, path: str) -> VersionedTable:
    top_products_type = ArrayType(build_schema(item=BIGINT, count=BIGINT))
    return VersionedTable(
        spark,
        path,
        build_schema(store_key=BIGINT, store_lines=BIGINT, best=top_products_type),
        keys=["store_key"],
    )


def start_best_sellers(
    sales: DataFrame, table: VersionedTable, run: Run
) -> StreamingQuery:
    """Maintain a ``best_seller_table``, with one fixed-size sketch per store as the only state."""
    sales_by_store = sales.filter(
        F.isnotnull("store_key") & F.isnotnull("prod_key")
    ).groupBy("store_key")
    top_products = F.call_function(
        "approx_top_k",
        F.col("prod_key"),
        F.lit(MAX_LISTED_PRODUCTS),
        F.lit(TRACKED_PRODUCTS),
    )
    sketches = sales_by_store.agg(
        F.count("*").alias("store_lines"), top_products.alias("best")
    )
    return run.start_updates(sketches, "best-sellers", table.merge)


def list_best_sellers(table: VersionedTable) -> DataFrame:
    """Return the products that make up about 1% or more of their store's line items, with estimated counts."""
    products = table.read().select(
        "store_key",
        "store_lines",
        F.inline("best").alias("prod_key", "estimated_lines"),
    )
    frequent_products = products.filter(
        F.col("estimated_lines") >= LISTED_SHARE * F.col("store_lines")
    )
    return frequent_products.select(
        "store_key", "prod_key", "store_lines", "estimated_lines"
    )


def stream_weekly_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally aggregate the sales stream and return weekly totals per store and category."""
    folder = folder or scratch_folder(spark, "category-weeks")
    table = category_week_table(spark, f"{folder}/totals")
    sales = stream_table(spark, data_dir, "retail_sales")
    dimensions = read_retail(spark, data_dir, "product", "calendar")
    start_weekly_sales(sales, *dimensions, table, Run.under(folder)).awaitTermination()
    return table.read()


def approx_frequent_products(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate each store's most frequently sold products from the sales stream using bounded state."""
    folder = folder or scratch_folder(spark, "best-sellers")
    table = best_seller_table(spark, f"{folder}/stores")
    sales = stream_table(spark, data_dir, "retail_sales")
    start_best_sellers(sales, table, Run.under(folder)).awaitTermination()
    return list_best_sellers(table)
