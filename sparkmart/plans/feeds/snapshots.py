"""Change detection between full snapshots of a feed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.defaults import RUN_DATE
from sparkmart.functions.file_names import file_name
from sparkmart.operators.latest import latest_per_key
from sparkmart.plans.feeds.landing import filter_feed_files
from sparkmart.schemas import PRODUCT, SALES
from sparkmart.sources.feeds import parse_valid_rows
from sparkmart.sources.tables import read_table
from sparkmart.workspace import scratch_folder

# A change in any of these starts a new version of a product.
TRACKED_ATTRIBUTES = ("prod_name", "status_code", "category_key")


def diff_sales_snapshots(lines: DataFrame, old_date: date, new_date: date) -> DataFrame:
    """Return the distinct sales rows whose occurrence count differs between two cumulative snapshots.

    A row whose count increased is ``new_day`` if it is dated after the old snapshot, otherwise ``backdated``. A
    corrected row appears twice: once as ``removed``, and once with its new values.
    """
    is_old, is_new = (
        F.col("file_name") == file_name("sales", file_date)
        for file_date in (old_date, new_date)
    )
    old_count = F.col("old_copies")
    new_count = F.col("new_copies")
    change_type = (
        F.when(new_count < old_count, "removed")
        .when(F.col("trans_dt") > old_date, "new_day")
        .otherwise("backdated")
    )
    return (
        parse_valid_rows(lines.filter(is_old | is_new), SALES)
        .groupBy(*SALES.names)
        .agg(
            F.count_if(is_old).alias("old_copies"),
            F.count_if(is_new).alias("new_copies"),
        )
        .filter(old_count != new_count)
        .withColumn("change_type", change_type)
    )


def build_product_versions(lines: DataFrame) -> DataFrame:
    """Build SCD Type 2 product history, merging consecutive snapshots with unchanged tracked attributes.

    ``valid_to`` is the date of the first snapshot after the version, or null for a current version. Duplicate
    keys within a snapshot resolve to the last line.
    """
    product_lines = lines.filter(F.col("file_name").startswith("product_"))
    snapshots = (
        filter_feed_files(product_lines.select("file_name").distinct(), "file_name")
        .withColumn(
            "next_date",
            F.lead("file_date").over(Window.partitionBy("feed").orderBy("file_date")),
        )
        .drop("feed")
    )
    products = parse_valid_rows(product_lines, PRODUCT).select(
        "file_name", "line_no", "prod_key", *TRACKED_ATTRIBUTES
    )
    deduplicated = latest_per_key(
        products.filter(F.isnotnull("prod_key")), ["file_name", "prod_key"], ["line_no"]
    )

    # After deduplication a product has one row per snapshot, so each window partition has at most one row per day.
    product_window = Window.partitionBy("prod_key").orderBy("file_date")
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    is_consecutive = (
        F.lag("next_date").over(product_window).eqNullSafe(F.col("file_date"))
    )
    is_new_version = ~(
        is_consecutive & F.lag(attributes).over(product_window).eqNullSafe(attributes)
    )
    return (
        deduplicated.join(snapshots, "file_name")
        .withColumn(
            "version_no", F.count_if(is_new_version).over(product_window).cast("int")
        )
        .groupBy("prod_key", "version_no", *TRACKED_ATTRIBUTES)
        .agg(
            F.min("file_date").alias("valid_from"),
            F.max_by("next_date", "file_date").alias("valid_to"),
        )
    )


def write_product_history(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the table at ``<output_dir>/product_history`` and return it."""
    versions = build_product_versions(lines)
    path = f"{output_dir}/product_history"
    versions.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.schema(versions.schema).parquet(path)


def snapshot_diff(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return new, backdated, corrected and removed sales between the snapshots for ``run_date`` and the day before."""
    return diff_sales_snapshots(
        read_table(spark, data_dir, "feed_lines"),
        run_date - timedelta(days=1),
        run_date,
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product dimension from the daily full snapshots."""
    return write_product_history(
        read_table(spark, data_dir, "feed_lines"), scratch_folder(spark, "dimensions")
    )
