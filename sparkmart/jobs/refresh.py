"""Incrementally refresh a weekly sales table from cumulative snapshots, writing only the groups that changed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.defaults import RUN_DATE
from sparkmart.functions.dates import week_start
from sparkmart.functions.numbers import totals
from sparkmart.plans.stock.days import STORE_PRODUCT_KEY, drop_null_key_sales
from sparkmart.schemas import AMOUNT, BIGINT, DATE, build_schema
from sparkmart.sinks.revised import VersionedTable
from sparkmart.sources.feeds import read_snapshot
from sparkmart.sources.tables import read_table
from sparkmart.workspace import materialize_and_count, scratch_folder

WEEK_KEY = ["week_start", *STORE_PRODUCT_KEY]
METRIC_TYPES = {
    "line_count": BIGINT,
    "sales_qty": AMOUNT,
    "sales_amt": AMOUNT,
    "sales_cost": AMOUNT,
}


def get_weekly_sales_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark,
        path,
        build_schema(
            week_start=DATE, store_key=BIGINT, prod_key=BIGINT, **METRIC_TYPES
        ),
        WEEK_KEY,
    )


def weekly_sales(sales_df: DataFrame) -> DataFrame:
    """Aggregate line count, quantity, revenue and cost by week, store and product."""
    weekly_groups = drop_null_key_sales(sales_df).groupBy(
        week_start("trans_dt").alias("week_start"), *STORE_PRODUCT_KEY
    )
    return weekly_groups.agg(
        F.count("*").alias("line_count"),
        *totals("sales_qty", "sales_amt", "sales_cost")
    )


def refresh_weekly_sales(table: VersionedTable, snapshot_df: DataFrame) -> DataFrame:
    """Sync ``table`` with the ``weekly_sales`` of a full snapshot, including historical weeks.

    Returns every group present before or after the refresh, with its ``change_type`` and new metric values.
    """
    target_df = table.read().select(*WEEK_KEY, F.struct(*METRIC_TYPES).alias("old"))
    source_df = weekly_sales(snapshot_df).select(
        *WEEK_KEY, F.struct(*METRIC_TYPES).alias("new")
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    is_changed = F.col("change_type") != "unchanged"
    diff_df = target_df.join(source_df, WEEK_KEY, "full").select(
        *WEEK_KEY, change_type.alias("change_type"), "new.*"
    )
    report_df, change_count = materialize_and_count(diff_df, is_changed)
    if change_count:
        table.merge(
            report_df.filter(is_changed), delete_where=F.col("change_type") == "deleted"
        )
    return report_df


def metrics_incremental_refresh(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Build the table from the previous day's sales snapshot, refresh it for ``day``, and report the changes."""
    lines = read_table(spark, data_dir, "feed_lines")
    table = get_weekly_sales_table(spark, scratch_folder(spark, "weekly-sales"))
    table.merge(weekly_sales(read_snapshot(lines, "sales", day - timedelta(days=1))))
    return refresh_weekly_sales(table, read_snapshot(lines, "sales", day))
