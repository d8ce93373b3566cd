"""Publish sales and stock metrics as a daily run, a backfill or a sorted export."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.concurrency import run_together
from sparkmart.defaults import RUN_DATE
from sparkmart.functions.dates import parse_date
from sparkmart.jobs.load import load_with_quarantine
from sparkmart.operators.partitioning import estimate_num_partitions
from sparkmart.operators.ranking import with_row_number
from sparkmart.plans.metrics.inventory_metrics import compute_two_level_metrics
from sparkmart.plans.metrics.pairs import (
    STOCK_STATE_COLUMNS,
    WEEKLY_KEY,
    aggregate_pairs_by_day,
    aggregate_pairs_by_stock_state,
)
from sparkmart.sinks.dated import PREVIEW_ROWS, DatedTable, preview
from sparkmart.sinks.staging import replacing
from sparkmart.sources.tables import read_retail, read_table
from sparkmart.workspace import materialize, scratch_folder

METRIC_FEEDS = ("sales", "inventory", "calendar")

BACKFILL_TOTAL_COLUMNS = ("pair_count", "sum_sales_qty", "sum_sales_amt", "stock_level")


def publish_metrics(
    sales_df: DataFrame,
    inventory_df: DataFrame,
    calendar_df: DataFrame,
    run_date: date | str,
    output_path: str,
) -> DataFrame:
    """Write the metrics to the run date's partition of ``output_path``, preview them, and return them as written."""
    table = DatedTable(sales_df.sparkSession, output_path)
    written_df = table.publish(
        compute_two_level_metrics(sales_df, inventory_df, calendar_df), run_date
    )
    preview(written_df)
    return written_df


def run_metrics_job(
    lines: DataFrame, run_date: date | str, output_path: str, staging_path: str
) -> DataFrame:
    """Load the landed files for ``run_date`` and publish their metrics.

    Typed inputs and quarantined malformed lines are stored in ``<staging_path>/<feed>/date=<run_date>``.
    """
    day = parse_date(run_date)
    load_tasks = (
        partial(load_with_quarantine, lines, feed, day, staging_path)
        for feed in METRIC_FEEDS
    )
    input_dfs = [
        valid_df for valid_df, _ in run_together(lines.sparkSession, load_tasks)
    ]
    return publish_metrics(*input_dfs, day, output_path)


def compute_daily_totals(
    sales_df: DataFrame, inventory_df: DataFrame, calendar_df: DataFrame, until: date
) -> DataFrame:
    """Aggregate sales-inventory pairs by store, product and day, materialized so all run dates reuse one join."""
    daily_df = aggregate_pairs_by_day(
        sales_df.filter(F.col("trans_dt") <= until), inventory_df, calendar_df
    )
    return materialize(
        daily_df.select("trans_dt", *WEEKLY_KEY, *BACKFILL_TOTAL_COLUMNS)
    )


def backfill(
    daily_df: DataFrame, run_dates: Iterable[date | str], table: DatedTable
) -> None:
    """Publish a weekly rollup of ``compute_daily_totals`` as of each run date, leaving other partitions unchanged."""
    num_partitions = estimate_num_partitions(daily_df)

    def publish_partition(day: date) -> None:
        weekly_groups = (
            daily_df.filter(F.col("trans_dt") <= day)
            .repartition(num_partitions, *WEEKLY_KEY)
            .groupBy(*WEEKLY_KEY)
        )
        table.publish(
            weekly_groups.agg(
                *(F.sum(name).alias(name) for name in BACKFILL_TOTAL_COLUMNS)
            ),
            day,
        )

    run_together(
        table.spark,
        (
            partial(publish_partition, day)
            for day in sorted(set(map(parse_date, run_dates)))
        ),
    )


def export_sorted_groups(
    sales_df: DataFrame, inventory_df: DataFrame, calendar_df: DataFrame, folder: str
) -> DataFrame:
    """Write the totals by stock state to ``<folder>/sorted_metrics`` and preview them.

    Rows are globally sorted and numbered, and the output file names follow the same order.
    """
    sort_columns = [*WEEKLY_KEY, *STOCK_STATE_COLUMNS]
    path = f"{folder}/sorted_metrics"
    totals_df = aggregate_pairs_by_stock_state(
        sales_df, inventory_df, calendar_df
    ).select(*sort_columns, "pair_count", "sum_sales_amt")
    numbered_df = with_row_number(totals_df, sort_columns, "row_no")
    with replacing(sales_df.sparkSession, path) as staging_path:
        numbered_df.write.parquet(staging_path)

    written_df = sales_df.sparkSession.read.schema(numbered_df.schema).parquet(path)
    preview(written_df.filter(F.col("row_no") <= PREVIEW_ROWS).orderBy("row_no"))
    return written_df


def inventory_metrics_job(
    spark: SparkSession, data_dir: str, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Run the daily job that transforms one date's CSV files into that date's metrics partition."""
    lines = read_table(spark, data_dir, "feed_lines")
    folder = scratch_folder(spark, "metrics-job")
    return run_metrics_job(lines, run_date, f"{folder}/metrics", f"{folder}/staging")


def metrics_backfill(
    spark: SparkSession, data_dir: str, end_date: date = RUN_DATE
) -> DataFrame:
    """Backfill three consecutive run dates, simulate a scheduler rerun of the middle one, and return all three."""
    run_dates = [end_date - timedelta(days=offset) for offset in (2, 1, 0)]
    daily_df = compute_daily_totals(
        *read_retail(spark, data_dir, *METRIC_FEEDS), until=end_date
    )
    table = DatedTable(spark, scratch_folder(spark, "backfill"))
    backfill(daily_df, run_dates, table)
    backfill(daily_df, [f" {run_dates[1]}"], table)
    return table.read().select(
        F.col("date").cast("date").alias("run_date"),
        *WEEKLY_KEY,
        *BACKFILL_TOTAL_COLUMNS,
    )


def metrics_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the metrics at their finest grain, sorted and with row numbers."""
    return export_sorted_groups(
        *read_retail(spark, data_dir, *METRIC_FEEDS), scratch_folder(spark, "exports")
    )
