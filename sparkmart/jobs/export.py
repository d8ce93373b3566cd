"""Export the warehouse as dated CSV snapshots, and restore it from them."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.concurrency import run_together
from sparkmart.defaults import RUN_DATE
from sparkmart.functions.dates import parse_date
from sparkmart.functions.file_names import file_name
from sparkmart.schemas import BIGINT, FEEDS, INT, TEXT, build_schema
from sparkmart.sinks.csv_export import export_csv, read_export
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.tables import read_table, create_local_df
from sparkmart.workspace import materialize, scratch_folder

EXPORT_ORDER = ("inventory", "sales", "store", "product", "calendar")

# Fact tables are filtered up to and including the snapshot date; dimension tables are exported in full.
FACT_DATE_COLUMNS = {"inventory": "cal_dt", "sales": "trans_dt"}

EXPORT_REPORT_SCHEMA = build_schema(
    export_no=INT, feed=TEXT, file_name=TEXT, rows_unloaded=BIGINT
)


def get_snapshot_as_of(df: DataFrame, feed: str, day: date) -> DataFrame:
    """Return a feed's cumulative snapshot as of ``day``. Fact rows with a null date are excluded."""
    return (
        df.filter(F.col(FACT_DATE_COLUMNS[feed]) <= day)
        if feed in FACT_DATE_COLUMNS
        else df
    )


def export_snapshots(
    tables: Mapping[str, DataFrame], run_date: date | str, folder: str
) -> DataFrame:
    """Write ``tables``, keyed by feed, to ``<folder>/<feed>_<run_date>.csv`` and report the exported row counts.

    The exports run concurrently. A rerun overwrites only this date's exports.
    """
    day = parse_date(run_date)
    feeds = [feed for feed in EXPORT_ORDER if feed in tables]
    spark = tables[feeds[0]].sparkSession

    def export_feed(feed: str) -> tuple:
        name = file_name(feed, day)
        return (
            EXPORT_ORDER.index(feed) + 1,
            feed,
            name,
            export_csv(get_snapshot_as_of(tables[feed], feed, day), f"{folder}/{name}"),
        )

    return create_local_df(
        spark,
        run_together(spark, (partial(export_feed, feed) for feed in feeds)),
        EXPORT_REPORT_SCHEMA,
    )


def export_ad_hoc_snapshot(
    df: DataFrame, feed: str, today: date, offset_days: int, folder: str
) -> str:
    """Export a single ad hoc snapshot and return its path.

    The file name uses the compact date format so the readiness check does not treat it as a scheduled delivery.
    """
    day = today + timedelta(days=offset_days)
    path = f"{folder}/{file_name(feed, day, compact=True)}"
    export_csv(get_snapshot_as_of(df, feed, day), path)
    return path


def restore_tables(warehouse: Warehouse, paths_by_feed: Mapping[str, str]) -> None:
    """Overwrite each feed's table with its CSV export. A malformed record fails the job before any table changes."""
    spark = warehouse.spark
    read_tasks = (
        partial(materialize, read_export(spark, path, FEEDS[feed]))
        for feed, path in paths_by_feed.items()
    )
    validated_tables = zip(paths_by_feed, run_together(spark, read_tasks))
    run_together(
        spark,
        (
            partial(warehouse.create_or_replace, feed, df)
            for feed, df in validated_tables
        ),
    )


def restore_snapshots(warehouse: Warehouse, run_date: date | str, folder: str) -> None:
    """Overwrite all five tables with the snapshots that ``export_snapshots`` wrote for ``run_date``."""
    restore_tables(
        warehouse,
        {feed: f"{folder}/{file_name(feed, parse_date(run_date))}" for feed in FEEDS},
    )


def snapshot_as_of(
    spark: SparkSession, data_dir: str, feed: str = "sales", day: date = RUN_DATE
) -> DataFrame:
    """Return a feed's snapshot as of ``day`` without exporting it."""
    return get_snapshot_as_of(read_table(spark, data_dir, f"retail_{feed}"), feed, day)


def daily_snapshot_export(
    spark: SparkSession, data_dir: str, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Export the five warehouse tables and report the exported row counts."""
    return export_snapshots(
        Warehouse(spark, data_dir).tables(),
        run_date,
        scratch_folder(spark, "snapshots"),
    )


def snapshot_next_day(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Export tomorrow's cumulative sales snapshot and read it back with its declared schema."""
    sales_df = read_table(spark, data_dir, "retail_sales")
    path = export_ad_hoc_snapshot(
        sales_df,
        "sales",
        today,
        offset_days=1,
        folder=scratch_folder(spark, "snapshots"),
    )
    return read_export(spark, path, FEEDS["sales"])


def product_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product catalogue to CSV and restore a table from it, preserving all string values."""
    folder = scratch_folder(spark, "catalogue")
    export_csv(read_table(spark, data_dir, "retail_product"), f"{folder}/product.csv")
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    restore_tables(warehouse, {"product": f"{folder}/product.csv"})
    return warehouse.read("product")
