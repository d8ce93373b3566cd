"""Load landed CSV files into typed tables, either all-or-nothing or with malformed lines quarantined."""

from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.concurrency import run_together
from sparkmart.defaults import REQUESTED_FILES, RUN_DATE
from sparkmart.plans.feeds.landing import filter_feed_files
from sparkmart.schemas import BIGINT, FEEDS, TEXT, TIMESTAMP, build_schema
from sparkmart.sinks.dated import DatedTable
from sparkmart.sinks.incremental import AppendTable
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.feeds import LOADED, filter_snapshot_lines, parse_lines
from sparkmart.sources.tables import read_table, create_local_df
from sparkmart.workspace import materialize, scratch_folder

ABORTED = "aborted"
ABSENT = "absent"
ALREADY_LOADED = "already_loaded"

LOAD_REQUEST_SCHEMA = build_schema(
    requested_at=TIMESTAMP,
    feed=TEXT,
    file_name=TEXT,
    status=TEXT,
    rows_loaded=BIGINT,
    first_bad_line=BIGINT,
)


def load_warehouse(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite each feed's table with its latest valid file and return a load report covering every staged file.

    A file is valid if it has no malformed lines. All lines are parsed once and staged as typed rows before any table
    is modified. If a feed has no valid file, its table is left unchanged.
    """

    def stage_feed(feed: str) -> DataFrame:
        file_name = F.col("file_name")
        return _stage_lines(
            lines.filter(file_name.startswith(f"{feed}_") & file_name.endswith(".csv")),
            feed,
        )

    staged_by_feed = dict(
        zip(
            FEEDS,
            run_together(
                lines.sparkSession, (partial(stage_feed, feed) for feed in FEEDS)
            ),
        )
    )
    outcomes_df = reduce(
        DataFrame.union,
        (
            df.select("file_name", "line_no", "outcome")
            for df in staged_by_feed.values()
        ),
    )
    report_df = materialize(
        _assign_load_status(filter_feed_files(_count_lines(outcomes_df), "file_name"))
    )
    current_files = dict(
        report_df.filter("is_current").select("feed", "file_name").take(len(FEEDS))
    )

    def load_feed(feed: str) -> None:
        if feed in current_files:
            is_current = (F.col("file_name") == current_files[feed]) & (
                F.col("outcome") == LOADED
            )
            warehouse.create_or_replace(feed, staged_by_feed[feed].filter(is_current))
        else:
            warehouse.create_if_missing(feed)

    run_together(lines.sparkSession, (partial(load_feed, feed) for feed in FEEDS))
    return report_df


def _stage_lines(lines: DataFrame, feed: str) -> DataFrame:
    return materialize(
        parse_lines(lines, FEEDS[feed], keep_headers=True).drop(
            "line_text", "bad_column"
        )
    )


def _count_lines(staged_df: DataFrame) -> DataFrame:
    bad_line_no = F.when(F.col("outcome") != LOADED, F.col("line_no"))
    return staged_df.groupBy("file_name").agg(
        F.count("outcome").alias("data_lines"),
        F.count(bad_line_no).alias("bad_lines"),
        F.min(bad_line_no).alias("first_bad_line"),
    )


def _assign_load_status(line_counts_df: DataFrame) -> DataFrame:
    is_valid = F.col("bad_lines") == 0
    latest_valid_date = F.max(F.when(is_valid, F.col("file_date"))).over(
        Window.partitionBy("feed")
    )
    return line_counts_df.select(
        "file_name",
        "feed",
        "data_lines",
        "bad_lines",
        "first_bad_line",
        F.when(is_valid, LOADED).otherwise(ABORTED).alias("status"),
        F.when(is_valid, F.col("data_lines")).otherwise(0).alias("rows_loaded"),
        F.col("file_date").eqNullSafe(latest_valid_date).alias("is_current"),
    )


def get_latest_aborted_files(report_df: DataFrame) -> list[str]:
    """Return each feed's latest file in a ``load_warehouse`` report if it was aborted, leaving the table stale."""
    latest_df = (
        report_df.groupBy("feed")
        .agg(F.max(F.struct("file_name", "status")).alias("file"))
        .select("file.*")
    )
    return sorted(
        row.file_name
        for row in latest_df.filter(F.col("status") == ABORTED).take(len(FEEDS))
    )


def get_request_log(warehouse: Warehouse) -> AppendTable:
    """Return the audit table that records the outcome of every ``load_named_file`` request."""
    return AppendTable(
        warehouse.spark, f"{warehouse.folder}/load_requests", LOAD_REQUEST_SCHEMA
    )


def load_named_file(
    lines: DataFrame, file_name: str, warehouse: Warehouse, feed: str
) -> str:
    """Append a file with any name to the feed's table. The load is all-or-nothing and idempotent.

    Returns the status written to the request log: loaded, aborted, absent or already loaded.
    """

    def log_request(
        status: str, rows_loaded: int = 0, first_bad_line: int | None = None
    ) -> str:
        log_entry = (
            datetime.now(timezone.utc),
            feed,
            file_name,
            status,
            rows_loaded,
            first_bad_line,
        )
        get_request_log(warehouse).write(
            create_local_df(warehouse.spark, [log_entry], LOAD_REQUEST_SCHEMA)
        )
        return status

    warehouse.create_if_missing(feed)
    if warehouse.resume_append(feed, file_name):
        return log_request(ALREADY_LOADED)
    staged_df = _stage_lines(lines.filter(F.col("file_name") == file_name), feed)
    counts = _count_lines(staged_df).first()
    if counts is None:
        return log_request(ABSENT)
    if counts.bad_lines:
        return log_request(ABORTED, first_bad_line=counts.first_bad_line)
    warehouse.append_once(feed, staged_df.filter(F.col("outcome") == LOADED), file_name)
    return log_request(LOADED, counts.data_lines)


def load_with_quarantine(
    lines: DataFrame, feed: str, day: date, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Split a snapshot into valid and quarantined rows in a single pass, and return both as written.

    Both are written under ``<folder>/<feed>/date=<day>``. Typed rows go to ``lines=loaded`` with their ``line_no``.
    Rejected lines go to ``lines=quarantined`` with ``line_no``, ``outcome``, ``bad_column`` and ``raw_line``.
    """
    columns = FEEDS[feed].names
    is_loaded = F.col("outcome") == LOADED
    routed_df = parse_lines(
        filter_snapshot_lines(lines, feed, day), FEEDS[feed]
    ).select(
        "line_no",
        "outcome",
        "bad_column",
        *(F.when(is_loaded, F.col(name)).alias(name) for name in columns),
        F.when(~is_loaded, F.col("line_text")).alias("raw_line"),
        F.when(is_loaded, LOADED).otherwise("quarantined").alias("lines"),
    )
    written_df = DatedTable(
        lines.sparkSession, f"{folder}/{feed}", compression="snappy"
    ).publish(routed_df, day, "lines")
    valid_df = written_df.filter(F.col("lines") == LOADED).select("line_no", *columns)
    quarantine_df = written_df.filter(F.col("lines") != LOADED).select(
        "line_no", "outcome", "bad_column", "raw_line"
    )
    return valid_df, quarantine_df


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into five typed tables. A single malformed line aborts the load of its file."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    return load_warehouse(read_table(spark, data_dir, "feed_lines"), warehouse)


def named_file_load(
    spark: SparkSession,
    data_dir: str,
    feed: str = "sales",
    file_names: Sequence[str] = REQUESTED_FILES,
) -> DataFrame:
    """Create an empty table, attempt to load each named file into it in order, and return the table."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.create_or_replace(feed, create_local_df(spark, [], FEEDS[feed]))
    for file_name in file_names:
        load_named_file(
            read_table(spark, data_dir, "feed_lines"), file_name, warehouse, feed
        )
    return warehouse.read(feed)


def csv_load_quarantine(
    spark: SparkSession, data_dir: str, feed: str = "inventory", day: date = RUN_DATE
) -> DataFrame:
    """Load a file's valid lines, quarantine the malformed ones, and return both with one row per line."""
    lines = read_table(spark, data_dir, "feed_lines")
    valid_df, quarantine_df = load_with_quarantine(
        lines, feed, day, scratch_folder(spark, "load")
    )
    combined_df = valid_df.withColumn("outcome", F.lit(LOADED)).unionByName(
        quarantine_df, allowMissingColumns=True
    )
    return combined_df.select(
        "line_no", "outcome", "bad_column", *FEEDS[feed].names, "raw_line"
    )
