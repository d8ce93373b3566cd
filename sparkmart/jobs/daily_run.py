"""Daily retail pipeline: export, check readiness, compute and publish."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sparkmart.defaults import RUN_DATE
from sparkmart.functions.dates import parse_date
from sparkmart.functions.file_names import file_name
from sparkmart.jobs.export import export_snapshots
from sparkmart.jobs.gate import (
    FeedsMissingError,
    check_landing_folders,
    parse_requested_files,
)
from sparkmart.jobs.metrics import METRIC_FEEDS, publish_metrics, run_metrics_job
from sparkmart.schemas import FEEDS
from sparkmart.sinks.csv_export import read_export
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.landing import read_landed_lines
from sparkmart.workspace import scratch_folder


@dataclass(frozen=True)
class RunFolders:
    """Output directories for the daily run's CSV snapshots, run requests and alerts, and metrics."""

    landing: str
    outbox: str
    metrics: str

    @classmethod
    def under(cls, root: str) -> "RunFolders":
        return cls(f"{root}/landing", f"{root}/outbox", f"{root}/metrics")


def run_retail_day(
    tables: Mapping[str, DataFrame], run_date: date | str, folders: RunFolders
) -> DataFrame:
    """Export ``tables``, keyed by feed, and publish metrics computed from those exports.

    Each stage overwrites only its own output for this date, so the job is safe to rerun after a failure at any point.
    """
    day = parse_date(run_date)
    spark = export_snapshots(tables, day, folders.landing).sparkSession
    paths_by_feed = request_run(spark, day, folders)
    input_dfs = (
        read_export(spark, paths_by_feed[feed], FEEDS[feed]) for feed in METRIC_FEEDS
    )
    return publish_metrics(*input_dfs, day, folders.metrics)


def process_landed_lines(
    spark: SparkSession, run_date: date | str, folders: RunFolders, staging_dir: str
) -> DataFrame:
    """Publish metrics from externally delivered files, quarantining malformed lines in ``staging_dir``."""
    day = parse_date(run_date)
    request_run(spark, day, folders)
    lines_df = read_landed_lines(spark, folders.landing, file_name("*", day))
    return run_metrics_job(lines_df, day, folders.metrics, staging_dir)


def request_run(spark: SparkSession, day: date, folders: RunFolders) -> dict[str, str]:
    """Record a run request and return its file paths by feed, or record an alert and raise ``FeedsMissingError``."""
    # List only this date's files so that a rerun for an earlier date does not pick up newer ones.
    decisions_df = check_landing_folders(
        spark,
        [folders.landing],
        day + timedelta(days=1),
        folders.outbox,
        file_name("*", day),
    )
    decision = decisions_df.first()
    if not decision.is_ready:
        raise FeedsMissingError(decision)
    return parse_requested_files(decision.payload)


def daily_retail_run(
    spark: SparkSession, data_dir: str, run_date: date | str = RUN_DATE
) -> DataFrame:
    """Run the daily retail pipeline on the warehouse tables and return the published metrics."""
    folders = RunFolders.under(scratch_folder(spark, "retail-day"))
    return run_retail_day(Warehouse(spark, data_dir).tables(), run_date, folders)
