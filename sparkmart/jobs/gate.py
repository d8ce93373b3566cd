"""Check that each landing bucket has all of yesterday's files, and record a run request or an alert.

Results are written to an outbox table. A scheduler consumes the run requests and a paging service consumes the alerts.
"""

import json
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkmart.defaults import RUN_DATE
from sparkmart.functions.dates import parse_date
from sparkmart.functions.file_names import (
    extract_delivery_date,
    extract_delivery_feed,
    file_name,
    build_file_name_column,
)
from sparkmart.schemas import FEEDS, LANDING_OBJECTS
from sparkmart.sinks.dated import DatedTable
from sparkmart.sources.landing import list_landing
from sparkmart.sources.tables import read_table, create_local_df
from sparkmart.workspace import scratch_folder


class FeedsMissingError(RuntimeError):
    """Raised when some of a day's files are missing. An alert has been recorded and nothing was published."""

    def __init__(self, decision: Row):
        super().__init__(f"Missing in {decision.bucket_name}: {decision.missing}")


def check_readiness(listing_df: DataFrame, today: date) -> DataFrame:
    """Return one row per bucket with ``is_ready``, the ``missing`` keys, the ``action`` and its ``payload``.

    A run request's payload is ``{"conf": {<feed>: <location>}}`` and points to each feed's latest file, which may be
    newer than yesterday's. Aggregation state is ten values per bucket, regardless of the size of its listing.
    """
    required_keys = {feed: file_name(feed, today - timedelta(days=1)) for feed in FEEDS}
    missing_keys, locations = [], []
    for feed, key in required_keys.items():
        missing_keys.append(
            F.when(~F.bool_or(F.col("object_key").eqNullSafe(key)), key)
        )
        latest_date = F.max(F.when(F.col("feed") == feed, F.col("file_date")))
        locations.append(
            F.concat_ws(
                "/", "bucket_name", build_file_name_column(F.lit(feed), latest_date)
            ).alias(feed)
        )

    is_ready = F.col("missing") == ""
    return (
        listing_df.withColumns(
            {
                "feed": extract_delivery_feed("object_key"),
                "file_date": extract_delivery_date("object_key"),
            }
        )
        .groupBy("bucket_name")
        .agg(
            F.concat_ws(",", *missing_keys).alias("missing"),
            F.struct(*locations).alias("conf"),
        )
        .select(
            "bucket_name",
            is_ready.alias("is_ready"),
            "missing",
            F.when(is_ready, "trigger").otherwise("alert").alias("action"),
            F.when(is_ready, F.to_json(F.struct("conf"))).alias("payload"),
        )
    )


def run_readiness_check(
    listing_df: DataFrame, today: date | str, outbox_path: str
) -> DataFrame:
    """Write the results to ``<outbox_path>/date=<today>/action=trigger`` and ``action=alert``, and return them."""
    check_date = parse_date(today)
    return DatedTable(listing_df.sparkSession, outbox_path).publish(
        check_readiness(listing_df, check_date), check_date, "action"
    )


def check_landing_folders(
    spark: SparkSession,
    folders: Sequence[str],
    today: date | str,
    outbox_path: str,
    pattern: str = "*",
) -> DataFrame:
    """Run the readiness check on the files matching ``pattern`` in a small number of landing folders."""
    # A placeholder row with no object key ensures that empty folders are checked too.
    placeholders_df = create_local_df(
        spark, ((folder,) for folder in folders), LANDING_OBJECTS
    )
    return run_readiness_check(
        list_landing(spark, folders, pattern).union(placeholders_df), today, outbox_path
    )


def parse_requested_files(payload: str) -> dict[str, str]:
    """Parse a run request payload into a mapping from feed to file location."""
    locations = json.loads(payload)["conf"]
    return {feed: locations[feed] for feed in FEEDS}


def feed_readiness_gate(
    spark: SparkSession, data_dir: str, today: date | str = RUN_DATE + timedelta(days=1)
) -> DataFrame:
    """Record a run request for each bucket that is ready today and an alert for each one that is not."""
    return run_readiness_check(
        read_table(spark, data_dir, "landing_objects"),
        today,
        scratch_folder(spark, "outbox"),
    )
