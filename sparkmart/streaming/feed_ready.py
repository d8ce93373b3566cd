"""Monitor landing files and emit a readiness signal once all five feeds have arrived for a day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.functions.dates import DAY_MS
from sparkmart.plans.feeds.landing import filter_feed_files
from sparkmart.schemas import BOOLEAN, DATE, FEEDS, TEXT, TIMESTAMP, build_schema
from sparkmart.sinks.incremental import AppendTable
from sparkmart.sources.tables import stream_table
from sparkmart.streaming.runner import Run
from sparkmart.workspace import scratch_folder

BUCKET_DAY_KEY = ["bucket_name", "file_date"]
READY_SIGNAL = build_schema(
    bucket_name=TEXT,
    file_date=DATE,
    first_at=TIMESTAMP,
    ready_at=TIMESTAMP,
    last_feed=TEXT,
    is_late=BOOLEAN,
)


def find_complete_days(listing_df: DataFrame) -> DataFrame:
    """Return a ``READY_SIGNAL`` row per bucket and date with all five feeds, marked late if ready after that UTC day."""
    last_arrival = F.max(F.struct("modified_at", "feed"))
    day_end_ms = (F.unix_date("file_date").cast("long") + 1) * DAY_MS
    return (
        filter_feed_files(listing_df)
        .groupBy(*BUCKET_DAY_KEY)
        .agg(
            F.least(*(F.bool_or(F.col("feed") == feed) for feed in FEEDS)).alias(
                "is_complete"
            ),
            F.min("modified_at").alias("first_at"),
            last_arrival["modified_at"].alias("ready_at"),
            last_arrival["feed"].alias("last_feed"),
        )
        .filter("is_complete")
        .withColumn("is_late", F.unix_millis("ready_at") >= day_end_ms)
        .select(*READY_SIGNAL.names)
    )


def start_feed_watch(
    listing_df: DataFrame, signals_table: AppendTable, run: Run
) -> StreamingQuery:
    """Append one signal per bucket and complete date, even if one of its files is listed again later."""

    def write_new_signals(batch_df: DataFrame, token: str) -> None:
        signals_table.write(signals_table.unseen(batch_df, BUCKET_DAY_KEY), token)

    return run.start_updates(
        find_complete_days(listing_df), "feed-watch", write_new_signals
    )


def stream_feed_ready(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the feed monitor and report when each day's five feed files had all arrived."""
    folder = folder or scratch_folder(spark, "feed-watch")
    signals_table = AppendTable(
        spark, f"{folder}/signals", READY_SIGNAL, partition_by=["file_date"]
    )
    listing_df = stream_table(spark, data_dir, "landing_objects")
    start_feed_watch(listing_df, signals_table, Run.under(folder)).awaitTermination()
    return signals_table.read()
