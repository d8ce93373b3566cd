"""Sessionize vehicle reports into in-service periods, using a ten-minute inactivity gap.

Spark's session windows require a watermark except in complete output mode. Instead, sessions are stored in a table,
split at midnight and partitioned by day. Each batch is merged with the stored sessions of the same vehicles and days,
so even a very late report can merge two sessions while recomputing only one day. Split sessions are merged on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.functions.dates import epoch_day
from sparkmart.functions.numbers import integer_divide, totals
from sparkmart.plans.fleet.reports import MAX_REPORT_GAP_MS, has_valid_time, is_stale
from sparkmart.schemas import BIGINT, build_schema, extend
from sparkmart.sinks.revised import VersionedTable
from sparkmart.sources.tables import stream_table
from sparkmart.streaming.runner import Run
from sparkmart.workspace import materialize, scratch_folder

SESSION = build_schema(
    id=BIGINT,
    start_ms=BIGINT,
    end_ms=BIGINT,
    report_count=BIGINT,
    first_route_id=BIGINT,
    stale_count=BIGINT,
    first_record_id=BIGINT,
)

_VEHICLE_DAY_KEY = ("id", "day")


def session_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark,
        path,
        extend(SESSION, day=BIGINT),
        [*_VEHICLE_DAY_KEY, "start_ms"],
        partition_by=["day"],
    )


def _aggregate_spans(spans: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate a vehicle's spans by ``group_cols`` into ``SESSION`` rows, each with its start ``day``."""
    first_report = F.min(
        F.struct("start_ms", "first_record_id", "first_route_id")
    ).alias("beginning")
    end_ms = F.max("end_ms").alias("end_ms")
    aggregated = spans.groupBy(*group_cols).agg(
        first_report, end_ms, *totals("report_count", "stale_count")
    )
    return aggregated.select("*", "beginning.*").select(
        *SESSION.names, epoch_day("start_ms").alias("day")
    )


def to_partial_sessions(status: DataFrame) -> DataFrame:
    """Pre-aggregate reports into partial sessions.

    Reports in the same ten-minute tumbling window always share a session, so they are combined before the
    shuffle. This yields at most 144 rows per vehicle per day, regardless of report volume.
    """
    report_spans = status.filter(has_valid_time()).select(
        "id",
        F.col("event_time").alias("start_ms"),
        F.col("event_time").alias("end_ms"),
        F.lit(1).alias("report_count"),
        F.col("route_id").alias("first_route_id"),
        is_stale().cast("int").alias("stale_count"),
        F.col("record_id").alias("first_record_id"),
    )
    return _aggregate_spans(
        report_spans, "id", integer_divide("start_ms", MAX_REPORT_GAP_MS)
    )


def merge_partial_sessions(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge spans with the same ``keys`` that overlap or are at most ``MAX_REPORT_GAP_MS`` apart."""
    window = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    max_prev_end_ms = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("start_ms") - max_prev_end_ms > MAX_REPORT_GAP_MS
    sessionized = spans.withColumn("silences", F.count_if(is_new_session).over(window))
    return _aggregate_spans(sessionized, *keys, "silences")


def read_sessions(sessions: VersionedTable) -> DataFrame:
    """Read a ``session_table``, merging sessions that were split at midnight."""
    return merge_partial_sessions(sessions.read(), "id").drop("first_record_id", "day")


def start_sessions(
    status: DataFrame, sessions: VersionedTable, run: Run
) -> StreamingQuery:
    """Maintain a ``session_table``, including each vehicle's open session."""

    def merge_batch(batch: DataFrame, token: str) -> None:
        spans = materialize(to_partial_sessions(batch))
        existing_sessions = materialize(sessions.read_keys(spans, _VEHICLE_DAY_KEY))
        sessions.replace(
            existing_sessions,
            merge_partial_sessions(
                existing_sessions.unionByName(spans), *_VEHICLE_DAY_KEY
            ),
            token,
        )

    projected_status = status.select(
        "record_id", "id", "route_id", "secs_since_report", "event_time"
    )
    return run.start(projected_status, "vehicle-sessions", merge_batch)


def stream_vehicle_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize the status stream and return each vehicle's in-service periods."""
    folder = folder or scratch_folder(spark, "vehicle-sessions")
    sessions = session_table(spark, f"{folder}/sessions")
    status = stream_table(spark, data_dir, "bus_status")
    start_sessions(status, sessions, Run.under(folder)).awaitTermination()
    return read_sessions(sessions)
