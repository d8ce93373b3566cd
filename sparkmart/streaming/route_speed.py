"""Aggregate speed per route over sliding event-time windows.

Windows are ten minutes long and slide every two, so each consists of five two-minute *panes*. Each report is
aggregated into its pane once; only the pane totals are exploded into their five windows, at read time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.functions.dates import MINUTE_MS, epoch_ms_to_timestamp
from sparkmart.functions.numbers import safe_divide, totals
from sparkmart.plans.fleet.reports import has_valid_speed, has_valid_time
from sparkmart.schemas import BIGINT, INT, build_schema
from sparkmart.sinks.incremental import AggregateTable
from sparkmart.sources.tables import stream_table
from sparkmart.streaming.runner import Run
from sparkmart.workspace import scratch_folder

PANE_MS = 2 * MINUTE_MS
PANES_PER_WINDOW = 5

PANE = build_schema(
    route_id=BIGINT,
    pane_ms=BIGINT,
    report_count=BIGINT,
    stopped_count=BIGINT,
    kph_sum=BIGINT,
    max_kph=INT,
)


def pane_table(spark: SparkSession, path: str) -> AggregateTable:
    aggregations = {
        "report_count": F.sum,
        "stopped_count": F.sum,
        "kph_sum": F.sum,
        "max_kph": F.max,
    }
    return AggregateTable(
        spark, path, PANE, keys=["route_id", "pane_ms"], combine=aggregations
    )


def start_route_speeds(
    status: DataFrame, panes: AggregateTable, run: Run
) -> StreamingQuery:
    """Aggregate every report with a valid time and speed into its pane in a ``pane_table``."""
    event_time = F.col("event_time")
    kph = F.col("kph")
    pane_updates = status.filter(has_valid_time() & has_valid_speed()).select(
        "route_id",
        (event_time - event_time % PANE_MS).alias("pane_ms"),
        F.lit(1).alias("report_count"),
        (kph == 0).cast("int").alias("stopped_count"),
        kph.alias("kph_sum"),
        kph.alias("max_kph"),
    )
    return run.start(pane_updates, "route-speeds", panes.write)


def aggregate_sliding_windows(panes: DataFrame) -> DataFrame:
    """Roll up panes into one row per route and non-empty window."""
    window_starts = F.array(
        *(F.col("pane_ms") - offset * PANE_MS for offset in range(PANES_PER_WINDOW))
    )
    return (
        panes.withColumn("start_ms", F.explode(window_starts))
        .groupBy("route_id", epoch_ms_to_timestamp("start_ms").alias("window_start"))
        .agg(
            *totals("report_count", "stopped_count"),
            safe_divide(F.sum("kph_sum"), F.sum("report_count")).alias("mean_kph"),
            F.max("max_kph").alias("max_kph"),
        )
    )


def stream_route_speed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate route speeds from the status stream and return all windows, including those still open."""
    folder = folder or scratch_folder(spark, "route-speeds")
    panes = pane_table(spark, f"{folder}/panes")
    status = stream_table(spark, data_dir, "bus_status")
    start_route_speeds(status, panes, Run.under(folder)).awaitTermination()
    return aggregate_sliding_windows(panes.read())
