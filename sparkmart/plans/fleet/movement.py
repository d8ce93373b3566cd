"""Vehicle movement: trip segmentation, dwell detection and distance travelled."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.dates import HOUR_MS, MINUTE_MS, SECOND_MS, utc_date
from sparkmart.functions.geo import distance_km
from sparkmart.functions.numbers import safe_divide, total
from sparkmart.operators.timelines import summarize_runs, with_previous
from sparkmart.plans.fleet.reports import (
    MAX_KPH,
    MAX_REPORT_GAP_MS,
    has_valid_speed,
    get_located_reports,
    reports,
    normalize_direction,
)
from sparkmart.sources.tables import read_table

MIN_DWELL_MS = 4 * MINUTE_MS


def segment_trips(status: DataFrame) -> DataFrame:
    """Sessionize reports into one row per trip, splitting on a route change, direction change or reporting gap."""
    trips = summarize_runs(
        normalize_direction(reports(status, "route_id", "direction_id", "kph")),
        ["id"],
        "event_time",
        MAX_REPORT_GAP_MS,
        same=["route_id", "direction_id"],
        sums={
            "kph_sum": F.when(has_valid_speed(), F.col("kph")),
            "speeds": has_valid_speed().cast("int"),
        },
    )
    return trips.select(
        "id",
        F.col("run_no").cast("int").alias("trip_no"),
        "route_id",
        "direction_id",
        "start_ms",
        "end_ms",
        F.col("row_count").alias("report_count"),
        safe_divide("kph_sum", "speeds").alias("mean_kph"),
    )


def find_dwells(status: DataFrame, min_duration_ms: int = MIN_DWELL_MS) -> DataFrame:
    """Return one row per run of reports at 0 km/h lasting at least ``min_duration_ms``, with its mean position."""
    runs = summarize_runs(
        get_located_reports(status, "route_id", "kph").withColumn(
            "is_standing", F.col("kph") == 0
        ),
        ["id"],
        "event_time",
        MAX_REPORT_GAP_MS,
        same=["is_standing"],
        sums={"lat_sum": F.col("lat"), "lon_sum": F.col("lon")},
        firsts=["route_id"],
    )
    return runs.filter(
        F.col("is_standing") & (F.col("end_ms") - F.col("start_ms") >= min_duration_ms)
    ).select(
        "id",
        "start_ms",
        "end_ms",
        "route_id",
        F.col("row_count").alias("report_count"),
        safe_divide("lat_sum", "row_count").alias("lat"),
        safe_divide("lon_sum", "row_count").alias("lon"),
    )


def measure_distance(status: DataFrame) -> DataFrame:
    """Sum distance and tracked time per vehicle and UTC day, over the steps between consecutive reports.

    A *gap* is a step longer than ``MAX_REPORT_GAP_MS``, and a *jump* is one whose implied speed exceeds ``MAX_KPH``.
    Both are counted but excluded from the distance and time totals.
    """
    duration_ms = F.col("event_time") - F.col("previous.event_time")
    steps = with_previous(
        get_located_reports(status),
        ["id"],
        "event_time",
        MAX_REPORT_GAP_MS,
        ["lat", "lon"],
    ).withColumn("km", distance_km("previous.lat", "previous.lon", "lat", "lon"))
    is_jump = safe_divide("km", duration_ms / HOUR_MS) > MAX_KPH
    daily_stats = steps.groupBy("id", utc_date("event_time").alias("service_date")).agg(
        F.count_if(~is_jump).alias("good_steps"),
        F.count_if(F.isnull("previous")).alias("gap_steps"),
        F.count_if(is_jump).alias("jump_steps"),
        total(F.when(~is_jump, F.col("km"))).alias("distance_km"),
        (total(F.when(~is_jump, duration_ms)) / SECOND_MS).alias("tracked_seconds"),
    )
    # A report with no recent previous report counts as a gap, unless it is the vehicle's first report.
    is_first_day = (
        F.row_number().over(Window.partitionBy("id").orderBy("service_date")) == 1
    )
    daily_stats = daily_stats.withColumn(
        "gap_steps", F.col("gap_steps") - is_first_day.cast("int")
    )
    return daily_stats.filter(
        F.col("good_steps") + F.col("gap_steps") + F.col("jump_steps") > 0
    )


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips, segmented by route and direction."""
    return segment_trips(read_table(spark, data_dir, "bus_status"))


def vehicle_dwells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and for how long vehicles were stationary."""
    return find_dwells(read_table(spark, data_dir, "bus_status"))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance and tracked time per vehicle and day."""
    return measure_distance(read_table(spark, data_dir, "bus_status"))
