"""Estimate when each bus passed each published stop, for running time and punctuality metrics.

Each line is modelled as straight segments between stops, in an equirectangular projection scaled at its first stop.
A report's *progress* is the distance along the line to the point nearest the report (linear referencing). Reports are
joined only to the segments and stops of their own line, and Spark's skew join optimization handles busy routes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.numbers import zero_if_null
from sparkmart.operators.timelines import with_previous
from sparkmart.plans.fleet.reports import (
    LINE_KEY,
    MAX_REPORT_GAP_MS,
    get_located_reports,
    normalize_direction,
)
from sparkmart.sources.tables import read_table
from sparkmart.workspace import materialize

METRES_PER_DEGREE = 111_200
MAX_OFFSET_M = 100


def build_stop_segments(stops: DataFrame) -> DataFrame:
    """Add each stop's cumulative distance ``stop_m`` and its segment to the next stop (zero length for the last)."""
    window = Window.partitionBy(*LINE_KEY).orderBy("stop_seq")
    east_scale = METRES_PER_DEGREE * F.cos(F.radians(F.first("lat").over(window)))
    dlon, dlat = (
        zero_if_null(F.lead(name).over(window) - F.col(name)) for name in ("lon", "lat")
    )
    return (
        stops.withColumns(
            {
                "east_scale": east_scale,
                "leg_x": dlon * east_scale,
                "leg_y": dlat * METRES_PER_DEGREE,
            }
        )
        .withColumn("leg_m", F.hypot("leg_x", "leg_y"))
        .withColumn(
            "stop_m",
            zero_if_null(
                F.sum("leg_m").over(window.rowsBetween(Window.unboundedPreceding, -1))
            ),
        )
        .withColumnsRenamed({"lat": "stop_lat", "lon": "stop_lon"})
        .drop("stop_name")
    )


def with_progress(positions: DataFrame, segments: DataFrame) -> DataFrame:
    """Return positions within ``MAX_OFFSET_M`` of their line, with ``progress_m``. Ties use the lowest progress."""
    x = (F.col("lon") - F.col("stop_lon")) * F.col("east_scale")
    y = (F.col("lat") - F.col("stop_lat")) * METRES_PER_DEGREE
    leg_x, leg_y = F.col("leg_x"), F.col("leg_y")
    fraction = zero_if_null(
        F.try_divide(x * leg_x + y * leg_y, leg_x * leg_x + leg_y * leg_y)
    )
    clamped_fraction = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    offset_x = x - F.col("share") * leg_x
    offset_y = y - F.col("share") * leg_y
    candidate = F.struct(
        "offset_m",
        (F.col("stop_m") + F.col("share") * F.col("leg_m")).alias("progress_m"),
    )
    return (
        positions.join(segments, LINE_KEY)
        .withColumn("share", clamped_fraction)
        .withColumn("offset_m", F.sqrt(offset_x * offset_x + offset_y * offset_y))
        .filter(F.col("offset_m") <= MAX_OFFSET_M)
        .groupBy("id", "event_time", "record_id", *LINE_KEY)
        .agg(F.min(candidate)["progress_m"].alias("progress_m"))
    )


def interpolate_passing_times(status: DataFrame, stops: DataFrame) -> DataFrame:
    """Interpolate ``passed_ms`` by progress for each stop between two consecutive reports on the same line."""
    segments = materialize(build_stop_segments(stops))
    matched_reports = with_progress(
        normalize_direction(get_located_reports(status, *LINE_KEY)), segments
    )
    steps = with_previous(
        matched_reports,
        ["id"],
        "event_time",
        MAX_REPORT_GAP_MS,
        [*LINE_KEY, "progress_m"],
    )
    is_same_line = F.struct(*(f"previous.{name}" for name in LINE_KEY)) == F.struct(
        *LINE_KEY
    )

    from_m = F.col("previous.progress_m")
    to_m = F.col("progress_m")
    from_ms = F.col("previous.event_time")
    passed_ms = from_ms + (F.col("event_time") - from_ms) * (
        F.col("stop_m") - from_m
    ) / (to_m - from_m)
    return (
        steps.filter(is_same_line)
        .join(segments, LINE_KEY)
        .filter((F.col("stop_m") > from_m) & (F.col("stop_m") <= to_m))
        .select(
            "record_id",
            "id",
            "route_id",
            "stop_id",
            "stop_seq",
            passed_ms.alias("passed_ms"),
        )
    )


def stop_passing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate when each bus passed each published stop on its route."""
    return interpolate_passing_times(
        read_table(spark, data_dir, "bus_status"),
        read_table(spark, data_dir, "bus_stops"),
    )
