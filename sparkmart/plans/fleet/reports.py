"""Validation and deduplication of position reports, and data quality metrics per device."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import MINUTE_MS
from sparkmart.functions.geo import has_valid_position
from sparkmart.functions.numbers import safe_divide
from sparkmart.sources.tables import read_table

# A line is a route in one direction.
LINE_KEY = ["route_id", "direction_id"]

# A vehicle is polled every two minutes and is considered out of service after ten minutes without a report.
POLL_PERIOD_S = 120
MAX_REPORT_GAP_MS = 10 * MINUTE_MS

# Maximum plausible bus speed. Devices send the sentinel values -1 or 255 when speed is unavailable.
MAX_KPH = 120


def has_valid_time() -> Column:
    return F.isnotnull("event_time") & (F.col("event_time") > 0)


def has_valid_speed() -> Column:
    return F.col("kph").between(0, MAX_KPH)


def is_stale() -> Column:
    return F.col("secs_since_report") > POLL_PERIOD_S


def reports(status: DataFrame, *columns: str) -> DataFrame:
    """Return one row per vehicle and valid event time, with ``id``, ``event_time``, ``record_id`` and ``columns``.

    Duplicate reports resolve to the row with the highest ``record_id``.
    """
    # Record IDs are unique, so max_by can be applied per column, which is faster in Spark than on a whole row.
    latest = (F.max_by(name, "record_id").alias(name) for name in columns)
    return (
        status.filter(has_valid_time())
        .groupBy("id", "event_time")
        .agg(F.max("record_id").alias("record_id"), *latest)
    )


def get_located_reports(status: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated ``reports`` with a valid ``lat`` and ``lon``."""
    return reports(status, "lat", "lon", *columns).filter(has_valid_position())


def normalize_direction(df: DataFrame) -> DataFrame:
    """Lowercase ``direction_id``, since its casing varies across devices, and drop rows where it is null."""
    return df.filter(F.isnotnull("direction_id")).withColumn(
        "direction_id", F.lower("direction_id")
    )


def audit_device_quality(status: DataFrame) -> DataFrame:
    """Return each vehicle's failure count per quality check, fraction of clean rows, and duplicate count."""
    failure_conditions = {
        "no_time": ~has_valid_time(),
        "bad_position": ~has_valid_position(),
        "bad_speed": ~has_valid_speed(),
        "bad_heading": ~F.col("heading").between(0, 359),
        "stale": is_stale(),
    }
    return status.groupBy("id").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        safe_divide(
            F.count_if(~F.greatest(*failure_conditions.values())), F.count("*")
        ).alias("clean_share"),
        (
            F.count_if(has_valid_time())
            - F.count_distinct(F.when(has_valid_time(), F.col("event_time")))
        ).alias("repeated"),
    )


def device_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, stale and duplicate reports per vehicle, to identify failing tracking devices."""
    return audit_device_quality(read_table(spark, data_dir, "bus_status"))
