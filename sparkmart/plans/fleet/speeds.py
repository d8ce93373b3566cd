"""Speed metrics by grid cell, route and hour of day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.dates import utc_hour
from sparkmart.functions.geo import grid_cell
from sparkmart.functions.numbers import safe_divide
from sparkmart.plans.fleet.reports import (
    has_valid_speed,
    has_valid_time,
    is_stale,
    get_located_reports,
)
from sparkmart.sources.tables import read_table

CELLS_PER_DEGREE = 100
FREE_FLOW_PERCENTILE = 85

# Limits the rank error of an approximate percentile to 1/2000 of the group's row count.
PERCENTILE_ACCURACY = 2000


def measure_congestion(status: DataFrame) -> DataFrame:
    """Aggregate speeds per grid cell and UTC hour, and compare them with the cell's free-flow speed over all hours.

    The free-flow speed is an exact percentile, computed from the cell's histogram of at most 121 integer speeds.
    """
    cell_key = ["cell_y", "cell_x"]
    samples = (
        get_located_reports(status, "kph", "secs_since_report")
        .filter(has_valid_speed() & ~is_stale())
        .select(
            *grid_cell(CELLS_PER_DEGREE),
            utc_hour("event_time").alias("hour_of_day"),
            "id",
            "kph",
        )
    )
    cell_window = Window.partitionBy(*cell_key)
    cumulative_count = F.sum("count").over(cell_window.orderBy("kph"))
    total_count = F.sum("count").over(cell_window)
    free_flow_speeds = (
        samples.groupBy(*cell_key, "kph")
        .count()
        .withColumn(
            "is_reached", 100 * cumulative_count >= FREE_FLOW_PERCENTILE * total_count
        )
        .filter("is_reached")
        .groupBy(*cell_key)
        .agg(F.min("kph").alias("free_flow_kph"))
    )
    hourly_stats = samples.groupBy(*cell_key, "hour_of_day").agg(
        F.count("*").alias("report_count"),
        F.count_distinct("id").alias("vehicles"),
        F.avg("kph").alias("mean_kph"),
        safe_divide(F.count_if(F.col("kph") == 0), F.count("*")).alias("stopped_share"),
    )
    return hourly_stats.join(free_flow_speeds, cell_key).withColumn(
        "speed_ratio", safe_divide("mean_kph", "free_flow_kph")
    )


def estimate_percentiles(status: DataFrame) -> DataFrame:
    """Estimate speed and report-age percentiles per route and UTC hour using mergeable sketches."""
    speed_percentiles = F.percentile_approx(
        "kph", [0.5, 0.85, 0.95], PERCENTILE_ACCURACY
    )
    return (
        status.filter(has_valid_time() & has_valid_speed())
        .groupBy("route_id", utc_hour("event_time").alias("hour_of_day"))
        .agg(
            F.count("*").alias("report_count"),
            *(
                speed_percentiles[index].alias(name)
                for index, name in enumerate(("kph_p50", "kph_p85", "kph_p95"))
            ),
            F.percentile_approx("secs_since_report", 0.95, PERCENTILE_ACCURACY).alias(
                "age_p95"
            ),
        )
    )


def congestion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute congestion metrics per grid cell and hour of day."""
    return measure_congestion(read_table(spark, data_dir, "bus_status"))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed and report-age percentiles per route and hour of day."""
    return estimate_percentiles(read_table(spark, data_dir, "bus_status"))
