"""Stop locations and the route transfer network, inferred from stationary bus reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.geo import grid_cell, has_valid_position
from sparkmart.functions.numbers import safe_divide
from sparkmart.operators.graph import connected_components, compute_hop_distances
from sparkmart.sources.tables import read_table
from sparkmart.workspace import materialize

# Cells of about 55 m resolve individual stops; cells of about 220 m approximate a walking transfer between routes.
STOP_CELLS_PER_DEGREE = 2000
TRANSFER_CELLS_PER_DEGREE = 500

# Cells with fewer stationary reports are treated as noise.
MIN_STANDING_REPORTS = 3

# Must exceed the number of cells per row of the finer grid so that cell ids are unique.
_GRID_ROW_LENGTH = 2**20


def aggregate_stationary_reports(status: DataFrame, cells_per_degree: int) -> DataFrame:
    """Count reports at 0 km/h and sum their coordinates per route and ``cell``, the row-major grid index."""
    return (
        status.filter((F.col("kph") == 0) & has_valid_position())
        .groupBy(*grid_cell(cells_per_degree), "route_id")
        .agg(
            F.count("*").alias("reports"),
            F.sum("lat").alias("lat_sum"),
            F.sum("lon").alias("lon_sum"),
        )
        .withColumn(
            "cell", F.col("cell_y").cast("long") * _GRID_ROW_LENGTH + F.col("cell_x")
        )
    )


def cluster_stops(status: DataFrame) -> DataFrame:
    """Return one row per cluster of adjacent cells where buses often stop, identified by its lowest-indexed cell."""
    route_cell_stats = materialize(
        aggregate_stationary_reports(status, STOP_CELLS_PER_DEGREE)
    )
    cell_counts = route_cell_stats.groupBy("cell").agg(
        F.sum("reports").alias("reports")
    )
    dense_cells = cell_counts.filter(F.col("reports") >= MIN_STANDING_REPORTS).select(
        "cell"
    )

    # Adjacency is symmetric, so checking four of the eight neighbours finds every edge.
    forward_neighbours = F.array(
        *(
            F.col("cell") + offset
            for offset in (
                1,
                _GRID_ROW_LENGTH - 1,
                _GRID_ROW_LENGTH,
                _GRID_ROW_LENGTH + 1,
            )
        )
    )
    edges = (
        dense_cells.select("cell", F.explode(forward_neighbours))
        .toDF("a", "b")
        .join(dense_cells.toDF("b"), "b", "left_semi")
    )
    components = connected_components(edges).toDF("cell", "component")
    clusters = dense_cells.join(components, "cell", "left").select(
        "cell", F.coalesce("component", "cell").alias("cluster")
    )
    return (
        route_cell_stats.join(clusters, "cell")
        .groupBy("cluster")
        .agg(
            F.min_by("cell_y", "cell").alias("cell_y"),
            F.min_by("cell_x", "cell").alias("cell_x"),
            F.count_distinct("cell").alias("cell_count"),
            F.sum("reports").alias("report_count"),
            F.count_distinct("route_id").alias("routes"),
            safe_divide(F.sum("lat_sum"), F.sum("reports")).alias("lat"),
            safe_divide(F.sum("lon_sum"), F.sum("reports")).alias("lon"),
        )
        .drop("cluster")
    )


def count_transfers(status: DataFrame) -> DataFrame:
    """Compute the minimum transfers between any two connected routes. Routes that stop in the same cell are adjacent."""
    served_cells = aggregate_stationary_reports(
        status, TRANSFER_CELLS_PER_DEGREE
    ).filter(F.col("reports") >= MIN_STANDING_REPORTS)
    distances = compute_hop_distances(
        served_cells.select("route_id", "cell").toDF("node", "hub")
    )
    return distances.toDF("from_route", "to_route", "transfers")


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops and traffic queues by clustering stationary bus reports."""
    return cluster_stops(read_table(spark, data_dir, "bus_status"))


def route_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of transfers between routes."""
    return count_transfers(read_table(spark, data_dir, "bus_status"))
