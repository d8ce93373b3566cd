"""Reconstruct route paths from noisy GPS positions and detect off-route vehicles.

1. Remove GPS jumps and split the remaining reports into trips. A *line* is a route in one direction.
2. Build an initial path from trips that cover roughly the full line. Each of their reports is assigned a distance
   along the line from the fraction of its trip completed. The median position of each 250 m bin is a waypoint; medians
   are robust to outliers and occasional detours. Points are interpolated between waypoints every 100 m.
3. Snap the reports of all other trips to their nearest point on the initial path, then rebuild it from all reports.

A *corridor* maps the grid cells around a path to their nearest path point, which reduces map matching any number of
positions to an equi-join on the cell.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sparkmart.functions.dates import HOUR_MS
from sparkmart.functions.geo import distance_km
from sparkmart.functions.numbers import zero_if_null, integer_divide
from sparkmart.operators.blocks import (
    next_row,
    apply_across_blocks,
    previous_row,
    running_max,
    running_sum,
    apply_within_blocks,
)
from sparkmart.operators.partitioning import hint_no_broadcast, spread
from sparkmart.operators.timelines import BLOCK_MS, summarize_runs, with_previous
from sparkmart.plans.fleet.reports import (
    LINE_KEY,
    MAX_KPH,
    MAX_REPORT_GAP_MS,
    is_stale,
    get_located_reports,
    normalize_direction,
)
from sparkmart.sources.tables import read_table
from sparkmart.workspace import materialize

WAYPOINT_SPACING_KM = 0.25
POINT_SPACING_KM = 0.1

# Waypoints further apart than this are treated as disconnected, e.g. when two towns share a route number.
MAX_LEG_KM = 4 * WAYPOINT_SPACING_KM

# A trip counts as full if its length is within this fraction of the line's 75th percentile trip length.
FULL_TRIP_TOLERANCE = 0.15

# Grid cells are about 110 m wide, and a corridor extends two cells beyond those the path crosses.
CELLS_PER_DEGREE = 1000
CORRIDOR_CELLS = 2
CELL_KEY = ["cell_y", "cell_x"]

TRIP_KEY = ["id", "trip_ms"]

# A single report outside the corridor is more likely a bad GPS fix than a detour.
MIN_OFF_ROUTE_REPORTS = 2


def _store(reports: DataFrame) -> DataFrame:
    return materialize(reports, compression="zstd")


def _timeline_window_args() -> dict:
    return {
        "keys": ["id"],
        "block": integer_divide("event_time", BLOCK_MS),
        "order": ["event_time"],
    }


def _block_window() -> WindowSpec:
    return Window.partitionBy("id", "block").orderBy("event_time")


def _distance_km_to(neighbour: str) -> Column:
    return distance_km(f"{neighbour}.lat", f"{neighbour}.lon", "lat", "lon")


def _exceeds_max_speed(neighbour: str) -> Column:
    return _distance_km_to(neighbour) > MAX_KPH * (
        F.abs(F.col("event_time") - F.col(f"{neighbour}.event_time")) / HOUR_MS
    )


def clean_positions(status: DataFrame) -> DataFrame:
    """Drop invalid positions, stale reports and GPS jumps, and materialize the result for reuse.

    A jump is a report that implies a speed above ``MAX_KPH`` relative to the previous or next report, and is further
    from both than they are from each other.
    """
    # Pack these columns into one struct so they share a single record ID during the shuffle.
    details = F.when(~is_stale(), F.struct(*LINE_KEY, "kph", "secs_since_report"))
    fresh_reports = get_located_reports(
        status.withColumn("details", details), "details"
    ).filter(F.isnotnull("details"))
    gps_cols = ("event_time", "lat", "lon")
    positions = fresh_reports.select("id", *gps_cols, "details.*")

    direct_km = distance_km("before.lat", "before.lon", "after.lat", "after.lon")
    is_outlier = (
        F.least(_distance_km_to("before"), _distance_km_to("after")) > direct_km
    )
    is_jump = (_exceeds_max_speed("before") | _exceeds_max_speed("after")) & F.coalesce(
        is_outlier, F.lit(True)
    )
    is_valid = ~is_jump.eqNullSafe(True)
    is_boundary = F.isnull("before") | F.isnull("after")

    # Most reports have both neighbours in the same time block. Only each block's first and last rows are reshuffled.
    neighbours = {"before": previous_row(*gps_cols), "after": next_row(*gps_cols)}
    partitioned = positions.withColumn(
        "block", integer_divide("event_time", BLOCK_MS)
    ).repartition("id", "block")
    with_neighbours = apply_within_blocks(
        partitioned, _block_window(), **neighbours
    ).filter(is_boundary | is_valid)
    materialized = _store(
        with_neighbours.select(
            *positions.columns,
            F.when(is_boundary, F.struct(*neighbours)).alias("inner"),
        )
    )
    boundary_rows = apply_across_blocks(
        materialized.filter(F.isnotnull("inner")),
        **_timeline_window_args(),
        **neighbours,
    )
    boundary_rows = boundary_rows.withColumns(
        {name: F.coalesce(f"inner.{name}", name) for name in neighbours}
    )
    return (
        materialized.filter(F.isnull("inner"))
        .drop("inner")
        .union(_store(boundary_rows.filter(is_valid).select(*positions.columns)))
    )


def assign_trips(positions: DataFrame) -> DataFrame:
    """Split reports into trips, adding ``trip_ms`` (trip start time), ``step_ms``, ``step_km`` and ``odometer_km``.

    Reports without a direction are dropped. Odometer readings are only comparable within a trip.
    """
    reports = normalize_direction(positions).drop("record_id", "secs_since_report")
    steps = with_previous(
        reports,
        ["id"],
        "event_time",
        MAX_REPORT_GAP_MS,
        [*LINE_KEY, "lat", "lon"],
        block="block",
    )
    is_same_trip = (
        F.struct(*(f"previous.{name}" for name in LINE_KEY)) == F.struct(*LINE_KEY)
    ) & ~_exceeds_max_speed("previous")
    step_ms = F.col("event_time") - F.col("previous.event_time")
    steps = steps.withColumns(
        {
            "step_ms": step_ms,
            "step_km": F.when(is_same_trip, _distance_km_to("previous")),
        }
    ).drop("previous")
    window_cols = {
        "trip_ms": running_max(F.when(F.isnull("step_km"), F.col("event_time"))),
        "odometer_km": running_sum(zero_if_null("step_km")),
        "after": next_row("step_ms"),
    }

    # A trip is open if it started before its time block or may continue after it. Only open trips are reshuffled.
    full_block_window = _block_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_trip_ms, last_ms = (
        F.max(name).over(full_block_window) for name in ("trip_ms", "event_time")
    )
    may_continue = (F.col("trip_ms") == last_trip_ms) & (
        last_ms % BLOCK_MS >= BLOCK_MS - MAX_REPORT_GAP_MS
    )
    flags = {
        "is_open": F.isnull("trip_ms") | may_continue,
        "is_first": F.row_number().over(_block_window()) == 1,
    }
    materialized = _store(
        apply_within_blocks(steps, _block_window(), **window_cols)
        .withColumns(flags)
        .drop("block")
    )
    # Include each block's first report, since it may be the next row after an open trip.
    cross_block_rows = apply_across_blocks(
        materialized.filter("is_open OR is_first").drop(*window_cols),
        **_timeline_window_args(),
        **window_cols,
    )
    trip_reports = (
        materialized.filter("NOT is_open")
        .unionByName(_store(cross_block_rows.filter("is_open")))
        .drop(*flags)
    )
    # The first report after a gap has no duration, so backfill it from the next report.
    return trip_reports.withColumn(
        "step_ms", zero_if_null(F.coalesce("step_ms", "after.step_ms"))
    ).drop("after")


def _with_distance_along_line(trip_reports: DataFrame) -> DataFrame:
    """Return all positions with ``along_km``, the distance along the line, which is set only for full trips."""
    trips = trip_reports.groupBy(*TRIP_KEY, *LINE_KEY).agg(
        F.min("odometer_km").alias("start_km"), F.sum("step_km").alias("trip_km")
    )
    trips = materialize(trips.filter(F.col("trip_km") >= WAYPOINT_SPACING_KM))
    line_lengths = materialize(
        trips.groupBy(*LINE_KEY).agg(
            F.percentile_approx("trip_km", 0.75).alias("line_km")
        )
    )
    full_trips = trips.join(line_lengths, LINE_KEY).filter(
        F.abs(F.col("trip_km") / F.col("line_km") - 1) <= FULL_TRIP_TOLERANCE
    )
    along_km = (
        (F.col("odometer_km") - F.col("start_km")) / F.col("trip_km") * F.col("line_km")
    )
    return trip_reports.join(full_trips, [*TRIP_KEY, *LINE_KEY], "left").select(
        *LINE_KEY, "lat", "lon", along_km.alias("along_km")
    )


def learn_paths(trip_reports: DataFrame) -> DataFrame:
    """Build and materialize each line's path from the output of ``assign_trips``, in two ``trace_paths`` passes."""
    positions = _store(_with_distance_along_line(trip_reports))
    full_trip_positions = positions.filter(F.isnotnull("along_km"))
    initial_paths = materialize(trace_paths(full_trip_positions))
    other_positions = positions.filter(F.isnull("along_km")).drop("along_km")
    point_distances = initial_paths.select(*LINE_KEY, "point_no", "along_km")
    matched = (
        with_cell(other_positions)
        .join(hint_no_broadcast(corridors(initial_paths)), [*LINE_KEY, *CELL_KEY])
        .join(point_distances, [*LINE_KEY, "point_no"])
    )
    return materialize(
        trace_paths(
            full_trip_positions.unionByName(
                matched.select(*full_trip_positions.columns)
            )
        )
    )


def trace_paths(positions: DataFrame) -> DataFrame:
    """Build each line's path in travel order: 1-based ``point_no``, ``lat``, ``lon`` and cumulative ``path_km``.

    ``along_km`` is the point's distance along the line, on the same scale as the input ``along_km``.
    """
    # Shuffle before aggregating: a task has few positions per waypoint, so they are smaller than a percentile sketch.
    binned = positions.withColumn(
        "waypoint", F.round(F.col("along_km") / WAYPOINT_SPACING_KM)
    ).repartition(*LINE_KEY, "waypoint")
    waypoints = binned.groupBy(*LINE_KEY, "waypoint").agg(
        *(F.percentile_approx(name, 0.5, 1000).alias(name) for name in ("lat", "lon"))
    )
    # Window partitions are small: one line's waypoints or points, a few per kilometre.
    line_window = Window.partitionBy(*LINE_KEY).orderBy("waypoint")
    connected_leg_km = F.when(F.col("leg_km") <= MAX_LEG_KM, F.col("leg_km"))
    legs = (
        waypoints.withColumns(
            {
                f"to_{name}": F.coalesce(F.lead(name).over(line_window), name)
                for name in ("lat", "lon")
            }
        )
        .withColumn("leg_km", distance_km("lat", "lon", "to_lat", "to_lon"))
        .withColumn("leg_start_km", F.sum("leg_km").over(line_window) - F.col("leg_km"))
        .withColumn(
            "points",
            F.greatest(
                F.round(connected_leg_km / POINT_SPACING_KM).cast("int"), F.lit(1)
            ),
        )
    )
    fraction = F.col("point") / F.col("points")
    return legs.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.col("points") - 1))
    ).select(
        *LINE_KEY,
        F.row_number().over(line_window.orderBy("waypoint", "point")).alias("point_no"),
        *(
            (F.col(name) + fraction * (F.col(f"to_{name}") - F.col(name))).alias(name)
            for name in ("lat", "lon")
        ),
        (F.col("leg_start_km") + fraction * F.col("leg_km")).alias("path_km"),
        ((F.col("waypoint") + fraction) * WAYPOINT_SPACING_KM).alias("along_km"),
    )


def _scale_longitude(cell_y: Column) -> Column:
    """Convert longitude to cell widths in grid row ``cell_y``, so that cells are square at every latitude."""
    return (
        F.col("lon")
        * CELLS_PER_DEGREE
        * F.cos(F.radians((cell_y + 0.5) / CELLS_PER_DEGREE))
    )


def with_cell(positions: DataFrame) -> DataFrame:
    """Add the ``CELL_KEY`` columns for the grid cell containing ``lat`` and ``lon``."""
    with_cell_y = positions.withColumn(
        "cell_y", F.floor(F.col("lat") * CELLS_PER_DEGREE)
    )
    return with_cell_y.withColumn("cell_x", F.floor(_scale_longitude(F.col("cell_y"))))


def corridors(paths: DataFrame) -> DataFrame:
    """Return the grid cells near each line's path, with the ``point_no`` nearest to each cell's centre."""

    def explode_nearby_cells(coordinate: Column) -> Column:
        return F.explode(
            F.sequence(
                F.floor(coordinate) - CORRIDOR_CELLS,
                F.floor(coordinate) + CORRIDOR_CELLS,
            )
        )

    grid_y = F.col("lat") * CELLS_PER_DEGREE
    grid_x = _scale_longitude(F.col("cell_y"))
    cells = (
        spread(paths, *LINE_KEY)
        .withColumn("cell_y", explode_nearby_cells(grid_y))
        .withColumn("cell_x", explode_nearby_cells(grid_x))
    )
    # The epsilon term breaks ties between equidistant points in favour of the earlier one.
    distance = (
        F.hypot(F.col("cell_y") + 0.5 - grid_y, F.col("cell_x") + 0.5 - grid_x)
        + F.col("point_no") * 1e-9
    )
    return cells.groupBy(*LINE_KEY, *CELL_KEY).agg(
        F.min_by("point_no", distance).alias("point_no")
    )


def find_off_route_episodes(positions: DataFrame, paths: DataFrame) -> DataFrame:
    """Find runs of a vehicle's consecutive reports outside all of its route's corridors, regardless of direction.

    Each episode has ``start_ms``, ``end_ms``, the number of ``reports``, the first ``lat`` and ``lon``, and ``off_km``,
    the mean distance to the nearest path point. Only the few off-route reports are joined to all points of their route.
    """
    report_key = ["id", "event_time", "route_id", "lat", "lon"]
    unmatched = with_cell(positions).join(
        hint_no_broadcast(corridors(paths)), ["route_id", *CELL_KEY], "left_anti"
    )
    points = paths.select("route_id", F.struct("lat", "lon").alias("point"))
    off_route = materialize(
        unmatched.join(points, "route_id")
        .groupBy(*report_key)
        .agg(F.min(_distance_km_to("point")).alias("off_km"))
    )

    candidates = positions.join(off_route.select("id").distinct(), "id", "left_semi")
    flagged = candidates.join(off_route, report_key, "left").withColumn(
        "is_outside", F.isnotnull("off_km")
    )
    summary_args = {
        "same": ["route_id", "is_outside"],
        "sums": {"off_km": F.col("off_km")},
        "firsts": ["lat", "lon"],
    }
    runs = summarize_runs(
        flagged, ["id"], "event_time", MAX_REPORT_GAP_MS, **summary_args
    )
    report_count = F.col("row_count").alias("reports")
    off_km = (F.col("off_km") / F.col("row_count")).alias("off_km")
    episodes = runs.filter(
        F.col("is_outside") & (F.col("row_count") >= MIN_OFF_ROUTE_REPORTS)
    )
    return episodes.select(
        "route_id", "lat", "lon", "id", "start_ms", "end_ms", report_count, off_km
    )


def infer_route_shapes(status: DataFrame) -> DataFrame:
    """Build a map layer with three row types, identified by ``kind``.

    ``path`` is a path point and ``off_route`` is an episode from ``find_off_route_episodes``. ``no_path`` is a route
    whose ``reports`` contain no usable trip, so it has no path and its vehicles cannot be flagged as off-route.
    """
    positions = clean_positions(status)
    paths = learn_paths(assign_trips(positions)).drop("along_km")
    routes = positions.groupBy("route_id").agg(F.count("*").alias("reports"))
    layers = {
        "path": paths,
        "off_route": find_off_route_episodes(positions, paths),
        "no_path": routes.join(
            paths.filter(F.col("point_no") == 1), "route_id", "left_anti"
        ),
    }
    labelled = (
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in layers.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's path and its off-route episodes from ``bus_status``."""
    return infer_route_shapes(read_table(spark, data_dir, "bus_status"))
