"""Predict each bus's arrival times at its upcoming stops.

Reports sample a trip at regular intervals, so the total report time at a path point divided by the number of trips
passing it is the mean time spent there, including dwell time. Its cumulative sum gives a timetable from the start of
the line. Stops are the points where many trips are stationary. A live position is map-matched to a path point, and the
remaining timetable is scaled by the slowness factor for that hour of the day.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.dates import SECOND_MS, epoch_ms_to_timestamp, utc_hour
from sparkmart.functions.geo import distance_km
from sparkmart.functions.numbers import zero_if_null, integer_divide, total
from sparkmart.models.route_paths import (
    CELL_KEY,
    TRIP_KEY,
    corridors,
    clean_positions,
    learn_paths,
    assign_trips,
    with_cell,
)
from sparkmart.operators.latest import latest_per_key
from sparkmart.operators.partitioning import hint_no_broadcast, spread
from sparkmart.plans.changes.log import extract_vehicle_positions
from sparkmart.plans.fleet.reports import (
    LINE_KEY,
    MAX_REPORT_GAP_MS,
    normalize_direction,
)
from sparkmart.plans.fleet.stops import MIN_STANDING_REPORTS
from sparkmart.sources.messages import EVENT_ORDER
from sparkmart.sources.tables import read_table
from sparkmart.workspace import materialize

# A stop requires at least one stationary report per ten trips.
MIN_STATIONARY_PER_TRIP = 0.1

# Shrinks each hourly slowness factor towards 1, as if this much driving had been observed at the timetable's pace.
PRIOR_DRIVING_MS = 3_600 * SECOND_MS

_POINT_KEY = [*LINE_KEY, "point_no"]


@dataclass(frozen=True)
class ArrivalModel:
    """Arrival time model fitted on each line's historical reports.

    Attributes:
        corridors: the grid cells around each path, with their nearest ``point_no``.
        timetable: expected ``arrive_ms`` and ``spent_ms`` per path point, plus ``stop_no`` and coordinates for stops.
        hourly_slowness: the ratio of actual to timetable trip duration for each UTC hour.
    """

    corridors: DataFrame
    timetable: DataFrame
    hourly_slowness: list[float]

    @classmethod
    def fit(cls, status: DataFrame) -> "ArrivalModel":
        trip_reports = assign_trips(clean_positions(status))
        paths = learn_paths(trip_reports)
        cells = materialize(corridors(paths))
        matched = materialize(
            _map_match_history(trip_reports, cells), compression="zstd"
        )
        trips = materialize(
            matched.groupBy(*LINE_KEY, *TRIP_KEY).agg(
                F.sum("step_ms").alias("duration_ms"),
                utc_hour(
                    F.avg(F.col("trip_ms") + F.col("since_start_ms")).cast("long")
                ).alias("hour"),
                F.min("point_no").alias("first_point"),
                F.max("point_no").alias("last_point"),
                F.count("*").alias("reports"),
            )
        )
        trip_counts = materialize(_count_trips_per_point(trips))
        timetable = materialize(_build_timetable(paths, trip_counts, matched))

        slowness = [1.0] * 24
        expected = (
            trip_counts.join(timetable, _POINT_KEY)
            .groupBy("hour")
            .agg(F.sum(F.col("trips") * F.col("spent_ms")))
        )
        for hour, actual_ms, expected_ms in (
            trips.groupBy("hour")
            .agg(F.sum("duration_ms"))
            .join(expected, "hour")
            .take(24)
        ):
            slowness[hour] = round(
                (actual_ms + PRIOR_DRIVING_MS) / (expected_ms + PRIOR_DRIVING_MS), 6
            )
        return cls(cells, timetable, slowness)

    def match(self, positions: DataFrame) -> DataFrame:
        """Map-match positions to a ``point_no``, dropping those outside their line's corridor."""
        return with_cell(normalize_direction(positions)).join(
            hint_no_broadcast(self.corridors), [*LINE_KEY, *CELL_KEY]
        )

    def predict(self, matched: DataFrame) -> DataFrame:
        """Return an ETA per matched position and upcoming stop. Past the last stop, use the return trip's stops."""
        passing_ms = (F.col("arrive_ms") + F.col("spent_ms") / 2).alias("passing_ms")
        last_stop = F.max(F.when(F.isnotnull("stop_no"), F.col("point_no"))).over(
            Window.partitionBy(*LINE_KEY)
        )
        is_return_trip = (F.col("point_no") >= zero_if_null(last_stop)).alias(
            "is_return_trip"
        )
        origins = self.timetable.select(
            *_POINT_KEY, F.col("path_km").alias("here_km"), passing_ms, is_return_trip
        )
        upcoming_stops = (
            matched.join(origins, _POINT_KEY)
            .join(self._stops(), [*LINE_KEY, "is_return_trip"])
            .filter(
                F.col("is_return_trip") | (F.col("stop_point_no") > F.col("point_no"))
            )
        )
        slowness = F.get(F.lit(self.hourly_slowness), utc_hour("event_time"))
        travel_s = (F.col("arrive_ms") - F.col("passing_ms")) * slowness / SECOND_MS
        # Subtract the age of the position at the time it was reported.
        eta_s = F.greatest(
            F.round(travel_s).cast("long") - zero_if_null("secs_since_report"), F.lit(0)
        )
        return upcoming_stops.select(
            "id",
            F.when(F.col("is_return_trip"), "return_trip")
            .otherwise("on_trip")
            .alias("status"),
            *LINE_KEY,
            "event_time",
            "stop_direction_id",
            "stop_no",
            "stop_lat",
            "stop_lon",
            (F.col("path_km") - F.col("here_km")).alias("distance_km"),
            eta_s.alias("eta_seconds"),
            epoch_ms_to_timestamp(F.try_add("event_time", eta_s * SECOND_MS)).alias(
                "arrival_ts"
            ),
        )

    def predict_live(self, positions: DataFrame) -> DataFrame:
        """Predict arrivals for each vehicle and ten-minute ``period`` in which it reports.

        ``positions`` is the output of ``extract_vehicle_positions``. Predictions use the period's latest matched
        position, so a bad GPS fix falls back to the previous one and a stale position is never treated as live. If no
        prediction is possible, one row gives the reason in ``status``: ``no_direction``, ``unknown_line``,
        ``off_route`` or ``no_stops``.
        """
        period = epoch_ms_to_timestamp(
            integer_divide("event_time", MAX_REPORT_GAP_MS) * MAX_REPORT_GAP_MS
        )
        key = ["period", "id"]
        positions = positions.withColumn("period", period).dropna(subset=key)
        latest_matched = materialize(
            latest_per_key(self.match(positions), key, EVENT_ORDER)
        )
        predictions = materialize(
            self.predict(latest_matched).select(period.alias("period"), "*")
        )

        known_lines = self.timetable.filter(F.col("point_no") == 1).select(
            *LINE_KEY, F.lit(True).alias("has_path")
        )
        reason = (
            F.when(F.col("is_on_line"), "no_stops")
            .when(F.isnull("direction_id"), "no_direction")
            .when(F.col("has_path"), "off_route")
            .otherwise("unknown_line")
        )
        missing_predictions = (
            latest_per_key(positions, key, EVENT_ORDER)
            .join(predictions, key, "left_anti")
            .withColumn("direction_id", F.lower("direction_id"))
            .join(
                latest_matched.select(*key, F.lit(True).alias("is_on_line")),
                key,
                "left",
            )
            .join(known_lines, LINE_KEY, "left")
            .select(*key, reason.alias("status"), *LINE_KEY, "event_time")
        )
        return predictions.unionByName(missing_predictions, allowMissingColumns=True)

    def _stops(self) -> DataFrame:
        """Return each line's stops plus its return trip's, offset by the line's length and duration.

        The return trip is the other direction of the same route that starts nearest to the line's end.
        """
        stops = self.timetable.filter(F.isnotnull("stop_no")).drop(
            "lat", "lon", "spent_ms"
        )
        stops = stops.withColumnsRenamed(
            {"point_no": "stop_point_no", "direction_id": "stop_direction_id"}
        )
        line_stops = stops.withColumns(
            {"direction_id": F.col("stop_direction_id"), "is_return_trip": F.lit(False)}
        )

        end = F.struct(
            "point_no",
            "lat",
            "lon",
            "path_km",
            (F.col("arrive_ms") + F.col("spent_ms")).alias("leave_ms"),
        )
        starts = self.timetable.filter(F.col("point_no") == 1).withColumnRenamed(
            "direction_id", "stop_direction_id"
        )
        nearest_start = F.min(
            F.struct(
                distance_km("end.lat", "end.lon", "lat", "lon"), "stop_direction_id"
            )
        )
        return_lines = (
            self.timetable.groupBy(*LINE_KEY)
            .agg(F.max(end).alias("end"))
            .join(starts, "route_id")
            .filter(F.col("direction_id") != F.col("stop_direction_id"))
            .groupBy(*LINE_KEY, "end")
            .agg(nearest_start["stop_direction_id"].alias("stop_direction_id"))
        )
        offset_cols = {
            "path_km": F.expr("end.path_km + path_km"),
            "arrive_ms": F.expr("end.leave_ms + arrive_ms"),
        }
        return_stops = stops.join(
            return_lines, ["route_id", "stop_direction_id"]
        ).withColumns(offset_cols | {"is_return_trip": F.lit(True)})
        return line_stops.unionByName(return_stops.drop("end"))


def _map_match_history(trip_reports: DataFrame, cells: DataFrame) -> DataFrame:
    """Match reports inside their line's corridor to a ``point_no``. Only stationary reports keep their coordinates."""
    is_stationary = F.col("kph") == 0
    position_cols = (
        F.when(is_stationary, F.col(name)).alias(name) for name in ("lat", "lon")
    )
    # Offsets from the trip start repeat often, so they compress well.
    since_start_ms = (F.col("event_time") - F.col("trip_ms")).alias("since_start_ms")
    projected = with_cell(trip_reports).select(
        *LINE_KEY, *TRIP_KEY, *CELL_KEY, since_start_ms, "step_ms", *position_cols
    )
    return projected.join(hint_no_broadcast(cells), [*LINE_KEY, *CELL_KEY]).drop(
        *CELL_KEY
    )


def _count_trips_per_point(trips: DataFrame) -> DataFrame:
    """Count trips per point and hour of day, extending each trip half a step beyond its outermost reports."""
    first = F.col("first_point")
    last = F.col("last_point")
    margin = zero_if_null(
        F.round(F.try_divide(last - first, 2 * (F.col("reports") - 1)))
    ).cast("int")
    point_ranges = trips.groupBy(
        *LINE_KEY, "hour", (first - margin).alias("start"), (last + margin).alias("end")
    ).count()
    # Repartition the distinct ranges by line before exploding them, so the exploded points are not shuffled.
    points = spread(point_ranges, *LINE_KEY).withColumn(
        "point_no", F.explode(F.sequence("start", "end"))
    )
    return points.groupBy(*_POINT_KEY, "hour").agg(F.sum("count").alias("trips"))


def _build_timetable(
    paths: DataFrame, trip_counts: DataFrame, matched: DataFrame
) -> DataFrame:
    point_stats = matched.groupBy(*_POINT_KEY).agg(
        F.sum("step_ms").alias("total_ms"),
        F.count("lat").alias("standing"),
        *(total(name).alias(f"{name}_sum") for name in ("lat", "lon")),
    )
    # A stop can span two visited points. Assign it to the local maximum and include both neighbours' reports.
    line_window = Window.partitionBy(*LINE_KEY).orderBy("point_no")
    rolling_sums = {
        name: F.sum(name).over(line_window.rowsBetween(-1, 1))
        for name in ("standing", "lat_sum", "lon_sum")
    }
    stationary_count = F.col("standing")
    prev_count, next_count = (
        shift(stationary_count, default=0).over(line_window)
        for shift in (F.lag, F.lead)
    )
    threshold = F.greatest(
        F.col("trips") * MIN_STATIONARY_PER_TRIP, F.lit(MIN_STANDING_REPORTS)
    )
    is_stop = (
        (stationary_count > prev_count)
        & (stationary_count >= next_count)
        & (rolling_sums["standing"] >= threshold)
    )
    position_cols = {
        f"stop_{name}": F.when(
            is_stop, rolling_sums[f"{name}_sum"] / rolling_sums["standing"]
        )
        for name in ("lat", "lon")
    }
    visited_points = point_stats.join(
        trip_counts.groupBy(*_POINT_KEY).agg(F.sum("trips").alias("trips")), _POINT_KEY
    )
    point_times = visited_points.withColumns(
        position_cols | {"spent_ms": F.col("total_ms") / F.col("trips")}
    )
    path_times = paths.join(point_times, _POINT_KEY, "left").fillna(0, ["spent_ms"])
    return path_times.select(
        *_POINT_KEY,
        "lat",
        "lon",
        "path_km",
        "spent_ms",
        (F.sum("spent_ms").over(line_window) - F.col("spent_ms")).alias("arrive_ms"),
        F.when(F.isnotnull("stop_lat"), F.count("stop_lat").over(line_window))
        .cast("int")
        .alias("stop_no"),
        "stop_lat",
        "stop_lon",
    )


def bus_arrival_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``bus_status`` and predict arrivals every ten minutes for the vehicles in the change stream."""
    live_positions = materialize(
        extract_vehicle_positions(read_table(spark, data_dir, "bus_changes"))
    )
    return ArrivalModel.fit(read_table(spark, data_dir, "bus_status")).predict_live(
        live_positions
    )
