"""Tests for the fleet models, using holdout days and a synthetic bus route with a known path and timetable."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.models.arrivals import ArrivalModel, bus_arrival_prediction
from sparkmart.models.route_paths import (
    clean_positions,
    route_shape_inference,
    assign_trips,
)
from sparkmart.models.speed import TEST_FROM, bus_speed_model, predict_holdout_speeds
from sparkmart.operators.timelines import BLOCK_MS
from sparkmart.sources.tables import read_table
from tests.builders import (
    MORNING,
    MORNING_MS,
    to_multiset,
    envelope,
    messages,
    report,
    table,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql
from tests.plans import count_scanned_and_shuffled_rows

DEGREES_PER_KM = 1 / 111.195

# The route runs 3 km north and then 3 km east at 18 km/h, with a one-minute dwell time at each stop.
# The return trip has its stops at the same distances from its own start.
LEG_KM, SECONDS_PER_KM, STAND_S = 3, 200, 60
STOPS_KM = (1.5, 3.5, 5.0)
TRIP_S = 2 * LEG_KM * SECONDS_PER_KM + len(STOPS_KM) * STAND_S
ARRIVALS_S = [
    km * SECONDS_PER_KM + prior_stops * STAND_S
    for prior_stops, km in enumerate(STOPS_KM)
]

DETOURING_VEHICLE = 5
LIVE_SECONDS = {101: 100, 102: 500, 103: 1300}
UNPREDICTABLE_REASONS = {104: "off_route", 105: "no_direction", 106: "unknown_line"}


def get_trip_progress(elapsed_s):
    """Return the distance in km covered after ``elapsed_s`` seconds and whether the bus is at a stop."""
    dwell_s = sum(
        min(max(elapsed_s - arrival_s, 0), STAND_S) for arrival_s in ARRIVALS_S
    )
    return (elapsed_s - dwell_s) / SECONDS_PER_KM, any(
        0 <= elapsed_s - arrival_s < STAND_S for arrival_s in ARRIVALS_S
    )


def position(km, north_km=0.0, east_km=0.0):
    north = min(km, LEG_KM) + north_km
    east = max(km - LEG_KM, 0) + east_km
    return {"lat": 0.5 + north * DEGREES_PER_KM, "lon": 30 + east * DEGREES_PER_KM}


def distance_km(a, b):
    return math.hypot(a["lat"] - b["lat"], a["lon"] - b["lon"]) / DEGREES_PER_KM


@pytest.fixture(scope="module")
def line_tables(tmp_path_factory):
    rng, rows = Random(5), []
    for vehicle in range(80):
        direction = "north" if vehicle < 40 else "south"
        report_times_s = range(rng.randrange(30), TRIP_S, 30)
        # Every trip has one GPS outlier. Most are large jumps, but every tenth is just close enough to be plausible.
        gps_errors_km = {
            rng.choice(report_times_s[2:10]): 0.6 if vehicle % 10 == 0 else 9
        }
        for elapsed_s in report_times_s:
            km, is_stopped = get_trip_progress(elapsed_s)
            detour = -0.7 if vehicle == DETOURING_VEHICLE and 2 < km < 2.6 else 0
            north, east = (
                rng.gauss(0, 0.01) + sign * gps_errors_km.get(elapsed_s, 0)
                for sign in (1, -1)
            )
            coords = position(
                km if direction == "north" else 2 * LEG_KM - km, north, east + detour
            )
            values = {
                "kph": 0 if is_stopped else 18,
                "event_time": MORNING_MS + (vehicle * 300 + elapsed_s) * 1000,
            }
            rows.append(
                report(
                    len(rows), id=vehicle, direction_id=direction, **values, **coords
                )
            )
    edge_cases = [
        {"lat": 0.0, "lon": 0.0},
        {"event_time": None},
        {"secs_since_report": 900},
        {"route_id": 2},
    ]
    rows += [
        report(9000 + i, id=90 + i, **overrides)
        for i, overrides in enumerate(edge_cases)
    ]

    live_rows = [
        report(vehicle, id=vehicle, **position(get_trip_progress(elapsed_s)[0]))
        for vehicle, elapsed_s in LIVE_SECONDS.items()
    ]
    live_rows += [
        report(104, id=104),
        report(105, id=105, direction_id=None, **position(1)),
    ]
    live_rows += [
        report(106, id=106, route_id=3),
        report(107, id=102, event_time=MORNING_MS + 1000),
    ]
    data_dir = tmp_path_factory.mktemp("line")
    write_table(data_dir, "bus_status", rows)
    write_table(
        data_dir,
        "bus_changes",
        messages(None, *(envelope("c", row) for row in live_rows)),
    )
    return str(data_dir)


def test_infers_route_path_and_flags_only_the_detour(spark, line_tables):
    actual = route_shape_inference(spark, line_tables).orderBy("point_no").collect()
    path = [row for row in actual if row.kind == "path" and row.direction_id == "north"]
    true_path = [position(step / 100) for step in range(2 * LEG_KM * 100)]
    assert (
        max(
            min(distance_km(point, true_point) for true_point in true_path)
            for point in path
        )
        < 0.1
    )
    assert (
        distance_km(path[0], true_path[0]) < 0.2
        and distance_km(path[-1], true_path[-1]) < 0.2
    )
    assert path[-1].path_km == pytest.approx(2 * LEG_KM, rel=0.07)
    (detour,) = (row for row in actual if row.kind == "off_route")
    assert (detour.id, detour.reports, detour.end_ms - detour.start_ms) == (
        DETOURING_VEHICLE,
        4,
        90_000,
    )
    assert detour.off_km == pytest.approx(0.7, abs=0.05)
    assert [(row.route_id, row.reports) for row in actual if row.kind == "no_path"] == [
        (2, 1)
    ]


def test_inferred_paths_pass_near_published_stops(spark, medium_tables, tmp_path):
    route_shape_inference(spark, medium_tables).write.parquet(f"{tmp_path}/shapes")
    distances_sql = f"""
        SELECT min(sqrt((p.lat - s.lat) ** 2 + ((p.lon - s.lon) * cos(radians(s.lat))) ** 2)) / {DEGREES_PER_KM} AS km
        FROM bus_stops s JOIN '{tmp_path}/shapes/*.parquet' p USING (route_id, direction_id) GROUP BY stop_id"""
    km = run_sql(distances_sql, medium_tables)["km"].to_numpy()
    assert len(km) > 100 and (km < 0.1).mean() > 0.9


def build_northbound_reports(vehicle, minutes, outlier_minutes=()):
    """Yield reports for a bus moving north at 100 m per minute, with minutes counted from the start of a time block."""
    start_ms = MORNING_MS // BLOCK_MS * BLOCK_MS
    for minute in minutes:
        lat = 45 + (minute / 10 + 100 * (minute in outlier_minutes)) * DEGREES_PER_KM
        yield report(
            vehicle * 1000 + minute,
            id=vehicle,
            lat=lat,
            event_time=start_ms + minute * 60_000,
        )


def test_detects_trips_and_gps_outliers_across_time_blocks(spark):
    report_minutes = {
        1: range(100, 380),
        2: [*range(90, 100), *range(119, 130), *range(150, 160)],
        3: range(110, 130),
    }
    outlier_minutes = {1: [120, 200], 2: [], 3: [119]}
    rows = [
        row
        for vehicle, minutes in report_minutes.items()
        for row in build_northbound_reports(vehicle, minutes, outlier_minutes[vehicle])
    ]
    trips = assign_trips(clean_positions(table(spark, "bus_status", rows))).groupBy(
        "id", "trip_ms"
    )
    km = F.round(F.max("odometer_km") - F.min("odometer_km"), 2)
    actual = to_multiset(
        trips.agg(F.count("*"), F.sum("step_ms") / 60_000, km).drop("trip_ms")
    )
    assert actual == to_multiset(
        [
            (1, 278, 280, 27.9),
            (2, 10, 10, 0.9),
            (2, 11, 11, 1.0),
            (2, 10, 10, 0.9),
            (3, 19, 20, 1.9),
        ]
    )


def test_trip_segmentation_shuffles_block_interior_rows_three_times(spark):
    rows = [
        row
        for vehicle in range(5)
        for row in build_northbound_reports(vehicle, range(100))
    ]
    _, shuffled_count = count_scanned_and_shuffled_rows(
        spark, lambda: assign_trips(clean_positions(table(spark, "bus_status", rows)))
    )
    assert shuffled_count < 3.5 * len(rows)


def test_gps_outlier_is_dropped_without_splitting_trip(spark, line_tables):
    status_df = read_table(spark, line_tables, "bus_status").filter("id = 1")
    trips_df = assign_trips(clean_positions(status_df)).groupBy("trip_ms").count()
    assert to_multiset(trips_df, "count") == {(status_df.count() - 1,): 1}


def test_every_live_vehicle_gets_upcoming_stop_etas_or_reason_code(spark, line_tables):
    actual = (
        bus_arrival_prediction(spark, line_tables).orderBy("id", "stop_no").collect()
    )
    expected_etas = [
        (
            vehicle,
            status,
            stop_no,
            pytest.approx(start_s + arrival_s - elapsed_s, abs=45),
        )
        for vehicle, elapsed_s in LIVE_SECONDS.items()
        for status, start_s in [
            ("on_trip", 0) if elapsed_s < ARRIVALS_S[-1] else ("return_trip", TRIP_S)
        ]
        for stop_no, arrival_s in enumerate(ARRIVALS_S, start=1)
        if start_s + arrival_s > elapsed_s
    ]
    expected_reasons = [
        (vehicle, reason, None, None)
        for vehicle, reason in UNPREDICTABLE_REASONS.items()
    ]
    assert [
        (row.id, row.status, row.stop_no, row.eta_seconds) for row in actual
    ] == expected_etas + expected_reasons
    for row in actual[: len(expected_etas)]:
        km = (
            STOPS_KM[row.stop_no - 1]
            if row.stop_direction_id == "north"
            else 2 * LEG_KM - STOPS_KM[row.stop_no - 1]
        )
        assert (
            distance_km({"lat": row.stop_lat, "lon": row.stop_lon}, position(km)) < 0.03
        )


def test_arrival_model_beats_constant_speed_baseline_on_holdout(
    spark, medium_tables, tmp_path
):
    status_df = read_table(spark, medium_tables, "bus_status")
    is_train = F.col("event_time") < TEST_FROM.timestamp() * 1000
    model = ArrivalModel.fit(status_df.filter(is_train))
    predictions_df = model.predict(
        model.match(clean_positions(status_df.filter(~is_train)))
    )
    predictions_df.write.parquet(f"{tmp_path}/predictions")
    errors_sql = f"""
        WITH sightings AS (
            SELECT eta_seconds, distance_km, min((s.event_time - p.event_time) / 1000 - s.secs_since_report) AS seconds
            FROM '{tmp_path}/predictions/*.parquet' p
            JOIN bus_status s ON s.id = p.id AND lower(s.direction_id) = p.direction_id
            WHERE s.event_time - p.event_time BETWEEN 1 AND 3600000 AND s.secs_since_report <= 120
              AND abs(s.lat - stop_lat) < 0.0005 AND abs(s.lon - stop_lon) < 0.0007
            GROUP BY p.id, p.event_time, stop_no, eta_seconds, distance_km)
        SELECT count(*) AS cases, median(abs(eta_seconds - seconds)) AS model,
               median(abs(distance_km * (SELECT median(seconds / distance_km) FROM sightings) - seconds)) AS constant
        FROM sightings"""
    (error_stats,) = run_sql(errors_sql, medium_tables).to_pylist()
    assert (
        error_stats["cases"] > 1000 and error_stats["model"] < error_stats["constant"]
    ), error_stats


def test_speed_model_beats_mean_baseline_on_holdout(spark, medium_tables):
    moving_reports_sql = f"""
        SELECT record_id, route_id, kph FROM bus_status
        WHERE event_time > 0 AND kph BETWEEN 1 AND 120 AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat, lon) <> (0, 0)
          AND (event_time >= {TEST_FROM.timestamp() * 1000}) = """
    actual = bus_speed_model(spark, medium_tables).toArrow()
    assert_same_rows(
        actual.drop_columns("predicted_kph"),
        run_sql(moving_reports_sql + "true", medium_tables),
    )

    def rmse(prediction):
        return np.sqrt(((prediction - actual["kph"].to_numpy()) ** 2).mean())

    train_mean = (
        run_sql(moving_reports_sql + "false", medium_tables)["kph"].to_numpy().mean()
    )
    assert rmse(actual["predicted_kph"].to_numpy()) <= 0.85 * rmse(train_mean)


def test_unseen_routes_fall_back_to_mean_and_target_does_not_leak(spark):
    train_rows = [
        report(i, kph=kph, event_time=MORNING_MS - 1)
        for i, kph in enumerate([20, 40, 0, 255])
    ]
    holdout_rows = [
        report(10, kph=1),
        report(11, kph=120),
        report(12, route_id=9, direction_id=None, lat=-5.0),
    ]
    result_df = predict_holdout_speeds(
        table(spark, "bus_status", train_rows + holdout_rows), MORNING
    )
    assert result_df.agg(
        F.count("*"), F.min("predicted_kph"), F.max("predicted_kph")
    ).first() == (3, 30, 30)
