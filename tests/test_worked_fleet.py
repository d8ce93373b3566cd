"""Test fleet queries against hand-computed results on small inputs covering ties, nulls and boundary values.

The malformed messages and responses are synthetic test data.
"""

from datetime import timedelta

import pytest

from tests.builders import MORNING, MORNING_MS, envelope, messages, make_poll, report
from tests.worked import Case, check_cases


def to_epoch_ms(offset_seconds: float) -> int:
    return MORNING_MS + round(offset_seconds * 1000)


def reports(columns: str, *rows: tuple) -> list[dict]:
    """Build a report per row of (seconds after ``MORNING``, values for ``columns``). Record IDs follow row order."""
    return [
        report(i, event_time=to_epoch_ms(row[0]), **dict(zip(columns.split(), row[1:])))
        for i, row in enumerate(rows)
    ]


def standing(*locations: tuple[int, float, int]) -> list[dict]:
    """Build stationary vehicle reports from (route ID, latitude, report count) tuples."""
    return reports(
        "kph route_id lat",
        *(
            (0, 0, route_id, lat)
            for route_id, lat, count in locations
            for _ in range(count)
        ),
    )


def build_cdc_schema(*fields: tuple[str, str]) -> dict:
    after_fields = [
        {"field": name, "type": field_type, "optional": True}
        for name, field_type in fields
    ]
    return {
        "schema": {
            "fields": [
                {"field": "before", "fields": []},
                {"field": "after", "fields": after_fields},
            ]
        }
    }


CASES = {
    "vehicle_trips": Case(
        "trip_no direction_id start_ms end_ms report_count mean_kph",
        [
            (1, "up", to_epoch_ms(0), to_epoch_ms(600), 2, 60),
            (2, "up", to_epoch_ms(1200.001), to_epoch_ms(1200.001), 1, None),
        ]
        + [(3, "down", to_epoch_ms(1300), to_epoch_ms(1300), 1, 5)],
        bus_status=reports(
            "direction_id kph",
            *[
                (0, "up", 0),
                (5, None, 9),
                (600, "x", 9),
                (600, "UP", 120),
                (1200.001, "up", 121),
                (1300, "down", 5),
            ],
        ),
    ),
    "vehicle_dwells": Case(
        "start_ms end_ms route_id report_count lat",
        [(to_epoch_ms(0), to_epoch_ms(240), 4, 2, 45.5)],
        bus_status=reports(
            "kph lat route_id",
            (0, 0, 45.0, 4),
            (9, 30, 91.0, 4),
            (240, 0, 46.0, 5),
            (250, -1),
            (260, 0),
            (499.999, 0),
        ),
    ),
    "device_health_report": Case(
        "row_count no_time bad_position bad_speed bad_heading stale clean_share repeated",
        [(4, 1, 1, 1, 1, 1, 0.25, 2)],
        bus_status=[
            report(1, kph=120, heading=None, secs_since_report=120, lat=0.0),
            report(2, kph=121, heading=360),
            report(3, lat=0.0, lon=0.0, secs_since_report=121),
            report(4, event_time=0),
        ],
    ),
    "bus_bunching": Case(
        "id nearest_id nearest_m",
        [(5, 2, 111.194927), (3, 2, 0), (2, 3, 0)],
        bus_status=reports(
            "id lat direction_id",
            *[
                (0, 5, 45.001),
                (60, 3, 45.0, "NORTH"),
                (60, 2),
                (120.001, 4),
                (60, 6, 45.0, None),
                (60, 7, 44.9973),
            ],
        ),
    ),
    "route_headways": Case(
        "direction_id departures mean_headway_s median_headway_s max_headway_s expected_wait_s",
        [("back", 3, 150, 150, 300, 150)],
        bus_status=reports(
            "id direction_id",
            *[(0, vehicle_id, "out") for vehicle_id in range(4)],
            *[(300, 0, "back"), (300, 1, "BACK"), (600, 2, "back"), (601, 3, "back")],
        ),
    ),
    "congestion_grid": Case(
        "cell_y hour_of_day report_count vehicles mean_kph stopped_share free_flow_kph speed_ratio",
        [(-1, 6, 2, 1, 10, 0.5, 40, 0.25), (-1, 7, 1, 1, 40, 0, 40, 1)],
        bus_status=[
            row | {"lat": -0.005}
            for row in reports(
                "kph secs_since_report", (0, 0), (1, 20), (2, 99, 121), (3600, 40)
            )
        ],
    ),
    "leading_vehicle_chains": Case(
        "id head_id hops chain_size is_circular",
        [(1, 1, 0, 3, False), (2, 1, 1, 3, False), (3, 1, 2, 3, False)]
        + [(4, None, None, None, True), (5, None, None, None, True)],
        bus_status=reports(
            "id leading_vehicle_id",
            (0, 1, 99),
            (0, 2, 1),
            (0, 3, 3),
            (0, 3, 2),
            (-9, 3, 4),
            (0, 4, 4),
            (0, 5, 4),
        ),
    ),
    "stop_clusters": Case(
        "cell_y cell_count report_count routes lat",
        [(90000, 2, 6, 2, 45.00035), (90003, 1, 4, 1, 45.0016)],
        bus_status=standing(
            (1, 45.0001, 3), (2, 45.0006, 3), (1, 45.0011, 2), (1, 45.0016, 4)
        ),
    ),
    "route_transfers": Case(
        "from_route to_route transfers",
        [(1, 2, 1), (2, 1, 1), (2, 3, 1), (3, 2, 1), (1, 3, 2), (3, 1, 2)],
        bus_status=standing(
            (1, 45.001, 3),
            (2, 45.001, 3),
            (2, 46.001, 3),
            (3, 46.001, 3),
            (4, 46.001, 2),
        ),
    ),
    "stop_passing_times": Case(
        "record_id stop_seq passed_ms",
        [(2, 1, to_epoch_ms(300)), (2, 2, to_epoch_ms(600)), (4, 4, to_epoch_ms(1251))],
        bus_stops=[
            {
                "stop_id": -seq,
                "route_id": 1,
                "direction_id": "north",
                "stop_seq": seq,
                "lat": seq / 128,
                "lon": 9.0,
            }
            for seq in range(6)
        ],
        bus_status=reports(
            "lat lon",
            (0, 0.0),
            (100, 1 / 128, 9.001),
            (600, 2 / 128),
            (1201, 3.5 / 128),
            (1301, 4.5 / 128, 9.0008),
        ),
    ),
    "stream_route_speed": Case(
        "report_count stopped_count mean_kph max_kph",
        [(1, 1, 0, 0), *[(2, 1, 15, 30)] * 4, (1, 0, 30, 30)],
        bus_status=reports("kph", (119.999, 0), (120, 30), (120, 121)),
    ),
    "stream_vehicle_sessions": Case(
        "start_ms end_ms report_count first_route_id stale_count",
        [
            (to_epoch_ms(0), to_epoch_ms(600), 3, 8, 1),
            (to_epoch_ms(1200.001), to_epoch_ms(1200.001), 1, 1, 0),
        ],
        bus_status=reports(
            "route_id secs_since_report", (0, 8, 120), (0, 2, 121), (600,), (1200.001,)
        ),
    ),
    "stream_speeding_alerts": Case(
        "record_id kph suppressed",
        [(1, 51, 2), (4, 120, 0)],
        bus_status=reports(
            "kph", (-5, 50), (0, 51), (0, 99), (599.999, 70), (600, 120), (700, 121)
        ),
    ),
    "cdc_lateness_report": Case(
        "band message_count max_lateness_ms mean_lateness_ms",
        [
            ("on_time", 2, 0, 0),
            ("up_to_2m", 1, 120_000, 120_000),
            ("up_to_1h", 2, 3_600_000, 1_860_000.5),
        ],
        bus_changes=messages(
            *(
                envelope("c", report(1, event_time=to_epoch_ms(s)))
                for s in (0, -120, -120.001, -3600, 0)
            ),
            "{",
        ),
    ),
    "cdc_record_history": Case(
        "version_no op kph valid_from_ms valid_to_ms is_current",
        [
            (1, "c", 1, 10, 20, False),
            (2, "d", None, 20, 30, False),
            (3, "r", 3, 30, None, True),
        ],
        bus_changes=messages(
            envelope("r", report(1, kph=3), file="log.000002", ts_ms=30),
            envelope("c", report(1, kph=1), pos=None, ts_ms=10),
            envelope("c", report(1, kph=2), pos=None, ts_ms=11),
            envelope("d", before=report(1), pos=9, ts_ms=20),
        ),
    ),
    "cdc_mirror_with_deletes": Case(
        "record_id route_id",
        [(1, 1), (3, 7)],
        bus_status=[report(1), report(2), report(3)],
        bus_changes=messages(
            envelope("d", before=report(2), pos=5),
            envelope("u", report(2)),
            envelope("u", report(3, route_id=7, event_time=1)),
        ),
    ),
    "cdc_table_as_of": Case(
        "record_id",
        [(0,), (1,)],
        bus_changes=messages(
            *(
                envelope("c", report(pos), pos=pos, ts_ms=ts_ms)
                for pos, ts_ms in enumerate(
                    [None, to_epoch_ms(3600), None, to_epoch_ms(3601)]
                )
            )
        ),
    ),
    "bus_cdc_upsert": Case(
        "route_id kph",
        [(1, 2), (2, 4)],
        bus_changes=messages(
            envelope("u", report(1, kph=2), pos=2),
            envelope("c", report(1, kph=1), pos=1),
            envelope("u", report(1, kph=3, event_time=None), pos=3),
            envelope("?", report(1, kph=4, route_id=2)),
            envelope("d", before=report(1), pos=9),
        ),
    ),
    "stream_vehicle_latest": Case(
        "id record_id",
        [(1, 0)],
        bus_changes=messages(
            *(
                envelope("c", row)
                for row in reports("lat", (5, 90.0), (4, 45.0), (6, 90.1))
            )
        ),
    ),
    "stream_cdc_dedup": Case(
        "op record_id commit_ms",
        [("c", 1, None), ("d", 2, MORNING_MS), ("u", None, MORNING_MS)],
        bus_changes=messages(
            *[
                envelope("c", report(1), ts_ms=None),
                envelope("d", before=report(2)),
                envelope("u"),
            ]
            * 2,
            envelope("c", pos=None),
        ),
    ),
    "cdc_message_routing": Case(
        "outcome value_bytes",
        [
            ("tombstone", None),
            ("malformed", 0),
            ("no_payload", 8),
            ("delete", 22),
            ("no_key", 14),
        ],
        bus_changes=messages(
            None, "", '{"é":1}', '{"payload":{"op":"d"}}', '{"payload":{}}'
        ),
    ),
    "cdc_stream_parse": Case(
        "op record_id kph unix_millis(event_ts)",
        [("c", 1, None, MORNING_MS), ("d", None, None, None), (None, None, None, None)],
        bus_changes=messages(
            envelope("c", report(1, kph="20")), envelope("d", before=report(1)), "{"
        ),
    ),
    "cdc_declared_schema": Case(
        "field_no field_name column_type message_count",
        [(1, "Kph", "smallint", 2), (2, "photo", None, 1)],
        bus_changes=messages(
            build_cdc_schema(("Kph", "int16")),
            build_cdc_schema(("Kph", "int16"), ("photo", "bytes")),
            "{}",
        ),
    ),
    "cdc_schema_inferred": Case(
        "field_path non_null_count full_type sample_type",
        [
            ("op", 2, "string", "string"),
            ("after.a", 2, "double", "bigint"),
            ("after.b", 1, "boolean", "string"),
        ]
        + [("after.c", 1, "bigint", None)],
        bus_changes=messages(
            {"payload": {"op": "u", "after": {"a": 1.0, "b": True, "c": 2}}},
            {"payload": {"op": "c", "after": {"a": 1, "b": None}}},
        ),
    ),
    "poll_outcomes": Case(
        "polls no_response retry no_retry converted unreadable records",
        [(6, 1, 1, 1, 2, 1, 3), (1, 0, 0, 0, 1, 0, 0)],
        bus_polls=[
            make_poll(poll_id, [None, 1], status_code=code)
            for poll_id, code in enumerate([None, 599, 300, 299])
        ]
        + [
            make_poll(5, {}),
            make_poll(6, "[1"),
            make_poll(7, [], fetched_at=MORNING + timedelta(hours=1)),
        ],
    ),
    "poll_field_conformance": Case(
        "field_name column_name record_count null_count poll_count",
        [("ROUTE_ID", "route_id", 3, 1, 2), ("extra", None, 1, 0, 1)],
        bus_polls=[
            make_poll(1, [{"ROUTE_ID": 1}, {"ROUTE_ID": None}, 3]),
            make_poll(2, {"ROUTE_ID": 1, "extra": {"kph": 1}}),
        ]
        + [make_poll(3, {"kph": 1}, status_code=404)],
    ),
}


@pytest.fixture(scope="module")
def fleet_cases(request, spark, tmp_path_factory):
    yield from check_cases(request, spark, CASES, tmp_path_factory.mktemp("fleet"))


@pytest.mark.parametrize("case", CASES)
def test_query_returns_expected_rows(fleet_cases, case):
    fleet_cases[case].result()
