"""Tests that a single-row batch, on time or late, processes only the affected keys and days, not the full history."""

from datetime import timedelta

import pytest

from sparkmart.catalog import ready_made_queries
from sparkmart.functions.dates import DAY_MS, HOUR_MS, MINUTE_MS
from tests.builders import (
    DAY,
    MORNING_MS,
    to_multiset,
    envelope,
    messages,
    report,
    sale,
    stock,
    write_table,
)
from tests.comparison import assert_matches_definition
from tests.plans import count_scanned_and_shuffled_rows

DAYS, KEYS = 20, 300
MIDNIGHT_MS = MORNING_MS + 18 * HOUR_MS


def sales_and_stock(day, key, variant):
    event_date = DAY + timedelta(days=day)
    sale_row = sale(trans_dt=event_date, prod_key=key, sales_qty=1 + 9 * variant)
    return {
        "retail_sales": sale_row,
        "retail_inventory": stock(cal_dt=event_date, prod_key=key),
    }


def speeding_report(day, key, variant):
    event_time_ms = MORNING_MS + day * DAY_MS - variant * MINUTE_MS
    return {
        "bus_status": report(
            2 * (day * KEYS + key) + variant, id=key, kph=80, event_time=event_time_ms
        )
    }


def change(day, key, variant):
    return {
        "bus_changes": messages(
            envelope("c", report(key), file=f"log.{day:06d}", pos=key, row=variant)
        )[0]
    }


STREAMS = {
    "stream_low_stock_sales": sales_and_stock,
    "stream_vehicle_sessions": speeding_report,
    "stream_speeding_alerts": speeding_report,
    "stream_cdc_dedup": change,
}


@pytest.mark.parametrize("name", STREAMS)
def test_single_row_batch_processes_only_affected_keys_and_days(spark, tmp_path, name):
    def write_batch(batch_name, rows):
        for table in rows[0]:
            write_table(
                tmp_path / f"{table}.parquet",
                table,
                [row[table] for row in rows],
                batch_name,
            )

    def run_query():
        return ready_made_queries()[name](spark, str(tmp_path), f"{tmp_path}/job")

    write_batch(
        "history",
        [STREAMS[name](day, key, 0) for day in range(DAYS) for key in range(KEYS)],
    )
    run_query()
    for day in (DAYS - 1, 0):
        write_batch(f"one-on-{day}", [STREAMS[name](day, 7, 1)])
        scanned_rows, shuffled_rows = count_scanned_and_shuffled_rows(spark, run_query)
        assert 0 < scanned_rows < 4 * KEYS and shuffled_rows < KEYS / 4
    assert_matches_definition(run_query(), name, str(tmp_path))


def test_late_row_updates_sessions_and_alerts_across_day_boundaries(spark, tmp_path):
    def write_batch(batch_name, minutes):
        rows = [
            report(minute, kph=80, event_time=MIDNIGHT_MS + minute * MINUTE_MS)
            for minute in minutes
        ]
        write_table(tmp_path / "bus_status.parquet", "bus_status", rows, batch_name)

    # Speeding events occur every six minutes across two day boundaries, so an earlier first event shifts all later alerts.
    for batch_name, minutes in {
        "chain": range(-32, 1500, 6),
        "before": [-38],
        "within": [700],
    }.items():
        write_batch(batch_name, minutes)
        for name in ("stream_speeding_alerts", "stream_vehicle_sessions"):
            result_df = ready_made_queries()[name](
                spark, str(tmp_path), f"{tmp_path}/{name}"
            )
            assert_matches_definition(result_df, name, str(tmp_path))
    assert to_multiset(result_df, "start_ms") == {(MIDNIGHT_MS - 38 * MINUTE_MS,): 1}
