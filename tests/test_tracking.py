"""Tests for initial load cost and record ID assignment in the end-to-end bus tracking pipeline."""

import pytest
from pyspark.errors import StreamingQueryException

from sparkmart.sinks.incremental import AggregateTable
from sparkmart.streaming.tracking import TrackingTables, bus_tracking_run
from tests.builders import (
    to_multiset,
    make_poll,
    report,
    make_vehicle_record,
    write_table,
)
from tests.plans import count_scanned_and_shuffled_rows


@pytest.fixture
def track(spark, tmp_path):
    """Provide a function that writes polls, runs the pipeline and returns the poll position and ID of every ingested row."""

    def run_pipeline(*polls):
        for poll in polls:
            write_table(
                tmp_path / "bus_polls.parquet",
                "bus_polls",
                [poll],
                str(poll["poll_id"]),
            )
        return to_multiset(
            bus_tracking_run(spark, str(tmp_path), f"{tmp_path}/job"),
            "poll_id",
            "element_no",
            "record_id",
        )

    return run_pipeline


def test_initial_rows_are_scanned_only_for_initial_load(spark, tmp_path, track):
    initial_count, results = 5000, []
    write_table(tmp_path, "bus_status", map(report, range(initial_count)))
    scanned, shuffled = count_scanned_and_shuffled_rows(
        spark, lambda: results.append(track(make_poll(1, [make_vehicle_record()])))
    )
    # Range partitioning takes two scans: one to find the boundaries and one to write the partitions.
    assert scanned < 2.1 * initial_count and shuffled < 1.1 * initial_count
    assert results == [{(1, 0, initial_count): 1}]


@pytest.mark.parametrize(
    ("ids", "next_id"), [([], 1), ([None], 1), ([-3, None, -7, -3], -2)]
)
def test_id_sequence_handles_empty_null_and_duplicate_initial_ids(
    tmp_path, track, ids, next_id
):
    write_table(
        tmp_path,
        "bus_status",
        [report(record_id, route_id=i or None) for i, record_id in enumerate(ids)],
    )
    assert track(make_poll(1, None, status_code=500)) == {}
    assert track(make_poll(2, [make_vehicle_record()] * 2)) == to_multiset(
        [(2, 0, next_id), (2, 1, next_id + 1)]
    )


def test_ids_stay_unique_when_job_fails_before_saving_last_id(
    spark, tmp_path, track, monkeypatch
):
    original_write = AggregateTable.write

    def write_or_fail(table, *args, **kwargs):
        return (
            1 / 0
            if table.next_number() == failing_commit
            else original_write(table, *args, **kwargs)
        )

    write_table(tmp_path, "bus_status", [report(40)])
    write_table(
        tmp_path / "bus_polls.parquet",
        "bus_polls",
        [make_poll(1, [make_vehicle_record()] * 2)],
    )
    for failing_commit, expected_error in (
        (1, ZeroDivisionError),
        (2, StreamingQueryException),
    ):
        with monkeypatch.context() as patch, pytest.raises(expected_error):
            patch.setattr(AggregateTable, "write", write_or_fail)
            track()

    expected = to_multiset([(1, 0, 41), (1, 1, 42), (2, 0, 43)])
    assert track(make_poll(2, [make_vehicle_record()])) == expected
    TrackingTables(spark, f"{tmp_path}/job").status.compact()
    assert track() == expected
