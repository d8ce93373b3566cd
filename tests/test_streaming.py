"""Streaming results match batch results for any arrival order, including when a crash replays a micro-batch."""

import json
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.catalog import ready_made_queries
from sparkmart.plans.changes.envelope_schemas import cdc_declared_schema
from sparkmart.schemas import BUS_CHANGES, BUS_STATUS, TABLES
from sparkmart.sinks import incremental
from sparkmart.sources.tables import read_table, stream_files
from sparkmart.streaming import tracking
from sparkmart.streaming.poll_ingest import bus_poll_ingest, failure_log_table
from sparkmart.streaming.runner import Run, skip_backlog
from sparkmart.streaming.sales import approx_frequent_products
from sparkmart.streaming.tracking import TrackingTables, bus_tracking_run, run_tracking
from sparkmart.streaming.upsert import UpsertTables, start_upsert
from tests.builders import (
    to_multiset,
    envelope,
    messages,
    make_poll,
    report,
    table,
    make_vehicle_record,
    write_table,
)
from tests.comparison import assert_matches_definition
from tests.prefetch import prefetch

NUM_BATCHES = 3

STREAMED_TABLES = {
    "stream_speeding_alerts": ["bus_status"],
    "stream_vehicle_sessions": ["bus_status"],
    "stream_route_speed": ["bus_status"],
    "bus_cdc_upsert": ["bus_changes"],
    "cdc_mirror_with_deletes": ["bus_changes"],
    "cdc_stream_parse": ["bus_changes"],
    "cdc_message_routing": ["bus_changes"],
    "stream_cdc_dedup": ["bus_changes"],
    "stream_vehicle_latest": ["bus_changes"],
    "bus_poll_ingest": ["bus_polls"],
    "stream_feed_ready": ["landing_objects"],
    "stream_low_stock_sales": ["retail_sales", "retail_inventory"],
    "stream_weekly_sales": ["retail_sales"],
}


def run_in_batches(
    spark: SparkSession,
    query: Callable,
    streamed_tables: list[str],
    source_dir: str,
    root: Path,
) -> DataFrame:
    """Write ``streamed_tables`` in randomized batches, run the query after each, and force one batch to replay."""
    data_dir, job_dir = root / "landed", root / "job"
    for batch_id in range(NUM_BATCHES):
        for name in streamed_tables if batch_id else TABLES:
            rows = pq.read_table(f"{source_dir}/{name}.parquet")
            if name in streamed_tables:
                rows = rows.take(
                    Random(1).sample(range(len(rows)), len(rows))[batch_id::NUM_BATCHES]
                )
            (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(rows, data_dir / f"{name}.parquet/{batch_id}.parquet")
        result_df = query(spark, str(data_dir), str(job_dir))
        if batch_id == 1:
            # Simulate a crash between the batch's writes and its checkpoint commit.
            for commit_file in ("1", ".1.crc"):
                (job_dir / "checkpoint/commits" / commit_file).unlink()
    return result_df


@pytest.fixture(scope="module")
def recoveries(request, spark, messy_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def check_recovery(session, name):
        query = ready_made_queries()[name]
        actual_df = run_in_batches(
            session, query, STREAMED_TABLES[name], messy_tables, root / name
        )
        assert_matches_definition(actual_df, name, messy_tables)

    with pytest.MonkeyPatch.context() as patch:
        # Lower the limit so the last batch also makes each table compact the previous two.
        patch.setattr(incremental, "MAX_LIVE_COMMITS", NUM_BATCHES - 1)
        yield from prefetch(request, spark, check_recovery)


def test_frequent_product_sketches_recover_after_crash(spark, messy_tables, tmp_path):
    actual_df = run_in_batches(
        spark, approx_frequent_products, ["retail_sales"], messy_tables, tmp_path
    )
    sales_keys_df = (
        read_table(spark, messy_tables, "retail_sales")
        .select("store_key", "prod_key")
        .dropna()
    )
    assert to_multiset(actual_df.drop("store_lines")) == to_multiset(
        sales_keys_df.groupBy("store_key", "prod_key").count()
    )


def test_backlog_is_skipped_only_on_first_start(spark, tmp_path):
    def write_message(offset, value):
        write_table(
            tmp_path / "topic",
            "bus_changes",
            messages(value, first_offset=offset),
            str(offset),
        )

    def run_upsert():
        job_dir = str(tmp_path)
        start_upsert(
            spark, f"{job_dir}/topic", job_dir, Run.under(job_dir), from_latest=True
        ).awaitTermination()

    # Synthetic payload that is not valid UTF-8.
    malformed_payload = b"\xff\x00junk"
    write_message(1, envelope("c", report(1)))
    run_upsert()
    write_message(2, envelope("c", report(2, route_id=7)))
    write_message(3, malformed_payload)
    run_upsert()

    tables = UpsertTables(spark, str(tmp_path))
    assert to_multiset(tables.status.read(), "route_id", "record_id") == {(7, 2): 1}
    expected_quarantine_df = table(
        spark, "bus_changes", messages(malformed_payload, first_offset=3)
    ).select("*", F.lit("malformed"))
    assert to_multiset(
        tables.quarantine.read(), *BUS_CHANGES.names, "outcome"
    ) == to_multiset(expected_quarantine_df)


def test_only_published_copy_is_partitioned_by_route(spark, tmp_path):
    def run_upsert(offset, *rows):
        values = (envelope("c", row) for row in rows)
        write_table(
            tmp_path / "topic",
            "bus_changes",
            messages(*values, first_offset=offset),
            str(offset),
        )
        existing_files = set(publish_dir.rglob("*.parquet"))
        start_upsert(
            spark,
            f"{job_dir}/topic",
            job_dir,
            Run.under(job_dir),
            publication=str(publish_dir),
        ).awaitTermination()
        return {
            path.parent.name
            for path in set(publish_dir.rglob("*.parquet")) - existing_files
        }

    job_dir = str(tmp_path)
    publish_dir = tmp_path / "published"
    assert (
        len(run_upsert(0, *(report(i, route_id=i // 2, kph=1) for i in range(20))))
        == 10
    )
    assert run_upsert(20, report(6, route_id=3, kph=2)) == {"route_id=3"}
    assert not list((tmp_path / "status").rglob("route_id=*"))
    expected = to_multiset((i // 2, i, 1 + (i == 6)) for i in range(20))
    for df in (
        spark.read.parquet(str(publish_dir)),
        UpsertTables(spark, job_dir).status.read(),
    ):
        assert to_multiset(df, "route_id", "record_id", "kph") == expected


def test_interrupted_backlog_skip_does_not_deliver_old_messages(
    spark, tmp_path, monkeypatch
):
    def write_message(offset):
        write_table(
            tmp_path / "topic",
            "bus_changes",
            messages("{}", first_offset=offset),
            str(offset),
        )

    def fail_after_first_batch(run, stream, name, handle):
        return original_start(
            run,
            stream,
            name,
            lambda batch_df, batch_token: 1 / batch_token.endswith("-0"),
        )

    for offset in range(3):
        write_message(offset)
    stream = stream_files(spark, f"{tmp_path}/topic", "bus_changes", 1)
    run = Run.under(str(tmp_path))
    original_start = Run.start
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Run, "start", fail_after_first_batch)
        skip_backlog(stream, run.checkpoint)

    skip_backlog(stream, run.checkpoint)
    write_message(3)
    consumed_offsets = []
    offsets_df = stream.select("msg_offset")
    run.start(
        offsets_df,
        "reader",
        lambda batch_df, batch_token: consumed_offsets.extend(batch_df.collect()),
    ).awaitTermination()
    assert consumed_offsets == [(3,)]


def test_restart_with_new_sample_field_evolves_schema(spark, tmp_path):
    def run_upsert(offset, **extra_fields):
        value = envelope("c", report(offset, occupancy=40 + offset))
        write_table(
            tmp_path / "topic",
            "bus_changes",
            messages(value, first_offset=offset),
            str(offset),
        )
        sample_path.write_text(json.dumps(envelope("c", report(0, **extra_fields))))
        start_upsert(
            spark,
            f"{job_dir}/topic",
            job_dir,
            Run.under(job_dir),
            sample=str(sample_path),
        ).awaitTermination()

    job_dir = str(tmp_path)
    sample_path = tmp_path / "sample.json"
    run_upsert(1)
    run_upsert(2, occupancy=0)
    assert to_multiset(
        UpsertTables(spark, job_dir).status.read(), "record_id", "occupancy"
    ) == to_multiset([(1, None), (2, 42)])
    with pytest.raises(ValueError, match="occupancy:bigint"):
        run_upsert(3, occupancy="full")


def test_tracking_processes_records_exactly_once_after_failures(
    spark, messy_tables, tmp_path, monkeypatch
):
    polls = pq.read_table(f"{messy_tables}/bus_polls.parquet")
    job_dir = f"{tmp_path}/job"
    pq.write_table(
        pq.read_table(f"{messy_tables}/bus_status.parquet"),
        tmp_path / "bus_status.parquet",
    )
    (tmp_path / "bus_polls.parquet").mkdir()
    for i, failing_step in enumerate(["create_messages", "start_upsert"]):
        pq.write_table(polls[i::2], tmp_path / f"bus_polls.parquet/{i}.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            (StreamingQueryException, ZeroDivisionError)
        ):
            patch.setattr(tracking, failing_step, lambda *args: 1 / 0)
            bus_tracking_run(spark, str(tmp_path), job_dir)

    inserted_df = bus_tracking_run(spark, str(tmp_path), job_dir)
    assert_matches_definition(
        inserted_df.drop("record_id"), "bus_poll_ingest", messy_tables
    )
    stored_df = TrackingTables(spark, job_dir).status.read()
    initial_df = read_table(spark, messy_tables, "bus_status")
    assert to_multiset(stored_df, *BUS_STATUS.names) == to_multiset(
        initial_df
    ) + to_multiset(inserted_df, *BUS_STATUS.names)
    assert max(to_multiset(stored_df, "record_id").values()) == 1

    spark.read.parquet(f"{job_dir}/messages/batch-*").write.parquet(
        f"{tmp_path}/bus_changes.parquet"
    )
    declared_fields = (
        cdc_declared_schema(spark, str(tmp_path)).orderBy("field_no").collect()
    )
    assert [row.column_type for row in declared_fields] == [
        field.dataType.simpleString() for field in BUS_STATUS
    ]
    assert {row.message_count for row in declared_fields} == {inserted_df.count()}


def test_long_running_tracking_ingests_new_polls_and_exits_when_either_stream_stops(
    spark, tmp_path
):
    session = spark.newSession()
    job_dir = str(tmp_path)
    (tmp_path / "polls").mkdir()
    write_table(tmp_path, "bus_polls", [make_poll(1, [make_vehicle_record()])])
    paths = f"{job_dir}/polls", f"{job_dir}/messages", job_dir

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        run = Run(f"{job_dir}/checkpoint", every="200 milliseconds")
        future = pool.submit(
            run_tracking, table(session, "bus_status", []), *paths, run
        )
        try:
            wait_until(lambda: len(session.streams.active) == 2)
            (tmp_path / "bus_polls.parquet").rename(tmp_path / "polls/1.parquet")
            wait_until(lambda: TrackingTables(session, job_dir).status.read().count())
        finally:
            for query in session.streams.active[:1]:
                query.stop()
    assert (
        to_multiset(future.result().gained_rows(), "record_id", "id") == {(1, 7): 1}
        and not session.streams.active
    )


def test_failed_polls_and_rejected_records_are_logged(spark, tmp_path):
    write_table(
        tmp_path,
        "bus_polls",
        [
            make_poll(1, [make_vehicle_record(), make_vehicle_record(id=None)]),
            make_poll(2, [make_vehicle_record()], status_code=500),
        ],
    )
    assert to_multiset(
        bus_poll_ingest(spark, str(tmp_path), f"{tmp_path}/job"),
        "poll_id",
        "element_no",
    ) == {(1, 0): 1}
    assert to_multiset(
        failure_log_table(spark, f"{tmp_path}/job/failures").read()
    ) == to_multiset([(1, 1, "missing:id"), (2, None, "retry")])
