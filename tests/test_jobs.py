import csv
import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from sparkmart import files
from sparkmart.jobs.daily_run import RunFolders, run_retail_day
from sparkmart.jobs.export import export_snapshots, restore_tables
from sparkmart.jobs.gate import FeedsMissingError, run_readiness_check
from sparkmart.jobs.load import load_named_file, load_warehouse, get_request_log
from sparkmart.jobs.metrics import METRIC_FEEDS, export_sorted_groups, run_metrics_job
from sparkmart.jobs.refresh import (
    refresh_weekly_sales,
    weekly_sales,
    get_weekly_sales_table,
)
from sparkmart.jobs.upsert import upsert_batch
from sparkmart.schemas import FEEDS
from sparkmart.sinks.dated import DatedTable
from sparkmart.sinks.status_tables import status_by_route_table, with_null_log_position
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.tables import read_retail, read_table
from tests.builders import (
    DAY,
    to_multiset,
    to_csv_line,
    envelope,
    feed_lines,
    header,
    messages,
    report,
    sale,
    stock,
    table,
)
from tests.plans import checking_writes, get_physical_plan

YESTERDAY = DAY - timedelta(days=1)
TOMORROW = DAY + timedelta(days=1)


@pytest.fixture
def tables(spark):
    rows_by_feed = {
        "sales": [sale(trans_dt=day) for day in (YESTERDAY, DAY, TOMORROW, None)],
        "inventory": [stock(cal_dt=day) for day in (YESTERDAY, DAY, TOMORROW)],
        "calendar": [
            {"cal_dt": day, "wk_num": 30} for day in (YESTERDAY, DAY, TOMORROW)
        ],
        "product": [{"prod_key": 1, "prod_name": 'two\nlines, "quoted"'}],
        "store": [],
    }
    return {feed: table(spark, f"retail_{feed}", rows_by_feed[feed]) for feed in FEEDS}


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_aborted_file_leaves_table_unchanged(spark, tmp_path):
    def make_sales_lines(day, *lines):
        return feed_lines(f"sales_{day}.csv", header("sales"), *lines)

    warehouse = Warehouse(spark, str(tmp_path))
    line = to_csv_line("sales", sale())
    valid_files = make_sales_lines(YESTERDAY, line) + make_sales_lines(DAY, line, line)
    malformed_file = make_sales_lines(TOMORROW, line, line, line, "")
    load_report_df = load_warehouse(
        table(spark, "feed_lines", valid_files + malformed_file), warehouse
    )
    assert to_multiset(
        load_report_df, "status", "rows_loaded", "first_bad_line", "is_current"
    ) == to_multiset(
        [
            ("loaded", 1, None, False),
            ("loaded", 2, None, True),
            ("aborted", 0, 5, False),
        ]
    )

    load_warehouse(table(spark, "feed_lines", malformed_file), warehouse)
    assert to_multiset(warehouse.read("sales")) == to_multiset(
        table(spark, "retail_sales", [sale()] * 2)
    )
    assert warehouse.sql("SELECT * FROM store").count() == 0


def test_load_parses_each_feed_once(spark, tmp_path, small_tables):
    plans = []
    with checking_writes(lambda df: plans.append(get_physical_plan(df))):
        load_warehouse(
            read_table(spark, small_tables, "feed_lines"),
            Warehouse(spark, str(tmp_path)),
        )
    assert sum(plan.count("feed_lines.parquet") for plan in plans) == len(FEEDS)


def test_load_named_file_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    line = to_csv_line("sales", sale())
    warehouse = Warehouse(spark, str(tmp_path))
    original_move = files.move
    contents = {
        "Extra": [line] * 9,
        "more.txt": [line],
        "blank line": [line, ""],
        "no data": [],
    }
    lines_df = table(
        spark,
        "feed_lines",
        (row for name in contents for row in feed_lines(name, "head", *contents[name])),
    )

    def interrupt_after_first_part(spark, path, target):
        original_move(spark, path, target)
        if "/part-" in target:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move", interrupt_after_first_part)
        load_named_file(lines_df, "Extra", warehouse, "sales")
    expected = [
        ("extra", "absent"),
        ("Extra", "already_loaded"),
        ("blank line", "aborted"),
        ("no data", "loaded"),
    ]
    expected += [("more.txt", "loaded"), ("more.txt", "already_loaded")]
    assert [
        (name, load_named_file(lines_df, name, warehouse, "sales"))
        for name, _ in expected
    ] == expected
    assert to_multiset(
        get_request_log(warehouse).read(), "file_name", "status"
    ) == to_multiset(expected)
    assert to_multiset(warehouse.read("sales")) == to_multiset(
        table(spark, "retail_sales", [sale()] * 10)
    )


def test_malformed_export_does_not_overwrite_table(spark, tmp_path, tables):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.create_or_replace("sales", tables["sales"])
    (tmp_path / "sales.csv").write_text(f"{header('sales')}\n1,2,three\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        restore_tables(warehouse, {"sales": str(tmp_path / "sales.csv")})
    assert to_multiset(warehouse.read("sales")) == to_multiset(tables["sales"])


def test_export_report_matches_csv_record_counts(tmp_path, tables):
    def count_records(file_name):
        (part_file,) = list_part_files(tmp_path / file_name)
        with part_file.open(newline="") as csv_file:
            return len(list(csv.DictReader(csv_file)))

    actual = export_snapshots(tables, DAY, str(tmp_path)).orderBy("export_no").collect()
    expected = {"inventory": 2, "sales": 2, "store": 0, "product": 1, "calendar": 3}
    assert [(row.feed, row.rows_unloaded) for row in actual] == list(expected.items())
    assert [count_records(row.file_name) for row in actual] == list(expected.values())


def test_readiness_check_records_each_decision_once(spark, tmp_path):
    objects = [("ready", f"{feed}_{DAY}.csv") for feed in FEEDS] + [
        ("ready", f"sales_{TOMORROW}.csv")
    ]
    objects += [
        ("late", f"{feed}_{DAY}.csv")
        for feed in ("calendar", "product", "sales", "STORE")
    ]
    listing_df = table(
        spark,
        "landing_objects",
        [{"bucket_name": bucket, "object_key": key} for bucket, key in objects],
    )
    for _ in range(2):
        run_readiness_check(listing_df, TOMORROW, str(tmp_path))

    outbox = tmp_path / f"date={TOMORROW}"
    (request,), (alert,) = (
        pq.read_table(outbox / f"action={action}").to_pylist()
        for action in ("trigger", "alert")
    )
    assert (
        json.loads(request["payload"])["conf"]["sales"] == f"ready/sales_{TOMORROW}.csv"
    )
    assert (alert["bucket_name"], alert["missing"]) == (
        "late",
        f"inventory_{DAY}.csv,store_{DAY}.csv",
    )


def test_metrics_job_quarantines_malformed_lines_and_prints_preview(
    spark, tmp_path, messy_tables, capsys
):
    lines_df = read_table(spark, messy_tables, "feed_lines")
    metrics_df = run_metrics_job(
        lines_df, f" {DAY} ", str(tmp_path / "metrics"), str(tmp_path / "staging")
    )
    assert "only showing top 20 rows" in capsys.readouterr().out
    assert (
        pq.read_table(tmp_path / f"metrics/date={DAY}").num_rows
        == metrics_df.count()
        > 20
    )
    quarantined = pq.read_table(
        tmp_path / f"staging/sales/date={DAY}/lines=quarantined"
    )
    assert {"", header("sales"), "1,2"} <= set(quarantined["raw_line"].to_pylist())


def test_daily_run_alerts_on_missing_file_and_can_be_rerun(spark, tmp_path, tables):
    folders = RunFolders.under(str(tmp_path))
    with pytest.raises(FeedsMissingError, match=f"store_{DAY}.csv"):
        run_retail_day(
            {feed: df for feed, df in tables.items() if feed != "store"}, DAY, folders
        )
    assert to_multiset(DatedTable(spark, folders.outbox).read(), "action") == {
        ("alert",): 1
    }
    assert not Path(folders.metrics).exists()

    assert to_multiset(run_retail_day(tables, DAY, folders), "sum_sales_amt") == {
        (Decimal(20),): 1
    }
    assert to_multiset(DatedTable(spark, folders.outbox).read(), "action") == {
        ("trigger",): 1
    }


def test_backfill_run_uses_its_own_files_and_preserves_later_partitions(
    spark, tmp_path, tables
):
    folders = RunFolders.under(str(tmp_path))
    run_retail_day(tables, DAY, folders)
    later_files = list_part_files(tmp_path)

    run_retail_day(tables, YESTERDAY, folders)
    assert later_files < list_part_files(tmp_path)
    assert to_multiset(
        DatedTable(spark, folders.metrics).read(), "date", "sum_sales_amt"
    ) == to_multiset([(YESTERDAY, 10), (DAY, 20)])


def test_sorted_export_is_globally_ordered_across_part_files(
    spark, tmp_path, small_tables, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    exported_df = export_sorted_groups(
        *read_retail(spark, small_tables, *METRIC_FEEDS), str(tmp_path)
    )
    part_files = sorted(list_part_files(tmp_path))
    assert len(part_files) > 1
    row_numbers = [
        row_no
        for part in part_files
        for row_no in pq.read_table(part)["row_no"].to_pylist()
    ]
    assert row_numbers == list(range(1, exported_df.count() + 1))


def test_refresh_writes_only_changed_rows(spark, tmp_path):
    old_df = table(spark, "retail_sales", [sale(prod_key=key) for key in (1, 2, 3)])
    new_df = table(
        spark,
        "retail_sales",
        [sale(prod_key=1), sale(prod_key=2, sales_amt=11), sale(prod_key=4)],
    )
    weekly_table = get_weekly_sales_table(spark, str(tmp_path))
    refresh_weekly_sales(weekly_table, old_df)
    changes = to_multiset(
        refresh_weekly_sales(weekly_table, new_df), "prod_key", "change_type"
    )
    assert changes == to_multiset(
        [(1, "unchanged"), (2, "updated"), (3, "deleted"), (4, "inserted")]
    )
    assert to_multiset(weekly_table.read()) == to_multiset(weekly_sales(new_df))

    part_files = list_part_files(tmp_path)
    assert sum(pq.read_metadata(part).num_rows for part in part_files) == 6
    assert to_multiset(refresh_weekly_sales(weekly_table, new_df), "change_type") == {
        ("unchanged",): 3
    }
    assert list_part_files(tmp_path) == part_files


def test_upsert_writes_only_affected_route_partitions(spark, tmp_path):
    status_table = status_by_route_table(spark, str(tmp_path))
    rows = [report(1, event_time=5), report(2, event_time=5), report(3, route_id=2)]
    status_table.write(with_null_log_position(table(spark, "bus_status", rows)))
    files_before = list_part_files(tmp_path)

    after_images = [
        report(1, event_time=4, kph=1),
        report(2, event_time=5, kph=2),
        report(3, kph=3),
        report(3, kph=4),
    ]
    changes = messages(
        *(envelope("u", image) for image in after_images), envelope("d", before=rows[2])
    )
    result_df = upsert_batch(status_table, table(spark, "bus_changes", changes))
    assert to_multiset(result_df) == to_multiset(
        [(1, 2, 4, 1, 1, 1, 3, 26), (2, 1, 0, 0, 0, 0, 1, 20)]
    )
    assert files_before < list_part_files(tmp_path)
    assert {part.parent.name for part in list_part_files(tmp_path) - files_before} == {
        "route_id=1"
    }
