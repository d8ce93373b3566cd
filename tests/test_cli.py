"""End-to-end CLI tests that read and write real files."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from sparkmart import files
from sparkmart.cli import EXIT_FEEDS_MISSING, EXIT_FILE_ABORTED, main
from sparkmart.jobs.export import get_snapshot_as_of
from sparkmart.schemas import FEEDS
from sparkmart.sinks.status_tables import status_mirror_table
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.streaming.poll_ingest import embedded_database_url, status_table
from sparkmart.streaming.upsert import UpsertTables, read_mirror
from sparkmart.workspace import shared_folder
from tests.builders import (
    DAY,
    to_multiset,
    to_csv_line,
    envelope,
    header,
    messages,
    make_poll,
    report,
    sale,
    stock,
    make_vehicle_record,
    write_table,
)

TOMORROW = DAY + timedelta(days=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``--name@`` to ``--name=<tmp_path>/name``."""

    def run_command(command: str, *extra_args: str) -> int:
        args = [
            f"{arg[:-1]}={tmp_path / arg[2:-1]}" if arg.endswith("@") else arg
            for arg in command.split()
        ]
        return main([*args, *extra_args])

    return run_command


def test_gate_metrics_and_load_commands_process_landing_files(run, tmp_path, capsys):
    def write_feed_file(feed, *rows):
        lines = [header(feed), *(to_csv_line(feed, row) for row in rows)]
        (tmp_path / "landing" / f"{feed}_{DAY}.csv").write_text("\n".join(lines) + "\n")

    metrics_command = f"metrics --landing@ --outbox@ --staging@ --output@ --date {DAY}"
    assert run(metrics_command) == EXIT_FEEDS_MISSING
    assert not (tmp_path / "output").exists()

    (tmp_path / "landing").mkdir()
    rows_by_feed = {
        "sales": [sale(), sale()],
        "inventory": [stock()],
        "calendar": [{"cal_dt": DAY, "wk_num": 30}],
    }
    for feed in FEEDS:
        write_feed_file(feed, *rows_by_feed.get(feed, []))
    assert run(f"gate --landing@ --outbox@ --today {TOMORROW}") == 0
    assert (
        json.loads(capsys.readouterr().out)["conf"]["store"]
        == f"{tmp_path}/landing/store_{DAY}.csv"
    )

    assert run(metrics_command) == 0
    assert pq.read_table(tmp_path / f"output/date={DAY}")[
        "sum_sales_amt"
    ].to_pylist() == [20]

    assert run("load --landing@ --warehouse@") == 0
    assert (
        run(
            "sql --warehouse@ --save@",
            "SELECT count(*) AS n FROM sales JOIN inventory USING (prod_key)",
        )
        == 0
    )
    assert pq.read_table(tmp_path / "save").to_pylist() == [{"n": 2}]


def test_rejected_file_sets_exit_code_and_temp_files_are_cleaned_up(
    spark, run, tmp_path, capsys
):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/sales [b].csv").write_text(
        f"{header('sales')}\n{to_csv_line('sales', sale())}\n"
    )
    (tmp_path / f"landing/sales_{DAY}.csv").write_text(
        f"{header('sales')}\ntoo,short\n"
    )
    files_before = files.list_names(spark, shared_folder(spark))

    assert run("load --landing@ --warehouse@") == EXIT_FILE_ABORTED
    assert f"sales_{DAY}.csv" in capsys.readouterr().err
    file_names = ("sales [b].csv", f"sales_{DAY}.csv", "absent.csv")
    exit_codes = [
        run("load-file --landing@ --warehouse@ --feed sales --file", name)
        for name in file_names
    ]
    assert exit_codes == [0, EXIT_FILE_ABORTED, EXIT_FEEDS_MISSING]
    assert Warehouse(spark, f"{tmp_path}/warehouse").read("sales").count() == 1
    assert run("query metrics_sorted_export", f"--data={tmp_path}/warehouse") == 0
    assert files.list_names(spark, shared_folder(spark)) == files_before


def test_track_writes_polls_to_status_table(spark, run, tmp_path):
    write_table(tmp_path / "data", "bus_status", [report(41)])
    write_table(
        tmp_path / "source",
        "bus_polls",
        [make_poll(1, [make_vehicle_record(), make_vehicle_record()])],
    )
    assert run("track --source@ --data@ --messages@ --table@ --checkpoint@") == 0
    assert to_multiset(
        UpsertTables(spark, f"{tmp_path}/table").status.read(), "record_id"
    ) == to_multiset(zip([41, 42, 43]))


def test_daily_and_backfill_commands_write_date_partitions(run, tmp_path, small_tables):
    assert (
        run(
            f"daily --landing@ --outbox@ --output@ --date {DAY} --warehouse",
            small_tables,
        )
        == 0
    )
    assert len(list((tmp_path / "landing").iterdir())) == len(FEEDS)
    assert [partition.name for partition in (tmp_path / "output").iterdir()] == [
        f"date={DAY}"
    ]

    totals_dir = tmp_path / "totals"
    assert (
        run(
            f"backfill-totals --first {DAY} --last {TOMORROW} --warehouse",
            small_tables,
            f"--output={totals_dir}",
        )
        == 0
    )
    assert sorted(partition.name for partition in totals_dir.iterdir()) == [
        f"date={DAY}",
        f"date={TOMORROW}",
    ]


def test_export_and_restore_round_trip(spark, run, tmp_path, messy_tables):
    assert run(f"export --landing@ --date {DAY} --warehouse", messy_tables) == 0
    assert run(f"restore --landing@ --warehouse@ --date {DAY}") == 0
    for feed, source_df in Warehouse(spark, messy_tables).tables().items():
        assert to_multiset(
            Warehouse(spark, f"{tmp_path}/warehouse").read(feed)
        ) == to_multiset(get_snapshot_as_of(source_df, feed, DAY))


def test_cdc_upsert_compact_publish_and_mirror_commands(spark, run, tmp_path, capsys):
    write_table(tmp_path / "data", "bus_status", [report(1)])
    for offset, change in enumerate(
        [envelope("c", report(2)), envelope("d", before=report(2), pos=2)]
    ):
        write_table(
            tmp_path / "source",
            "bus_changes",
            messages(change, first_offset=offset),
            str(offset),
        )
        assert run("upsert --source@ --table@ --checkpoint@ --publish@") == 0
    assert run("compact --table@") == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(
        ["status", "quarantine", "intake"]
    )
    assert to_multiset(
        UpsertTables(spark, str(tmp_path / "table")).status.read(), "record_id"
    ) == {(2,): 1}
    assert run("publish --table@ --publication@") == 0
    for publish_dir in ("publish", "publication"):
        assert pq.read_table(tmp_path / publish_dir)["record_id"].to_pylist() == [2]

    assert (
        run(
            "mirror --source@ --data@",
            f"--table={tmp_path}/mirror",
            f"--checkpoint={tmp_path}/progress",
        )
        == 0
    )
    assert to_multiset(
        read_mirror(status_mirror_table(spark, f"{tmp_path}/mirror")), "record_id"
    ) == {(1,): 1}


def test_ingest_polls_writes_to_given_jdbc_url(spark, run, tmp_path):
    url = embedded_database_url(spark, str(tmp_path / "database"))
    write_table(
        tmp_path / "source", "bus_polls", [make_poll(1, [make_vehicle_record()])]
    )
    assert (
        run(
            "ingest-polls --source@ --failures@ --checkpoint@ --connections 2 --jdbc-url",
            url,
        )
        == 0
    )
    assert to_multiset(status_table(spark, url).read(), "id") == {(7,): 1}


def test_queries_are_listed_and_accept_parameters(run, tmp_path, capsys):
    assert run("list") == 0
    assert f"snapshot_as_of [feed=sales] [day={DAY}]" in capsys.readouterr().out

    write_table(
        tmp_path / "data",
        "retail_inventory",
        [stock(cal_dt=TOMORROW), stock(cal_dt=None)],
    )
    assert (
        run(
            f"query snapshot_as_of --data@ --save@ --set feed=inventory --set day={TOMORROW}"
        )
        == 0
    )
    assert pq.read_table(tmp_path / "save")["cal_dt"].to_pylist() == [TOMORROW]
    with pytest.raises(SystemExit, match="feed, day"):
        run("query snapshot_as_of --data@ --set week=3")
