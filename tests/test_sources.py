import json

import pytest
from pyspark.sql import functions as F

from sparkmart.plans.changes.log import cdc_precombine
from sparkmart.schemas import CALENDAR, INVENTORY, PRODUCT
from sparkmart.sources.feeds import parse_lines, scan_untyped
from sparkmart.sources.landing import list_landing, read_landed_lines
from sparkmart.sources.messages import (
    from_kafka_records,
    message_outcome,
    parse_messages,
    infer_image_schema,
    build_kafka_options,
)
from sparkmart.sources.tables import read_table, stream_files
from sparkmart.sql_definitions import load_sql_definition
from sparkmart.streaming.poll_ingest import poll_records
from sparkmart.streaming.runner import Run
from tests.builders import (
    DAY,
    MORNING,
    to_multiset,
    envelope,
    feed_lines,
    make_df,
    header,
    messages,
    make_poll,
    report,
    table,
    make_vehicle_record,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql
from tests.plans import get_physical_plan

# All malformed lines, messages and responses in this module are synthetic test data.


def test_parse_lines_reports_outcome_and_first_invalid_column(spark):
    expected = {
        '2023-07-30,1,"2",3.5,,0,"",true,': ("loaded", None),
        ",,,,,,,,": ("loaded", None),
        "": ("field_count", None),
        "2023-07-30,1,2,3.5,,0,,true,,": ("field_count", None),
        '2023-07-30,1,2,3.5,,0,,true,"': ("field_count", None),
        "2023-07-30,1,2,n/a,,0,,maybe,": ("bad_value", "inventory_on_hand_qty"),
        '2023-07-30,1,1,"5"x,0,0,0,false,': ("bad_value", "inventory_on_hand_qty"),
        header("inventory"): ("bad_value", "cal_dt"),
    }
    parsed_df = parse_lines(
        table(spark, "feed_lines", feed_lines("f", "skipped", *expected)), INVENTORY
    )
    assert {
        row.line_text: (row.outcome, row.bad_column) for row in parsed_df.collect()
    } == expected


def test_balanced_quotes_inside_unquoted_field_are_preserved(spark):
    lines_df = table(
        spark, "feed_lines", feed_lines("f", "skipped", '1,Tea "Gold" 5' + "," * 9)
    )
    assert to_multiset(parse_lines(lines_df, PRODUCT), "outcome", "prod_name") == {
        ("loaded", 'Tea "Gold" 5'): 1
    }


def test_calendar_line_requires_date(spark):
    parsed_df = parse_lines(
        table(spark, "feed_lines", feed_lines("f", "skipped", "," * 10)), CALENDAR
    )
    assert to_multiset(parsed_df, "outcome", "bad_column") == to_multiset(
        [("bad_value", "cal_dt")]
    )


def test_untyped_scan_uses_header_column_names_and_registers_view(spark):
    lines = feed_lines(
        f"sales_{DAY}.csv", "KEY,Note", "2.00", "", ' 1,"",surplus', "KEY,Note"
    )
    scan_untyped(table(spark, "feed_lines", lines), "sales", DAY)
    assert to_multiset(spark.sql("SELECT key, note FROM sales")) == to_multiset(
        [("2.00", None), (" 1", None), ("KEY", "Note")]
    )


def test_list_landing_includes_empty_files_and_skips_incomplete_exports(
    spark, tmp_path
):
    contents = {
        "empty.csv": "",
        "done.csv/part-0": "abc",
        "done.csv/_SUCCESS": "",
        "busy.csv/part-0": "a",
    }
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(content)
    listing_df = list_landing(spark, [str(tmp_path), str(tmp_path / "absent")])
    assert to_multiset(listing_df, "object_key", "size_bytes") == to_multiset(
        [("empty.csv", 0), ("done.csv", 3)]
    )


def test_lines_are_numbered_across_splits_and_part_files(spark, tmp_path, settings):
    lines = ["HEAD", *(f"row {i}" if i % 9 else "" for i in range(1, 500))]
    (tmp_path / "a b+c.csv").write_text("\r\n".join(lines))
    (tmp_path / "parts.csv").mkdir()
    for name, content in {
        "part-0": "HEAD\na\n",
        "part-1": "HEAD\n",
        "part-2": "HEAD\nb\nc\n",
        "_SUCCESS": "",
    }.items():
        (tmp_path / "parts.csv" / name).write_text(content)

    settings({"spark.sql.files.maxPartitionBytes": "500"})
    actual = to_multiset(read_landed_lines(spark, str(tmp_path)))
    expected = feed_lines("a b+c.csv", *lines) + feed_lines(
        "parts.csv", "HEAD", "a", "b", "c"
    )
    assert actual == to_multiset(row.values() for row in expected)


def test_stream_defined_on_small_input_uses_one_task_per_split_for_later_batch(
    spark, tmp_path, settings
):
    def write_input_file(name):
        write_table(
            tmp_path / "landed",
            "feed_lines",
            feed_lines(name, *(f"{i**5:x}" for i in range(10_000))),
            name,
        )

    def record_task_count(batch_df, token):
        task_counts.append(batch_df.select(F.spark_partition_id()).distinct().count())

    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    write_input_file("first")
    stream = stream_files(spark, str(tmp_path / "landed"), "feed_lines")
    task_counts = []
    for file_index in range(19):
        write_input_file(str(file_index))
    Run.under(str(tmp_path)).start(
        stream, "spread", record_task_count
    ).awaitTermination()
    assert task_counts == [20]


def test_message_must_be_complete_json_object(spark):
    valid_json = json.dumps(envelope("c", report(1)))
    expected = [
        (valid_json, "good"),
        (f" \n{valid_json}\n", "good"),
        (None, "tombstone"),
        *(
            (text, "malformed")
            for text in (
                "",
                "null",
                valid_json[:-1],
                valid_json + "}",
                f"{valid_json},{valid_json}",
                f"[{valid_json}]",
            )
        ),
        *(
            (text, "malformed")
            for text in (
                valid_json.replace('"', "'"),
                valid_json.replace("45.0", "NaN"),
                valid_json[:-1] + ",}",
            )
        ),
        (valid_json + ',{"_end":true}]}', "malformed"),
        (valid_json.encode().replace(b"north", b"n\xffrth"), "malformed"),
        ("{}", "no_payload"),
        ({"payload": valid_json}, "no_payload"),
        ({"payload": []}, "no_payload"),
        (envelope("d", before=report(1)), "delete"),
        ({"payload": {"after": [1], "op": "c"}}, "no_key"),
        (envelope("c", report(1, route_id="1")), "no_key"),
        (envelope("c", report(1, kph=20.5)), "incomplete"),
        (envelope("c", report(1, heading="east")), "good"),
    ]
    parsed_df = parse_messages(
        table(spark, "bus_changes", messages(*(value for value, _ in expected)))
    )
    actual = parsed_df.select("msg_offset", message_outcome()).collect()
    assert [
        (expected[offset][0], outcome) for offset, outcome in sorted(actual)
    ] == expected


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_fields = [
        ("id", "7"),
        ("id", 2**70),
        ("kph", 2**31),
        ("kph", True),
        ("kph", {"heading": 5}),
        ("kph", [1, [2]]),
    ]
    invalid_fields += [
        ("predictable", 40_000),
        ("lat", "45.0"),
        ("lat", "NaN"),
        ("direction_id", 5),
        ("direction_id", {}),
    ]
    values = [
        envelope("u", report(1, **{name: value}), pos=9)
        for name, value in invalid_fields
    ]
    parsed_rows = (
        parse_messages(table(spark, "bus_changes", messages(*values)))
        .orderBy("msg_offset")
        .collect()
    )
    assert [row.after.asDict() for row in parsed_rows] == [
        report(1, **{name: None}) for name, _ in invalid_fields
    ]
    assert {(row.op, row.log_pos) for row in parsed_rows} == {("u", 9)}


def test_schema_is_inferred_from_sample_message(spark, tmp_path):
    key = {"record_id": 1, "route_id": 2, "event_time": 3}
    (tmp_path / "sample.json").write_text(
        json.dumps(envelope("c", key | {"load": 0.5, "depot": None}), indent=2)
    )
    values = [
        {"load": 1, "depot": 3, "doors": 2},
        {"load": "full", "depot": 3.5},
        {"depot": "east"},
    ]
    messages_df = table(
        spark,
        "bus_changes",
        messages(*(envelope("u", key | value) for value in values), "junk"),
    )
    actual = parse_messages(
        messages_df, infer_image_schema(spark, str(tmp_path / "sample.json"))
    ).select("after.*")
    assert (
        actual.drop("record_id", "event_time").schema.toDDL()
        == "depot STRING,load DOUBLE,routeId BIGINT"
    )
    assert to_multiset(actual, "depot", "load") == {
        ("3", 1.0): 1,
        ("east", None): 1,
        (None, None): 2,
    }


def test_messages_are_parsed_and_deduplicated_before_single_shuffle(
    spark, small_tables
):
    _, before_shuffle = get_physical_plan(cdc_precombine(spark, small_tables)).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle and "from_json" in before_shuffle


def test_filter_on_parsed_fields_does_not_reparse_json(spark, small_tables):
    parsed_df = parse_messages(read_table(spark, small_tables, "bus_changes"))
    filtered_df = parsed_df.filter((F.col("after.kph") > 0) & (F.col("op") == "c"))
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        parsed_df
    ).count("from_json")


def test_kafka_options_are_built_from_topic_url():
    options = build_kafka_options(
        "kafka://a.example:9092,b.example:9092/fleet.status", from_latest=True
    )
    assert options["kafka.bootstrap.servers"] == "a.example:9092,b.example:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "fleet.status",
        "latest",
    )
    with pytest.raises(ValueError):
        build_kafka_options("kafka://a.example:9092", from_latest=False)


def test_kafka_records_are_converted_to_stored_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = from_kafka_records(
        make_df(spark, [(None, b"{}", "fleet.status", 0, 0, MORNING)], kafka_schema)
    )
    stored_df = table(spark, "bus_changes", messages("{}"))
    assert (kafka_df.dtypes, kafka_df.collect()) == (
        stored_df.dtypes,
        stored_df.collect(),
    )


def test_dry_run_accepts_same_rows_as_ingest(spark, messy_tables):
    accepted_df = (
        poll_records(spark, messy_tables).filter(F.isnull("failure")).drop("failure")
    )
    assert_same_rows(
        accepted_df.toArrow(),
        run_sql(load_sql_definition("bus_poll_ingest"), messy_tables),
    )
