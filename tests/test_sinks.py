import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkmart.schemas import BIGINT, INT, PRODUCT, SALES, TEXT, build_schema
from sparkmart.sinks import incremental
from sparkmart.sinks.csv_export import export_csv, read_export
from sparkmart.sinks.dated import DatedTable
from sparkmart.sinks.incremental import AppendTable, UpsertTable, AggregateTable
from sparkmart.sinks.publication import publish_changes
from sparkmart.sinks.revised import VersionedTable
from sparkmart.sinks.warehouse import Warehouse
from tests.builders import to_multiset, make_df, sale, table
from tests.messy_tables import EDGE_CASE_TEXTS
from tests.plans import (
    checking_writes,
    get_physical_plan,
    count_scanned_and_shuffled_rows,
)

SPARK_ERRORS = (PySparkException, Py4JJavaError)
ENTRY_SCHEMA = build_schema(key=BIGINT, version=INT, value=TEXT)
NOTE_SCHEMA = build_schema(("id",), id=BIGINT, stars=INT, remark=TEXT)


@pytest.fixture
def entries(spark):
    return lambda *rows: make_df(spark, rows, "key long, version int, value string")


@pytest.fixture
def failing_entries(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their output."""
    value = F.when(F.col("id") < 99, "new").otherwise(
        F.raise_error(F.lit("executor lost"))
    )
    return spark.range(100).select(
        F.col("id").alias("key"), F.lit(9).alias("version"), value.alias("value")
    )


def parts(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*"))


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        '"',
        '""',
        "a\r\nb",
        "a\rb",
        "\n",
        "#comment",
        "\\N",
        "null",
        "x," * 20_000,
    ]
    products = table(
        spark,
        "retail_product",
        [{}, *({"prod_name": text, "subcategory_name": text} for text in texts)],
    )
    assert export_csv(products, str(tmp_path)) == len(texts) + 1
    assert to_multiset(read_export(spark, str(tmp_path), PRODUCT)) == to_multiset(
        products
    )

    (part_file,) = parts(tmp_path)
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert len(list(csv.DictReader(csv_file))) == len(texts) + 1


def test_csv_export_writes_single_file_only_within_size_limit(spark, tmp_path):
    sales = table(
        spark, "retail_sales", [sale(trans_id=i) for i in range(100)]
    ).repartition(4)
    export_csv(sales, str(tmp_path))
    (part_file,) = parts(tmp_path)
    size = part_file.stat().st_size

    for limit, expected_parts in ((size, 1), (size - 1, 4)):
        assert export_csv(sales, str(tmp_path), single_file_bytes=limit) == 100
        assert len(parts(tmp_path)) == expected_parts
    assert to_multiset(read_export(spark, str(tmp_path), SALES)) == to_multiset(sales)


def test_csv_export_scans_source_once_and_commits_atomically(spark, tmp_path):
    target, writes = tmp_path / "numbers.csv", []
    with checking_writes(
        lambda df: writes.append(("Range" in get_physical_plan(df), target.exists()))
    ):
        export_csv(spark.range(12, numPartitions=4).filter("id > 2"), str(target))
    assert writes == [(True, False), (False, False)]
    (part_file,) = parts(tmp_path)
    assert (part_file.suffix, part_file.read_text().split("\n")) == (
        ".csv",
        ["ID", *map(str, range(3, 12)), ""],
    )


def test_failed_overwrite_preserves_existing_rows(
    spark, tmp_path, entries, failing_entries
):
    def to_products(df):
        return table(spark, "retail_product", []).unionByName(
            df.withColumnRenamed("value", "prod_name"), True
        )

    partitioned_table = DatedTable(spark, f"{tmp_path}/dated")
    warehouse = Warehouse(spark, str(tmp_path))
    export_path = f"{tmp_path}/entries.csv"
    sinks = [
        (
            lambda df: partitioned_table.publish(df, "2023-07-30"),
            lambda: partitioned_table.read().select("value"),
        ),
        (
            lambda df: export_csv(df, export_path),
            lambda: read_export(spark, export_path).select("value"),
        ),
        (
            lambda df: warehouse.create_or_replace("product", to_products(df)),
            lambda: warehouse.read("product").select("prod_name"),
        ),
    ]
    for write, read in sinks:
        write(entries((1, 1, "old")))
        with pytest.raises(SPARK_ERRORS):
            write(failing_entries)
        assert to_multiset(read()) == {("old",): 1}


def test_empty_csv_export_includes_header(spark, tmp_path):
    assert export_csv(table(spark, "retail_sales", []), str(tmp_path)) == 0
    untyped_df = read_export(spark, str(tmp_path))
    assert untyped_df.dtypes == [(name.upper(), "string") for name in SALES.names]


def test_publish_overwrites_only_target_date_partition(spark, tmp_path, entries):
    sink = DatedTable(spark, str(tmp_path))
    for run_date, value in (
        ("2023-07-29", "kept"),
        ("2023-07-30", "old"),
        (" 2023-07-30 ", "new"),
    ):
        sink.publish(entries((1, 1, value)), run_date)
    assert to_multiset(sink.read(), "date", "value") == to_multiset(
        [(date(2023, 7, 29), "kept"), (date(2023, 7, 30), "new")]
    )
    assert all(part.name.endswith(".gz.parquet") for part in parts(tmp_path))


def test_warehouse_tables_are_replaced_and_registered(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="replaced")
    for trans_id in (1, 2):
        warehouse.create_or_replace(
            "sales", table(spark, "retail_sales", [sale(trans_id=trans_id)])
        )
    warehouse.create_if_missing("sales")
    assert (
        to_multiset(spark.table("replaced.sales"), "trans_id")
        == to_multiset(warehouse.read("sales"), "trans_id")
        == {(2,): 1}
    )
    assert spark.table("replaced.sales").schema == SALES


def test_writes_are_idempotent_per_token(spark, tmp_path, entries):
    sink = AppendTable(spark, str(tmp_path), ENTRY_SCHEMA)
    assert sink.read().count() == 0
    for token, key in (("a", 1), ("b", 2), ("a", 3)):
        sink.write(entries((key, 1, token)), token)
    assert to_multiset(sink.read(before="b"), "key") == {(1,): 1}

    sink.compact()
    sink.write(entries((4, 1, "b")), "b")
    assert to_multiset(sink.read(), "key") == to_multiset([(1,), (2,)])
    with pytest.raises(ValueError):
        sink.write(entries(), "../elsewhere")


def test_failed_write_is_not_visible_and_can_be_retried(
    spark, tmp_path, entries, failing_entries
):
    sink = UpsertTable(
        spark, str(tmp_path), ENTRY_SCHEMA, keys=["key"], order=["version"]
    )
    sink.write(entries((1, 1, "old")))
    with pytest.raises(SPARK_ERRORS):
        sink.write(failing_entries, "batch", unique=True)
    assert to_multiset(sink.read()) == to_multiset([(1, 1, "old")])

    sink.write(entries((1, 2, "new")), "batch")
    assert to_multiset(sink.read()) == to_multiset([(1, 2, "new")])


def test_upserts_keep_highest_version_across_compactions(
    spark, tmp_path, entries, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_LIVE_COMMITS", 3)
    sink = UpsertTable(
        spark,
        str(tmp_path),
        ENTRY_SCHEMA,
        keys=["key"],
        order=["version"],
        partition_by=["key"],
    )
    for version in (2, 5, None, 1, 4):
        sink.write(
            entries(
                (1, version, "a"),
                (None, version, "b"),
                (10 + (version or 0), 0, "c"),
                (1, 0, "late"),
            )
        )
    expected = to_multiset(
        [(1, 5, "a"), (None, 5, "b"), *((key, 0, "c") for key in (10, 11, 12, 14, 15))]
    )
    assert to_multiset(sink.read()) == expected
    assert len(list(tmp_path.iterdir())) - len(sink.unused_folders()) <= 3

    sink.compact()
    assert to_multiset(sink.read()) == expected
    assert len(list(tmp_path.iterdir())) - len(sink.unused_folders()) == 1


def test_directory_listing_stays_bounded_and_retired_tokens_stay_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_LIVE_COMMITS", 3)
    monkeypatch.setattr(incremental, "RETAINED_WRITES", 2)
    sink = AppendTable(spark, str(tmp_path), build_schema(id=BIGINT))
    listing_sizes = []
    for batch_id in [*range(20), 0]:
        snapshot_df = sink.read()
        sink.write(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
        assert snapshot_df.count() == len(listing_sizes)
        listing_sizes.append(len(list(tmp_path.iterdir())))
    assert max(listing_sizes) <= 12 and to_multiset(sink.read()) == to_multiset(
        zip(range(20))
    )
    assert f"{tmp_path}/_retired" in sink.unused_folders()


def test_merge_on_read_scans_unchanged_partitions_once(spark, tmp_path, entries):
    sink = UpsertTable(
        spark,
        str(tmp_path),
        ENTRY_SCHEMA,
        keys=["value", "key"],
        order=["version"],
        partition_by=["value"],
    )
    sink.write(entries((0, 1, None), *((key, 1, "quiet") for key in range(5000))))
    sink.write(entries((0, 2, None)))
    scanned, shuffled = count_scanned_and_shuffled_rows(spark, sink.read().collect)
    assert 5000 < scanned < 5100 and shuffled < 100
    assert to_multiset(sink.read().filter("value IS NULL")) == {(0, 2, None): 1}


def test_publish_writes_plain_parquet_and_rewrites_only_changed_partitions(
    spark, tmp_path, entries, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_LIVE_COMMITS", 2)
    sink = UpsertTable(
        spark,
        f"{tmp_path}/table",
        ENTRY_SCHEMA,
        keys=["key"],
        order=["version"],
        partition_by=["key"],
    )
    published_dir = tmp_path / "published"

    def publish():
        existing_parts = set(parts(published_dir))
        publish_changes(sink, str(published_dir))
        return {part.parent.name for part in set(parts(published_dir)) - existing_parts}

    def read_published_values():
        return sorted(pq.read_table(published_dir)["value"].to_pylist())

    sink.write(entries((1, 1, "a"), (2, 1, "b")))
    assert publish() == {"key=1", "key=2"}
    sink.write(entries((2, 2, "c")))
    sink.write(entries((2, 0, "late"), (3, 1, "d")))
    with monkeypatch.context() as patch, pytest.raises(SPARK_ERRORS):
        failing_col = F.when(
            F.col("key") == 3, F.raise_error(F.lit("executor lost"))
        ).otherwise(F.col("value"))
        patch.setattr(
            UpsertTable, "_reduce", lambda self, df: df.withColumn("value", failing_col)
        )
        publish()
    assert read_published_values() == ["a", "b"]
    assert (publish(), publish(), read_published_values()) == (
        {"key=2", "key=3"},
        set(),
        ["a", "c", "d"],
    )


def test_publish_includes_in_progress_write_once_committed(spark, tmp_path, entries):
    def open_table():
        return UpsertTable(
            spark,
            f"{tmp_path}/table",
            ENTRY_SCHEMA,
            keys=["key"],
            order=["version"],
            partition_by=["key"],
        )

    open_table().write(entries((1, 1, "a")))
    (success_marker,) = tmp_path.rglob("_SUCCESS")
    pending_marker = success_marker.rename(success_marker.with_name("_running"))
    publish_changes(open_table(), f"{tmp_path}/published")
    pending_marker.rename(success_marker)
    publish_changes(open_table(), f"{tmp_path}/published")
    assert pq.read_table(tmp_path / "published")["value"].to_pylist() == ["a"]


def test_table_supports_mixed_packed_and_partitioned_writes(spark, tmp_path, entries):
    options = {"keys": ["key"], "order": ["version"], "partition_by": ["key"]}
    partitioned, packed = (
        UpsertTable(
            spark, f"{tmp_path}/table", ENTRY_SCHEMA, packed=is_packed, **options
        )
        for is_packed in (False, True)
    )
    partitioned.write(entries((1, 1, "a"), (2, 1, "b"), (None, 1, "c")))
    publish_changes(partitioned, f"{tmp_path}/published")
    packed.write(entries((2, 2, "d"), (None, 2, "e")))
    partitioned.write(entries((3, 1, "f")))
    publish_changes(partitioned, f"{tmp_path}/published")
    packed.write(entries())
    publish_changes(packed, f"{tmp_path}/published")
    for df in (
        partitioned.read(),
        packed.read(),
        spark.read.parquet(f"{tmp_path}/published"),
    ):
        assert to_multiset(df, "key", "value") == to_multiset(
            [(1, "a"), (2, "d"), (None, "e"), (3, "f")]
        )


@pytest.mark.parametrize("writes", [1, 2])
def test_initial_publish_skips_changed_partition_detection(
    spark, tmp_path, entries, writes
):
    options = {"keys": ["key"], "order": ["version"], "partition_by": ["key"]}
    packed = UpsertTable(
        spark, f"{tmp_path}/table", ENTRY_SCHEMA, packed=True, **options
    )
    plans = []
    for version in range(1, writes + 1):
        packed.write(
            entries(
                (1, version, "a"),
                (1, version, "a"),
                (1, None, "late"),
                (None, version, None),
            )
        )
    with checking_writes(lambda df: plans.append(get_physical_plan(df))):
        publish_changes(packed, f"{tmp_path}/published")
    (plan,) = plans
    assert plan.count("FileScan") == writes and "Join" not in plan
    published_df = spark.read.parquet(f"{tmp_path}/published")
    assert to_multiset(published_df, *ENTRY_SCHEMA.names) == to_multiset(
        [(1, writes, "a"), (None, writes, None)]
    )


def test_aggregate_table_sums_across_writes(spark, tmp_path, entries):
    schema = build_schema(key=BIGINT, version=BIGINT)
    sink = AggregateTable(
        spark, str(tmp_path), schema, keys=["key"], combine={"version": F.sum}
    )
    for token in ("a", "b", "b"):
        sink.write(entries((1, 2, ""), (1, 3, ""), (None, 1, "")), token)
    assert to_multiset(sink.read()) == to_multiset([(1, 10), (None, 2)])


def test_versioned_table_inserts_replaces_and_deletes(spark, tmp_path, entries):
    sink = VersionedTable(spark, str(tmp_path), ENTRY_SCHEMA, keys=["key"])
    sink.merge(entries((1, 9, "a"), (2, 9, "b"), (3, 9, "c"), (4, 9, "d")))
    sink.merge(entries((1, 0, "changed"), (2, 0, None)), delete_where=F.isnull("value"))
    sink.replace(
        entries((3, 9, "c"), (4, 9, "d")), entries((4, 1, "again"), (5, 1, "new"))
    )
    assert to_multiset(sink.read()) == to_multiset(
        [(1, 0, "changed"), (4, 1, "again"), (5, 1, "new")]
    )
    assert to_multiset(sink.read_keys(entries((2, 0, ""), (4, 0, "")))) == to_multiset(
        [(4, 1, "again")]
    )
