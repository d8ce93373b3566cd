"""Apply the CDC stream to stored tables."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparkmart import files
from sparkmart.concurrency import run_together
from sparkmart.plans.changes.log import extract_vehicle_positions
from sparkmart.schemas import BIGINT, BUS_STATUS, build_schema
from sparkmart.sinks.incremental import UpsertTable, AggregateTable
from sparkmart.sinks.publication import publish_changes
from sparkmart.sinks.status_tables import (
    status_by_route_table,
    status_mirror_table,
    vehicle_board,
    with_null_log_position,
)
from sparkmart.sources.messages import (
    extract_after_images,
    has_row_key,
    is_kafka_source,
    read_message_stream,
    parse_messages,
    route_column,
    extract_row_changes,
    infer_image_schema,
)
from sparkmart.sources.tables import read_table, stream_table, table_path
from sparkmart.streaming.routing import quarantine_table, route_messages
from sparkmart.streaming.runner import Run, cached, skip_backlog
from sparkmart.workspace import scratch_folder

BOARD_COLUMNS = (
    "id",
    "record_id",
    "route_id",
    "direction_id",
    "kph",
    "heading",
    "lat",
    "lon",
    "event_time",
)

INTAKE_COUNTS = build_schema(route_id=BIGINT, messages=BIGINT)


class UpsertTables:
    """The tables that the upsert job maintains under one folder.

    Attributes:
        image: the row schema. Defaults to the latest saved schema, or ``BUS_STATUS`` if there is none.
        status: the upserted rows, partitioned by route: in folders, or if ``packed`` in sorted ranges of a few files.
        quarantine: the raw bytes of messages without a valid key.
        intake: the number of valid messages per route, for reconciliation with the producer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        image_schema: StructType | None = None,
        packed: bool = False,
    ):
        self.image = _evolve_image_schema(spark, f"{folder}/columns", image_schema)
        self.status = status_by_route_table(
            spark, f"{folder}/status", self.image, packed
        )
        self.quarantine = quarantine_table(spark, f"{folder}/quarantine")
        self.intake = AggregateTable(
            spark,
            f"{folder}/intake",
            INTAKE_COUNTS,
            keys=["route_id"],
            combine={"messages": F.sum},
        )

    def summarize_routes(self) -> DataFrame:
        """Return each route's cumulative ``messages`` and current ``table_rows``, ``sum_kph`` and ``max_event_time``."""
        by_route = self.status.read().groupBy(
            F.col(route_column(self.image)).alias("route_id")
        )
        route_stats_df = by_route.agg(
            F.count("*").alias("table_rows"),
            F.sum("kph").alias("sum_kph"),
            F.max("event_time").alias("max_event_time"),
        )
        return self.intake.read().join(route_stats_df, "route_id")


def _evolve_image_schema(
    spark: SparkSession, folder: str, image_schema: StructType | None
) -> StructType:
    """Return the table's schema, saving a new version if it has changed.

    Columns can only be added, because dropping one or changing its type would break existing rows.
    """
    versions = [
        files.read_text(spark, f"{folder}/{name}")
        for name in files.list_names(spark, folder)
    ]
    current_schema = next(
        (StructType.fromJson(json.loads(text)) for text in reversed(versions) if text),
        None,
    )
    if image_schema is None or image_schema == current_schema:
        return current_schema or BUS_STATUS
    if incompatible := [
        field.simpleString()
        for field in current_schema or ()
        if field not in image_schema.fields
    ]:
        raise ValueError(
            f"The table's columns can only be added to, but these would change: {', '.join(incompatible)}."
        )
    files.write_text(spark, f"{folder}/{len(versions):06d}.json", image_schema.json())
    return image_schema


def build_run_report(summaries: Sequence[DataFrame]) -> DataFrame:
    """Combine ``summarize_routes`` snapshots into one report with per-run message counts.

    Expects one snapshot after each run, starting from a new table.
    """
    run_dfs = (
        summary.withColumn("run_no", F.lit(run_no))
        for run_no, summary in enumerate(summaries, start=1)
    )
    previous_count = F.lag("messages", default=0).over(
        Window.partitionBy("route_id").orderBy("run_no")
    )
    return reduce(DataFrame.unionByName, run_dfs).select(
        "run_no",
        "route_id",
        (F.col("messages") - previous_count).alias("messages_read"),
        "table_rows",
        "sum_kph",
        "max_event_time",
    )


def start_upsert(
    spark: SparkSession,
    source: str,
    folder: str,
    run: Run,
    from_latest: bool = False,
    sample: str | None = None,
    publication: str | None = None,
) -> StreamingQuery:
    """Upsert the after images of the messages at ``source`` into the ``UpsertTables`` under ``folder``.

    The operation type is ignored: deletes have no effect, and a record that changes route remains in both partitions.

    Args:
        from_latest: skip existing messages on the first start. Restarts resume from the checkpoint.
        sample: a JSON file with a sample message to infer the schema from, instead of using the ``bus_status`` schema.
            Restarting with a sample that has more fields adds columns, which are null in existing rows.
        publication: an output folder, updated after every batch, holding plain Parquet partitioned by route.
            The table itself then stores routes as sorted ranges, to avoid writing a second file per route and batch.
    """
    image_schema = infer_image_schema(spark, sample) if sample else BUS_STATUS
    tables = UpsertTables(spark, folder, image_schema, packed=bool(publication))
    is_valid = has_row_key(image_schema)
    messages = read_message_stream(spark, source, from_latest)
    if from_latest and not is_kafka_source(source):
        skip_backlog(messages, run.checkpoint)

    def upsert_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df):
            # Run this write first to populate the cache. Concurrent jobs would each read and parse the messages again.
            tables.quarantine.write(batch_df.filter(~is_valid), token)
            after_images_df = extract_after_images(batch_df, image_schema)
            counts_df = after_images_df.select(
                route_column(image_schema), F.lit(1)
            ).toDF(*INTAKE_COUNTS.names)
            writes = [
                lambda: tables.status.write(after_images_df, token),
                lambda: tables.intake.write(counts_df, token),
            ]
            run_together(spark, writes)
        if publication:
            publish_changes(tables.status, publication)

    return run.start(
        route_messages(messages, is_valid, image_schema),
        "bus-status-upsert",
        upsert_batch,
    )


def bootstrap_mirror(mirror: UpsertTable, snapshot_df: DataFrame) -> None:
    """Idempotently load the source table's initial snapshot, taken before the CDC stream began, into the mirror."""
    mirror.write(
        with_null_log_position(snapshot_df).withColumn("is_deleted", F.lit(False)),
        "initial-load",
        unique=True,
    )


def start_mirror(messages: DataFrame, mirror: UpsertTable, run: Run) -> StreamingQuery:
    """Apply inserts, updates and deletes to a ``status_mirror_table`` in log order, regardless of arrival order."""
    changes = extract_row_changes(parse_messages(messages)).withColumn(
        "is_deleted", F.col("op") == "d"
    )
    return run.start(changes, "bus-status-mirror", mirror.write)


def read_mirror(mirror: UpsertTable) -> DataFrame:
    """Return the current state of the mirrored table, excluding soft-deleted rows."""
    return mirror.read().filter(~F.col("is_deleted")).select(*BUS_STATUS.names)


def start_board(messages: DataFrame, board: UpsertTable, run: Run) -> StreamingQuery:
    """Upsert each vehicle's latest valid position into a ``vehicle_board``. Late events never overwrite newer ones."""
    return run.start(extract_vehicle_positions(messages), "vehicle-board", board.write)


def bus_cdc_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream all CDC messages into an empty table partitioned by route, and return that table."""
    folder = folder or scratch_folder(spark, "bus-upsert")
    start_upsert(
        spark, table_path(data_dir, "bus_changes"), folder, Run.under(folder)
    ).awaitTermination()
    return UpsertTables(spark, folder).status.read().select(*BUS_STATUS.names)


def cdc_mirror_with_deletes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return a compacted replica of ``bus_status`` with all changes applied, including deletes."""
    folder = folder or scratch_folder(spark, "bus-mirror")
    mirror = status_mirror_table(spark, f"{folder}/mirror")
    bootstrap_mirror(mirror, read_table(spark, data_dir, "bus_status"))
    start_mirror(
        stream_table(spark, data_dir, "bus_changes"), mirror, Run.under(folder)
    ).awaitTermination()
    mirror.compact()
    return read_mirror(mirror)


def stream_vehicle_latest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream all CDC messages and return the latest position of each vehicle."""
    folder = folder or scratch_folder(spark, "vehicle-board")
    board = vehicle_board(spark, f"{folder}/board")
    start_board(
        stream_table(spark, data_dir, "bus_changes"), board, Run.under(folder)
    ).awaitTermination()
    return board.read().select(*BOARD_COLUMNS)
