"""Flatten CDC messages, route them to valid and quarantine tables, or deduplicate them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparkmart.concurrency import run_together
from sparkmart.functions.dates import epoch_ms_to_timestamp
from sparkmart.schemas import (
    BIGINT,
    BUS_CHANGES,
    BUS_STATUS,
    INT,
    TEXT,
    TIMESTAMP,
    build_schema,
    extend,
)
from sparkmart.sinks.incremental import AppendTable
from sparkmart.sinks.status_tables import STATUS_WITH_LOG_POSITION
from sparkmart.sources.messages import LOG_ORDER, message_outcome, parse_messages
from sparkmart.sources.tables import stream_table
from sparkmart.streaming.runner import Run, cached
from sparkmart.workspace import materialize, scratch_folder

FLAT_MESSAGE = build_schema(
    msg_partition=INT,
    msg_offset=BIGINT,
    op=TEXT,
    **{column.name: column.dataType for column in BUS_STATUS},
    event_ts=TIMESTAMP,
)

CHANGE_NOTICE = build_schema(
    log_file=TEXT,
    log_pos=BIGINT,
    log_row=INT,
    op=TEXT,
    record_id=BIGINT,
    commit_ms=BIGINT,
)


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of rejected messages and their ``outcome``. It keeps the source schema to allow replay."""
    return AppendTable(spark, path, extend(BUS_CHANGES, outcome=TEXT, value_bytes=INT))


def valid_rows_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, extend(STATUS_WITH_LOG_POSITION, value_bytes=INT))


def notice_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the ``CHANGE_NOTICE`` table, partitioned by log file name hash since names may not be path-safe."""
    return AppendTable(
        spark, path, extend(CHANGE_NOTICE, log_hash=BIGINT), partition_by=["log_hash"]
    )


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Return exactly one ``FLAT_MESSAGE`` row per message, with nulls for fields that could not be parsed."""
    return parse_messages(messages).select(
        "msg_partition",
        "msg_offset",
        "op",
        "after.*",
        epoch_ms_to_timestamp("after.event_time").alias("event_ts"),
    )


def route_messages(
    messages: DataFrame, accept: Column, image_schema: StructType = BUS_STATUS
) -> DataFrame:
    """Return each message's ``outcome``, ``after`` image and log position, plus its raw bytes if rejected."""
    classified = parse_messages(messages, image_schema).withColumn(
        "outcome", message_outcome(image_schema)
    )
    rejected_payload_cols = (
        F.when(~accept, F.col(name)).alias(name) for name in ("msg_key", "msg_value")
    )
    value_bytes = F.octet_length("msg_value").alias("value_bytes")
    return classified.select(
        *LOG_ORDER, "msg_ts", *rejected_payload_cols, "outcome", value_bytes, "after"
    )


def start_flattening(
    messages: DataFrame, output: AppendTable, run: Run
) -> StreamingQuery:
    """Append every message once to a table of ``FLAT_MESSAGE`` rows."""
    return run.start(flatten_messages(messages), "bus-message-flattening", output.write)


def start_routing(
    messages: DataFrame, valid_rows: AppendTable, quarantine: AppendTable, run: Run
) -> StreamingQuery:
    """Append complete after images to a ``valid_rows_table`` and all other messages to a ``quarantine_table``."""
    is_valid = F.col("outcome") == "good"

    def route_batch(batch: DataFrame, token: str) -> None:
        with cached(batch):
            writes = [
                lambda: valid_rows.write(
                    batch.filter(is_valid).select("*", "after.*"), token
                ),
                lambda: quarantine.write(batch.filter(~is_valid), token),
            ]
            run_together(batch.sparkSession, writes)

    return run.start(
        route_messages(messages, accept=is_valid), "bus-message-routing", route_batch
    )


def read_outcomes(valid_rows: AppendTable, quarantine: AppendTable) -> DataFrame:
    """Return the ``outcome`` and size of every message in the two outputs of ``start_routing``."""
    columns = ("msg_partition", "msg_offset", "outcome", "value_bytes")
    accepted = valid_rows.read().withColumn("outcome", F.lit("good"))
    return accepted.select(*columns).union(quarantine.read().select(*columns))


def extract_change_notices(messages: DataFrame) -> DataFrame:
    """Return a ``CHANGE_NOTICE`` row for each message with an operation and a complete log position."""
    parsed = parse_messages(messages).withColumn(
        "record_id", F.coalesce("after.record_id", "before.record_id")
    )
    return parsed.select(*CHANGE_NOTICE.names).dropna(
        subset=["log_file", "log_pos", "log_row", "op"]
    )


def start_deduplication(
    messages: DataFrame, output: AppendTable, run: Run
) -> StreamingQuery:
    """Append each distinct ``CHANGE_NOTICE`` once to a ``notice_table``, no matter how late its duplicates arrive.

    The output table is also the deduplication state: each batch is checked against the stored rows for its log files.
    """

    def deduplicate_batch(batch: DataFrame, token: str) -> None:
        notices = materialize(
            batch.distinct().withColumn("log_hash", F.xxhash64("log_file"))
        )
        output.write(output.unseen(notices, CHANGE_NOTICE.names), token)

    return run.start(
        extract_change_notices(messages), "bus-change-deduplication", deduplicate_batch
    )


def cdc_stream_parse(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse every binary CDC message into typed columns, with the event time as a timestamp."""
    folder = folder or scratch_folder(spark, "flat-messages")
    output = AppendTable(spark, f"{folder}/messages", FLAT_MESSAGE)
    messages = stream_table(spark, data_dir, "bus_changes")
    start_flattening(messages, output, Run.under(folder)).awaitTermination()
    return output.read()


def cdc_message_routing(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Route the CDC stream to valid and quarantine tables, and read back each message's outcome."""
    folder = folder or scratch_folder(spark, "routed-messages")
    valid_rows = valid_rows_table(spark, f"{folder}/good")
    quarantine = quarantine_table(spark, f"{folder}/quarantine")
    messages = stream_table(spark, data_dir, "bus_changes")
    start_routing(
        messages, valid_rows, quarantine, Run.under(folder)
    ).awaitTermination()
    return read_outcomes(valid_rows, quarantine)


def stream_cdc_dedup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each database change exactly once, even if the producer sends duplicates."""
    folder = folder or scratch_folder(spark, "distinct-changes")
    output = notice_table(spark, f"{folder}/changes")
    messages = stream_table(spark, data_dir, "bus_changes")
    start_deduplication(messages, output, Run.under(folder)).awaitTermination()
    return output.read().select(*CHANGE_NOTICE.names)
