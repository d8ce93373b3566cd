"""End-to-end bus pipeline without a database: assign ids to polled records, publish CDC messages and upsert them.

Record ids increment from the table's maximum id. Each batch's ids are stored before its messages are written, and
completed steps are skipped on retry, so an interruption at any point neither loses nor duplicates records.
"""

from contextlib import suppress
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart import files
from sparkmart.operators.ranking import with_row_number
from sparkmart.schemas import BIGINT, BUS_STATUS, build_schema, extend
from sparkmart.sinks.change_messages import create_messages
from sparkmart.sinks.incremental import AppendTable, AggregateTable
from sparkmart.sinks.staging import replacing
from sparkmart.sinks.status_tables import with_null_log_position
from sparkmart.sources.polls import POLLED_STATUS, RECORD_KEY, convert_polls
from sparkmart.sources.tables import (
    read_table,
    create_local_df,
    stream_files,
    table_path,
)
from sparkmart.streaming.poll_ingest import failure_log_table
from sparkmart.streaming.runner import Run
from sparkmart.streaming.upsert import UpsertTables, start_upsert
from sparkmart.workspace import materialize, scratch_folder

_INITIAL_LOAD = "initial-load"


class TrackingTables(UpsertTables):
    """The upsert tables, extended with tables for poll ingestion.

    Attributes:
        records: every valid record with its assigned ``record_id``.
        last_id: the maximum record id so far (the high-water mark).
        failures: the failed polls and rejected records.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = AppendTable(
            spark, f"{folder}/records", extend(POLLED_STATUS, record_id=BIGINT)
        )
        aggregations = {"record_id": F.max}
        self.last_id = AggregateTable(
            spark,
            f"{folder}/last_id",
            build_schema(record_id=BIGINT),
            keys=[],
            combine=aggregations,
        )
        self.failures = failure_log_table(spark, f"{folder}/failures")

    def load(self, status: DataFrame) -> None:
        """Run the initial load of the status table. Repeated calls have no effect."""
        self._write_with_last_id(
            self.status, with_null_log_position(status), _INITIAL_LOAD
        )

    def accept(self, batch: DataFrame, token: str) -> DataFrame:
        """Log a batch's failures, then store and return its valid records with ids that are stable across retries."""
        self.failures.write(batch.filter(F.isnotnull("failure")), token)
        last_id = self.last_id.read(before=token).first().record_id or 0
        numbered = with_row_number(
            batch.filter(F.isnull("failure")), RECORD_KEY, "number"
        )
        self._write_with_last_id(
            self.records,
            numbered.withColumn("record_id", F.col("number") + last_id),
            token,
        )
        return self.records.read_write(token)

    def gained_rows(self) -> DataFrame:
        """Return the status rows inserted from polls, each with its position in the poll."""
        record_keys = self.records.read().select(*RECORD_KEY, "record_id")
        min_id = record_keys.agg(F.min("record_id")).first()[0]
        # Rows from the initial load all have lower ids, so scans skip them using Parquet statistics.
        inserted_rows = self.status.read().filter(F.col("record_id") >= min_id)
        return record_keys.join(inserted_rows, "record_id").select(
            *RECORD_KEY, *BUS_STATUS.names
        )

    def _write_with_last_id(
        self, table: AppendTable, df: DataFrame, token: str
    ) -> None:
        """Write ``df``, which must have unique keys, to ``table``, and its maximum record id to ``last_id``.

        The input is rescanned only if the maximum was not observed, e.g. after a failure between the two writes.
        """
        max_id = None
        if not table.has(token):
            observation = Observation()
            table.write(
                df.observe(observation, F.max("record_id").alias("greatest")),
                token,
                unique=True,
            )
            # Spark drops the observed metrics of an empty shuffle, in which case reading them fails.
            with suppress(Py4JJavaError):
                max_id = observation.get["greatest"]
        if max_id is None:
            self.last_id.write(df, token)
        else:
            self.last_id.write(
                create_local_df(table.spark, [(max_id,)], self.last_id.schema),
                token,
                unique=True,
            )


def start_publishing(
    polls: DataFrame, tables: TrackingTables, messages: str, run: Run
) -> StreamingQuery:
    """Publish a create message per valid record. Each batch is written atomically to ``<messages>/batch-<token>``."""
    spark = polls.sparkSession

    def publish_batch(batch: DataFrame, token: str) -> None:
        if not files.exists(spark, f"{messages}/batch-{token}"):
            with replacing(spark, f"{messages}/batch-{token}") as staging_path:
                create_messages(tables.accept(materialize(batch), token)).write.parquet(
                    staging_path
                )

    return run.start(convert_polls(polls), "bus-poll-messages", publish_batch)


def run_tracking(
    status: DataFrame, polls: str, messages: str, folder: str, run: Run
) -> TrackingTables:
    """Run the publish and upsert queries on the ``TrackingTables`` under ``folder``, seeded with ``status``.

    They process all available data sequentially. With ``run.every``, they run concurrently until either terminates.
    """
    spark = status.sparkSession
    tables = TrackingTables(spark, folder)
    tables.load(status)
    publish_run, upsert_run = (
        replace(run, checkpoint=f"{run.checkpoint}/{name}")
        for name in ("polls", "messages")
    )

    publish_query = start_publishing(
        stream_files(spark, polls, "bus_polls"), tables, messages, publish_run
    )
    if not run.every:
        publish_query.awaitTermination()
    upsert_query = start_upsert(spark, f"{messages}/batch-*", folder, upsert_run)
    try:
        while not upsert_query.awaitTermination(1):
            if run.every and publish_query.awaitTermination(1):
                break
    finally:
        publish_query.stop()
        upsert_query.stop()
    return tables


def bus_tracking_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest all polls via CDC messages into a table seeded with ``bus_status``, and return the inserted rows."""
    folder = folder or scratch_folder(spark, "bus-tracking")
    status = read_table(spark, data_dir, "bus_status")
    polls = table_path(data_dir, "bus_polls")
    return run_tracking(
        status, polls, f"{folder}/messages", folder, Run.under(folder)
    ).gained_rows()
