"""Stream poll responses into a JDBC table and log the polls and records that fail conversion."""

from pathlib import Path
from urllib.parse import urlsplit
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.concurrency import run_together
from sparkmart.schemas import BIGINT, INT, TEXT, build_schema
from sparkmart.sinks.incremental import AppendTable
from sparkmart.sinks.jdbc import CONNECTIONS, JdbcTable
from sparkmart.sources.polls import POLLED_STATUS, RECORD_KEY, convert_polls
from sparkmart.sources.tables import read_table, stream_table
from sparkmart.streaming.runner import Run, cached
from sparkmart.workspace import scratch_folder

DATABASE_URL_SETTING = "spark.sparkmart.jdbc.url"
CONNECTIONS_SETTING = "spark.sparkmart.jdbc.connections"

# ``element_no`` is null when the entire poll failed.
FAILURE = build_schema(poll_id=BIGINT, element_no=INT, failure=TEXT)


def status_table(
    spark: SparkSession,
    url: str,
    name: str = "bus_status",
    connections: int = CONNECTIONS,
    **properties: str,
) -> JdbcTable:
    """Return the JDBC table of polled positions at ``url``, read and written by up to ``connections`` tasks."""
    return JdbcTable(
        spark, url, name, POLLED_STATUS, RECORD_KEY, properties, connections
    )


def failure_log_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, FAILURE)


def start_ingest(
    polls: DataFrame, table: JdbcTable, failure_log: AppendTable, run: Run
) -> StreamingQuery:
    """Insert each valid record once into a ``status_table`` and append failures to a ``failure_log_table``."""
    table.create_if_missing()

    def write_batch(batch: DataFrame, token: str) -> None:
        with cached(batch):
            writes = [
                lambda: table.write(batch.filter(F.isnull("failure"))),
                lambda: failure_log.write(batch.filter(F.isnotnull("failure")), token),
            ]
            run_together(batch.sparkSession, writes)

    return run.start(convert_polls(polls), "bus-poll-ingest", write_batch)


def embedded_database_url(spark: SparkSession, folder: str) -> str:
    """Return the JDBC URL of a Derby database in ``folder``. It runs in this JVM, so it requires ``local[n]``."""
    master = spark.sparkContext.master
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Executors on {master} cannot see an embedded database; set {DATABASE_URL_SETTING}."
        )
    path = Path(urlsplit(folder).path)
    path.parent.mkdir(parents=True, exist_ok=True)
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{path}.log"
    )
    return f"jdbc:derby:{path};create=true"


def bus_poll_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream all polls into a table whose name is derived from ``folder``, and return its contents.

    The table is created in the database at ``spark.sparkmart.jdbc.url``, or in an embedded one if that is unset.
    ``spark.sparkmart.jdbc.connections`` sets how many tasks access it concurrently.
    """
    folder = folder or scratch_folder(spark, "poll-ingest")
    url = spark.conf.get(DATABASE_URL_SETTING, None) or embedded_database_url(
        spark, f"{folder}/database"
    )
    connections = int(spark.conf.get(CONNECTIONS_SETTING, str(CONNECTIONS)))
    table = status_table(
        spark, url, f"bus_status_{crc32(folder.encode()):08x}", connections
    )
    polls = stream_table(spark, data_dir, "bus_polls")
    failure_log = failure_log_table(spark, f"{folder}/failures")
    start_ingest(polls, table, failure_log, Run.under(folder)).awaitTermination()
    return table.read()


def poll_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingest: return every record as it would be inserted, or with its failure reason."""
    return convert_polls(read_table(spark, data_dir, "bus_polls"))
