"""Read the input tables at ``<data_dir>/<name>.parquet``, each a single file or a folder of files."""

from collections.abc import Iterable, Sequence
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmart import files
from sparkmart.schemas import TABLES

# Process a backlog in batches of about this size, to limit reprocessing after a failure.
MAX_BATCH_BYTES = 256 * 2**30

LISTING_TASKS_PER_CORE = 4

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = Lock()


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids schema inference from the file footers."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_retail(spark: SparkSession, data_dir: str, *feeds: str) -> list[DataFrame]:
    """Read the warehouse tables for ``feeds``, in the given order."""
    return [read_table(spark, data_dir, f"retail_{feed}") for feed in feeds]


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with partition discovery capped at a few tasks per core, instead of one task per folder."""
    with _listing_lock:
        original_parallelism = spark.conf.get(_LISTING_TASKS_SETTING)
        max_parallelism = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        spark.conf.set(
            _LISTING_TASKS_SETTING, min(int(original_parallelism), max_parallelism)
        )
        try:
            return spark.read.schema(schema).parquet(path)
        finally:
            spark.conf.set(_LISTING_TASKS_SETTING, original_parallelism)


def stream_files(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet folder or single file at ``path``, using the schema of the table ``name``."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    source = path
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so build a glob that matches only this file.
        folder, separator, file_name = path.rpartition("/")
        source = f"{folder}{separator}{{{file_name}}}"
    return spark.readStream.schema(TABLES[name]).options(**rate_limit).parquet(source)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), name)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job report, with a known size and no Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
