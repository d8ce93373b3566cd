"""Helpers for materializing corpus-sized intermediate results and for direct file I/O from tasks."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from sparkmart import files
from sparkmart.workspace import materialize

_LOW_FOOTPRINT_CONFIG = {
    # Shuffle files are no longer needed once the write completes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the executor and its Python worker hold several copies of each batch of texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def lean_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that minimize the disk and memory usage of writes."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONFIG}
    try:
        for name, value in _LOW_FOOTPRINT_CONFIG.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the cluster's shared storage with zstd compression and read it back."""
    with lean_writes(df.sparkSession):
        return materialize(df, compression="zstd")


@dataclass(frozen=True)
class TaskFolder:
    """A shared folder that tasks access directly, on a mounted disk, HDFS, S3 or any other Arrow filesystem."""

    uri: str

    def _locate(self, name: str) -> tuple[FileSystem, str]:
        fs, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self.uri))
        return fs, f"{path}/{name}"

    def open(self, name: str) -> pa.NativeFile:
        fs, path = self._locate(name)
        return fs.open_input_file(path)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temp file and rename it on success, so a failed task never leaves a partial ``name``."""
        fs, temp_path = self._locate(f".{uuid.uuid4().hex}.draft")
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        fs.move(temp_path, self._locate(name)[1])


def get_task_folder(spark: SparkSession, path: str) -> TaskFolder:
    return TaskFolder(files.get_qualified_uri(spark, path))


def create_task_folder(spark: SparkSession, path: str) -> TaskFolder:
    """Create the output folder ``path``. Raises FileExistsError if it is not empty, to avoid overwriting output."""
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty.")
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return get_task_folder(spark, path)
