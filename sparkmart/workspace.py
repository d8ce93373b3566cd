"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkmart import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_owned_folders: ContextVar[list[str]] = ContextVar("own_folders")
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if configured_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="sparkmart-")
        )
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    folder = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _owned_folders.get([]).append(folder)
    return folder


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and return a DataFrame that reads them back.

    Downstream steps avoid recomputation and get column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "intermediate")
    rows.write.parquet(folder, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def drop_materialized(materialized_df: DataFrame) -> None:
    """Delete the folder backing a ``materialize`` result. The DataFrame must not be read afterwards."""
    _remove_owned_folder(
        materialized_df.sparkSession, _materialized_folders.pop(materialized_df)
    )


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass. If ``condition`` is given, count only matching rows."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def short_lived_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate folders created in the block, so streams and commands do not accumulate them."""
    created_folders = []
    reset_token = _owned_folders.set(created_folders)
    try:
        yield
    finally:
        _owned_folders.reset(reset_token)
        for folder in created_folders:
            _remove_owned_folder(spark, folder)


def _remove_owned_folder(spark: SparkSession, folder: str) -> None:
    filesystem, path = files.get_filesystem_and_path(spark, folder)
    filesystem.delete(path, True)


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, preserving the partitions and the row order within each."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _owned_folders.get([]).append(
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpointed_df
