"""Replace folders via staging, so a failed run leaves the original intact and readers never see partial output."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from sparkmart import files

BACKUP_FOLDER = "_replaced"


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new hidden staging path next to ``path``. Anything left in it is deleted on exit."""
    staging_dir = files.get_sibling_path(spark, path, f".draft-{uuid.uuid4().hex}")
    try:
        yield f"{staging_dir}/rows"
    finally:
        fs, hadoop_path = files.get_filesystem_and_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` if the block succeeds.

    The previous version is backed up to the sibling folder ``_replaced/<time>``, which Spark's readers ignore.
    """
    with draft_beside(spark, path) as staging_path:
        yield staging_path
        files.mark_complete(spark, staging_path)
        if files.exists(spark, path):
            version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}/{path.rstrip('/').rpartition('/')[2]}"
            files.move(
                spark,
                path,
                files.get_sibling_path(spark, path, f"{BACKUP_FOLDER}/{version}"),
            )
        files.move(spark, staging_path, path)
