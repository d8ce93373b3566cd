"""Read landing folders as DataFrames of file listings and file lines.

A delivery is either a single file or a folder of Spark part files. A folder counts as landed only once the job
writing it has completed.
"""

import re
from collections.abc import Sequence
from datetime import datetime, timezone
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart import files
from sparkmart.schemas import FEED_LINES, LANDING_OBJECTS
from sparkmart.sources.tables import create_local_df
from sparkmart.workspace import materialize


def find_delivered_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> dict[str, files.FileEntry]:
    """Return the complete deliveries directly in ``folder`` that match the glob ``pattern``, keyed by path."""
    entries_by_path = {
        f"{folder}/{entry.name}": entry for entry in files.list_entries(spark, folder)
    }
    return {
        path: entry
        for path, entry in entries_by_path.items()
        if fnmatchcase(entry.name, pattern)
        and (entry.size is not None or files.is_complete(spark, path))
    }


def list_landing(
    spark: SparkSession, folders: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """List the deliveries in a few folders, using the ``landing_objects`` schema with the folder as ``bucket_name``.

    Spark's ``binaryFile`` source would miss empty files, which count as landed. For thousands of buckets, use
    the object store's inventory table instead.
    """
    rows = []
    for folder in folders:
        for path, (name, size, modified_ms) in find_delivered_files(
            spark, folder, pattern
        ).items():
            modified_at = datetime.fromtimestamp(modified_ms / 1000, timezone.utc)
            rows.append(
                (
                    folder,
                    name,
                    files.total_bytes(spark, path) if size is None else size,
                    modified_at,
                )
            )
    return create_local_df(spark, rows, LANDING_OBJECTS)


def read_landed_lines(
    spark: SparkSession, folder: str, pattern: str = "*.csv"
) -> DataFrame:
    """Read the deliveries in ``folder`` as numbered lines with the ``feed_lines`` schema.

    Large files are read in parallel splits, with line numbers derived from the splits' cumulative line counts.
    The part files in a folder are numbered as a single file with one header.
    """
    # Escape glob characters, since Spark treats every path as a glob pattern.
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        for path in find_delivered_files(spark, folder, pattern)
    ]
    if not paths:
        return create_local_df(spark, [], FEED_LINES)
    lines_df = materialize(
        spark.read.text(paths).select(
            F.col("_metadata.file_path").alias("part"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )

    encoded_name = F.regexp_extract("part", r"([^/]+)(?:/part-[^/]*)?\z", 1)
    file_window = Window.partitionBy("file_name").orderBy("part", "split")
    duplicate_header_count = (
        (F.col("split") == 0) & (F.row_number().over(file_window) > 1)
    ).cast("int")
    splits_df = (
        lines_df.groupBy("part", "split")
        .agg(F.count("*").alias("lines"), F.max("place").alias("last_place"))
        .withColumn(
            "file_name", F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
        )
        .withColumn("lines", F.col("lines") - duplicate_header_count)
        .withColumn("last_line_no", F.sum("lines").over(file_window))
    )
    offset_from_end = F.col("last_place") - F.col("place")
    return (
        lines_df.join(splits_df, ["part", "split"])
        .filter(offset_from_end < F.col("lines"))
        .select(
            "file_name",
            (F.col("last_line_no") - offset_from_end).alias("line_no"),
            "line_text",
        )
    )
