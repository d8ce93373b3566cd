"""Write and read uncompressed CSV exports that round-trip losslessly.

An export is a directory of part files, each with a header. Nulls are written as empty fields and empty strings
as ``""``. Quotes are escaped by doubling, and whitespace is preserved.
"""

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart import files
from sparkmart.schemas import TEXT
from sparkmart.sinks.staging import draft_beside, replacing

# Consumers expect an export up to this size as a single file.
SINGLE_FILE_BYTES = 107_772_160

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    df: DataFrame, path: str, single_file_bytes: int = SINGLE_FILE_BYTES
) -> int:
    """Write ``df`` to ``path``, overwriting any existing export, and return the number of rows written.

    The input is evaluated once and written in parallel. Part files are merged into one if the result fits in
    ``single_file_bytes``. The export becomes visible only once it is complete.
    """
    spark = df.sparkSession
    observation = Observation()
    output_df = df.toDF(*(name.upper() for name in df.columns)).observe(
        observation, F.count("*").alias("rows")
    )
    header_bytes = len(",".join(output_df.columns).encode()) + 1
    with replacing(spark, path) as export_dir, draft_beside(spark, path) as staging_dir:
        output_df.write.options(**_CSV_OPTIONS, compression="none").csv(staging_dir)
        part_files = _parts(spark, staging_dir)
        cumulative_sizes = accumulate(
            (files.total_bytes(spark, part) - header_bytes for part in part_files),
            initial=header_bytes,
        )
        if len(part_files) > 1 and all(
            size <= single_file_bytes for size in cumulative_sizes
        ):
            _concatenate_part_files(spark, staging_dir, header_bytes, export_dir)
        else:
            files.move(spark, staging_dir, export_dir)
    return observation.get["rows"]


def _parts(spark: SparkSession, directory: str) -> list[str]:
    return [
        f"{directory}/{name}"
        for name in files.list_names(spark, directory)
        if name.startswith("part-")
    ]


def _concatenate_part_files(
    spark: SparkSession, source_dir: str, header_bytes: int, target_dir: str
) -> None:
    """Concatenate the part files into one without parsing them, keeping only the first header."""
    is_first_part = F.col("path").endswith(
        _parts(spark, source_dir)[0].rpartition("/")[2]
    )
    skip_bytes = F.when(is_first_part, 0).otherwise(header_bytes)
    # Strip each part's trailing newline, since the text writer appends one.
    records = F.substring(
        "content", skip_bytes + 1, F.length("content") - skip_bytes - 1
    )
    parts_df = (
        spark.read.format("binaryFile")
        .load(source_dir)
        .filter(F.col("length") > skip_bytes)
    )
    sorted_df = (
        parts_df.select("path", records.cast("string").alias("records"))
        .coalesce(1)
        .sortWithinPartitions("path")
    )
    sorted_df.select("records").write.text(target_dir, compression="none", lineSep="\n")
    (merged_file,) = _parts(spark, target_dir)
    files.move(spark, merged_file, f"{merged_file.removesuffix('.txt')}.csv")


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV export, failing on malformed records. Without a ``schema``, all columns are read as strings.

    Only string columns can contain line breaks, so only exports that have them are read in multiline mode,
    which makes files non-splittable.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS,
        mode="FAILFAST",
        multiLine=schema is None or any(field.dataType == TEXT for field in schema),
        # Spark maps unquoted empty fields to nullValue, then nullValue to null. Use a random sentinel because
        # the default, the empty string, would turn quoted empty fields into nulls as well.
        nullValue=uuid.uuid4().hex,
    )
    return (reader if schema is None else reader.schema(schema)).csv(path)
