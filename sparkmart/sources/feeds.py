"""Read CSV feeds from a table of lines (``file_name``, ``line_no``, ``line_text``); line 1 is the header.

Lines are parsed independently, so parallelism follows the partitioning of the lines, regardless of file size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparkmart.defaults import RUN_DATE
from sparkmart.functions.csv_fields import has_valid_quoting, split_fields, strict_cast
from sparkmart.functions.file_names import file_name
from sparkmart.operators.projection import compute_once
from sparkmart.schemas import FEEDS, TEXT
from sparkmart.sources.tables import read_table

LOADED = "loaded"


def filter_snapshot_lines(lines_df: DataFrame, feed: str, day: date) -> DataFrame:
    """Return the lines of the feed's snapshot for ``day``."""
    return lines_df.filter(F.col("file_name") == file_name(feed, day))


def parse_lines(
    lines_df: DataFrame, schema: StructType, keep_headers: bool = False
) -> DataFrame:
    """Parse data lines by position into the typed columns of ``schema``, adding ``outcome`` and ``bad_column``.

    ``outcome`` is ``field_count`` for an unclosed quote or a wrong number of fields, ``bad_value`` if a value is
    invalid for its column (``bad_column`` names the leftmost), and ``loaded`` otherwise. With ``keep_headers``,
    header lines are included with a null outcome, so that header-only files still appear.
    """
    text = F.col("line_text")
    is_data = F.col("line_no") > 1
    input_df = lines_df if keep_headers else lines_df.filter(is_data)
    split_df = compute_once(
        input_df, _fields=F.when(has_valid_quoting(text), split_fields(text))
    )
    fields = [(field, F.get("_fields", i)) for i, field in enumerate(schema)]
    typed_df = compute_once(
        split_df,
        **{field.name: strict_cast(value, field.dataType) for field, value in fields}
    )

    has_all_fields = F.size("_fields") == len(schema)
    bad_column = F.coalesce(
        *(
            F.when(_is_invalid_field(field, value), field.name)
            for field, value in fields
        )
    )
    outcome = F.when(F.col("bad_column").isNotNull(), "bad_value").when(
        has_all_fields, LOADED
    )
    return (
        typed_df.withColumn("bad_column", F.when(has_all_fields, bad_column))
        .withColumn("outcome", F.when(is_data, outcome.otherwise("field_count")))
        .drop("_fields")
    )


def _is_invalid_field(field: StructField, raw_value: Column) -> Column:
    is_null = F.isnull(field.name)
    return is_null & (raw_value != "") if field.nullable else is_null


def parse_valid_rows(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return typed rows for the lines that conform to ``schema``, with their file name and line number."""
    return (
        parse_lines(lines_df, schema)
        .filter(F.col("outcome") == LOADED)
        .drop("line_text", "outcome", "bad_column")
    )


def read_snapshot(lines_df: DataFrame, feed: str, day: date) -> DataFrame:
    """Return the valid rows of the feed's snapshot for ``day``."""
    return parse_valid_rows(
        filter_snapshot_lines(lines_df, feed, day), FEEDS[feed]
    ).select(*FEEDS[feed].names)


def scan_untyped(lines_df: DataFrame, feed: str, day: date) -> DataFrame:
    """Read a snapshot as string columns named by its header, and register it as the temporary view ``feed``.

    No validation is applied: short lines are padded with nulls, long ones are truncated, and only empty lines are
    skipped. A snapshot without a header line uses the column names from the feed's schema.
    """
    snapshot_df = filter_snapshot_lines(lines_df, feed, day)
    fields = split_fields(F.col("line_text"))
    header = snapshot_df.filter(F.col("line_no") == 1).select(fields).first()
    columns = [name.lower() for name in header[0]] if header else FEEDS[feed].names
    split_df = compute_once(
        snapshot_df.filter((F.col("line_no") > 1) & (F.col("line_text") != "")),
        _fields=fields,
    )
    df = split_df.select(
        *(
            strict_cast(F.get("_fields", i), TEXT).alias(name)
            for i, name in enumerate(columns)
        )
    )
    df.createOrReplaceTempView(feed)
    return df


def csv_untyped_scan(
    spark: SparkSession, data_dir: str, feed: str = "sales", day: date = RUN_DATE
) -> DataFrame:
    """Read a landed file as string columns, for example to debug a failed load."""
    return scan_untyped(read_table(spark, data_dir, "feed_lines"), feed, day)
