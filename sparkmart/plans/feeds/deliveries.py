"""Data quality checks for delivered files, covering issues that the readiness check and the load do not detect."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.csv_fields import split_fields
from sparkmart.functions.dates import utc_date
from sparkmart.functions.numbers import safe_divide
from sparkmart.plans.feeds.landing import filter_feed_files
from sparkmart.schemas import FEEDS
from sparkmart.sources.tables import read_table

# Snapshots are cumulative, so the size ratio between consecutive deliveries should stay within these bounds.
MIN_GROWTH_RATIO = 0.9
MAX_GROWTH_RATIO = 2.0


def audit_sizes(listing: DataFrame) -> DataFrame:
    """Return each delivery's delay in UTC days and its size relative to the previous non-empty delivery.

    ``verdict`` is ``empty``, ``first``, ``shrunk``, ``swollen`` or ``usual``.
    """
    size = F.col("size_bytes")
    # A bucket has at most one file per feed and date, so each window partition has at most one row per day.
    window = (
        Window.partitionBy("bucket_name", "feed")
        .orderBy("file_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    growth_ratio = safe_divide(
        size, F.last(F.when(size > 0, size), ignorenulls=True).over(window)
    )
    verdict = (
        F.when(size == 0, "empty")
        .when(F.isnull("growth"), "first")
        .when(F.col("growth") < MIN_GROWTH_RATIO, "shrunk")
        .when(F.col("growth") > MAX_GROWTH_RATIO, "swollen")
        .otherwise("usual")
    )
    days_late = F.greatest(
        F.datediff(utc_date(F.unix_millis("modified_at")), "file_date"), F.lit(0)
    )
    deliveries = filter_feed_files(listing).select(
        "bucket_name",
        "feed",
        "file_date",
        days_late.alias("days_late"),
        size,
        growth_ratio.alias("growth"),
    )
    return deliveries.withColumn("verdict", verdict)


def audit_headers(lines: DataFrame) -> DataFrame:
    """Compare each delivery's header with the declared schema, returning one row per field.

    Columns are loaded by position, so swapping two columns of the same type would silently corrupt the table.
    ``verdict`` is ``matches``, ``missing``, ``extra``, ``moved`` (matches another declared column) or ``renamed``.
    """
    header_lines = lines.select(
        "file_name",
        F.when(F.col("line_no") == 1, F.col("line_text")).alias("line_text"),
    )
    headers = (
        header_lines.distinct()
        .groupBy("file_name")
        .agg(F.lower(F.max("line_text")).alias("header"))
    )
    declared = F.coalesce(
        *(
            F.when(F.col("feed") == feed, F.lit(schema.names))
            for feed, schema in FEEDS.items()
        )
    )
    parsed_headers = filter_feed_files(headers, "file_name").withColumns(
        {
            "declared": declared,
            "found": F.coalesce(split_fields(F.col("header")), F.array()),
        }
    )
    fields = parsed_headers.select(
        "*", F.posexplode(F.arrays_zip("declared", "found")).alias("place", "name")
    )
    expected = F.col("name.declared")
    actual = F.col("name.found")
    verdict = (
        F.when(actual == expected, "matches")
        .when(actual.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .when(F.array_contains("declared", actual), "moved")
        .otherwise("renamed")
    )
    return fields.select(
        "file_name", F.col("place") + 1, expected, actual, verdict
    ).toDF("file_name", "field_no", "declared_name", "header_name", "verdict")


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries that are late, empty, or unexpectedly small or large."""
    return audit_sizes(read_table(spark, data_dir, "landing_objects"))


def feed_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed file's header against the declared column names and order."""
    return audit_headers(read_table(spark, data_dir, "feed_lines"))
