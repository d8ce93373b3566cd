"""Track deliveries in landing buckets using an object listing with the ``landing_objects`` schema."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.defaults import FIRST_FEED_DATE, LAST_FEED_DATE
from sparkmart.functions.dates import utc_date
from sparkmart.functions.file_names import (
    extract_delivery_date,
    extract_delivery_feed,
    build_file_name_column,
    parse_file_name,
)
from sparkmart.functions.numbers import total
from sparkmart.operators.projection import compute_once
from sparkmart.schemas import FEEDS
from sparkmart.sources.tables import read_table


def with_file_name_parts(df: DataFrame, name_col: str = "object_key") -> DataFrame:
    """Add ``table_name``, ``file_date`` and ``date_form`` parsed from the file name, or nulls if it is unrecognized."""
    return compute_once(df, _parts=parse_file_name(name_col)).select(
        *df.columns, "_parts.*"
    )


def filter_feed_files(df: DataFrame, name_col: str = "object_key") -> DataFrame:
    """Keep rows with a valid feed file name, adding ``feed`` and ``file_date``."""
    feed_files = compute_once(df, file_date=extract_delivery_date(name_col)).filter(
        F.isnotnull("file_date")
    )
    return feed_files.withColumn("feed", extract_delivery_feed(name_col))


def _explode_feeds() -> Column:
    return F.explode(F.lit(list(FEEDS))).alias("feed")


def count_feeds_per_day(
    listing: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count how many of the five feeds landed and sum their sizes, for each bucket and day in the date range."""
    dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("file_date")
    date_spine = listing.select("bucket_name").distinct().select("bucket_name", dates)
    landed = filter_feed_files(listing).filter(
        F.col("file_date").between(start_date, end_date)
    )
    return (
        date_spine.unionByName(landed, allowMissingColumns=True)
        .groupBy("bucket_name", "file_date")
        .agg(
            F.count("feed").cast("int").alias("feeds_present"),
            (F.count("feed") == len(FEEDS)).alias("is_ready"),
            F.count_if(F.col("size_bytes") == 0).cast("int").alias("empty_files"),
            total("size_bytes").alias("total_bytes"),
        )
    )


def find_missing_feeds(
    listing: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the expected files missing from each bucket in the date range, with the feed's previous delivery date.

    Missing dates are derived from the gap after each delivery. A sentinel row with a null date for each bucket
    and feed covers the period before the first delivery.
    """
    sentinels = (
        listing.select("bucket_name").distinct().select("bucket_name", _explode_feeds())
    )
    landed = filter_feed_files(listing).select(
        "bucket_name", "feed", F.col("file_date").alias("last_landed_date")
    )
    feed_window = Window.partitionBy("bucket_name", "feed").orderBy("last_landed_date")
    gaps = sentinels.unionByName(landed, allowMissingColumns=True).withColumns(
        {
            "gap_start": F.greatest(
                F.date_add("last_landed_date", 1), F.lit(start_date)
            ),
            "gap_end": F.least(
                F.date_sub(F.lead("last_landed_date").over(feed_window), 1),
                F.lit(end_date),
            ),
        }
    )
    return (
        gaps.filter(F.col("gap_start") <= F.col("gap_end"))
        .withColumn("file_date", F.explode(F.sequence("gap_start", "gap_end")))
        .withColumn("expected_key", build_file_name_column("feed", "file_date"))
        .select("bucket_name", "feed", "file_date", "expected_key", "last_landed_date")
    )


def get_latest_files(listing: DataFrame) -> DataFrame:
    """Return the latest ISO-dated file and the version count for each bucket and table."""
    iso_files = with_file_name_parts(listing).filter(F.col("date_form") == "iso")
    latest_date = F.max("file_date")
    return iso_files.groupBy("bucket_name", "table_name").agg(
        latest_date.alias("file_date"),
        F.concat_ws(
            "/", "bucket_name", build_file_name_column("table_name", latest_date)
        ).alias("location"),
        F.max_by("size_bytes", "file_date").alias("size_bytes"),
        F.count("*").alias("versions"),
    )


def list_required_files(listing: DataFrame) -> DataFrame:
    """List the five files required by the next day's run, for each bucket and UTC day on which any object landed."""
    dates = listing.select(
        "bucket_name", utc_date(F.unix_millis("modified_at")).alias("file_date")
    ).distinct()
    required = dates.select(
        "*", F.date_add("file_date", 1).alias("check_date"), _explode_feeds()
    )
    location = F.concat_ws(
        "/", "bucket_name", build_file_name_column("feed", "file_date")
    )
    return required.select(
        "bucket_name", "check_date", "feed", location.alias("location")
    )


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all landed objects with the table and date parsed from each name, in any supported date format."""
    return with_file_name_parts(read_table(spark, data_dir, "landing_objects"))


def feed_completeness(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_FEED_DATE,
    end_date: date = LAST_FEED_DATE,
) -> DataFrame:
    """Count how many of the five feeds landed, per bucket and day."""
    return count_feeds_per_day(
        read_table(spark, data_dir, "landing_objects"), start_date, end_date
    )


def missing_feeds(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_FEED_DATE,
    end_date: date = LAST_FEED_DATE,
) -> DataFrame:
    """List the required files that never landed."""
    return find_missing_feeds(
        read_table(spark, data_dir, "landing_objects"), start_date, end_date
    )


def feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest file for each bucket and table."""
    return get_latest_files(read_table(spark, data_dir, "landing_objects"))


def feed_names_for_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files required by each bucket's daily run."""
    return list_required_files(read_table(spark, data_dir, "landing_objects"))
