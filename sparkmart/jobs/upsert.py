"""Upsert a batch of CDC messages into the status table and report reconciliation counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.numbers import total, totals
from sparkmart.operators.latest import latest_per_key
from sparkmart.sinks.incremental import UpsertTable
from sparkmart.sinks.status_tables import status_by_route_table, with_null_log_position
from sparkmart.sources.messages import (
    EVENT_ORDER,
    ROW_KEY,
    extract_after_images,
    parse_messages,
)
from sparkmart.sources.tables import read_table
from sparkmart.workspace import materialize, scratch_folder

UPSERT_OUTCOMES = ("inserted", "updated", "stale")


def upsert_batch(table: UpsertTable, messages_df: DataFrame) -> DataFrame:
    """Upsert the latest after-image for each key and return outcome counts per route.

    An incoming row is skipped as *stale* if the stored row is newer. Routes with no incoming rows are not modified.
    """
    after_images_df = extract_after_images(parse_messages(messages_df))
    latest_df = materialize(
        latest_per_key(
            after_images_df, ROW_KEY, EVENT_ORDER, F.count("*").alias("incoming_rows")
        )
    )
    target_df = table.read().select(
        *ROW_KEY, F.struct(*EVENT_ORDER).alias("stored_order")
    )
    outcome = (
        F.when(F.isnull("stored_order"), "inserted")
        .when(F.struct(*EVENT_ORDER) < F.col("stored_order"), "stale")
        .otherwise("updated")
    )
    # The semi join lets Spark broadcast a small batch instead of shuffling the table.
    matched_df = target_df.join(latest_df, list(ROW_KEY), "left_semi")
    joined_df = latest_df.join(matched_df, list(ROW_KEY), "left")
    candidates_df = materialize(
        joined_df.select(*latest_df.columns, outcome.alias("effect"))
    )
    table.write(candidates_df.filter(F.col("effect") != "stale"), unique=True)

    count_exprs = (
        F.count_if(F.col("effect") == name).alias(name) for name in UPSERT_OUTCOMES
    )
    outcome_counts_df = candidates_df.groupBy("route_id").agg(
        *totals("incoming_rows"), *count_exprs
    )
    final_totals_df = (
        table.read()
        .groupBy("route_id")
        .agg(F.count("*").alias("rows_after"), total("kph").alias("sum_kph"))
    )
    report_df = final_totals_df.join(outcome_counts_df, "route_id", "left").fillna(
        0, ["incoming_rows", *UPSERT_OUTCOMES]
    )
    rows_before = (F.col("rows_after") - F.col("inserted")).alias("rows_before")
    return report_df.select(
        "route_id",
        rows_before,
        "incoming_rows",
        *UPSERT_OUTCOMES,
        "rows_after",
        "sum_kph"
    )


def cdc_upsert_into_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``bus_status`` partitioned by route, upsert all CDC messages into it, and return a per-route report."""
    table = status_by_route_table(spark, scratch_folder(spark, "bus-status"))
    table.write(
        with_null_log_position(read_table(spark, data_dir, "bus_status")), unique=True
    )
    return upsert_batch(table, read_table(spark, data_dir, "bus_changes"))
