"""Position service monitoring: poll outcomes, outages, and response field profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import DAY_MS, HOUR_MS, floor_ms, epoch_ms_to_timestamp
from sparkmart.functions.json_values import members, token_text
from sparkmart.functions.numbers import total
from sparkmart.operators.conform import loose_name
from sparkmart.operators.projection import compute_once
from sparkmart.operators.timelines import summarize_runs
from sparkmart.schemas import BUS_STATUS
from sparkmart.sources.polls import CONVERTED, POLL_OUTCOMES, parse_polls
from sparkmart.sources.tables import read_table


def count_outcomes(polls: DataFrame) -> DataFrame:
    """Count polls by outcome, and records from successfully converted polls, per route and UTC hour."""
    hourly = parse_polls(polls).groupBy(
        "route_id",
        epoch_ms_to_timestamp(floor_ms("fetched_at", HOUR_MS)).alias("hour_start"),
    )
    return hourly.agg(
        F.count("*").alias("polls"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in POLL_OUTCOMES
        ),
        total(F.array_size("records")).alias("records"),
    )


def find_outages(polls: DataFrame) -> DataFrame:
    """Return one row per outage: consecutive polls of a route that returned no parseable response.

    An outage ends at a successful poll, even if a failed poll has the same timestamp, or after a day without polls.
    """
    outcome = F.col("outcome")
    poll_status = (
        parse_polls(polls)
        .groupBy("route_id", F.unix_millis("fetched_at").alias("fetched_ms"))
        .agg(
            F.bool_and(outcome != CONVERTED).alias("is_down"),
            F.count("*").alias("failed_polls"),
            F.count_if(outcome.isin("retry", "no_response")).alias("retryable_polls"),
        )
    )
    sums = {name: F.col(name) for name in ("failed_polls", "retryable_polls")}
    runs = summarize_runs(
        poll_status, ["route_id"], "fetched_ms", DAY_MS, same=["is_down"], sums=sums
    )
    return runs.filter("is_down").select(
        "route_id",
        epoch_ms_to_timestamp("start_ms").alias("first_failed_at"),
        epoch_ms_to_timestamp("end_ms").alias("last_failed_at"),
        *sums,
    )


def profile_fields(polls: DataFrame) -> DataFrame:
    """Return each raw top-level field name with its occurrence counts and the column it maps to, if any."""
    records = parse_polls(polls).select("poll_id", F.explode("records").alias("record"))
    fields = compute_once(records, members=members(F.col("record"))).select(
        "poll_id",
        F.map_keys("members").alias("names"),
        F.posexplode("members").alias("place", "name", "value"),
    )
    is_first_in_record = F.array_position("names", F.col("name")) == F.col("place") + 1
    matches = (
        F.when(loose_name(F.col("field_name")) == loose_name(F.lit(name)), name)
        for name in BUS_STATUS.names
    )
    return (
        fields.filter(is_first_in_record)
        .groupBy(token_text(F.col("name")).alias("field_name"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.isnull("value")).alias("null_count"),
            F.count_distinct("poll_id").alias("poll_count"),
        )
        .select(
            "field_name",
            F.coalesce(*matches).alias("column_name"),
            "record_count",
            "null_count",
            "poll_count",
        )
    )


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count poll outcomes per route and hour."""
    return count_outcomes(read_table(spark, data_dir, "bus_polls"))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report position service outages per route, with the number of retryable polls in each."""
    return find_outages(read_table(spark, data_dir, "bus_polls"))


def poll_field_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how source fields map to columns, including unmapped fields that are silently ignored."""
    return profile_fields(read_table(spark, data_dir, "bus_polls"))
