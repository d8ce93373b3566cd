"""Batch processing of the CDC log: record version history, latest after images, and event-time lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import HOUR_MS, MINUTE_MS
from sparkmart.functions.geo import has_valid_position
from sparkmart.functions.numbers import integer_divide
from sparkmart.operators.blocks import (
    BlockWindowFunction,
    next_row,
    apply_across_blocks,
    running_max,
    running_sum,
)
from sparkmart.operators.latest import earliest_per_key, latest_per_key
from sparkmart.plans.fleet.reports import has_valid_time
from sparkmart.schemas import BUS_STATUS
from sparkmart.sources.messages import (
    DATABASE_POSITION,
    EVENT_ORDER,
    LOG_ORDER,
    ROW_KEY,
    STREAM_POSITION,
    extract_after_images,
    parse_messages,
    extract_row_changes,
)
from sparkmart.sources.tables import read_table
from sparkmart.workspace import materialize

# Inclusive upper bound of each lateness band; the final band, over_1h, is unbounded.
LATENESS_BANDS = {"on_time": 0, "up_to_2m": 2 * MINUTE_MS, "up_to_1h": HOUR_MS}

# Block sizes that limit how much one task sorts at a time: log bytes per record, and offsets per partition.
BLOCK_LOG_BYTES = 2**20
BLOCK_OFFSETS = 2**14


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by record and database log position, keeping the earliest message."""
    return earliest_per_key(changes, ["record_id", *DATABASE_POSITION], STREAM_POSITION)


def apply_record_window(
    changes: DataFrame, /, **functions: BlockWindowFunction
) -> DataFrame:
    """Apply window ``functions`` over each record's deduplicated changes using ``apply_across_blocks``."""
    block = F.struct("log_file", integer_divide("log_pos", BLOCK_LOG_BYTES))
    return apply_across_blocks(
        materialize(changes),
        keys=["record_id"],
        block=block,
        order=DATABASE_POSITION,
        **functions,
    )


def build_record_versions(messages: DataFrame) -> DataFrame:
    """Build one version per record change, in log order, valid from its commit time until the next change's."""
    changes = extract_row_changes(parse_messages(messages)).select(
        "record_id", *LOG_ORDER, "op", "route_id", "kph", "event_time", "commit_ms"
    )
    versions = apply_record_window(
        deduplicate_changes(changes),
        version_no=running_sum(F.lit(1)),
        successor=next_row("commit_ms"),
    )
    return versions.select(
        "record_id",
        F.col("version_no").cast("int"),
        "op",
        "route_id",
        "kph",
        "event_time",
        F.col("commit_ms").alias("valid_from_ms"),
        F.col("successor.commit_ms").alias("valid_to_ms"),
        (F.isnull("successor") & (F.col("op") != "d")).alias("is_current"),
    )


def get_latest_images(messages: DataFrame) -> DataFrame:
    """Return the latest after image by event time for each route and record, with its log position."""
    return latest_per_key(
        extract_after_images(parse_messages(messages)), ROW_KEY, EVENT_ORDER
    )


def extract_vehicle_positions(messages: DataFrame) -> DataFrame:
    """Return after images that have a vehicle ID, a valid event time and valid coordinates, with their log position."""
    images = parse_messages(messages).select("after.*", *LOG_ORDER)
    return images.filter(F.isnotnull("id") & has_valid_time() & has_valid_position())


def measure_lateness(messages: DataFrame) -> DataFrame:
    """Summarize message lateness per partition and band, relative to the running maximum event time."""
    events = parse_messages(messages).select(
        "msg_partition", "msg_offset", "after.event_time"
    )
    with_max_time = apply_across_blocks(
        materialize(events.filter(F.col("event_time") > 0)),
        keys=["msg_partition"],
        block=integer_divide("msg_offset", BLOCK_OFFSETS),
        order=["msg_offset"],
        newest_time=running_max(F.col("event_time")),
    )
    lateness = F.col("newest_time") - F.col("event_time")
    band = F.coalesce(
        *(F.when(lateness <= limit, name) for name, limit in LATENESS_BANDS.items()),
        F.lit("over_1h"),
    )
    return with_max_time.groupBy("msg_partition", band.alias("band")).agg(
        F.count("*").alias("message_count"),
        F.max(lateness).alias("max_lateness_ms"),
        F.avg(lateness).alias("mean_lateness_ms"),
    )


def cdc_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CDC log to record versions with validity intervals, for point-in-time queries."""
    return build_record_versions(read_table(spark, data_dir, "bus_changes"))


def cdc_precombine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the upserted table from archived messages in one batch, without replaying the stream."""
    return get_latest_images(read_table(spark, data_dir, "bus_changes")).select(
        *BUS_STATUS.names
    )


def cdc_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event-time lateness in the stream, to help choose an allowed lateness threshold."""
    return measure_lateness(read_table(spark, data_dir, "bus_changes"))
