"""Sink tables for ``bus_status``. Each row carries the log position of the change event that produced it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.schemas import BOOLEAN, BUS_STATUS, extend
from sparkmart.sinks.incremental import UpsertTable
from sparkmart.sources.messages import (
    EVENT_ORDER,
    LOG_ORDER,
    LOG_POSITION,
    route_column,
)

STATUS_WITH_LOG_POSITION = extend(BUS_STATUS, **LOG_POSITION)


def status_by_route_table(
    spark: SparkSession,
    path: str,
    image_schema: StructType = BUS_STATUS,
    packed: bool = False,
) -> UpsertTable:
    """Return a table of the latest row by event time per route and record, partitioned by route."""
    route_col = route_column(image_schema)
    schema = extend(image_schema, **LOG_POSITION)
    layout = {
        "partition_by": [route_col],
        "cluster_by": ["record_id"],
        "packed": packed,
    }
    return UpsertTable(
        spark, path, schema, keys=[route_col, "record_id"], order=EVENT_ORDER, **layout
    )


def status_mirror_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return a table of the latest change per record. Soft deletes stop stale messages from restoring a record."""
    return UpsertTable(
        spark,
        path,
        extend(STATUS_WITH_LOG_POSITION, is_deleted=BOOLEAN),
        keys=["record_id"],
        order=LOG_ORDER,
    )


def vehicle_board(spark: SparkSession, path: str) -> UpsertTable:
    """Return a table of the latest row by event time per vehicle."""
    return UpsertTable(
        spark, path, STATUS_WITH_LOG_POSITION, keys=["id"], order=EVENT_ORDER
    )


def with_null_log_position(status_df: DataFrame) -> DataFrame:
    """Add a null log position to rows that predate the change stream, so they sort before any change event."""
    return status_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in LOG_POSITION.items()}
    )
