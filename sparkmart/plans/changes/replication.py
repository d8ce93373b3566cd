"""CDC replication checks: replay the log, reconcile the replica with the source, and audit log continuity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.defaults import RECOVERY_POINT
from sparkmart.operators.blocks import previous_row
from sparkmart.operators.latest import latest_per_key
from sparkmart.operators.partitioning import hint_no_broadcast
from sparkmart.plans.changes.log import apply_record_window, deduplicate_changes
from sparkmart.schemas import BUS_STATUS
from sparkmart.sinks.status_tables import with_null_log_position
from sparkmart.sources.messages import (
    EVENT_ORDER,
    LOG_ORDER,
    ROW_KEY,
    extract_after_images,
    changed_record_id,
    parse_messages,
    extract_row_changes,
)
from sparkmart.sources.tables import read_table
from sparkmart.workspace import materialize

DRIFT_CATEGORIES = ("in_step", "deleted_at_source", "moved_route", "outdated")


def apply_changes(status: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of ``extract_row_changes`` to ``status``. Unaffected rows pass through without a sort."""
    latest = materialize(latest_per_key(changes, ["record_id"], LOG_ORDER))
    return status.join(latest, "record_id", "left_anti").union(
        latest.filter(F.col("op") != "d").select(*BUS_STATUS.names)
    )


def table_as_of(status: DataFrame, messages: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the source table by applying the changes committed at or before ``as_of``.

    A change without a commit time is included if it precedes, in log order, a change committed by then.
    """
    changes = materialize(extract_row_changes(parse_messages(messages)))
    is_committed = F.col("commit_ms") <= F.unix_millis(F.lit(as_of))
    log_position = F.struct(*LOG_ORDER)
    last_committed = changes.filter(is_committed).agg(F.max(log_position)).scalar()
    return apply_changes(
        status, changes.filter(F.coalesce(is_committed, log_position < last_committed))
    )


def measure_drift(status: DataFrame, messages: DataFrame) -> DataFrame:
    """Count upserted rows per route and drift category, for the records referenced in the stream.

    The upsert ignores deletes, includes the route in its key, and prioritizes event time over log order. These
    cause ``deleted_at_source``, ``moved_route`` and ``outdated`` drift from the source table, respectively.
    """
    parsed = materialize(
        parse_messages(messages).select(
            "op", "before", "after", "commit_ms", *LOG_ORDER
        )
    )
    changed_ids = parsed.select(
        F.explode(F.array("before.record_id", "after.record_id")).alias("record_id")
    )
    affected = materialize(
        status.join(changed_ids.distinct(), "record_id", "left_semi")
    )

    upserted = latest_per_key(
        with_null_log_position(affected).unionByName(extract_after_images(parsed)),
        ROW_KEY,
        EVENT_ORDER,
    )
    row = F.struct(*BUS_STATUS.names)
    source = apply_changes(affected, extract_row_changes(parsed)).select(
        "record_id", row.alias("source")
    )
    drift = (
        F.when(F.isnull("source"), "deleted_at_source")
        .when(~F.col("source.route_id").eqNullSafe(F.col("route_id")), "moved_route")
        .when(F.col("source") != row, "outdated")
        .otherwise("in_step")
    )
    by_route = (
        upserted.join(source, "record_id", "left")
        .withColumn("drift", drift)
        .groupBy("route_id")
    )
    return by_route.agg(
        *(F.count_if(F.col("drift") == name).alias(name) for name in DRIFT_CATEGORIES)
    )


def _image_pairs(messages: DataFrame) -> DataFrame:
    """Return deduplicated changes with their ``before`` and ``after`` images."""
    parsed = parse_messages(messages).select(
        changed_record_id().alias("record_id"), "op", "before", "after", *LOG_ORDER
    )
    return deduplicate_changes(parsed.filter(F.isnotnull("record_id")))


def audit_continuity(status: DataFrame, messages: DataFrame) -> DataFrame:
    """Check each change against its record's previous state, and count the results per log file and operation.

    Any ``verdict`` other than ``follows`` indicates a lost or corrupt message. An update or delete may have no
    previous state (``unknown_record``), a mismatched before image (``differs``) or none (``unverifiable``).
    A create may conflict with an existing record (``collides``).
    """
    with_result = _image_pairs(messages).withColumn(
        "result", F.when(F.col("op") != "d", F.col("after"))
    )
    changes = materialize(
        apply_record_window(with_result.drop("after"), previous=previous_row("result"))
    )
    affected = status.join(
        changes.select("record_id").distinct(), "record_id", "left_semi"
    )
    initial = affected.select("record_id", F.struct(*BUS_STATUS.names).alias("initial"))

    previous_state = F.when(F.isnull("previous"), F.col("initial")).otherwise(
        F.col("previous.result")
    )
    verdict = (
        F.when((F.col("op") == "c") & previous_state.isNotNull(), "collides")
        .when(F.col("op").isin("c", "r"), "follows")
        .when(previous_state.isNull(), "unknown_record")
        .when(F.isnull("before"), "unverifiable")
        .when(F.col("before") != previous_state, "differs")
        .otherwise("follows")
    )
    grouped = changes.join(hint_no_broadcast(initial), "record_id", "left").groupBy(
        "log_file", "op", verdict.alias("verdict")
    )
    return grouped.agg(
        F.count("*").alias("changes"), F.min("log_pos").alias("first_log_pos")
    )


def count_changed_columns(messages: DataFrame) -> DataFrame:
    """Count value changes per column, including to and from null, across deduplicated updates with both images."""
    updates = _image_pairs(messages).filter(
        (F.col("op") == "u") & F.isnotnull("before")
    )
    column_stats = []
    for name in BUS_STATUS.names:
        old = F.col("before")[name]
        new = F.col("after")[name]
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("updates"),
                F.count_if(~old.eqNullSafe(new)).alias("changed"),
                F.count_if(old.isNotNull() & new.isNull()).alias("cleared"),
                F.count_if(old.isNull() & new.isNotNull()).alias("filled"),
            )
        )
    return updates.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def _read_status_and_messages(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("bus_status", "bus_changes")]


def cdc_table_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = RECOVERY_POINT
) -> DataFrame:
    """Reconstruct the status table at the given timestamp, for point-in-time recovery."""
    return table_as_of(*_read_status_and_messages(spark, data_dir), as_of)


def cdc_upsert_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the upserted table and the source table, per route."""
    return measure_drift(*_read_status_and_messages(spark, data_dir))


def cdc_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate lost or corrupt CDC messages in the log."""
    return audit_continuity(*_read_status_and_messages(spark, data_dir))


def cdc_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are updated, to identify stable partition columns and keys for a replica."""
    return count_changed_columns(read_table(spark, data_dir, "bus_changes"))
