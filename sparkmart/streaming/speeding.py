"""Speeding alerts per vehicle, with a cooldown after each alert."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.functions.dates import MINUTE_MS, epoch_day
from sparkmart.operators.graph import resolve_roots
from sparkmart.operators.timelines import LookbackWindow
from sparkmart.plans.fleet.reports import MAX_KPH, has_valid_time
from sparkmart.schemas import BIGINT, INT, build_schema, extend
from sparkmart.sinks.incremental import AppendTable
from sparkmart.sinks.revised import VersionedTable
from sparkmart.sources.tables import stream_table
from sparkmart.streaming.runner import Run
from sparkmart.workspace import materialize, materialize_and_count, scratch_folder

SPEED_LIMIT_KPH = 50
ALERT_COOLDOWN_MS = 10 * MINUTE_MS

OFFENCE = build_schema(
    record_id=BIGINT, id=BIGINT, route_id=BIGINT, event_time=BIGINT, kph=INT
)
ALERT = extend(OFFENCE, suppressed=BIGINT)

_VEHICLE_DAY_KEY = ["id", "day"]


def compute_alerts(offences: DataFrame) -> DataFrame:
    """Return the offences at least one cooldown after the vehicle's previous alert, with the number each suppresses.

    The rule is sequential, but needs no sequential scan. A *burst* starts after a full cooldown with no offences.
    Each offence links to the latest one at least a cooldown earlier, and the hop count back to the start of its
    burst equals the number of alerts in the burst before the one that covers it. Offences with the same root
    and hop count therefore share an alert, and hop counts are computed for all offences in parallel.
    """
    first_offence = F.min(F.struct("event_time", "record_id", "route_id", "kph")).alias(
        "first"
    )
    events = materialize(
        offences.groupBy("id", "event_time").agg(
            first_offence, F.count("*").alias("offences")
        )
    )
    event_roots = resolve_roots(
        _build_predecessor_links(events.select("id", "event_time"))
    ).select("node.*", "root", "hops")
    return (
        events.join(event_roots, ["id", "event_time"])
        .groupBy("id", "root", "hops")
        .agg(F.min("first").alias("first"), (F.sum("offences") - 1).alias("suppressed"))
        .select("id", "first.*", "suppressed")
        .select(*ALERT.names)
    )


def _build_predecessor_links(events: DataFrame) -> DataFrame:
    """Link each event to the latest in its burst at least a cooldown earlier (1 hop), or else the burst start (0 hops)."""
    event_time = F.col("event_time")
    lookback = LookbackWindow(["id"], "event_time", 2 * ALERT_COOLDOWN_MS)
    in_burst = event_time - F.lag(event_time).over(lookback.window) < ALERT_COOLDOWN_MS
    annotated = lookback.with_columns(
        events,
        burst_ms=F.max(F.when(in_burst, None).otherwise(event_time)).over(
            lookback.window
        ),
        earlier_ms=F.max(event_time).over(
            lookback.window.rangeBetween(Window.unboundedPreceding, -ALERT_COOLDOWN_MS)
        ),
    )
    is_past_first_cooldown = event_time - F.col("burst_ms") >= ALERT_COOLDOWN_MS
    parent_time = F.when(is_past_first_cooldown, F.col("earlier_ms")).otherwise(
        F.col("burst_ms")
    )
    return annotated.select(
        F.struct("id", "event_time").alias("node"),
        F.when(
            parent_time < event_time, F.struct("id", parent_time.alias("event_time"))
        ).alias("parent"),
        is_past_first_cooldown.cast("int").alias("hops"),
    )


class AlertTables:
    """The ``offences`` history and the resulting ``alerts``, both partitioned by day and stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        partition_options = {"partition_by": ["day"]}
        alert_key = [*_VEHICLE_DAY_KEY, "record_id"]
        self.offences = AppendTable(
            spark,
            f"{folder}/offences",
            extend(OFFENCE, day=BIGINT),
            **partition_options,
        )
        self.alerts = VersionedTable(
            spark,
            f"{folder}/alerts",
            extend(ALERT, day=BIGINT),
            alert_key,
            **partition_options,
        )

    def add(self, batch: DataFrame, token: str) -> None:
        """Store new offences and recompute alerts for only the affected vehicles and days."""
        if self.alerts.stored.has(token):
            return
        self.offences.write(_with_day(batch), token)
        affected_days, offences = self._affected(self.offences.read_write(token))

        # Alerts on unaffected days remain valid and may suppress the first offences of the next day.
        previous_days = affected_days.withColumn("day", F.col("day") - 1).join(
            affected_days, _VEHICLE_DAY_KEY, "left_anti"
        )
        previous_alerts = self.alerts.read_keys(
            previous_days, _VEHICLE_DAY_KEY
        ).groupBy("id", (F.col("day") + 1).alias("day"))
        last_alert_times = previous_alerts.agg(F.max("event_time").alias("alert_ms"))
        is_outside_cooldown = F.isnull("alert_ms") | (
            F.col("event_time") - F.col("alert_ms") >= ALERT_COOLDOWN_MS
        )
        candidates = offences.join(last_alert_times, _VEHICLE_DAY_KEY, "left").filter(
            is_outside_cooldown
        )
        self.alerts.replace(
            self.alerts.read_keys(affected_days, _VEHICLE_DAY_KEY),
            _with_day(compute_alerts(candidates)),
            token,
        )

    def _affected(self, new_offences: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the vehicle-day keys that ``new_offences`` can affect, and all offences for those keys.

        Changes propagate back one cooldown, and forward across every midnight within one cooldown after an offence.
        """
        affected_days = materialize(
            _select_vehicle_days(new_offences, -ALERT_COOLDOWN_MS)
            .union(_select_vehicle_days(new_offences, ALERT_COOLDOWN_MS))
            .distinct()
        )
        while True:
            offences = materialize(
                self.offences.read_matching(affected_days, _VEHICLE_DAY_KEY)
            )
            next_days, next_day_count = materialize_and_count(
                _select_vehicle_days(offences, ALERT_COOLDOWN_MS).subtract(
                    affected_days
                )
            )
            if not next_day_count:
                return affected_days, offences
            affected_days = materialize(affected_days.union(next_days))


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", epoch_day("event_time"))


def _select_vehicle_days(offences: DataFrame, offset_ms: int) -> DataFrame:
    return offences.select(
        "id", epoch_day(F.try_add("event_time", F.lit(offset_ms))).alias("day")
    )


def start_alerts(status: DataFrame, tables: AlertTables, run: Run) -> StreamingQuery:
    """Maintain the alert tables. A late-arriving offence causes subsequent alerts to be recomputed."""
    is_speeding = (
        has_valid_time() & (F.col("kph") > SPEED_LIMIT_KPH) & (F.col("kph") <= MAX_KPH)
    )
    return run.start(
        status.filter(is_speeding).select(*OFFENCE.names), "speeding-alerts", tables.add
    )


def stream_speeding_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process the status stream and return the speeding alerts for all vehicles."""
    folder = folder or scratch_folder(spark, "speeding-alerts")
    tables = AlertTables(spark, folder)
    start_alerts(
        stream_table(spark, data_dir, "bus_status"), tables, Run.under(folder)
    ).awaitTermination()
    return tables.alerts.read().drop("day")
