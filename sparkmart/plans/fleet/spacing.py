"""Vehicle spacing metrics per route: bus bunching, headways and leader chains."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.dates import MINUTE_MS, SECOND_MS, utc_date
from sparkmart.functions.numbers import integer_divide, safe_divide
from sparkmart.operators.blocks import apply_across_blocks, previous_row
from sparkmart.operators.graph import resolve_roots
from sparkmart.operators.latest import latest_per_key
from sparkmart.operators.nearest import NearestSearch
from sparkmart.operators.timelines import with_previous
from sparkmart.plans.fleet.reports import (
    LINE_KEY,
    MAX_REPORT_GAP_MS,
    has_valid_time,
    get_located_reports,
    reports,
    normalize_direction,
)
from sparkmart.sources.tables import read_table
from sparkmart.workspace import materialize

BUNCHING_KM = 0.3
BUNCHING_MS = MINUTE_MS


def find_bunching(status: DataFrame, crowd: int = NearestSearch.crowd) -> DataFrame:
    """Return reports within 300 m and one minute of another vehicle on the same route and direction.

    Each row includes the id of the nearest such vehicle and the distance to it.
    """
    located_reports = materialize(
        normalize_direction(get_located_reports(status, *LINE_KEY))
    )

    # Time buckets are as long as the search window around a report, so each window overlaps exactly two buckets.
    event_time = F.col("event_time")
    bucket_ms = 2 * BUNCHING_MS
    probes = located_reports.withColumn(
        "slot",
        integer_divide(event_time, bucket_ms)
        + (event_time % bucket_ms >= BUNCHING_MS).cast("int"),
    )
    targets = located_reports.withColumn(
        "slot",
        F.explode(
            F.array(
                integer_divide(event_time, bucket_ms),
                integer_divide(event_time, bucket_ms) + 1,
            )
        ),
    )
    search = NearestSearch(
        on=[*LINE_KEY, "slot"],
        probe_key=["record_id"],
        target_columns=["id"],
        accept=(F.col("id") != F.col("target.id"))
        & (F.abs(event_time - F.col("target.event_time")) <= BUNCHING_MS),
        thin=_prune_colocated_targets,
        crowd=crowd,
    )
    return search.run(probes, targets.drop("record_id"), BUNCHING_KM).select(
        "record_id",
        "id",
        "route_id",
        "event_time",
        F.col("nearest.id").alias("nearest_id"),
        (F.col("nearest.distance_km") * 1000).alias("nearest_m"),
    )


def _prune_colocated_targets(targets: DataFrame) -> DataFrame:
    """Prune reports with identical coordinates, such as at a depot, to the nearest-neighbour candidates.

    Ties go to the smallest id, or to the second smallest if the smallest is the probe's own. A search window
    covers a prefix, a suffix or all of each minute, so only the two smallest ids of each such range are needed.
    """
    location_key = [*LINE_KEY, "slot", "lat", "lon"]
    vehicle_id = F.col("id")
    timestamp_window = Window.partitionBy(*location_key, "event_time").orderBy("id")
    candidates = targets.withColumn(
        "place", F.row_number().over(timestamp_window)
    ).filter(F.col("place") <= 2)

    minute_window = Window.partitionBy(
        *location_key, integer_divide("event_time", BUNCHING_MS)
    )
    for flag_name, sort_order in (
        ("leads_a_beginning", F.asc),
        ("leads_an_end", F.desc),
    ):
        preceding_window = minute_window.orderBy(
            sort_order("event_time"), "id"
        ).rowsBetween(Window.unboundedPreceding, -1)
        second_smallest_id = F.min(
            F.when(vehicle_id != F.col("smallest"), F.greatest(vehicle_id, "smallest"))
        ).over(preceding_window)
        candidates = candidates.withColumn(
            "smallest", F.min(vehicle_id).over(preceding_window)
        )
        candidates = candidates.withColumn(
            flag_name, F.coalesce(vehicle_id < second_smallest_id, F.lit(True))
        )
    return candidates.filter(F.col("leads_a_beginning") | F.col("leads_an_end")).select(
        *targets.columns
    )


def measure_headways(status: DataFrame) -> DataFrame:
    """Compute headway statistics and expected passenger wait time per route, direction and UTC day.

    A departure is a change of direction on the same route. The wait time assumes that passengers arrive at random.
    """
    lagged_reports = with_previous(
        normalize_direction(reports(status, *LINE_KEY)),
        ["id"],
        "event_time",
        MAX_REPORT_GAP_MS,
        LINE_KEY,
    )
    same_route, same_direction = (
        F.col("previous")[name] == F.col(name) for name in LINE_KEY
    )
    departures = lagged_reports.filter(same_route & ~same_direction).withColumn(
        "service_date", utc_date("event_time")
    )
    line_day_key = [*LINE_KEY, "service_date"]
    departure_counts = materialize(
        departures.groupBy(*line_day_key, "event_time").count()
    )
    lagged_departures = apply_across_blocks(
        departure_counts,
        keys=line_day_key,
        block=integer_divide("event_time", 30 * MINUTE_MS),
        order=["event_time"],
        previous=previous_row("event_time"),
    )

    # Each timestamp contributes one headway since the previous one, plus a zero headway per additional departure.
    gap_seconds = (F.col("event_time") - F.col("previous.event_time")) / SECOND_MS
    weighted_headways = F.array(
        F.struct(
            gap_seconds.alias("headway"),
            F.isnotnull("previous").cast("long").alias("times"),
        ),
        F.struct(F.lit(0.0).alias("headway"), (F.col("count") - 1).alias("times")),
    )
    headway = F.col("headway")
    frequency = F.col("times")
    return (
        lagged_departures.select(*line_day_key, F.inline(weighted_headways))
        .filter(frequency > 0)
        .groupBy(*line_day_key)
        .agg(
            (F.sum(frequency) + 1).alias("departures"),
            safe_divide(F.sum(headway * frequency), F.sum(frequency)).alias(
                "mean_headway_s"
            ),
            # The exact median buffers all distinct headways, but a single day can have only about 13,000 of them.
            F.percentile(headway, 0.5, frequency).alias("median_headway_s"),
            F.max(headway).alias("max_headway_s"),
            safe_divide(
                F.sum(headway * headway * frequency), 2 * F.sum(headway * frequency)
            ).alias("expected_wait_s"),
        )
    )


def resolve_leader_chains(status: DataFrame) -> DataFrame:
    """Resolve the head of each vehicle's leader chain from the latest reports, flagging chains that reach a cycle."""
    valid_reports = status.filter(has_valid_time()).select(
        "id", "event_time", "record_id", "leading_vehicle_id"
    )
    vehicles = materialize(
        latest_per_key(valid_reports, ["id"], ["event_time", "record_id"])
    )
    known_leaders = vehicles.select(F.col("id").alias("parent"))
    edges = vehicles.join(
        known_leaders, F.col("leading_vehicle_id") == F.col("parent"), "left"
    )
    chains = resolve_roots(
        edges.select(F.col("id").alias("node"), "parent", F.lit(1).alias("hops"))
    )

    chain_sizes = chains.groupBy("root").agg(F.count("*").alias("chain_size"))
    return chains.join(materialize(chain_sizes), "root", "left").select(
        F.col("node").alias("id"),
        F.col("root").alias("head_id"),
        F.col("hops").cast("int"),
        "chain_size",
        F.isnull("root").alias("is_circular"),
    )


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buses running close together on the same route and direction."""
    return find_bunching(read_table(spark, data_dir, "bus_status"))


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways between consecutive departures and the expected passenger wait time."""
    return measure_headways(read_table(spark, data_dir, "bus_status"))


def leading_vehicle_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each vehicle's leader chain and detect circular references."""
    return resolve_leader_chains(read_table(spark, data_dir, "bus_status"))
