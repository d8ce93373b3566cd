"""Model of expected bus speed by route, location and hour of day.

The prediction is a location's mean speed multiplied by an hourly pace factor. Locations have three levels: the route,
a grid cell of about 1 km on that route (area), and a cell of about 250 m (spot). Each level's mean is smoothed towards
its parent level, more strongly the fewer reports it has, so unseen locations and routes fall back automatically.
"""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.dates import utc_hour
from sparkmart.functions.geo import grid_cell, has_valid_position
from sparkmart.functions.numbers import zero_if_null, totals
from sparkmart.plans.dimensions import join_dimension
from sparkmart.plans.fleet.reports import MAX_KPH, has_valid_time
from sparkmart.sources.tables import read_table
from sparkmart.workspace import materialize

TEST_FROM = datetime(2023, 7, 26, tzinfo=timezone.utc)

# Smoothing strength: the parent level's estimate has the weight of this many reports.
PRIOR_REPORTS = 3

# Default prediction when there is no training data.
TYPICAL_KPH = 20.0

_LOCATION_LEVELS = ("route", "area", "spot")


def _build_location_keys() -> dict[str, Column]:
    cells = ([], grid_cell(100), grid_cell(400))
    return {
        level: F.struct("route_id", *cell)
        for level, cell in zip(_LOCATION_LEVELS, cells)
    }


@dataclass(frozen=True)
class SpeedModel:
    """A fitted model: global mean speed, a pace factor per UTC hour, and per-spot sums of speeds and pace factors."""

    mean_kph: float
    hourly_pace: list[float]
    spots: DataFrame

    @classmethod
    def fit(cls, reports: DataFrame) -> "SpeedModel":
        stats = materialize(
            reports.withColumns(_build_location_keys())
            .groupBy(*_LOCATION_LEVELS, utc_hour("event_time").alias("hour"))
            .agg(F.count("*").alias("reports"), F.sum("kph").alias("kph_sum"))
        )
        # Normalize each hour by the means of its areas, so it does not look fast just because fast routes run then.
        area_means = stats.groupBy("area").agg(
            (F.sum("kph_sum") / F.sum("reports")).alias("area_kph")
        )
        hourly = (
            stats.join(area_means, "area")
            .groupBy("hour")
            .agg(
                *totals("reports", "kph_sum"),
                F.sum(F.col("reports") * F.col("area_kph")).alias("expected"),
            )
            .take(24)
        )
        mean_kph = (
            sum(row.kph_sum for row in hourly) / sum(row.reports for row in hourly)
            if hourly
            else TYPICAL_KPH
        )
        prior, pace = PRIOR_REPORTS * mean_kph, [1.0] * 24
        for row in hourly:
            pace[row.hour] = round((row.kph_sum + prior) / (row.expected + prior), 6)

        pace_sum = F.sum(F.col("reports") * F.get(F.lit(pace), "hour")).alias("paces")
        return cls(
            mean_kph,
            pace,
            materialize(
                stats.groupBy(*_LOCATION_LEVELS).agg(*totals("kph_sum"), pace_sum)
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_kph``, using only ``route_id``, ``lat``, ``lon`` and ``event_time``."""
        enriched = df.withColumns(_build_location_keys())
        speed = F.lit(self.mean_kph)
        for level in _LOCATION_LEVELS:
            kph_sum = f"{level}_kph_sum"
            pace_sum = f"{level}_paces"
            level_stats = self.spots.groupBy(level).agg(
                F.sum("kph_sum").alias(kph_sum), F.sum("paces").alias(pace_sum)
            )
            enriched = join_dimension(enriched, level_stats, level, kph_sum, pace_sum)
            speed = (zero_if_null(kph_sum) + PRIOR_REPORTS * speed) / (
                zero_if_null(pace_sum) + PRIOR_REPORTS
            )
        predicted = F.least(
            speed * F.get(F.lit(self.hourly_pace), utc_hour("event_time")),
            F.lit(MAX_KPH),
        )
        return enriched.select(
            *df.columns, F.round(predicted, 4).alias("predicted_kph")
        )


def predict_holdout_speeds(status: DataFrame, test_from: datetime) -> DataFrame:
    """Train on reports from moving buses before ``test_from`` and predict the speeds of those from then on."""
    moving = status.filter(
        has_valid_time() & F.col("kph").between(1, MAX_KPH) & has_valid_position()
    )
    is_train = F.col("event_time") < F.unix_millis(F.lit(test_from))
    model = SpeedModel.fit(moving.filter(is_train))
    return model.predict(moving.filter(~is_train)).select(
        "record_id", "route_id", "kph", "predicted_kph"
    )


def bus_speed_model(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Return predicted and reported speeds for the holdout period."""
    return predict_holdout_speeds(read_table(spark, data_dir, "bus_status"), test_from)
