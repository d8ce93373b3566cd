"""Exact geospatial nearest-neighbour search that avoids a cross join within each group.

Each probe (query point) is joined only to targets whose search radius overlaps its grid cell. Probes in dense cells
first search a much smaller radius on a finer grid: any match found there is the true nearest neighbour, so only
unmatched probes need the full radius. The cost therefore scales with row count rather than point density.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector
from sparkmart.operators.partitioning import hint_no_broadcast
from sparkmart.workspace import materialize, materialize_and_count

MAX_EARTH_DISTANCE_KM = math.ceil(math.pi * EARTH_RADIUS_KM)

_CELL_KEY = ("_cell_x", "_cell_y", "_cell_z")
_CELL_WIDTH_IN_RADII = 8
_REFINEMENT_FACTOR = 8
_MIN_RADIUS_KM = 0.001


@dataclass(frozen=True)
class NearestSearch:
    """A search for each probe's nearest target. Both inputs must have ``lat``, ``lon`` and the ``on`` columns.

    Attributes:
        on: equi-join keys between probes and targets.
        probe_key: columns that uniquely identify a probe.
        target_columns: target columns to return; they also break distance ties, in ascending order.
        accept: an additional join predicate over the probe's columns and ``target.<column>``.
        thin: prunes targets that can never be selected. It is applied only for dense cells, to handle many
            co-located targets, which no grid refinement can separate.
        crowd: the probe count above which a cell is considered dense and is searched on a finer grid first.
    """

    on: Sequence[str]
    probe_key: Sequence[str]
    target_columns: Sequence[str]
    accept: Column | None = None
    thin: Callable[[DataFrame], DataFrame] | None = None
    crowd: int = 128

    def run(
        self,
        probes: DataFrame,
        targets: DataFrame,
        radius_km: float = MAX_EARTH_DISTANCE_KM,
    ) -> DataFrame:
        """Return probes matched within the radius, with a ``nearest`` struct of ``distance_km`` and target columns.

        Both inputs are read several times, so materialize them if they are expensive to compute.
        """
        if radius_km <= _MIN_RADIUS_KM:
            return self._compare(probes, targets, radius_km)
        cell_keys = [*self.on, *_CELL_KEY]
        indexed_probes = _with_grid_cell(probes, radius_km)
        dense_cells, dense_cell_count = materialize_and_count(
            indexed_probes.groupBy(*cell_keys)
            .count()
            .filter(F.col("count") > self.crowd)
        )
        if dense_cell_count == 0:
            return self._compare(probes, targets, radius_km)

        dense_probes = indexed_probes.join(dense_cells, cell_keys, "left_semi").select(
            *probes.columns
        )
        candidates = targets.join(
            dense_cells.select(*self.on).distinct(), list(self.on), "left_semi"
        )
        candidates = self.thin(candidates) if self.thin else candidates
        matched = materialize(
            self.run(
                materialize(dense_probes),
                materialize(candidates),
                radius_km / _REFINEMENT_FACTOR,
            )
        )
        unmatched = probes.join(matched, list(self.probe_key), "left_anti")
        return matched.unionByName(self._compare(unmatched, targets, radius_km))

    def _compare(
        self, probes: DataFrame, targets: DataFrame, radius_km: float
    ) -> DataFrame:
        candidates = _explode_to_nearby_cells(targets, radius_km).select(
            *self.on,
            *_CELL_KEY,
            F.struct(*(name for name in targets.columns if name not in self.on)).alias(
                "target"
            )
        )
        pairs = _with_grid_cell(probes, radius_km).join(
            hint_no_broadcast(candidates), [*self.on, *_CELL_KEY]
        )
        if self.accept is not None:
            pairs = pairs.filter(self.accept)
        distance = distance_km("lat", "lon", "target.lat", "target.lon")
        match = F.struct(
            distance.alias("distance_km"),
            *(F.col("target")[name].alias(name) for name in self.target_columns)
        )
        return (
            pairs.filter(distance <= radius_km)
            .groupBy(*probes.columns)
            .agg(F.min(match).alias("nearest"))
        )


def _max_axis_distance(radius_km: float) -> float:
    """Return the maximum per-axis distance between two points within the radius, plus a rounding tolerance."""
    return radius_km / EARTH_RADIUS_KM + 1e-12


def _cell_index(coordinate: Column, radius_km: float) -> Column:
    clamped = F.least(F.greatest(coordinate, F.lit(-1.0)), F.lit(1.0))
    return F.floor(
        (clamped + 1) / (_CELL_WIDTH_IN_RADII * _max_axis_distance(radius_km))
    )


def _with_grid_cell(points: DataFrame, radius_km: float) -> DataFrame:
    axes = zip(_CELL_KEY, unit_vector("lat", "lon"))
    return points.withColumns(
        {name: _cell_index(coordinate, radius_km) for name, coordinate in axes}
    )


def _explode_to_nearby_cells(points: DataFrame, radius_km: float) -> DataFrame:
    """Replicate each point to every grid cell within the radius (two cells on average)."""
    max_offset = _max_axis_distance(radius_km)
    for name, coordinate in zip(_CELL_KEY, unit_vector("lat", "lon")):
        first = _cell_index(coordinate - max_offset, radius_km)
        last = _cell_index(coordinate + max_offset, radius_km)
        points = points.withColumn(name, F.explode(F.sequence(first, last)))
    return points
