"""Geospatial helpers for latitude and longitude in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions.numbers import as_column

EARTH_RADIUS_KM = 6371.0


def has_valid_position() -> Column:
    """Check that ``lat`` and ``lon`` are in range and not (0, 0), which devices report when they have no GPS fix."""
    lat, lon = F.col("lat"), F.col("lon")
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def distance_km(
    lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Compute great-circle distance with the haversine formula, which is numerically stable down to centimetres."""
    lat_a, lon_a, lat_b, lon_b = map(as_column, (lat_a, lon_a, lat_b, lon_b))
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def unit_vector(lat: Column | str, lon: Column | str) -> list[Column]:
    """Convert a position to x, y and z on the unit sphere, avoiding edge cases at the poles and the antimeridian."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` indices of ``lat`` and ``lon`` in a regular latitude/longitude grid."""
    return [
        F.floor(F.col(coordinate) * cells_per_degree).cast("int").alias(name)
        for coordinate, name in (("lat", "cell_y"), ("lon", "cell_x"))
    ]
