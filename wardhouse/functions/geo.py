"""Geospatial expressions on a request's `latitude` and `longitude` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000

# A location is identified by its exact coordinate pair.
COORDINATE_COLUMNS = ("latitude", "longitude")


def has_valid_coordinates() -> Column:
    """Check whether a request's coordinates are in range and are not the (0, 0) placeholder."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def unit_vector() -> dict[str, Column]:
    """Return x, y and z on the unit sphere, which avoids edge cases at the poles and the antimeridian."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }
