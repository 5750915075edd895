"""Distance calculations and coordinate conversions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return true if the latitude and longitude columns are both in range, and null or false otherwise."""
    return F.expr(f"{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180")


def distance_m(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Compute the haversine distance in metres between two points, given their coordinate columns in degrees.

    Differences are computed in the columns' own data type, so decimal coordinates that are symmetric about a point
    are exactly equidistant from it, even across the antimeridian.
    """
    delta_lat = f"abs({lat_b} - {lat_a})"
    delta_lng = f"least(abs({lng_b} - {lng_a}), 360 - abs({lng_b} - {lng_a}))"
    # Express cos(lat) as sin(90 - |lat|) so that it is exactly 0 at the poles.
    cos_lat_product = (
        f"sin(radians(90 - abs({lat_a}))) * sin(radians(90 - abs({lat_b})))"
    )
    haversine = f"pow(sin(radians({delta_lat}) / 2), 2) + {cos_lat_product} * pow(sin(radians({delta_lng}) / 2), 2)"
    return F.expr(f"{2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1)))")


def checked_distance_m(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return `distance_m` if both points have valid coordinates, and null otherwise."""
    return F.when(
        is_valid_coordinate(lat_a, lng_a) & is_valid_coordinate(lat_b, lng_b),
        distance_m(lat_a, lng_a, lat_b, lng_b),
    )


def to_cartesian(
    latitude: str, longitude: str, radius: float = EARTH_RADIUS_M
) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z, which need no special handling at the poles or the antimeridian."""
    lat = f"radians({latitude})"
    lng = f"radians({longitude})"
    return {
        "x": F.expr(f"{radius} * cos({lat}) * cos({lng})"),
        "y": F.expr(f"{radius} * cos({lat}) * sin({lng})"),
        "z": F.expr(f"{radius} * sin({lat})"),
    }


def to_lat_lng(x: float, y: float, z: float) -> tuple[float, float]:
    """Convert an Earth-centred vector to latitude and longitude in degrees."""
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))
