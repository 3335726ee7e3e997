"""Geospatial functions for a spherical Earth, with latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Shifts and masks that move bit i of a 32-bit number to bit 2i.
_BIT_SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)
_Z_ORDER_STEPS_PER_DEGREE = (2**31 - 1) / 360


def is_valid_point(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null, in range and not the placeholder (0, 0)."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    return has_coordinates & in_range & ((latitude != 0) | (longitude != 0))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to a Cartesian unit vector, avoiding pole and antimeridian edge cases."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }


def vector_latitude(x: Column, y: Column, z: Column) -> Column:
    """Return the latitude of a Cartesian vector of any magnitude."""
    return F.degrees(F.atan2(z, F.hypot(x, y)))


def vector_longitude(x: Column, y: Column) -> Column:
    """Return the longitude of a Cartesian vector of any magnitude."""
    return F.degrees(F.atan2(y, x))


def z_order(latitude: Column, longitude: Column) -> Column:
    """Compute a point's locality-preserving Z-order index, at a resolution of about 2 cm."""

    def spread_bits(degrees: Column) -> Column:
        bits = F.floor((degrees + 180) * _Z_ORDER_STEPS_PER_DEGREE)
        for shift, mask in _BIT_SPREAD:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(mask)
        return bits

    return F.shiftleft(spread_bits(latitude), 1).bitwiseOR(spread_bits(longitude))
