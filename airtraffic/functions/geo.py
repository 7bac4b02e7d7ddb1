"""Coordinates, great-circle distances and map tiles as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_white

EARTH_RADIUS_KM = 6371.0

# Default tile grid: latitude bands of 10 degrees, longitude bands of 30 degrees.
LAT_STEP = 10
LON_STEP = 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_coordinate(text: Column | str) -> Column:
    """Decimal degrees from text; NULL for NULL, empty, unparseable, NaN or infinite text.

    Surrounding white space is ignored. Only plain decimal notation, with or without an
    exponent, is a number: a cast alone would also read '48.5d' and '0x1p3'.
    """
    t = trim_white(_col(text).cast("string"))
    v = F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def central_angle_cos(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Cosine of the central angle (spherical law of cosines), limited to [-1, 1].

    The limit uses ``when`` rather than ``least``/``greatest`` so that NULL stays
    NULL instead of being replaced by the bound.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    x = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon1) - F.radians(lon2))
    return F.when(x > 1.0, F.lit(1.0)).when(x < -1.0, F.lit(-1.0)).otherwise(x)


def arc_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Unrounded great-circle distance in km between two points in degrees."""
    return F.lit(EARTH_RADIUS_KM) * F.acos(central_angle_cos(lat1, lon1, lat2, lon2))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km that stays precise for points metres apart, and is 0 for equal ones."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    up, across = F.sin((p2 - p1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    h = up * up + F.cos(p1) * F.cos(p2) * across * across
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(h), F.sqrt(F.when(h > 1.0, F.lit(0.0)).otherwise(1 - h)))


def is_position(lat: Column | str, lon: Column | str) -> Column:
    """Whether both are degrees in range: neither NULL nor NaN."""
    la, lo = _col(lat), _col(lon)
    return F.coalesce(la.between(-90.0, 90.0) & lo.between(-180.0, 180.0), F.lit(False))


def route_distance_km(
    origin_lat: Column | str = "airport_origin_position_latitude",
    origin_lon: Column | str = "airport_origin_position_longitude",
    dest_lat: Column | str = "airport_destination_position_latitude",
    dest_lon: Column | str = "airport_destination_position_longitude",
) -> Column:
    """Airport-to-airport distance in km, rounded to 4 decimals; NULL if any coordinate is."""
    return F.round(
        arc_km(
            parse_coordinate(origin_lat),
            parse_coordinate(origin_lon),
            parse_coordinate(dest_lat),
            parse_coordinate(dest_lon),
        ),
        4,
    )


def tile_id(
    lat: Column | str, lon: Column | str, lat_step: int = LAT_STEP, lon_step: int = LON_STEP
) -> Column:
    """Map tile of a position; NULL for NULL, NaN or out-of-range positions.

    Tiles are half-open [south, north) x [west, east), except that the last band
    is closed at 90 N and the last column at 180 E, so every valid position has
    exactly one tile.
    """
    la, lo = _col(lat).cast("double"), _col(lon).cast("double")
    n_lat, n_lon = 180 // lat_step, 360 // lon_step
    band = F.floor((la + 90.0) / lat_step)
    column = F.floor((lo + 180.0) / lon_step)
    band = F.when(band > n_lat - 1, F.lit(n_lat - 1)).otherwise(band)
    column = F.when(column > n_lon - 1, F.lit(n_lon - 1)).otherwise(column)
    valid = (
        la.isNotNull()
        & lo.isNotNull()
        & ~F.isnan(la)
        & ~F.isnan(lo)
        & la.between(-90.0, 90.0)
        & lo.between(-180.0, 180.0)
    )
    return F.when(valid, (band * n_lon + column).cast("int"))
