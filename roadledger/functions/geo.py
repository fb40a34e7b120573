"""Geospatial column expressions. Points are structs of ``lat`` and ``lon`` in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import sqrt

from roadledger.functions import ColumnLike, column
from roadledger.functions.numeric import is_finite

KM_PER_DEGREE = 111


def planar_km(a: ColumnLike, b: ColumnLike) -> Column:
    """Return the planar distance in km, a cheap approximation that is accurate enough near the equator."""
    a, b = column(a), column(b)
    delta_lat = a["lat"] - b["lat"]
    delta_lon = a["lon"] - b["lon"]
    return KM_PER_DEGREE * sqrt(delta_lat * delta_lat + delta_lon * delta_lon)


def is_blank_point(point: ColumnLike) -> Column:
    """Check whether the point is null or both coordinates are null."""
    point = column(point)
    return point["lat"].isNull() & point["lon"].isNull()


def is_finite_point(point: ColumnLike) -> Column:
    """Check that neither coordinate is null, NaN or infinite."""
    point = column(point)
    return is_finite(point["lat"]) & is_finite(point["lon"])


def has_gps_fix(point: ColumnLike) -> Column:
    """Check whether the point is finite and not (0, 0), which receivers report when they have no signal."""
    point = column(point)
    return is_finite_point(point) & ((point["lat"] != 0) | (point["lon"] != 0))
