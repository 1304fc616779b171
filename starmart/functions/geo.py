"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import Expression, as_column

# The Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    lat1: Expression,
    lon1: Expression,
    lat2: Expression,
    lon2: Expression,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance in ``"mi"`` or ``"km"`` between coordinates in degrees."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}.")
    lat1, lon1, lat2, lon2 = (
        F.radians(as_column(angle)) for angle in (lat1, lon1, lat2, lon2)
    )
    haversine = _haversine(lat2 - lat1) + F.cos(lat1) * F.cos(lat2) * _haversine(
        lon2 - lon1
    )
    # Rounding can push the sum slightly above 1 for antipodal points; abs() prevents a NaN.
    central_angle = 2 * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    return central_angle * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit]


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)
