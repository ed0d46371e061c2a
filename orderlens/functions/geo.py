"""Great-circle distance and the country's bounding box for zip-prefix points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres.
EARTH_RADIUS_KM = 6371.0

# Extreme points of the country (south, north latitude; west, east longitude),
# in degrees. Geolocation points outside this box are data errors.
COUNTRY_BOX = (-33.75, 5.27, -73.99, -34.79)

# The same in whole degrees, with room for points just off the coast.
WIDE_COUNTRY_BOX = (-34, 6, -74, -34)


def in_country(lat: Column, lng: Column, box: tuple[float, float, float, float] = COUNTRY_BOX) -> Column:
    """True when a point lies inside the country's bounding box."""
    south, north, west, east = box
    return lat.between(south, north) & lng.between(west, east)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.sin(dlat / 2) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(dlng / 2) ** 2
    root = F.sqrt(a)
    # Clamp rounding overshoot for near-antipodal points; NULL stays NULL
    # (``least`` would skip a NULL and return the bound).
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))
