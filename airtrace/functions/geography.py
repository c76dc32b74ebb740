"""Distances on the globe, and a grid that finds the points within a distance.

The grid has bands of latitude, each about as high as the distance asked for, cut into cells
of about that width. A point lies in one cell, and all points within the distance lie in the
few cells of ``cells_within``, across the date line and near the poles too. A join on cells
therefore compares a point with its neighbourhood only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance between two points in degrees, by the haversine formula."""
    across = F.sin(F.radians(other_latitude - latitude) / 2)
    along = F.sin(F.radians(other_longitude - longitude) / 2)
    half = across * across + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * along * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _band_height(reach_km: float) -> float:
    """Height of a band in degrees, a little more than the distance."""
    return min(180.0, math.degrees(reach_km / EARTH_RADIUS_KM) * (1 + 1e-9) + 1e-9)


def _band_cosine(band: Column, height: float) -> Column:
    """The cosine of the latitude in a band that lies nearest to a pole."""
    low = band * height - 90
    return F.cos(F.radians(F.least(F.greatest(F.abs(low), F.abs(low + height)), F.lit(90.0))))


def _cells_in_band(band: Column, height: float) -> Column:
    return F.greatest(F.floor(_band_cosine(band, height) * 360 / height), F.lit(1))


def cell(latitude: Column, longitude: Column, reach_km: float) -> Column:
    """The grid cell of a point, for searches up to ``reach_km``."""
    height = _band_height(reach_km)
    band = F.floor((latitude + 90) / height)
    number = F.floor(F.pmod(longitude + 180, F.lit(360.0)) * _cells_in_band(band, height) / 360)
    return F.struct(band.alias("band"), F.least(number, _cells_in_band(band, height) - 1).alias("number"))


def cells_within(latitude: Column, longitude: Column, reach_km: float) -> Column:
    """All cells that can hold a point at most ``reach_km`` away; each once."""
    height = _band_height(reach_km)
    own = F.floor((latitude + 90) / height)
    half = math.sin(min(math.radians(height) / 2, math.pi / 2))

    def in_band(band: Column) -> Column:
        cells = _cells_in_band(band, height)
        # How far the circle reaches to either side where it is widest in this band.
        widest = half / F.sqrt(F.greatest(F.cos(F.radians(latitude)) * _band_cosine(band, height), F.lit(1e-18)))
        span = F.when(widest < 1, F.degrees(2 * F.asin(F.least(widest, F.lit(1.0)))) + 1e-9).otherwise(360.0)
        first, last = (F.floor((longitude + 180 + side * span) * cells / 360) for side in (-1, 1))
        numbers = F.sequence(first, F.least(last, first + cells - 1))
        return F.transform(numbers, lambda n: F.struct(band.alias("band"), F.pmod(n, cells).alias("number")))

    return F.flatten(F.transform(F.sequence(own - 1, own + 1), in_band))
