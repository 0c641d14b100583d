"""Geographic column functions on degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelake.functions.parse import parse_number

EARTH_RADIUS_KM = 6371.0


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(radius) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a latitude and longitude in degrees."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def parse_point(col: Column) -> tuple[Column, Column]:
    """``(lat;lon)`` text to two doubles, NULL when missing or unparsable."""
    parts = F.split(F.regexp_replace(col, r"[()]", ""), ";")
    return parse_number(F.get(parts, 0)), parse_number(F.get(parts, 1))
