"""Distance joins without a cross join.

Points are placed on the unit sphere and space is cut into cubes whose side is
the chord length of the radius. Two points closer than the radius on the
sphere are closer than that chord in 3-D, so their cube indices differ by at
most one on each axis. Each anchor is copied to its 27 neighbouring cubes,
the two sides are equi-joined on the cube, and the exact great-circle distance
is tested last. Poles and the date line need no special case. Work grows with
the points and the true neighbours, never with all pairs; a crowded cube is a
skewed join key that adaptive execution splits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _cells(df: DataFrame, lat: str, lon: str, side: float) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return (df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .withColumn("_cx", F.floor(x / side))
            .withColumn("_cy", F.floor(y / side))
            .withColumn("_cz", F.floor(z / side)))


def within_radius(points: DataFrame, anchors: DataFrame, km: float,
                  point_id: str = "geonameid", anchor_id: str = "anchor_id",
                  lat: str = "latitude", lon: str = "longitude",
                  radius: float = EARTH_RADIUS_KM, same: list[str] = ()) -> DataFrame:
    """Pairs ``(anchor_id, point_id, distance_km)`` strictly closer than ``km``.

    ``anchors`` carries ``anchor_id`` and coordinates under the same names as
    ``points``. NULL coordinates never match; an anchor that is also a point
    matches itself at distance 0. Both sides must agree on the columns ``same``.
    """
    # Chord of the radius, widened a little so rounding never splits a pair.
    side = 2.0 * math.sin(min(km / (2.0 * radius), math.pi / 2)) * (1.0 + 1e-9)
    pts = _cells(points.select(point_id, lat, lon, *same), lat, lon, side)
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                        for a, b, c in _OFFSETS])
    anc = (_cells(anchors.select(F.col(anchor_id), F.col(lat).alias("_alat"),
                                 F.col(lon).alias("_alon"), *same), "_alat", "_alon", side)
           .withColumn("_o", F.explode(offsets))
           .select(anchor_id, "_alat", "_alon", *same,
                   (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
                   (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
                   (F.col("_cz") + F.col("_o.dz")).alias("_cz")))
    pairs = pts.join(anc, ["_cx", "_cy", "_cz", *same], "inner")
    dist = haversine_km(F.col("_alon"), F.col("_alat"), F.col(lon), F.col(lat), radius)
    return (pairs.withColumn("distance_km", dist)
            .where(F.col("distance_km") < F.lit(km))
            .select(anchor_id, point_id, "distance_km"))


def anchors_above(places: DataFrame, weight: str, threshold, id_col: str = "geonameid",
                  lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Places whose ``weight`` is strictly above ``threshold``, as anchors."""
    return (places.where(F.col(weight) > F.lit(threshold))
            .select(F.col(id_col).alias("anchor_id"), lat, lon))


def near_anchor_ids(places: DataFrame, anchors: DataFrame, km: float,
                    id_col: str = "geonameid") -> DataFrame:
    """Distinct ids of places within ``km`` of any anchor."""
    return within_radius(places, anchors, km, point_id=id_col).select(id_col).distinct()


def suppress_satellites(places: DataFrame, weight: str, threshold, km: float,
                        id_col: str = "geonameid") -> DataFrame:
    """Remove places below ``threshold`` that lie within ``km`` of an anchor.

    Anchors have ``weight`` strictly above the threshold; a place equal to it,
    or with a NULL weight, is always kept. No anchors removes nothing.
    """
    anchors = anchors_above(places, weight, threshold, id_col)
    small = places.where(F.col(weight) < F.lit(threshold))
    satellites = near_anchor_ids(small, anchors, km, id_col)
    return places.join(satellites, id_col, "left_anti")
