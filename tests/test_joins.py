"""Radius and containment joins against brute force; plans without cross joins."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placelake.operators.geo import suppress_satellites, within_radius
from placelake.operators.matching import containment_join, containing_pairs


def brute_pairs(points, anchors, km):
    out = set()
    for aid, alat, alon in anchors:
        for pid, lat, lon in points:
            if None in (lat, lon, alat, alon):
                continue
            p1, p2 = math.radians(alat), math.radians(lat)
            a = (math.sin(math.radians(lat - alat) / 2) ** 2
                 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon - alon) / 2) ** 2)
            if 6371.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a)) < km:
                out.add((aid, pid))
    return out


def cluster(seed, n, centres):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        lat0, lon0 = rnd.choice(centres)
        lat = max(-90.0, min(90.0, lat0 + rnd.uniform(-0.4, 0.4)))
        lon = ((lon0 + rnd.uniform(-0.6, 0.6) + 180) % 360) - 180
        pts.append((i, lat, lon))
    return pts


# Centres near the date line, both poles, and an ordinary city.
CENTRES = [(0.0, 179.95), (89.95, 10.0), (-89.9, -120.0), (40.4, -3.7)]


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 10_000))
def test_radius_join_equals_brute_force(spark, seed):
    pts = cluster(seed, 120, CENTRES) + [(1000, None, 3.0), (1001, 40.0, None)]
    anchors = [(p[0], p[1], p[2]) for p in pts[:15]]
    pdf = spark.createDataFrame(pts, "geonameid long, latitude double, longitude double")
    adf = spark.createDataFrame(anchors, "anchor_id long, latitude double, longitude double")
    got = {(r.anchor_id, r.geonameid) for r in within_radius(pdf, adf, 20.0).collect()}
    assert got == brute_pairs(pts, anchors, 20.0)


def test_radius_join_has_no_cartesian_plan(spark):
    pdf = spark.createDataFrame([(1, 1.0, 1.0)], "geonameid long, latitude double, longitude double")
    adf = spark.createDataFrame([(1, 1.0, 1.0)], "anchor_id long, latitude double, longitude double")
    plan = within_radius(pdf, adf, 20.0)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_suppress_satellites_edges(spark):
    rows = [
        (1, 2_000_000, 40.0, -3.0),       # anchor
        (2, 10, 40.05, -3.0),             # satellite, removed
        (3, 1_000_000, 40.05, -3.01),     # equal to the threshold, kept
        (4, None, 40.05, -3.02),          # unknown population, kept
        (5, 10, None, None),              # no coordinates, kept
        (6, 10, 41.0, -3.0),              # far away, kept
        (7, 3_000_000, 40.1, -3.0),       # second anchor beside the first, kept
    ]
    df = spark.createDataFrame(rows, "geonameid long, population long, latitude double, longitude double")
    kept = {r.geonameid for r in suppress_satellites(df, "population", 1_000_000, 20.0).collect()}
    assert kept == {1, 3, 4, 5, 6, 7}
    no_anchor = df.where(F.col("population") < 1_000_001)
    assert no_anchor.count() == suppress_satellites(no_anchor, "population", 1_000_000, 20.0).count()


NAMES = ["Madrid", "Madr", "San Sebastian", "Sebastian", "adri", "Bilbao", "A", "Madrid (Region)", ""]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.sampled_from(NAMES), min_size=1, max_size=8),
       st.lists(st.sampled_from(NAMES), min_size=1, max_size=8))
def test_containing_pairs_equal_brute_force(spark, left, right):
    ldf = spark.createDataFrame([("X", n) for n in left if n], "b string, name string")
    rdf = spark.createDataFrame([("X", n) for n in right if n], "b string, name string")
    got = {(r.left_name, r.right_name) for r in containing_pairs(ldf, rdf, "b").collect()}
    want = {(a, b) for a in left for b in right if a and b and (a in b or b in a)}
    assert got == want


def test_containment_join_folds_and_blocks(spark):
    prices = spark.createDataFrame([("ESP", "Malaga (Region)", 1), ("ESP", "Cádiz", 2), ("FRA", "Malaga", 3),
                                    ("ESP", "東京", 4), ("ESP", None, 5)],
                                   "cc string, city string, row long")
    cities = spark.createDataFrame([("ESP", "Málaga", 10), ("ESP", "Cadiz", 11), ("ESP", "Cadiz", 12),
                                    ("ESP", "Ronda", 13)], "c3 string, name string, id long")
    got = {(r.row, r.id) for r in containment_join(prices, cities, "cc", "c3", "city", "name",
                                                   right_cols=["id"]).collect()}
    assert got == {(1, 10), (2, 11), (2, 12)}


def test_containment_join_plan_reads_folded_names_once(spark):
    prices = spark.createDataFrame([("ESP", "Málaga", 1), ("ESP", "Sevilla", 2)], "cc string, city string, row long")
    cities = spark.createDataFrame([("ESP", "Malaga", 10), ("ESP", "Sevílla", 11)], "c3 string, name string, id long")
    joined = containment_join(prices, cities, "cc", "c3", "city", "name", right_cols=["id"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    # Both sides' folded names are saved once; the join plan runs no Python.
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert {(r.row, r.id) for r in joined.collect()} == {(1, 10), (2, 11)}
