"""Price histories, price levels and neighbourhoods against plain loops over made-up listings."""

import datetime as dt
import os
import random
import statistics

import numpy as np
import pytest

from placelake.operators.quantiles import exact_quantiles
from placelake.plans import rents

from .oracle import assert_same_rows, duckdb_over

PRICED = ("city_id long, housing_id string, kindLabel string, period string, currency string, price double, "
          "latitude double, longitude double")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (rents.price_history_job, rents.PRICE_HISTORY_SQL), (rents.city_rent_levels_job, rents.CITY_RENT_LEVELS_SQL),
    (rents.neighbourhood_rents_job, rents.NEIGHBOURHOOD_RENTS_SQL)], ids=["history", "levels", "neighbourhoods"])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), duckdb_over(root), sql)


def test_periods_of_one_price(spark):
    day = [dt.date(2024, 1, d) for d in (1, 2, 5, 6, 7)]

    def home(id, at, price, updated="a", currency="EUR"):
        return day[at], id, updated, (None if price is None else price * 100, currency)

    rows = [home("x", 0, 5), home("x", 1, 5), home("x", 2, 6), home("x", 4, 6),  # misses a landing
            home("n", 0, None), home("n", 1, None), home("n", 2, 7),
            home("r", 3, 9, "2"), home("r", 3, 8, "3"), home("r", 3, 7, "3"), home("r", 3, 8, "3", None)]
    listings = spark.createDataFrame(rows, "landed_on date, id string, updated string, costs struct<price: long, currency: string>")
    flat = spark.createDataFrame([(day[0], "x", "a", "5.5", "EUR"), (day[4], "x", "a", "5.50", "EUR"), (day[4], "y", "a", "?", None)],
                                 "landed_on date, id string, updated_at string, price string, currency_code string")
    got = {tuple(r) for r in rents.price_history(listings, flat).collect()}
    assert got == {
        ("home", "x", day[0], day[1], 5.0, "EUR", None), ("home", "x", day[2], day[2], 6.0, "EUR", 5.0),
        ("home", "x", day[4], day[4], 6.0, "EUR", 6.0), ("home", "n", day[0], day[1], None, "EUR", None),
        ("home", "n", day[2], day[2], 7.0, "EUR", None), ("home", "r", day[3], day[3], 8.0, "EUR", None),
        ("flat", "x", day[0], day[4], 5.5, "EUR", None),  # that feed had two landings
        ("flat", "y", day[4], day[4], None, None, None)}


def test_quantiles_of_a_large_group_lie_in_many_tasks(spark):
    pick = random.Random(4)
    groups = {"large": [pick.random() for _ in range(4000)], None: [3.0, 1.0], "same": [2.0] * 50, "none": [None]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["k"]: (r["a"], r["b"]) for r in exact_quantiles(rows, ["k"], "v", {"a": 0.1, "b": 0.5}).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got.keys() == {"large", None, "same"}
    for k, values in got.items():
        assert values == pytest.approx(np.quantile(groups[k], [0.1, 0.5]))


def test_neighbours_at_one_point_and_around(spark):
    pick = random.Random(9)
    rows = [(1, f"h{i}", pick.choice(["room", None]), "month", "EUR", float(pick.randrange(4)),
             pick.choice([40.0, 40.0, 40.004, 40.012]), pick.choice([-3.0, 179.9999, -179.9999])) for i in range(150)]
    rows += [(1, "h0", "room", "month", "EUR", 99.0, 40.0, -3.0), (2, "alone", "x", None, None, 1.0, 0.0, 0.0),
             (2, "unpriced", "x", None, None, None, 0.0, 0.0), (2, "nowhere", "x", None, None, 1.0, None, 0.0)]

    def distance(a, b):
        lat, lon, lat2, lon2 = map(np.radians, (*a[6:], *b[6:]))
        h = np.sin((lat - lat2) / 2) ** 2 + np.cos(lat) * np.cos(lat2) * np.sin((lon - lon2) / 2) ** 2
        return 2 * 6371 * np.arcsin(np.sqrt(h))

    kept = [r for r in rows[:150] + rows[151:152]]
    expected = {}
    for a in kept:
        near = [b[5] for b in kept if b[1] != a[1] and b[2:5] == a[2:5] and distance(a, b) < 1]
        median = statistics.median(near) if near else None
        expected[a[1]] = (a[5], len(near), median, a[5] / median if median else None)
    got = rents.neighbourhood_rents(spark.createDataFrame(rows, PRICED)).collect()
    assert {r["housing_id"]: tuple(r)[1:] for r in got} == expected
