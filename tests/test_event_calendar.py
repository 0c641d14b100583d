"""The event calendar against a loop over all days, and long events as few blocks."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from placelake.operators.ranges import date_blocks
from placelake.plans import event_calendar

from .oracle import assert_same_rows, duckdb_over

DAY = dt.timedelta(1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same_rows(event_calendar.city_event_calendar_job(spark, root), duckdb_over(root),
                     event_calendar.CITY_EVENT_CALENDAR_SQL)


def test_equals_a_loop_over_days(spark):
    pick, first = random.Random(6), dt.date(1969, 12, 1)
    rows = []
    for _ in range(120):
        start = pick.choice([None] + [first + DAY * pick.randrange(90)] * 9)
        end = pick.choice([None, start and start + DAY * pick.randrange(-3, 40)])
        rows.append((pick.choice([1, 2, None]), f"f{pick.randrange(50)}", start, end, pick.choice([None, 5.0, 7.5, 20.0])))
    rows += rows[:10]
    meetups = [("m1", "1970-01-03T23:30:00+09:00"), ("m1", "1970-01-03T10:00"), ("m2", "1970-01-03"), ("m3", None),
               ("m4", "soon"), ("m5", "1970-02-31T10:00"), ("m6", "2024-05-01")]
    expected = defaultdict(lambda: [set(), set(), []])
    for city, event, start, end, price in rows:
        day = start
        while city and start and day <= (end or start):
            expected[city, day][0].add(event)
            expected[city, day][2] += [] if price is None else [price]
            day += DAY
    for event, day in [("m1", dt.date(1970, 1, 3)), ("m2", dt.date(1970, 1, 3)), ("m6", dt.date(2024, 5, 1))]:
        expected[2, day][1].add(event)
    ticketed = spark.createDataFrame(rows, "city_id long, event_id string, start_date date, end_date date, minimum_price double")
    got = event_calendar.city_event_calendar(
        ticketed, spark.createDataFrame(meetups, "event_id string, timestamp string"),
        spark.createDataFrame([(1, "08"), (2, "28")], "city_id long, two_digit_postal_code string"))
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == {
        k: (len(a), len(b), min(p, default=None)) for k, (a, b, p) in expected.items()}


def test_a_long_event_has_few_blocks(spark):
    ranges = [(dt.date(1950, 3, 7), dt.date(2000, 3, 6)), (dt.date(2024, 1, 1),) * 2, (dt.date(2024, 1, 2), dt.date(2024, 1, 1)),
              (dt.date(1, 1, 1), dt.date(9999, 12, 31))]
    blocks = [r[0] for r in spark.createDataFrame(ranges, "a date, b date").select(date_blocks(F.col("a"), F.col("b"))).collect()]
    assert [len(b) for b in blocks][1:3] == [1, 0] and len(blocks[0]) < 30 and len(blocks[3]) < 45
    for (start, end), found in zip(ranges, blocks):
        assert sum(2 ** b["level"] for b in found) == max(0, (end - start).days + 1)
