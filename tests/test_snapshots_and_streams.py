"""Change labels, next state, and streaming jobs fed in many small batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from placelake.operators.snapshot import diff_snapshot, next_state
from placelake.plans import climate, events
from placelake.plans.climate import YEAR_MONTH
from placelake.streaming import feeds
from placelake.tables import read_table

from .oracle import spark_rows


def test_diff_scopes_skips_and_empty_source(spark):
    stored = spark.createDataFrame([(1, "a", "p"), (1, "b", "p"), (2, "c", "p"), (1, "d", "q"), (1, "e", "p")],
                                   "city long, id string, partner string")
    source = spark.createDataFrame([(1, "a", "p", False), (1, "x", "p", False), (1, "e", "p", True)],
                                   "city long, id string, partner string, no_images boolean")
    got = {(r.city, r.id, r.change) for r in
           diff_snapshot(stored, source, ["city", "id"], scope=["city", "partner"],
                         skip=F.col("no_images")).collect()}
    # c (city 2) and d (partner q) are outside what the source covers; e is skipped.
    assert got == {(1, "a", "update"), (1, "x", "insert"), (1, "b", "delete")}
    empty = source.limit(0)
    assert diff_snapshot(stored, empty, ["city", "id"]).where("change = 'delete'").count() == 0
    assert diff_snapshot(stored, empty, ["city", "id"], delete_on_empty=True).count() == 5


def test_next_state_keeps_stored_only_fields_and_explicit_nulls(spark):
    stored = spark.createDataFrame([(1, "old", "keep"), (2, "two", "x"), (3, "gone", "y")],
                                   "id long, title string, extra string")
    source = spark.createDataFrame([(1, None), (2, "two"), (4, "new")], "id long, title string")
    changes = diff_snapshot(stored, source, ["id"])
    state = {tuple(r) for r in next_state(stored, source, changes, ["id"]).collect()}
    assert state == {(1, None, "keep"), (2, "two", "x"), (4, "new", None)}


def test_event_next_state_is_idempotent(spark, data_dir):
    meetups = read_table(spark, os.path.join(data_dir, "odd"), "meetups")
    published = read_table(spark, os.path.join(data_dir, "odd"), "published_cities")
    state = events.event_next_state(meetups, published)
    current = events.one_document(events.community_events(meetups))
    assert sorted(spark_rows(state)) == sorted(spark_rows(current))


def _split_into_files(df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


@pytest.mark.parametrize("compact_every", [16, 2, 1])
def test_hourly_stream_in_batches_with_restart(spark, data_dir, compact_every):
    root = os.path.join(data_dir, "odd")
    hourly = read_table(spark, root, "hourly_weather")
    work = tempfile.mkdtemp(prefix="placelake-stream-")
    src = os.path.join(work, "landing")
    # Later batches repeat earlier rows, and the order of hours is shuffled.
    _split_into_files(hourly.orderBy(F.rand(7)), src, 5)
    _split_into_files(hourly.sample(0.2, seed=3), src, 2)
    schema = hourly.schema
    state, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    q = feeds.start_hourly_means_stream(spark, src, schema, state, ckpt, files_per_batch=2,
                                        compact_every=compact_every)
    q.awaitTermination()
    # A restart on the same checkpoint finds nothing new and changes nothing.
    q = feeds.start_hourly_means_stream(spark, src, schema, state, ckpt, files_per_batch=2,
                                        compact_every=compact_every)
    q.awaitTermination()
    kinds = sorted({name[:2] for name in os.listdir(state)})
    assert kinds == (["v="] if compact_every == 1 else ["d=", "v="])
    got = feeds.read_keyed_state(spark, state, YEAR_MONTH, feeds.HOURLY_STATE_SCHEMA)
    want = climate.monthly_hourly_means(hourly)
    assert sorted(spark_rows(got)) == sorted(spark_rows(want.select(*got.columns)))


def test_event_stream_ignores_older_late_landing(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    meetups = read_table(spark, root, "meetups")
    newest = meetups.agg(F.max("landed_on")).first()[0]
    work = tempfile.mkdtemp(prefix="placelake-events-")
    src = os.path.join(work, "landing")
    # The newest landing arrives first, in pieces; an older landing comes last.
    _split_into_files(meetups.where(F.col("landed_on") == newest), src, 3)
    _split_into_files(meetups.where(F.col("landed_on") < newest), src, 1)
    state, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    feeds.start_event_feed_stream(spark, src, meetups.schema, state, ckpt, files_per_batch=1).awaitTermination()
    got = feeds.current_events(spark, state, meetups.schema)
    want = events.community_events(meetups)
    assert sorted(spark_rows(got)) == sorted(spark_rows(want))


def test_landing_dates_and_literal_filters(spark):
    import datetime as dt

    from placelake.operators.relational import landing, landing_dates, previous_landing
    d = dt.date
    rows = spark.createDataFrame([(d(2023, 10, 9), 1), (d(2023, 10, 11), 2), (d(2023, 10, 11), 3),
                                  (None, 4), (d(2023, 10, 10), 5)], "landed_on date, v int")
    assert landing_dates(rows) == (d(2023, 10, 11), d(2023, 10, 10))
    assert landing_dates(rows, "2023-10-10") == (d(2023, 10, 10), d(2023, 10, 9))
    assert landing_dates(rows, "2023-10-09") == (d(2023, 10, 9), None)
    assert sorted(r.v for r in landing(rows).collect()) == [2, 3]
    assert [r.v for r in previous_landing(rows).collect()] == [5]
    assert previous_landing(rows, "2023-10-09").count() == 0
    single = rows.where("v = 1")
    assert landing_dates(single) == (d(2023, 10, 9), None)
    assert previous_landing(single).count() == 0
    empty = rows.where("v < 0")
    assert landing_dates(empty) == (None, None)
    assert landing(empty).count() == 0
    # The chosen landing is a literal filter, visible to the scan.
    assert "scalar-subquery" not in landing(rows)._jdf.queryExecution().optimizedPlan().toString()
