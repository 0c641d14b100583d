"""Country documents in a fixed shape, refreshed by scraped figures, and bounded stream state."""

import datetime as dt
import os

from pyspark.sql import functions as F

from placelake.operators.snapshot import merge_maps
from placelake.plans import climate
from placelake.streaming import feeds
from placelake.tables import read_table


def test_absent_keys_survive_and_nulls_win(spark):
    rows = [({"a": 1, "b": 2}, {"b": None, "c": 3}), (None, {"a": 1}), ({"a": 1}, None), (None, None), ({}, None), ({"a": 1}, {})]
    df = spark.createDataFrame(rows, "old map<string,int>, new map<string,int>").withColumn("m", merge_maps(F.col("old"), F.col("new")))
    assert [r["m"] for r in df.collect()] == [{"a": 1, "b": None, "c": 3}, {"a": 1}, {"a": 1}, None, {}, {"a": 1}]
    again = df.select(merge_maps(F.col("m"), F.col("new")).alias("again"), "m").collect()
    assert all(r["again"] == r["m"] for r in again)


def test_a_long_stream_keeps_few_versions(spark, data_dir, scratch):
    hourly = read_table(spark, os.path.join(data_dir, "sf0.001"), "hourly_weather").limit(600).cache()
    hourly.repartition(24).write.parquet(f"{scratch}/landing")
    os.makedirs(f"{scratch}/state/v={0:015d}-other")  # not written by the stream
    feeds.start_hourly_means_stream(spark, f"{scratch}/landing", hourly.schema, f"{scratch}/state", f"{scratch}/checkpoint",
                                    files_per_batch=1, compact_every=4).awaitTermination()
    names = os.listdir(f"{scratch}/state")
    assert len(names) <= 10 and f"v={0:015d}-other" in names
    got = feeds.read_keyed_state(spark, f"{scratch}/state", climate.YEAR_MONTH, feeds.HOURLY_STATE_SCHEMA)
    want = climate.monthly_hourly_means(hourly).select(*got.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
