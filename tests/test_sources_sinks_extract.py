"""Round trips of sources and sinks, and payload extraction on hand-built input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from placelake.operators import extract
from placelake.operators.html import extract_html_rows
from placelake.operators.incremental import enrich_incrementally
from placelake.plans import tickets
from placelake.sinks.files import union_header, write_partitioned


def test_partitioned_write_replaces_only_its_snapshot(spark, scratch):
    root = os.path.join(scratch, "part")
    df = spark.createDataFrame([("ESP", 1.0), ("FRA", 2.0)], "country_code string, v double")
    write_partitioned(df, root, ["country_code"], "2023-10-09", fmt="parquet")
    write_partitioned(df.where("country_code = 'ESP'"), root, ["country_code"], "2023-10-10", fmt="parquet")
    back = spark.read.parquet(root)
    assert back.count() == 3
    assert back.select("processed_date").distinct().count() == 2


PAGE = """<html><body><script>var x = "<tr><td>no</td></tr>";</script>
<table class="table table-hover table-heatmap"><tr><th>Country</th><th>Last</th></tr>
<tr><td><a href="/es">Spain</a> (ES)</td><td>3.1</td><td>2.9</td><td>Dec/23</td><td>percent</td></tr>
<tr><td>Euro Area</td><td>2</td><td>2</td><td>Dec/23</td><td>percent</td></tr>
<tr><td>Chile</td><td>n/a</td><td></td><td>2023</td><td>percent</td></tr></table></body></html>"""


def test_html_rows_and_indicator_table(spark):
    pages = spark.createDataFrame([("p1", PAGE), ("p2", "<p>no table</p>")], "page_id string, html string")
    steps = [("table", {"class": "table-heatmap"}, "first"), ("tr", None, "all")]
    rows = extract_html_rows(pages, steps)
    assert rows.count() == 4
    got = [tuple(r) for r in extract.indicator_table(rows).orderBy("country_name").collect()]
    assert got == [("Chile", "n/a", "", "2023", "percent"), ("Spain", "3.1", "2.9", "Dec/23", "percent")]


def test_item_catalog_parts(spark):
    hits = spark.createDataFrame([({"value": "12"}, "Shop: Tea (green), (1 box)"), ({"value": "x"}, "Milk")],
                                 "attrs map<string,string>, text string")
    got = {r.name: (r.id, r.slug, r.category, r.subcategories) for r in extract.item_catalog(hits).collect()}
    assert got["Shop: Tea (green), (1 box)"] == (12, "shop_tea", "Shop", ["Tea", "green", "1 box"])
    assert got["Milk"] == (None, "milk", "Milk", [])


def test_unnest_responses(spark):
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    payloads = spark.createDataFrame([('{"data": [{"id": 1, "name": "a"}, {"id": 2}]}',),
                                      ('{"data": {"id": 3, "name": "c"}}',),
                                      ('{"message": "No data found"}',), ('{"message": "quota exceeded"}',)],
                                     "payload string")
    records, rejects = extract.unnest_responses(payloads, "payload", schema)
    assert sorted(tuple(r) for r in records.collect()) == [(1, "a"), (2, None), (3, "c")]
    assert [r.payload for r in rejects.collect()] == ['{"message": "quota exceeded"}']


def test_flatten_keep_and_index(spark):
    df = spark.createDataFrame([((1, (2, 3)), [(4,), (5,)], (6,))],
                               "a struct<x:int, y:struct<p:int, q:int>>, arr array<struct<z:int>>, kept struct<k:int>")
    out = extract.flatten(df, keep=("kept",), index_arrays=True, array_widths={"arr": 3})
    assert out.columns == ["a_x", "a_y_p", "a_y_q", "arr_0_z", "arr_1_z", "arr_2_z", "kept"]
    assert tuple(out.first())[:6] == (1, 2, 3, 4, 5, None)


def test_union_header_first_seen_order(spark):
    a = spark.createDataFrame([(1, "x", (1.5,))], "id long, b string, n struct<v:double>")
    b = spark.createDataFrame([("y", 2, "z")], "b string, id long, c string")
    out = union_header([a, b])
    assert out.columns == ["id", "b", "n", "c"]
    assert sorted(tuple(r) for r in out.collect()) == [("1", "x", '{"v":1.5}', None), ("2", "y", None, "z")]


def test_taxonomy_tags(spark):
    rows = [("Spain", 1, "Concerts, Theatre"), ("Spain", 1, "Comedy,Unknown"), ("Spain", 2, None),
            ("Spain", 3, " , Unknown "), ("France", 4, "Concerts")]
    catalog = spark.createDataFrame(rows, "country string, event_id long, subcategory string")
    got = {r.event_id: (r.subcategories, r.site_subcategories) for r in tickets.ticket_taxonomy(catalog).collect()}
    assert got == {1: ("Comedy,Concerts,Theatre,Unknown", "Culture,Music"), 2: ("", "Other"), 3: ("Unknown", "Other")}


def test_incremental_enrichment_calls_only_for_new_keys(spark, scratch):
    root = os.path.join(scratch, "cache")
    rows = spark.createDataFrame([("1", "uno"), ("2", "dos")], "k string, es string")

    def tagger(tag):
        def run(pdf):
            return pdf.assign(en=pdf["es"] + tag)[["k", "en"]]
        return run

    first = enrich_incrementally(spark, rows, "k", ["es"], ["en"], tagger("-1"), root)
    assert sorted(tuple(r) for r in first.collect()) == [("1", "uno-1"), ("2", "dos-1")]
    more = rows.unionByName(spark.createDataFrame([("3", "tres")], "k string, es string"))
    second = enrich_incrementally(spark, more, "k", ["es"], ["en"], tagger("-2"), root)
    assert sorted(tuple(r) for r in second.collect()) == [("1", "uno-1"), ("2", "dos-1"), ("3", "tres-2")]
    assert second.where(F.col("en").endswith("-2")).count() == 1


def test_transforms_get_few_rows_at_a_time(spark, scratch):
    def longest(pdf):
        return pdf[["k"]].assign(en=str(len(pdf)))

    rows = spark.range(3000).coalesce(1).selectExpr("cast(id as string) AS k", "'uno' AS es")
    done = enrich_incrementally(spark, rows, "k", ["es"], ["en"], longest, os.path.join(scratch, "cache"))
    assert done.count() == 3000 and done.where("cast(en as int) > 500").isEmpty()


def test_mirror_and_preview(spark):
    from placelake.operators.relational import preview
    from placelake.operators.snapshot import mirror
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    assert sorted(tuple(r) for r in mirror(target, source, ["k"], delete_missing=False).collect()) == [
        (1, "a"), (2, "B"), (3, "c")]
    assert sorted(tuple(r) for r in mirror(target, source, ["k"], delete_missing=True).collect()) == [
        (2, "B"), (3, "c")]
    assert [r.k for r in preview(target.unionByName(source), [F.col("k").desc()], 2).collect()] == [3, 2]
