"""Nothing is lost or wrongly taken: strict parsers, whole arrays, folder tables."""

from pyspark.sql import functions as F

from placelake.functions.geo import parse_point
from placelake.functions.parse import parse_number
from placelake.operators import extract
from placelake.operators.html import extract_html_rows
from placelake.plans import tickets
from placelake.plans.pages import NAV_STEPS
from placelake.streaming import feeds
from placelake.tables import read_table


def test_numbers_are_numbers_only(spark):
    texts = {"45": 45.0, " -1.5e2 ": -150.0, ".5": 0.5, "45d": None, "45f": None, "NaN": None, "1,000": None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", parse_number(F.col("t"))).collect()} == texts
    point = df.limit(1).select(*parse_point(F.lit("(40.5;3f)"))).first()
    assert tuple(point) == (40.5, None)


def test_every_array_element_is_flattened(spark):
    df = spark.createDataFrame([(1, [(f"d{i}",) for i in range(5)]), (2, None)], "id int, available array<struct<from:string>>")
    row = extract.flatten(df, index_arrays=True).where("id = 1").first()
    assert list(row) == [1, "d0", "d1", "d2", "d3", "d4"]


def test_nested_lists_and_deep_pages(spark):
    nested = "<nav><ul><li>a<ul><li>b</li></ul></li></ul></nav>"
    deep = "<nav><ul><li>" + "<div>" * 5000 + "x" + "</div>" * 5000 + "</li></ul></nav>"
    pages = spark.createDataFrame([(1, "u", nested), (2, "u", deep)], "page_id long, url string, html string")
    rows = extract_html_rows(pages, NAV_STEPS).collect()
    assert [r["page_id"] for r in rows].count("1") == 2 and [r["page_id"] for r in rows].count("2") == 1


def test_streams_read_tables_of_part_files(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for table, job in (("hourly_weather", feeds.hourly_means_stream_job), ("meetups", feeds.event_feed_stream_job)):
        spark.read.parquet(f"{root}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
        parts, whole = job(spark, scratch), job(spark, root)
        assert parts.count() == whole.count() > 0
        assert parts.exceptAll(whole).isEmpty()


def test_translations_are_cached_by_content_and_failures_tried_again(spark, data_dir, scratch):
    inputs = [read_table(spark, f"{data_dir}/odd", t) for t in ("ticket_catalog", "published_cities")]
    calls = spark.sparkContext.accumulator(0)

    def translate(result):
        def run(pdf):
            calls.add(len(pdf))
            return pdf[["content"]].assign(plan_name_en=result, description_en=result)
        return run

    failed = tickets.ticket_translations(*inputs, f"{scratch}/cache", translate(None))
    assert failed.where("plan_name_en is not null").isEmpty()
    tried = calls.value
    done = tickets.ticket_translations(*inputs, f"{scratch}/cache", translate("made up")).collect()
    assert calls.value > tried > 0 and all(r["plan_name_en"] == "made up" for r in done)
    before = calls.value
    again = tickets.ticket_translations(*inputs, f"{scratch}/cache", translate("other")).collect()
    assert calls.value == before and sorted(again) == sorted(done)
