"""A translation store that lasts, and the names behind price keys."""

import os

import pytest

from placelake.plans import tickets

from .oracle import assert_same_rows, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_translations_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same_rows(tickets.bilingual_events_job(spark, root), duckdb_over(root), tickets.BILINGUAL_EVENTS_SQL)


EVENTS = "event_id string, city_id long, plan_name_es string, description_es string"


def test_which_stored_texts_count(spark):
    events = spark.createDataFrame([("f1", 1, "a", "b"), ("f1", 1, "a", None), ("f1", 1, "a", None), ("f2", 1, "a", None),
                                    ("f3", 1, "a", "b"), ("f4", 1, None, "")], EVENTS)
    stored = spark.createDataFrame([(1, "B", "x"), (1, "A", None), (1, "B", "w"), (2, None, "x"), (3, "C", None), (9, "Z", "z"),
                                    (4, "D", None), (4, "D", "d")], "event_id long, plan_name_en string, description_en string")
    got = sorted((r[0], r[3], *tuple(r)[4:]) for r in tickets.bilingual_events(events, stored).fillna("-").collect())
    assert got == [("f1", "-", "A", "-", True), ("f1", "-", "A", "-", True), ("f1", "b", "B", "w", True),
                   ("f2", "-", "-", "-", False), ("f3", "b", "-", "-", False), ("f4", "", "D", "d", True)]


def test_a_second_run_sends_nothing(spark, scratch):
    store, sent = f"{scratch}/store", spark.sparkContext.accumulator(0)
    spark.createDataFrame([(1, "stored", "stored"), (77, "gone", "gone")],
                          "event_id long, plan_name_en string, description_en string").write.parquet(store)
    events = spark.createDataFrame([(f"f{i}", 1, f"name {i}", None if i == 2 else f"text {i}") for i in (1, 2, 3, 4, 4, 5)], EVENTS)

    def translator(broken):
        def run(pdf):
            sent.add(len(pdf))
            out = pdf[["event_id"]].assign(plan_name_en="en " + pdf["plan_name_es"], description_en="en " + pdf["description_es"])
            out.loc[out["event_id"].isin(broken), "description_en"] = None
            return out
        return run

    first = tickets.translate_missing(events, store, translator([5])).collect()
    assert sent.value == 4 and {r["event_id"] for r in first if not r["translated"]} == {"f5"}
    tickets.translate_missing(events, store, translator([5]))
    assert sent.value == 5  # only the failed one
    last = tickets.translate_missing(events, store, translator([])).collect()
    assert sent.value == 6 and all(r["translated"] for r in last) and len(last) == 6
    tickets.translate_missing(events, store, translator([]))
    assert sent.value == 6
    assert spark.read.parquet(store).where("event_id = 77").count() == 1
