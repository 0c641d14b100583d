"""Found benchmark passages against a search that tries every place."""

import re

import pytest
from pyspark.sql import functions as F

from placelake.llm import decontaminate

# Made-up items: long, short, one word, repeated, without words, without text or id.
ITEMS = [(1, "One two three four five six seven eight nine ten eleven twelve"), (2, "alpha beta"), (3, "Solo"),
         (4, "the the the the the the the the the the the the"), (5, "... !!"), (6, None),
         (7, "two three four five six seven eight nine ten eleven"), (7, "alpha beta"), (None, "nameless item"),
         (10, "É é É")]
DOCS = [(1, None), (2, ""), (3, "...solo..."), (4, "one two three four five six seven eight nine ten eleven twelve"),
        (5, "x " + ITEMS[0][1].upper() + " y alpha, BETA alpha beta"), (6, "the " * 25), (7, "nothing here"),
        (8, "two three four five six seven eight nine ten"), (9, "nameless item solo solo"), (9, "other alpha beta"),
        (7, "nothing here"), (None, "alpha beta"), (10, "é É é É É é É"), (11, "x" * 30_000 + " solo")]


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(text):
    doc, hit, found = words(text), set(), set()
    for item_id, item in ITEMS:
        item = words(item)
        size = min(10, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == item[i:i + size]:
                    hit |= set(range(at, at + size))
                    found |= {item_id} - {None}
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("literals, broadcast", [(20_000, 8_000_000), (2, 0)])
def test_hits_equal_brute_force(spark, monkeypatch, literals, broadcast):
    monkeypatch.setattr(decontaminate, "MOST_LITERALS", literals)
    monkeypatch.setattr(decontaminate, "MOST_BROADCAST", broadcast)
    docs = spark.createDataFrame([(*d, 1, "w") for d in DOCS], "doc_id long, text string, item_id int, w string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], sorted(r["item_ids"]))
                 for r in decontaminate.benchmark_hits(docs, items).collect())
    assert got == sorted((d or 0, *brute_force(t)) for d, t in set(DOCS))
    kept = decontaminate.without_benchmark_text(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.collect()) == sorted(
        (d, t or "") for d, t in DOCS if not brute_force(t)[1])


def test_many_wanted_words_cut_context_for_places_only(spark, monkeypatch):
    """Made-up items with more words than the limit: words outside them take no context along."""
    monkeypatch.setattr(decontaminate, "MOST_LITERALS", 50)
    items = spark.createDataFrame([(i, " ".join(f"i{i}w{k}" for k in range(12))) for i in range(30)], "item_id long, text string")
    texts = [(i, " ".join(f"plain{k}" for k in range(200)) + " " + " ".join(f"i{i}w{k}" for k in range(1, 11))) for i in range(30)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    words = docs.select("doc_id", F.xxhash64("text").alias("version"), decontaminate.lower_words("text").alias("w"))
    places = decontaminate._with_places(words, items.select(F.explode(decontaminate.lower_words("text")).alias("word")))
    assert {r["n"] for r in places.select(F.size("at").alias("n")).collect()} == {10}
    hits = decontaminate.benchmark_hits(docs, items).collect()
    assert {(r["doc_id"], r["n_words"], r["n_hit"], *r["item_ids"]) for r in hits} == {(i, 210, 10, i) for i in range(30)}


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontaminate.benchmark_hits(docs.limit(0), items).count() == 0
    assert {r["n_hit"] for r in decontaminate.benchmark_hits(docs, items.limit(0)).collect()} == {0}
