"""Benchmark decontamination: passages of benchmark items found in documents.

An item's windows of ten words are searched in every document. A document that
holds a window holds each of its words, so looking for the window's rarest word
is enough: words are ranked by how often the corpus uses them, and only the
places of those rarest words are joined with the windows. The place fixes where
the window would start and end; whole windows are then compared word by word.

Everything runs in DataFrame expressions. A moderate number of wanted words is
tested inside each document's word array, so that no row per word is made. More
of them are joined with one narrow row per word; only the places found there are
sent back to their documents, where the words around them are cut out.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelake.operators.relational import materialize
from placelake.tables import read_table

WINDOW = 10
# What separates words: every ASCII character but letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Up to so many words are looked up inside the word arrays; more are joined.
MOST_LITERALS = 20_000
# Windows are broadcast up to this many characters.
MOST_BROADCAST = 8_000_000


def lower_words(text: Column | str) -> Column:
    """Words with A-Z lower-cased. The first and last may be empty; NULL gives one empty word."""
    text = F.col(text) if isinstance(text, str) else text
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.split(plain, GAPS)


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct ``item_id, window`` rows; an item with fewer words is one window."""
    words = items.select("item_id", F.array_remove(lower_words("text"), "").alias("w"))
    words = words.where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return words.select("item_id", "w", F.explode(starts).alias("i")).select(
        "item_id", F.slice("w", F.col("i"), size).alias("window")).distinct()


def _wanted(words: DataFrame):
    """A test for the words of a one-column frame, or None if they are too many for one."""
    found = [r[0] for r in words.distinct().limit(MOST_LITERALS + 1).collect()]
    if len(found) > MOST_LITERALS:
        return None
    return lambda word: word.isin(found) if found else F.lit(False)


def _sized(rows: DataFrame, characters: Column) -> DataFrame:
    """The rows, to be broadcast if their measured size allows it."""
    total = rows.agg(F.sum(characters + 40)).first()[0] or 0
    return F.broadcast(rows) if total <= MOST_BROADCAST else rows


def _with_places(words: DataFrame, anchors: DataFrame) -> DataFrame:
    """Documents' word arrays ``w`` with ``at``, the places of the words of a one-column frame."""
    wanted = _wanted(anchors)
    if wanted is not None:
        return words.withColumn("at", F.filter(
            F.transform("w", lambda word, i: F.when(wanted(word), i)), lambda i: i.isNotNull()))
    anchors = materialize(anchors.distinct())
    found = (words.select("doc_id", "version", F.posexplode("w").alias("at", "word"))
             .join(_sized(anchors, F.length("word")), "word", "left_semi")
             .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
             .agg(F.collect_set("at").alias("at")))
    return words.join(found, words["doc_id"].eqNullSafe(found["_id"]) & (words["version"] == found["_version"]),
                      "left").drop("_id", "_version")


def by_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each window with the word that documents use least, and its place in the window."""
    words = windows.select("window").distinct().select("window", F.posexplode("window").alias("offset", "word"))
    vocabulary = words.select("word").distinct()
    wanted = _wanted(vocabulary)
    held = lower_words("text") if wanted is None else F.filter(lower_words("text"), wanted)
    counts = (docs.select(F.explode(held).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")))
    rarest = (words.join(counts, "word", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest")))
    return windows.join(rarest, "window").select("item_id", "window", "rarest.word", "rarest.offset")


def benchmark_hits(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document: ``doc_id, version, n_words, n_hit, item_ids``.

    ``n_hit`` counts words inside any found window, ``item_ids`` lists the items
    found. Exact repeated rows are one document; rows that share an id but not
    the text stay apart by ``version``, a hash of the text. NULL text has no
    words. Windows of items without an id count as hits, but list no item.
    """
    windows = materialize(by_rarest_word(item_windows(items, size), docs))
    reach = size - 1

    def place(words: Column, at: Column) -> Column:
        return F.struct(at.alias("at"), F.element_at(words, at + 1).alias("word"),
                        F.slice(words, F.greatest(at - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("around"))

    words = docs.select("doc_id", F.xxhash64("text").alias("version"), lower_words("text").alias("w"))
    empty = F.when(F.col("w")[0] == "", 1).otherwise(0) + F.when(
        (F.size("w") > 1) & (F.element_at("w", -1) == ""), 1).otherwise(0)
    places = _with_places(words, windows.select("word")).select(
        "doc_id", "version", "w", (F.size("w") - empty).cast("long").alias("n_words"), "at")
    places = places.select("doc_id", "version", "n_words", F.explode_outer(
        F.transform("at", lambda at: place(F.col("w"), at))).alias("p"))
    places = places.select("doc_id", "version", "n_words", "p.*")

    few = _sized(windows, F.length(F.concat_ws(" ", "window")))
    start = F.col("at") - F.col("offset")
    found = places.join(few, (places["word"] == windows["word"]) & (start >= 0) & (
        F.slice("around", start - F.greatest(F.col("at") - reach, F.lit(0)) + 1, F.size("window"))
        == F.col("window")), "left")
    found = found.select("doc_id", "version", "n_words", start.alias("start"),
                         (start + F.size("window")).alias("end"), "item_id").distinct()

    document = Window.partitionBy("doc_id", "version")
    earlier = document.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier), F.lit(0))
    added = F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0))
    return found.withColumn("added", added).groupBy("doc_id", "version").agg(
        F.max("n_words").alias("n_words"), F.coalesce(F.sum("added"), F.lit(0)).alias("n_hit"),
        F.collect_set("item_id").alias("item_ids"))


def without_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no window of any item, with all their columns."""
    hits = benchmark_hits(docs.select("doc_id", "text"), items).where("n_hit > 0").select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
    return docs.join(hits, docs["doc_id"].eqNullSafe(F.col("_id"))
                     & (F.xxhash64(docs["text"]) == F.col("_version")), "left_anti")


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Hits of the ``benchmark`` table's items in every document."""
    hits = benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
