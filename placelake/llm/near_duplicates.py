"""Near-duplicate documents by MinHash signatures.

A document's set of five-word shingles gets a signature of 32 minima. Every
signature coordinate with its value is a term, and documents are posted under
their terms. Two documents of the wanted similarity agree in at least a known
number of terms, so each needs posting only under its rarest terms: the most
common ones up to that number are skipped. Agreements are then counted on the
whole signatures, and pairs above the threshold are confirmed on the full sets
unless a sketch of the sets already rules them out.

Groups of copies never become all their pairs. Equal sets are one class from
the start. Each posting list is first linked to its smallest document; only
documents that stay outside their list's largest group meet the others of the
list, in blocks. That finds every link that could still join two groups.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelake.llm import corpus_table
from placelake.llm.components import connected_components
from placelake.llm.words import hash_words, runs_of
from placelake.operators.relational import materialize

SHINGLE = 5
COORDINATES = 32
# Share of wanted pairs whose signatures may agree in too few coordinates.
MISSED = 1e-4
# Bits of a set's parity sketch.
PARITY = 2048
# Members of a posting list that one block holds.
BLOCK = 2_000

_draw = np.random.Generator(np.random.PCG64(4))
_FACTORS = _draw.integers(0, 2**31, (COORDINATES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 2**32, (COORDINATES, 1), dtype=np.uint32)


def least_agreements(similarity: float, coordinates: int = COORDINATES, missed: float = MISSED) -> int:
    """Agreeing coordinates that all but ``missed`` pairs of this similarity reach."""
    below = 0.0
    for k in range(coordinates + 1):
        below += comb(coordinates, k) * similarity ** k * (1 - similarity) ** (coordinates - k)
        if below > missed:
            return max(k, 1)
    return coordinates


def shingle_sets(texts: pa.Array):
    """Each text's sorted distinct shingle hashes; a text shorter than one is one."""
    hashes, first = hash_words(texts, lower=True)
    shingles = runs_of(hashes, SHINGLE)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= SHINGLE:
            yield np.unique(shingles[begin:end - SHINGLE + 1])
        else:
            yield runs_of(hashes[begin:end], end - begin) if end > begin else hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of the hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(out, (_FACTORS * short[at:at + 4096] + _SHIFTS).min(axis=1), out=out)
    return out


def parity(shingles: np.ndarray) -> np.ndarray:
    """One bit per bucket: whether it holds an odd number of shingles.

    Common shingles cancel out between two sets, so their sketches differ in
    at most as many bits as the sets have different members.
    """
    counts = np.bincount((shingles % np.uint64(PARITY)).astype(np.int64), minlength=PARITY)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, shape, signature``; equal sets have the same shape."""

    def sketch(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = list(shingle_sets(part.column(1)))
                marks = np.concatenate([signature(s) for s in sets]).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, len(marks) + 1, COORDINATES, np.int32), pa.array(marks))],
                    ["doc_id", "n_shingles", "shape", "signature"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, shape binary, signature array<int>")


def postings(classes: DataFrame, agreements: int) -> DataFrame:
    """``doc, signature, n_shingles, term``: each class under its rarest shared terms."""
    terms = classes.select("doc", "shape", F.posexplode("signature").alias("at", "value"))
    terms = terms.select("doc", "shape", F.shiftleft(F.col("at").cast("bigint"), 32).bitwiseOR(
        F.col("value").cast("bigint").bitwiseAND(0xFFFFFFFF)).alias("term"))
    shared = terms.groupBy("term").agg(F.count("*").alias("n")).where("n > 1")
    common_first = Window.partitionBy("shape").orderBy(F.desc("n"), "term")
    return (terms.join(shared, "term").withColumn("_place", F.row_number().over(common_first))
            .where(F.col("_place") >= agreements).select("doc", "shape", "term"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` pairs whose whole sets are similar enough."""

    def compare(batches):
        for batch in batches:
            a, b, one, other = (c.to_pylist() for c in batch.columns)
            keep = []
            for x, y in zip(one, other):
                both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
                union = np.unique(both).size
                keep.append(100 * (both.size - union) >= percent * union)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))

    one = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(
        compare, "a bigint, b bigint")


def _agree(one: str, other: str, agreements: int, percent: int):
    """Set sizes, parity sketches and signatures allow the wanted similarity."""
    same = F.aggregate(F.zip_with(f"{one}.signature", f"{other}.signature", lambda x, y: (x == y).cast("int")),
                       F.lit(0), lambda total, x: total + x)
    sizes = [F.col(f"{x}.n_shingles") for x in (one, other)]
    differ = F.aggregate(F.zip_with(f"{one}.parity", f"{other}.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, x: total + x)
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & ((100 + percent) * differ <= (100 - percent) * (sizes[0] + sizes[1])) & (same >= agreements))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per row: ``doc_id, n_shingles, component_id`` for links of ``percent`` similarity.

    ``component_id`` is the smallest document reachable over links. A document
    without words is linked with nothing. A row without an id takes no part and
    has no component; rows that share an id are one document.
    """
    agreements = least_agreements(percent / 100)
    rows = materialize(sketches(docs))
    classes = materialize(rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("shape").agg(
        F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")))
    posted = materialize(postings(classes, agreements))
    involved = posted.select("doc").distinct()

    def full_sets(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = list(shingle_sets(part.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([s.tobytes() for s in found], pa.binary()),
                     pa.array([parity(s) for s in found], pa.list_(pa.int64()))], ["doc", "shingles", "parity"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc"), "text").join(involved, "doc", "left_semi")
    sets = materialize(texts.mapInArrow(full_sets, "doc bigint, shingles binary, parity array<bigint>"))
    marks = classes.select("doc", "n_shingles", "signature").join(sets.select("doc", "parity"), "doc")

    hubs = posted.groupBy("term").agg(F.min("doc").alias("a"))
    pairs = posted.join(hubs, "term").where("doc > a").select("a", F.col("doc").alias("b")).distinct()
    pairs = (pairs.join(marks.alias("x"), F.col("a") == F.col("x.doc")).join(marks.alias("y"), F.col("b") == F.col("y.doc"))
             .where(_agree("x", "y", agreements, percent)).select("a", "b"))
    links = materialize(_confirmed(pairs, sets, percent))
    groups = connected_components(links)

    listed = (posted.join(groups, posted["doc"] == groups["node"], "left")
              .select("term", "doc", F.coalesce("component", "doc").alias("component")))
    sizes = listed.groupBy("term", "component").agg(F.count("*").alias("n"))
    lists = sizes.groupBy("term").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("top"),
                                      F.count("*").alias("parts")).where("parts > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    open_lists = materialize(
        listed.join(lists, "term").join(marks, "doc")
        .select("term", "doc", "component", "n_shingles", "signature", "parity", blocks.alias("blocks"),
                (F.col("component") == F.col("top.component")).alias("top")))
    members = open_lists.withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
    outside = open_lists.where("NOT top").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    x, y = outside.alias("x"), members.alias("y")
    rest = x.join(y, (F.col("x.term") == F.col("y.term")) & (F.col("x.block") == F.col("y.block"))
                  & (F.col("x.component") != F.col("y.component"))
                  & (F.col("y.top") | (F.col("x.doc") < F.col("y.doc"))) & _agree("x", "y", agreements, percent))
    rest = rest.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()
    groups = connected_components(links.union(_confirmed(rest, sets, percent)))

    of_class = classes.select("shape", "doc").join(groups, F.col("doc") == F.col("node"), "left").select(
        "shape", F.coalesce("component", "doc").alias("component_id"))
    linked = F.col("n_shingles") > 0
    return (rows.join(of_class, "shape", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.when(linked, F.col("component_id"))
                                       .otherwise(F.col("doc_id"))).alias("component_id")))


def one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Documents without the near copies of a document with a smaller id."""
    copies = near_duplicates(docs, percent).where("doc_id != component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies.distinct(), docs["doc_id"] == F.col("_copy"), "left_anti")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the ``documents`` table at a similarity of 0.85."""
    found = near_duplicates(corpus_table(spark, root, "documents"), percent=85)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
