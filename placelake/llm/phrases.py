"""Phrases of two to four words that stand together more often than apart.

Texts are parsed into overlapping chunks. A chunk ends where three neighbouring
words have a certain hash, so equal passages give equal chunks wherever they
stand, and a dictionary holds each chunk once with its number of occurrences.
Phrases are counted inside distinct chunks, times that number. Chunks overlap by
the three words that end them, and a phrase belongs to the chunk in which its
first word isn't part of the next chunk, so overlaps count once.

A phrase can only be frequent if all its pairs of words are. Frequent pairs are
counted first and marked in a bit array of fixed size; longer phrases are
counted where all their pairs are marked. A pair marked by mistake costs time,
not correctness.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelake.llm import corpus_table
from placelake.llm.words import hash_words, mixed
from placelake.operators.relational import materialize
from placelake.session import run_folder

MOST_WORDS = 4
LEAST_COUNT = 30
# A phrase goes if a longer one around it has this share of its occurrences, in percent.
INSIDE_PERCENT = 80
TOP = 2000
NO_LANGUAGE = "und"

# One of so many places between words ends a chunk.
CHUNK_WORDS = 32
# Bytes of text that one step holds in arrays. Counting takes more, as phrases repeat within a step.
PARSE_BYTES = 2 << 20
COUNT_BYTES = 6 << 20
MARK_BITS = 26

# Text of a chunk: words with a space between, and a line feed as a word of its own between pieces.
_PIECE_END, _TEXT_END = b"\n", b"\r"
_PLAIN = bytearray(range(256))
_PLAIN[65:91] = range(97, 123)
_PLAIN[9] = 32
for _mark in b".,;:!?\n\x0b\x0c\r":
    _PLAIN[_mark] = 10
_PLAIN = bytes(_PLAIN)
_BLANK = pa.scalar(" ", pa.large_string())
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of many texts in a row."""
    tokens: pa.Array  # distinct words and separators
    hashes: np.ndarray  # a hash of each distinct word
    codes: np.ndarray  # the token of each word
    text: np.ndarray  # the text of each word
    piece: np.ndarray  # the piece of each word


def words_of(texts: list[bytes]) -> Words:
    """Split texts in which only spaces and line feeds separate."""
    whole = (b" " + _TEXT_END + b" ").join(texts).replace(_PIECE_END, b" \n ")
    parts = pc.split_pattern(pa.array([whole], pa.large_string()), " ").flatten()
    coded = parts.dictionary_encode()
    codes, tokens = coded.indices.to_numpy(), coded.dictionary
    kind = np.zeros(len(tokens), np.int8)
    for mark, value in (("", 1), (_PIECE_END.decode(), 2), (_TEXT_END.decode(), 3)):
        at = pc.index(tokens, pa.scalar(mark, pa.large_string())).as_py()
        if at >= 0:
            kind[at] = value
    hashes = np.zeros(len(tokens), np.uint64)
    hashes[kind == 0] = hash_words(tokens)[0]  # separators have no hash
    kinds = kind[codes]
    word = kinds == 0
    text, piece = (np.cumsum(mark, dtype=np.int32)[word] for mark in (kinds == 3, kinds >= 2))
    return Words(tokens, hashes, codes[word], text, piece)


def steps(batches, size: int):
    """Slices of Arrow batches with about ``size`` bytes in the second column; one long text may have more."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
        begin, before = 0, 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(sizes, before + size, "right")))
            yield batch.slice(begin, end - begin)
            begin, before = end, sizes[end - 1]


def _pair_hashes(left: np.ndarray, right: np.ndarray, salt=np.uint64(0)) -> np.ndarray:
    return mixed((left + salt) * _STEP + right)


def chunks(docs: DataFrame) -> DataFrame:
    """``lang, chunk, own, n``: distinct chunks of all texts and how often each occurs.

    ``own`` is the number of words before the next chunk begins. NULL text has
    no words, NULL lang is ``und``.
    """
    step, modulus = PARSE_BYTES, np.uint64(CHUNK_WORDS)

    def parse(batches):
        for rows in steps(batches, step):
            texts = pc.cast(rows.column(1), pa.binary()).to_pylist()
            words = words_of([(t or b"").translate(_PLAIN) for t in texts])
            count = len(words.codes)
            if not count:
                continue
            # A chunk begins with each text, and wherever the hash of three words of one piece says so.
            begins = np.ones(count, bool)
            begins[1:] = words.text[1:] != words.text[:-1]
            hashes = words.hashes[words.codes]
            triples = _pair_hashes(_pair_hashes(hashes[:-2], hashes[1:-1]), hashes[2:]) % modulus == 0
            begins[:-2] |= triples & (words.piece[:-2] == words.piece[2:])
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], count)
            # The next chunk's first three words stand in this one too, unless a new piece begins there.
            more = np.zeros(len(starts), np.int64)
            more[:-1] = 3 * (words.piece[ends[:-1]] == words.piece[ends[:-1] - 1])
            sizes = ends + more - starts
            firsts = np.cumsum(sizes) - sizes
            places = np.repeat(starts - firsts, sizes) + np.arange(sizes.sum())
            # A line feed goes before each word that begins a piece inside its chunk.
            breaks = np.zeros(len(places), bool)
            breaks[1:] = words.piece[places[1:]] != words.piece[places[:-1]]
            breaks[firsts] = False
            tokens = pa.concat_arrays([words.tokens, pa.array([_PIECE_END.decode()], pa.large_string())])
            codes = np.full(len(places) + breaks.sum(), len(tokens) - 1)
            at = np.arange(len(places)) + np.cumsum(breaks)
            codes[at] = words.codes[places]
            bounds = pa.array(np.append(at[firsts], len(codes)), pa.int32())
            text = pc.binary_join(pa.ListArray.from_arrays(bounds, tokens.take(pa.array(codes))), _BLANK)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(words.text[starts])), text.cast(pa.string()), pa.array(ends - starts)],
                ["lang", "chunk", "own"])

    return (docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
            .mapInArrow(parse, "lang string, chunk string, own bigint")
            .groupBy("lang", "chunk", "own").agg(F.count("*").alias("n")))


def _ranked(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first place of each distinct key, its total weight, and the number of the key at each place."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = np.diff(keys[order]) != 0
    begins = np.flatnonzero(new)
    numbers = np.empty(len(keys), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return order[begins], np.add.reduceat(weights[order], begins), numbers


def _counted(parsed: DataFrame, lengths: tuple[int, ...], marked: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, f`` for all phrases of the given lengths; length 0 counts all words.

    With ``marked``, only phrases whose pairs of words are all marked are counted.
    """
    step = COUNT_BYTES
    marks = None if marked is None else parsed.sparkSession.sparkContext.broadcast(marked)

    def count(batches):
        for rows in steps(batches, step):
            words = words_of(pc.cast(rows.column(1), pa.binary()).to_pylist())
            size = len(words.codes)
            langs = rows.column(0).dictionary_encode()
            lang = langs.indices.to_numpy()[words.text].astype(np.int64)
            inside = np.arange(size) - np.searchsorted(words.text, np.arange(len(rows)))[words.text]
            weights = np.where(inside < rows.column(2).to_numpy()[words.text], rows.column(3).to_numpy()[words.text], 0)
            alive = weights > 0
            usable = None
            if marks is not None:
                hashes = words.hashes[words.codes]
                usable = _is_marked(marks.value, _pair_hashes(
                    hashes[:-1], hashes[1:], _language_salts(langs.dictionary)[lang[:-1]]))
                alive[:-1] &= usable
            places = np.flatnonzero(alive)
            # A phrase is numbered by the phrase without its last word, and that word.
            numbers = lang[places]
            for length in range(1, max(lengths) + 1):
                last = length - 1
                if last:
                    near = places < size - last
                    near[near] = words.piece[places[near]] == words.piece[places[near] + last]
                    if usable is not None:
                        near[near] = usable[places[near] + last - 1]
                    places, numbers = places[near], numbers[near]
                if not len(places):
                    break
                firsts, totals, numbers = _ranked(
                    numbers * len(words.tokens) + words.codes[places + last], weights[places])
                if length in lengths:
                    chosen = places[firsts]
                    parts = [words.tokens.take(pa.array(words.codes[chosen + k])) for k in range(length)]
                    phrase = pc.binary_join_element_wise(*parts, _BLANK)
                    yield _phrase_rows(langs.dictionary.take(pa.array(lang[chosen])), phrase, totals)
            if 0 in lengths:
                totals = np.zeros(len(langs.dictionary), np.int64)
                np.add.at(totals, lang, weights)
                yield _phrase_rows(langs.dictionary, pa.array([""] * len(totals)), totals)

    return (parsed.select("lang", "chunk", "own", "n").mapInArrow(count, "lang string, phrase string, f bigint")
            .groupBy("lang", "phrase").agg(F.sum("f").alias("f")))


def _phrase_rows(langs: pa.Array, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([langs, phrases.cast(pa.string()), pa.array(counts)], ["lang", "phrase", "f"])


def _language_salts(langs: pa.Array) -> np.ndarray:
    """A number for each language tag, so that languages are marked apart."""
    return np.array([zlib.crc32(tag.encode()) for tag in langs.to_pylist()], np.uint64)


def _is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes >> np.uint64(64 - MARK_BITS)
    return marks[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1) == 1


def _marks(pairs: DataFrame) -> np.ndarray:
    """A bit for each pair of words, in 8 MB at any corpus size."""
    def places(batches):
        for batch in batches:
            hashes = hash_words(batch.column(1))[0]
            bits = _pair_hashes(hashes[::2], hashes[1::2], _language_salts(batch.column(0))) >> np.uint64(64 - MARK_BITS)
            yield pa.RecordBatch.from_arrays(
                [pa.array((bits >> np.uint64(6)).astype(np.int64)),
                 pa.array((np.uint64(1) << (bits & np.uint64(63))).view(np.int64))], ["lane", "bits"])

    lanes = (pairs.select("lang", "phrase").mapInArrow(places, "lane bigint, bits bigint")
             .groupBy("lane").agg(F.expr("bit_or(bits)").alias("bits")).toArrow())
    out = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    out[lanes["lane"].to_numpy()] = lanes["bits"].to_numpy().view(np.uint64)
    return out


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, f`` of one to four words with at least ``least`` occurrences, and all words as phrase ''."""
    path = run_folder(docs.sparkSession, "phrases")
    chunks(docs).write.option("compression", "zstd").parquet(path)
    parsed = docs.sparkSession.read.parquet(path)
    short = materialize(_counted(parsed, (0, 1, 2)).where((F.col("f") >= least) | (F.col("phrase") == "")))
    pairs = short.where(F.col("phrase").contains(" "))
    long = _counted(parsed, tuple(range(3, MOST_WORDS + 1)), _marks(pairs)).where(F.col("f") >= least)
    return materialize(short.union(long))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases per language whose parts seldom stand apart.

    ``docs`` has ``lang`` and ``text``; other columns are ignored. ``a`` counts
    the phrase, ``l`` and ``r`` its two parts at the weakest cut, ``n`` all words
    of the language; ``score`` is 2,000,000 a / (l + r), rounded down. NULL and
    empty texts have no words, repeated rows count each time, no rows give none.
    """
    counts = frequent_phrases(docs, least)
    words = F.split("phrase", " ")
    phrases = (counts.where(F.col("phrase").contains(" "))
               .select("lang", "phrase", F.col("f").alias("a"), words.alias("words"), F.size(words).alias("size")))

    def part(begin, size):
        return F.array_join(F.slice("words", begin, size), " ")

    cuts = phrases.select("lang", "phrase", "a", "words", "size",
                          F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    exact = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", "cut.*"))

    inner = (phrases.where("size > 2")
             .select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
             .select("lang", "a", "words", "k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("at"))
             .groupBy("lang", part(F.col("at"), F.col("k")).alias("phrase")).agg(F.max("a").alias("longer")))
    covered = F.expr(f"CAST(longer AS DECIMAL(20, 0)) * 100 >= CAST(a AS DECIMAL(20, 0)) * {INSIDE_PERCENT}")
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of the ``documents`` table."""
    return collocations(corpus_table(spark, root, "documents"))
