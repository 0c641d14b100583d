"""Quality rules: how far a document is from the languages of the corpus.

Each language's reference is its share of character classes and of its most
common words over all documents. A document's shares are compared with every
reference by Jensen-Shannon distance and the closest language counts, so a
wrong or missing language tag does no harm. Short texts have too few words for
such shares and are only held to the base rules. So are texts of a language with
few documents, which could only be compared with themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelake.llm import corpus_table
from placelake.llm.words import IS_WORD, hash_words, runs_of

# Fewest words for the distances to count.
LEAST_WORDS = 50
# Largest sum of both distances for a kept document.
FARTHEST = 0.6
# Fewest documents for a language to have a reference.
LEAST_DOCUMENTS = 10
# Common words per language.
COMMON = 50
REPEAT = 8
ROWS = 500

SYMBOLS = b"#*$%&|<>"
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_TAIL = (np.arange(256) & 0xC0) == 0x80  # later bytes of a character


def _classes() -> np.ndarray:
    """Bytes by class: small and capital letters, digits, spaces, symbols, other ASCII, other scripts."""
    byte = np.arange(256)
    of = np.select([(byte >= 97) & (byte <= 122), (byte >= 65) & (byte <= 90), (byte >= 48) & (byte <= 57),
                    ~IS_WORD, _SYMBOL, byte < 128], [0, 1, 2, 3, 4, 5], 6)
    table = np.zeros((256, 7))
    table[byte, of] = 1
    table[_TAIL] = 0
    return table


CLASSES = _classes()


def distances(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from one reference."""
    p = rows / np.maximum(rows.sum(axis=1, keepdims=True), 1e-12)
    q = reference / max(reference.sum(), 1e-12)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = (np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
                + np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)) / 2
    return np.sqrt(np.clip(bits, 0, 1))


def references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per language: class counts, hashes of its common words, and their counts with all others last.

    Languages with fewer than ``LEAST_DOCUMENTS`` documents are left out.
    """
    schema = "lang string, is_word boolean, item bigint, n bigint"

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column(1).fill_null("").to_pylist(), object)
            for lang in set(langs.tolist()):
                texts = batch.column(0).filter(pa.array(langs == lang))
                words, n = np.unique(hash_words(texts, lower=True)[0], return_counts=True)
                data = np.frombuffer("".join(t or "" for t in texts.to_pylist()).encode(), np.uint8)
                totals = np.append(np.bincount(data, minlength=256) @ CLASSES, [n.sum(), len(texts)]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(words) + len(totals)), pa.string()),
                     pa.array(np.arange(len(words) + len(totals)) < len(words)),
                     pa.array(np.append(words.view(np.int64), np.arange(len(totals)))),
                     pa.array(np.append(n, totals))], ["lang", "is_word", "item", "n"])

    counted = docs.select("text", "lang").mapInArrow(count, schema)
    counted = counted.groupBy("lang", "is_word", "item").agg(F.sum("n").alias("n"))
    ranked = counted.withColumn("place", F.row_number().over(
        Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "item"))).where(F.col("place") <= COMMON)
    found: dict = {}
    for row in ranked.collect():
        found.setdefault(row["lang"], ({}, {}))[row["is_word"]][row["item"]] = row["n"]
    out = {}
    for lang, (totals, words) in found.items():
        *classes, n_words, n_documents = (totals[i] for i in range(len(totals)))
        if words and n_documents >= LEAST_DOCUMENTS:
            hashes = np.array(sorted(words), np.int64)
            counts = [words[h] for h in hashes.tolist()]
            out[lang] = np.array(classes, float), hashes, np.array([*counts, n_words - sum(counts)], float)
    return dict(sorted(out.items()))


def _repeated_words(windows: np.ndarray) -> int:
    """Words inside windows that occur twice or more, the first one included."""
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(windows) + REPEAT + 1, np.int64)
    starts = order[np.append(same, False) | np.append(False, same)]
    covered[starts] += 1
    covered[starts + REPEAT] -= 1
    return int((np.cumsum(covered) > 0).sum())


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def measured(docs: DataFrame, known: dict) -> DataFrame:
    """Per row: ``doc_id``, its base counts and its distances from the closest reference.

    ``docs`` has ``doc_id, text, lang``. Distances are NULL for texts under
    ``LEAST_WORDS`` words and for those of a language without a reference. NULL
    text has no words; a text with a NULL language is compared with all. Repeated
    rows and NULL ids have a row each.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "class_distance", "word_distance"]

    def measure(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                yield one(batch.slice(at, ROWS))

    def one(batch):
        texts = batch.column(1).fill_null("")
        strings = texts.to_pylist()
        words, first = hash_words(texts, lower=False)
        low, _ = hash_words(texts, lower=True)
        runs = runs_of(words, REPEAT)
        size = np.diff(first)
        bytes_ = np.stack([np.bincount(np.frombuffer(s.encode(), np.uint8), minlength=256) for s in strings])
        repeats = [_repeated_words(runs[a:b - REPEAT + 1]) if b - a > REPEAT else 0
                   for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        classes, owner = bytes_ @ CLASSES, np.repeat(np.arange(len(strings)), size)
        by_class, by_word = np.full((2, len(strings)), np.inf)
        for reference, hashes, shares in known.values():
            of_class = distances(classes, reference)
            place = np.minimum(np.searchsorted(hashes, low.view(np.int64)), len(hashes) - 1)
            place = np.where(hashes[place] == low.view(np.int64), place, len(hashes))
            counts = np.bincount(owner * len(shares) + place, minlength=len(strings) * len(shares))
            of_word = distances(counts.reshape(-1, len(shares)), shares)
            closer = of_class + of_word < by_class + by_word
            by_class, by_word = np.where(closer, of_class, by_class), np.where(closer, of_word, by_word)
        unknown = [lang is not None and lang not in known for lang in batch.column(2).to_pylist()]
        short = (size < LEAST_WORDS) | np.isinf(by_class) | np.array(unknown, bool)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size), pa.array(bytes_[:, IS_WORD & ~_TAIL].sum(axis=1)),
             pa.array(bytes_[:, _SYMBOL].sum(axis=1)), pa.array([_repeated_lines(s) for s in strings], pa.int64()),
             pa.array(repeats, pa.int64()), pa.array(by_class, mask=short), pa.array(by_word, mask=short)], names)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "lang").mapInArrow(
        measure, ", ".join(f"{n} {'double' if n.endswith('distance') else 'bigint'}" for n in names))


def judged(docs: DataFrame) -> DataFrame:
    """Measures with ``base_failed`` and ``kept``; ``docs`` has ``doc_id, text, lang``."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    near = F.coalesce(F.col("class_distance") + F.col("word_distance") <= FARTHEST, F.lit(True))
    return measured(docs, references(docs)).withColumn("base_failed", failed).withColumn("kept", ~failed & near)


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on every document of the ``documents`` table."""
    return judged(corpus_table(spark, root, "documents"))
