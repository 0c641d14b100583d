"""Language-model scores: how well both neighbourhoods predict each word.

A small network sees two words on either side of a masked one and gives the
probability of every word of the vocabulary. A document's score is the sum of
the log-probabilities of its own words. Fluent text of the corpus scores high,
shuffled or foreign text low.

The vocabulary comes from word counts over all documents. Training runs in
rounds over different shares of the corpus: each task trains on its own
documents from the same weights, and Spark averages the results by the number
of words behind them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.llm import corpus_table
from placelake.llm.words import hash_words
from placelake.operators.relational import materialize

# Words are numbered by frequency; the rest share the last numbers by hash.
SIDE = 32
VOCABULARY = SIDE * SIDE
OWN_NUMBER = VOCABULARY - 256
OUTSIDE = VOCABULARY  # beyond either end of a text
OFFSETS = (-2, -1, 1, 2)
WIDTH = 16
ROUNDS = 2
STEP = 4096
RATE = 0.1
ROWS = 500


class WindowNetwork:
    """Predicts a word's number as a row and a column of a square table."""

    def __init__(self, weights: np.ndarray | None = None):
        shapes = [(len(OFFSETS), VOCABULARY + 1, WIDTH), (WIDTH, SIDE), (SIDE,), (WIDTH, SIDE), (SIDE, SIDE)]
        sizes = [int(np.prod(s)) for s in shapes]
        if weights is None:
            weights = np.random.Generator(np.random.PCG64(8)).normal(0, 0.1, sum(sizes))
        self.weights = weights.astype(np.float32)
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.near, self.rows, self.row_bias, self.columns, self.column_bias = (
            p.reshape(s) for p, s in zip(parts, shapes))

    def _forward(self, context: np.ndarray, word: np.ndarray):
        hidden = np.tanh(sum(self.near[k][context[k]] for k in range(len(OFFSETS))))
        row, column = word // SIDE, word % SIDE
        by_row = _log_softmax(hidden @ self.rows + self.row_bias)
        by_column = _log_softmax(hidden @ self.columns + self.column_bias[row])
        return hidden, row, column, by_row, by_column

    def log_probabilities(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        _, row, column, by_row, by_column = self._forward(context, word)
        at = np.arange(len(word))
        return by_row[at, row] + by_column[at, column]

    def train(self, context: np.ndarray, word: np.ndarray, seen: list[np.ndarray]) -> None:
        """One step along the gradient, shorter where past steps were long."""
        hidden, row, column, by_row, by_column = self._forward(context, word)
        at = np.arange(len(word))
        row_error, column_error = np.exp(by_row), np.exp(by_column)
        row_error[at, row] -= 1
        column_error[at, column] -= 1
        back = (row_error @ self.rows.T + column_error @ self.columns.T) * (1 - hidden ** 2)
        near = np.stack([_sums(context[k], back, VOCABULARY + 1) for k in range(len(OFFSETS))])
        steps = [near, hidden.T @ row_error, row_error.sum(axis=0), hidden.T @ column_error,
                 _sums(row, column_error, SIDE)]
        parts = [self.near, self.rows, self.row_bias, self.columns, self.column_bias]
        for part, step, past in zip(parts, steps, seen):
            past += step ** 2
            part -= RATE * step / np.sqrt(past + 1e-6)

    def fresh_steps(self) -> list[np.ndarray]:
        return [np.zeros_like(p) for p in (self.near, self.rows, self.row_bias, self.columns, self.column_bias)]


def _log_softmax(values: np.ndarray) -> np.ndarray:
    values = values - values.max(axis=1, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=1, keepdims=True))


def _sums(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of each key."""
    out = np.zeros((size, rows.shape[1]), np.float32)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
    if len(begins):
        out[keys[begins]] = np.add.reduceat(rows[order], begins, axis=0)
    return out


def common_words(docs: DataFrame) -> tuple[np.ndarray, float]:
    """Hashes of the most frequent words of all texts, the most frequent first.

    Also how many other words share a number, for their part of its probability.
    """

    def count(batches):
        for batch in batches:
            words, n = np.unique(hash_words(batch.column(0), lower=True)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = materialize(docs.select("text").mapInArrow(count, "word bigint, n bigint")
                         .groupBy("word").agg(F.sum("n").alias("n")))
    top = counts.orderBy(F.desc("n"), "word").limit(OWN_NUMBER).collect()
    others = max(counts.count() - len(top), 1) / (VOCABULARY - OWN_NUMBER)
    return np.array([r["word"] for r in top], np.int64).view(np.uint64), max(others, 1.0)


class _Numbers:
    """Turns texts into word numbers with their contexts."""

    def __init__(self, common: np.ndarray):
        self._order = np.argsort(common)
        self._common = common[self._order]

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, first = hash_words(texts, lower=True)
        number = (OWN_NUMBER + (words % np.uint64(VOCABULARY - OWN_NUMBER))).astype(np.int64)
        if len(self._common):
            place = np.minimum(np.searchsorted(self._common, words), len(self._common) - 1)
            number = np.where(self._common[place] == words, self._order[place], number)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        context = np.full((len(OFFSETS), len(words)), OUTSIDE)
        for k, offset in enumerate(OFFSETS):
            here, there = (slice(0, -offset), slice(offset, None)) if offset > 0 else (slice(-offset, None), slice(0, offset))
            context[k][here] = np.where(text[here] == text[there], number[there], OUTSIDE)
        return number, context, first


def fit(docs: DataFrame) -> tuple[np.ndarray, float, np.ndarray]:
    """Common words, other words per number and network weights, learnt from every text once."""
    (common, others), weights = common_words(docs), WindowNetwork().weights

    for part in range(ROUNDS):

        def train(batches, weights=weights):
            numbers, network, words = _Numbers(common), WindowNetwork(weights.copy()), 0
            seen = network.fresh_steps()
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    number, context, _ = numbers.of(batch.column(0).slice(at, ROWS))
                    for begin in range(0, len(number), STEP):
                        step = slice(begin, begin + STEP)
                        network.train(context[:, step], number[step], seen)
                    words += len(number)
            if words:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(weights))), pa.array(network.weights.astype(float) * words),
                     pa.array(np.full(len(weights), words))], ["place", "weight", "words"])

        share = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part).select("text")
        trained = (share.mapInArrow(train, "place bigint, weight double, words bigint").groupBy("place")
                   .agg((F.sum("weight") / F.sum("words")).alias("weight")).collect())
        weights = weights.copy()
        for row in trained:
            weights[row["place"]] = row["weight"]
    return common, others, weights


def scored(docs: DataFrame, common: np.ndarray, others: float, weights: np.ndarray) -> DataFrame:
    """Per row: ``doc_id, n_words, log_likelihood, perplexity``.

    A text without words has log-likelihood 0 and no perplexity.
    """

    def score(batches):
        numbers, network = _Numbers(common), WindowNetwork(weights)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                number, context, first = numbers.of(part.column(1))
                logs = [network.log_probabilities(context[:, i:i + STEP], number[i:i + STEP])
                        - np.log(others) * (number[i:i + STEP] >= OWN_NUMBER)
                        for i in range(0, len(number), STEP)]
                total = np.concatenate([[0.0], np.cumsum(np.concatenate(logs), dtype=float)]) if logs else np.zeros(1)
                size, sums = np.diff(first), total[first[1:]] - total[first[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size), pa.array(sums),
                     pa.array(np.exp(-sums / np.maximum(size, 1)), mask=size == 0)],
                    ["doc_id", "n_words", "log_likelihood", "perplexity"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, n_words bigint, log_likelihood double, perplexity double")


def likelihood_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the ``documents`` table by a network trained on it."""
    docs = corpus_table(spark, root, "documents")
    return scored(docs, *fit(docs))
