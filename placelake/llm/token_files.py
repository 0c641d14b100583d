"""Token files: frequency-ranked ids in one to four bytes each.

Ids are renamed by how often the corpus uses them, so frequent ones take one
byte. The byte counts of four ids share one control byte and stand apart from
the ids' own bytes; a reader looks all lengths up in a table and gathers the
ids without a loop.

A file row is a block of documents in ascending id order: their ids and token
counts, the control bytes and the data bytes, and where the block stands. Blocks are stored through
Spark's Parquet writer, so they reach any file system Spark can write to and a
lost task leaves no partial file. ``ranks`` beside them maps ranks back to ids.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placelake.llm import corpus_table
from placelake.session import run_folder

END_ID = 1
# Documents of one block together have about this many tokens.
BLOCK_TOKENS = 1 << 20
MEMO_WORDS = 600_000
# Marks that may end a word; the tokenizer parts them from its letters.
MARKS = "!#$%&*+,-./:;=?@"
# Texts encoded together.
ROWS = 2000

# Bytes of the four ids that a control byte describes, two bits for each.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1

BLOCK_SCHEMA = ("part int, before bigint, total bigint, doc_ids array<bigint>, n_tokens array<bigint>, "
                "controls binary, data binary")

BLOCK_ARROW = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("total", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("controls", pa.binary()), ("data", pa.binary())])


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned integers, filled up with zeros to fours."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[:len(ranks)] = ranks
    size = 1 + (padded > 0xFF) + (padded > 0xFFFF).astype(np.uint8) + (padded > 0xFFFFFF)
    codes = (size - 1).astype(np.uint8).reshape(-1, 4)
    controls = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    used = np.arange(4) < size[:, None]
    return controls.tobytes(), padded.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(controls: bytes, data: bytes) -> np.ndarray:
    """The integers that :func:`pack` stored, four for each control byte."""
    size = LENGTHS[np.frombuffer(controls, np.uint8)].ravel()
    raw = np.frombuffer(data, np.uint8)
    at = np.cumsum(size, dtype=np.int64) - size
    out = raw[at].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(size > k)
        if len(more):
            out[more] |= raw[at[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


class WordIds(dict):
    """Packed ids of words between blanks.

    The tokenizer never joins characters across white space or letters with
    other characters, so a text's ids are those of its words in a row. New words
    are encoded together. A full memo becomes the old one, from which words
    still in use come back.
    """

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._old = {}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encoded(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._old.get(word)
        if ids is None:
            letters = word.rstrip(MARKS)
            ids = (self[letters] + self[word[len(letters):]] if letters != word and letters.isalpha()
                   else self._encoded(word))
        if len(word) <= 64:
            self[word] = ids
        return ids

    def _learn(self, words: list[str]) -> None:
        """Encode new words of letters in one go; each ends with a token that only ends words."""
        unknown = [w for w in words if w not in self and w not in self._old and len(w) <= 64]
        if len(self) + len(unknown) > MEMO_WORDS:
            self._old = dict(self)
            self.clear()
        bases = {w.rstrip(MARKS) for w in unknown}
        new = [w for w in bases if w.isalpha() and w not in self and w not in self._old]
        ids = np.frombuffer(self._encoded(" ".join(new)), "<u4")
        ends = np.flatnonzero(self._ends[ids]) + 1
        if len(ends) == len(new):
            data, begin = ids.tobytes(), 0
            for word, end in zip(new, (4 * ends).tolist()):
                self[word] = data[begin:end]
                begin = end

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts in a row, the end id after each, and where each text begins and the last ends.

        Only distinct words are looked up; Arrow lays their ids out in the order of the texts.
        The tokenizer ignores case, so A-Z are lowered first, which leaves fewer distinct words.
        """
        words = pc.split_pattern(pc.replace_substring(pc.ascii_lower(pc.fill_null(texts, "")), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn(distinct)
        laid = pa.array([self[w] for w in distinct], pa.large_binary()).take(coded.indices)
        _, places, data = laid.buffers()
        places = np.frombuffer(places, np.int64, len(laid) + 1) // 4
        bounds = places[words.offsets.to_numpy()]
        ids = np.frombuffer(data or b"", "<u4", places[-1])
        return np.insert(ids, bounds[1:], END_ID), bounds + np.arange(len(bounds))


@lru_cache(maxsize=2)
def words_of(definition: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return WordIds(definition)


def tokenizer_at(path: str | None = None) -> str:
    """A tokenizer definition; by default the word-end BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def id_type(definition: str) -> np.dtype:
    """The smallest unsigned integer that holds every id of the tokenizer."""
    return np.dtype("<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4")


def encoded_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and the ids of each whole text with its end id, as plain integers of :func:`id_type`."""
    kind = id_type(definition)

    def encode(batches):
        words = words_of(definition)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                ids, bounds = words.encode(rows.column(1))
                places = pa.py_buffer((bounds * kind.itemsize).astype(np.int32))
                data = pa.Array.from_buffers(pa.binary(), len(rows), [None, places, pa.py_buffer(ids.astype(kind))])
                yield pa.RecordBatch.from_arrays([rows.column(0), data], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id bigint, ids binary")


def rank_ids(encoded: DataFrame, definition: str) -> np.ndarray:
    """Ids ordered by how often all texts use them, ties by id.

    The order has one entry per vocabulary id, whatever the corpus size.
    """
    size, kind = Tokenizer.from_str(definition).get_vocab_size(), id_type(definition)

    def count(batches):
        counts = np.zeros(size, np.int64)
        for batch in batches:
            ids = b"".join(batch.column(0).to_pylist())
            counts += np.bincount(np.frombuffer(ids, kind), minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    totals = (encoded.select("ids").mapInArrow(count, "id bigint, n bigint")
              .groupBy("id").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(size, np.int64)
    for row in totals:
        counts[row["id"]] = row["n"]
    return np.lexsort((np.arange(size), -counts)).astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, definition: str) -> None:
    """Write all documents to ``path`` in ascending ``doc_id`` order.

    Texts are encoded once, into ``ids`` under ``path``; the ids are then counted
    and renamed. NULL text has only the end id. Rows without an id come first,
    and repeated ids stand side by side.
    """
    encoded_texts(docs, definition).write.option("compression", "zstd").parquet(f"{path}/ids")
    encoded = docs.sparkSession.read.parquet(f"{path}/ids")
    order, kind = rank_ids(encoded, definition), id_type(definition)
    rank_of = np.empty(len(order), np.uint32)
    rank_of[order] = np.arange(len(order), dtype=np.uint32)

    def blocks(batches):
        part, before, total, held = TaskContext.get().partitionId(), 0, 0, []

        def block():
            docs, counts, coded = zip(*held)
            controls, data = zip(*coded)
            return pa.RecordBatch.from_pylist(
                [{"part": part, "before": before, "total": total, "doc_ids": docs, "n_tokens": counts,
                  "controls": b"".join(controls), "data": b"".join(data)}], schema=BLOCK_ARROW)

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ranks = rank_of[np.frombuffer(ids.as_buffer(), kind)]
                held.append((doc, len(ranks), pack(ranks)))
                total += len(ranks)
                if total >= BLOCK_TOKENS:
                    yield block()
                    before, total, held = before + total, 0, []
        if held:
            yield block()

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks"))
    ranks = docs.sparkSession.createDataFrame([(order.astype("<u4").tobytes(),)], "ids binary")
    ranks.coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it. Parts follow each
    other in id order, so one number per part goes through the driver.
    """
    order = np.frombuffer(spark.read.parquet(f"{path}/ranks").first()["ids"], "<u4")
    stored = spark.read.parquet(f"{path}/blocks")
    starts, total = {}, 0
    for row in stored.groupBy("part").agg(F.sum("total").alias("n")).orderBy("part").collect():
        starts[row["part"]] = total
        total += row["n"]

    def decoded(batches):
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["n_tokens"], np.int64)
                ids = order[unpack(row["controls"], row["data"])].astype("<u4").tobytes()
                begin = np.cumsum(-(-counts // 4) * 4) - (-(-counts // 4) * 4)
                sums = [zlib.crc32(ids[4 * b:4 * (b + n)]) for b, n in zip(begin.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts[row["part"]] + row["before"] + np.cumsum(counts) - counts),
                     pa.array(counts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.select("part", "before", "doc_ids", "n_tokens", "controls", "data").mapInArrow(
        decoded, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the ``documents`` table as token files and list what they hold."""
    path = run_folder(spark, "token-files")
    write_token_files(corpus_table(spark, root, "documents"), path, tokenizer_at())
    return read_token_files(spark, path)
