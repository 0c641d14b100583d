"""Which tokens of two tokenizers stand for the same bytes.

Both tokenizers cut the same bytes into tokens, so each gives an incidence
matrix of tokens by bytes. The product of one with the other's transpose holds
the overlapping pairs; pairs that also end at the same byte are links. Between
two places where both tokenizers end a token lies a group; products of the
tokens' incidence with groups hold the pairs that share one. The matrices are
plain numpy arrays of compressed rows, multiplied row by row.

Neither tokenizer joins characters across a blank before a word, so texts are
cut there and each distinct word of a slice of texts is aligned once.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placelake.llm import corpus_table
from placelake.session import run_folder

# Bytes of text aligned together, and bytes of words that a tokenizer gets at once.
SLICE_BYTES = 4 << 20
CALL_BYTES = 1 << 17

# First bytes of characters that may be white space; a blank before them doesn't begin a word.
_UNSURE = np.zeros(256, bool)
_UNSURE[:0x21] = True
_UNSURE[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


class Rows(NamedTuple):
    """A matrix of zeros and ones in compressed rows: row i has its ones at ``columns[starts[i]:starts[i + 1]]``."""
    starts: np.ndarray
    columns: np.ndarray


def row_product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of ``left @ right``: each row adds up the right rows that the left row names."""
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    before = np.cumsum(sizes) - sizes
    columns = right.columns[np.repeat(right.starts[left.columns] - before, sizes) + np.arange(len(rows))]
    width = int(right.columns.max(initial=0)) + 1
    cells, counts = np.unique(rows * width + columns, return_counts=True)
    return cells // width, cells % width, counts


class Aligned(NamedTuple):
    """Alignments of distinct words, one entry each."""
    good: np.ndarray  # whether both tokenizers keep the word's bytes
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_overlaps: np.ndarray
    n_shared: np.ndarray
    links: pa.Array  # numbers of linked pairs of ids
    groups: pa.Array  # text such as "a1,a2|b1;a3|b2,b3"


def _token_bytes_a(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of each id; the vocabulary writes them as printable characters."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    out = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        if all(c in byte_of for c in token):
            out[i] = bytes(byte_of[c] for c in token)
    return out


def _token_bytes_b(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    return [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) or model.is_unknown(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]


class Aligner:
    """Aligns words by a byte-level BPE (A) and a piece model with byte fallback (B)."""

    def __init__(self, definition_a: str, model_b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self._a = Tokenizer.from_str(definition_a)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        bytes_a, bytes_b = _token_bytes_a(self._a), _token_bytes_b(self._b)
        self._bytes_a, self._bytes_b = (pa.array(x, pa.large_binary()) for x in (bytes_a, bytes_b))
        self._lengths_a, self._lengths_b = (np.array([len(t) for t in x]) for x in (bytes_a, bytes_b))
        self._names = pa.array([str(i) for i in range(max(len(bytes_a), len(bytes_b)))])
        self._width = len(bytes_b)
        self.pairs = self._possible_pairs(bytes_a, bytes_b)

    def _possible_pairs(self, bytes_a: list[bytes], bytes_b: list[bytes]) -> np.ndarray:
        """All pairs of ids that can be linked, as sorted numbers.

        Tokens that end together are suffixes of one another, so there are at
        most as many pairs as both vocabularies have bytes, times the few ids
        with equal bytes.
        """
        out = set()
        for ones, others, swap in ((bytes_a, bytes_b, False), (bytes_b, bytes_a, True)):
            ids = {}
            for i, token in enumerate(others):
                ids.setdefault(token, []).append(i)
            for i, token in enumerate(ones):
                for cut in range(len(token)):
                    for j in ids.get(token[cut:], ()):
                        out.add(j * self._width + i if swap else i * self._width + j)
        return np.array(sorted(out), np.int64)

    def _tokens(self, text: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers, or None if either loses bytes. The text begins with a blank."""
        plain = text.decode()
        ids_a = np.array(self._a.encode(plain, add_special_tokens=False).ids, np.int64)
        ids_b = np.array(self._b.encode(plain[1:]), np.int64)  # this model adds the blank itself
        for ids, table in ((ids_a, self._bytes_a), (ids_b, self._bytes_b)):
            if b"".join(table.take(pa.array(ids)).to_pylist()) != text:
                return None
        return ids_a, ids_b

    def align(self, words: list[bytes]) -> Aligned:
        """Align words that begin with a blank or a line feed."""
        parts, held, size = [], [], 0
        for word in words:
            held.append(word)
            size += len(word)
            if size >= CALL_BYTES or word[-1:].isspace() or word[-1] > 127 and word.decode()[-1].isspace():
                parts += self._together(held)
                held, size = [], 0
        parts += self._together(held) if held else []
        return Aligned(*(np.concatenate(x) if isinstance(x[0], np.ndarray) else pa.concat_arrays(x)
                         for x in zip(*parts)))

    def _together(self, words: list[bytes]) -> list[Aligned]:
        """Align words in one go; where that fails, halve them to find the word that loses bytes."""
        lead = b"" if words[0][:1] == b" " else b" a"
        ends = np.cumsum([len(lead)] + [len(w) for w in words])
        ids = self._tokens(lead + b"".join(words))
        if ids is not None:
            cuts_a, cuts_b = (np.cumsum(lengths[x]) for lengths, x in zip((self._lengths_a, self._lengths_b), ids))
            both = np.intersect1d(cuts_a, cuts_b)
            if np.isin(ends[ends > 0], both).all():
                return [self._linked(ids, (cuts_a, cuts_b), both, ends)]
        if len(words) > 1:
            half = len(words) // 2
            return self._together(words[:half]) + self._together(words[half:])
        none = np.zeros(1, np.int64)
        return [Aligned(np.zeros(1, bool), none, none, none, none, none,
                        pa.array([[]], pa.list_(pa.int32())), pa.array([""]))]

    def _linked(self, ids, cuts, both: np.ndarray, ends: np.ndarray) -> Aligned:
        (ids_a, ids_b), (cuts_a, cuts_b), size = ids, cuts, int(both[-1])
        by_bytes = Rows(np.append(0, cuts_a), np.arange(size))
        byte_tokens = Rows(np.arange(size + 1), np.repeat(np.arange(len(ids_b)), np.diff(cuts_b, prepend=0)))
        a, b, _ = row_product(by_bytes, byte_tokens)
        link = cuts_a[a] == cuts_b[b]
        pairs = np.searchsorted(self.pairs, ids_a[a[link]] * self._width + ids_b[b[link]])

        # The tokens of group g are groups_a[g] to groups_a[g + 1]; the sizes' product counts the pairs that share it.
        groups_a, groups_b = (np.append(0, np.searchsorted(x, both, "right")) for x in (cuts_a, cuts_b))
        shared = np.append(0, np.cumsum(np.diff(groups_a) * np.diff(groups_b)))
        sides = [pc.binary_join(pa.ListArray.from_arrays(pa.array(g, pa.int32()), self._names.take(pa.array(x))), ",")
                 for g, x in ((groups_a, ids_a), (groups_b, ids_b))]
        text = pc.binary_join_element_wise(*sides, "|")

        at = np.searchsorted(both, ends, "right")  # groups before each word and after the last
        overlaps = np.searchsorted(cuts_a[a], ends, "right")
        begins, skip = pa.array(at - at[0], pa.int32()), int(at[0])
        return Aligned(
            np.ones(len(ends) - 1, bool), np.diff(groups_a[at]), np.diff(groups_b[at]), np.diff(at),
            np.diff(overlaps), np.diff(shared[at]),
            pa.ListArray.from_arrays(begins, pa.array(pairs[skip:], pa.int32())),
            pc.binary_join(pa.ListArray.from_arrays(begins, text.slice(skip)), ";"))


def words_of(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of texts that begin with a blank, and how many come before each text and in all.

    A word begins at a blank or line feed with no other white space around it;
    longer white space stays inside a word.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.cumsum([0] + [len(t) for t in texts])
    before, after = np.append(np.uint8(0), data[:-1]), np.append(data[1:], np.uint8(0))
    begins = ((data == 0x20) & (before != 0x20) | (data == 0x0A) & (before > 0x20) & (before < 0x7F)) & ~_UNSURE[after]
    begins[starts[:-1]] = True
    places = np.append(np.flatnonzero(begins), len(data))
    words = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
    return words.dictionary_encode(), np.searchsorted(places, starts)


@lru_cache(maxsize=1)
def aligner_of(definition_a: str, model_b: bytes) -> Aligner:
    return Aligner(definition_a, model_b)


SCHEMA = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, n_shared bigint, "
          "links array<int>, groups {}")


def aligned_texts(docs: DataFrame, definition_a: str, model_b: bytes, whole_groups: bool = False) -> DataFrame:
    """Per document its numbers of tokens, groups and pairs, its links and its groups.

    ``links`` are places in ``Aligner.pairs``; ``groups`` has the ids of both
    tokenizers, or their SHA-256 unless ``whole_groups``. Texts that are NULL,
    empty or not kept byte by byte have zeros and empty columns.
    """
    def align(batches):
        aligner = aligner_of(definition_a, model_b)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
            begin, before = 0, 0
            while begin < len(batch):
                end = max(begin + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
                yield rows(aligner, batch.slice(begin, end - begin))
                begin, before = end, sizes[end - 1]

    def rows(aligner, batch):
        texts = pc.cast(batch.column(1), pa.binary()).to_pylist()
        filled = [i for i, t in enumerate(texts) if t]
        counts = np.zeros((5, len(batch)), np.int64)
        groups, links, sizes = [""] * len(batch), pa.array([], pa.int32()), np.zeros(len(batch), np.int64)
        if filled:
            words, bounds = words_of([b" " + texts[i] for i in filled])
            aligned = aligner.align(words.dictionary.to_pylist())
            codes = words.indices.to_numpy()
            good = np.logical_and.reduceat(aligned.good[codes], bounds[:-1])
            kept = np.repeat(good, np.diff(bounds))
            places = np.array(filled)[good]
            codes, bounds = codes[kept], np.append(0, np.cumsum(np.diff(bounds)[good]))
            for row, per_word in zip(counts, aligned[1:6]):
                row[places] = np.diff(np.append(0, np.cumsum(per_word[codes]))[bounds])
            links = aligned.links.take(pa.array(codes)).flatten()
            sizes = counts[2]
            text = pc.binary_join(pa.LargeListArray.from_arrays(bounds, aligned.groups.take(pa.array(codes))).cast(
                pa.list_(pa.string())), ";")
            for i, group in zip(places.tolist(), text.to_pylist()):
                groups[i] = group if whole_groups else hashlib.sha256(group.encode()).hexdigest()
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, counts), pa.ListArray.from_arrays(offsets, links), pa.array(groups)],
            ["doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "n_shared", "links", "groups"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(align, SCHEMA.format("string"))


def link_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """How many links of the corpus hold each possible pair; the vocabularies bound the size."""
    def count(batches):
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["pair", "n"])

    totals = (aligned.select("links").mapInArrow(count, "pair bigint, n bigint")
              .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(size, np.int64)
    out[totals["pair"].to_numpy()] = totals["n"].to_numpy()
    return out


def token_links(docs: DataFrame, definition_a: str, model_b: bytes) -> DataFrame:
    """Alignment of each document, and how usual its links are in the corpus.

    ``n_best`` counts links whose pair is the most frequent one of its B id,
    ties included; ``count_sum`` adds up the pairs' counts. Repeated rows count
    each time and give a row each.
    """
    path = run_folder(docs.sparkSession, "token-links")
    aligned_texts(docs, definition_a, model_b).write.option("compression", "zstd").parquet(path)
    aligned = docs.sparkSession.read.parquet(path)
    pairs = Aligner(definition_a, model_b).pairs
    counts = link_counts(aligned, len(pairs))
    ids_b = pairs % sentencepiece.SentencePieceProcessor(model_proto=model_b).get_piece_size()
    highest = np.zeros(ids_b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, ids_b, counts)
    known = docs.sparkSession.sparkContext.broadcast((counts, counts == highest[ids_b]))

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def usual(links: pa.Array) -> pa.Array:
        counts, best = known.value
        places = links.flatten().to_numpy()
        bounds = np.append(0, np.cumsum(pc.list_value_length(links).to_numpy()))
        sums = [np.diff(np.append(0, np.cumsum(x[places], dtype=np.int64))[bounds]) for x in (best, counts)]
        return pa.StructArray.from_arrays(list(map(pa.array, sums)), ["n_best", "count_sum"])

    return (aligned.withColumn("usual", usual("links"))
            .select("doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("bigint").alias("n_links"), "usual.n_best",
                    "usual.count_sum", F.col("groups").alias("groups_sha256"), "n_overlaps", "n_shared"))


def token_links_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Links of the ``documents`` table, with the tokenizer files of ``folder``, by default TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition_a = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model_b = file.read()
    return token_links(corpus_table(spark, root, "documents"), definition_a, model_b)
