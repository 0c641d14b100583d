"""Byte-level BPE: exact encoding in linear time, and decoding.

A rank file gives every token's bytes and rank. Merging pairs rank by rank
takes a sorted queue per piece; here a piece is covered from left to right
with the longest token that fits instead, and a choice is taken back when two
neighbours could not stand side by side after the merges. Whether they could
depends on the two tokens alone, so the answers are remembered.

Tokens are matched by an Aho-Corasick automaton over text, so bytes are
mapped to the Latin-1 characters of the same value.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.llm import corpus_table, kept

# White space as Unicode defines it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Pieces are encoded one by one: contractions, words, numbers and symbol runs
# with at most one leading space, then white space.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
          rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

_NEVER = 1 << 60
# Remembered words of one Python worker, twice that many at most: about 60 MB.
MEMO_WORDS = 150_000
# Places for remembered token pairs, 8 bytes each; a new pair replaces the one in its place.
MEMO_PAIRS = 1_000_003
# Texts that are encoded and decoded together; a worker holds the ids and bytes of so many.
ROWS = 500


class BytePairs:
    """Encoder and decoder for one rank file, given as its bytes."""

    def __init__(self, rank_file: bytes):
        ranks = {}
        for line in rank_file.splitlines():
            if line.strip():
                token, rank = line.split()
                ranks[base64.b64decode(token).decode("latin-1")] = int(rank)
        self.ranks = ranks
        size = max(ranks.values()) + 1
        self.tokens = [b""] * size
        self.lengths = [0] * size
        for token, rank in ranks.items():
            self.tokens[rank] = token.encode("latin-1")
            self.lengths[rank] = len(token)
        self._learn_merges()
        self._pieces = regex.compile(PIECES)
        self._words = _Words(self)

    def _learn_merges(self) -> None:
        """Find the two parts each token is merged from, in rank order.

        Of all ways to cut a token into two known ones, the merges take the
        one whose halves stay apart until this merge. A token without such a
        cut never arises by merging and is left out of the automaton.
        """
        self.parts = {}  # token -> (left, right); single bytes have none
        self.joined = {}  # (left, right) -> token
        self.shorter = [-1] * len(self.tokens)
        automaton = ahocorasick.Automaton()
        reachable = set()
        for token, rank in sorted(self.ranks.items(), key=lambda x: (len(x[0]) > 1, x[1])):
            if len(token) > 1:
                for cut in range(1, len(token)):
                    pair = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                    if (pair[0] in reachable and pair[1] in reachable
                            and self._stay_apart(*pair)):
                        self.parts[rank] = pair
                        self.joined[pair] = rank
                        break
                else:
                    continue
            reachable.add(rank)
            automaton.add_word(token, rank)
        automaton.make_automaton()
        self._automaton = automaton
        self._apart = array("q", bytes(8 * MEMO_PAIRS))
        for rank in reachable:
            token = self.tokens[rank].decode("latin-1")
            for cut in range(len(token) - 1, 0, -1):
                prefix = self.ranks.get(token[:cut])
                if prefix in reachable:
                    self.shorter[rank] = prefix
                    break

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave the border between two tokens alone.

        The merges are undone one at a time, the latest first, looking only at
        the tokens that touch the border. If two of them would have merged
        before the step just undone, the border could not have survived.
        Equal ranks merge from left to right.
        """
        parts, joined, until = self.parts, self.joined, _NEVER
        while True:
            if joined.get((left, right), _NEVER) < until:
                return False
            made_left = left if left in parts else -1
            made_right = right if right in parts else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                until, left = left, parts[left][1]
            else:
                until, right = right + 1, parts[right][0]

    def piece(self, text: str) -> list[int]:
        """Token ids of one piece, its bytes given as Latin-1 text."""
        whole = self.ranks.get(text)
        if whole is not None:
            return [whole]
        lengths, shorter, apart = self.lengths, self.shorter, self._apart
        width, places = len(lengths), len(apart)
        longest = [-1] * len(text)
        for end, token in self._automaton.iter(text):
            longest[end + 1 - lengths[token]] = token  # later matches are longer
        size = len(text)
        token = longest[0]
        out, at, dead = [], 0, bytearray(size + 1)
        while True:
            end = at + lengths[token]
            fits = not dead[end]
            if fits and out:
                pair = 2 * (out[-1] * width + token) + 2  # the last bit has the answer
                place = pair % places
                fits = apart[place] - pair
                if fits != 0 and fits != 1:
                    fits = self._stay_apart(out[-1], token)
                    apart[place] = pair + fits
            if fits:
                out.append(token)
                if end == size:
                    return out
                at, token = end, longest[end]
                continue
            token = shorter[token]
            if token < 0:  # nothing fits here: take the last choice back
                dead[at] = 1
                token = out.pop()
                at -= lengths[token]

    def _split(self, text: str) -> bytes:
        ids = []
        for piece in self._pieces.findall(text):
            ids += self.piece(piece if piece.isascii() else piece.encode().decode("latin-1"))
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as packed 32-bit integers.

        A piece always starts at a space that has other characters on both
        sides, so text is cut there and each distinct word is encoded once.
        """
        if _AMBIGUOUS_SPACE.search(text):
            return self._split(text)
        first, *rest = text.split(" ")
        return self._split(first) + b"".join(map(self._words.__getitem__, rest))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


# A space next to other white space, or at the end: pieces may start elsewhere.
_AMBIGUOUS_SPACE = re.compile(r" (?:\s|\Z)")


class _Words(dict):
    """Packed ids of words with their leading space, encoded when first seen.

    A full memo becomes the old one, from which words still in use come back.
    """

    def __init__(self, encoder: BytePairs):
        super().__init__()
        self._encoder = encoder
        self._old = {}
        self._stops = {stop: encoder._split(stop) for stop in ",."}

    def __missing__(self, word: str) -> bytes:
        ids = self._old.get(word)
        if ids is None and word.isalpha():  # one piece
            piece = " " + word
            ids = array("i", self._encoder.piece(
                piece if piece.isascii() else piece.encode().decode("latin-1"))).tobytes()
        elif ids is None and word[-1:] in self._stops and word[:-1].isalpha():
            return self[word[:-1]] + self._stops[word[-1]]
        elif ids is None:
            ids = self._encoder._split(" " + word)
        if len(word) <= 64:
            if len(self) >= MEMO_WORDS:
                self._old = dict(self)
                self.clear()
            self[word] = ids
        return ids


def encoder_of(rank_file: bytes) -> BytePairs:
    return kept(BytePairs, rank_file)


def rank_file_at(path: str | None = None) -> bytes:
    """A rank file's bytes; by default the multilingual one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


def _encoded(coder: BytePairs, texts: pa.Array) -> pa.ListArray:
    packed = [coder.encode(t) if t else b"" for t in texts.to_pylist()]
    ends = np.cumsum([0] + [len(p) // 4 for p in packed])
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _decoded(coder: BytePairs, lists: pa.Array) -> pa.Array:
    return pa.array([coder.decode(np.asarray(x.values).tolist()) if x.is_valid else b""
                     for x in lists], pa.binary())


def encode(text: Column | str, rank_file: bytes) -> Column:
    """Token ids of each text as ``array<int>``. NULL and empty text have none."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return _encoded(encoder_of(rank_file), texts)

    # Spark runs a deterministic function again for every expression that uses its result.
    return token_ids.asNondeterministic()(text)


def decode(ids: Column | str, rank_file: bytes) -> Column:
    """The bytes that token ids stand for. NULL gives empty bytes."""

    @F.arrow_udf("binary")
    def token_bytes(lists: pa.Array) -> pa.Array:
        return _decoded(encoder_of(rank_file), lists)

    return token_bytes(ids)


def encode_and_decode(text: Column | str, rank_file: bytes) -> Column:
    """:func:`encode`, then :func:`decode`, as ``struct<ids, decoded>``.

    Both run in the same Python worker, which holds one encoder and the results
    of a few texts; apart, each task needs two workers with an encoder each.
    """

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = encoder_of(rank_file)
        for texts in batches:
            for at in range(0, len(texts), ROWS):
                ids = _encoded(coder, texts.slice(at, ROWS))
                yield pa.StructArray.from_arrays([ids, _decoded(coder, ids)], ["ids", "decoded"])

    return both.asNondeterministic()(text)


def count_tokens(text: Column | str, rank_file: bytes) -> Column:
    """Encoded length of each text, without sending the ids back."""

    @F.arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        coder = encoder_of(rank_file)
        return pa.array([len(coder.encode(t)) // 4 if t else 0 for t in texts.to_pylist()],
                        pa.int64())

    return token_count(text)


def encoded_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Ids and decoded bytes of each document, summed up by length and digests.

    One row per input row, also for repeated rows; NULL text counts as empty.
    """
    both = docs.select("doc_id", encode_and_decode("text", rank_file).alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return encoded_documents(corpus_table(spark, root, "documents"), rank_file_at())
