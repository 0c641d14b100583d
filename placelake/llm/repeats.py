"""Long passages that repeat across documents, found by recompression.

A text's words are named again in rounds: runs of one name, then certain
neighbouring pairs, become one new name. Names are hashes of what they stand
for, so all tasks agree on them without talking, and whether two neighbours
join depends on them alone. Equal passages therefore get equal names inside,
whatever surrounds them. After the rounds a name stands for several words, and
only few names need comparing to tell where long repeats can be.

Windows in which every such name also occurs elsewhere are then verified: a
window of 50 words is removed from a document if it also starts in a document
with a smaller id.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.llm import corpus_table
from placelake.llm.words import hash_words, mixed, runs_of

WINDOW = 50
ROUNDS = 7
# Runs are named in the first of so many rounds; they never form pairs.
RUNS_EVERY = 4
# Names stand for at most so many words.
LONGEST = 12
# Rows that are parsed together.
ROWS = 500

_JOIN = np.uint64(0x9E3779B97F4A7C15)


def named_passages(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Names after all rounds, the spans of words that they depend on, and their texts.

    ``first`` tells where each text's words begin. A span covers the words
    that decided about the name; where it reaches over the end of a text, other
    texts could continue differently there.
    """
    name = words
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    size = np.ones(len(name), np.int64)
    low = np.arange(len(name))
    high = low + 1
    for step in range(ROUNDS):
        if len(name) < 2:
            break
        if step % RUNS_EVERY == 0:
            begins = np.concatenate([[True], (name[1:] != name[:-1]) | (text[1:] != text[:-1])])
            at = np.flatnonzero(begins)
            count = np.diff(np.append(at, len(name)))
            name = np.where(count > 1, mixed(name[at] + _JOIN * count.astype(np.uint64)), name[at])
            # the names on both sides decided where the run ends
            low, high = _before(low, high, text)[at], _after(low, high, text)[at + count - 1]
            size, text = size[at] * count, text[at]
        left = (mixed(name ^ np.uint64(step + 1)) >> np.uint64(40) & np.uint64(1)).astype(bool)
        same = text[1:] == text[:-1]
        joins = left[:-1] & ~left[1:] & same & (size[1:] + size[:-1] <= LONGEST)
        starts, seconds = np.append(joins, False), np.append(False, joins)
        # a name left alone depends on the neighbour that it could have joined
        new_low = np.where(left, low, _before(low, high, text))
        new_high = np.where(left, _after(low, high, text), high)
        name = np.where(starts, mixed(name * _JOIN + np.append(name[1:], name[:1])), name)
        size = np.where(starts, size + np.append(size[1:], 0), size)
        low, high = np.where(starts, low, new_low), np.where(starts, np.append(high[1:], 0), new_high)
        keep = ~seconds
        name, size, low, high, text = name[keep], size[keep], low[keep], high[keep], text[keep]
    return name, low, high, text


def _before(low: np.ndarray, high: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where the left neighbours' spans begin; one word outside for a text's first name."""
    out = low - 1
    same = text[1:] == text[:-1]
    out[1:][same] = low[:-1][same]
    return out


def _after(low: np.ndarray, high: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where the right neighbours' spans end; one word outside for a text's last name."""
    out = high + 1
    same = text[1:] == text[:-1]
    out[:-1][same] = high[1:][same]
    return out


# What tasks ask each other: does this name or window also occur in another document?
ENTRY = np.dtype([("key", "<u8"), ("doc", "<i8"), ("version", "<i8"), ("at", "<i4")])
_TOLD = -1  # stands for a key that several documents of one task have


def _sorted_groups(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries by key and document, each one's group, and where the groups begin."""
    entries = entries[np.lexsort((entries["doc"], entries["key"]))]
    begins = np.ones(len(entries), bool)
    begins[1:] = entries["key"][1:] != entries["key"][:-1]
    return entries, np.cumsum(begins) - 1, np.flatnonzero(begins)


def _answered(entries: np.ndarray, later: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sorted entries, and which of them another document has too.

    With ``later``, only a document with a smaller id counts as another.
    """
    entries, group, begins = _sorted_groups(entries)
    doc = entries["doc"]
    beyond = doc > doc[begins][group]
    if later or not len(entries):
        return entries, beyond
    told = np.maximum.reduceat(beyond | (entries["at"] == _TOLD), begins)
    return entries, told[group]


def _asked(entries: np.ndarray, later: bool, buckets: int):
    """Rows per bucket of what is still open, and of what this task knows already.

    Only the smallest document of each key asks on, so however many documents
    share a passage, each task sends one of them.
    """
    entries, known = _answered(entries, later)
    sure, open_ = entries[known], entries[~known]
    if not later and len(sure):
        told = sure[np.append(True, sure["key"][1:] != sure["key"][:-1])].copy()
        told["at"] = _TOLD
        open_ = np.concatenate([open_, told])
    parts = []
    for part in (open_, sure):
        bucket = (part["key"] % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((part["at"], part["doc"], bucket))
        part, ends = part[order], np.cumsum(np.bincount(bucket, minlength=buckets))
        parts.append([part[a:b].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())])
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(*parts)) if a or b]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()),
         pa.array([r[2] for r in rows], pa.binary())], ["bucket", "asked", "sure"])


def _places(questions: DataFrame, buckets: int, later: bool) -> DataFrame:
    """``doc, version, places`` of all keys that another document has too."""

    def answer(batches):
        asked, sure = [], []
        for batch in batches:
            asked += batch.column(1).to_pylist()
            sure += batch.column(2).to_pylist()
        entries, known = _answered(np.frombuffer(b"".join(asked), ENTRY), later)
        found = np.concatenate([entries[known & (entries["at"] != _TOLD)], np.frombuffer(b"".join(sure), ENTRY)])
        bucket = (mixed(found["doc"].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        found, ends = found[np.argsort(bucket, kind="stable")], np.cumsum(np.bincount(bucket, minlength=buckets))
        rows = [(i, found[a:b].tobytes()) for i, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())) if a < b]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["bucket", "found"])

    def gather(batches):
        found = np.frombuffer(b"".join(x for batch in batches for x in batch.column(1).to_pylist()), ENTRY)
        found = found[np.lexsort((found["version"], found["doc"]))]
        if len(found):
            new = (found["doc"][1:] != found["doc"][:-1]) | (found["version"][1:] != found["version"][:-1])
            begins = np.flatnonzero(np.append(True, new))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["doc"][begins]), pa.array(found["version"][begins]),
                 pa.ListArray.from_arrays(np.append(begins, len(found)).astype(np.int32), pa.array(found["at"]))],
                ["doc", "version", "places"])

    answers = questions.repartition(buckets, "bucket").mapInArrow(answer, "bucket int, found binary")
    return answers.repartition(buckets, "bucket").mapInArrow(gather, "doc bigint, version bigint, places array<int>")


def _entries(keys, batch, text, at) -> np.ndarray:
    out = np.empty(len(keys), ENTRY)
    out["key"], out["at"] = keys, at
    out["doc"] = np.asarray(batch.column(0))[text]
    out["version"] = np.asarray(batch.column(1))[text]
    return out


def _parsed(texts: pa.Array):
    """Words, where texts begin, names with spans, texts and places, and which names a window can hold."""
    words, first = hash_words(texts)
    name, low, high, text = named_passages(words, first)
    place = np.arange(len(name)) - np.searchsorted(text, np.arange(len(first)))[text]
    return words, first, name, low, high, text, place, high - low <= WINDOW


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc, version, places``: starts of windows that a document with a smaller id has.

    ``docs`` has ``doc, version, text`` and may have more. Its other columns go
    along, so that a caller who joins the same rows with the result shares their
    shuffle. Rows without ``doc`` have no windows.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    question = "bucket int, asked binary, sure binary"

    def ask_names(batches):
        for batch in batches:
            batch, found = batch.filter(pc.is_valid(batch.column(0))), [np.empty(0, ENTRY)]
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                _, _, name, _, _, text, place, fits = _parsed(part.column(2))
                found.append(_entries(name[fits], part, text[fits], place[fits]))
            yield _asked(np.concatenate(found), False, buckets)

    def ask_windows(batches):
        for batch in batches:
            batch = batch.select(["doc", "version", "text", "places"])
            batch, found = batch.filter(pc.is_valid(batch.column(0))), [np.empty(0, ENTRY)]
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                words, first, name, low, high, text, place, fits = _parsed(part.column(2))
                begins = np.searchsorted(text, np.arange(len(part)))
                shared = np.zeros(len(name), bool)
                for start, places in zip(begins.tolist(), part.column(3)):
                    if places.is_valid:
                        shared[start + np.asarray(places.values)] = True
                # no other document has a window around a name that only this one has
                alone = fits & ~shared
                since, until = np.maximum(high[alone] - WINDOW, first[:-1][text[alone]]), low[alone] + 1
                since, until = since[since < until], until[since < until]
                ruled_out = np.cumsum(np.bincount(since, minlength=len(words) + 1)
                                      - np.bincount(until, minlength=len(words) + 1))
                windows = runs_of(words, WINDOW)
                owner = np.repeat(np.arange(len(part)), np.diff(first))[:len(windows)]
                starts = np.arange(len(windows))
                open_ = (ruled_out[:len(windows)] == 0) & (starts + WINDOW <= first[1:][owner])
                starts, owner = starts[open_], owner[open_]
                found.append(_entries(windows[open_], part, owner, starts - first[:-1][owner]))
            yield _asked(np.concatenate(found), True, buckets)

    names = _places(docs.select("doc", "version", "text").mapInArrow(ask_names, question), buckets, later=False)
    with_names = docs.join(names, ["doc", "version"], "left")
    return _places(with_names.mapInArrow(ask_windows, question), buckets, later=True)


_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _cut(text: str | None, places, spaced: bool) -> tuple[int, int, str]:
    """Words, removed words, and the text that stays: as it was spaced, or joined by one space."""
    data = (text or "").encode()
    if not len(places) and spaced:
        return len(data.split()), 0, text
    words = data.split()
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, places, 1)
    np.add.at(covered, places + WINDOW, -1)
    keep = np.cumsum(covered)[:-1] == 0
    if not spaced:
        kept = words if not len(places) else [w for w, k in zip(words, keep.tolist()) if k]
        return len(words), len(words) - len(kept), b" ".join(kept).decode()
    begins = [m.start() for m in _WORD.finditer(data)] + [len(data)]
    kept = b"".join(data[begins[i]:begins[i + 1]] for i in np.flatnonzero(keep).tolist())
    return len(words), int((~keep).sum()), kept.decode()


def without_repeats(docs: DataFrame, spaced: bool = True) -> DataFrame:
    """Every row with ``n_words, n_removed, kept`` added: its text without repeated passages.

    A word goes if a window of 50 words around it also starts in a document with
    a smaller ``doc_id``. Windows are judged on the texts as they came. Repeated
    rows and rows that share an id do not count as smaller; a row without an id
    or text stays as it is. With ``spaced``, kept words keep the white space
    after them, otherwise they are joined by one space. The added columns
    replace any of the same name.
    """

    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        none = np.empty(0, np.int64)
        rows = [_cut(t, np.asarray(p.values).astype(np.int64) if p.is_valid else none, spaced)
                for t, p in zip(texts.to_pylist(), places)]
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept"])

    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed", "kept")]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc"), F.xxhash64("text").alias("version"), "text",
                       F.struct(F.col("doc_id"), *[F.col(f"`{c}`") for c in others]).alias("row"))
    repeats = repeated_windows(rows)
    cuts = rows.join(repeats, ["doc", "version"], "left").select("row", "text", cut("text", "places").alias("cut"))
    return cuts.select("row.*", "text", "cut.*")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each text of the ``documents`` table, by a digest."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    return without_repeats(docs, spaced=False).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
