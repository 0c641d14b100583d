"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over all terms of the examples. Each
term also weighs by how much the labels depend on it, so that an insult counts
for more than the prose around it; no term is left out. The nearest examples by
cosine vote by their closeness. The same examples are the evidence for a score.

Terms are whole words. Scripts without spaces between words are read as pairs
of neighbouring characters.

The index keeps, for each term, the examples' weights in blocks and each
block's largest weight. The largest weights bound every cosine in a block, so
blocks that are too far away are never read, and the nearest examples are still
exact.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelake.llm import corpus_table, release

# Labelled examples per class that the index holds at most.
EXAMPLES = 2_048
NEIGHBOURS = 15
BLOCK = 64
# Share of the examples that hold a term from which its weights are a full row.
FREQUENT = 1 / 16
# Blocks read before the bounds of the others are compared with what was found.
FIRST_BLOCKS = 4
# Weight of the share of toxic labels, against the neighbours' closeness.
PRIOR = 0.5
# Texts whose frequent terms are compared at once.
TEXTS = 64

# Thai, Lao, Tibetan, Myanmar, Khmer, kana and Chinese characters
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff]+")
_SIGNS = re.compile("[" + "".join(c for c in map(chr, range(0x80, 0xFFFF)) if unicodedata.category(c)[0] in "PSN") + "]+")
# ASCII signs between words, and those left out of words
_BETWEEN = bytes.maketrans(b"-/\\|.,;:!?()[]{}\"", b" " * 17)
_INSIDE = b"0123456789'`*#$%&@^_~+<>="


def _pairs(run: re.Match) -> str:
    run = run[0]
    return f" {' '.join(run[i:i + 2] for i in range(max(len(run) - 1, 1)))} "


def terms_of(text: str | None) -> list[str]:
    """A text's words in small letters, and pairs of characters where no spaces part words."""
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(_pairs, _SIGNS.sub(" ", text.replace("\u2019", "'")))
    return text.encode().translate(_BETWEEN, _INSIDE).decode().split()


def _counts(text: str | None, place: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Vocabulary places that a text has, and how often."""
    found = [i for i in map(place.get, terms_of(text)) if i is not None]
    return np.unique(np.array(found, np.int64), return_counts=True)


def _ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each begin to its end, and which pair each belongs to."""
    size = ends - begins
    pair = np.repeat(np.arange(len(size)), size)
    return np.arange(len(pair)) + (begins - np.cumsum(size) + size)[pair], pair


class NearestExamples:
    """Exact cosine search over weighted examples, in blocks."""

    def __init__(self, terms, idf, doc_ids, labels, counts, prior: float):
        """``counts`` has an example's term counts in each row, or is a tuple of rows, terms and counts."""
        self.terms, self.idf, self.prior = list(terms), np.asarray(idf, np.float32), prior
        if not isinstance(counts, tuple):
            counts = *np.nonzero(counts), counts[np.nonzero(counts)]
        row, term, weight = (np.asarray(x) for x in counts)
        weight = np.log1p(weight.astype(np.float32)) * self.idf[term]
        labels = np.asarray(labels, bool)
        # votes are weighed as if the classes were drawn at their true shares
        share = np.array([1 - prior, prior]) * len(labels) / np.maximum(np.bincount(labels, minlength=2), 1)
        norms = np.sqrt(np.bincount(row, weight.astype(float) ** 2, minlength=len(labels)))
        # examples with the same heaviest term stand together
        heaviest = np.full(len(labels), -1)
        order = np.argsort(weight, kind="stable")
        heaviest[row[order]] = term[order]
        used = np.flatnonzero(norms)
        used = used[np.lexsort((used, heaviest[used]))]
        place = np.full(len(labels), -1)
        place[used] = np.arange(len(used))
        self.doc_ids, self.labels = np.asarray(doc_ids, np.int64)[used], labels[used]
        self.votes = share[self.labels.astype(int)]
        weight, row = (weight / np.maximum(norms, 1e-12)[row]).astype(np.float32), place[row]
        size = -(-len(used) // BLOCK)
        # frequent terms have a weight for every example
        often = np.flatnonzero(np.bincount(term, minlength=len(self.terms)) > FREQUENT * len(used))
        self.full_row = np.full(len(self.terms), -1)
        self.full_row[often] = np.arange(len(often))
        full = self.full_row[term] >= 0
        rows = np.zeros((len(often), size * BLOCK), np.float32)
        rows[self.full_row[term[full]], row[full]] = weight[full]
        self.rows = rows
        # the others have an entry per block that holds them: its largest weight and where its weights begin
        row, term, weight = row[~full], term[~full], weight[~full]
        order = np.lexsort((row, term))
        self.example, self.weight, term = row[order].astype(np.int32), weight[order], term[order]
        block = self.example // BLOCK
        begins = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (block[1:] != block[:-1]))[:len(term)])
        self.block, self.begins = block[begins], np.append(begins, len(term))
        self.largest = np.maximum.reduceat(self.weight, begins) if len(begins) else np.empty(0, np.float32)
        self.entries = np.searchsorted(term[begins], np.arange(len(self.terms) + 1))

    def nearest(self, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The closest examples with a common term, and their cosines."""
        return self.nearest_each([(places, counts)])[0]

    def nearest_each(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The closest examples of each text, given its terms' places and counts."""
        out = []
        for at in range(0, len(texts), TEXTS):
            part = texts[at:at + TEXTS]
            frequent, others = np.zeros((len(part), len(self.rows)), np.float32), []
            for i, (places, counts) in enumerate(part):
                query = np.log1p(counts.astype(np.float32)) * self.idf[places]
                query /= max(np.linalg.norm(query), 1e-12)
                row = self.full_row[places]
                frequent[i, row[row >= 0]] = query[row >= 0]
                others.append((places[row < 0], query[row < 0]))
            out += [self._nearest(*other, cosines) for other, cosines in zip(others, frequent @ self.rows)]
        return out

    def _nearest(self, places: np.ndarray, query: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``frequent`` has the frequent terms' part of every cosine; the other terms are added here."""
        found = frequent.reshape(-1, BLOCK)
        entry, of = _ranges(self.entries[places], self.entries[places + 1])
        weight, block = query[of], self.block[entry]
        bounds = found.max(axis=1) + np.bincount(block, weight * self.largest[entry], len(found))
        order = np.argsort(-bounds, kind="stable")
        best, cosines = np.empty(0, np.int64), np.empty(0, np.float32)
        for blocks in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            least = cosines[-1] - 1e-6 if len(best) == NEIGHBOURS else 0
            blocks = blocks[(bounds[blocks] >= least) & (bounds[blocks] > 0)]
            if not len(blocks):
                break
            read = np.zeros(len(found), bool)
            read[blocks] = True
            here = np.flatnonzero(read[block])
            at, pair = _ranges(self.begins[entry[here]], self.begins[entry[here] + 1])
            rest = np.bincount(self.example[at], weight[here][pair] * self.weight[at], found.size).reshape(found.shape)
            near = (found[blocks] + rest[blocks]).astype(np.float32).ravel()
            some = np.flatnonzero(near > max(least, 0))
            best = np.append(best, blocks[some // BLOCK] * BLOCK + some % BLOCK)
            cosines = np.append(cosines, near[some])
            if len(best) > NEIGHBOURS:
                top = np.flatnonzero(cosines >= np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS])
                best, cosines = best[top], cosines[top]
            nearest = np.lexsort((best, -cosines))[:NEIGHBOURS]
            best, cosines = best[nearest], cosines[nearest]
        return best, cosines

    def score(self, best: np.ndarray, cosines: np.ndarray) -> float:
        """Share of the votes for toxic; without neighbours the share of toxic labels."""
        votes = cosines * self.votes[best]
        return float((votes[self.labels[best]].sum() + PRIOR * self.prior) / (votes.sum() + PRIOR))


def _dependence(toxic: np.ndarray, clean: np.ndarray, of_toxic: int, of_clean: int) -> np.ndarray:
    """How far apart a term's shares in both classes are: standard errors, cubed so that chance counts for little."""
    both = (toxic + clean) / max(of_toxic + of_clean, 1)
    error = np.sqrt(both * (1 - both) * (1 / max(of_toxic, 1) + 1 / max(of_clean, 1)) + 1e-9)
    return (np.abs(toxic / max(of_toxic, 1) - clean / max(of_clean, 1)) / error) ** 3 + 0.1


def fit(docs: DataFrame, labels: DataFrame) -> NearestExamples:
    """An index of labelled documents; ``labels`` has ``doc_id, toxic``.

    Up to ``EXAMPLES`` rows of each class are taken in the order of a hash of
    their id, and equal texts count once. All their terms make the vocabulary,
    and term frequencies are counted over all documents. Labels without an id,
    a value or a document are left out; without any, nothing is near.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    drawn = [labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
             for value in (True, False)]
    drawn = F.broadcast(drawn[0].union(drawn[1]).withColumnRenamed("doc_id", "_id"))
    examples = (docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("_id"))
                .groupBy(F.xxhash64("text"), "text", "toxic").agg(F.min("doc_id").alias("doc_id"))
                .select("doc_id", "toxic", "text").orderBy("doc_id", "toxic"))
    place, doc_ids, toxic, found = {}, [], [], []
    for row in examples.toLocalIterator():
        for term in terms_of(row["text"]):
            place.setdefault(term, len(place))
        found.append(_counts(row["text"], place))
        doc_ids.append(row["doc_id"])
        toxic.append(row["toxic"])
    vocabulary, toxic = list(place), np.array(toxic, bool)
    example = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
    term, count = (np.concatenate([np.empty(0, np.int64), *part]) for part in (zip(*found) if found else ([], [])))

    def frequencies(batches):
        release()
        place = {term: i for i, term in enumerate(vocabulary)}
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                places = set(map(place.get, terms_of(text.as_py())))
                places.discard(None)
                total[list(places)] += 1
                total[-1] += 1
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "n"])

    frequency = np.zeros(len(vocabulary) + 1)
    counted = (docs.select("text").mapInArrow(frequencies, "place bigint, n bigint")
               .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    frequency[counted["place"].to_numpy()] = counted["n"].to_numpy()
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    in_class = [np.bincount(term[toxic[example] == value], minlength=len(vocabulary)) for value in (True, False)]
    idf *= _dependence(*in_class, int(toxic.sum()), int((~toxic).sum()))
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return NearestExamples(vocabulary, idf, doc_ids, toxic, (example, term, count), share)


def toxicity(text: Column | str, index: NearestExamples) -> Column:
    """A text's score from 0 to 1 and the ids, labels and cosines of its nearest examples.

    NULL, empty and unknown text get the share of toxic labels and no evidence.
    """

    @F.arrow_udf("score double, evidence array<struct<doc_id: bigint, toxic: boolean, cosine: float>>")
    def scored(texts: pa.Array) -> pa.Array:
        release()
        place = {term: i for i, term in enumerate(index.terms)}
        scores, ends, found, near = [], [0], [], []
        for at in range(0, len(texts), TEXTS):  # few texts are unpacked at a time
            part = [_counts(text, place) for text in texts.slice(at, TEXTS).to_pylist()]
            for best, cosines in index.nearest_each(part):
                scores.append(index.score(best, cosines))
                found.append(best)
                near.append(cosines)
                ends.append(ends[-1] + len(best))
        best = np.concatenate(found) if found else np.empty(0, np.int64)
        near = np.concatenate(near) if near else np.empty(0, np.float32)
        evidence = pa.StructArray.from_arrays(
            [pa.array(index.doc_ids[best]), pa.array(index.labels[best]), pa.array(near.astype(np.float32))],
            ["doc_id", "toxic", "cosine"])
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), evidence)],
            ["score", "evidence"])

    # Spark runs a deterministic function again for every expression that uses its result.
    return scored.asNondeterministic()(text)


def held_out(doc_id: Column | str) -> Column:
    """Every fourth document by a checksum of its id, whose labels are never learnt."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


THRESHOLD = 0.3


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the ``documents`` table from the labels that are not held out."""
    docs, labels = corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels")
    index = fit(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", toxicity("text", index).alias("t"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "t.score",
                         (F.col("t.score") >= THRESHOLD).cast("int").alias("predicted"), "t.evidence")
