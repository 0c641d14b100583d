"""Removed passages against comparing every window of every text."""

import random

import numpy as np
import pytest

from placelake.llm import repeats
from placelake.llm.words import hash_words


def expected(rows):
    starts = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - 49):
            window = tuple(words[i:i + 50])
            starts[window] = min(starts.get(window, doc), doc)
    out = []
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 49):
            if starts[tuple(words[i:i + 50])] < doc:
                gone |= set(range(i, i + 50))
        out.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages of 40 to 130 words, repeat phrases, or are odd."""
    pick = random.Random(11)
    draw = lambda n: [f"w{int(pick.paretovariate(0.4)) % 5000}" for _ in range(n)]
    passages = [draw(pick.randrange(40, 130)) for _ in range(12)] + [["a"] * 70, ["is", "so"] * 60, ["x", "y", "z"] * 40]
    texts = [None, "", " \n", "one", "the " * 49, "the " * 50, "the " * 51, "z " * 3000]
    for _ in range(120):
        words = draw(pick.randrange(60))
        for _ in range(pick.randrange(4)):
            passage = pick.choice(passages)
            a = pick.randrange(12)
            words += passage[a:len(passage) - pick.randrange(12)] + draw(pick.randrange(40))
        texts.append(pick.choice([" ", "\n", "  "]).join(words))
    texts += texts[20:30]
    pick.shuffle(texts)
    return list(enumerate(texts)) + [(5, "shares an id " + texts[40]), (7, texts[7])]


@pytest.mark.parametrize("size", [500, 3])
def test_removed_words_equal_brute_force(spark, monkeypatch, rows, size):
    monkeypatch.setattr(repeats, "ROWS", size)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_words int, places string")
    got = repeats.without_repeats(docs.repartition(7).select("doc_id", "text"), spaced=False).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in got) == expected(rows)


def test_spacing_stays_and_odd_rows_pass(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, passage), (2, f"first line\n{passage}\nlast  line "), (None, passage), (3, None)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == {1: passage, 2: "first line\nlast  line ", None: passage, 3: None}
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_names_depend_on_their_span_alone():
    """Cutting a text anywhere changes no name whose span lies inside the cut."""
    import pyarrow as pa
    pick = random.Random(2)
    words = [pick.choice("aabcdefgh") for _ in range(3000)]

    def names(part):
        hashes, first = hash_words(pa.array([" ".join(part)]))
        name, low, high, _ = repeats.named_passages(hashes, first)
        return {(int(a), int(b), int(n)) for n, a, b in zip(name, low, high)}

    whole = names(words)
    for begin in range(0, 2900, 97):
        part = names(words[begin:begin + 90])
        inside = {(a - begin, b - begin, n) for a, b, n in whole if a >= begin and b <= begin + 90}
        assert inside <= part and np.mean([t in inside for t in part]) > 0.3
