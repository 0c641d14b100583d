"""Groups of near copies against comparing every pair of sets."""

import random
import re

import pytest

from placelake.llm import near_duplicates as near
from placelake.llm.components import connected_components


def shingles(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected_groups(rows, percent):
    sets = {d: shingles(t) for d, t in rows}
    group = {d: d for d in sets}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                one, other = sorted((top(a), top(b)))
                group[other] = one
    return {d: (len(sets[d]), top(d)) for d in sets}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: chains of edited copies around a few originals, and odd rows."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    out = [None, "", " ", "one", "ONE", "a b c d", "a b c d e", "A b c d e", "x " * 40, "x " * 41, "long " * 30_000]
    for size in (12, 60, 300):
        original = pick.choices(words, k=size)
        for _ in range(25):
            copy = list(original)
            for _ in range(pick.randrange(size // 40 + 2)):
                copy[pick.randrange(size)] = pick.choice(words)
            out.append(" ".join(copy))
            if pick.random() < 0.3:
                original = copy
        out += [" ".join(original)] * 3
    out += [" ".join(pick.choices(words, k=50)) for _ in range(30)]
    pick.shuffle(out)
    return out


@pytest.mark.parametrize("block", [near.BLOCK, 3])
def test_groups_equal_all_pairs(spark, monkeypatch, texts, block):
    monkeypatch.setattr(near, "BLOCK", block)
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, component string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near.near_duplicates(docs, 85).collect()}
    assert got == expected_groups(rows, 85)


def test_filter_keeps_columns_and_odd_rows(spark):
    rows = [(1, "same text in two rows here"), (1, "same text in two rows here"), (2, "Same text in two rows here"),
            (None, "same text in two rows here"), (3, None), (4, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, shape string")
    kept = near.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 1, 3, 4]
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(200, 260)] + [(5, 3), (3, 5), (9, 9)]
    got = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {(r["node"], r["component"]) for r in got} == {(i, 200) for i in range(200, 261)} | {(3, 3), (5, 3)}
