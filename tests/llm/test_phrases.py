"""Phrase counts and collocations against plain loops over all texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from placelake.llm import phrases


def occurrences(rows):
    """Counts of all phrases of up to four words, per language; '' counts the words."""
    found = defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for i in range(len(words)):
                found[lang][""] += 1
                for size in range(1, 5):
                    if i + size <= len(words):
                        found[lang][" ".join(words[i:i + size])] += 1
    return found


def expected_collocations(rows, least, top):
    out = []
    for lang, counts in occurrences(rows).items():
        frequent = {p: a for p, a in counts.items() if a >= least and " " in p}
        ranked = []
        for phrase, a in frequent.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {other} " and 100 * f >= 80 * a
                   for other, f in frequent.items() if other.count(" ") > phrase.count(" ")):
                continue
            cuts = [(2_000_000 * a // (counts[" ".join(words[:k])] + counts[" ".join(words[k:])]), k)
                    for k in range(1, len(words))]
            score, k = min(cuts)
            ranked.append((-score, -a, phrase.encode(), phrase, a, counts[" ".join(words[:k])],
                           counts[" ".join(words[k:])]))
        for rank, (score, _, _, phrase, a, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase, a, left, right, counts[""], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with common words, copied passages and odd rows."""
    pick = random.Random(3)
    words = ["the", "The", "of", "café", "a", "naïve", "x y", "#1"] + [f"w{i}" for i in range(25)]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ". ", "\n", " ; ", "\r\n", "\x0b", "!?"]
    passage = " ".join(pick.choices(words, k=150))
    out = [(None, "the of " * 60), ("en", None), ("en", ""), ("en", " ,. \n"), ("en", "a " * 5000), ("", "the of the of")]
    for i in range(150):
        text = "".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randrange(1, 200)))
        out.append((pick.choice(["en", "de", None]), text + passage if i % 3 == 0 else text))
    return out + out[10:20]


@pytest.mark.parametrize(("chunk_words", "step"), [(32, 8 << 20), (2, 2000)])
def test_equals_plain_loops(spark, monkeypatch, rows, chunk_words, step):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(phrases, "PARSE_BYTES", step)
    monkeypatch.setattr(phrases, "COUNT_BYTES", step)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(5)
    got = phrases.frequent_phrases(docs, 30).collect()
    assert {(r["lang"], r["phrase"]): r["f"] for r in got} == {
        (lang, p): f for lang, counts in occurrences(rows).items() for p, f in counts.items() if f >= 30 or p == ""}
    got = sorted(tuple(r) for r in phrases.collocations(docs, 30, 40).collect())
    assert got == expected_collocations(rows, 30, 40)


def test_a_copied_passage_is_in_the_dictionary_once(spark):
    passage = " ".join(f"word{i}" for i in range(2000))
    docs = spark.createDataFrame([("en", f"start{i} {passage}") for i in range(50)], "lang string, text string")
    parsed = phrases.chunks(docs).collect()
    assert len(parsed) < 50 + 2000 / 8
    assert sum(r["own"] * r["n"] for r in parsed) == 50 * 2001


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
