"""Base counts against plain loops; verdicts and scores against labels and foreign text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from placelake.llm import likelihood, quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_base_counts_equal_loops(spark):
    """Made-up texts with repeated words and lines, symbols, several scripts and odd spaces."""
    pick = random.Random(1)
    texts = [None, "", " \n\n", "a b\na b\n a b\n\x1c\n\x1c", "x " * 8, "x " * 9, "é中😀 " * 30]
    texts += ["".join(pick.choice(["a ", "b ", "é", "\n", "#* ", "word ", "\x85", "  "]) for _ in range(pick.randrange(200)))
              for _ in range(150)]
    rows = [(i, t, None if i % 3 else "en", 0.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words double")
    for row in quality.judged(docs).collect():
        n, *_, repeats = counts = plain(texts[row["doc_id"]])
        assert tuple(row)[1:6] == counts
        assert row["base_failed"] == (n < 20 or 100 * repeats > 30 * n)
        assert not (row["kept"] and row["base_failed"])
    assert quality.judged(docs.limit(0)).count() == 0


def test_verdicts_follow_the_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = quality.quality_job(spark, f"{data_dir}/sf0.1").where("NOT base_failed").join(labels, "doc_id").collect()
    good = [r["kept"] for r in rows if r["quality"]]
    bad = [r["kept"] for r in rows if not r["quality"]]
    assert sum(good) > 0.99 * len(good) and sum(bad) < 0.6 * len(bad)


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.01"


def test_training_beats_word_frequencies():
    """On a made-up language where each word follows from its neighbours."""
    number = np.tile(np.arange(40), 800)
    context = np.stack([np.roll(number, -k) for k in likelihood.OFFSETS])
    network = likelihood.WindowNetwork()
    seen = network.fresh_steps()
    for at in range(0, len(number), 500):
        network.train(context[:, at:at + 500], number[at:at + 500], seen)
    assert network.log_probabilities(context, number).mean() > -1.0 > -np.log(40)


def test_foreign_text_is_less_likely(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    model = likelihood.fit(docs.where("doc_id % 4 != 2"))
    unseen = [r for r in docs.where("doc_id % 4 = 2").collect() if len(r["text"].split()) > 100]
    pick = random.Random(2)
    rows = [(r["doc_id"], r["text"]) for r in unseen]
    rows += [(-1 - r["doc_id"], "".join(pick.choices("qxzjkvw ", k=2000))) for r in unseen]
    rows += [(10**6, None), (10**6 + 1, " ")]
    score = {r["doc_id"]: r for r in likelihood.scored(spark.createDataFrame(rows, "doc_id long, text string"), *model).collect()}
    lower = [score[r["doc_id"]]["perplexity"] < score[-1 - r["doc_id"]]["perplexity"] for r in unseen]
    assert sum(lower) > 0.9 * len(lower)
    assert score[10**6]["log_likelihood"] == 0 and score[10**6]["perplexity"] is None
    assert likelihood.scored(docs.limit(0), *likelihood.fit(docs.limit(0))).count() == 0


def _made_up(words, seed, size=80):
    return " ".join(random.Random(seed).choices(words, k=size))


def test_every_language_has_a_reference(spark):
    """Seventy made-up languages, each with its own words."""
    words = [[f"{a}{b}{c}" for c in "abcdefghijklmnopqrst"] for a in "abcdefg" for b in "klmnopqrst"]
    rows = [(100 * i + k, _made_up(own, 100 * i + k, 80 + i), f"l{i}") for i, own in enumerate(words) for k in range(10)]
    judged = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(judged) == 700 and all(r["kept"] and r["word_distance"] is not None for r in judged)


def test_a_rare_language_is_no_reference_for_itself(spark):
    """Made-up junk under the common language's tag, without a tag, and under tags of its own."""
    common = [f"{a}{b}" for a in "abcdef" for b in "ghijkl"]
    rows = [(i, _made_up(common, i), "en") for i in range(40)]
    rows += [(100 + i, _made_up(["#Q", "Z9%", "&&X"], i, 19) + " " + _made_up([f"X{k}#" for k in range(900)], i), tag)
             for i, tag in enumerate(["en", None, "zz", "zz", "yy"])]
    got = {r["doc_id"]: r for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i]["kept"] for i in range(40))
    assert not got[100]["kept"] and not got[101]["kept"]
    assert all(got[i]["word_distance"] is None for i in (102, 103, 104))  # only the base rules hold


def test_distances_equal_plain_loops(spark):
    """Made-up texts in one language, indented and with blank lines; shares are of words, not of spaces."""
    texts = ["   " + _made_up([f"w{k}" for k in range(70)], i, 60).replace(" ", "\n\n  ", 9) for i in range(12)]
    reference = Counter(w for t in texts for w in t.split())
    common = sorted(w for w, _ in reference.most_common(quality.COMMON))
    found = quality.references(spark.createDataFrame([(t, "x") for t in texts], "text string, lang string"))["x"]
    assert found[2].sum() == sum(reference.values()) and found[0].sum() == sum(map(len, texts))
    assert found[2][:-1].sum() == sum(reference[w] for w in common)
    p, q = np.array([3.0, 1, 0]), np.array([1.0, 1, 2])
    half = (p / 4 + q / 4) / 2
    bits = sum(a * math.log2(a / m) for a, m in zip(p / 4, half) if a) + sum(a * math.log2(a / m) for a, m in zip(q / 4, half) if a)
    assert quality.distances(p[None], q)[0] == pytest.approx(math.sqrt(bits / 2))


def test_both_distances_are_from_one_language(spark):
    """Made-up text with the words of one language and the capitals of another."""
    small, large = ([f"{a}{b}x" for a in part for b in "abcde"] for part in ("abcd", "KLMN"))
    large = [w.upper() for w in large]
    rows = [(i, _made_up(small, i), "s") for i in range(50)] + [(100 + i, _made_up(large, i), "l") for i in range(50)]
    rows += [(999, _made_up(small, 999).upper(), "s")]
    kept = {r["doc_id"]: r["kept"] for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(999) and all(kept.values())
