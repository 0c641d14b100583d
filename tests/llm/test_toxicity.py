"""Nearest examples against all cosines, and labels that were never learnt."""

import numpy as np
import pytest

from placelake.llm import toxicity


@pytest.fixture(scope="module")
def index():
    draw = np.random.default_rng(3)
    counts = draw.poisson(0.15, (700, 40))
    counts[:5] = 0
    counts[10:20] = counts[10]
    return toxicity.NearestExamples([f"t{i}" for i in range(40)], draw.random(40) + 1, np.arange(700),
                                    draw.random(700) < 0.3, counts, 0.1), counts


def test_nearest_equals_all_cosines(index):
    index, counts = index
    weights = np.log1p(counts) * index.idf
    norms = np.linalg.norm(weights, axis=1)
    draw = np.random.default_rng(4)
    for _ in range(200):
        places = np.unique(draw.integers(0, 40, draw.integers(1, 9)))
        times = draw.integers(1, 4, len(places))
        query = np.zeros(40)
        query[places] = np.log1p(times) * index.idf[places]
        cosines = weights @ query / np.maximum(norms * np.linalg.norm(query), 1e-12)
        best, near = index.nearest(places, times)
        expected = np.sort(cosines[cosines > 0])[::-1][:toxicity.NEIGHBOURS]
        assert np.allclose(near, expected, atol=1e-5)
        assert np.allclose(cosines[index.doc_ids[best]], near, atol=1e-5)


def test_held_out_documents(spark, data_dir):
    scored = toxicity.toxicity_job(spark, f"{data_dir}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = scored.join(labels, "doc_id").select("toxic", "predicted").collect()
    found = sum(r["predicted"] for r in rows if r["toxic"]) / sum(r["toxic"] for r in rows)
    alarms = sum(r["predicted"] for r in rows if not r["toxic"]) / sum(not r["toxic"] for r in rows)
    assert len(rows) > 500 and found > 0.85 and alarms < 0.05


def test_odd_rows(spark):
    """Made-up texts, some without words, labels or ids."""
    texts = [(i, "you foul wretch again" if i % 2 else "a calm sunny morning") for i in range(60)]
    docs = spark.createDataFrame([(*t, 1.5) for t in texts + [(60, None), (61, ""), (None, "foul")]],
                                 "doc_id long, text string, toxic double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(None, 1), (51, None), (999, 1)],
                                   "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        index = toxicity.fit(docs, known)
        rows = docs.select("doc_id", toxicity.toxicity("text", index).alias("t")).collect()
        assert len(rows) == 63 and all(0 <= r["t"]["score"] <= 1 for r in rows)
        assert all(not r["t"]["evidence"] for r in rows if r["doc_id"] in (60, 61))


def test_whole_and_rare_terms_count(spark):
    """Made-up texts: a rare insult, words that begin alike, and text without spaces."""
    names = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    calm = [f"a calm walk by the river is worth it says {name}" for name in names]
    foul = [f"a worthless person by the door says {name}" for name in names[4:]]
    foul += [f"only a blatherskite by the gate says {name}" for name in names[:4]]
    calm += [f"今天天气很好我们去公园{c}" for c in "山水花鸟"]
    foul += [f"今天天气很好你是笨蛋{c}" for c in "山水花鸟"]
    labels = [(i, int(i >= len(calm))) for i in range(len(calm) + len(foul))]
    asked = {"they met a blatherskite by the sea": True, "the worth of it": False, "worthless": True,
             "今天天气很好他是笨蛋": True, "今天天气很好去公园": False}
    rows = list(enumerate(calm + foul + list(asked)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = docs.where(docs.doc_id >= len(labels)).select("text", toxicity.toxicity("text", index)["score"].alias("score"))
    assert {r["text"]: r["score"] >= toxicity.THRESHOLD for r in scored.collect()} == asked
