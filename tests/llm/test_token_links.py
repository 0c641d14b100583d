"""Links between two tokenizers against encoding every whole text and comparing all token ends."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from placelake.llm import token_links


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        return definition, file.read()


def expected_links(texts, definition, model):
    a = Tokenizer.from_str(definition)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=model)
    bytes_a, bytes_b = token_links._token_bytes_a(a), token_links._token_bytes_b(b)
    found = []
    for text in texts:
        sides = []
        for ids, table in ((a.encode(f" {text}", add_special_tokens=False).ids, bytes_a), (b.encode(text or ""), bytes_b)):
            ends = np.cumsum([len(table[i]) for i in ids]).tolist()
            sides.append((ids, ends, b"".join(table[i] for i in ids)))
        if not text or any(side[2] != f" {text}".encode() for side in sides):
            found.append((0, 0, [], [], ""))
            continue
        (ids_a, ends_a, _), (ids_b, ends_b, _) = sides
        token_b = dict(zip(ends_b, ids_b))
        links = [(i, token_b[end]) for i, end in zip(ids_a, ends_a) if end in token_b]
        groups, left = [], [list(zip(ends_a, ids_a))[::-1], list(zip(ends_b, ids_b))[::-1]]
        for end in sorted(set(ends_a) & set(ends_b)):
            group = [[], []]
            for side, taken in zip(left, group):
                while side and side[-1][0] <= end:
                    taken.append(str(side.pop()[1]))
            groups.append("|".join(map(",".join, group)))
        found.append((len(ids_a), len(ids_b), links, groups, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for _, _, links, _, _ in found for link in links)
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
             sum(counts[x] for x in links), digest) for n_a, n_b, links, groups, digest in found]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with all kinds of white space, scripts and special marks."""
    pick = random.Random(7)
    bits = ["the", "café", "don't", "x1", "漢字かな", "été", "🙂", "…", "“so”", "<s>", "<|endoftext|>", "<0x41>", "\x00",
            "antidisestablishment", "é", "¿que", "\x7f", "A", "12345", "--", "Ünïcödé", "’s", "'ll"]
    gaps = [" "] * 12 + ["\n"] * 3 + ["  ", "\n\n", " \n", "\n ", "\t", " ", "  ", "  ", "　 ", "\r\n",
                                      " ", "\x85 ", "", "\x1c ", "\x0b"]
    out = [None, "", " ", "\n", "  ", "a", " a ", "a ", "a▁b", "▁", "x▁ y", "a" * 3000, "é" * 3000, "\n" * 50,
           "a\n", "a ", "a  b", "　"]
    for _ in range(120):
        out.append("".join(pick.choice(bits) + pick.choice(gaps) for _ in range(pick.randrange(1, 80))))
    return out + out[20:25]


def test_equals_whole_encoding(spark, files, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    got = {r["doc_id"]: tuple(r)[1:8] for r in token_links.token_links(docs, *files).collect()}
    assert [got[i] for i in range(len(texts))] == expected_links(texts, *files)


def test_words_of_real_texts(spark, files, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = docs.orderBy("doc_id").collect()
    got = [tuple(r)[1:8] for r in token_links.token_links(docs, *files).orderBy("doc_id").collect()]
    assert got == expected_links([r["text"] for r in rows], *files)
    assert token_links.token_links(docs.limit(0), *files).count() == 0


def test_row_product_equals_matrices():
    numbers = np.random.default_rng(2)
    left, right = numbers.random((20, 30)) < 0.2, numbers.random((30, 25)) < 0.2
    rows = [token_links.Rows(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1]) for m in (left, right)]
    product = np.zeros((20, 25), int)
    i, j, values = token_links.row_product(*rows)
    product[i, j] = values
    assert (product == left.astype(int) @ right.astype(int)).all()
