"""Encoders against their public libraries, lengths and files against plain loops."""

import base64
import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from placelake.llm import byte_bpe, lengths, token_files
from placelake.session import run_folder

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.rank_file_at()


@pytest.fixture(scope="module")
def expected(ranks):
    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("expected", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


@pytest.fixture(scope="module")
def odd_texts():
    """Texts made up for these tests: spaces of all kinds, runs, scripts, nothing."""
    pick = random.Random(7)
    letters = "aab  \n\t'sSteé中日12!!-\x1c\x85  ́😀"
    drawn = ["".join(pick.choices(letters, k=pick.randrange(40))) for _ in range(400)]
    return [None, "", " ", "a", "ab" * 20_000, " " * 3_000, "<|endoftext|> it's", "the cat\n\n sat  on", *drawn]


def as_table(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_byte_bpe_equals_rank_merging(spark, ranks, expected, odd_texts):
    rows = {r["doc_id"]: r for r in byte_bpe.encoded_documents(as_table(spark, odd_texts), ranks).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        ids = expected.encode_ordinary(text or "")
        assert rows[i]["n_tokens"] == len(ids), repr(text)[:80]
        assert rows[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_full_memos_start_anew(monkeypatch, ranks, expected):
    monkeypatch.setattr(byte_bpe, "MEMO_WORDS", 3)
    monkeypatch.setattr(byte_bpe, "MEMO_PAIRS", 3)
    coder = byte_bpe.BytePairs(ranks)
    text = "some quite unusual words repeat, quite unusual words repeat some"
    assert np.frombuffer(coder.encode(text), np.int32).tolist() == expected.encode_ordinary(text)


def test_context_limits_equal_a_loop(spark, ranks, expected, monkeypatch):
    monkeypatch.setattr(lengths, "BLOCK", 4)
    texts = [None, "", *("word " * n for n in (1, 1, 2, 3, 7, 8, 30, 31))]
    sizes = [len(expected.encode_ordinary(t or "")) for t in texts]
    limits = lengths.context_limits(lengths.length_histogram(as_table(spark, texts), ranks)).cache()
    rows = {r["n_tokens"]: r for r in limits.collect()}
    assert set(rows) == set(sizes)
    for limit, row in rows.items():
        assert row["docs"] == sizes.count(limit)
        assert row["docs_longer"] == sum(s > limit for s in sizes)
        assert row["tokens_longer"] == sum(s for s in sizes if s > limit)
        assert row["truncated_total"] == sum(min(s, limit) for s in sizes)
        assert row["quantile"] == pytest.approx(sum(s <= limit for s in sizes) / len(sizes))
    for limit in (0, 5, 1000):
        assert lengths.truncated_total(limits, limit).first()[0] == sum(min(s, limit) for s in sizes)
    assert lengths.length_at_quantile(limits, 0.5).first()[0] == sorted(sizes)[4]
    assert lengths.context_limits(limits.where("false").select("n_tokens", "docs", "tokens")).count() == 0


def test_packed_integers_come_back():
    for values in ([], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1], list(range(0, 70_000, 13))):
        controls, data = token_files.pack(np.array(values, np.uint32))
        assert token_files.unpack(controls, data)[:len(values)].tolist() == values


def test_token_files_hold_the_tokenizers_ids(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    definition = token_files.tokenizer_at()
    plain = Tokenizer.from_str(definition)
    path = run_folder(spark, "token-files")
    token_files.write_token_files(as_table(spark, odd_texts).repartition(5), path, definition)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    assert len(rows) == len(odd_texts)
    for row, (i, text) in zip(rows, enumerate(odd_texts)):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), repr(text)[:80]
        start += len(ids)


def test_token_files_of_an_empty_table(spark):
    path = run_folder(spark, "token-files")
    token_files.write_token_files(as_table(spark, []), path, token_files.tokenizer_at())
    assert token_files.read_token_files(spark, path).count() == 0


def test_encoding_and_decoding_share_a_worker(spark, ranks):
    texts = ["some made up text", None, ""] * 400
    both = byte_bpe.encoded_documents(as_table(spark, texts).coalesce(1), ranks)
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    rows = both.collect()
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    assert all(r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest() for r in rows)
