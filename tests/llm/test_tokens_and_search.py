"""Byte-level BPE against the tiktoken library, and top-k search against all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from streamtally.llm import bpe, mtree

TEXTS = [
    "", " ", "a  b\r\n\n x", "don't I'LL 12³½", "漢字かな \U0001f600\U0001f3f3️‍\U0001f308", "x" * 20_000, "ab" * 3000 + " \x1c y",
    "Eauouon enpaeux leaux le ouè eauenaux. Elle un la.", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def codec():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.load_codec()


def test_ids_equal_tiktoken(codec):
    ranks = {token: rank for rank, token in enumerate(codec.tokens)}
    other = tiktoken.Encoding("other", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in TEXTS:
        ids = codec.encode(text)
        assert np.frombuffer(ids, dtype="<u4").tolist() == other.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


@pytest.mark.parametrize("n", [0, 1, 2, 5, 300])
def test_perfect_hash(n):
    keys = [str(i).encode() for i in range(n)]
    table = bpe.PerfectHash(keys)
    assert [table.get(k) for k in keys] == list(range(n))
    assert table.get(b"none") == -1


def test_round_trip_in_spark(spark, codec):
    rows = [(i, t, 1) for i, t in enumerate([*TEXTS, None, TEXTS[3]])]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    encoded = bpe.encode_texts(df, codec)
    got = {r.doc_id: bytes(r.decoded).decode() for r in bpe.decode_tokens(encoded, codec).collect()}
    assert got == {i: t or "" for i, t, _ in rows}


@pytest.mark.parametrize("tree_vectors", [40, 16_384])
def test_top_k_equals_all_pairs(spark, monkeypatch, tree_vectors):
    monkeypatch.setattr(mtree, "TREE_VECTORS", tree_vectors)
    monkeypatch.setattr(mtree, "PAGE_ENTRIES", 8)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(200, 6)).round(1)
    vectors[50:110] = vectors[50]  # many equal vectors, so many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (905, [1.0, None]), (910, [float("nan")] * 6), (915, [float("inf")] * 6), (920, []), (None, [1.0] * 6), rows[50]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in mtree.top_k(df, F.col("vec_id") % 5 == 0).collect()}
    whole = np.floor(256 * vectors.astype(np.float32).astype(float))
    want = {}
    for q in range(0, 200, 5):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(200), -scores)) if i != q][:5]
        want |= {(q, k): (i, int(scores[i])) for k, i in enumerate(best, start=1)}
    assert got == want
    assert mtree.top_k(df.limit(0), F.lit(True)).count() == 0
    assert mtree.top_k(df.where("vec_id = 3"), F.lit(True)).count() == 0
