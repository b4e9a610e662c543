"""Token ids, shards and packed sequences against the tokenizer libraries and exact round trips."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from corpus_rows import no_documents, odd_documents, odd_rows, words
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from propgraph.llm.byte_bpe import ByteBPE, encode_and_decode
from propgraph.llm.cutting_stock import plan_patterns
from propgraph.llm.jobs import SPLIT_PATTERN, tokenizer_file
from propgraph.llm.packing import pack_documents
from propgraph.llm.token_store import WaveletMatrix, find_token, read_token_shards, write_token_shards

WORD_BPE, BYTE_BPE = "word_bpe_49k.json", "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def byte_bpe():
    return ByteBPE(tokenizer_file(BYTE_BPE), SPLIT_PATTERN)


@pytest.fixture(scope="module")
def byte_reference():
    ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, tokenizer_file(BYTE_BPE).splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("abtheinSTUV' \n\t.!1é  \x1c日")), max_size=80), min_size=1, max_size=5))
def test_byte_bpe_equals_tiktoken(byte_bpe, byte_reference, texts):
    data = [t.encode() for t in texts]
    ids, at, first = byte_bpe.encode(data)
    start = at[first]
    assert [ids[a:b].tolist() for a, b in zip(start[:-1], start[1:], strict=True)] == [byte_reference.encode_ordinary(t) for t in texts]
    assert byte_bpe.decode(ids, at)[0].tobytes() == b"".join(data)


def test_byte_bpe_of_odd_documents(spark, byte_reference):
    rows = encode_and_decode(odd_documents(spark), tokenizer_file(BYTE_BPE), SPLIT_PATTERN).collect()
    expected = sorted((np.array(byte_reference.encode_ordinary(r[1] or ""), "<u4").tobytes(), (r[1] or "").encode()) for r in odd_rows())
    assert sorted((bytes(r["ids"]), bytes(r["decoded"])) for r in rows) == expected
    assert encode_and_decode(no_documents(spark), tokenizer_file(BYTE_BPE), SPLIT_PATTERN).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 70_000), max_size=300))
def test_wavelet_matrix(values):
    matrix = WaveletMatrix.build(np.array(values, np.uint32))
    assert matrix.all().tolist() == values
    assert matrix.access(np.arange(len(values))).tolist() == values
    for value in {*values[:5], 3}:
        assert sorted(matrix.find(value).tolist()) == [i for i, v in enumerate(values) if v == value]
        assert matrix.count(value, 0, len(values) // 2) == values[: len(values) // 2].count(value)


def test_shards_round_trip(spark, scratch, word_ids):
    path = scratch + "/shards"
    write_token_shards(odd_documents(spark), path, tokenizer_file(WORD_BPE), 2)
    rows = sorted(read_token_shards(spark, path).collect(), key=lambda r: r["start"])
    expected = [word_ids(r[1]) for r in sorted(odd_rows(), key=lambda r: -1 if r[0] is None else r[0])]
    assert [np.frombuffer(r["tokens"], "<u4").tolist() for r in rows] == expected
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    ends = find_token(spark, path, 2).groupBy("id").count().collect()
    assert sum(r["count"] for r in ends) == sum(ids.count(2) for ids in expected)
    write_token_shards(no_documents(spark), scratch + "/none", tokenizer_file(WORD_BPE), 2)
    assert read_token_shards(spark, scratch + "/none").count() == 0


def test_patterns_place_every_piece():
    draw = np.random.default_rng(2)
    for _ in range(20):
        demand = draw.integers(0, 50, 32) * (draw.random(32) < 0.4)
        plan = plan_patterns(demand)
        assert sum((p * n for p, n in plan), np.zeros(32, int)).tolist() == demand.tolist()
        assert all(p @ np.arange(1, 33) <= 32 for p, _ in plan)


def test_packing_places_every_token_once(spark, word_ids):
    docs = odd_documents(spark).unionByName(
        spark.createDataFrame([(100 + i, " ".join(words(i, 20 + 7 * i))) for i in range(120)], "doc_id long, text string"), allowMissingColumns=True
    )
    pieces = pack_documents(docs, tokenizer_file(WORD_BPE), 2, room=1024).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert p["length"] > 0 and len(p["tokens"]) == 4 * p["length"]
        by_doc.setdefault(p["id"], []).append((p["start"], np.frombuffer(p["tokens"], "<u4").tolist()))
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for i, text in docs.where("doc_id != 11").select("doc_id", "text").collect():
        assert sum((ids for _, ids in sorted(by_doc[i])), []) == word_ids(text)
    padding = 0
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        total = sum(n for _, n in places)
        assert total <= 1024
        padding += 0 if total & (total - 1) == 0 else 1024 - total
    assert padding == 0
    assert pack_documents(no_documents(spark), tokenizer_file(WORD_BPE), 2).count() == 0
