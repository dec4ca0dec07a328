"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import hashlib
import struct
from collections import Counter
from random import Random

import pytest
import tiktoken

from cartlake.llm import bpe, queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_text,
    table,
    make_vocabulary,
)
from tests.support.tables import collect_multiset, read_rows, collect_tuples


@pytest.fixture(scope="module")
def tokens() -> bpe.Vocabulary:
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def plain_encode(tokens):
    encoding = tiktoken.Encoding(
        "test", pat_str=tokens.pattern, mergeable_ranks=tokens.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize(
    "block_bytes", [bpe.BLOCK_BYTES, 1], ids=["one block per task", "many blocks"]
)
def test_token_ids_match_tiktoken_and_round_trip(
    spark, tokens, plain_encode, block_bytes
):
    rng = Random(19)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS)) + "\x1d\x1f᠎​﻿²½٣"
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 5001,
        " " * 3000,
        "ab" * 4000,
        make_text(rng, make_vocabulary(19), 400_000),
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3000)]
    actual = collect_by_id(
        bpe.decode(
            bpe.encode(make_documents(spark, texts), tokens, block_bytes=block_bytes),
            tokens,
        )
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["token_ids"] == plain_encode(text or "")
        assert actual[doc_id]["decoded"] == (text or "").encode()


def test_merges_each_distinct_word_once_per_corpus(spark, tokens, monkeypatch):
    merge_count = spark.sparkContext.accumulator(0)
    original_merge = bpe.merge_bytes

    def counting_merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
        merge_count.add(1)
        return original_merge(word, ranks)

    monkeypatch.setattr(bpe, "merge_bytes", counting_merge)
    rng = Random(20)
    words = sorted(set(make_vocabulary(20, 50)))
    docs = make_documents(
        spark, [" " + " ".join(rng.choices(words, k=30)) for _ in range(3000)]
    )
    assert len(bpe.encode(docs, tokens, block_bytes=1).toArrow()) == 3000
    assert merge_count.value == len(words)


def test_unknown_token_ids_decode_to_null(spark, tokens):
    token_id_lists = [
        None,
        [],
        [64, None],
        [-1],
        [len(tokens.ranks)],
        [tokens.ranks[b"\xff"], tokens.ranks[b"a"]],
    ]
    encoded_df = table(
        spark, list(enumerate(token_id_lists)), "n int, token_ids array<int>"
    )
    decoded_df = bpe.decode(encoded_df.selectExpr("*", "'stale' AS decoded"), tokens)
    assert [row[2] for row in sorted(collect_tuples(decoded_df))] == [
        None,
        b"",
        None,
        None,
        None,
        b"\xffa",
    ]


def test_handles_duplicates_column_conflicts_and_empty_input(
    spark, tokens, plain_encode
):
    docs = table(
        spark,
        [(None, "hi", "stale", 1, 2)] * 2,
        "id long, text string, token_ids string, block int, row int",
    )
    assert (
        collect_tuples(bpe.encode(docs, tokens))
        == [(None, 1, 2, plain_encode("hi"))] * 2
    )
    assert (
        collect_tuples(
            bpe.encode(table(spark, [(None,), ("",)], "text string"), tokens)
        )
        == [([],)] * 2
    )
    assert bpe.decode(bpe.encode(docs.limit(0), tokens), tokens).isEmpty()
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_sample_corpus_digests_match_reference(spark, sample_dir, plain_encode):
    def compute_digests(text: str) -> tuple:
        token_ids = plain_encode(text)
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    data_dir = sample_dir.with_name("sf0.1")
    expected = Counter(
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_rows(data_dir, "documents")
    )
    assert collect_multiset(queries.encode_and_decode(spark, data_dir)) == expected
