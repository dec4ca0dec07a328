"""Tests for the prefiltered inner and anti joins under each join strategy."""

import pytest

from cartlake.llm import joins
from cartlake.plans import shapes
from tests.support.tables import collect_multiset


@pytest.mark.parametrize(
    ("broadcast_rows", "filter_words"),
    [(1000, 1), (0, 1 << 20), (0, 20), (0, 4)],
    ids=["broadcast", "filter", "crowded filter", "too many for a filter"],
)
def test_prefiltered_joins_match_standard_joins(
    spark, monkeypatch, broadcast_rows, filter_words
):
    monkeypatch.setattr(shapes, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    docs = spark.range(9000).selectExpr(
        "id AS doc_id_bits", "nullif(id % 3000, 7) AS doc_id"
    )
    keys_df = spark.range(0, 4000, 7).selectExpr(
        "int(nullif(id, 14)) AS doc_id", "id AS label"
    )
    assert collect_multiset(
        joins.prefiltered_inner_join(docs, keys_df, "doc_id")
    ) == collect_multiset(docs.join(keys_df, "doc_id"))
    assert collect_multiset(
        joins.prefiltered_anti_join(docs, keys_df, "doc_id")
    ) == collect_multiset(docs.join(keys_df, "doc_id", "left_anti"))


def test_bloom_filter_prunes_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(shapes, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "_FILTER_WORDS", 250)
    docs = spark.range(50_000).selectExpr(
        "struct(nullif(id, 3) AS id, unhex(md5(string(id))) AS digest) AS document"
    )
    keys_df = docs.filter("document.id IS NULL OR document.id < 1000")
    assert (
        1000
        <= docs.join(
            *joins._build_bloom_filter(keys_df, "document"), "left_semi"
        ).count()
        < 2000
    )
    assert joins.prefiltered_anti_join(docs, keys_df, "document").count() == 49_000
