"""Tests for the pipeline on a small synthetic corpus seeded with low-quality, toxic and duplicate documents."""

from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

import corpus_pipeline
from cartlake.plans import shapes
from cartlake.plans.lineage import materialize
from tests.llm.texts import collect_by_id, make_text, table, make_vocabulary
from tests.support.tables import collect_multiset, collect_dicts

WORDS = make_vocabulary(21)
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = range(800)
JUNK = range(800, 860)
TOXIC = range(860, 920)
COPIES = range(920, 960)
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "score",
    "predicted",
    "toxic",
    "quality",
    "topic",
    "copies",
    "document",
    "n_tokens",
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> Path:
    rng = Random(21)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [make_text(rng, WORDS, 80) for _ in CLEAN]
    texts += [
        rng.choice(
            [None, "too short", "again " * 50, texts[doc_id - 800].replace(" ", "### ")]
        )
        for doc_id in JUNK
    ]
    texts += [
        f"{make_text(rng, WORDS, 40)} zorblat {make_text(rng, WORDS, 20)} grumpf {WORDS[doc_id]}"
        for doc_id in TOXIC
    ]
    texts += [texts[doc_id % 10] + rng.choice(["", " more"]) for doc_id in COPIES]
    rows = [
        (doc_id, text, "xx", rng.choice("aaaabc"), text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in range(len(texts))
        if doc_id % 5
    ]
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return corpus_dir


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def test_stages_filter_expected_documents_and_match_run_without_broadcasts(
    spark, corpus, set_conf, monkeypatch
):
    docs = add_conflicting_columns(
        spark.read.parquet(str(corpus / "documents.parquet"))
    )
    stage_outputs = []
    originals = collect_by_id(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(corpus)))
        stage_outputs.append(collect_by_id(docs))
        assert all(
            row == originals[doc_id] for doc_id, row in stage_outputs[-1].items()
        )
    assert [set(rows) for rows in stage_outputs[:3]] == [
        {*CLEAN, *TOXIC, *COPIES},
        {*CLEAN, *COPIES},
        {*CLEAN},
    ]
    source_counts = Counter(row["source"] for row in stage_outputs[3].values())
    assert source_counts == pytest.approx({"a": 200, "b": 100, "c": 100}, abs=35)

    monkeypatch.setattr(shapes, "BROADCAST_ROWS", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    encoded = collect_by_id(corpus_pipeline.run(spark, str(corpus)))
    assert encoded.keys() == stage_outputs[3].keys()
    for doc_id, row in encoded.items():
        assert (
            row["text_sha256"] == sha256(originals[doc_id]["text"].encode()).hexdigest()
        )
        assert row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) >= 80


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, name, stage):
    rng = Random(22)
    duplicate_row = (1, make_text(rng, WORDS, 50), None, None, None)
    long_row = (None, make_text(rng, WORDS, 100_000), "xx", "a", 0)
    docs = add_conflicting_columns(
        table(
            spark,
            [
                duplicate_row,
                duplicate_row,
                long_row,
                (None,) * 5,
                (2, "", "xx", "a", 0),
            ],
            DOCUMENT_SCHEMA,
        )
    )
    result = materialize(stage(spark, docs, str(corpus)))
    allowed_counts = {
        "quality_rules": {3},
        "near_duplicates": {3},
        "mixing": {2, 3},
    }.get(name, {5})
    assert result.count() in allowed_counts
    if stage is corpus_pipeline.encode_tokens:
        assert all(
            row["round_trip"] and row["row"] == "mine" for row in collect_dicts(result)
        )
    else:
        assert collect_multiset(result) <= collect_multiset(docs)
    assert stage(spark, docs.limit(0), str(corpus)).isEmpty()
