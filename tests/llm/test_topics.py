"""Test learned topics against ground-truth topics and a reference k-means implementation. All texts are synthetic."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame

from cartlake.llm import topics
from cartlake.llm.topics import ClusteringConfig, TopicModel
from cartlake.plans.lineage import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_text,
    table,
    make_vocabulary,
)

COMMON_WORDS = make_vocabulary(30, 400)
TOPIC_VOCABULARIES = [make_vocabulary(31 + topic, 200) for topic in range(5)]
TRUE_TOPICS = Random(30).choices(range(5), [8, 4, 2, 1, 1], k=800)


def make_topic_text(rng: Random, topic: int) -> str:
    return f"{make_text(rng, COMMON_WORDS, 90)} {make_text(rng, TOPIC_VOCABULARIES[topic], 40)}"


def with_terms(docs_df: DataFrame) -> DataFrame:
    return materialize(
        docs_df.select("doc_id", topics.extract_terms("text").alias("terms"))
    )


def collect_assigned_topics(docs_df: DataFrame, model: TopicModel) -> list[int | None]:
    rows = collect_by_id(topics.assign(docs_df, model))
    return [rows[doc_id]["topic"] for doc_id in sorted(rows)]


@pytest.fixture(scope="module")
def planted(spark) -> DataFrame:
    rng = Random(31)
    return with_terms(
        make_documents(spark, [make_topic_text(rng, topic) for topic in TRUE_TOPICS])
    )


@pytest.fixture(scope="module")
def model(planted) -> TopicModel:
    return topics.fit_topic_model(planted)


def test_clusters_are_pure_for_imbalanced_topics_and_unseen_texts(
    spark, planted, model, plan_of
):
    topic_pairs = set(zip(TRUE_TOPICS, collect_assigned_topics(planted, model)))
    assert sorted(topic for _, topic in topic_pairs) == list(
        range(len(model.centroids))
    )
    rng = Random(32)
    unseen_df = with_terms(
        make_documents(
            spark, [make_topic_text(rng, topic) for topic in TRUE_TOPICS[:100]]
        )
    )
    assert (
        set(zip(TRUE_TOPICS, collect_assigned_topics(unseen_df, model))) <= topic_pairs
    )
    plan = plan_of(topics.assign(planted, model))
    assert "Python" not in plan and "lambda" not in plan and plan.count("Exchange") == 1
    assert "partial_sum" in plan.partition("Exchange")[2]


def test_fit_matches_reference_spherical_k_means_regardless_of_partitioning(
    planted, model
):
    config = ClusteringConfig()
    doc_term_matrix = np.zeros((len(TRUE_TOPICS), config.terms))
    for doc_id, row in collect_by_id(planted).items():
        doc_term_matrix[doc_id, row["terms"]] = 1
    idf = np.log(
        (len(doc_term_matrix) + 1) / np.maximum(doc_term_matrix.sum(axis=0), 1)
    )
    vectors = doc_term_matrix * idf
    initial_centroids = np.array(
        topics.fit_topic_model(
            planted.repartition(7), replace(config, rounds=0)
        ).centroids
    )
    rows = collect_by_id(planted.withColumn("batch", topics.assign_batch("terms")))
    batch_ids = np.array([rows[doc_id]["batch"] for doc_id in sorted(rows)])
    assert np.bincount(batch_ids) / len(batch_ids) == pytest.approx(
        [1 / 7, 2 / 7, 4 / 7], abs=0.05
    )
    centroids = initial_centroids
    sums = (initial_centroids > 0) * idf
    for iteration in range(config.rounds):
        batch = vectors[batch_ids == iteration]
        np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    np.testing.assert_allclose(model.centroids, centroids)
    assert collect_assigned_topics(planted, model) == list(
        (vectors @ centroids.T).argmax(axis=1)
    )


def test_handles_edge_case_texts_long_texts_duplicates_and_empty_input(spark):
    texts = [
        "to be " * 200_000 + "Gardens",
        "gardens",
        "gardens",
        "harbours",
        *EDGE_CASE_TEXTS[:5],
    ]
    docs_df = with_terms(make_documents(spark, texts))
    model = topics.fit_topic_model(docs_df)
    actual = collect_assigned_topics(docs_df, model)
    assert (
        len(model.centroids) == 2
        and actual[0] == actual[1] == actual[2] == 1 - actual[3]
        and set(actual[4:]) == {None}
    )
    assert collect_assigned_topics(
        with_terms(make_documents(spark, ["unheard"])), model
    ) == [None]
    assert set(
        collect_assigned_topics(docs_df, topics.fit_topic_model(docs_df.limit(0)))
    ) == {None}


def test_breaks_ties_by_lowest_topic_id(spark):
    docs_df = table(
        spark, [(0, [0, 1]), (1, [1]), (2, None)], "doc_id long, terms array<int>"
    )
    assert collect_assigned_topics(
        docs_df, TopicModel([[1.0, 0.0], [0.0, 1.0]], [1.0, 1.0])
    ) == [0, 1, None]


@pytest.mark.parametrize("best", range(4))
def test_scores_do_not_overflow_for_document_with_every_term(spark, best):
    centroids = [
        [0.02] * 2500 if topic == best else [0.025] * 1600 + [0.0] * 900
        for topic in range(4)
    ]
    docs_df = spark.sql("SELECT 0 AS doc_id, sequence(0, 2499) AS terms")
    assert collect_assigned_topics(docs_df, TopicModel(centroids, [20.0] * 2500)) == [
        best
    ]


def test_weights_are_not_inlined_in_query_plan(spark, plan_of):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "array(int(id)) AS terms")
    assert (
        len(
            plan_of(
                topics.assign(docs_df, TopicModel([[0.011] * 8192] * 12, [2.0] * 8192))
            )
        )
        < 10_000
    )
