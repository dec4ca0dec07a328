"""Tests for raking against reference iterative proportional fitting (IPF), and for sampling against its targets."""

from collections import Counter
from functools import partial
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartlake.llm import mixing, queries
from cartlake.llm.mixing import Mixture, TemperatureTarget
from cartlake.plans import shapes
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, table
from tests.support.tables import (
    collect_multiset,
    collect_dicts,
    read_rows,
    collect_tuples,
)

DOCUMENT_SCHEMA = "doc_id long, source string, n_tokens long"


def test_weights_match_reference_ipf(spark):
    tokens = np.random.default_rng(18).integers(1, 1000, (3, 2, 4)) * (
        np.arange(24).reshape(3, 2, 4) != 5
    )
    rows = [
        (*cell, int(tokens[cell])) for cell in product(range(3), range(2), range(4))
    ]
    target_weights = [np.array([1, 1, 2]), np.ones(2), tokens.sum(axis=(0, 1)) ** 0.5]
    fitted = tokens.astype(float)
    for axis in [0, 1, 2] * 200:
        other_axes = tuple({0, 1, 2} - {axis})
        target_marginal = (
            target_weights[axis] / target_weights[axis].sum() * 0.1 * tokens.sum()
        )
        fitted *= np.expand_dims(
            target_marginal / fitted.sum(axis=other_axes), other_axes
        )
    targets = {
        "source": {0: 1, 1: 1, 2: 2, 99: 5},
        "lang": TemperatureTarget(0),
        "topic": TemperatureTarget(0.5),
    }
    docs = table(spark, rows, "source int, lang int, topic int, n_tokens long")
    cells = mixing.rake(docs, Mixture(targets, token_share=0.1, tolerance=1e-8))
    actual = {
        tuple(row["cell"].values()): row["probability"] for row in collect_dicts(cells)
    }
    assert actual == pytest.approx(
        {row[:3]: fitted[row[:3]] / row[3] for row in rows if row[3]}
    )
    assert all(
        row["expected_tokens"] == pytest.approx(row["goal_tokens"])
        for row in collect_dicts(mixing.compute_marginals(cells))
    )


def test_converges_faster_than_standard_ipf_on_correlated_dimensions(spark):
    tokens = np.array([[6000, 60], [60, 6000]])
    lang_targets, topic_targets = (
        np.array(shares) * 0.1 * tokens.sum() for shares in ([0.5, 0.5], [0.51, 0.49])
    )
    fitted, relative_errors = tokens.astype(float), []
    for _ in range(2000):
        fitted *= (lang_targets / fitted.sum(axis=1))[:, None]
        fitted *= topic_targets / fitted.sum(axis=0)
        relative_errors.append(np.abs(fitted.sum(axis=1) / lang_targets - 1).max())
    mixture = Mixture({"lang": {0: 1, 1: 1}, "topic": {0: 51, 1: 49}}, token_share=0.1)
    assert relative_errors[mixture.max_sweeps] > mixture.tolerance

    rows = [(*cell, int(count)) for cell, count in np.ndenumerate(tokens)]
    cells = collect_dicts(
        mixing.rake(table(spark, rows, "lang int, topic int, n_tokens long"), mixture)
    )
    assert all(row["on_target"] for row in cells)
    actual = {
        tuple(row["cell"].values()): row["probability"] * row["tokens"] for row in cells
    }
    assert actual == pytest.approx(
        dict(np.ndenumerate(fitted)), abs=mixture.tolerance * lang_targets[0]
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["few values", "many values"])
def test_distributed_raking_matches_single_task_without_window_functions(
    spark, monkeypatch, broadcast_rows
):
    def compute_probabilities() -> dict:
        return {
            (row["cell"]["source"], row["cell"]["lang"]): row["probability"]
            for row in collect_dicts(rake())
        }

    docs = spark.range(900).selectExpr(
        "nullif(id % 200, 0) AS source",
        "IF(id % 7 < 5, NULL, 'de') AS lang",
        "id AS n_tokens",
    )
    rake = partial(
        mixing.rake,
        docs,
        Mixture(
            {"source": TemperatureTarget(0.5), "lang": {None: 2, "de": 1}}, max_sweeps=2
        ),
    )
    single_task_result = compute_probabilities()
    monkeypatch.setattr(shapes, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 100)
    monkeypatch.delattr(mixing, "Window")
    assert len(single_task_result) > 300 and compute_probabilities() == pytest.approx(
        single_task_result
    )


def test_plan_size_does_not_grow_with_sweeps(spark, monkeypatch, plan_of):
    def count_plan_lines(sweeps: int) -> int:
        plans.clear()
        mixing.rake(
            docs, Mixture({"source": {"small": 1, "large": 1}}, max_sweeps=sweeps)
        )
        return sum(len(plan.splitlines()) for plan in plans)

    docs = table(spark, [(1, "small", 10), (2, "large", 990)], DOCUMENT_SCHEMA)
    plans = []
    original_materialize = mixing.materialize_counting
    monkeypatch.setattr(
        mixing,
        "materialize_counting",
        lambda *args: plans.append(plan_of(args[0])) or original_materialize(*args),
    )
    assert count_plan_lines(20) == count_plan_lines(2)


def test_over_relaxation_matches_between_single_task_and_distributed_raking(
    spark, monkeypatch
):
    def compute_probabilities() -> dict:
        return {
            tuple(row["cell"].values()): row["probability"]
            for row in collect_dicts(mixing.rake(docs, mixture))
        }

    docs = table(
        spark,
        [(0, 0, 6000), (0, 1, 60), (1, 0, 60), (1, 1, 6000)],
        "lang int, topic int, n_tokens long",
    )
    mixture = Mixture(
        {"lang": {0: 1, 1: 1}, "topic": {0: 51, 1: 49}}, token_share=0.1, max_sweeps=7
    )
    single_task_result = compute_probabilities()
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 0)
    assert compute_probabilities() == pytest.approx(single_task_result, rel=1e-12)


def test_sampling_meets_targets_under_skew_and_is_deterministic_per_seed(spark):
    docs = spark.range(90_000).selectExpr(
        "id AS doc_id",
        "IF(id % 10 < 8, 'hot', NULL) AS source",
        "IF(id % 5 = 0, 'b', 'a') AS lang",
        "id % 7 AS n_tokens",
    )
    mixture = Mixture(
        {"source": {"hot": 0.5, None: 0.5}, "lang": {"a": 0.7, "b": 0.3}},
        token_share=1,
        max_epochs=3,
    )
    cells = mixing.rake(docs, mixture)
    sampled_df = mixing.explode_copies(mixing.sample_documents(docs, cells))
    for dimension, target in mixture.targets.items():
        assert dict(
            collect_tuples(
                sampled_df.groupBy(dimension).agg(F.sum("n_tokens") / 270_000)
            )
        ) == pytest.approx(target, abs=0.01)
    assert collect_multiset(sampled_df) == collect_multiset(
        mixing.explode_copies(mixing.sample_documents(docs.repartition(5), cells))
    )
    assert collect_multiset(sampled_df) != collect_multiset(
        mixing.explode_copies(mixing.sample_documents(docs, cells, seed=1))
    )


def test_reports_infeasible_target_without_oversampling(spark, caplog):
    docs = table(spark, [(1, "small", 10), (2, "large", 990)], DOCUMENT_SCHEMA)
    cells = mixing.rake(
        docs, Mixture({"source": {"small": 1, "large": 1}}, max_sweeps=3)
    )
    assert "off target" in caplog.text
    assert dict(
        collect_tuples(
            mixing.sample_documents(docs, cells).select("source", "on_target")
        )
    ) == {"small": False, "large": True}
    assert sorted(collect_tuples(mixing.compute_marginals(cells))) == [
        ("source", "large", 990, pytest.approx(250), pytest.approx(250)),
        ("source", "small", 10, pytest.approx(250), 10),
    ]


def test_temperature_target_is_capped_by_available_tokens(spark, caplog):
    docs = table(
        spark, [(1, "tiny", 8), (2, "small", 240), (3, "large", 752)], DOCUMENT_SCHEMA
    )
    cells = mixing.rake(docs, Mixture({"source": TemperatureTarget(0)}))
    tokens_by_source = dict(
        collect_tuples(
            mixing.compute_marginals(cells).select("value", "expected_tokens")
        )
    )
    assert (
        tokens_by_source == pytest.approx({"tiny": 6, "small": 180, "large": 314})
        and "off target" not in caplog.text
    )


def test_handles_edge_cases_column_conflicts_and_empty_input(spark):
    rows = [
        (None, "a", 5),
        (None, "a", 5),
        (2, "a", 0),
        (3, "a", None),
        (4, "a", -1),
        (5, "unlisted", 10),
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit("mine") for name in ("cell", "weight", "copies")}
    )
    mixture = Mixture({"source": {"a": 1}})
    sampled_df = mixing.sample_documents(docs, mixing.rake(docs, mixture)).select(
        "doc_id", "cell", "weight", "probability", "copies"
    )
    assert collect_multiset(sampled_df) == Counter(
        (doc_id, "mine", "mine", float(doc_id is None), int(doc_id is None))
        for doc_id, *_ in rows
    )
    assert mixing.sample_documents(
        docs.limit(0), mixing.rake(docs.limit(0), mixture)
    ).isEmpty()


def test_word_count_does_not_truncate_long_texts(spark):
    docs = make_documents(
        spark, ["to be " * 200_000 + "Gardens", "gardens", *EDGE_CASE_TEXTS[:5]]
    ).orderBy("doc_id")
    assert [
        count for (count,) in collect_tuples(docs.select(mixing.word_count("text")))
    ] == [400_001, 1, 0, 0, 0, 1, 4]


def test_word_count_matches_ascii_whitespace_split(spark):
    rng = np.random.default_rng(21)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS))
    texts = EDGE_CASE_TEXTS + [
        "".join(alphabet[i] for i in rng.integers(len(alphabet), size=n % 30))
        for n in range(600)
    ]
    counts = make_documents(spark, texts).select("doc_id", mixing.word_count("text"))
    assert dict(collect_tuples(counts)) == {
        doc_id: len((text or "").encode().split()) for doc_id, text in enumerate(texts)
    }


def test_nested_temperature_target_applies_within_each_language(spark):
    rows = [
        ("en", 0, 8100),
        ("en", 1, 3600),
        ("en", None, 4),
        (None, 2, 900),
        (None, None, 900),
    ]
    docs = table(spark, rows, "lang string, topic int, n_tokens long")
    lang_targets = {"en": 11_704, None: 1800}
    independent_cells = mixing.rake(
        docs,
        Mixture({"lang": lang_targets, "topic": TemperatureTarget(0.5)}, max_sweeps=5),
    )
    assert not all(row["on_target"] for row in collect_dicts(independent_cells))

    cells = mixing.rake(
        docs,
        Mixture({"lang": lang_targets, "topic": TemperatureTarget(0.5, within="lang")}),
    )
    assert all(row["on_target"] for row in collect_dicts(cells))
    topic_targets = dict(
        collect_tuples(
            mixing.compute_marginals(cells)
            .filter("dimension = 'topic'")
            .select("value", "goal_tokens")
        )
    )
    # English gets 5,852 tokens, split 90 : 60 : 2 across its topics. The last topic is capped at 3 tokens,
    # and its excess of 74 is redistributed to the other two in the ratio 2,610 : 390.
    assert topic_targets == pytest.approx(
        {"0": 3465 + 74 * 0.87, "1": 2310 + 74 * 0.13, "2": 450, None: 3 + 450}
    )
    with pytest.raises(ValueError, match="must come before"):
        Mixture({"topic": TemperatureTarget(0.5, within="lang"), "lang": lang_targets})


def test_sample_corpus_is_downsampled_by_half_and_balanced(spark, sample_dir):
    sampled_rows = collect_dicts(queries.mix_sources(spark, sample_dir))
    tokens_by_lang = Counter()
    expected_tokens = Counter()
    assert len(sampled_rows) == len(read_rows(sample_dir, "documents")) and {
        row["copies"] for row in sampled_rows
    } == {0, 1}
    for row in sampled_rows:
        tokens_by_lang[row["lang"]] += row["n_tokens"]
        expected_tokens[row["lang"]] += row["n_tokens"] * row["probability"]
    scale = (
        tokens_by_lang.total()
        / 2
        / sum(count**0.7 for count in tokens_by_lang.values())
    )
    assert expected_tokens == pytest.approx(
        {lang: count**0.7 * scale for lang, count in tokens_by_lang.items()}, rel=0.01
    )
    assert all(row["on_target"] for row in sampled_rows)
