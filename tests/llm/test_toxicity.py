"""Test the language models against their formulas and toxicity scores on held-out texts. The insults are synthetic."""

import math
import pickle
from collections import Counter
from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark import SparkContext

from cartlake.llm import queries, toxicity
from cartlake.llm.corpus import is_held_out
from cartlake.llm.kneser_ney import (
    BigramModels,
    BigramTables,
    compute_log_probabilities,
)
from cartlake.plans import lineage
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_text,
    table,
    make_vocabulary,
)
from tests.support.tables import read_rows, collect_tuples

WORDS = make_vocabulary(14, 300)
INSULTS = [
    "zorblat",
    "grumpf",
    *(f"snarkle{suffix}" for suffix in make_vocabulary(15, 8)),
]
EXAMPLE_SCHEMA = "text string, toxic int"


def make_toxic_text(rng: Random, length: int, insults: list[str] = INSULTS) -> str:
    words = rng.choices(WORDS, k=length) + rng.choices(insults, k=max(2, length // 20))
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = Random(14)
    return [(make_toxic_text(rng, 60), 1) for _ in range(40)] + [
        (make_text(rng, WORDS, 60, 60), 0) for _ in range(300)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return toxicity.fit(
        table(spark, [*examples, examples[0], ("zorblat", None)], EXAMPLE_SCHEMA)
    )


def extract_trigrams(text: str) -> list[tuple]:
    subwords = (
        subword
        for word in text.split()
        for subword in (word[:5], f"-{word[5:]}")
        if subword != "-"
    )
    tokens = ["$", "$", *subwords, "$"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_log_likelihoods(text: str, examples: list[tuple]) -> list[float]:
    """Return the mean non-toxic and toxic log-likelihoods, computed directly from n-gram counts of the examples."""
    trigrams = [
        {
            trigram
            for doc, doc_label in examples
            if doc_label == label
            for trigram in extract_trigrams(doc)
        }
        for label in (0, 1)
    ]
    bigram_counts = [
        Counter(trigram[1:] for trigram in class_trigrams)
        for class_trigrams in trigrams
    ]
    unigram_counts = [Counter(token for _, token in counts) for counts in bigram_counts]

    def interpolate(
        counts: list[Counter],
        label: int,
        token: str,
        backoff_prob: float,
        discounts: tuple,
    ) -> float:
        discount, shared_discount, min_class_fraction = discounts
        class_counts = [
            Counter(
                {
                    w: max(
                        n - discount - 2 * scale * counts[1 - c][w],
                        min_class_fraction * n,
                    )
                    for w, n in counts[c].items()
                }
            )
            for c in (0, 1)
            for scale in [unigram_counts[c].total() / unigram_counts[1 - c].total()]
        ]
        shared_counts = counts[0] + counts[1] - class_counts[0] - class_counts[1]
        discounted_shared = shared_counts - Counter(
            dict.fromkeys(shared_counts, shared_discount)
        )
        for discounted, total in (
            (discounted_shared, shared_counts.total() or 1),
            (class_counts[label], counts[label].total() or 1),
        ):
            backoff_prob = (
                discounted[token] / total
                + (1 - discounted.total() / total) * backoff_prob
            )
        return backoff_prob

    def bigram_probability(label: int, previous: str, token: str) -> float:
        unigram_prob = interpolate(
            unigram_counts,
            label,
            token,
            1 / (len(unigram_counts[0] + unigram_counts[1]) + 1),
            (2, 0.75, 0.03),
        )
        successor_counts = [
            Counter({w: n for (v, w), n in counts.items() if v == previous})
            for counts in bigram_counts
        ]
        return interpolate(successor_counts, label, token, unigram_prob, (3, 3, 0))

    word_probs = []
    for _, previous, token in extract_trigrams(text):
        stem_probs = word_probs.pop() if token.startswith("-") else (1, 1)
        word_probs.append(
            [
                stem_probs[label] * bigram_probability(label, previous, token)
                for label in (0, 1)
            ]
        )
    return [
        mean(
            math.log((1 - weight) * p_clean + weight * p_toxic)
            for p_clean, p_toxic in word_probs
        )
        for weight in (0.01, 0.03)
    ]


def test_log_likelihoods_match_reference(spark, examples, model):
    texts = [
        "",
        "zorblat zorblat grumpf",
        "snarklenew unseen",
        examples[0][0],
        examples[-1][0],
    ]
    for row in collect_by_id(
        toxicity.score(make_documents(spark, texts), model)
    ).values():
        actual = [row[f"{name}_log_likelihood"] for name in toxicity.CLASSES]
        assert actual == pytest.approx(reference_log_likelihoods(row["text"], examples))


def test_probabilities_sum_to_one_over_training_vocabulary(examples, model):
    vocab_size = (
        len({token for text, _ in examples for *_, token in extract_trigrams(text)}) + 1
    )
    probs = np.exp(
        compute_log_probabilities(
            model.bigrams, *np.divmod(np.arange(vocab_size**2), vocab_size)
        ).astype(float)
    )
    assert len(model.bigrams.tokens) == vocab_size - 1 and len(model.bigrams.keys) > 100
    assert probs.reshape(vocab_size, vocab_size, 2).sum(axis=1) == pytest.approx(
        np.ones((vocab_size, 2))
    )


def test_vocabulary_covers_majority_and_minority_classes(spark):
    rows = [(f"{number} " * 300, 0) for number in range(100, 400)] + [
        ("rare", 1),
        ("rarer", 1),
    ]
    model = toxicity.fit(table(spark, rows, EXAMPLE_SCHEMA))
    assert len(model.bigrams.tokens) == 1 + 300 + 2


def test_fit_uses_every_document_in_large_corpus(spark):
    train_df = spark.range(1000, 1300).selectExpr(
        "concat(id, repeat(' ', 100000)) AS text", "int(id % 3 = 0) AS toxic"
    )
    assert len(toxicity.fit(train_df).bigrams.tokens) == 1 + 300


def test_join_based_scores_match_broadcast_scores(spark, examples, model, monkeypatch):
    monkeypatch.setattr(toxicity, "_BROADCAST_COUNTS", 0)
    join_model = toxicity.fit(table(spark, examples, EXAMPLE_SCHEMA))
    assert isinstance(join_model.bigrams, BigramTables)
    docs_df = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "snarklenew unseen",
            examples[0][0],
            examples[0][0],
            examples[-1][0],
        ],
    )
    expected, actual = (
        collect_by_id(toxicity.score(docs_df, m).drop("text"))
        for m in (model, join_model)
    )
    assert actual == {
        doc_id: pytest.approx(row, rel=1e-4, abs=1e-6)
        for doc_id, row in expected.items()
    }


def test_large_models_are_not_collected_or_broadcast(spark, monkeypatch):
    monkeypatch.setattr(
        SparkContext, "broadcast", lambda *_: pytest.fail("A model was broadcast.")
    )
    text_expr = "array_join(sequence(1000 * id, 1000 * id + 999), ' ') AS text"
    train_df = spark.range(60).selectExpr(text_expr, "int(id % 3 = 0) AS toxic")
    large_model = toxicity.fit(train_df)
    assert len(pickle.dumps(large_model)) < 10_000
    assert (
        toxicity.score(train_df, large_model).filter("score BETWEEN 0 AND 1").count()
        == 60
    )


@pytest.mark.parametrize(
    "root",
    ["file://{}", "viewfs://models/shared"],
    ids=["files", "only Spark reads it"],
)
def test_stored_model_scores_match_in_memory_scores(
    spark, examples, model, monkeypatch, set_conf, tmp_path, root
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        lineage, "shared_folder", lambda _: f"{root.format(tmp_path)}/with space"
    )
    monkeypatch.setattr(toxicity, "_COLLECTED_COUNTS", 0)
    stored_model = toxicity.fit(table(spark, examples, EXAMPLE_SCHEMA))
    assert isinstance(stored_model.bigrams, BigramModels) == root.startswith("viewfs")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    docs_df = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "snarklenew unseen",
            examples[0][0],
            examples[0][0],
            examples[-1][0],
        ],
    )
    expected, actual = (
        collect_by_id(toxicity.score(docs_df.coalesce(1), m).drop("text"))
        for m in (model, stored_model)
    )
    assert actual == {
        doc_id: pytest.approx(row, rel=1e-9) for doc_id, row in expected.items()
    }


def test_classifies_unseen_texts_of_any_length(spark, model):
    rng = Random(16)
    toxic_texts = [
        make_toxic_text(rng, 8),
        make_toxic_text(rng, 60, ["SNARKLEnew!"]),
        "zorblat " * 50,
    ]
    toxic_texts.append(
        f"{make_text(rng, WORDS, 200_000)} {make_text(rng, INSULTS, 12_000)}"
    )
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng, WORDS, length) for length in (3, 60, 200_000)),
    ]
    actual = collect_by_id(
        toxicity.score(make_documents(spark, toxic_texts + clean_texts), model)
    )
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id]["predicted"]] == list(
        range(len(toxic_texts))
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in actual.values()
    )


def test_single_occurrence_shifts_log_ratio_and_duplicates_add_no_weight(
    spark, examples
):
    rare_examples = [
        ("the quiet glade", 0),
        *((f"the sour fen lies {'x' * length}", 1) for length in range(1, 6)),
    ]
    model = toxicity.fit(
        table(spark, [*examples, *rare_examples, ("the rank bog", 1)], EXAMPLE_SCHEMA)
    )
    scored_df = toxicity.score(
        make_documents(spark, ["? quiet ?", "? novel ?", "? rank ?", "? sour ?"]), model
    )
    clean, unseen, toxic_once, toxic_repeated = (
        ratio
        for (ratio,) in collect_tuples(scored_df.orderBy("doc_id").select("log_ratio"))
    )
    assert clean < unseen < toxic_once == toxic_repeated


def test_text_in_unknown_language_is_not_toxic(spark, model):
    foreign_text = make_text(Random(1), make_vocabulary(1, letters="αβγδεζηθ"), 500)
    [(predicted, ratio)] = collect_tuples(
        toxicity.score(make_documents(spark, [foreign_text]), model).select(
            "predicted", "log_ratio"
        )
    )
    assert predicted == 0 and ratio == pytest.approx(0, abs=0.01)


@pytest.mark.parametrize(
    "rows",
    [[], [(None, 0), ("fine", 0)], [("zorblat", 1)]],
    ids=["none", "ordinary", "toxic"],
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows):
    scored_df = toxicity.score(
        make_documents(spark, ["zorblat", None]),
        toxicity.fit(table(spark, rows, EXAMPLE_SCHEMA)),
    )
    assert collect_tuples(scored_df.select("score", "predicted")) == [(0.0, 0)] * 2


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark, model):
    docs_df = table(
        spark,
        [("zorblat grumpf", "stale", 0, 3)] * 2,
        "text string, predicted string, toxic int, row int",
    )
    assert (
        collect_tuples(
            toxicity.score(docs_df, model).select("predicted", "toxic", "row")
        )
        == [(1, 0, 3)] * 2
    )
    assert toxicity.score(docs_df.limit(0), model).isEmpty()


def test_held_out_labels_are_excluded_from_training(spark, examples, tmp_path):
    docs_df = table(
        spark,
        [(doc_id, *example) for doc_id, example in enumerate(examples)],
        f"doc_id long, {EXAMPLE_SCHEMA}",
    )
    docs_df.filter(is_held_out() | (docs_df.toxic == 0)).drop("text").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert queries.train_toxicity_model(docs_df, tmp_path).intercept == -math.inf


def test_recall_and_specificity_on_held_out_sample_documents(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.1")
    actual = collect_by_id(queries.score_toxicity(spark, data_dir))
    labels = [
        row
        for row in read_rows(data_dir, "labels")
        if actual[row["doc_id"]]["held_out"]
    ]
    confusion = Counter(
        (row["toxic"], actual[row["doc_id"]]["predicted"]) for row in labels
    )
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[0, 0] > 99 * confusion[0, 1]
    )
