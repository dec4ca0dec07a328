"""Test quality metrics against pure Python, binomial bounds against exact fractions, and the risk guarantee on held-out data."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit

from cartlake.llm import quality, queries
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_text,
    table,
    make_vocabulary,
)
from tests.support.tables import collect_dicts, read_rows, collect_tuples

WORDS = make_vocabulary(9)
EXAMPLE_SCHEMA = "lang string, quality int, text string"
BASELINE_COLUMNS = (*quality.METRIC_COLUMNS[:5], "base_failed")


def reference_baseline(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    metrics = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *metrics,
        repeated_words,
        len(words) < 20 or 100 * repeated_words > 30 * len(words),
    )


def make_text_with_symbols(rng: Random, num_symbols: int) -> str:
    return f"{make_text(rng, WORDS, 30)} {'#' * num_symbols}"


@pytest.fixture(scope="module")
def no_cutoffs(spark):
    return quality.calibrate(table(spark, [], EXAMPLE_SCHEMA))


def test_metrics_match_reference(spark, no_cutoffs):
    rng, phrase = Random(10), " ".join(WORDS[:15])
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "#*$%&|<> !",
        *(" ".join(WORDS[:count]) for count in (19, 20)),
    ]
    texts += [
        f"{phrase} {' '.join(WORDS[20 : 20 + filler_count])} {phrase}"
        for filler_count in (69, 70)
    ]
    texts += [make_text(rng, ["a", "b"], length, 3) for length in range(5, 80)] + [
        make_text(rng, WORDS[:9], 200_000)
    ]
    docs_df = table(
        spark,
        [(*row, None) for row in enumerate(texts)],
        f"{DOCUMENT_SCHEMA}, lang int",
    )
    actual = collect_by_id(quality.apply_quality_rules(docs_df, no_cutoffs))
    for doc_id, text in enumerate(texts):
        assert tuple(
            actual[doc_id][name] for name in BASELINE_COLUMNS
        ) == reference_baseline(text)
        assert actual[doc_id]["kept"] != actual[doc_id]["base_failed"]


def reference_allowed_count(n: int, p: Fraction, alpha: Fraction) -> int:
    pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(int(n * p) + 1))
    return sum(cdf <= alpha for cdf in accumulate(pmf)) - 1


@pytest.mark.parametrize(("rate", "level"), [("0.01", "0.0025"), ("0.3", "0.05")])
def test_binomial_bound_is_exact(spark, rate, level):
    trials = [0, 1, 8, 9, 50, 596, 597, 1000, 2500]
    max_failures = quality.max_allowed_failures(
        col("n"), lit(float(rate)), float(level)
    )
    result_df = table(spark, [(n,) for n in trials], "n long").select("n", max_failures)
    assert dict(collect_tuples(result_df)) == {
        n: reference_allowed_count(n, Fraction(rate), Fraction(level)) for n in trials
    }


def test_cutoffs_and_filter_results_match_exhaustive_search(spark):
    rng = Random(13)
    rules = {"symbols": quality.default_rules()["symbols"]}
    specs = [("a", 1, 0, 30), ("a", 0, 15, 60), (None, 1, 0, 50), (None, 0, 45, 90)]
    examples = [
        (lang, label, make_text_with_symbols(rng, rng.randint(*bounds)))
        for lang, label, *bounds in specs * 250
    ]
    scores = [
        Fraction(metrics[2], metrics[1])
        for metrics in (reference_baseline(text) for *_, text in examples)
    ]

    def count_rejected(lang: str | None, label: int, step: int) -> int:
        return sum(
            row[:2] == (lang, label) and 1000 * score > step
            for row, score in zip(examples, scores)
        )

    max_failures = reference_allowed_count(250, Fraction(1, 5), Fraction(1, 40))
    best_steps = {}
    for lang in ("a", None):
        valid_steps = (
            step
            for step in range(1000)
            if count_rejected(lang, 1, step) <= max_failures
        )
        best_steps[lang] = max(
            valid_steps,
            key=lambda step: (
                count_rejected(lang, 0, step) - count_rejected(lang, 1, step),
                step,
            ),
        )
    docs_df = table(spark, examples, EXAMPLE_SCHEMA)
    cutoffs_df = quality.calibrate(docs_df, risk=0.2, rules=rules)
    assert dict(collect_tuples(cutoffs_df.select("stratum", "cutoff"))) == {
        lang: step / 1000 for lang, step in best_steps.items()
    }
    result_df = quality.apply_quality_rules(docs_df, cutoffs_df, rules=rules).select(
        "text", "kept"
    )
    assert set(collect_tuples(result_df)) == {
        (row[2], 1000 * score <= best_steps[row[0]])
        for row, score in zip(examples, scores)
    }


def test_cutoffs_bound_risk_per_stratum_when_min_error_cutoff_would_exceed_it(spark):
    def make_good_rows(lang: str | None, count: int) -> list[tuple]:
        return [
            (lang, 1, make_text_with_symbols(rng, rng.randint(0, max_symbols[lang])))
            for _ in range(count)
        ]

    rng = Random(11)
    max_symbols = {"plain": 30, None: 90, "rare": 30}
    # Bad texts are the majority and overlap the upper half of the good scores, so minimizing errors would reject half the good texts.
    bad_rows = [
        (lang, 0, make_text_with_symbols(rng, rng.randint(n // 2, 2 * n)))
        for lang, n in max_symbols.items()
        for _ in range(3000)
    ]
    examples = [
        *make_good_rows("plain", 1200),
        *make_good_rows(None, 1200),
        *make_good_rows("rare", 20),
        *bad_rows,
        ("plain", None, "#" * 99),
    ]
    rules = {name: quality.default_rules()[name] for name in ("symbols", "capitals")}
    cutoffs_df = quality.calibrate(
        table(spark, examples, EXAMPLE_SCHEMA), risk=0.1, rules=rules
    )
    by_stratum = {row["stratum"]: row for row in collect_dicts(cutoffs_df)}
    assert {(stratum, row["rule"]) for stratum, row in by_stratum.items()} == {
        ("plain", "symbols"),
        (None, "symbols"),
    }
    assert by_stratum["plain"]["cutoff"] < by_stratum[None]["cutoff"]

    rejected_df = quality.apply_quality_rules(
        table(spark, examples[:-1], EXAMPLE_SCHEMA), cutoffs_df, rules=rules
    ).filter("NOT kept")
    count_columns = dict(enumerate(("bad_rejected", "good_rejected")))
    assert set(collect_tuples(rejected_df.groupBy("lang", "quality").count())) == {
        (stratum, label, row[name])
        for stratum, row in by_stratum.items()
        for label, name in count_columns.items()
    }
    held_out_df = quality.apply_quality_rules(
        table(
            spark,
            make_good_rows("plain", 2000) + make_good_rows(None, 2000),
            EXAMPLE_SCHEMA,
        ),
        cutoffs_df,
        rules=rules,
    )
    assert all(
        0.01 < reject_rate <= 0.05
        for _, reject_rate in collect_tuples(
            held_out_df.groupBy("lang").agg(expr("avg(int(NOT kept))"))
        )
    )


def test_small_stratum_allocates_risk_budget_to_first_rules(spark):
    rng = Random(12)
    sizes = {"small": 150, "large": 700}
    examples = [
        (lang, 1, make_text(rng, WORDS, 30))
        for lang, size in sizes.items()
        for _ in range(size)
    ]
    examples += [
        (lang, 0, text)
        for lang in sizes
        for text in (make_text_with_symbols(rng, 9), make_text(rng, WORDS, 30).upper())
    ]
    selected_rules_df = quality.calibrate(
        table(spark, examples, EXAMPLE_SCHEMA)
    ).select("stratum", "rule")
    assert sorted(collect_tuples(selected_rules_df)) == [
        ("large", "capitals"),
        ("large", "symbols"),
        ("small", "symbols"),
    ]


def test_cutoff_is_inclusive_and_extra_columns_are_preserved(spark, no_cutoffs):
    cutoffs_df = table(
        spark,
        [("x", "duplicate_lines", 0.25)],
        "stratum string, rule string, cutoff double",
    )
    at_cutoff, above_cutoff = (
        f"{' '.join(WORDS[:30])}\n{suffix}" for suffix in ("a\nb\nb", "b\nb")
    )
    rows = [(text, "x", "stale", 1, 2) for text in (at_cutoff, at_cutoff, above_cutoff)]
    docs_df = table(
        spark, rows, "text string, lang string, kept string, stratum int, cutoffs int"
    )
    result_df = quality.apply_quality_rules(docs_df, cutoffs_df).select(
        "kept", "failed_rules", "stratum", "cutoffs"
    )
    assert sorted(collect_tuples(result_df)) == [
        (False, ["duplicate_lines"], 1, 2),
        (True, [], 1, 2),
        (True, [], 1, 2),
    ]
    assert (
        no_cutoffs.isEmpty()
        and quality.apply_quality_rules(docs_df.limit(0), cutoffs_df).isEmpty()
    )


def test_rejects_low_quality_sample_documents_missed_by_baseline_rules(
    spark, sample_dir
):
    data_dir = sample_dir.with_name("sf0.1")
    actual = collect_by_id(queries.judge_quality(spark, data_dir))
    for row in read_rows(data_dir, "documents")[:1000]:
        assert tuple(
            actual[row["doc_id"]][name] for name in BASELINE_COLUMNS
        ) == reference_baseline(row["text"])
    passed_baseline = [
        row
        for row in read_rows(data_dir, "labels")
        if not actual[row["doc_id"]]["base_failed"]
    ]
    confusion = Counter(
        (row["quality"], actual[row["doc_id"]]["kept"]) for row in passed_baseline
    )
    assert (
        confusion[1, False] < 0.01 * confusion[1, True]
        and confusion[0, False] > 9 * confusion[0, True]
    )
