"""Tests for language identification against a pure-Python n-gram reference and on held-out documents."""

import zlib
from collections import Counter
from random import Random

import pytest

from cartlake.llm import language, queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_text,
    table,
    make_vocabulary,
)
from tests.support.tables import read_rows, collect_tuples

ALPHABETS = {"aa": "aeilnrst", "bb": "aeikouzéß", "cc": "абвгдеио"}
EXAMPLE_SCHEMA = "lang string, text string"


def reference_profile(text: str | None, size: int) -> list[str]:
    counts = Counter()
    for word in "".join(
        char if char.isalpha() else " " for char in (text or "").lower()
    ).split():
        padded = f" {word} "
        counts.update(
            [
                *word,
                *(
                    padded[i : i + n]
                    for n in (2, 3)
                    for i in range(len(padded) - n + 1)
                ),
            ]
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_scores(
    text: str | None, profiles: dict[str, list[str]], size: int
) -> dict[str, float]:
    doc_profile = reference_profile(text, size)
    max_penalty = max(size, *map(len, profiles.values()))
    return {
        lang: 1
        - sum(
            abs(ngrams.index(g) - i) if g in ngrams else max_penalty
            for i, g in enumerate(doc_profile)
        )
        / (max_penalty * len(doc_profile))
        for lang, ngrams in profiles.items()
        if doc_profile
    }


def test_profiles_and_scores_match_reference(spark):
    rng = Random(1)
    words = {
        lang: make_vocabulary(1, 200, letters) for lang, letters in ALPHABETS.items()
    }
    examples = [
        (lang, make_text(rng, words[lang], 80)) for lang in ALPHABETS for _ in range(5)
    ]
    examples += [examples[0], ("aa", None), (None, "zzz zzz"), ("dd", "123")]
    expected = {
        lang: reference_profile(
            " ".join(t or "" for label, t in examples if label == lang), 300
        )
        for lang in ALPHABETS
    }
    profiles = language.build_language_profiles(
        table(spark, examples, EXAMPLE_SCHEMA), size=300
    )
    assert set(collect_tuples(profiles)) == {
        (lang, g, rank) for lang in expected for rank, g in enumerate(expected[lang])
    }

    # The long text is sorted in several chunks, and only its second segment determines its language.
    long_text = (
        f"{make_text(rng, words['aa'], 20_000)} {make_text(rng, words['cc'], 90_000)}"
    )
    texts = [
        long_text,
        *EDGE_CASE_TEXTS,
        *(make_text(rng, words[lang], 9).upper() for lang in ALPHABETS),
    ]
    predictions = collect_by_id(
        language.predict_language(make_documents(spark, texts), profiles, size=100)
    )
    for doc_id, text in enumerate(texts):
        scores = reference_scores(text, expected, 100) or {"und": 0}
        best_score, second_score, *_ = [*sorted(scores.values(), reverse=True), 0]
        assert predictions[doc_id]["lang_pred"] == max(scores, key=scores.get)
        assert (
            predictions[doc_id]["score"],
            predictions[doc_id]["margin"],
        ) == pytest.approx((best_score, best_score - second_score))
    assert predictions[0]["lang_pred"] == "cc"


def test_handles_ties_duplicates_and_column_conflicts(spark):
    profiles = language.build_language_profiles(
        table(spark, [("y", "same words"), ("x", "same words")], EXAMPLE_SCHEMA)
    )
    docs = table(
        spark,
        [("words", "old", 7, 8)] * 2,
        "text string, score string, result int, row int",
    )
    predictions = language.predict_language(docs, profiles)
    assert predictions.columns == [
        "text",
        "result",
        "row",
        "lang_pred",
        "score",
        "margin",
    ]
    assert collect_tuples(predictions.drop("score")) == [("words", 7, 8, "x", 0.0)] * 2


def test_handles_empty_input(spark):
    profiles = language.build_language_profiles(table(spark, [], EXAMPLE_SCHEMA))
    assert collect_tuples(
        language.predict_language(make_documents(spark, ["word"]), profiles)
    ) == [(0, "word", "und", 0.0, 0.0)]
    assert language.predict_language(make_documents(spark, []), profiles).isEmpty()


def test_rejects_profiles_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_PROFILE_ROWS", 3)
    with pytest.raises(ValueError, match="too large"):
        language.predict_language(
            make_documents(spark, []),
            language.build_language_profiles(
                table(spark, [("x", "word")], EXAMPLE_SCHEMA)
            ),
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = collect_by_id(queries.identify_languages(spark, sample_dir))
    held_out = [
        row
        for row in read_rows(sample_dir, "documents")
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) >= 0.97 * len(held_out)
