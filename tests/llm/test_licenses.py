"""Tests for the filtered license join against a brute-force comparison of every block with every template."""

import re
from collections import Counter
from fractions import Fraction
from random import Random
from textwrap import wrap

import pytest

from cartlake.llm import licenses, queries
from cartlake.llm.license_notices import PHRASES, TEMPLATES
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_text,
    table,
    make_vocabulary,
)
from tests.support.tables import collect_multiset, read_rows, collect_tuples

BASELINE_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")
GPL_HEADER = (
    "gpl-3",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
    " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
    " later version.",
)


def format_license_header(notice: str, prefix: str) -> str:
    return "\r\n".join(
        prefix + line
        for line in ["Copyright 2026 Nobody", "", *wrap(notice, 25 + 17 * len(prefix))]
    )


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_baseline(text: str | None) -> tuple:
    words = reference_words(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for phrase_words, label in phrases
        if words[i : i + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = Random(12)
    words = [
        word
        for rank, word in enumerate(make_vocabulary(12, 25), 1)
        for _ in range(1 + 30 // rank)
    ]
    templates = [
        (f"t{template_id}", make_text(rng, words, rng.randint(3, 14)))
        for template_id in range(25)
    ]
    texts = [
        make_text(rng, [*words, "other"], rng.randint(1, 90), rng.randint(1, 30))
        for _ in range(80)
    ] + EDGE_CASE_TEXTS
    expected = Counter(
        (doc_id, block, template_id, len(overlap) / len(template_words))
        for doc_id, text in enumerate(texts)
        for block, line in enumerate((text or "").split("\n"))
        for template_id, template_words in enumerate(
            set(reference_words(template)) for _, template in templates
        )
        if Fraction(
            len(overlap := template_words.intersection(reference_words(line))),
            len(template_words),
        )
        >= Fraction(str(threshold))
    )
    matches_df = licenses.find_blocks(
        make_documents(spark, texts), templates, threshold, separator="\n"
    )
    assert (
        expected
        and collect_multiset(
            matches_df.select("doc_id", "block", "template", "containment")
        )
        == expected
    )


def test_scan_labels_most_specific_licenses(spark):
    cases = {
        **{text: label for label, text in TEMPLATES},
        **dict.fromkeys(EDGE_CASE_TEXTS, ""),
        "Licensed under CC BY-NC 4.0, or released under the MIT License": "cc-by-nc,mit",
        "version 3 of the General Public License by GNU": "gpl-3",
        "under\nthe\nMIT\nlicense cc by nc CC_BY_NC": "cc-by-nc,mit",
        **{
            format_license_header(text, prefix): label
            for label, text in (*TEMPLATES, GPL_HEADER)
            for prefix in ("", " * ", "# ")
        },
        "Licensed under the Apache License, Version 1.0": "",
        "all rights\n *\nreserved under the mit licenseé": "",
        "We know all rights.\r\nThe table is reserved.": "",
        f"{make_text(Random(13), make_vocabulary(13), 200_000)}\nAll rights reserved": "all-rights-reserved",
    }
    actual = collect_by_id(licenses.scan(make_documents(spark, list(cases))))
    for doc_id, (text, labels) in enumerate(cases.items()):
        assert tuple(
            actual[doc_id][name] for name in BASELINE_COLUMNS
        ) == reference_baseline(text)
        assert actual[doc_id]["labels"] == labels
        assert (
            0.85 <= actual[doc_id]["score"] <= 1
            if labels
            else actual[doc_id]["score"] == 0
        )


def test_handles_duplicates_null_ids_column_conflicts_and_empty_input(spark):
    rows = [(None, "All rights reserved", 1, 1), (None, "nothing", 1, 1)] * 2
    docs = table(spark, rows, f"{DOCUMENT_SCHEMA}, key int, labels int")
    expected = [(None, "all-rights-reserved"), (None, "")] * 2
    assert collect_multiset(licenses.scan(docs).select("doc_id", "labels")) == Counter(
        expected
    )
    assert collect_tuples(licenses.scan(docs.limit(0))) == []
    with pytest.raises(ValueError, match="needs a word"):
        licenses.scan(docs, [("blank", "...")])


def test_sample_corpus_matches_reference(spark, sample_dir):
    actual = collect_by_id(queries.scan_licenses(spark, sample_dir))
    for row in read_rows(sample_dir, "documents"):
        result = actual[row["doc_id"]]
        assert tuple(result[name] for name in BASELINE_COLUMNS) == reference_baseline(
            row["text"]
        )
        assert ("gpl-3" in result["labels"].split(",")) == (
            "GNU General Public License, version 3" in row["text"]
        )
