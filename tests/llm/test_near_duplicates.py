"""Test MinHash signatures against their definition and duplicate clusters against a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import minhash, near_duplicates, queries
from cartlake.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_classes,
    similarity,
)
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

WORDS = make_vocabulary(3)


def plain_weights(text: str | None) -> dict[tuple, float]:
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x: dict, y: dict) -> float:
    if x.keys().isdisjoint(y):
        return 0.0
    weight_pairs = Counter((x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y)
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weight_pairs.items())
        for (a, b), n in weight_pairs.items()
        if a and b
    )


def reference_clusters(texts: list[str | None]) -> dict[int, int]:
    weights, cluster_ids = list(map(plain_weights, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and reference_similarity(weights[i], weights[j]) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(WORDS)
    return " ".join(words)


def test_similarity_matches_probability_jaccard(spark):
    rng = Random(4)
    pairs = [
        (make_text(rng, ["a", "b"], rng.randint(1, 90)), make_text(rng, ["a", "B"], 60))
        for _ in range(40)
    ]
    pairs += [(text, text) for text in EDGE_CASE_TEXTS] + [(None, " "), ("", "x")]
    result_df = table(spark, pairs, "a string, b string").select(
        "a", "b", similarity("a", "b")
    )
    for text_a, text_b, actual in collect_tuples(result_df):
        assert actual == pytest.approx(
            reference_similarity(plain_weights(text_a), plain_weights(text_b))
        )


def test_signature_collision_rate_matches_probability_jaccard():
    hashes = np.random.default_rng(5).integers(2**63, size=40, dtype=np.uint64)
    uniform, skewed = (
        minhash.WeightedShingles(np.sort(hashes), w / w.sum())
        for w in (np.ones(40), np.arange(1.0, 41) ** 3)
    )
    uniform_signature, skewed_signature = minhash.compute_signatures(
        [uniform, skewed], 20_000
    )
    assert (uniform_signature == skewed_signature).mean() == pytest.approx(
        minhash.probability_jaccard(uniform, skewed), abs=0.015
    )
    assert minhash.probability_jaccard(uniform, skewed) < 0.6
    assert (
        skewed_signature == skewed.hashes.view(np.int64)[-1]
    ).mean() == pytest.approx(skewed.weights[-1], abs=0.01)


def test_early_stopping_does_not_change_signature():
    """A shingle selected for the full text must also be selected for any subset containing it, where sampling stops much later."""
    [shingles] = minhash.build_shingles(
        pa.array([make_text(Random(6), WORDS, 2000)]), 5
    )
    subsets = [
        minhash.WeightedShingles(
            shingles.hashes[start::400], shingles.weights[start::400]
        )
        for start in range(400)
    ]
    signatures = minhash.compute_signatures([shingles, *subsets], 64)
    assert (signatures[1:] == signatures[0]).sum(axis=0).tolist() == [1] * 64
    assert (minhash.compute_signatures([shingles], 64)[0] == signatures[0]).all()


@pytest.mark.parametrize(
    "block_texts",
    [256, 8],
    ids=["one tile per bucket", "crowded buckets in many tiles"],
)
def test_clusters_match_brute_force(spark, block_texts):
    rng = Random(7)
    base_text = make_text(rng, WORDS, 140)
    boilerplate = make_text(rng, WORDS, 100)
    long_text = make_text(rng, WORDS, 30_000)
    # The base text is left out, so few of its variants match any single bucket leader.
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(70)]
    texts += [
        f"{boilerplate} {make_text(rng, WORDS, rng.randint(5, 60))}" for _ in range(50)
    ]
    edit_chain = [make_text(rng, WORDS, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts += [
        *edit_chain,
        *[edit_chain[5]] * 60,
        long_text,
        apply_random_edits(rng, long_text, 99),
        long_text[:90_000],
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    expected = reference_clusters(texts)
    actual = collect_by_id(
        find_classes(
            make_documents(spark, texts), MinHashConfig(block_texts=block_texts)
        )
    )
    assert {doc_id: row["class_id"] for doc_id, row in actual.items()} == expected
    sizes = Counter(expected.values())
    assert all(
        (row["class_size"], row["kept"]) == (sizes[expected[doc_id]], doc_id in sizes)
        for doc_id, row in actual.items()
    )


def test_texts_that_share_only_boilerplate_are_not_compared(spark, monkeypatch):
    def spy_on_tiles(followers, block_texts):
        tiled_counts.append(followers.count())
        return original_tiles(followers, block_texts)

    rng = Random(8)
    tiled_counts = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    boilerplate = make_text(rng, WORDS, 100)
    docs_df = make_documents(
        spark, [f"{boilerplate} {make_text(rng, WORDS, 30)}" for _ in range(2000)]
    )
    assert (
        find_classes(docs_df, MinHashConfig(block_texts=16)).filter("kept").count()
        == 2000
    )
    assert tiled_counts[0] < 100


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids_and_column_name_collisions(
    spark,
):
    rows = [
        (2, "same", "b"),
        (2, "same", "a"),
        (None, "Same", "c"),
        (2, "other", "d"),
        (None, "alone", "e"),
    ]
    rows += [rows[-1], (7, None, "f"), (8, " ", "g")]
    docs_df = table(spark, rows, f"{DOCUMENT_SCHEMA}, document string")
    assert collect_multiset(drop_near_duplicates(docs_df)) == Counter(
        [rows[1], rows[3], rows[4], rows[6]]
    )
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_rows(sample_dir.with_name("sf0.001"), "documents")
    }
    result_df = queries.find_near_duplicates(spark, sample_dir.with_name("sf0.001"))
    assert dict(
        collect_tuples(result_df.select("doc_id", "class_id"))
    ) == reference_clusters([texts[doc_id] for doc_id in sorted(texts)])
