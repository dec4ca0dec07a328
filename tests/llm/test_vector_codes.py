"""Test product quantization codes against brute-force k-means using Python's arbitrary-precision integers."""

import math
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from cartlake.llm import hadamard, queries, vector_codes
from cartlake.llm.vector_codes import TrainingConfig
from tests.llm.texts import table
from tests.support.tables import collect_multiset, collect_dicts, read_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_nearest_centroid(
    subvector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def reference_codes(rows: list[tuple], config: TrainingConfig) -> tuple[list, Counter]:
    """Return the codebooks and a multiset of (id, code, error, label error) for the valid rows."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    width = math.ceil(max(len(row[1]) for row in valid_rows) / config.parts)
    padded = [
        [math.floor(x * config.scale) for x in row[1]] + [0] * width * config.parts
        for row in valid_rows
    ]
    codebooks, assignments = [], []
    for start in range(0, width * config.parts, width):
        subvectors = [vector[start : start + width] for vector in padded]
        centroids = subvectors[: config.entries]
        for _ in range(config.rounds):
            indexes = [
                reference_nearest_centroid(subvector, centroids)[1]
                for subvector in subvectors
            ]
            for index in set(indexes):
                members = [
                    subvector
                    for subvector, assigned in zip(subvectors, indexes)
                    if assigned == index
                ]
                centroids[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(centroids)
        assignments.append(
            [
                reference_nearest_centroid(subvector, centroids)
                for subvector in subvectors
            ]
        )
    encoded = [
        (bytes(index for _, index in row), sum(error for error, _ in row))
        for row in zip(*assignments)
    ]
    label_errors = Counter()
    for row, (_, error) in zip(valid_rows, encoded):
        label_errors[row[2]] += error

    def to_long_or_none(value: int) -> int | None:
        return value if value < 2**63 else None

    results = (
        (row[0], code, to_long_or_none(error), to_long_or_none(label_errors[row[2]]))
        for row, (code, error) in zip(valid_rows, encoded)
    )
    return codebooks, Counter(results)


@pytest.mark.parametrize("width", [1, 2, 8, 16])
def test_hadamard_transform_is_orthogonal_and_sequency_ordered(width):
    basis = hadamard.transform(np.eye(width, dtype=np.int64)).T
    assert (basis @ basis.T == width * np.eye(width)).all()
    assert [np.count_nonzero(np.diff(row)) for row in basis] == list(range(width))


@pytest.mark.parametrize("width", [1, 3, 4, 11])
@pytest.mark.parametrize("reach", [1, 300, 2**27, 2**31, 2**62])
def test_pruned_search_finds_first_nearest_centroid(width, reach):
    subvectors, centroids = np.split(
        np.random.default_rng(width).integers(-reach, reach + 1, (140, width)), [100]
    )
    indexes, distances = hadamard.nearest(subvectors, centroids)
    expected = [
        reference_nearest_centroid(subvector, centroids.tolist())
        for subvector in subvectors.tolist()
    ]
    assert list(zip(distances.tolist(), indexes.tolist())) == expected


def test_handles_edge_case_vectors_ties_duplicates_and_column_name_collisions(spark):
    rng = Random(41)
    config = TrainingConfig(parts=3, entries=5, rounds=3, scale=4)
    rows = [
        (n % 70, [rng.uniform(-1, 1) for _ in range(7)], rng.choice([1, 1, 2, None]))
        for n in range(90)
    ]
    rows += [rows[0]] * 30 + [
        (None, [0.5], 1),
        (-1, [], 2),
        (98, [1e15] * 8, 3),
        (99, [-3e15] * 2, 3),
    ]
    rows += [
        (-2, vector, 1)
        for vector in (None, [None], [1.0, math.nan], [-math.inf], [math.inf] * 99)
    ]
    vectors_df = table(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "0 AS code", "0 AS label_error", "0 AS vector", "0 AS row"
    )
    expected_codebooks, expected_rows = reference_codes(rows, config)
    codebooks = vector_codes.train_codebooks(vectors_df, config)
    assert codebooks.entries.tolist() == expected_codebooks
    encoded_df = vector_codes.with_label_errors(
        vector_codes.encode(vectors_df, codebooks)
    )
    assert (
        collect_multiset(encoded_df.select("vec_id", "code", "error", "label_error"))
        == expected_rows
    )
    assert {"vector", "row"} < set(encoded_df.columns)


def test_error_is_null_on_long_overflow(spark):
    vectors_df = table(
        spark, [(1, [0.0], 1), (2, [1e300], 1), (3, [1.0], 2)], VECTOR_SCHEMA
    )
    encoded_df = vector_codes.encode(
        vectors_df,
        vector_codes.train_codebooks(
            vectors_df, TrainingConfig(parts=1, entries=1, rounds=0)
        ),
    )
    errors_df = vector_codes.with_label_errors(encoded_df).select(
        "error", "label_error"
    )
    assert collect_multiset(errors_df) == Counter(
        [(0, None), (None, None), (256**2, 256**2)]
    )


def test_round_trips_small_input_and_handles_empty_input(spark):
    vectors_df = table(
        spark,
        [(n, [math.sin(n * i) for i in range(32)], 1) for n in range(200)],
        VECTOR_SCHEMA,
    )
    codebooks = vector_codes.train_codebooks(vectors_df, TrainingConfig(entries=256))
    for row in collect_dicts(
        vector_codes.decode(vector_codes.encode(vectors_df, codebooks), codebooks)
    ):
        assert row["error"] == 0 and row["decoded"] == pytest.approx(
            row["embedding"], abs=0.5 / 256
        )
    empty_codebooks = vector_codes.train_codebooks(vectors_df.limit(0))
    assert empty_codebooks.sha256 == sha256().hexdigest()
    assert vector_codes.with_label_errors(
        vector_codes.encode(vectors_df.limit(0), empty_codebooks)
    ).isEmpty()


def test_sample_embedding_codes_match_reference(spark, sample_dir):
    expected_codebooks, expected_rows = reference_codes(
        [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")],
        TrainingConfig(),
    )
    digest = sha256(
        ",".join(
            str(x)
            for codebook in expected_codebooks
            for centroid in codebook
            for x in centroid
        ).encode()
    ).hexdigest()
    assert collect_multiset(queries.compress_vectors(spark, sample_dir)) == Counter(
        (vec_id, code.hex(), *errors, digest) for vec_id, code, *errors in expected_rows
    )
