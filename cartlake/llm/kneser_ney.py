"""A pair of interpolated Kneser-Ney bigram models, one per class, that back off to counts shared by both.

    P_c(w | v) = own_c(v w) / T_c(v .)  +  rest * (max(shared(v w) - D, 0) / shared(v .)  +  rest * P_c(w))
    P_c(w)     = own_c(w) / T_c(.)      +  rest * (max(shared(w) - D, 0) / shared(.)      +  rest / vocabulary size)

T counts the distinct tokens that precede a pair or a token, so a passage counts once however often it is copied. A
class's count is discounted by a constant and by what the other class's count explains. The remainder is its `own`, and
what the discounts have taken from both classes is `shared`. So rare expressions, and those that both use alike, are
predicted from all examples together. Each `rest` is the probability that the term before it leaves over.

The counts are rows of previous, token, count_0 and count_1. They hold T_c(v .) where the token is null, T_c(w) where
the previous one is, and else T_c(v w). A pair whose counts together do not exceed the discount may be missing.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, greatest, lit, log

from cartlake.plans.lineage import materialize

_CLASS_LABELS = (0, 1)
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class Discounts:
    """The constants D, and the multiple of the other class's rate that is discounted on top of them.

    A class always keeps `least_own` of a token's count, so that even a single sighting weighs a little.
    """

    pair: float = 3.0
    token: float = 2.0
    shared_token: float = 0.75
    other_rate: float = 2.0
    least_own: float = 0.03


class BigramModels(NamedTuple):
    """Natural logarithms with one column per class.

    A token's id is its place among the ascending `tokens`, and the id after the last stands for any unseen one. A
    bigram's key is `previous * number of ids + token`.
    """

    tokens: np.ndarray
    keys: np.ndarray
    log_bigram: np.ndarray
    log_backoff: np.ndarray
    log_unigram: np.ndarray


class BigramFiles(NamedTuple):
    """The same arrays as Parquet files in the cluster's shared folder, for each task to `read_arrays` from."""

    uris: list[str]


class BigramTables(NamedTuple):
    """The same models as tables, with a column per class: P(w | v) = direct(v w) + backoff(v) * unigram(w)."""

    direct: DataFrame
    backoff: DataFrame
    unigram: DataFrame
    unseen: list[float]


def estimate_arrays(counts: DataFrame, discounts: Discounts) -> BigramModels:
    """Smooth counts that are known to fit into one task. Only the finished arrays reach the driver."""
    return _deserialize_models(_build_model_chunks(counts, discounts).toLocalIterator())


def estimate_files(
    counts: DataFrame, discounts: Discounts
) -> BigramFiles | BigramModels:
    """The same arrays, left in the shared folder. They are collected only if Arrow cannot open it from a task."""
    spark = counts.sparkSession
    uris = sorted(materialize(_build_model_chunks(counts, discounts)).inputFiles())

    @arrow_udf("boolean")
    def can_open(files: pa.Array) -> pa.Array:
        return pa.array(map(_can_open, files.to_pylist()), pa.bool_())

    [is_in_reach] = (
        spark.range(1, numPartitions=1).select(can_open(lit(uris[0]))).first()
    )
    if is_in_reach:
        return BigramFiles(uris)
    return _deserialize_models(
        row
        for uri in uris
        for row in spark.read.parquet(unquote(uri)).toLocalIterator()
    )


def load_bigram_models(files: BigramFiles) -> BigramModels:
    """Load stored models into the calling process, which needs no Spark session."""

    def chunks() -> Iterator[tuple[int, bytes]]:
        for uri in files.uris:
            with _open(uri) as file:
                for batch in pq.ParquetFile(
                    file, buffer_size=_CHUNK_BYTES
                ).iter_batches(1, use_threads=False):
                    yield from zip(*batch.to_pydict().values())

    return _deserialize_models(chunks())


def _build_model_chunks(counts: DataFrame, discounts: Discounts) -> DataFrame:
    """The bytes of each field of `BigramModels`, in order and in one partition: field, chunk."""

    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[np.empty((0, 4), np.int64)] for _ in range(3)]
        for batch in batches:
            rows = np.column_stack(
                [column.fill_null(0).to_numpy() for column in batch.columns]
            )
            is_ending, is_context = (
                column.is_null().to_numpy(zero_copy_only=False)
                for column in batch.columns[:2]
            )
            is_pair = (
                ~is_ending & ~is_context & (rows[:, 2:].sum(axis=1) > discounts.pair)
            )
            for part, chosen in zip(parts, (is_context, is_ending, is_pair)):
                part.append(rows[chosen])
        contexts, endings, pairs = (np.concatenate(parts.pop(0)) for _ in range(3))
        # Every token both follows one and precedes one, so the two lists have the same tokens.
        by_token = np.hstack(
            [
                contexts[contexts[:, 0].argsort()][:, [0, 2, 3]],
                endings[endings[:, 1].argsort(), 2:],
            ]
        )
        for field, array in enumerate(
            estimate_bigram_models(by_token, pairs, discounts)
        ):
            content = array.tobytes()
            for start in range(0, len(content), _CHUNK_BYTES):
                yield pa.record_batch(
                    {"field": [field], "chunk": [content[start : start + _CHUNK_BYTES]]}
                )

    return counts.coalesce(1).mapInArrow(smooth, "field long, chunk binary")


def _deserialize_models(chunks: Iterable[tuple[int, bytes]]) -> BigramModels:
    fields = [bytearray() for _ in BigramModels._fields]
    for field, chunk in chunks:
        fields[field] += chunk
    ids = (np.frombuffer(content, np.int64) for content in fields[:2])
    return BigramModels(
        *ids,
        *(np.frombuffer(content, np.float32).reshape(-1, 2) for content in fields[2:]),
    )


def _open(uri: str) -> pa.NativeFile:
    files, path = FileSystem.from_uri(uri)
    return files.open_input_file(path)


def _can_open(uri: str) -> bool:
    try:
        _open(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def estimate_tables(counts: DataFrame, discounts: Discounts) -> BigramTables:
    """Smooth any number of counts. Only a few totals reach the driver."""
    count = [col(f"count_{c}") for c in _CLASS_LABELS]
    endings = counts.filter("previous IS NULL")

    def over_tokens(*values: Column) -> list[float]:
        return [total or 0 for total in endings.agg(*map(F.sum, values)).first()]

    tokens, *totals = over_tokens(lit(1), *count)
    totals = [max(total, 1) for total in totals]

    def surplus(c: int, discount: float) -> Column:
        explained = discounts.other_rate * totals[c] / totals[1 - c] * count[1 - c]
        return greatest(count[c] - discount - explained, lit(0.0))

    own = [
        greatest(surplus(c, discounts.token), discounts.least_own * count[c])
        for c in _CLASS_LABELS
    ]
    shared = sum(count) - sum(own)
    kept = greatest(shared - discounts.shared_token, lit(0.0))
    all_shared, all_kept, *all_own = over_tokens(shared, kept, *own)
    all_shared, rest = max(all_shared, 1), [
        1 - all_own[c] / totals[c] for c in _CLASS_LABELS
    ]
    unseen = [
        rest[c] * (1 - all_kept / all_shared) / (tokens + 1) for c in _CLASS_LABELS
    ]
    chances = (
        (own[c] / totals[c] + rest[c] * kept / all_shared + unseen[c]).alias(
            f"unigram_{c}"
        )
        for c in _CLASS_LABELS
    )
    unigram = materialize(endings.select("token", *chances))

    own = [surplus(c, discounts.pair) for c in _CLASS_LABELS]
    shared = greatest(sum(count) - sum(own) - discounts.pair, lit(0.0))
    pairs = counts.dropna().filter(sum(count) > discounts.pair)
    sums = (
        pairs.groupBy("previous")
        .agg(*map(F.sum, [*own, shared]))
        .toDF("previous", "own_0", "own_1", "shared")
    )
    contexts = counts.filter("token IS NULL").selectExpr(
        "previous", "count_0 AS total_0", "count_1 AS total_1"
    )
    contexts = materialize(
        contexts.join(sums, "previous", "left").fillna(0, sums.columns[1:])
    )
    whole = [greatest(f"total_{c}", lit(1)) for c in _CLASS_LABELS]
    all_shared = expr("greatest(total_0 + total_1 - own_0 - own_1, 1)")
    rest = [1 - col(f"own_{c}") / whole[c] for c in _CLASS_LABELS]
    chances = (
        (own[c] / whole[c] + rest[c] * shared / all_shared).alias(f"direct_{c}")
        for c in _CLASS_LABELS
    )
    direct = materialize(
        pairs.join(contexts, "previous").select("previous", "token", *chances)
    )
    left_over = (
        (rest[c] * (1 - col("shared") / all_shared)).alias(f"backoff_{c}")
        for c in _CLASS_LABELS
    )
    return BigramTables(
        direct, contexts.select("previous", *left_over), unigram, unseen
    )


def with_log_probabilities(steps: DataFrame, tables: BigramTables) -> DataFrame:
    """Add log P_c(token | previous) to each row, as `log_0` and `log_1`."""
    steps = steps.join(tables.unigram, "token", "left").join(
        tables.backoff, "previous", "left"
    )

    def chance(c: int) -> Column:
        unigram = coalesce(f"unigram_{c}", lit(tables.unseen[c]))
        return (
            coalesce(f"direct_{c}", lit(0.0))
            + coalesce(f"backoff_{c}", lit(1.0)) * unigram
        )

    logs = {f"log_{c}": log(chance(c)) for c in _CLASS_LABELS}
    return steps.join(tables.direct, ["previous", "token"], "left").withColumns(logs)


def estimate_bigram_models(
    by_token: np.ndarray, by_pair: np.ndarray, discounts: Discounts
) -> BigramModels:
    """Smooth the counts in two tables.

    `by_token` has every token with T_c(v .) and T_c(w) of each class. `by_pair` has previous, token and T_c(v w) of
    each class; a pair whose counts together do not exceed the discount may be missing.
    """
    by_token = by_token[by_token[:, 0].argsort()]
    tokens = by_token[:, 0].copy()
    size = len(by_token) + 1
    context_totals, continuations = np.hsplit(
        np.vstack([by_token[:, 1:], np.zeros(4)]), 2
    )
    totals = np.maximum(continuations.sum(axis=0), 1)

    def surplus(counts: np.ndarray, discount: float) -> np.ndarray:
        return np.maximum(
            counts
            - discount
            - discounts.other_rate * totals / totals[::-1] * counts[:, ::-1],
            0,
        )

    own = np.maximum(
        surplus(continuations, discounts.token), discounts.least_own * continuations
    )
    shared = (continuations - own).sum(axis=1, keepdims=True)
    unigram = np.full((size, 1), 1 / size)
    for part in (
        np.maximum(shared - discounts.shared_token, 0) / max(shared.sum(), 1),
        own / totals,
    ):
        unigram = part + (1 - part.sum(axis=0)) * unigram

    (previous, following), counts = token_ids(tokens, by_pair[:, :2]).T, by_pair[:, 2:]

    def per_context(values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(previous, column, size) for column in values.T]
        )

    own = surplus(counts, discounts.pair)
    shared = np.maximum((counts - own).sum(axis=1, keepdims=True) - discounts.pair, 0)
    shared_totals = (context_totals - per_context(own)).sum(axis=1, keepdims=True)
    bigram, backoff = unigram[following], np.ones((size, 2))
    for kept, whole in ((shared, shared_totals), (own, context_totals)):
        part = kept / np.maximum(whole[previous], 1)
        rest = 1 - per_context(part)
        bigram, backoff = part + rest[previous] * bigram, rest * backoff
    keys = previous * size + following
    order = np.argsort(keys)
    logs = (
        np.log(chances).astype(np.float32)
        for chances in (bigram[order], backoff, unigram)
    )
    return BigramModels(tokens, keys[order], *logs)


def token_ids(tokens: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value among ascending `tokens`, or their number if it is none of them."""
    places = tokens.searchsorted(wanted)
    if len(tokens):
        places[tokens.take(places, mode="clip") != wanted] = len(tokens)
    return places


def compute_log_probabilities(
    models: BigramModels, previous: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """log P_c(token | previous) for ids, with a row per token and a column per class."""
    keys, spots = np.unique(
        previous * len(models.log_unigram) + tokens, return_inverse=True
    )
    previous, tokens = np.divmod(keys, len(models.log_unigram))
    logs = models.log_backoff[previous] + models.log_unigram[tokens]
    found = token_ids(models.keys, keys)
    is_listed = found < len(models.keys)
    logs[is_listed] = models.log_bigram[found[is_listed]]
    return logs[spots]
