"""Integer-only product quantization (Jégou et al. 2011), which compresses vectors to one byte per subvector.

Components are scaled and floored once. All later arithmetic uses integers, so codebooks and codes are deterministic
across clusters and row orders. Vectors are never shuffled: each training iteration emits one partial sum per task and
codebook component. The codebooks are broadcast and are the size of `entries` vectors.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    conv,
    every,
    flatten,
    forall,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cartlake.functions.values import typed_literal
from cartlake.llm.columns import pack_rows, unpack_rows, with_struct_fields
from cartlake.llm.hadamard import nearest, widened
from cartlake.plans.lineage import materialize
from cartlake.plans.shapes import skew_join_aggregate

_MAX_COMPONENT = 2**62
_MAX_ERROR = 2**63 - 1
_COMPONENTS_PER_CHUNK = 1 << 18
_EXACT_SUM_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class TrainingConfig:
    """Multiply vectors by `scale`, split them into `parts`, and fit `entries` centroids per part in `rounds` iterations."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.parts, self.scale) < 1
            or self.rounds < 0
            or not 1 <= self.entries <= 256
        ):
            raise ValueError(
                f"Codes need parts, a scale, and from 1 to 256 entries: {self}."
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids indexed by (subspace, centroid, dimension), and their scale factor."""

    entries: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """Digest of all centroid components, used to match stored codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def train_codebooks(
    vectors: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Train codebooks with k-means, seeding from the vectors with the lowest ids and flooring the centroid means.

    Null vectors and those with a null or non-finite component are ignored; duplicates count once per occurrence. A
    centroid with no assigned subvectors is left unchanged. Null ids sort last, and ties are broken by vector value.
    Vectors are zero-padded to the longest length, rounded up to a multiple of `parts`. With fewer vectors than
    `entries` the codebooks are smaller, and empty input yields empty codebooks. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(
        vectors.select(col(id_col).alias("id"), col(vector_col).alias("vector")),
        "vector",
    )
    max_dim = valid_vectors.agg(F.max(size("vector"))).first()[0] or 1
    shape = config.parts, -(-max_dim // config.parts)
    seeds = (
        valid_vectors.orderBy(asc_nulls_last("id"), "vector")
        .limit(config.entries)
        .toArrow()["vector"]
    )
    if not len(seeds):
        return Codebooks(np.zeros((shape[0], 0, shape[1]), np.int64), config.scale)
    centroids = np.concatenate(
        list(_split_subvectors(seeds.combine_chunks(), *shape, config.scale)), axis=1
    )
    for _ in range(config.rounds):
        centroids = _update_centroids(
            valid_vectors.select("vector"), centroids, config.scale
        )
    return Codebooks(centroids, config.scale)


def encode(
    vectors: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Add `code`, one nearest-centroid index byte per subvector, and `error`, the sum of squared distances.

    Rows whose vector is null or has a null or non-finite component are dropped. Short or empty vectors are
    zero-padded, and vectors longer than the codebook dimension raise an error. Ties go to the lower index. Scaled
    components are clipped to ±2^62, and `error` is null if it overflows a long. Duplicate rows are preserved, empty
    input yields empty output, and existing columns with the same names as the outputs are overwritten.
    """
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(codebooks.entries)
    scale = codebooks.scale

    @arrow_udf("code binary, error long")
    def encode_batch(batch: pa.Array) -> pa.Array:
        centroids = broadcast_centroids.value
        codes = []
        errors = []
        for subvectors in _split_subvectors(
            batch, len(centroids), centroids.shape[2], scale
        ):
            indexes, distances = zip(*map(nearest, subvectors, centroids))
            codes += [
                code.tobytes() for code in np.stack(indexes, axis=1).astype(np.uint8)
            ]
            errors += [
                error if error <= _MAX_ERROR else None
                for error in np.sum(distances, axis=0, dtype=object)
            ]
        columns = pa.array(codes, pa.binary()), pa.array(errors, pa.int64())
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    return with_struct_fields(
        _filter_valid_vectors(vectors, vector_col), encode_batch(vector_col)
    )


def decode(
    encoded: DataFrame, codebooks: Codebooks, code_col: str = "code"
) -> DataFrame:
    """Add or overwrite `decoded`, the vector reconstructed from each code. A null code yields null."""
    centroids = typed_literal(codebooks.entries.tolist(), "array<array<array<long>>>")
    indexes = transform(
        sequence(lit(1), lit(len(codebooks.entries))),
        lambda position: conv(F.hex(substring(code_col, position, 1)), 16, 10).cast(
            "int"
        ),
    )
    components = flatten(
        zip_with(centroids, indexes, lambda codebook, index: codebook[index])
    )
    # Add half a quantization step to correct the average bias from flooring.
    decoded = transform(
        components, lambda component: (component + 0.5) / codebooks.scale
    )
    return with_struct_fields(encoded, struct(decoded.alias("decoded")))


def with_label_errors(encoded: DataFrame, label_col: str = "label") -> DataFrame:
    """Add or overwrite `label_error`, the sum of `error` over all rows with the same label.

    Null labels form a single group. The result is null if the sum, or any error in the group, overflows a long.
    """
    rows = materialize(pack_rows(encoded, label=struct(label_col), error=col("error")))
    total_error = when(
        every(col("error").isNotNull()),
        F.sum(col("error").cast(_EXACT_SUM_TYPE)).try_cast("long"),
    )
    return unpack_rows(
        skew_join_aggregate(
            rows, rows.groupBy("label").agg(total_error.alias("label_error")), ["label"]
        ),
        "label_error",
    )


def _filter_valid_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out too.
    return vectors.filter(
        forall(vector_col, lambda component: F.abs(component) < float("inf"))
    )


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray, scale: int
) -> np.ndarray:
    """Run one k-means iteration. Tasks compute partial sums, and the driver collects one row per codebook component."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codebooks = broadcast_centroids.value
        sums = np.zeros(codebooks.shape, object)
        counts = np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for chunk in _split_subvectors(
                batch["vector"], len(codebooks), codebooks.shape[2], scale
            ):
                for subspace, (subvectors, codebook) in enumerate(
                    map(widened, chunk, codebooks)
                ):
                    indexes = nearest(subvectors, codebook)[0]
                    chunk_sums = np.zeros_like(codebook)
                    np.add.at(chunk_sums, indexes, subvectors)
                    sums[subspace] += chunk_sums.astype(object)
                    counts[subspace] += np.bincount(indexes, minlength=len(codebook))[
                        :, None
                    ]
        nonempty_slots = np.flatnonzero(counts)
        totals = pa.array(sums.ravel()[nonempty_slots].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {
                "slot": nonempty_slots,
                "total": totals,
                "members": counts.ravel()[nonempty_slots],
            }
        )

    partial_sums = vectors.mapInArrow(
        compute_partial_sums, f"slot long, total {_EXACT_SUM_TYPE}, members long"
    )
    updated_centroids = centroids.flatten()
    for slot, total, count in (
        partial_sums.groupBy("slot").sum("total", "members").collect()
    ):
        updated_centroids[slot] = int(total) // count
    broadcast_centroids.unpersist()
    return updated_centroids.reshape(centroids.shape)


def _split_subvectors(
    vectors: pa.Array, num_subspaces: int, subvector_dim: int, scale: int
) -> Iterator[np.ndarray]:
    """Yield scaled integer subvectors in bounded-size chunks, indexed by (subspace, vector, dimension)."""
    chunk_size = max(_COMPONENTS_PER_CHUNK // (num_subspaces * subvector_dim), 1)
    for start in range(0, len(vectors), chunk_size):
        chunk = vectors.slice(start, chunk_size)
        lengths = chunk.value_lengths().to_numpy()
        if lengths.max() > num_subspaces * subvector_dim:
            raise ValueError(
                f"A vector has {lengths.max()} components, but the codebooks cover {num_subspaces * subvector_dim}."
            )
        scaled = np.floor(chunk.flatten().to_numpy().astype(np.float64) * scale)
        padded = np.zeros((len(chunk), num_subspaces * subvector_dim), np.int64)
        padded[np.arange(num_subspaces * subvector_dim) < lengths[:, None]] = np.clip(
            scaled, -_MAX_COMPONENT, _MAX_COMPONENT
        )
        yield padded.reshape(len(chunk), num_subspaces, subvector_dim).swapaxes(0, 1)
