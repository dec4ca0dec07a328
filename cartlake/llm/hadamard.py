"""Exact nearest-neighbor search over an integer codebook in the Walsh-Hadamard domain (based on Lu et al. 2000).

The transform uses only addition and subtraction, and scales every squared distance by the transform length. For smooth
vectors, the low-sequency coefficients account for most of the distance, so a partial sum prunes most entries early.
"""

import numpy as np


def transform(rows: np.ndarray) -> np.ndarray:
    """Return the sequency-ordered Walsh-Hadamard transform of each row, after zero-padding to a power of two."""
    num_rows, width = rows.shape
    num_bits = (width - 1).bit_length()
    values = np.zeros((num_rows, 1 << num_bits), rows.dtype)
    values[:, :width] = rows
    for bit in range(num_bits):
        pairs = values.reshape(-1, 2, 1 << bit)
        values = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        ).reshape(values.shape)
    # The index of the basis row with n sign changes is the bit-reversed Gray code of n.
    return values[
        :,
        [
            int(f"{sequency ^ (sequency >> 1):0{num_bits}b}"[::-1], 2)
            for sequency in range(1 << num_bits)
        ],
    ]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the nearest codebook entry and its squared distance for each query vector in `parts`.

    The full distance to the entry closest in the first coefficient serves as an upper bound. A candidate is pruned as
    soon as its partial distance exceeds that bound. Ties go to the lowest index.
    """
    query_coeffs, entry_coeffs = map(transform, widened(parts, entries))
    first_coeff_distances = (query_coeffs[:, :1] - entry_coeffs[:, 0]) ** 2
    upper_bounds = (
        (query_coeffs - entry_coeffs[first_coeff_distances.argmin(axis=1)]) ** 2
    ).sum(axis=1)
    query_ids, candidate_ids = np.nonzero(
        first_coeff_distances <= upper_bounds[:, None]
    )
    distances = first_coeff_distances[query_ids, candidate_ids]
    for query_coeff, entry_coeff in zip(query_coeffs.T[1:], entry_coeffs.T[1:]):
        distances += (query_coeff[query_ids] - entry_coeff[candidate_ids]) ** 2
        within_bound = np.flatnonzero(distances <= upper_bounds[query_ids])
        query_ids = query_ids[within_bound]
        candidate_ids = candidate_ids[within_bound]
        distances = distances[within_bound]
    all_query_ids = np.arange(len(parts))
    min_distances = np.minimum.reduceat(
        distances, query_ids.searchsorted(all_query_ids)
    )
    is_nearest = distances == min_distances[query_ids]
    return (
        candidate_ids[is_nearest][query_ids[is_nearest].searchsorted(all_query_ids)],
        min_distances // query_coeffs.shape[1],
    )


def widened(*matrices: np.ndarray) -> tuple[np.ndarray, ...]:
    """Upcast the matrices to Python integers if a scaled row distance could overflow int64, else return them as is."""
    max_abs_value = max(int(np.abs(matrix).max()) for matrix in matrices)
    padded_width = 2 * matrices[0].shape[1]
    fits_int64 = (2 * max_abs_value * padded_width) ** 2 <= np.iinfo(np.int64).max
    return (
        matrices if fits_int64 else tuple(matrix.astype(object) for matrix in matrices)
    )
