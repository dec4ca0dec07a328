"""Weighted shingles, their ProbMinHash signatures (Ertl 2020) and their probability Jaccard (Moulton and Jiang 2018).

These are the array computations that `near_duplicates` runs inside its tasks.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartlake.llm.batches import offsets, iter_chunks, split_words

# The published constants of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Of the 64 random bits of an arrival, these choose its register and the others its waiting time.
_REGISTER_BITS = 20
_MATRIX_CELLS = 1 << 20
# Allowances for rounding, in an exact similarity and in its single-precision bound.
ROUNDING_TOLERANCE = 1e-9
_BOUND_TOLERANCE = 1e-3


class WeightedShingles(NamedTuple):
    """The distinct shingles of a text as ascending 64-bit hashes, and their weights, which add up to 1."""

    hashes: np.ndarray
    weights: np.ndarray


def build_shingles(texts: pa.Array, size: int) -> Iterator[WeightedShingles]:
    """Each text's runs of `size` lower-cased words. A shorter text, even an empty one, is a single shingle.

    A shingle that occurs n times weighs 1 + ln n, so that repeats count but one repeated line cannot drown the rest.
    """
    for piece in iter_chunks(texts):
        words = split_words(piece)
        padded = np.insert(words.hashes(), offsets(words.per_text)[1:].repeat(size), 0)
        runs = np.zeros(len(padded) - size + 1, np.uint64)
        for place in range(size):
            runs = runs * _INCREMENT + padded[place : place + len(runs)]
        runs = _splitmix64_finalize(runs)
        for start, count in zip(
            offsets(words.per_text + size), np.maximum(words.per_text - size + 1, 1)
        ):
            hashes, repeats = np.unique(runs[start : start + count], return_counts=True)
            weights = 1 + np.log(repeats)
            yield WeightedShingles(hashes, weights / weights.sum())


def compute_signatures(bags: Sequence[WeightedShingles], registers: int) -> np.ndarray:
    """One row of registers per bag. Two bags agree in a register with a probability equal to their similarity.

    Every shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose arrivals each go to
    a random register. A register keeps the shingle that arrives first. A shingle stops drawing once it is later
    than all of its bag's registers, so a bag of n shingles costs O(n + m log m) draws and not n * m.
    """
    hashes, rates = map(np.concatenate, zip(*bags))
    owners = np.arange(len(bags)).repeat([len(bag.hashes) for bag in bags])
    earliest = np.full(len(bags) * registers, np.inf)
    winners = np.zeros(len(earliest), np.uint64)
    clocks, drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        count = drawn // 2 + 1
        bits = _splitmix64_finalize(
            np.arange(drawn + 1, drawn + count + 1, dtype=np.uint64)[:, None]
            * _INCREMENT
            + hashes
        )
        waits = -np.log(
            ((bits >> _REGISTER_BITS).view(np.int64) + 0.5) / 2 ** (64 - _REGISTER_BITS)
        )
        arrivals = clocks + waits.cumsum(axis=0) / rates
        chosen = (
            bits.view(np.int64) & ((1 << _REGISTER_BITS) - 1)
        ) * registers >> _REGISTER_BITS
        slots = (owners * registers + chosen).ravel()
        times = arrivals.ravel()
        np.minimum.at(earliest, slots, times)
        first = np.flatnonzero(times == earliest[slots])
        winners[slots[first]] = hashes[first % len(hashes)]
        racing = np.flatnonzero(
            arrivals[-1] < earliest.reshape(-1, registers).max(axis=1)[owners]
        )
        hashes = hashes[racing]
        rates = rates[racing]
        owners = owners[racing]
        clocks = arrivals[-1][racing]
        drawn += count
    return winners.view(np.int64).reshape(-1, registers)


def probability_jaccard(one: WeightedShingles, other: WeightedShingles) -> float:
    """The exact sum, over shared shingles i, of 1 / sum_j max(x_j / x_i, y_j / y_i).

    In order of x / y, the maximum is the second term up to i and the first term beyond, so running sums suffice.
    """
    _, in_one, in_other = np.intersect1d(
        one.hashes, other.hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(one.weights[in_one] / other.weights[in_other])
    x = one.weights[in_one[order]]
    y = other.weights[in_other[order]]
    return min(
        1.0, float(np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)))
    )


def find_spanning_edges(
    bags: Sequence[WeightedShingles], groups: Sequence[int], threshold: float
) -> Iterator[tuple[int, int]]:
    """Pairs of `groups` with similar bags: fewer than there are groups, and enough to connect all that have any."""
    shared = _compute_shared_weights(bags)
    # If the shingles that two bags share weigh s in one and t in the other, they are at most st / (s + t - st) alike.
    both = shared * shared.T
    may_match = both > (threshold - _BOUND_TOLERANCE) * (shared + shared.T - both)
    groups = np.array(groups)
    for one in np.flatnonzero(np.triu(may_match, 1).any(axis=1)):
        for other in (
            np.flatnonzero(may_match[one, one:] & (groups[one:] != groups[one])) + one
        ):
            if (
                groups[other] != groups[one]
                and probability_jaccard(bags[one], bags[other])
                >= threshold - ROUNDING_TOLERANCE
            ):
                yield int(groups[one]), int(groups[other])
                groups[groups == groups[other]] = groups[one]


def _compute_shared_weights(bags: Sequence[WeightedShingles]) -> np.ndarray:
    """In row i and column j, the weight that bag i gives to the shingles which it shares with bag j."""
    hashes, weights = map(np.concatenate, zip(*bags))
    owners = np.arange(len(bags)).repeat([len(bag.hashes) for bag in bags])
    order = np.argsort(hashes)
    _, holders = np.unique(hashes[order], return_counts=True)
    entries = order[(holders > 1).repeat(holders)]
    holders = holders[holders > 1]
    starts = offsets(holders)
    step = max(_MATRIX_CELLS // len(bags), 1)
    shared = np.zeros((len(bags), len(bags)))
    for first in range(0, len(holders), step):
        counts = holders[first : first + step]
        some = entries[starts[first] : starts[first + len(counts)]]
        matrix = np.zeros((len(bags), len(counts)), np.float32)
        matrix[owners[some], np.arange(len(counts)).repeat(counts)] = weights[some]
        shared += matrix @ np.sign(matrix).T
    return shared


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31
