"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_CHUNK_ELEMENTS = 1 << 20
_CHUNK_ROWS = 512


class TokenizedTexts(NamedTuple):
    """The words of some texts, one text after the other, as indexes into their distinct `spellings`."""

    spellings: list[str]
    indexes: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        return np.fromiter(
            (xxh3_64_intdigest(word.encode()) for word in self.spellings), np.uint64
        )[self.indexes]


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Cut texts or lists into runs of whole rows of about a million elements, which bounds a task's work arrays."""
    is_list = pa.types.is_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    costs = np.maximum(lengths, _CHUNK_ELEMENTS // _CHUNK_ROWS)
    _, starts, counts = np.unique(
        offsets(costs)[:-1] // _CHUNK_ELEMENTS, return_index=True, return_counts=True
    )
    return (values.slice(start, count) for start, count in zip(starts, counts))


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case texts without nulls and split them at white space."""
    encoded, per_text = dictionary_encode_words(texts)
    return TokenizedTexts(
        encoded.dictionary.to_pylist(), encoded.indices.to_numpy(), per_text
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of `split_words` without leaving Arrow, and their number in each text."""
    # After white space at the very end, Arrow looks at the byte behind the text, and may then not split there.
    lists = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(pc.utf8_lower(texts)))
    parts = lists.flatten()
    is_word = pc.not_equal(parts, "")
    owners = pc.list_parent_indices(lists).filter(is_word).to_numpy()
    return parts.filter(is_word).dictionary_encode(), np.bincount(
        owners, minlength=len(texts)
    )
