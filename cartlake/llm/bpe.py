"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in the corpus only once.

A word is a match of the split pattern, such as ' the' or '!!'. Encoding has three steps:

1. Each task splits its texts into words and dictionary-encodes them per block of texts. Each text becomes a list of
   dictionary indices (`slots`). These lists are written once and never shuffled.
2. Each block's distinct words are exploded, batched by block and hash bucket (`range`), and shuffled by bucket, so each
   distinct word is encoded by a single task. Even the most frequent word is shuffled only once per block.
3. The token ids are joined back to their block, where each text is reassembled in word order.
"""

import base64
import heapq
import math
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.types import StructType

from cartlake.functions.values import typed_literal
from cartlake.llm.batches import offsets, iter_chunks
from cartlake.llm.columns import text_or_empty, unpack_rows
from cartlake.plans.lineage import materialize_bucketed
from cartlake.session import get_shuffle_partitions

# The published pre-tokenization pattern for the 50,000-token vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
BLOCK_BYTES = 32 << 20

# Minimum number of hash buckets. A task caches the distinct words of one bucket at a time.
_MIN_RANGES = 256
# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"
_INVALID_HEX_MARKER = "??"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to token id, which is also the merge rank, and the pattern that splits words."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )


def read_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a local file of 'base64-token rank' lines. Defaults to the 50k vocabulary in `TOKENIZER_DIR`."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
    ) as ranks_file:
        entries = (line.split() for line in ranks_file if line.strip())
        return Vocabulary(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the text column with the `token_ids` of the full text. No special tokens are used.

    All rows are preserved, including duplicates, and other columns pass through. Null or empty text yields no ids.
    A task holds one block in memory at a time: about `block_bytes`, or a single text if that is larger. Empty input
    yields empty output, and an existing `token_ids` column is overwritten.
    """
    passthrough_cols = [
        docs[i] for i, name in enumerate(docs.columns) if name != text_col
    ]
    # Parquet cannot store an empty struct, so add a placeholder for the result field.
    row = struct(*passthrough_cols).withField("token_ids", lit(0))
    texts = docs.select(row.alias("row"), text_or_empty(text_col).alias("text"))
    split_fn = partial(
        _split_into_blocks, pattern=vocabulary.pattern, block_bytes=block_bytes
    )
    schema = _build_schema_with_row(
        texts, "block long, slots array<int>, first_slot int, new_words array<string>"
    )
    # Slots are already dictionary-encoded; Parquet dictionary encoding on top would only hurt compression.
    blocks = materialize_bucketed(
        texts.mapInArrow(split_fn, schema),
        "block",
        {"parquet.enable.dictionary": "false"},
    )

    num_partitions = get_shuffle_partitions(docs.sparkSession)

    def get_hash_bucket(word: Column) -> Column:
        return pmod(
            F.hash(word), num_partitions * math.ceil(_MIN_RANGES / num_partitions)
        )

    exploded = blocks.select(
        "block", "first_slot", posexplode("new_words").alias("place", "word")
    )
    words_by_slot = sort_array(
        collect_list(struct(expr("first_slot + place"), "word"))
    )["word"]
    packed_words = call_function(
        "array_join", words_by_slot, lit(_WORD_SEPARATOR).cast("string")
    ).cast("binary")
    word_batches = exploded.groupBy(
        "block", get_hash_bucket(col("word")).alias("range")
    ).agg(packed_words.alias("words"))
    encoded = _encode_word_batches(
        word_batches.repartitionById(num_partitions, "range"), vocabulary
    )

    indexed_texts = blocks.withColumn(
        "new_ranges", transform("new_words", get_hash_bucket)
    ).drop("new_words")
    cogrouped = indexed_texts.groupBy("block").cogroup(encoded.groupBy("block"))
    return unpack_rows(
        cogrouped.applyInArrow(
            _reassemble_token_ids,
            _build_schema_with_row(blocks, "token_ids array<int>"),
        ),
        "token_ids",
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column. Cast it to string to get the text.

    The result is null if the array is null or contains a null or unknown id. Each row is decoded independently,
    regardless of its length, and an existing `decoded` column is overwritten.
    """
    bytes_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    return df.withColumn("decoded", lookup_token_bytes(col(ids_col), bytes_by_id))


def lookup_token_bytes(token_ids: Column, bytes_by_id: Mapping[int, bytes]) -> Column:
    """Look up the bytes of each token id and concatenate them in order. Returns null if any id has no match.

    This is a map-side join. The lookup table's size depends only on the vocabulary, so it is embedded in the plan as
    an array literal indexed by id, and the id arrays are neither exploded nor shuffled.
    """
    hex_tokens = [
        bytes_by_id[token_id].hex() if token_id in bytes_by_id else None
        for token_id in range(max(bytes_by_id) + 1)
    ]
    hex_lookup = typed_literal(hex_tokens, "array<string>")
    return unhex(
        array_join(
            transform(token_ids, lambda token_id: get(hex_lookup, token_id)),
            "",
            _INVALID_HEX_MARKER,
        )
    )


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return the token ids of one word.

    Adjacent pairs are merged lowest rank first, and leftmost first on ties. A heap keeps this fast for long words.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Linked list of segments, indexed by start offset: the segment's end (0 once merged) and its predecessor's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(word[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class _WordIndexer(dict):
    """Assigns each distinct word in a block an index (slot), in order of first appearance."""

    def __init__(self) -> None:
        super().__init__()
        self.words: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = slot = len(self.words)
        self.words.append(word)
        return slot


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each text as word slots, and list the words it adds to its block's dictionary."""
    find_words = regex.compile(pattern).findall
    block_id = TaskContext.get().partitionId() << 32
    bytes_used = 0
    indexer = _WordIndexer()
    for batch in batches:
        row_offset = 0
        for texts in iter_chunks(batch["text"]):
            if bytes_used >= block_bytes:
                block_id = block_id + 1
                bytes_used = 0
                indexer = _WordIndexer()
            rows = batch["row"].slice(row_offset, len(texts))
            dict_sizes, slots_per_text = [len(indexer)], []
            for text in texts.to_pylist():
                slots_per_text.append(
                    np.fromiter(
                        map(indexer.__getitem__, find_words(text, concurrent=False)),
                        np.int32,
                    )
                )
                dict_sizes.append(len(indexer))
            text_offsets = offsets([len(text_slots) for text_slots in slots_per_text])
            new_words = pa.array(indexer.words[dict_sizes[0] :], pa.string())
            yield pa.record_batch(
                {
                    "row": rows,
                    "block": np.full(len(texts), block_id),
                    "slots": pa.ListArray.from_arrays(
                        text_offsets, np.concatenate(slots_per_text)
                    ),
                    "first_slot": pa.array(dict_sizes[:-1], pa.int32()),
                    "new_words": pa.ListArray.from_arrays(
                        offsets(np.diff(dict_sizes)), new_words
                    ),
                }
            )
            row_offset = row_offset + len(texts)
            bytes_used = bytes_used + texts.nbytes + rows.nbytes


def _encode_word_batches(word_batches: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each (block, range, words) row into flattened token `ids` and the per-word token counts in `lengths`."""
    broadcast_ranks = word_batches.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_encode = cache(partial(merge_bytes, ranks=broadcast_ranks.value))
        for batch in batches:
            word_lists = [
                words.split(_WORD_SEPARATOR) for words in batch["words"].to_pylist()
            ]
            ids = pa.array(
                [cached_encode(word) for words in word_lists for word in words],
                pa.list_(pa.int32()),
            )
            row_offsets = offsets([len(words) for words in word_lists])
            result_arrays = pa.ListArray.from_arrays(
                row_offsets, ids.value_lengths()
            ), _concatenate_lists(ids, row_offsets)
            yield pa.record_batch(
                [batch["block"], batch["range"], *result_arrays],
                ["block", "range", "lengths", "ids"],
            )

    schema = "block long, range int, lengths array<int>, ids array<int>"
    return word_batches.groupBy("range").applyInArrow(encode_bucket, schema)


def _reassemble_token_ids(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Build the token ids of each text in a block by looking up its word slots in the encoded words (`answers`)."""
    buckets_by_slot = pc.list_flatten(
        texts["new_ranges"].take(pc.sort_indices(texts["first_slot"]))
    )
    answers = answers.sort_by("range")
    lengths, ids = (
        pc.list_flatten(answers[name]).to_numpy() for name in ("lengths", "ids")
    )
    # The encoded words are ordered by hash bucket, then by slot within each bucket.
    positions = pc.rank(buckets_by_slot, tiebreaker="first").to_numpy() - 1
    ids_by_slot = pa.ListArray.from_arrays(offsets(lengths), ids).take(positions)
    token_ids = [
        _concatenate_lists(
            ids_by_slot.take(slots.flatten()), offsets(slots.value_lengths().to_numpy())
        )
        for chunk in texts["slots"].chunks
        for slots in iter_chunks(chunk)
    ]
    return pa.table({"row": texts["row"], "token_ids": pa.chunked_array(token_ids)})


def _concatenate_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _build_schema_with_row(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema["row"], *StructType.fromDDL(columns_ddl)]).toNullable()
