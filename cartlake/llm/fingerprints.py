"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher 2011; Eppstein et al. 2011).

The 64-bit digest of each distinct paragraph is inserted into one cell in each of three subtables. A cell stores the
number of digests, their XOR and the XOR of their checksums. Subtracting two tables cancels out the paragraphs common
to both versions. A pure cell (one with a single remaining digest) can be decoded directly, and peeling that digest
from its other cells may produce more pure cells.

A table (sketch) is stored as a sparse array of its non-empty cells. Every step is a row-level column expression, so
no shuffle is needed and no step costs more than sorting the row's paragraphs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartlake.llm.columns import (
    bind_once,
    pack_rows,
    find_indexes,
    text_or_empty,
    unpack_rows,
)
from cartlake.plans.shapes import with_expensive_column

# Number of cells per subtable. Usually enough to decode a difference of up to about 25 paragraphs.
DEFAULT_WIDTH = 16

_NUM_HASHES = 3
_GROWTH_FACTOR = 4
_MAX_WIDTH = 1 << 60
_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_RESULT_COLUMNS = ("decoded", "width", "removed", "added", "likeness")


def split_paragraphs(text: Column | str) -> Column:
    """Split the text into trimmed, non-blank lines. Null text yields an empty array."""
    lines = split(text_or_empty(text), "\n")
    return array_remove(
        transform(lines, lambda line: btrim(line, lit(_WHITESPACE_CHARS))), ""
    )


def digest(paragraph: Column) -> Column:
    """Return the 64-bit hash that identifies a paragraph in comparison results."""
    return xxhash64(paragraph)


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Encode the text's set of paragraphs as a string of at most `3 * width` cells, empty if there are none."""
    return _serialize_cells(
        _build_sketch(_hash_paragraphs(text), _validate_width(width))
    )


def compare_fingerprints(
    pairs_df: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare two stored fingerprints of the given `width` in each row, without needing the source texts.

    Adds `decoded`, `width`, `removed`, `added` and `likeness`, as in `compare_versions`. If the difference is too
    large to decode, `decoded` is false and the last three columns are null. Null fingerprints are treated as empty.
    """
    packed_df = pack_rows(
        pairs_df,
        old_sketch=_deserialize_cells(old_col),
        new_sketch=_deserialize_cells(new_col),
    )
    decode_result = _decode_difference(
        col("old_sketch"), col("new_sketch"), _validate_width(width)
    )
    return unpack_rows(_with_diff_columns(packed_df, decode_result), *_RESULT_COLUMNS)


def compare_versions(
    pairs_df: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Fingerprint two texts in each row and compute their paragraph-level diff.

    Adds `old_fingerprint` and `new_fingerprint`, the sorted digests of the `removed` and `added` paragraphs, and
    `likeness`, the Jaccard similarity of the paragraph sets. If decoding fails, both sketches are rebuilt at four
    times the width until it succeeds, so `decoded` is true and `width` reports the width that succeeded.

    Paragraph order and duplicate paragraphs are ignored. Null text is treated as empty, and two empty texts have a
    `likeness` of 1. Texts may be of any length. Rows are compared independently and are not deduplicated. Empty input
    produces empty output, and result columns replace input columns of the same name.
    """
    initial_width = _validate_width(width)
    old_digests = col("old")
    new_digests = col("new")
    packed_df = pack_rows(
        pairs_df, old=_hash_paragraphs(old_col), new=_hash_paragraphs(new_col)
    )
    packed_df = packed_df.withColumns(
        {
            "old_sketch": _build_sketch(old_digests, initial_width),
            "new_sketch": _build_sketch(new_digests, initial_width),
        }
    )
    packed_df = packed_df.withColumn(
        "first_try",
        _decode_difference(col("old_sketch"), col("new_sketch"), initial_width),
    )

    def retry_decode(result: Column, retry_width: Column) -> Column:
        return when(_is_decoded(result), result).otherwise(
            _decode_difference(
                _build_sketch(old_digests, retry_width),
                _build_sketch(new_digests, retry_width),
                retry_width,
            )
        )

    retry_widths = [
        next_width
        for step in range(1, 31)
        if (next_width := width * _GROWTH_FACTOR**step) <= _MAX_WIDTH
    ]
    diff_df = _with_diff_columns(
        packed_df,
        aggregate(lit(retry_widths).cast("array<long>"), "first_try", retry_decode),
    )
    fingerprint_cols = {
        f"{side}_fingerprint": _serialize_cells(col(f"{side}_sketch"))
        for side in ("old", "new")
    }
    return unpack_rows(
        diff_df.withColumns(fingerprint_cols), *fingerprint_cols, *_RESULT_COLUMNS
    )


def _with_diff_columns(df: DataFrame, decode_expr: Column) -> DataFrame:
    result = col("outcome")

    def get_digests(sign: int) -> Column:
        matching_entries = F.filter(
            result["peeled"], lambda entry: entry["sign"] == sign
        )
        return when(_is_decoded(result), sort_array(matching_entries["digest"]))

    diff_cols = {
        "decoded": _is_decoded(result),
        "width": result["width"],
        "removed": get_digests(1),
    }
    df = with_expensive_column(df, "outcome", decode_expr).withColumns(
        {**diff_cols, "added": get_digests(-1)}
    )
    old_size = (
        aggregate("old_sketch", lit(0), lambda acc, cell: acc + cell["count"])
        / _NUM_HASHES
    )
    union_size = old_size + array_size("added")
    jaccard_similarity = when(union_size == 0, 1.0).otherwise(
        (old_size - array_size("removed")) / union_size
    )
    return df.withColumn("likeness", jaccard_similarity)


def _validate_width(width: int) -> Column:
    if not 1 <= width <= _MAX_WIDTH:
        raise ValueError(f"The width must lie between 1 and {_MAX_WIDTH}, not {width}.")
    return lit(width).cast("long")


def _hash_paragraphs(text: Column | str) -> Column:
    return array_distinct(transform(split_paragraphs(text), digest))


def _checksum(value: Column) -> Column:
    return xxhash64(value, lit(_NUM_HASHES))


def _build_cell(
    index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    return struct(
        index.alias("index"),
        count.alias("count"),
        digest_xor.alias("digests"),
        checksum_xor.alias("checks"),
    )


def _build_digest_cells(value: Column, count: Column, width: Column) -> Column:
    """Build the three cells that insert a digest into a sketch (count 1) or delete it (count -1)."""
    indexes = (
        pmod(xxhash64(value, lit(subtable)), width) * _NUM_HASHES + subtable
        for subtable in range(_NUM_HASHES)
    )
    return array(
        *(_build_cell(index, count, value, _checksum(value)) for index in indexes)
    )


def _add_up(cells: Column) -> Column:
    """Merge cells with the same index, drop those that cancel out, and return the rest sorted by index."""

    def merge_cells(acc: Column, cell: Column) -> Column:
        digest_xor, checksum_xor = (
            acc[field].bitwiseXOR(cell[field]) for field in ("digests", "checks")
        )
        return _build_cell(
            acc["index"], acc["count"] + cell["count"], digest_xor, checksum_xor
        )

    def merge_by_index(sorted_cells: Column) -> Column:
        def merge_group(start: Column, end: Column) -> Column:
            return aggregate(
                F.slice(sorted_cells, start + 2, end - start - 1),
                sorted_cells[start],
                merge_cells,
            )

        def merge_groups(starts: Column) -> Column:
            ends = array_append(F.slice(starts, 2, size(starts)), size(sorted_cells))
            return zip_with(starts, F.slice(ends, 1, size(starts)), merge_group)

        return bind_once(
            find_indexes(
                sorted_cells,
                lambda cell, i: (i == 0)
                | (cell["index"] != sorted_cells[i - 1]["index"]),
            ),
            merge_groups,
        )

    return F.filter(
        bind_once(sort_array(cells), merge_by_index),
        lambda cell: (cell["checks"] != 0) | (cell["count"] != 0),
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    return _add_up(
        flatten(
            transform(digests, lambda value: _build_digest_cells(value, lit(1), width))
        )
    )


def _decode_difference(old_sketch: Column, new_sketch: Column, width: Column) -> Column:
    """Subtract two sketches and decode the difference by peeling.

    Returns a struct with the `width`, the remaining `cells` and the `peeled` (digest, sign) entries.
    """

    def build_state(cells: Column, peeled: Column, is_stalled: Column) -> Column:
        return struct(
            width.alias("width"),
            cells.alias("cells"),
            peeled.alias("peeled"),
            is_stalled.alias("stuck"),
        )

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checks"] == _checksum(cell["digests"])
        )

    def to_entry(cell: Column) -> Column:
        return struct(cell["digests"].alias("digest"), cell["count"].alias("sign"))

    def peel_round(state: Column, _: Column) -> Column:
        def remove_entries(entries: Column) -> Column:
            inverse_cells = flatten(
                transform(
                    entries,
                    lambda entry: _build_digest_cells(
                        entry["digest"], -entry["sign"], width
                    ),
                )
            )
            cells = _add_up(concat(state["cells"], inverse_cells))
            return build_state(
                cells, concat(state["peeled"], entries), size(entries) == 0
            )

        pure_entries = transform(F.filter(state["cells"], is_pure), to_entry)
        return when(state["stuck"], state).otherwise(
            bind_once(_array_distinct_by_sort(pure_entries), remove_entries)
        )

    def peel(cells: Column) -> Column:
        # Each round either permanently empties a cell or ends decoding, so one round per cell is always enough.
        empty_entries = array().cast("array<struct<digest: long, sign: int>>")
        return aggregate(
            cells, build_state(cells, empty_entries, lit(False)), peel_round
        )

    negated_sketch = transform(
        new_sketch,
        lambda cell: _build_cell(
            cell["index"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return bind_once(_add_up(concat(old_sketch, negated_sketch)), peel)


def _array_distinct_by_sort(entries: Column) -> Column:
    """Deduplicate entries by digest using a sort, since Spark's `array_distinct` is quadratic on structs."""

    def drop_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (i == 0)
            | (entry["digest"] != sorted_entries[i - 1]["digest"]),
        )

    return bind_once(sort_array(entries), drop_adjacent_duplicates)


def _is_decoded(result: Column) -> Column:
    return size(result["cells"]) == 0


def _serialize_cells(cells: Column) -> Column:
    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ":",
            cell["index"],
            cell["count"],
            F.hex(cell["digests"]),
            F.hex(cell["checks"]),
        )

    return array_join(transform(cells, serialize_cell), " ")


def _deserialize_cells(serialized: Column | str) -> Column:
    def parse_cell(fields: Column) -> Column:
        digest_xor, checksum_xor = (
            conv(fields[position], 16, -10).cast("long") for position in (2, 3)
        )
        return _build_cell(
            fields[0].cast("long"), fields[1].cast("int"), digest_xor, checksum_xor
        )

    cells = array_remove(split(text_or_empty(serialized), " "), "")
    return transform(cells, lambda cell: bind_once(split(cell, ":"), parse_cell))
