"""Split delivered files into raw records: record_no, feed, received_at, raw_text.

Spark reads a multiline CSV file or a JSON array in a single task and discards the raw text. This module instead reads
every file in parallel input splits, as fragments delimited by newlines or commas. Record boundaries are derived from a
few numeric values per fragment, and the state shared between splits is limited to one row per split. The text itself is
shuffled once if any record spans multiple fragments, and not at all otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    last,
    lead,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    translate,
    when,
)

from cartlake.functions import csv_text
from cartlake.functions.values import map_lookup
from cartlake.model.feeds import Feed
from cartlake.plans.lineage import materialize, materialize_counting
from cartlake.plans.shapes import broadcast_if_small, union_all
from cartlake.plans.traversal import find_roots
from cartlake.sources.control import validate_control_totals
from cartlake.sources.filesystem import Folder

_SPLIT_KEYS = ["feed", "file", "split"]
_PIECES_PER_TASK = 100_000
_ARRAY_START, _ARRAY_END = r"\A\s*\[", r"\]\s*\z"
_OBJECT_ARRAY_START = _ARRAY_START + r"\s*(\{|\z)"


def read_delivery(
    spark: SparkSession, location: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Read each feed's raw records from `<location>/<feed name>`, which can be a file or a directory.

    A JSON file is read as an array of records if it starts with a bracket that is closed at the very end of the file.
    Other JSON files are read as one record per line, except that an unclosed array of objects is considered truncated
    and raises an error. Records are numbered by feed, file name and position. Feeds that include control totals are
    validated against them.
    """
    folder = Folder(spark, location)
    if missing_feeds := [feed.name for feed in feeds if not folder.exists(feed.name)]:
        raise FileNotFoundError(
            f"Missing in {folder.location}: {', '.join(missing_feeds)}."
        )
    for feed in feeds:
        validate_control_totals(spark, folder, feed.name)

    def read_fragments(selected_feeds: Sequence[Feed], separator: str) -> DataFrame:
        return union_all(
            _pieces(spark, folder.path(feed.name), feed, separator)
            for feed in selected_feeds
        )

    record_dfs = []
    if csv_feeds := [feed for feed in feeds if feed.is_csv]:
        lines = _number_fragments(read_fragments(csv_feeds, "\n"))
        record_dfs.append(
            _merge_spans(lines, _find_multiline_csv_spans(lines, csv_feeds), "\n")
        )
    if json_feeds := [feed for feed in feeds if not feed.is_csv]:
        entries_df, array_paths = _extract_json_array_entries(
            read_fragments(json_feeds, ",")
        )
        # Filtering on the file path stops Spark from opening array files, which may consist of a single huge line.
        record_dfs += [
            entries_df,
            read_fragments(json_feeds, "\n").filter(~col("file").isin(array_paths)),
        ]
    return _number_fragments(union_all(record_dfs)).selectExpr(
        "number AS record_no", "feed", "received_at", "text AS raw_text"
    )


def _pieces(spark: SparkSession, path: str, feed: Feed, separator: str) -> DataFrame:
    return spark.read.text(path, lineSep=separator).select(
        lit(feed.name).alias("feed"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("text"),
    )


def _number_fragments(fragments_df: DataFrame) -> DataFrame:
    """Materialize the fragments and assign a 1-based `number` using cumulative split sizes.

    The fragments must already be in order within each split.
    """
    indexed_df = materialize(
        fragments_df.withColumn("index", monotonically_increasing_id())
    )
    split_stats_df = indexed_df.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("pieces"), F.max("index").alias("last_index")
    )
    last_number = F.sum("pieces").over(Window.orderBy(*_SPLIT_KEYS))
    offsets_df = split_stats_df.select(
        *_SPLIT_KEYS, (last_number - col("last_index")).alias("shift")
    )
    joined_df = indexed_df.join(
        broadcast_if_small(*materialize_counting(offsets_df)), _SPLIT_KEYS
    )
    return joined_df.select(*fragments_df.columns, expr("index + shift AS number"))


def _find_multiline_csv_spans(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the `first` and `last` line number of each multiline CSV record.

    Lines are merged only if the result is a correctly quoted record with the feed's field count. Otherwise each line
    is treated as its own record, so an extra or missing quote corrupts only that line.
    """
    text = col("text")
    quote_prefixed_text = concat(lit('"'), text)
    quote_stats_df = lines.filter(text.contains('"')).select(
        *_SPLIT_KEYS,
        "number",
        when(csv_text.opens_quoted_field(text), csv_text.count_separators(text)).alias(
            "opens"
        ),
        when(
            csv_text.opens_quoted_field(quote_prefixed_text),
            csv_text.count_separators(quote_prefixed_text),
        ).alias("continues"),
        when(
            csv_text.closes_quoted_field(text),
            csv_text.count_separators(quote_prefixed_text),
        ).alias("closes"),
    )
    quote_stats_df, open_quote_count = materialize_counting(
        quote_stats_df, col("opens").isNotNull()
    )
    if not open_quote_count:
        return quote_stats_df.selectExpr("number AS first", "number AS last").limit(0)
    boundaries_df = _add_file_prefix_sum(
        quote_stats_df, coalesce("continues", lit(0)), "passed"
    ).filter("continues IS NULL")
    paired_df = _add_next_value(
        boundaries_df, struct("number", expr("passed + closes AS separators")), "next"
    )
    expected_separators = map_lookup(
        {feed.name: len(feed.fields) - 1 for feed in feeds}, col("feed")
    )
    spans_df = paired_df.filter(
        expr("opens + next.separators - passed") == expected_separators
    )
    spans_df = materialize(
        spans_df.selectExpr("number AS first", "next.number AS last")
    )
    # A line such as `",x` can end one span and start the next. In a chain of such spans, only every other one is valid.
    overlaps_df = spans_df.selectExpr("first AS node").join(
        spans_df.toDF("parent", "node"), "node", "left"
    )
    return spans_df.join(
        find_roots(overlaps_df).filter("depth % 2 = 0").selectExpr("node AS first"),
        "first",
    )


def _extract_json_array_entries(fragments_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the entries of the JSON files that consist of a single array, along with the paths of those files.

    Each collect to the driver returns at most one row per file, so it is comparable in size to a directory listing.
    """
    heads_df = fragments_df.filter("split = 0").withColumn(
        "index", monotonically_increasing_id()
    )
    array_start_flags = struct(
        *(col("text").rlike(pattern) for pattern in (_ARRAY_START, _OBJECT_ARRAY_START))
    )
    heads_df = (
        heads_df.groupBy("file")
        .agg(min_by(array_start_flags, "index").alias("head"))
        .select("file", "head.*")
    )
    if not (
        candidates := {
            file: has_objects
            for file, starts_array, has_objects in heads_df.collect()
            if starts_array
        }
    ):
        return fragments_df.limit(0), []
    fragments_df = _number_fragments(
        fragments_df.filter(col("file").isin(list(candidates)))
    )
    boundaries_df = materialize(_mark_json_entry_boundaries(fragments_df))
    first_array_close = F.min(
        when(col("leaves"), struct("number", "ends_there"))
    ).alias("exit")
    file_stats = boundaries_df.groupBy("file").agg(
        F.min("number").alias("first"), F.max("number").alias("last"), first_array_close
    )
    file_stats = file_stats.collect()
    if truncated_paths := [
        row.file for row in file_stats if row.exit is None and candidates[row.file]
    ]:
        raise ValueError(
            f"A JSON array has been cut off in {', '.join(sorted(truncated_paths))}."
        )
    array_stats = [
        row
        for row in file_stats
        if row.exit and row.exit.number == row.last and row.exit.ends_there
    ]
    array_paths, first_numbers, last_numbers = (
        [row[column] for row in array_stats] for column in ("file", "first", "last")
    )

    is_first = col("number").isin(first_numbers)
    is_last = col("number").isin(last_numbers)
    stripped_df = fragments_df.filter(col("file").isin(array_paths))
    for is_edge, bracket_pattern in ((is_first, _ARRAY_START), (is_last, _ARRAY_END)):
        stripped_df = stripped_df.withColumn(
            "text",
            when(is_edge, regexp_replace("text", bracket_pattern, "")).otherwise(
                col("text")
            ),
        )
    stripped_df = stripped_df.filter(
        ~(is_first & is_last & col("text").rlike(r"\A\s*\z"))
    )
    # A multi-fragment entry begins with a start-only fragment, and the next boundary is its end-only fragment.
    span_boundaries_df = boundaries_df.filter(
        col("file").isin(array_paths) & (col("starts_entry") != col("ends_entry"))
    )
    spans_df = (
        _add_next_value(span_boundaries_df, col("number"), "last")
        .filter("starts_entry")
        .selectExpr("number AS first", "last")
    )
    return _merge_spans(stripped_df, spans_df, ","), array_paths


def _mark_json_entry_boundaries(fragments_df: DataFrame) -> DataFrame:
    """Flag whether each JSON fragment starts or ends an entry of the top-level array, and whether it closes the array."""
    text_without_escapes = regexp_replace("text", r"(?s)\\.", "")

    def extract_brackets(prefix: str) -> Column:
        return regexp_replace(
            concat(lit(prefix), text_without_escapes), r'"[^"]*+"?|[^"\[\]{}]++', ""
        )

    # Whether a fragment starts inside a string depends on earlier fragments, so extract its brackets for both cases.
    stats_df = fragments_df.select(
        *_SPLIT_KEYS,
        "number",
        _count_characters(text_without_escapes, '"').alias("quotes"),
        array(extract_brackets(""), extract_brackets('"')).alias("cases"),
        col("text").rlike(_ARRAY_END).alias("shuts"),
    )
    stats_df = _add_file_prefix_sum(
        materialize(stats_df), col("quotes"), "quotes_before"
    )
    stats_df = stats_df.withColumn("brackets", expr("cases[int(quotes_before % 2)]"))

    def depth_delta(text: Column) -> Column:
        return 2 * _count_characters(text, "[{") - length(text)

    def update_depth(depth: Column, bracket: Column) -> Column:
        return nullif(depth + depth_delta(bracket), lit(0))

    brackets_except_last = regexp_extract_all("brackets", lit(".(?=.)"), 0)
    depth_before = col("depth")
    depth_after = col("depth") + depth_delta(col("brackets"))
    closes_early = (length("brackets") > 1) & aggregate(
        brackets_except_last, depth_before, update_depth
    ).isNull()
    ends_outside_string = expr("(quotes_before + quotes) % 2 = 0")
    return _add_file_prefix_sum(stats_df, depth_delta(col("brackets")), "depth").select(
        *_SPLIT_KEYS,
        "number",
        ((depth_before <= 1) & expr("quotes_before % 2 = 0")).alias("starts_entry"),
        ((depth_after <= 1) & ends_outside_string).alias("ends_entry"),
        (closes_early | (depth_after == 0)).alias("leaves"),
        (~closes_early & ends_outside_string & col("shuts")).alias("ends_there"),
    )


def _merge_spans(
    fragments_df: DataFrame, spans_df: DataFrame, separator: str
) -> DataFrame:
    """Concatenate the fragments of each (first, last) span into one record.

    Fixed-size chunks of consecutive fragments become the new splits. A span belongs to the chunk of its first fragment.
    """
    spans_df, span_count = materialize_counting(spans_df)
    if not span_count:
        return fragments_df.drop("number")

    def chunk_id(number_expr: str) -> Column:
        return expr(f"{number_expr} DIV {_PIECES_PER_TASK}")

    cross_chunk_spans_df = spans_df.filter(chunk_id("first") < chunk_id("last"))
    continuations_df = cross_chunk_spans_df.select(
        "*", explode(sequence(chunk_id("first") + 1, chunk_id("last"))).alias("split")
    )
    continuations_df = broadcast_if_small(*materialize_counting(continuations_df))
    chunked_df = fragments_df.withColumn("split", chunk_id("number")).join(
        continuations_df, "split", "left"
    )
    chunked_df = chunked_df.withColumn(
        "split", chunk_id("IF(number <= last, first, number)")
    ).drop("first", "last")
    span_markers_df = spans_df.select(
        chunk_id("first").alias("split"),
        col("first").alias("number"),
        struct("*").alias("span"),
    )
    latest_span = last("span", ignorenulls=True).over(
        Window.partitionBy("split").orderBy("number", "file")
    )
    with_span_df = (
        union_all([chunked_df, span_markers_df])
        .withColumn("span", latest_span)
        .filter("file IS NOT NULL")
    )
    merged_text = array_join(
        sort_array(collect_list(struct("number", "text")))["text"], separator
    )
    record_start = expr("IF(number <= span.last, span.first, number) AS first")
    records_df = with_span_df.groupBy(*_SPLIT_KEYS, "received_at", record_start).agg(
        merged_text.alias("text")
    )
    return records_df.sortWithinPartitions("first").drop("first")


def _add_file_prefix_sum(
    fragments_df: DataFrame, value: Column, name: str
) -> DataFrame:
    """Add a column with the sum of `value` over all preceding fragments in the same file."""
    split_totals_df = fragments_df.groupBy(*_SPLIT_KEYS).agg(
        F.sum(value).alias("total")
    )
    previous_splits_sum = F.sum("total").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("total")
    within_split_sum = (
        F.sum(value).over(Window.partitionBy(*_SPLIT_KEYS).orderBy("number")) - value
    )
    joined_df = fragments_df.join(
        split_totals_df.select(*_SPLIT_KEYS, previous_splits_sum.alias("carried")),
        _SPLIT_KEYS,
    )
    return joined_df.select(
        *fragments_df.columns, (col("carried") + within_split_sum).alias(name)
    )


def _add_next_value(fragments_df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column with `value` from the next input fragment in the same file. `value` must be non-null."""
    split_heads_df = fragments_df.groupBy(*_SPLIT_KEYS).agg(
        min_by(value, "number").alias("head")
    )
    next_split_head = lead("head").over(Window.partitionBy("file").orderBy("split"))
    next_within_split = lead(value).over(
        Window.partitionBy(*_SPLIT_KEYS).orderBy("number")
    )
    joined_df = fragments_df.join(
        split_heads_df.select(*_SPLIT_KEYS, next_split_head.alias("carried")),
        _SPLIT_KEYS,
    )
    return joined_df.select(
        *fragments_df.columns, coalesce(next_within_split, "carried").alias(name)
    )


def _count_characters(text: Column, characters: str) -> Column:
    return length(text) - length(translate(text, characters, ""))
