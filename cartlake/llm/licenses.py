"""License detection as an exact set-containment join of text blocks and templates (based on PPJoin, Xiao et al. 2008).

A block matches a template if it contains at least the threshold fraction of the template's distinct words, in any
order. The scan uses only DataFrame operations. Texts are read once and never shuffled: each block is reduced to the
words in the template vocabulary. The broadcast side of the join is built from the templates only.
"""

import math
import re
import string
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from cartlake.functions.values import typed_literal
from cartlake.llm.columns import find_indexes, text_or_empty, words
from cartlake.llm.license_notices import PHRASES, TEMPLATES
from cartlake.plans.lineage import keeping_only_result, materialize
from cartlake.plans.shapes import with_expensive_column

# After ASCII lowercasing, a word is a run of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Split after a line that ends a sentence or before a line with no words, so a line-wrapped notice stays in one block.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)(?<! v\.\r?\n)|(?=[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]*+\n))"

Templates = Sequence[tuple[str, str]]

_INDEX_TYPE = """array<struct<
    token: string, wanted_place: int, template: int, label: string, wanted: array<string>, needed: int
>>"""


@keeping_only_result
def find_blocks(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    threshold: float = 0.85,
    separator: str = BLOCK_END_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match blocks against (label, text) templates, returning doc_id, block, template, label, containment, shared.

    Texts are split into blocks on the `separator` regex. Block and template indexes are zero-based, and `shared`
    lists the words common to both, rarest first. Null or empty texts have no matches, and duplicate rows produce
    duplicate matches. Other columns are ignored.
    """
    features = _extract_text_features(docs, templates, {}, separator, id_col, text_col)
    return _similarity_join(features, templates, threshold).drop("key")


@keeping_only_result
def scan(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.85,
    separator: str = BLOCK_END_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect licenses in each row, returning doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    The base results cover exact phrase matches: their count, their labels, and the first and last start position
    (zero-based, or null). `labels` adds the labels of matching templates, unless the block is missing one of the
    template's nonzero version numbers. If a block matches several templates, a match is dropped when another covers a
    strict superset of its words, or the same words with higher containment. So 'CC BY-NC' is not also labeled 'CC BY',
    but two licenses in one block are both reported, as are ties. `score` is the highest containment, or 1 if a phrase
    matches.

    Null texts are treated as empty, with no labels and a score of 0, and long texts are not truncated. Rows with null
    or duplicate ids keep their own results. Other columns are ignored, and empty input produces empty output.
    """
    features = _extract_text_features(
        docs, templates, phrases, separator, id_col, text_col
    )
    versions = [
        [word for word in _tokenize(text) if word.isdecimal() and int(word)]
        for _, text in templates
    ]
    missing_versions = array_except(
        typed_literal(versions, "array<array<string>>")[col("template")], "shared"
    )
    matches = (
        _similarity_join(features, templates, threshold)
        .filter(size(missing_versions) == 0)
        .groupBy("key", "block")
    )
    block_matches = matches.agg(
        collect_list(struct("label", "containment", "shared")).alias("all")
    )

    def is_best(match: Column) -> Column:
        def is_better(other: Column) -> Column:
            is_superset = size(array_except(match["shared"], other["shared"])) == 0
            has_more_words = size(other["shared"]) > size(match["shared"])
            return is_superset & (
                has_more_words | (other["containment"] > match["containment"])
            )

        return ~exists("all", is_better)

    best_matches = block_matches.select("key", inline(F.filter("all", is_best)))
    doc_matches = best_matches.groupBy("key").agg(
        collect_set("label").alias("found"), F.max("containment").alias("containment")
    )
    base_labels = col("places.label")
    starts = col("places.start")
    return features.join(doc_matches, "key", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min(starts).alias("first_word"),
        array_max(starts).alias("last_word"),
        _format_labels(base_labels).alias("base_labels"),
        _format_labels(concat(base_labels, coalesce("found", array()))).alias("labels"),
        when(size("places") > 0, 1.0)
        .otherwise(coalesce("containment", lit(0.0)))
        .alias("score"),
    )


def _extract_text_features(
    docs: DataFrame,
    templates: Templates,
    phrases: Mapping[str, str],
    separator: str,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Extract a surrogate key, doc_id, n_words, phrase positions and per-block tokens in a single pass over the texts."""
    lowercased = translate(
        text_or_empty(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    df = docs.select(col(id_col).alias("doc_id"), lowercased.alias("text"))
    df = with_expensive_column(
        df,
        "blocks",
        transform(split("text", separator), lambda block: words(block, WORD_PATTERN)),
    )
    df = with_expensive_column(df, "words", flatten("blocks"))

    def filter_to_vocabulary(block: Column) -> Column:
        return array_distinct(
            F.filter(block, lambda word: word.isin(_build_vocabulary(templates)))
        )

    return materialize(
        df.select(
            monotonically_increasing_id().alias("key"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            _find_phrase_positions(col("words"), phrases).alias("places"),
            transform("blocks", filter_to_vocabulary).alias("blocks"),
        )
    )


def _find_phrase_positions(doc_words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(phrase: list[str], label: str) -> Column:
        def is_phrase_start(word: Column, index: Column) -> Column:
            return (word == phrase[0]) & (
                F.slice(doc_words, index + 1, len(phrase)) == lit(phrase)
            )

        starts = find_indexes(doc_words, is_phrase_start)
        has_all_words = forall(
            lit(phrase), lambda word: array_contains(doc_words, word)
        )
        positions = transform(
            starts,
            lambda start: struct(start.alias("start"), lit(label).alias("label")),
        )
        return when(has_all_words, positions).otherwise(array())

    matches = array(
        *(find_phrase(_tokenize(phrase), label) for phrase, label in phrases.items())
    )
    return flatten(matches.cast("array<array<struct<start: long, label: string>>>"))


def _similarity_join(
    features: DataFrame, templates: Templates, threshold: float
) -> DataFrame:
    """Join blocks to templates on prefix tokens, apply length and positional filters, then verify the overlap."""
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            f"A scan needs templates and a threshold in (0, 1], not {len(templates)} and {threshold}."
        )
    blocks = features.select(
        "key", "doc_id", posexplode("blocks").alias("block", "tokens")
    )
    # Safe to collect: this aggregates the whole corpus, but the result is bounded by the template vocabulary size.
    token_counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_order = sorted(
        _build_vocabulary(templates), key=lambda word: (token_counts.get(word, 0), word)
    )
    entries = list(_build_prefix_index(templates, token_order, threshold))
    prefix_index = features.sparkSession.range(1, numPartitions=1).select(
        inline(typed_literal(entries, _INDEX_TYPE))
    )

    candidates = blocks.filter(
        exists(
            "tokens", lambda token: token.isin([entry["token"] for entry in entries])
        )
    )
    sorted_tokens = array_intersect(
        typed_literal(token_order, "array<string>"), "tokens"
    )
    min_overlap = min(entry["needed"] for entry in entries)
    prefix = F.slice("ordered", 1, greatest(size("ordered") - min_overlap + 1, lit(0)))
    probes = with_expensive_column(candidates, "ordered", sorted_tokens).select(
        "*", posexplode(prefix).alias("place", "token")
    )
    verified = (
        probes.join(broadcast(prefix_index), "token")
        .filter("size(ordered) >= needed")
        .filter("least(size(ordered) - place, size(wanted) - wanted_place) >= needed")
        .withColumn("shared", array_intersect("ordered", "wanted"))
        # Emit each pair only for its rarest shared token, which avoids a shuffle to deduplicate.
        .filter("size(shared) >= needed AND array_position(shared, token) = 1")
    )
    return verified.selectExpr(
        "key",
        "doc_id",
        "block",
        "template",
        "label",
        "size(shared) / size(wanted) AS containment",
        "shared",
    )


def _build_prefix_index(
    templates: Templates, token_order: list[str], threshold: float
) -> Iterator[dict]:
    """Yield an entry per template prefix token: enough of the rarest tokens that any matching block must contain one."""
    rank = {word: position for position, word in enumerate(token_order)}
    for template_id, (label, text) in enumerate(templates):
        tokens = sorted(set(_tokenize(text)), key=rank.get)
        required_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        template = {
            "template": template_id,
            "label": label,
            "wanted": tokens,
            "needed": required_overlap,
        }
        for position in range(len(tokens) - required_overlap + 1):
            yield {"token": tokens[position], "wanted_place": position, **template}


def _build_vocabulary(templates: Templates) -> list[str]:
    return sorted({word for _, text in templates for word in _tokenize(text)})


def _tokenize(text: str) -> list[str]:
    tokens = re.findall(WORD_PATTERN, text.encode().lower().decode())
    if not tokens:
        raise ValueError(f"A template or phrase needs a word, and {text!r} has none.")
    return tokens


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
