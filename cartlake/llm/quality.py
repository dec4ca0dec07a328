"""Text quality filters with cutoffs calibrated to bound the false rejection rate on good documents.

A rule scores a text from 0 to 1 and rejects it if the score exceeds a cutoff. The rules and the grid of cutoffs are
fixed in advance, so labelled documents serve as a holdout set for testing each cutoff ("Learn then Test", Angelopoulos
et al. 2021). The module uses only DataFrame operations.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from cartlake.llm.columns import (
    WORD_PATTERN,
    bind_once,
    pack_rows,
    ratio_or_zero,
    text_or_empty,
    unpack_rows,
    words,
)
from cartlake.plans.lineage import keeping_only_result, materialize
from cartlake.plans.ranking import first_per_group
from cartlake.plans.shapes import (
    broadcast_if_small,
    skew_join_aggregate,
    with_expensive_column,
)

# Thresholds for the base rules, which always apply and need no labels.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

SYMBOL_PATTERN = r"[#*$%&|<>]"
CUTOFF_STEPS = 1000
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

Rules = Mapping[str, Column]


def default_rules() -> Rules:
    """Return the default rules as scores from 0 to 1 over `METRIC_COLUMNS`. Higher scores mean less prose-like text."""
    return {
        "symbols": ratio_or_zero("n_symbols", "word_chars"),
        "capitals": ratio_or_zero("n_capitals", "word_chars"),
        "duplicate_lines": ratio_or_zero("n_dup_lines", "n_lines"),
        "repeated_words": ratio_or_zero("n_repeat_words", "n_words"),
        "long_words": 1 - ratio_or_zero("n_words", "word_chars"),
    }


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of `METRIC_COLUMNS` computed over the full text. All metrics are 0 for null text.

    Only lines containing a word are counted, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by any 8-gram that occurs more than once in the text.
    """

    def build_metrics(parsed: Column) -> Column:
        full_text = parsed["text"]
        text_words = parsed["words"]
        lines = parsed["lines"]
        values = (
            size(text_words),
            F.length(array_join(text_words, "")),
            regexp_count(full_text, lit(SYMBOL_PATTERN)),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(text_words),
            size(lines),
            regexp_count(full_text, lit(r"\p{Lu}")),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    def tokenize(full_text: Column) -> Column:
        lines = F.filter(split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return struct(
            full_text.alias("text"),
            words(full_text).alias("words"),
            lines.alias("lines"),
        )

    return bind_once(bind_once(text_or_empty(text), tokenize), build_metrics)


@keeping_only_result
def calibrate(
    examples: DataFrame,
    label_col: str = "quality",
    stratum_col: str = "lang",
    text_col: str = "text",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Rules | None = None,
) -> DataFrame:
    """Select cutoffs from good (1) and bad (0) examples. Returns stratum, rule, cutoff, n_good, good_rejected, bad_rejected.

    With probability `confidence`, the combined rules reject at most a fraction `risk` of the good documents that pass
    the base rules, in all strata simultaneously. This assumes the examples are independent samples of those documents.

    The error probability is split equally across (stratum, rule) pairs (Bonferroni correction). The risk is split
    equally among the first k rules, where k is as large as the stratum's number of good examples allows. Each rule's
    cutoffs are tested with an exact binomial test, from most to least lenient, until one fails; fixed-sequence testing
    needs no further correction. The passing cutoff with the fewest misclassified examples is selected, with ties going
    to the most lenient. A rule is omitted if no passing cutoff rejects more bad examples than good ones.

    Null is treated as a regular stratum. Rows with null labels, texts that fail the base rules and all other columns
    are ignored. Duplicate rows are counted separately, and empty input produces no cutoffs.
    """
    if not (0 < risk < 1 and 0.5 < confidence < 1):
        raise ValueError(
            f"The risk must lie in (0, 1) and the confidence in (0.5, 1), not {risk} and {confidence}."
        )
    rules = rules or default_rules()
    is_good = col("row")[label_col].cast("int") == 1
    metrics = _with_text_metrics(
        examples.filter(col(label_col).isNotNull()), text_col, stratum_col
    ).filter("NOT base_failed")
    histogram = materialize(
        metrics.select(
            "stratum", is_good.alias("is_good"), inline(_quantize_scores(rules))
        )
        .groupBy("stratum", "rule", "step")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )
    alpha = (1 - confidence) / (
        max(histogram.select("stratum").distinct().count(), 1) * len(rules)
    )

    # Each window partition has at most one row per grid step, regardless of the number of examples in the stratum.
    cumulative_window = Window.partitionBy("stratum", "rule").orderBy(desc("step"))
    candidates = histogram.withColumns(
        {
            f"{label}_rejected": F.sum(label).over(cumulative_window)
            for label in ("good", "bad")
        }
    )
    sample_sizes = histogram.groupBy("stratum", "rule").agg(
        F.sum("good").alias("n_good")
    )
    # The lowest failure rate bound this sample size can support, even with zero observed failures.
    min_rate = 1 - F.pow(alpha, 1 / greatest("n_good", lit(1)))
    rule_count = least(greatest(floor(risk / min_rate), lit(1)), lit(len(rules)))
    limits = sample_sizes.filter(
        array_position(lit(list(rules)), col("rule")) <= rule_count
    )
    limits = limits.withColumn(
        "allowed", max_allowed_failures(col("n_good"), risk / rule_count, alpha)
    )
    gain = col("bad_rejected") - col("good_rejected")
    passing = (
        candidates.join(limits, ["stratum", "rule"])
        .filter("good_rejected <= allowed")
        .filter(gain > 0)
    )
    return first_per_group(
        passing, ["stratum", "rule"], [gain.desc(), desc("step")]
    ).select(
        col("stratum.value").alias("stratum"),
        "rule",
        ((col("step") - 1) / CUTOFF_STEPS).alias("cutoff"),
        "n_good",
        "good_rejected",
        "bad_rejected",
    )


def apply_quality_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    text_col: str = "text",
    rules: Rules | None = None,
) -> DataFrame:
    """Add `METRIC_COLUMNS`, `base_failed`, `failed_rules` (the calibrated rules that failed) and `kept` to each row.

    A text fails the base rules if it has fewer than 20 words or more than 30% of them are repeated, so null and empty
    texts fail. A score equal to its cutoff passes. In a stratum without cutoffs, only the base rules apply. Each row,
    including duplicates, is evaluated independently on its full text within its own partition. Empty input produces
    empty output, and input columns named like an output column are overwritten.
    """
    cutoff_map = map_from_entries(collect_list(struct("rule", "cutoff"))).alias(
        "cutoffs"
    )
    cutoffs_by_stratum = cutoffs.groupBy(
        _null_safe_key("stratum").alias("stratum")
    ).agg(cutoff_map)
    metrics = _with_text_metrics(docs, text_col, stratum_col)
    evaluated = skew_join_aggregate(
        metrics,
        broadcast_if_small(cutoffs_by_stratum, cutoffs.count()),
        ["stratum"],
        "left",
    )

    def exceeds_cutoff(score: Column) -> Column:
        return score["step"] / CUTOFF_STEPS > try_element_at("cutoffs", score["rule"])

    evaluated = evaluated.withColumn(
        "failed_rules",
        F.filter(_quantize_scores(rules or default_rules()), exceeds_cutoff)["rule"],
    )
    evaluated = evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )
    return unpack_rows(
        evaluated, *METRIC_COLUMNS, "base_failed", "failed_rules", "kept"
    )


def max_allowed_failures(trials: Column, rate: Column, alpha: float) -> Column:
    """Return the most failures in `trials` that still rule out a rate above `rate` at significance `alpha`, or -1 if none.

    This is the largest k with P(Binomial(trials, rate) <= k) <= alpha, which is where the Clopper-Pearson upper bound
    reaches the rate. Terms are summed in log space and only up to the mean, which is sufficient for any alpha below 0.5.
    """

    def build_state(log_term: Column, log_sum: Column, allowed: Column) -> Column:
        return struct(
            log_term.alias("log_term"),
            log_sum.alias("log_sum"),
            allowed.cast("long").alias("allowed"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        next_term = acc["log_term"] + log((trials - k) / (k + 1) * (rate / (1 - rate)))
        next_sum = next_term + log1p(exp(acc["log_sum"] - next_term))
        return build_state(
            next_term,
            next_sum,
            when(acc["log_sum"] <= math.log(alpha), k).otherwise(acc["allowed"]),
        )

    log_prob_zero = trials * log1p(-rate)
    failure_counts = sequence(lit(0), floor(trials * rate))
    return aggregate(
        failure_counts, build_state(log_prob_zero, log_prob_zero, lit(-1)), add_term
    )["allowed"]


def _with_text_metrics(docs: DataFrame, text_col: str, stratum_col: str) -> DataFrame:
    rows = pack_rows(docs, text=col(text_col), stratum=_null_safe_key(stratum_col))
    rows = with_expensive_column(rows, "measures", compute_text_metrics("text")).select(
        "row", "stratum", "measures.*"
    )
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return rows.withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)


def _null_safe_key(column: str) -> Column:
    """Wrap the column in a struct to get a null-safe join key."""
    return struct(col(column).cast("string").alias("value"))


def _quantize_scores(rules: Rules) -> Column:
    """Return an array of (rule, step), with each score clamped to [0, 1] and rounded up to the cutoff grid."""
    steps = (
        ceil(least(greatest(score, lit(0)), lit(1)) * CUTOFF_STEPS)
        for score in rules.values()
    )
    return array(
        *(
            struct(lit(name).alias("rule"), step.alias("step"))
            for name, step in zip(rules, steps)
        )
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting their 64-bit hashes and comparing neighbours."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            bind_once(
                bind_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    starts = sequence(lit(1), size(text_words) - (REPEAT_WINDOW - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(text_words, start, REPEAT_WINDOW))
    )
    return when(
        size(text_words) > REPEAT_WINDOW, bind_once(hashes, count_from_hashes)
    ).otherwise(0)
