"""Resample a corpus to target token shares using iterative proportional fitting (Deming and Stephan 1940).

A cell is one combination of dimension values, such as a source, a language and a topic. Raking scales the cell
weights to match each dimension's targets in turn, until all targets are met. Documents are then sampled by their
cell's weight. The module uses only DataFrame operations, and only the per-cell token sums are shuffled.
"""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cartlake.llm.columns import (
    bind_once,
    pack_rows,
    find_indexes,
    ratio_or_zero,
    text_or_empty,
    unpack_rows,
)
from cartlake.plans.lineage import (
    keeping_only_result,
    materialize,
    materialize_counting,
)
from cartlake.plans.shapes import (
    broadcast_if_small,
    skew_join_aggregate,
    union_all,
    with_expensive_column,
)

log = logging.getLogger(__name__)

_ITERATIONS_PER_PASS = 5
# Up to this many cells, raking in a single task is faster than launching a distributed job.
_CELLS_PER_TASK = 100_000
# Cap the weights, which would otherwise overflow when a target is infeasible.
_MAX_WEIGHT = 1e12
# Correlated dimensions undo each other's corrections, which slows convergence. Raising corrections to this power
# converges to the same weights faster (successive over-relaxation), and is stable for corrections within these bounds.
_OVERSHOOT, _SMALL_CORRECTIONS = 1.8, (0.5, 1.5)


@dataclass(frozen=True)
class TemperatureTarget:
    """A temperature sampling target: each value's share is proportional to its token count raised to `exponent`.

    An exponent of 1 preserves the original shares, and 0 makes them uniform. Rare values have few tokens available,
    so a value's sampling rate is capped at the midpoint of the mixture's `token_share` and `max_epochs`. This leaves
    headroom for the other dimensions, and the shortfall is redistributed to the other values.

    Correlated dimensions, such as topic and language, cannot be temperature-scaled independently because their
    targets would conflict. Set `within` to an earlier dimension to split the target of each of that dimension's
    values among this dimension's values.
    """

    exponent: float
    within: str | None = None


@dataclass(frozen=True)
class Mixture:
    """The target corpus: `token_share` of all tokens, distributed according to each dimension column's target.

    A target is a `TemperatureTarget` or a mapping from value to weight, with None for null. Unlisted values get zero
    weight, and weights are normalized over the values present in the data. No document is sampled more than
    `max_epochs` times in expectation. Raking stops when every value is within the relative `tolerance` of its target,
    or after `max_sweeps` iterations.
    """

    targets: Mapping[str, TemperatureTarget | Mapping[object, float]]
    token_share: float = 0.5
    max_epochs: float = 1.0
    tolerance: float = 1e-3
    max_sweeps: int = 50

    def __post_init__(self) -> None:
        if (
            not self.targets
            or min(self.token_share, self.max_epochs, self.max_sweeps) <= 0
        ):
            raise ValueError(f"A mixture needs a target and positive amounts: {self}.")
        for index, (name, target) in enumerate(self.targets.items()):
            if isinstance(target, Mapping) and min(target.values(), default=0) < 0:
                raise ValueError(f"The target for {name} has a negative weight.")
            if isinstance(target, TemperatureTarget) and target.within not in (
                None,
                *list(self.targets)[:index],
            ):
                raise ValueError(
                    f"The target for {name} lies within {target.within}, which must come before it."
                )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, the default token count. Returns 0 for null text."""
    # Removing the byte before each word and comparing lengths counts the words without building an array.
    text = text_or_empty(text)
    return (
        octet_length(text)
        + 1
        - octet_length(regexp_replace(concat(lit(" "), text), r"\s(?=\S)", ""))
    )


@keeping_only_result
def rake(docs: DataFrame, mixture: Mixture, tokens_col: str = "n_tokens") -> DataFrame:
    """Fit a sampling rate for every cell that has tokens. Returns cell, tokens, probability, goals, on_target.

    `probability` is the expected number of times each document in the cell is sampled, and `goals` holds the target
    token count for each of the cell's dimension values. If one of those targets cannot be met, the cell keeps its
    weight from the last iteration and `on_target` is false; use `compute_marginals` to inspect the gap. Null is treated
    as a regular dimension value, and null or negative token counts are treated as 0. Duplicate rows are counted
    separately, other columns are ignored, and empty input produces no cells.
    """
    dimensions = list(mixture.targets)
    token_sums = docs.groupBy(_cell_key(dimensions).alias("cell")).agg(
        F.sum(_non_negative_tokens(tokens_col)).alias("tokens")
    )
    cells, cell_count = materialize_counting(token_sums.filter("tokens > 0"))
    is_small = cell_count <= _CELLS_PER_TASK
    with_total = _with_total_by_window if is_small else _with_total_by_join

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if is_small else df

    base_cells = cells = coalesce_if_small(cells)
    for name, target in mixture.targets.items():
        if isinstance(target, TemperatureTarget) and target.within:
            cells = coalesce_if_small(
                materialize(_with_nested_target(cells, mixture, name, is_small))
            )
        else:
            goal = _target_tokens(
                _sum_by_dimension(base_cells, name, col("tokens")), mixture, name
            )
            cells = with_total(cells, name, col("tokens")).withColumn(
                f"goal_{name}", goal
            )
    all_goals = struct(*(col(f"goal_{name}").alias(name) for name in dimensions))
    cells = cells.select(
        "cell",
        "tokens",
        all_goals.alias("goals"),
        lit(float(mixture.token_share)).alias("weight"),
    )

    raked = (_rake_in_single_row if is_small else _rake_with_joins)(cells, mixture)
    cells, off_target_count = materialize_counting(raked, col("is_off"))
    if off_target_count:
        message = "After %d sweeps, %d of %d cells are in marginals off target."
        log.warning(message, mixture.max_sweeps, off_target_count, cell_count)
    probability = _sampling_probability(col("weight"), mixture)
    return cells.select(
        "cell",
        "tokens",
        probability.alias("probability"),
        "goals",
        expr("NOT is_off AS on_target"),
    )


def compute_marginals(cells: DataFrame) -> DataFrame:
    """Aggregate raked cells by dimension value. Returns dimension, value, tokens, goal_tokens, expected_tokens."""
    return union_all(
        cells.groupBy(
            lit(name).alias("dimension"),
            col("cell")[name].cast("string").alias("value"),
        ).agg(
            F.sum("tokens").alias("tokens"),
            F.max(col("goals")[name]).alias("goal_tokens"),
            expr("sum(tokens * probability) AS expected_tokens"),
        )
        for name in cells.schema["cell"].dataType.names
    )


def sample_documents(
    docs: DataFrame,
    cells: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    tokens_col: str = "n_tokens",
) -> DataFrame:
    """Add each document's `probability` and `on_target` from the raked cells, and its number of sampled `copies`.

    Sampling hashes the seed, id and token count, so it is deterministic across reruns and task retries, and duplicate
    rows get the same result. Documents with no tokens or no matching cell are never sampled, and long documents are
    never truncated. Empty input produces empty output, and input columns named like an output column are overwritten.
    """
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), id_col, tokens_col), 11) / 2**53
    )
    rows = pack_rows(
        docs,
        cell=_cell_key(cells.schema["cell"].dataType.names),
        luck=uniform_draw,
        has_tokens=_non_negative_tokens(tokens_col) > 0,
    )
    rows = rows.join(
        broadcast_if_small(
            cells.select("cell", "probability", "on_target"), cells.count()
        ),
        "cell",
        "left",
    )
    rows = rows.withColumn(
        "probability", coalesce(when(col("has_tokens"), col("probability")), lit(0.0))
    )
    output_cols = {
        "copies": expr("int(ceil(probability - luck))"),
        "on_target": coalesce("on_target", lit(True)),
    }
    return unpack_rows(rows.withColumns(output_cols), "probability", *output_cols)


def explode_copies(sampled: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row from `sample_documents` `copies` times."""
    return unpack_rows(
        pack_rows(sampled, copy=explode(array_repeat(lit(0), col("copies"))))
    )


def _rake_with_joins(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Rake `weight` with distributed joins until no cell `is_off` at the end of a pass, or `max_sweeps` is reached."""
    weight = col("weight")
    goals = col("goals")
    total = col("total")
    expected_tokens = col("tokens") * _sampling_probability(weight, mixture)
    for iteration in range(1, mixture.max_sweeps + 1):
        is_pass_end = (
            iteration % _ITERATIONS_PER_PASS == 0 or iteration == mixture.max_sweeps
        )
        overshoots = lit(iteration > _ITERATIONS_PER_PASS and not is_pass_end)
        for name in mixture.targets:
            adjusted_weight = _adjust_weight(weight, goals[name], total, overshoots)
            cells = _with_total_by_join(cells, name, expected_tokens).withColumn(
                "weight", adjusted_weight
            )
        if is_pass_end:
            cells = cells.withColumn("is_off", lit(False))
            for name in mixture.targets:
                is_off_target = col("is_off") | _exceeds_tolerance(
                    goals[name], total, mixture
                )
                cells = _with_total_by_join(cells, name, expected_tokens).withColumn(
                    "is_off", is_off_target
                )
            cells, off_target_count = materialize_counting(cells, col("is_off"))
            if not off_target_count:
                break
    return cells


def _rake_in_single_row(few_cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Run the `_rake_with_joins` algorithm as a fold over an array of cells, so the plan does not grow per iteration."""
    cells = col("cells")
    dimensions = lit(list(range(len(mixture.targets))))
    goals = array(*(col("goals")[name] for name in mixture.targets))
    row = few_cells.agg(
        sort_array(collect_list(struct("*", goals.alias("goal_list")))).alias("cells")
    )
    row = with_expensive_column(
        row,
        "places",
        array(*(_group_indexes_by_value(cells, name) for name in mixture.targets)),
    )

    def map_cells(
        weights: Column,
        dimension: Column,
        func: Callable[[Column, Column, Column], Column],
    ) -> Column:
        def expected_tokens(index: Column) -> Column:
            return cells[index]["tokens"] * _sampling_probability(
                weights[index], mixture
            )

        def indexed_result(index: Column, total: Column) -> Column:
            value = func(weights[index], cells[index]["goal_list"][dimension], total)
            return struct(index.alias("place"), value.alias("result"))

        def map_group(indexes: Column) -> Column:
            group_total = aggregate(
                indexes, lit(0.0), lambda acc, index: acc + expected_tokens(index)
            )
            return bind_once(
                group_total,
                lambda total: transform(
                    indexes, lambda index: indexed_result(index, total)
                ),
            )

        return sort_array(flatten(transform(col("places")[dimension], map_group)))[
            "result"
        ]

    def flag_off_target(weights: Column) -> Column:
        def merge_flags(acc: Column, dimension: Column) -> Column:
            flags = map_cells(
                weights,
                dimension,
                lambda _, goal, total: _exceeds_tolerance(goal, total, mixture),
            )
            return zip_with(acc, flags, lambda left, right: left | right)

        return aggregate(dimensions, array_repeat(lit(False), size(cells)), merge_flags)

    def run_pass(weights: Column, first_iteration: Column) -> Column:
        last_iteration = least(
            first_iteration + (_ITERATIONS_PER_PASS - 1), lit(mixture.max_sweeps)
        )

        def run_iteration(current_weights: Column, iteration: Column) -> Column:
            adjust = partial(
                _adjust_weight,
                overshoots=(iteration > _ITERATIONS_PER_PASS)
                & (iteration < last_iteration),
            )
            return aggregate(
                dimensions,
                current_weights,
                lambda acc, dimension: map_cells(acc, dimension, adjust),
            )

        should_run = (first_iteration == 1) | array_contains(
            flag_off_target(weights), True
        )
        return when(
            should_run,
            aggregate(
                sequence(first_iteration, last_iteration), weights, run_iteration
            ),
        ).otherwise(weights)

    pass_starts = sequence(lit(1), lit(mixture.max_sweeps), lit(_ITERATIONS_PER_PASS))
    row = with_expensive_column(
        row, "weight", aggregate(pass_starts, cells["weight"], run_pass)
    )
    row = row.withColumn("is_off", flag_off_target(col("weight")))
    raked = row.select(inline(arrays_zip("cells", "weight", "is_off")))
    return raked.select("cells.cell", "cells.tokens", "cells.goals", "weight", "is_off")


def _group_indexes_by_value(cells: Column, dimension: str) -> Column:
    """Group the indexes of the `cells` array by dimension value."""

    def to_entry(cell: Column, index: Column) -> Column:
        return struct(cell["cell"][dimension].alias("value"), index.alias("place"))

    def split_groups(entries: Column) -> Column:
        def is_group_start(entry: Column, index: Column) -> Column:
            return (index == 0) | ~entry["value"].eqNullSafe(
                get(entries, index - 1)["value"]
            )

        def slice_group(start: Column, end: Column) -> Column:
            return F.slice(entries, start + 1, coalesce(end, size(entries)) - start)[
                "place"
            ]

        starts = find_indexes(entries, is_group_start)
        return zip_with(starts, F.slice(starts, 2, size(entries)), slice_group)

    return bind_once(sort_array(transform(cells, to_entry)), split_groups)


def _sampling_probability(weight: Column, mixture: Mixture) -> Column:
    return least(weight, lit(float(mixture.max_epochs)))


def _adjust_weight(
    weight: Column, goal: Column, total: Column, overshoots: Column
) -> Column:
    correction = coalesce(try_divide(goal, total), lit(0.0))
    power = when(
        overshoots & correction.between(*_SMALL_CORRECTIONS), _OVERSHOOT
    ).otherwise(1.0)
    return least(weight * correction**power, lit(_MAX_WEIGHT))


def _exceeds_tolerance(goal: Column, total: Column, mixture: Mixture) -> Column:
    return F.abs(total - goal) > mixture.tolerance * goal


def _target_tokens(value_totals: DataFrame, mixture: Mixture, dimension: str) -> Column:
    """Return the target token count for a `value` with `total` tokens. Any excess over its cap is redistributed."""
    target = mixture.targets[dimension]
    available = col("total")
    if isinstance(target, TemperatureTarget):
        target_weight = F.pow(available, target.exponent)
        cap = available * (mixture.token_share + mixture.max_epochs) / 2
    else:
        explicit_weights = (
            when(col("value.name").eqNullSafe(value), float(weight))
            for value, weight in target.items()
        )
        target_weight = coalesce(*explicit_weights, lit(0.0))
        cap = lit(math.inf)
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = target_weight * scale > cap
        remaining_budget = F.sum(
            available * mixture.token_share - when(is_capped, cap).otherwise(0)
        )
        new_scale = try_divide(remaining_budget, F.sum(when(~is_capped, target_weight)))
        scale, capped_count = value_totals.agg(
            greatest(new_scale, lit(scale)), count_if(is_capped)
        ).first()
        if capped_count == prev_capped_count:
            return least(target_weight * scale, cap)
        prev_capped_count = capped_count


def _with_nested_target(
    cells: DataFrame, mixture: Mixture, dimension: str, is_small: bool
) -> DataFrame:
    """Add the target for a nested dimension: the sum of each value's temperature-scaled shares of its parents' targets.

    The sampling rate of each (parent, value) subgroup is capped at the midpoint of the parent's rate and `max_epochs`.
    The excess is redistributed to the parent's other subgroups in proportion to their remaining capacity.
    """
    target = mixture.targets[dimension]
    available = col("supply")
    subgroups = cells.groupBy(
        _dimension_key(target.within).alias("outer"),
        _dimension_key(dimension).alias("value"),
    )
    subgroups = subgroups.agg(
        F.sum("tokens").alias("supply"), F.max(f"goal_{target.within}").alias("whole")
    )
    subgroups = subgroups if is_small else materialize(subgroups)

    def with_parent_sums(df: DataFrame, **amounts: Column) -> DataFrame:
        if is_small:
            parent_window = Window.partitionBy("outer")
            return df.withColumns(
                {
                    name: F.sum(amount).over(parent_window)
                    for name, amount in amounts.items()
                }
            )
        sums = df.groupBy("outer").agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        return skew_join_aggregate(df, sums, ["outer"])

    target_weight = F.pow(available, target.exponent)
    parent_rate = expr("whole / all_supply")
    cap = available * greatest(parent_rate, (parent_rate + mixture.max_epochs) / 2)
    subgroups = with_parent_sums(
        subgroups, all_supply=available, all_wishes=target_weight
    )
    allocated = least(target_weight * expr("whole / all_wishes"), cap)
    subgroups = with_parent_sums(
        subgroups, all_granted=allocated, all_room=cap - allocated
    )
    goal = allocated + expr("whole - all_granted") * ratio_or_zero(
        cap - allocated, "all_room"
    )
    goals = materialize_counting(
        subgroups.groupBy("value").agg(F.sum(goal).alias(f"goal_{dimension}"))
    )
    return skew_join_aggregate(
        cells.withColumn("value", _dimension_key(dimension)),
        broadcast_if_small(*goals),
        ["value"],
    )


def _sum_by_dimension(cells: DataFrame, dimension: str, amount: Column) -> DataFrame:
    """Sum `amount` by dimension value. Returns value, total."""
    return cells.groupBy(_dimension_key(dimension).alias("value")).agg(
        F.sum(amount).alias("total")
    )


def _with_total_by_window(
    cells: DataFrame, dimension: str, amount: Column
) -> DataFrame:
    """Add the per-value `total` with a window, for small inputs. On a single partition, chained windows need no shuffle."""
    value = _dimension_key(dimension)
    return cells.withColumns(
        {"value": value, "total": F.sum(amount).over(Window.partitionBy(value))}
    )


def _with_total_by_join(cells: DataFrame, dimension: str, amount: Column) -> DataFrame:
    """Add the per-value `total` with a join, for large inputs. Map-side aggregation avoids skew from frequent values."""
    cells = materialize(
        cells.drop("total").withColumn("value", _dimension_key(dimension))
    )
    return skew_join_aggregate(
        cells,
        broadcast_if_small(
            *materialize_counting(_sum_by_dimension(cells, dimension, amount))
        ),
        ["value"],
    )


def _cell_key(dimensions: list[str]) -> Column:
    """Wrap the dimension columns in a struct to get a null-safe grouping and join key."""
    return struct(*dimensions)


def _dimension_key(dimension: str) -> Column:
    return struct(col("cell")[dimension].alias("name"))


def _non_negative_tokens(tokens_col: str) -> Column:
    return greatest(col(tokens_col), lit(0))
