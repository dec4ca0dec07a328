"""Toxicity from two Kneser-Ney language models: how much better the toxic one predicts a text, per word.

Words are lower-cased runs of letters, marks and digits. A long word is two tokens, its stem and its ending, so a new
form of a known insult is recognised. Both models cover every token of the examples.

Even a toxic text is mostly ordinary language, and an ordinary one may hold an insult. So the likelihood of either class
draws each word from the toxic model with a small chance, and otherwise from the ordinary one. Chance differences
between the models then weigh next to nothing, and no single word decides.

The models grow with the examples. Small ones are broadcast. Larger ones are read from the cluster's shared folder by
each task, and those too large for a task stay tables that the texts' tokens are joined to. The scores are the same.
"""

from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bit_or,
    col,
    count,
    exp,
    explode,
    expr,
    inline,
    lit,
    log1p,
    md5,
    monotonically_increasing_id,
    pmod,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from cartlake.llm.batches import dictionary_encode_words, offsets, iter_chunks
from cartlake.llm.columns import pack_rows, text_or_empty, unpack_rows
from cartlake.llm.kneser_ney import (
    BigramFiles,
    BigramModels,
    BigramTables,
    Discounts,
    estimate_arrays,
    estimate_files,
    estimate_tables,
    compute_log_probabilities,
    load_bigram_models,
    token_ids,
    with_log_probabilities,
)
from cartlake.plans.lineage import (
    keeping_only_result,
    materialize,
    materialize_counting,
    scratch_space,
)
from cartlake.plans.shapes import union_all
from cartlake.session import get_shuffle_partitions, with_settings

CLASSES = ("ordinary", "toxic")

# The token for the start and the end of a text.
_BOUNDARY_TOKEN = 0
_NUM_FOLDS = 4
_MAX_NEWTON_STEPS = 100
# A task removes the repeats among about so many triples at a time.
_TRIPLES_PER_BATCH = 1 << 20
# A shard's number leaves 44 bits of a sort key free.
_MAX_SHARDS = 1 << 19
# Every task gets a whole copy of models from up to so many counts, at 16 bytes each.
_BROADCAST_COUNTS = 8_000_000
# Collecting and broadcasting a model takes several times its size in memory, so those from more counts travel as files.
_COLLECTED_COUNTS = 50_000
# The shuffled triples would otherwise stay on disk until the driver happens to collect its garbage.
_COUNTING_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class TrainingConfig:
    """How the models are fitted and compared.

    `toxic_shares` are the chances of a word from the toxic model in an ordinary and in a toxic text. A text is compared
    as if it had `neutral_words` more that speak for neither class.
    """

    stem_chars: int = 5
    discounts: Discounts = Discounts()
    toxic_shares: tuple[float, float] = (0.01, 0.03)
    neutral_words: int = 20

    def __post_init__(self) -> None:
        if (
            self.stem_chars < 1
            or not 0 <= self.toxic_shares[0] < self.toxic_shares[1] < 1
        ):
            raise ValueError(
                f"Sizes must be positive, and the toxic shares ascend within [0, 1): {self}."
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, and the line that turns their log-likelihood ratio into log odds."""

    training: TrainingConfig
    bigrams: BigramModels | BigramTables
    slope: float = 0.0
    intercept: float = -np.inf


def fit(
    examples: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Learn from every text labelled toxic (1) or ordinary (0). They are read several times, which should be cheap.

    The score is calibrated on the same texts, each judged by models that were fitted without it. Null labels are
    ignored, a null text is empty, a very long one counts in full, and copies with the same label count once. Without
    examples of both classes, as from an empty table, the model scores every text 0. Other columns are ignored.
    """
    is_toxic = (col(label_col).cast("int") == 1).alias("is_toxic")
    texts = examples.select(text_or_empty(text_col).alias("text"), is_toxic).dropna(
        subset="is_toxic"
    )
    texts = texts.withColumn("fold", pmod(xxhash64("text"), _NUM_FOLDS))
    spark = examples.sparkSession
    outside_scratch = copy_context().run
    with scratch_space(spark):
        with with_settings(spark, required={}, preferred=_COUNTING_SETTINGS):
            counts, size = materialize_counting(_count_ngrams(texts, training))
        fitted = partial(_build_model, counts, size, training)

        @keeping_only_result
        def held_out(labelled: DataFrame, fold: int) -> DataFrame:
            scored = score(
                labelled.filter(col("fold") == fold), fitted(without_fold=fold)
            )
            return scored.select(
                unhex(md5("text")).alias("digest"), "is_toxic", "log_ratio"
            )

        ratios = union_all(held_out(texts, fold) for fold in range(_NUM_FOLDS))
        slope, intercept = _fit_platt_scaling(
            materialize(ratios.dropDuplicates(["digest", "is_toxic"]).drop("digest"))
        )
        return replace(outside_scratch(fitted), slope=slope, intercept=intercept)


def score(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add each whole text's `score`, its estimated chance of being toxic, and `predicted`: 1 from the threshold on.

    `ordinary_log_likelihood` and `toxic_log_likelihood` are the means per word, and `log_ratio` is their damped
    difference. The end of a text is a word too, so null and empty texts have a score. Each row is scored by itself,
    however long it is and whether or not it repeats. An empty table stays empty, and an input column with a result's
    name is replaced.
    """
    with_sums = (
        _score_with_join if isinstance(model.bigrams, BigramTables) else _score_map_side
    )
    rows = with_sums(
        pack_rows(docs, text=text_or_empty(text_col)), model.bigrams, model.training
    )
    ratio = (col("toxic") - col("ordinary")) / (
        col("words") + model.training.neutral_words
    )
    chance = 1 / (1 + exp(-(ratio * model.slope + model.intercept)))
    means = {f"{name}_log_likelihood": col(name) / col("words") for name in CLASSES}
    results = {
        "score": chance,
        "predicted": (chance >= threshold).cast("int"),
        **means,
        "log_ratio": ratio,
    }
    return unpack_rows(rows.withColumns(results), *results)


def _score_map_side(
    rows: DataFrame, bigrams: BigramModels | BigramFiles, training: TrainingConfig
) -> DataFrame:
    """Each `row` with its text's log-likelihood under either class and its `words`. No row leaves its task."""
    is_stored = isinstance(bigrams, BigramFiles)
    shared = (
        bigrams
        if is_stored
        else rows.sparkSession.sparkContext.broadcast(tuple(bigrams))
    )

    @arrow_udf("ordinary double, toxic double, words double")
    def compare_models(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = (
            load_bigram_models(shared) if is_stored else BigramModels(*shared.value)
        )
        for texts in batches:
            sums = np.hstack(
                [
                    _compute_log_likelihoods(piece, models, training)
                    for piece in iter_chunks(texts)
                ]
            )
            yield pa.StructArray.from_arrays(list(sums), [*CLASSES, "words"])

    return rows.select("row", compare_models("text").alias("sums")).select(
        "row", "sums.*"
    )


def _score_with_join(
    rows: DataFrame, bigrams: BigramTables, training: TrainingConfig
) -> DataFrame:
    """The same for models of any size, at the price of shuffling the tokens."""
    rows = materialize(rows.withColumn("id", monotonically_increasing_id()))
    list_steps = partial(_generate_transitions, stem_chars=training.stem_chars)
    steps = rows.select("id", "text").mapInArrow(
        list_steps, "id long, word long, previous long, token long"
    )
    words = with_log_probabilities(steps, bigrams).groupBy("id", "word")
    words = words.agg(
        F.sum("log_0").alias("plain"), expr("expm1(sum(log_1 - log_0)) AS gain")
    )
    mixed = (
        F.sum(col("plain") + log1p(col("gain") * share))
        for share in training.toxic_shares
    )
    return rows.join(
        words.groupBy("id").agg(*mixed, count("*")).toDF("id", *CLASSES, "words"), "id"
    )


def _count_ngrams(texts: DataFrame, training: TrainingConfig) -> DataFrame:
    """The counts that `kneser_ney` smooths, for each class: without each fold in turn, and in all.

    Triples are shuffled once, as arrays. All those of a pair meet in one shard, and a common context has many shards.
    """
    tasks = get_shuffle_partitions(texts.sparkSession)
    layout = "shard long, previous array<long>, token array<long>, before array<int>, marks array<byte>"
    blocks = texts.mapInArrow(
        partial(_generate_triples, stem_chars=training.stem_chars, tasks=tasks), layout
    )
    triples = blocks.repartition(tasks, "shard").select(
        "shard", inline(arrays_zip(*blocks.columns[1:]))
    )
    distinct = triples.groupBy("shard", "previous", "token", "before").agg(
        bit_or("marks").alias("marks")
    )
    masks = {
        f"{name}_{fold}": (2**_NUM_FOLDS - 1 & ~(1 << fold)) << number * _NUM_FOLDS
        for number, name in enumerate(CLASSES)
        for fold in range(_NUM_FOLDS + 1)
    }
    pairs = distinct.groupBy("shard", "previous", "token")
    pairs = pairs.agg(
        *(
            expr(f"count_if(marks & {mask} != 0) AS {name}")
            for name, mask in masks.items()
        )
    )
    context, ending, pair = range(3)
    is_common = (
        expr(f"ordinary_{_NUM_FOLDS} + toxic_{_NUM_FOLDS}") > training.discounts.pair
    )
    role = col("role")
    roles = pairs.withColumn("role", explode(lit([context, ending, pair]))).filter(
        (role != pair) | is_common
    )
    keys = when(role != ending, col("previous")), when(role != context, col("token"))
    sums = (
        expr(f"sum(IF(role = {ending}, least({name}, 1), {name}))") for name in masks
    )
    return roles.groupBy(*keys).agg(*sums).toDF("previous", "token", *masks)


def _build_model(
    counts: DataFrame,
    size: int,
    training: TrainingConfig,
    without_fold: int = _NUM_FOLDS,
) -> ToxicityModel:
    own = (
        f"{name}_{without_fold} AS count_{number}"
        for number, name in enumerate(CLASSES)
    )
    seen = counts.selectExpr("previous", "token", *own).filter("count_0 + count_1 > 0")
    estimate_whole = estimate_arrays if size <= _COLLECTED_COUNTS else estimate_files
    estimate = estimate_whole if size <= _BROADCAST_COUNTS else estimate_tables
    return ToxicityModel(training, estimate(seen, training.discounts))


def _fit_platt_scaling(ratios: DataFrame) -> tuple[float, float]:
    """Platt scaling. Softening the labels by Laplace's rule keeps the slope finite when the classes are fully apart."""
    toxic, ordinary = ratios.selectExpr(
        "count_if(is_toxic)", "count_if(NOT is_toxic)"
    ).first()
    if not (toxic and ordinary):
        return 0.0, -np.inf
    target = when(col("is_toxic"), (toxic + 1) / (toxic + 2)).otherwise(
        1 / (ordinary + 2)
    )
    return _fit_logistic(
        ratios.select(col("log_ratio").alias("x"), target.alias("target"))
    )


def _fit_logistic(points: DataFrame) -> tuple[float, float]:
    """Slope and intercept by Newton's method, which halves a step until it lowers the loss. Spark takes the sums."""
    loss = "greatest(odds, 0) + log1p(exp(-abs(odds))) - target * odds"
    terms = [
        loss,
        "miss * x",
        "miss",
        "spread * x * x",
        "spread * x",
        "spread * x",
        "spread",
    ]

    def loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        # As a row, and not as literals in the sums, the weights leave the generated code the same in every step.
        rows = points.withColumn("line", explode(lit([weights.tolist()])))
        rows = rows.withColumn("odds", expr("x * line[0] + line[1]"))
        rows = rows.selectExpr(
            "*",
            "target - 1 / (1 + exp(-odds)) AS miss",
            "1 / (2 + 2 * cosh(odds)) AS spread",
        )
        sums = np.array(rows.selectExpr(*(f"sum({term})" for term in terms)).first())
        return sums[0], np.linalg.pinv(sums[3:].reshape(2, 2)) @ sums[1:3]

    weights = np.zeros(2)
    lowest, step = loss_and_step(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        if np.allclose(weights, weights + step):
            break
        reached, next_step = loss_and_step(weights + step)
        if reached > lowest:
            step /= 2
        else:
            weights, lowest, step = weights + step, reached, next_step
    return tuple((weights + step).tolist())


def _generate_triples(
    batches: Iterator[pa.RecordBatch], stem_chars: int, tasks: int
) -> Iterator[pa.RecordBatch]:
    """The texts' triples of tokens, by shard. `marks` has a bit for each class and fold that holds one."""
    waiting = []
    for batch in batches:
        hashes, places, lengths = _tokenize(batch["text"], stem_chars)
        previous = hashes[places[:-1]]
        tokens = hashes[places[1:]]
        before = np.where(
            previous == _BOUNDARY_TOKEN, _BOUNDARY_TOKEN, np.roll(previous, 1)
        ).astype(np.int32)
        is_toxic, fold = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("is_toxic", "fold")
        )
        waiting.append(
            (
                previous,
                tokens,
                before,
                (1 << fold + _NUM_FOLDS * is_toxic).astype(np.int8).repeat(lengths),
            )
        )
        if sum(len(part[0]) for part in waiting) >= _TRIPLES_PER_BATCH:
            yield _shard_triples(*map(np.concatenate, zip(*waiting)), tasks)
            waiting = []
    if waiting:
        yield _shard_triples(*map(np.concatenate, zip(*waiting)), tasks)


def _shard_triples(
    previous: np.ndarray,
    token: np.ndarray,
    before: np.ndarray,
    marks: np.ndarray,
    tasks: int,
) -> pa.RecordBatch:
    """A row of triples for each shard. Sorting by a few bits of each hash finds the repeats and helps compression."""
    key = shard = (previous + token % (tasks // 8 + 1)) % min(4 * tasks, _MAX_SHARDS)
    for column, bits in ((previous, 18), (token, 14), (before, 12)):
        key = key << bits | column >> 20 & 2**bits - 1
    order = key.argsort()
    is_new = np.logical_or.reduce(
        [np.diff(column[order]) != 0 for column in (previous, token, before)]
    )
    starts = np.flatnonzero(np.append(True, is_new))
    marks = np.bitwise_or.reduceat(marks[order], starts)
    first = order[starts]
    shards, sizes = np.unique(shard[first], return_counts=True)
    columns = {
        "previous": previous[first],
        "token": token[first],
        "before": before[first],
        "marks": marks,
    }
    lists = {
        name: pa.ListArray.from_arrays(offsets(sizes), values)
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shards, **lists})


def _generate_transitions(
    batches: Iterator[pa.RecordBatch], stem_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, places, lengths = _tokenize(batch["text"], stem_chars)
        ids = batch["id"].to_numpy().repeat(lengths)
        words = np.cumsum(places[1:] % 2 == 0)
        yield pa.record_batch(
            dict(
                id=ids,
                word=words,
                previous=hashes[places[:-1]],
                token=hashes[places[1:]],
            )
        )


def _compute_log_likelihoods(
    texts: pa.Array, bigrams: BigramModels, training: TrainingConfig
) -> np.ndarray:
    """For each text: its log-likelihood under either class, and its number of words."""
    hashes, places, lengths = _tokenize(texts, training.stem_chars)
    ids = token_ids(bigrams.tokens, hashes)[places]
    word_starts = np.flatnonzero(places[1:] % 2 == 0)
    ordinary, toxic = np.add.reduceat(
        compute_log_probabilities(bigrams, ids[:-1], ids[1:]).T,
        word_starts,
        axis=1,
        dtype=float,
    )
    mixed = ordinary + np.log1p(
        np.outer(training.toxic_shares, np.expm1(toxic - ordinary))
    )
    first_words = word_starts.searchsorted(offsets(lengths))
    return np.vstack(
        [np.add.reduceat(mixed, first_words[:-1], axis=1), np.diff(first_words)]
    )


def _tokenize(
    texts: pa.Array, stem_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes, the texts as places in those with an edge around each, and the tokens of each text with its end.

    Endings have the odd places.
    """
    words, per_text = dictionary_encode_words(
        pc.replace_substring_regex(texts, r"[^\pL\pM\pN ]+", " ")
    )
    stems = pc.utf8_slice_codeunits(words.dictionary, 0, stem_chars)
    endings = pc.utf8_replace_slice(words.dictionary, 0, stem_chars, "-")
    hashes = np.column_stack([_hash_tokens(stems), _hash_tokens(endings)]).ravel()
    indexes = words.indices.to_numpy()
    has_ending = (pc.utf8_length(words.dictionary).to_numpy() > stem_chars)[indexes]
    starts = offsets(1 + has_ending)
    places = (2 * indexes).repeat(1 + has_ending)
    places[starts[1:][has_ending] - 1] += 1
    edges = starts[offsets(per_text)]
    return (
        np.append(hashes, _BOUNDARY_TOKEN),
        np.insert(places, edges, len(hashes)),
        np.diff(edges) + 1,
    )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    encoded = tokens.dictionary_encode()
    spellings = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(map(xxh3_64_intdigest, spellings), np.uint64).view(np.int64)[
        encoded.indices.to_numpy()
    ]
