"""Unsupervised topic clustering with spherical k-means (Dhillon and Modha 2001).

Each document is represented by its distinct words above a minimum length, hashed to a fixed number of terms and
weighted by inverse document frequency (IDF). Each topic centroid is a unit vector over those terms, and a document is
assigned to the topic with the highest cosine similarity.

Centroids are updated in mini-batches of doubling size (Sculley 2010), so a single pass uses every document. Counts are
pre-aggregated by topic and term before the shuffle, and the data collected to the driver is bounded by
`ClusteringConfig` rather than by corpus size. No Python runs on the executors.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from operator import mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    col,
    collect_list,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    map_from_entries,
    min_by,
    pmod,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlake.llm.columns import text_or_empty, words

_CANDIDATES_PER_TOPIC = 12
# Topic scores are bit-packed into lanes, so one lookup and one 64-bit sum cover several topics.
_LANES, _LANE_BITS = 3, 21
# More terms would leave too few bits of precision per weight within a lane.
_MAX_TERMS = 1 << 16
# With more batches, the first batch's share would be less than one value of a 64-bit hash.
_MAX_BATCHES = 63


@dataclass(frozen=True)
class ClusteringConfig:
    """Fit up to `topics` topics in `rounds` mini-batches, hashing words of at least `min_letters` into `terms` buckets."""

    topics: int = 12
    rounds: int = 3
    terms: int = 8192
    min_letters: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.topics, self.terms, self.min_letters) < 1
            or self.terms > _MAX_TERMS
        ):
            raise ValueError(
                f"All sizes must be positive, with at most {_MAX_TERMS} terms: {self}."
            )
        if not 0 <= self.rounds <= _MAX_BATCHES:
            raise ValueError(f"There can be 0 to {_MAX_BATCHES} rounds: {self}.")


@dataclass(frozen=True)
class TopicModel:
    """Unit-length topic centroids and the IDF of each term (`rarity`)."""

    centroids: Sequence[Sequence[float]]
    rarity: Sequence[float]


def extract_terms(
    text: Column | str, config: ClusteringConfig = ClusteringConfig()
) -> Column:
    """Return the distinct hashed terms of the full text, ignoring case. Null text yields an empty array."""
    tokens = words(text_or_empty(text), rf"\p{{L}}{{{config.min_letters},}}+")
    return array_distinct(
        transform(tokens, lambda word: pmod(F.hash(lower(word)), config.terms))
    )


def assign_batch(
    terms: Column | str, config: ClusteringConfig = ClusteringConfig()
) -> Column:
    """Return a document's zero-based mini-batch index. Each batch is about twice the size of the previous one."""
    bucket = pmod(xxhash64(lit("batch"), terms), 2**config.rounds - 1) + 1
    return length(F.bin(bucket)) - 1


def fit_topic_model(
    docs: DataFrame,
    config: ClusteringConfig = ClusteringConfig(),
    id_col: str = "doc_id",
    terms_col: str = "terms",
) -> TopicModel:
    """Cluster documents by their `extract_terms` output. The input is scanned several times, so materialize it first.

    Row ids must be unique. The result is independent of id values, row order and partitioning. Duplicate texts count
    once per occurrence, and rows without terms are ignored. The number of topics never exceeds the number of distinct
    documents, so empty input yields no topics.
    """
    docs = docs.select(
        col(id_col).alias("doc_id"), col(terms_col).alias("terms")
    ).filter(size("terms") > 0)
    idf = _compute_idf(docs, config.terms)
    topic_doc_freqs = [
        Counter(seed) for seed in _select_seeds(docs, idf, config.topics)
    ]
    for batch_index in range(config.rounds):
        batch = docs.filter(assign_batch("terms", config) == batch_index)
        assigned = batch.join(
            assign(batch, _build_topic_model(topic_doc_freqs, idf)), "doc_id"
        )
        counts = (
            assigned.select("topic", explode("terms").alias("term"))
            .groupBy("topic", "term")
            .count()
        )
        counts_by_topic = counts.groupBy("topic").agg(
            map_from_entries(collect_list(struct("term", "count")))
        )
        for topic, term_counts in counts_by_topic.collect():
            if topic is not None:
                topic_doc_freqs[topic].update(term_counts)
    return _build_topic_model(topic_doc_freqs, idf)


def assign(
    docs: DataFrame, model: TopicModel, id_col: str = "doc_id", terms_col: str = "terms"
) -> DataFrame:
    """Return each row's id, which must be unique, and the zero-based `topic` nearest to its distinct terms.

    Ties go to the lowest index, and `topic` is null if no topic contains any of the terms. Terms are exploded and
    summed because Spark generates code for that aggregation but would interpret a higher-order array function. Only
    one narrow row of sums per document is shuffled.
    """
    if not model.centroids:
        return docs.select(id_col, lit(None).cast("int").alias("topic"))

    # Use scalar subqueries: literals would be inlined in every plan description, which the driver retains.
    weight_arrays = {
        f"weight_{pack_index}": [packed]
        for pack_index, packed in enumerate(_pack_topic_weights(model))
    }
    weights_df = docs.sparkSession.createDataFrame(pa.table(weight_arrays))
    weights = {
        name: weights_df.select(name).scalar()[col("term")] for name in weight_arrays
    }
    doc_terms = docs.select(
        col(id_col).alias("id"), explode_outer(terms_col).alias("term")
    ).withColumns(weights)
    totals = doc_terms.groupBy("id").agg(array(*map(F.sum, weights)).alias("totals"))
    lane_positions = (divmod(topic, _LANES) for topic in range(len(model.centroids)))
    scores = array(
        *(
            shiftright(col("totals")[pack_index], lane * _LANE_BITS) % 2**_LANE_BITS
            for pack_index, lane in lane_positions
        )
    )
    nearest_topic = when(
        array_max("scores") > 0, array_position("scores", array_max("scores")) - 1
    )
    return totals.withColumn("scores", scores).select(
        col("id").alias(id_col), nearest_topic.cast("int").alias("topic")
    )


def _pack_topic_weights(model: TopicModel) -> list[list[int]]:
    """Quantize and bit-pack term weights, `_LANES` topics per integer. Summing all terms cannot overflow a lane."""
    weights = [list(map(mul, centroid, model.rarity)) for centroid in model.centroids]
    scale = (2**_LANE_BITS - len(model.rarity)) / max(map(sum, weights))
    return [
        [
            sum(
                round(weight * scale) << lane * _LANE_BITS
                for lane, weight in enumerate(term_weights)
            )
            for term_weights in zip(*topic_group)
        ]
        for topic_group in batched(weights, _LANES)
    ]


def _compute_idf(docs: DataFrame, num_terms: int) -> list[float]:
    """Return each term's IDF, which is always positive. A null sentinel term counts the documents in the same pass."""
    terms_with_sentinel = array_append("terms", lit(None).cast("int"))
    doc_freqs = dict(
        docs.select(explode(terms_with_sentinel).alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    num_docs = doc_freqs.pop(None, 0)
    return [
        math.log((num_docs + 1) / doc_freqs.get(term, 1)) for term in range(num_terms)
    ]


def _select_seeds(
    docs: DataFrame, idf: Sequence[float], num_topics: int
) -> list[set[int]]:
    """Greedily select seed documents from a hash-based sample, maximizing similarity to candidates not yet covered.

    Farthest-point initialization would waste topics on outliers.
    """
    terms_hash = xxhash64("terms")
    sampled = docs.groupBy(pmod(terms_hash, num_topics * _CANDIDATES_PER_TOPIC)).agg(
        min_by("terms", terms_hash)
    )
    candidates = [set(terms) for _, terms in sorted(sampled.collect())]
    dot_products = [
        [math.fsum(idf[term] ** 2 for term in left & right) for right in candidates]
        for left in candidates
    ]
    indexes = range(len(candidates))
    cosines = [
        [
            dot_products[i][j] / math.sqrt(dot_products[i][i] * dot_products[j][j])
            for j in indexes
        ]
        for i in indexes
    ]
    selected, coverage = [], [0.0] * len(candidates)

    def marginal_gain(seed: int) -> float:
        return sum(
            max(cosines[seed][other] - coverage[other], 0)
            for other in indexes
            if other != seed
        )

    while len(selected) < min(num_topics, len(candidates)):
        selected.append(
            max(
                (index for index in indexes if index not in selected), key=marginal_gain
            )
        )
        coverage[:] = map(max, coverage, cosines[selected[-1]])
    return [candidates[index] for index in selected]


def _build_topic_model(
    topic_doc_freqs: Sequence[Mapping[int, int]], idf: Sequence[float]
) -> TopicModel:
    """Build normalized centroids from per-topic document frequencies. Integer counts keep the result deterministic."""
    centroids = []
    for doc_freqs in topic_doc_freqs:
        weights = [doc_freqs.get(term, 0) * weight for term, weight in enumerate(idf)]
        norm = math.hypot(*weights)
        centroids.append([weight / norm for weight in weights])
    return TopicModel(centroids, idf)
