"""Corpus-level jobs that run each text operator on a full table with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    size,
)

from cartlake.llm import (
    bpe,
    chat,
    extraction,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality,
    topics,
    toxicity,
    vector_codes,
)
from cartlake.llm.corpus import is_held_out, read_table, join_labels
from cartlake.plans.lineage import (
    keeping_only_result,
    materialize,
    materialize_counting,
)
from cartlake.plans.shapes import broadcast_if_small

# Sample half of the tokens without replacement, downweighting large sources, languages and topics.
BALANCED_MIXTURE = mixing.Mixture(
    {
        "source": mixing.TemperatureTarget(0.5),
        "lang": mixing.TemperatureTarget(0.7),
        "topic": mixing.TemperatureTarget(0.7, within="lang"),
    }
)


def identify_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using profiles built from the training split."""
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    profiles = language.build_language_profiles(docs.filter("NOT held_out"))
    return language.predict_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score", "margin"
    )


def find_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    clusters = near_duplicates.find_classes(read_table(spark, corpus_dir, "documents"))
    return clusters.select("doc_id", "class_id", "class_size", "kept")


def judge_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute quality metrics and flag each document using the base rules and calibrated per-language cutoffs."""
    docs = read_table(spark, corpus_dir, "documents")
    evaluated = quality.apply_quality_rules(
        docs, calibrate_quality_cutoffs(docs, corpus_dir)
    )
    base_metrics = quality.METRIC_COLUMNS[:5]
    extra_metrics = quality.METRIC_COLUMNS[5:]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *base_metrics, "base_failed", "kept", *extra_metrics, failed_rules
    )


def scan_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Label each document with the licenses detected by name or by notice text."""
    return licenses.scan(read_table(spark, corpus_dir, "documents"))


def score_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity using models fitted on the labelled training split."""
    docs = read_table(spark, corpus_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), "text"
    )
    return toxicity.score(docs, train_toxicity_model(docs, corpus_dir)).drop("text")


def format_chats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Render each conversation from the perspective of every participating role, with its training spans."""
    turns = read_table(spark, corpus_dir, "conversations")
    return chat.rotate_perspectives(turns, speaker_col="role")


@keeping_only_result
def mix_sources(
    spark: SparkSession, corpus_dir: str, mixture: mixing.Mixture = BALANCED_MIXTURE
) -> DataFrame:
    """Return each document's stratum, calibrated sampling probability and number of copies in the mixture."""
    sampled = sample_mixture(read_table(spark, corpus_dir, "documents"), mixture)
    return sampled.select(
        "doc_id", *mixture.targets, "n_tokens", "probability", "copies", "on_target"
    )


def encode_and_decode(
    spark: SparkSession, corpus_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and return its token count and digests of the ids and decoded text."""
    vocabulary = bpe.read_vocabulary(ranks_file)
    encoded = bpe.encode(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"), vocabulary
    )
    uint32_bytes_by_id = {
        token_id: token_id.to_bytes(4, "little")
        for token_id in vocabulary.ranks.values()
    }
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(bpe.lookup_token_bytes(col("token_ids"), uint32_bytes_by_id), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def extract_articles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extraction.with_main_text(
        read_table(spark, corpus_dir, "pages").select("page_id", "url", "html")
    ).drop("html")


def compress_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train codebooks on all embeddings and return each one's hex code, quantization error and per-label total error."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    codebooks = vector_codes.train_codebooks(vectors)
    encoded = vector_codes.encode(vectors, codebooks).select(
        "vec_id", "label", "code", "error"
    )
    return vector_codes.with_label_errors(encoded).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def calibrate_quality_cutoffs(docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Calibrate per-language quality cutoffs on the documents that have a quality label in the corpus."""
    labels = read_table(docs.sparkSession, corpus_dir, "labels")
    return quality.calibrate(
        join_labels(docs.select("doc_id", "text", "lang"), labels, "quality")
    )


def train_toxicity_model(docs: DataFrame, corpus_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity models on the labelled documents, excluding the held-out split."""
    labels = read_table(docs.sparkSession, corpus_dir, "labels").filter(~is_held_out())
    return toxicity.fit(join_labels(docs.select("doc_id", "text"), labels, "toxic"))


def sample_mixture(
    docs: DataFrame, mixture: mixing.Mixture = BALANCED_MIXTURE
) -> DataFrame:
    """Replace `text` with `n_tokens` and a learned `topic`, then apply raking to add `probability` and `copies`."""
    feature_cols = {
        "n_tokens": mixing.word_count("text"),
        "terms": topics.extract_terms("text"),
    }
    features = materialize(
        docs.withColumns(
            {**feature_cols, "row_id": monotonically_increasing_id()}
        ).drop("text")
    )
    topics_and_count = materialize_counting(
        topics.assign(
            features, topics.fit_topic_model(features, id_col="row_id"), "row_id"
        )
    )
    docs_with_topics = features.join(
        broadcast_if_small(*topics_and_count), "row_id", "left"
    ).drop("row_id", "terms")
    return mixing.sample_documents(
        docs_with_topics, mixing.rake(docs_with_topics, mixture)
    )
