"""Corpus pipeline: quality filtering, toxicity filtering, near-duplicate removal, data mixing and byte-pair encoding.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the corpus's `labels`. A stage is fitted on and
applied to all of its input documents. Every stage but the last returns a subset of the input rows with all columns
unchanged, so extra columns may have any name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, size

from cartlake.llm import bpe, mixing, near_duplicates, quality, toxicity
from cartlake.llm.columns import pack_rows, text_or_empty, unpack_rows
from cartlake.llm.corpus import read_table
from cartlake.llm.queries import (
    sample_mixture,
    calibrate_quality_cutoffs,
    train_toxicity_model,
)
from cartlake.plans.lineage import keeping_only_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    A null language is calibrated like any other, and documents without an id are evaluated normally. Long texts are not
    truncated, a score equal to its cutoff passes, and duplicate rows get the same result.
    """
    evaluated = quality.apply_quality_rules(
        _pack_stage_input(docs, "text", "lang"), calibrate_quality_cutoffs(docs, sf_dir)
    )
    return unpack_rows(evaluated.filter("kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic. Nothing is dropped unless both classes have labelled documents.

    Null text is scored as empty, and long texts are not truncated. A score equal to the threshold counts as toxic,
    and duplicate rows get the same prediction.
    """
    scored = toxicity.score(
        _pack_stage_input(docs, "text"), train_toxicity_model(docs, sf_dir)
    )
    return unpack_rows(scored.filter("predicted = 0"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of exact and near duplicates.

    Identical rows count as duplicates, as do all null and blank texts. Long texts are not truncated, a similarity
    equal to the threshold counts as a match, and ties on id are broken by text hash.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced across sources, languages and topics.

    A null source or language forms its own group, texts without words are never sampled, and duplicate rows get the same
    outcome. Long texts are sampled whole or not at all. Draws are independent, so no tie-breaking is needed.
    """
    return unpack_rows(
        mixing.explode_copies(
            sample_mixture(_pack_stage_input(docs, "doc_id", "text", "lang", "source"))
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, and add `n_tokens`, `text_sha256` and a `round_trip` decoding check.

    Null text is encoded as empty, and long texts are not truncated. Tied merges are applied leftmost first.
    All rows are kept, and input columns with any of these four names are overwritten.
    """
    vocabulary = bpe.read_vocabulary()
    packed = pack_rows(
        docs, text=col("text"), text_sha256=sha2(text_or_empty("text"), 256)
    )
    decoded = bpe.decode(
        bpe.encode(packed.withColumn("row", col("row").dropFields("text")), vocabulary),
        vocabulary,
    )
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trip": expr("sha2(decoded, 256) = text_sha256"),
    }
    return unpack_rows(
        decoded.withColumns(derived_columns),
        "token_ids",
        "n_tokens",
        "text_sha256",
        "round_trip",
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("byte_pair_encoding", encode_tokens),
]


@keeping_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage writes Parquet to the cluster's shared directory for the next stage to read. Only the final output is kept.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, encode) = STAGES
    for _, stage in filter_stages:
        docs = keeping_only_result(stage)(spark, docs, sf_dir)
    return encode(spark, docs, sf_dir)


def _pack_stage_input(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the columns a stage needs, plus the full row as a struct for `unpack_rows` to restore."""
    return pack_rows(docs, **{name: col(name) for name in columns})
