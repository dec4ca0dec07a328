"""Read a corpus directory, which stores each table (e.g. `documents` or `labels`) as `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from cartlake.llm.joins import prefiltered_inner_join
from cartlake.session import apply_default_settings

# Spark's default Arrow batch size is 64 MB, and the JVM and each Python worker all keep several copies of a batch.
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_NUM_FOLDS = 4
_HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table, setting an Arrow batch size suited to text unless the session already configures one."""
    apply_default_settings(spark, ARROW_SETTINGS)
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic 25% holdout set, excluded from training. False for null IDs."""
    return (crc32(col(id_col).cast("string")) % _NUM_FOLDS).eqNullSafe(_HELD_OUT_FOLD)


def join_labels(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, id_col: str = "doc_id"
) -> DataFrame:
    """Inner join documents to their labels, dropping null IDs and labels and keeping the maximum label per ID."""
    deduplicated_labels_df = (
        labels_df.select(id_col, label_col)
        .dropna()
        .groupBy(id_col)
        .agg(F.max(label_col).alias(label_col))
    )
    return prefiltered_inner_join(
        docs_df.drop(label_col), deduplicated_labels_df, id_col
    )
