"""Helpers for building small synthetic test corpora."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans.lineage import materialize

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 34 !? ...",
    "Ünï 🎁 straße İstanbul Kelvin 漢字 é",
    "no break em\u0085next line\x1cfile\x00nul",
    "line\r\nline\r\n\r\nline\nline\n \n \n",
    "it's we'LL  <|endoftext|>   three   spaces  \n\n",
]


def make_vocabulary(
    seed: int, size: int = 2000, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(size)]


def make_text(
    rng: Random, vocabulary: list[str], num_words: int, words_per_line: int = 12
) -> str:
    words = rng.choices(vocabulary, k=num_words)
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions, materialized so that reads need no Python workers."""
    return spark.createDataFrame(rows, schema).coalesce(3).transform(materialize)


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
