"""Read and write bucketed Parquet tables without leaving a permanent catalog entry.

Spark requires a table name to read or write bucketed data. A resolved DataFrame retains its bucket spec, and dropping
an external table keeps its files, so each operation uses a unique temporary table and drops it immediately.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from os.path import commonprefix
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType


def write_buckets(
    df: DataFrame, path: str, column: str, num_buckets: int, sort_by: Sequence[str] = ()
) -> None:
    """Write roughly one file per bucket to a new directory. Skewed buckets are split across several tasks."""
    rebalanced_df = (
        df.withColumn("_bucket", pmod(F.hash(column), num_buckets))
        .hint("rebalance", "_bucket")
        .drop("_bucket")
    )
    with _temp_table_name(df.sparkSession) as table_name:
        rebalanced_df.write.bucketBy(num_buckets, column).sortBy(
            *sort_by or [column]
        ).saveAsTable(table_name, "parquet", path=path)


def read_buckets(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    column: str,
    num_buckets: int,
) -> DataFrame:
    """Read bucketed directories so that joins on the bucket column avoid a shuffle and filters on it prune buckets."""
    # A table has a single location, but that location can be a glob pattern.
    parent = commonprefix(list(paths)).rpartition("/")[0]
    pattern = (
        f"{parent}/{{{','.join(path.removeprefix(f'{parent}/') for path in paths)}}}"
    )
    with _temp_table_name(spark) as table_name:
        bucket_spec = f"CLUSTERED BY (`{column}`) INTO {num_buckets:d} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION :path",
            {"path": pattern},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
