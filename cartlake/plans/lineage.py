"""Truncate lineage by materializing DataFrames to shared storage, where they survive executor loss."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from inspect import signature
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from cartlake.session import get_shuffle_partitions
from cartlake.sources.filesystem import Folder, ScratchFolder

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir` or, where that is unset, one inside the session's warehouse."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    warehouse = Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    is_local_mode = sc.master.partition("[")[0] == "local"
    if warehouse.location.startswith("file:") and not is_local_mode:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return warehouse.path("cartlake-checkpoints")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that long-running applications do not accumulate files."""
    with ScratchFolder(spark, shared_folder(spark)) as folder:
        token = _scratch_dir.set(folder.location)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate data.

    The function's first argument must be a DataFrame or a SparkSession.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        first_arg = signature(operator).bind(*args, **kwargs).args[0]
        spark = (
            first_arg.sparkSession if isinstance(first_arg, DataFrame) else first_arg
        )
        path = _new_scratch_path(spark)
        with scratch_space(spark):
            result = operator(*args, **kwargs)
            result.write.parquet(path)
        return result.sparkSession.read.schema(result.schema).parquet(path)

    return wrapper


def leaving_no_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete everything it materializes. Its result must read only from persistent tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_space(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), spark: SparkSession | None = None
) -> DataFrame:
    """Eagerly write the rows to shared storage and read them back (using `spark`, if given), so they are computed once.

    Unlike `checkpoint()`, Parquet allows downstream column pruning and gives the optimizer accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = _new_scratch_path(spark)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counting(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the rows and count them during the write. If `where` is given, count only the matching rows."""
    observation = Observation()
    count_expr = count("*") if where is None else count_if(where)
    return (
        materialize(rows.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def materialize_bucketed(
    rows: DataFrame, key: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize the rows bucketed by `key`, so that neither the write nor a later join on `key` shuffles them.

    Each task writes one file per bucket it has rows for, so this works best when the input is already clustered by the key.
    """
    spark = rows.sparkSession
    table_name = f"scratch_{uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = rows.write.bucketBy(num_buckets, key).options(**options or {})
    writer.saveAsTable(
        table_name, "parquet", path=_new_scratch_path(spark), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        # The resolved DataFrame retains the bucket spec, and dropping an external table does not delete its files.
        spark.sql(f"DROP TABLE {table_name}")


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_scratch_dir.get() or shared_folder(spark)}/rows-{uuid4().hex}"
