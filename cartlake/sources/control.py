"""Control totals for verifying that delivered files are complete.

A CSV or JSON Lines file truncated at a line boundary looks complete, as does a directory with a missing file. The
sender therefore provides one JSON line per file with the `file` name, the number of `lines`, their total `bytes` and a
`checksum`, which is the sum of their CRC-32 values. Lines are terminated by a line feed, which is not counted. Because
the totals are sums, they can be computed per input split for files of any size. They detect accidental corruption, not
tampering, and are independent of line order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    length,
    lit,
    replace,
    struct,
    url_decode,
    when,
)

from cartlake.sources.filesystem import Folder
from cartlake.sources.store import Replace, Table

_CONTROL_TOTALS_SCHEMA = "file string, lines long, bytes long, checksum long"
# Spark's readers ignore names that start with an underscore, so the totals can be stored inside a feed's directory.
_INSIDE, _BESIDE = "/_control", ".control"
_MAX_REPORTED_MISMATCHES = 10


class ControlTotalsMismatchError(ValueError):
    """Raised when delivered files do not match the sender's control totals."""


@dataclass(frozen=True)
class ReplaceWithControlTotals:
    """Overwrite a table with text files, committing the data and its control totals atomically."""

    rows: DataFrame
    file_format: str

    def write(self, folder: str, current: Table | None = None) -> Table:
        table = Replace(self.rows, file_format=self.file_format).write(folder)
        compute_control_totals(self.rows.sparkSession, folder).write.json(
            folder + _INSIDE
        )
        return table


def compute_control_totals(spark: SparkSession, path: str) -> DataFrame:
    """Compute the control totals for a file, or for each file in a directory. Empty files produce no row."""
    line_bytes = col("value").cast("binary")
    # Spark returns URI-encoded file names, in which a plus sign is literal and must not be decoded as a space.
    file_name = url_decode(replace(col("file"), lit("+"), lit("%2B")))
    lines_by_file = spark.read.text(path, lineSep="\n").groupBy(
        col("_metadata.file_name").alias("file")
    )
    return lines_by_file.agg(
        count("*").alias("lines"),
        F.sum(length(line_bytes)).alias("bytes"),
        F.sum(crc32(line_bytes)).alias("checksum"),
    ).withColumn("file", file_name)


def find_mismatched_files(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return each `file` whose totals differ, with its `fault`: 'missing', 'unexpected', 'cut off' or 'altered'.

    Empty files are treated as absent, so a file truncated to zero bytes is reported as missing.
    """
    expected_df, actual_df = (
        totals_df.filter("NOT lines <=> 0").select(
            "file", struct("lines", "bytes", "checksum").alias(side)
        )
        for totals_df, side in ((expected_df, "stated"), (actual_df, "found"))
    )
    mismatch_type = (
        when(col("found").isNull(), "missing")
        .when(col("stated").isNull(), "unexpected")
        .when(
            expr("found.bytes + found.lines < stated.bytes + stated.lines"), "cut off"
        )
        .otherwise("altered")
    )
    return (
        expected_df.join(actual_df, "file", "full")
        .filter("NOT stated <=> found")
        .select("file", mismatch_type.alias("fault"))
    )


def validate_control_totals(
    spark: SparkSession, delivery_folder: Folder, feed_name: str
) -> None:
    """Validate a feed's files against the totals in `<feed>/_control/` or `<feed>.control`, if either exists."""
    for control_path in filter(
        delivery_folder.exists, (feed_name + _INSIDE, feed_name + _BESIDE)
    ):
        expected_df = spark.read.json(
            delivery_folder.path(control_path), _CONTROL_TOTALS_SCHEMA, mode="FAILFAST"
        )
        if (
            mismatches := find_mismatched_files(
                expected_df,
                compute_control_totals(spark, delivery_folder.path(feed_name)),
            )
            .orderBy("file")
            .take(_MAX_REPORTED_MISMATCHES)
        ):
            details = ", ".join(
                f"{file} is {mismatch_type}" for file, mismatch_type in mismatches
            )
            raise ControlTotalsMismatchError(
                f"{feed_name} does not match its control totals: {details}."
            )
