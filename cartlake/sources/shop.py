"""Access to a job's input tables and output store."""

import logging
from collections.abc import Iterable, Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    col,
    expr,
    inline,
    posexplode,
)

from cartlake.functions.times import in_month_range
from cartlake.model.feeds import Feed
from cartlake.model.fields import to_ddl
from cartlake.model.tables import (
    FOREIGN_KEYS,
    NESTED_TABLE_PARENTS,
    TABLES,
    get_column_names,
    get_fields,
    get_primary_key,
)
from cartlake.plans.lineage import shared_folder
from cartlake.plans.shapes import union_all
from cartlake.session import JSON_SETTINGS, get_utc_session, apply_default_settings
from cartlake.sources.delivery import read_delivery
from cartlake.sources.store import Store, Table

log = logging.getLogger(__name__)

# A streamed event's only ID is its record number. Adding 2^64 sorts it after all other IDs and prevents collisions.
_STREAMED_ID_OFFSET = 2**64


def shop_table_name(name: str) -> str:
    """Return the name under which a store keeps new versions of one of the shop's source tables."""
    return f"shop/{name}"


def restore_stored_ids(df: DataFrame, column: str = "event_id") -> DataFrame:
    """Convert an ID column from `Shop.events` back to its stored bigint values for use in job output."""
    stored_id_expr = f"IF({column} >= {_STREAMED_ID_OFFSET // 2}, {column} - {_STREAMED_ID_OFFSET}, {column})"
    return (
        df
        if dict(df.dtypes)[column] == "bigint"
        else df.withColumn(column, expr(stored_id_expr).cast("bigint"))
    )


class Shop:
    """Reads the tables at `<data_dir>/<name>.parquet`, each a file or a directory, using their declared schemas.

    Jobs never modify those files. A job that changes a table commits a new version to `output_dir`, and subsequent
    reads use that version. Versions committed to `data_dir` also take precedence over the source files, so passing
    the same directory for both updates a shop in place. If `output_dir` is omitted, results are written to a new
    directory under `spark.checkpoint.dir`.

    Addresses and payments are stored either as an array nested in the parent row or as rows of a child table, which
    allows any number of them per parent. Both layouts look the same to jobs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = get_utc_session(spark)
        apply_default_settings(self.spark, JSON_SETTINGS)
        self.data = Store(self.spark, data_dir)
        self._output_dir = output_dir

    @cached_property
    def output(self) -> Store:
        if not self._output_dir:
            self._output_dir = f"{shared_folder(self.spark)}/output-{uuid4().hex}"
            log.info("Writing to %s.", self._output_dir)
        return Store(self.spark, self._output_dir)

    users = property(lambda self: self.table("shop_users"))
    categories = property(lambda self: self.table("categories"))
    products = property(lambda self: self.table("products"))
    catalog = property(lambda self: self.table("product_catalog"))
    sessions = property(lambda self: self.table("user_sessions"))
    carts = property(lambda self: self.table("carts"))
    cart_items = property(lambda self: self.table("cart_items"))
    orders = property(lambda self: self.table("shop_orders"))
    order_items = property(lambda self: self.table("order_items"))
    return_items = property(lambda self: self.table("return_items"))
    events = property(lambda self: self.table("user_events"))
    addresses = property(lambda self: self.table("addresses"))
    payments = property(lambda self: self.table("payments"))

    def table(self, name: str) -> DataFrame:
        """Return a table's current rows. For a table in `NESTED_TABLE_PARENTS`, return all entries with the parent key."""
        if name not in NESTED_TABLE_PARENTS:
            return self._declared(name, self.files(name).read(self.spark))
        entries_df = self.table(NESTED_TABLE_PARENTS[name]).select(
            get_primary_key(NESTED_TABLE_PARENTS[name]), inline(array_compact(name))
        )
        child_table = self._committed(name)
        return (
            entries_df.unionByName(child_table.read(self.spark).drop("entry_no"))
            if child_table
            else entries_df
        )

    def with_entries(self, parent_df: DataFrame, name: str, *fields: str) -> DataFrame:
        """Explode parent rows into one row per nested entry, with a 1-based `entry_no` and the selected fields."""
        # Zipping only the selected fields lets the scan prune the other nested columns.
        exploded = posexplode(
            arrays_zip(*(f"{name}.{field}" for field in fields))
        ).alias("index", "entry")
        parent_columns = [column for column in parent_df.columns if column != name]
        entries_df = parent_df.select(*parent_columns, exploded).selectExpr(
            *parent_columns, "index + 1 AS entry_no", "entry.*"
        )
        if not (child_table := self._committed(name)):
            return entries_df
        join_key = get_primary_key(NESTED_TABLE_PARENTS[name])
        child_df = child_table.read(self.spark).select(join_key, "entry_no", *fields)
        return entries_df.unionByName(
            parent_df.select(*parent_columns).join(child_df, join_key)
        )

    def events_between(
        self, since: Column | None = None, until: Column | None = None
    ) -> DataFrame:
        """Return the events in [`since`, `until`), pruning partitions if the log is partitioned by month."""
        return self._declared("user_events", self.stored_events(since, until))

    def events_of_months(self, months: Iterable[str]) -> DataFrame:
        """Return the events in the given 'YYYY-MM' months. The log must be partitioned by month."""
        return self._declared(
            "user_events",
            self.stored_events().filter(col("event_month").isin(sorted(months))),
        )

    def stored_events(
        self, since: Column | None = None, until: Column | None = None
    ) -> DataFrame:
        """Like `events_between`, but return the columns and IDs as stored."""
        events_df = self.files("user_events").read(self.spark)
        if "event_month" in events_df.columns:
            events_df = events_df.filter(in_month_range("event_month", since, until))
        events_df = (
            events_df if since is None else events_df.filter(col("event_time") >= since)
        )
        return (
            events_df if until is None else events_df.filter(col("event_time") < until)
        )

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the current rows of several tables, keyed by table name."""
        return {name: self.table(name) for name in names}

    def table_or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it does not exist."""
        return (
            self.table(name)
            if self.has(name)
            else Table(to_ddl(get_fields(name)), []).read(self.spark).limit(0)
        )

    def named_ids(self, name: str) -> DataFrame:
        """Return a table's primary keys and all foreign keys that reference it, so new rows never reuse an orphaned key."""
        foreign_key_dfs = (
            self.table(key.within or key.table).select(key.column)
            for key in FOREIGN_KEYS
            if key.parent == name
        )
        return union_all(
            df.toDF(get_primary_key(name))
            for df in (self.table(name).select(get_primary_key(name)), *foreign_key_dfs)
        )

    def files(self, name: str) -> Table:
        """Return the storage metadata for the current version of a table."""
        return self._committed(name) or Table(
            to_ddl(get_fields(name)), [self.data.folder.path(f"{name}.parquet")]
        )

    def has(self, name: str) -> bool:
        return self._committed(name) is not None or self.receives(name)

    def receives(self, name: str) -> bool:
        """Return whether the table has source files in `data_dir`, where new files arrive."""
        return self.data.folder.exists(f"{name}.parquet")

    def require(self, names: Iterable[str]) -> None:
        """Raise FileNotFoundError listing every missing table if any of the given tables does not exist."""
        if missing_tables := [name for name in names if not self.has(name)]:
            raise FileNotFoundError(
                f"Missing in {self.data.folder.location}: {', '.join(missing_tables)}."
            )

    def records(self, feeds: Sequence[Feed]) -> DataFrame:
        """Read the feeds' raw records from `inbound_records`, falling back to files named after the feeds."""
        if not self.has("inbound_records"):
            return read_delivery(self.spark, self.data.folder.location, feeds)
        return self.table("inbound_records").filter(
            col("feed").isin([feed.name for feed in feeds])
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table's source files as a stream, including files added to its directory later."""
        if not self.receives(name):
            raise FileNotFoundError(
                f"There are no arriving files to stream in {self.data.folder.path(name)}.parquet."
            )
        # By default, Spark skips newly arrived files whose modification time is more than a week old.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(to_ddl(TABLES[name])).options(**options)
        # A streaming file source accepts a single file only through a glob pattern.
        return reader.parquet(self.data.folder.path(f"{{{name}.parquet}}"))

    def messages(self, feeds: Sequence[Feed], files_per_batch: int) -> DataFrame:
        """Read the feeds' raw records as a stream."""
        return self.stream("inbound_records", files_per_batch).filter(
            col("feed").isin([feed.name for feed in feeds])
        )

    def _declared(self, name: str, stored_df: DataFrame) -> DataFrame:
        if not self._committed(name):
            return stored_df
        if "is_streamed" in stored_df.columns:
            stored_df = stored_df.withColumn(
                "event_id",
                expr(f"event_id + IF(is_streamed, {_STREAMED_ID_OFFSET}, 0)"),
            )
        return stored_df.select(*get_column_names(name))

    def _committed(self, name: str) -> Table | None:
        output_table = (
            self.output.tables.get(shop_table_name(name)) if self._output_dir else None
        )
        return output_table or self.data.tables.get(shop_table_name(name))
