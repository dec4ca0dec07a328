"""Table store with atomic multi-table commits.

Spark writes every change to a new folder under `data/`. A small JSON manifest under `_commits/` then lists the
folders that make up each table, and readers use only the latest manifest. A job that fails midway therefore exposes
no partial output, and a job can overwrite the table it is reading.

Appends and upserts write only the affected rows. These small writes are compacted once their combined size reaches
that of the preceding write, which keeps the folder count low for frequently updated tables.
"""

import json
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import takewhile
from threading import Lock
from time import monotonic
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from cartlake.plans.clustering import with_z_value
from cartlake.plans.shapes import skew_join_aggregate, union_all, filter_by_keys
from cartlake.session import run_concurrently, get_shuffle_partitions
from cartlake.sources.buckets import read_buckets, write_buckets
from cartlake.sources.filesystem import Folder, ManagedFolder
from cartlake.sources.formats import FORMATS, bloom_filter_options

# Compaction is not worthwhile below this number of writes, or for appended folders of at least this size.
_MAX_UNCOMPACTED_WRITES = 8
_LARGE_WRITE_BYTES = 16 << 30


class CommitConflictError(RuntimeError):
    """Raised when a concurrent writer has modified one of the tables being committed."""


@dataclass(frozen=True)
class Table:
    """Table metadata. Base rows are stored in `folders`, and `updates` are merged on read by `keys`."""

    schema: dict | str
    folders: list[str]
    file_format: str = "parquet"
    partition_by: list[str] = field(default_factory=list)
    sort_by: list[str] = field(default_factory=list)
    bucket_by: str | None = None
    buckets: int | None = None
    keys: list[str] = field(default_factory=list)
    updates: list[str] = field(default_factory=list)
    last_update: int = 0
    probed_by: str | None = None

    @property
    def columns(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else StructType.fromJson(self.schema)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        base_df = self._scan(spark)
        if not self.updates:
            return base_df
        updates_df = self.read_updates(spark, self.updates)
        candidates_df = union_all([base_df, updates_df.filter("_action != 'remove'")])
        return _drop_superseded_rows(candidates_df, updates_df, self.keys).select(
            *base_df.columns
        )

    def read_updates(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        """Read update rows with their `_update` sequence number and `_action` ('add', 'replace' or 'remove')."""
        return spark.read.schema(
            self.columns.add("_update", "integer").add("_action", "string")
        ).parquet(*folders)

    def matching(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows whose keys appear in `keys_df`; see `filter_by_keys`."""
        return filter_by_keys(self.read(keys_df.sparkSession), keys_df, keys)

    def partitions(self, spark: SparkSession) -> dict[str, list[str]]:
        """Map each value of the single partition column to its folders, without opening any files."""
        folders_by_value = defaultdict(list)
        for path in self.folders:
            for partition in (
                Folder(spark, path).glob("*=*")
                if _version_folder(path) == path
                else [path]
            ):
                folders_by_value[unquote(partition.rpartition("=")[2])].append(
                    partition
                )
        return dict(folders_by_value)

    def laying_out(self, df: DataFrame, sort_by: Sequence[str] = ()) -> "Replace":
        """Build a `Replace` that writes `df` with this table's file format, partitioning and bucketing."""
        layout = (
            self.partition_by,
            sort_by,
            self.file_format,
            self.bucket_by,
            self.buckets,
        )
        return Replace(df, *layout, probed_by=self.probed_by)

    def _scan(self, spark: SparkSession) -> DataFrame:
        if self.bucket_by:
            return read_buckets(
                spark, self.folders, self.columns, self.bucket_by, self.buckets
            )
        schema = self.schema if isinstance(self.schema, str) else self.columns
        reader = (
            spark.read.format(self.file_format)
            .schema(schema)
            .options(**FORMATS[self.file_format].read)
        )
        if not (self.partition_by and self.folders):
            return reader.load(self.folders)
        # Each write has its own folder, but a shared base path lets one scan read all of a table's partitions.
        base_paths = {
            folder: _parent_folder(_version_folder(folder)) for folder in self.folders
        }
        scans = (
            reader.load(
                [f for f in base_paths if base_paths[f] == path],
                basePath=path,
                ignoreInvalidPartitionPaths=True,
            )
            for path in sorted(set(base_paths.values()))
        )
        return union_all(scans).select(*self.columns.names)


class Change(Protocol):
    """A write operation on a single table."""

    def write(self, folder: str, current: Table | None) -> Table:
        """Write to the new `folder` and return the updated table metadata."""


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`.

    `sort_by` range-partitions and sorts the rows, which enables data skipping and spreads the write of a large
    partition over many tasks. `z_order_by` takes precedence over that order and benefits filters on each of its
    columns equally. `bucket_by` is an alternative to partitioning and range partitioning, and defaults to one bucket
    per shuffle partition. Unbucketed files get a Bloom filter on `probed_by`, an ID column whose frequent lookups
    mostly miss.
    """

    rows: DataFrame
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    bucket_by: str | None = None
    buckets: int | None = None
    z_order_by: Sequence[str] = ()
    probed_by: str | None = None

    def write(self, folder: str, current: Table | None = None) -> Table:
        df, sort_cols = self.rows, list(self.sort_by)
        table = Table(
            df.schema.jsonValue(),
            [folder],
            self.file_format,
            list(self.partition_by),
            sort_cols,
        )
        if self.bucket_by:
            num_buckets = self.buckets or get_shuffle_partitions(df.sparkSession)
            write_buckets(df, folder, self.bucket_by, num_buckets, sort_cols)
            return replace(table, bucket_by=self.bucket_by, buckets=num_buckets)
        if self.z_order_by:
            df = with_z_value(df, self.z_order_by, "_z")
            sort_cols = ["_z", *sort_cols]
        if sort_cols:
            sort_cols = [*self.partition_by, *sort_cols]
            df = (
                df.repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
                .drop("_z")
            )
        options = FORMATS[self.file_format].write | bloom_filter_options(self.probed_by)
        df.write.save(
            folder,
            self.file_format,
            partitionBy=list(self.partition_by) or None,
            **options,
        )
        return replace(table, probed_by=self.probed_by)


@dataclass(frozen=True)
class ReplacePartitions:
    """Overwrite the partitions for `values` of the single partition column. Other partitions are unchanged."""

    rows: DataFrame
    values: Sequence[str]
    base: Table | None = None

    def write(self, folder: str, current: Table | None) -> Table:
        current = current or self.base
        current.laying_out(self.rows).write(folder)
        partitions = current.partitions(self.rows.sparkSession)
        retained_folders = [
            partition
            for value in partitions
            if value not in self.values
            for partition in partitions[value]
        ]
        return replace(current, folders=[*retained_folders, folder])


@dataclass(frozen=True)
class Append:
    """Append rows using the table's layout. New columns are null in existing rows.

    A table that is not in the store yet starts from `base`. `probed_by` works as in `Replace` and also applies to
    later writes.
    """

    rows: DataFrame
    base: Table | None = None
    probed_by: str | None = None

    def write(self, folder: str, current: Table | None) -> Table:
        df = self.rows
        current = current or self.base or Table({}, [])
        current = replace(current, probed_by=self.probed_by or current.probed_by)
        if current.updates:
            return _write_incremental_update(
                current, df.withColumn("_action", lit("add")), folder
            )
        # Exclude input folders from compaction, since they may still receive new files.
        managed_folders = takewhile(
            lambda path: _parent_folder(path) == _parent_folder(folder),
            reversed(current.folders),
        )
        num_to_compact = _count_writes_to_compact(
            df.sparkSession, [[path] for path in managed_folders], _LARGE_WRITE_BYTES
        )
        retained_folders = current.folders[: len(current.folders) - num_to_compact]
        if num_to_compact:
            existing_df = replace(
                current, folders=current.folders[-num_to_compact:]
            ).read(df.sparkSession)
            df = (
                union_all([df, existing_df])
                .select(*df.columns)
                .hint("rebalance", *current.partition_by)
            )
        return replace(
            current,
            schema=current.laying_out(df).write(folder).schema,
            folders=[*retained_folders, folder],
        )


@dataclass(frozen=True)
class Upsert:
    """Replace all stored rows for the non-null keys in `rows`, and delete rows whose keys appear only in `cleared`.

    Only these rows and keys are written. A table that is not in the store yet starts from `base`.
    """

    rows: DataFrame
    keys: Sequence[str]
    cleared: DataFrame | None = None
    base: Table | None = None

    def write(self, folder: str, current: Table | None) -> Table:
        current = current or self.base
        keys = list(self.keys)
        if current is None:
            return Replace(
                self.rows.hint("rebalance").sortWithinPartitions(*keys)
            ).write(folder)
        actions_df = self.rows.withColumn("_action", lit("replace"))
        if self.cleared is not None:
            actions_df = union_all(
                [actions_df, self.cleared.select(*keys, lit("remove").alias("_action"))]
            )
        if current.updates and current.keys != keys:
            return _rewrite_table(current, actions_df, keys, folder)
        return _write_incremental_update(
            replace(current, keys=keys), actions_df, folder
        )


@dataclass(frozen=True)
class Alias:
    """An alias for the files that the same commit writes for table `of`, optionally with a different schema."""

    of: str
    schema: str | None = None


class Store:
    """A snapshot of the named tables under one folder, as of the last commit this instance read or wrote."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._committing = Lock()
        self._own: dict[str, ManagedFolder] = {}
        self._replaced: deque[tuple[float, str]] = deque()
        self.refresh()

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise FileNotFoundError(
                f"There is no table {name} in {self.folder.location}."
            )
        return self.tables[name].read(self.spark)

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of `like` if it does not exist yet."""
        return self.read(name) if name in self else like.limit(0)

    def with_stored(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Union `df` with the stored rows that match its keys (see `Table.matching`), using the columns of `df`."""
        return (
            df.unionByName(self.tables[name].matching(df, keys).select(*df.columns))
            if name in self
            else df
        )

    def matching(
        self, name: str, keys_df: DataFrame, keys: Sequence[str], like: DataFrame
    ) -> DataFrame:
        """Return `Table.matching`, or an empty DataFrame with the schema of `like` if the table does not exist yet."""
        return (
            self.tables[name].matching(keys_df, keys) if name in self else like.limit(0)
        )

    def bringing_in_line(
        self, name: str, desired_df: DataFrame, keys: Sequence[str]
    ) -> Upsert:
        """Build an upsert that syncs the table to `desired_df`, writing only the keys whose rows differ."""
        if name not in self:
            return Upsert(desired_df, keys)
        signed_df = union_all(
            [
                desired_df.withColumn("_sign", lit(1)),
                self.read(name).withColumn("_sign", lit(-1)),
            ]
        )
        diff_df = (
            signed_df.groupBy(*desired_df.columns)
            .agg(F.sum("_sign").alias("_sign"))
            .filter("_sign != 0")
        )
        changed_keys_df = diff_df.select(*keys).distinct()
        return Upsert(
            skew_join_aggregate(desired_df, changed_keys_df, keys, "left_semi"),
            keys,
            cleared=changed_keys_df,
        )

    def new_folder(self, name: str) -> str:
        """Allocate an unused path for a new version of table `name`."""
        folder = ManagedFolder(
            self.spark, self.folder.path(f"data/{name.replace('/', '.')}")
        )
        self._own[folder.location] = folder
        return folder.location

    def unused_folders(self) -> list[str]:
        """List superseded versions and orphaned output of failed jobs. Safe to delete while no job uses the store."""
        return self._unused_in(self.folder.glob("data/*/*"))

    def free_replaced(self, older_than_seconds: float = 0) -> None:
        """Delete only folders that this instance wrote and then superseded at least `older_than_seconds` ago."""
        while (
            self._replaced and monotonic() - self._replaced[0][0] >= older_than_seconds
        ):
            _, folder = self._replaced.popleft()
            self._own[_version_folder(folder)].remove(
                folder.removeprefix(_version_folder(folder))
            )

    def commit(
        self,
        changes: Mapping[str, Change | Alias],
        notes: Mapping[str, str | int] | None = None,
    ) -> None:
        """Atomically commit all changes together with the metadata in `notes`, such as a stream's progress."""
        snapshot = {name: self.tables.get(name) for name in changes}
        folders = {
            name: self.new_folder(name)
            for name, change in changes.items()
            if not isinstance(change, Alias)
        }
        written_tables = self._write(changes, folders, snapshot)
        with self._committing:
            while True:
                if conflicts := [
                    name for name in changes if self.tables.get(name) != snapshot[name]
                ]:
                    raise CommitConflictError(
                        f"Changed by another writer: {', '.join(conflicts)}."
                    )
                used_before = self._used()
                if self._publish(
                    self.tables | written_tables, {**self.notes, **(notes or {})}
                ):
                    break
                self.refresh()
            cleanup_candidates = (
                set(
                    map(
                        _version_folder,
                        used_before.union(folders.values()) - self._used(),
                    )
                )
                & self._own.keys()
            )
            self._replaced.extend(
                (monotonic(), folder) for folder in self._unused_in(cleanup_candidates)
            )

    def save(self, name: str, change: Change) -> DataFrame:
        """Commit one change and read the table back."""
        self.commit({name: change})
        return self.read(name)

    def refresh(self) -> None:
        """Load the latest commit. Versions are consecutive from 1, so a binary search avoids a directory listing."""

        def is_uncommitted(version: int) -> bool:
            return not self.folder.exists(_commit_file_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_uncommitted)
        manifest = (
            json.loads(self.folder.read_text(_commit_file_path(version)))
            if version
            else {"tables": {}, "notes": {}}
        )
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        self.version, self.tables, self.notes = version, tables, manifest["notes"]

    def _write(
        self,
        changes: Mapping[str, Change | Alias],
        folders: Mapping[str, str],
        snapshot: Mapping[str, Table | None],
    ) -> dict[str, Table]:
        def write_table(name: str) -> tuple[str, Table]:
            return name, changes[name].write(folders[name], snapshot[name])

        aliases = {
            name: change for name, change in changes.items() if name not in folders
        }
        written_tables = dict(run_concurrently(self.spark, write_table, folders))
        for name, alias in aliases.items():
            written_tables[name] = replace(
                written_tables[alias.of],
                schema=alias.schema or written_tables[alias.of].schema,
            )
        return written_tables

    def _publish(self, tables: dict[str, Table], notes: dict[str, str | int]) -> bool:
        manifest_json = json.dumps(
            {
                "tables": {name: asdict(table) for name, table in tables.items()},
                "notes": notes,
            }
        )
        if not self.folder.create_text(
            _commit_file_path(self.version + 1), manifest_json
        ):
            return False
        self.version, self.tables, self.notes = self.version + 1, tables, notes
        return True

    def _used(self) -> set[str]:
        return {
            folder
            for table in self.tables.values()
            for folder in table.folders + table.updates
        }

    def _unused_in(self, versions: Iterable[str]) -> list[str]:
        used = self._used()
        partly_used = set(map(_version_folder, used)).intersection(versions) - used
        partitions = [
            part
            for version in partly_used
            for part in Folder(self.spark, version).glob("*=*")
        ]
        return sorted(
            {*versions, *partitions}.difference(used, partly_used, self.notes.values())
        )


def _write_incremental_update(
    table: Table, actions_df: DataFrame, folder: str
) -> Table:
    """Write `actions_df` as the table's next update, merging in any earlier updates that are due for compaction."""
    spark = actions_df.sparkSession
    update_number = table.last_update + 1
    num_to_compact = _count_writes_to_compact(
        spark, [*([update] for update in reversed(table.updates)), table.folders]
    )
    if num_to_compact > len(table.updates):
        return _rewrite_table(table, actions_df, table.keys, folder)
    retained_updates = table.updates[: len(table.updates) - num_to_compact]
    existing_df = table.read_updates(spark, table.updates[len(retained_updates) :])
    df = union_all([existing_df, actions_df.withColumn("_update", lit(update_number))])
    df = (_drop_superseded_rows(df, df, table.keys) if num_to_compact else df).select(
        *existing_df.columns
    )
    observation = Observation()
    sorted_df = df.hint("rebalance").sortWithinPartitions(*table.sort_by or table.keys)
    observed_df = sorted_df.observe(observation, count("*").alias("rows"))
    observed_df.write.options(**bloom_filter_options(table.probed_by)).parquet(folder)
    schema = df.drop("_update", "_action").schema.jsonValue()
    return (
        replace(
            table,
            schema=schema,
            updates=[*retained_updates, folder],
            last_update=update_number,
        )
        if observation.get["rows"]
        else table
    )


def _rewrite_table(
    table: Table, actions_df: DataFrame, keys: list[str], folder: str
) -> Table:
    """Rewrite the full table with its existing updates and `actions_df` applied."""
    existing_df = table.read(actions_df.sparkSession)
    actions_df = actions_df.withColumn("_update", lit(1))
    merged_df = _drop_superseded_rows(
        union_all([existing_df, actions_df.filter("_action != 'remove'")]),
        actions_df,
        keys,
    )
    return table.laying_out(
        merged_df.select(*existing_df.columns), table.sort_by or keys
    ).write(folder)


def _drop_superseded_rows(
    df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key was replaced or removed by a later update. Rows with a null `_update` count as the oldest."""
    latest_df = (
        updates_df.filter("_action != 'add'")
        .groupBy(*keys)
        .agg(F.max("_update").alias("_latest"))
    )
    return skew_join_aggregate(df, latest_df, keys, "left").filter(
        "_latest IS NULL OR _update >= _latest"
    )


def _count_writes_to_compact(
    spark: SparkSession,
    writes_newest_first: list[list[str]],
    large_write_bytes: float = float("inf"),
) -> int:
    """Count the recent writes to compact, back to the oldest one that is no larger than all newer ones combined.

    This limits write amplification: a row is rewritten only when its folder at least doubles in size, and the
    remaining folder sizes decrease geometrically.
    """
    if len(writes_newest_first) < _MAX_UNCOMPACTED_WRITES:
        return 0
    sizes = (
        sum(Folder(spark, folder).size() for folder in folders)
        for folders in writes_newest_first
    )
    small_sizes = list(takewhile(lambda size: size < large_write_bytes, sizes))
    candidate_counts = (
        i + 1
        for i, size in enumerate(small_sizes)
        if i and size <= sum(small_sizes[:i])
    )
    return (
        max(candidate_counts, default=0)
        if len(small_sizes) >= _MAX_UNCOMPACTED_WRITES
        else 0
    )


def _parent_folder(folder: str) -> str:
    return folder.rpartition("/")[0]


def _version_folder(folder: str) -> str:
    """Return the root folder of a write, given that folder or one of its partitions or shards."""
    parent, _, name = folder.rpartition("/")
    return parent if "=" in name else folder


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"
