from pathlib import Path
from random import Random
from time import sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cartlake.jobs import imports, sessions
from cartlake.plans.lineage import materialize, scratch_space, shared_folder
from cartlake.session import run_concurrently
from cartlake.sources.store import (
    Append,
    CommitConflictError,
    Replace,
    Store,
    Table,
    Upsert,
)
from tests.support.tables import collect_tuples


def read_stored_rows(spark, location: str, table_name: str) -> list[tuple]:
    return sorted(collect_tuples(Store(spark, location).read(table_name)))


def test_table_can_be_overwritten_from_its_own_snapshot(spark, output_dir):
    store = Store(spark, output_dir)
    original_df = store.save("numbers", Replace(spark.range(3)))
    store.commit({"numbers": Replace(original_df.filter("id > 0"))})
    assert read_stored_rows(spark, output_dir, "numbers") == [(1,), (2,)]
    assert original_df.count() == 3


def test_failed_commit_leaves_all_tables_unchanged(spark, output_dir):
    Store(spark, output_dir).commit({"a": Replace(spark.range(1))})
    failing_df = spark.range(2).selectExpr("IF(id = 1, raise_error('stop'), id) AS id")
    with pytest.raises(PySparkException):
        Store(spark, output_dir).commit(
            {"a": Replace(spark.range(5)), "b": Replace(failing_df)}
        )
    assert read_stored_rows(spark, output_dir, "a") == [(0,)]
    assert "b" not in Store(spark, output_dir)


def test_pending_writes_are_cancelled_after_failure(spark):
    def write(task_id: int) -> None:
        started_tasks.append(task_id)
        if task_id == 3:
            raise OSError("disk full")
        sleep(2)

    started_tasks = []
    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, write, range(80))
    assert len(started_tasks) < 80


def test_concurrent_writers_conflict_only_on_same_table(spark, output_dir):
    first_writer, second_writer, third_writer = (
        Store(spark, output_dir) for _ in range(3)
    )
    first_writer.commit({"a": Append(spark.range(1))})
    second_writer.commit({"b": Append(spark.range(2))})
    with pytest.raises(CommitConflictError):
        third_writer.commit({"a": Append(spark.range(3))})
    assert (
        read_stored_rows(spark, output_dir, "a"),
        read_stored_rows(spark, output_dir, "b"),
    ) == ([(0,)], [(0,), (1,)])


def test_partition_columns_preserve_position_and_type(spark, output_dir):
    df = spark.sql("VALUES ('007', 1), (NULL, 2) AS t(code, n)")
    assert set(
        collect_tuples(Store(spark, output_dir).save("t", Replace(df, ["code"], ["n"])))
    ) == {("007", 1), (None, 2)}


def test_appends_and_upserts_accumulate_across_commits(spark, output_dir):
    expected = {}
    for step in range(7):
        key, deleted_key = step % 4, (step + 1) % 3
        expected.pop(deleted_key, None)
        expected[key] = [(key, step * 10 + n) for n in range(1 + step % 2)]
        updates_df = spark.range(1 + step % 2).selectExpr(
            f"{key} AS key", f"{step * 10} + id AS value"
        )
        upsert = Upsert(
            updates_df, ["key"], cleared=spark.sql(f"SELECT {deleted_key} AS key")
        )
        Store(spark, output_dir).commit(
            {"log": Append(spark.range(step, step + 1)), "keyed": upsert}
        )
        assert read_stored_rows(spark, output_dir, "keyed") == sorted(
            row for group in expected.values() for row in group
        )
    assert read_stored_rows(spark, output_dir, "log") == [(step,) for step in range(7)]


def test_small_commits_are_compacted_with_low_write_amplification(spark, output_dir):
    def make_df(keys: range, step: int):
        return spark.range(keys.start, keys.stop, keys.step, 1).selectExpr(
            "id AS key", f"{step} AS step"
        )

    store, rng, expected = (
        Store(spark, output_dir),
        Random(1),
        dict.fromkeys(range(100_000), 0),
    )
    store.commit({"keyed": Upsert(make_df(range(100_000), 0), ["key"])})
    for step in range(1, 101):
        updated_keys, deleted_keys = (
            range(start, 1000, 50) for start in rng.sample(range(50), 2)
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | dict.fromkeys(updated_keys, step)
        upsert = Upsert(
            make_df(updated_keys, step), ["key"], cleared=make_df(deleted_keys, step)
        )
        store.commit({"log": Append(make_df(updated_keys, step)), "keyed": upsert})
        assert all(
            len(table.folders + table.updates) <= 10 for table in store.tables.values()
        )
    assert (
        read_stored_rows(spark, output_dir, "keyed") == sorted(expected.items())
        and store.read("log").count() == 2000
    )
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in Path(output_dir).glob("data/*/*/*.parquet")
    )
    assert rows_written - 100_000 < 10 * 6000


def test_appends_and_upserts_on_different_keys_can_be_interleaved(spark, output_dir):
    def make_df(*pairs: tuple[int, int]):
        return spark.sql(f"VALUES {', '.join(map(str, pairs))} AS t(a, b)")

    store = Store(spark, output_dir)
    for change, expected in (
        (Append(make_df((1, 1), (2, 2))), [(1, 1), (2, 2)]),
        (Upsert(make_df((2, 3)), ["a"], cleared=make_df((1, 0))), [(2, 3)]),
        (Append(make_df((1, 4), (2, 4))), [(1, 4), (2, 3), (2, 4)]),
        (Upsert(make_df((5, 4)).limit(0), ["a"]), [(1, 4), (2, 3), (2, 4)]),
        (Upsert(make_df((5, 4)), ["b"]), [(2, 3), (5, 4)]),
    ):
        assert sorted(collect_tuples(store.save("t", change))) == expected


def test_store_deletes_only_its_own_superseded_files(spark, tmp_path, output_dir):
    def get_latest_data_dir(store: Store) -> Path:
        return Path.from_uri(store.tables["t"].folders[-1])

    spark.range(2).write.parquet(str(external_dir := tmp_path / "given"))
    previous_store = Store(spark, output_dir)
    previous_store.commit(
        {"t": Append(spark.range(1), base=Table("id long", [external_dir.as_uri()]))}
    )
    (
        untracked_file := get_latest_data_dir(previous_store).with_name("notes.txt")
    ).write_text("not the store's")
    store, written_dirs = Store(spark, output_dir), []
    for size in (3, 4):
        store.commit({"t": Replace(spark.range(size))})
        written_dirs.append(get_latest_data_dir(store))
    store.free_replaced(older_than_seconds=3600)
    assert written_dirs[0].exists()
    store.free_replaced()
    assert [
        path.exists()
        for path in (
            external_dir,
            untracked_file,
            get_latest_data_dir(previous_store),
            *written_dirs,
        )
    ] == [True, True, True, False, True]


@pytest.mark.parametrize(
    ("job", "tables"),
    [(imports.import_carts_csv, 0), (sessions.session_restore_chains, 1)],
)
def test_job_cleans_up_scratch_files_except_its_result(
    spark, sample_dir, output_dir, job, tables
):
    scratch_dir = Path(shared_folder(spark))
    existing_paths = set(scratch_dir.glob("*"))
    result_df = job(
        spark=spark,
        data_dir=sample_dir,
        **({} if tables else {"output_dir": output_dir}),
    )
    assert (
        result_df.count() > 0
        and len(set(scratch_dir.glob("*")) - existing_paths) == tables
    )


def test_reading_missing_table_raises(spark, output_dir):
    with pytest.raises(FileNotFoundError, match="no table absent"):
        Store(spark, output_dir).read("absent")


def test_materialize_writes_to_checkpoint_dir_and_scratch_space_removes_only_its_own_files(
    spark,
):
    def materialize_and_get_path(df) -> Path:
        return Path.from_uri(materialize(df).inputFiles()[0])

    persistent_file = materialize_and_get_path(spark.range(3))
    with scratch_space(spark):
        temp_file = materialize_and_get_path(spark.range(3))
        assert temp_file.exists()
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert persistent_file.is_relative_to(
        shared_folder(spark)
    ) and temp_file.is_relative_to(shared_folder(spark))
    assert persistent_file.exists() and not temp_file.exists()
