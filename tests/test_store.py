import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import col, when

from walletwatch.sources.store import Store, open_copy


def ids(store: Store, table_name: str) -> list[int]:
    return sorted(row[0] for row in store.read(table_name).collect())


def test_written_rows_are_invisible_until_committed(spark, output):
    store = Store(spark, output)
    store.publish(replace={"a": spark.range(2), "b": spark.range(1)})
    staged = store.write_all({"a": spark.range(5, 6), "b": spark.range(7, 8)})
    before = Store(spark, output)
    store.commit(
        replace={"a": staged["a"]}, append={"b": staged["b"]}, marks={"done": True}
    )

    after = Store(spark, output)
    assert (ids(before, "a"), ids(before, "b"), before.marks) == ([0, 1], [0], {})
    assert (ids(after, "a"), ids(after, "b"), after.marks) == (
        [5],
        [0, 7],
        {"done": True},
    )
    assert after.unused_folders() == list(before.tables["a"].folders)


def test_second_of_two_conflicting_commits_fails(spark, output):
    first = Store(spark, output)
    second = Store(spark, output)
    first.commit(marks={"winner": "first"})
    with pytest.raises(FileExistsError):
        second.commit(marks={"winner": "second"})
    assert Store(spark, output).marks == {"winner": "first"}


def test_exactly_one_concurrent_commit_succeeds(spark, output):
    num_writers = 8
    barrier = Barrier(num_writers)

    def wait_and_commit(store: Store, writer_id: int) -> None:
        barrier.wait()
        store.commit(marks={"winner": writer_id})

    for _ in range(20):
        with ThreadPoolExecutor(num_writers) as pool:
            futures = [
                pool.submit(wait_and_commit, Store(spark, output), i)
                for i in range(num_writers)
            ]
        has_conflict = [
            isinstance(future.exception(), FileExistsError) for future in futures
        ]
        assert [i for i in range(num_writers) if not has_conflict[i]] == [
            Store(spark, output).marks["winner"]
        ]


def test_shallow_copy_shares_files_without_modifying_source(spark, awkward_dir, output):
    files_before = sorted(Path(awkward_dir).rglob("*"))
    open_copy(spark, awkward_dir, output).publish(
        append={"agents": spark.range(100, 101).toDF("agent_id")}
    )
    source = Store(spark, awkward_dir)
    copy = Store(spark, output)
    assert ids(copy, "agents") == [*ids(source, "agents"), 100]
    assert copy.tables["accounts"] == source.tables["accounts"]
    assert sorted(Path(awkward_dir).rglob("*")) == files_before


def test_store_is_relocatable(spark, output, tmp_path):
    Store(spark, output).publish(replace={"a": spark.range(3)})
    relocated_store = Store(spark, shutil.copytree(output, tmp_path / "other place"))
    assert ids(relocated_store, "a") == [0, 1, 2]
    assert all(
        "other place" in folder for folder in relocated_store.tables["a"].folders
    )


def test_rows_are_routed_to_multiple_tables(spark, output):
    store = Store(spark, output)
    route = when(col("id") < 2, "low").otherwise("high")
    store.commit(
        store.write_routed(
            spark.range(3), route, dict.fromkeys(("low", "high", "unused"), ["id"])
        )
    )
    assert [ids(store, name) for name in ("low", "high", "unused")] == [[0, 1], [2], []]
    assert store.unused_folders() == []


def test_missing_table_error_includes_table_name(spark, output):
    with pytest.raises(FileNotFoundError, match="no table accounts"):
        Store(spark, output).read("accounts")
