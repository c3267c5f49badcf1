"""Compaction that keeps micro-batch appends from accumulating small folders."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame

from walletwatch.operators.joins import input_bytes
from walletwatch.sources.store import Store, Table

MAX_FOLDERS = 64


def append_and_compact(
    store: Store,
    name: str,
    new_data: Table,
    merge_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> Table:
    """Append `new_data` to the table `name` and return the table to commit.

    Above MAX_FOLDERS, the smallest folders (at least two) are passed through `merge_fn` and compacted into one.
    A larger folder is included only if the combined input is at least twice its size, so each row is
    rewritten a logarithmic number of times.
    """
    table = store.tables[name].plus(new_data)
    if len(table.folders) <= MAX_FOLDERS:
        return table
    sizes = {
        folder: input_bytes(Table(table.schema, (folder,)).read(store.spark))
        for folder in table.folders
    }
    folders_by_size = tuple(sorted(sizes, key=sizes.get))
    cumulative_sizes = accumulate(sizes[folder] for folder in folders_by_size)
    eligible_indices = (
        index
        for index, total in enumerate(cumulative_sizes)
        if total >= 2 * sizes[folders_by_size[index]]
    )
    num_to_compact = max(eligible_indices, default=1) + 1
    df = Table(table.schema, folders_by_size[:num_to_compact]).read(store.spark)
    return Table(table.schema, folders_by_size[num_to_compact:]).plus(
        store.write(name, merge_fn(df) if merge_fn else df)
    )
