"""Merge-on-read upserts whose cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from walletwatch.sources.store import Store, Table
from walletwatch.streaming.compaction import append_and_compact

VERSION = "written_in_version"


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one current row per primary key (`keys`).

    An upsert only appends a folder of changed rows. Reads deduplicate by key, keeping the row with the highest
    `precedence` value, which by default is the last one written. If `is_probed`, each folder is sorted by key
    so that lookups of a few keys can skip most files.
    """

    name: str
    keys: tuple[str, ...]
    schema: str
    precedence: str = VERSION
    is_probed: bool = False

    @property
    def declaration(self) -> dict[str, str]:
        """A mapping from the table name to its stored schema, including the version column."""
        return {self.name: f"{self.schema}, {VERSION} bigint"}

    def read(
        self, store: Store, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current row for each key.

        `key_filter` selects a subset of keys. It runs before deduplication, so only those keys are merged.
        """
        table = store.tables[self.name]
        df = table.read(store.spark)
        df = key_filter(df) if key_filter else df
        return (self.latest_per_key(df) if len(table.folders) > 1 else df).drop(VERSION)

    def upsert(self, store: Store, changes: DataFrame) -> dict[str, Table]:
        """Write `changes`, which must have unique keys, and return the table to commit."""
        versioned_changes = changes.withColumn(
            VERSION, lit(store.version + 1).cast("bigint")
        )
        new_data = store.write(self.name, self._laid_out(versioned_changes))
        updated_table = append_and_compact(
            store,
            self.name,
            new_data,
            lambda df: self._laid_out(self.latest_per_key(df)),
        )
        return {self.name: updated_table}

    def latest_per_key(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df` by key, keeping the row with the highest precedence."""
        values = struct(*(name for name in df.columns if name not in self.keys))
        latest = df.groupBy(*self.keys).agg(
            max_by(values, self.precedence).alias("winner")
        )
        return latest.select(*self.keys, "winner.*").select(*df.columns)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self.keys) if self.is_probed else df
