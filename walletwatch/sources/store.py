"""A versioned store of Parquet tables with atomic multi-table commits.

Parquet supports neither updates nor multi-table commits. A job therefore writes data to new
folders, then adds a small version manifest that lists the folders of every table. Readers use the
latest manifest, so an interrupted job never exposes partial writes, and no file is ever overwritten.
"""

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from walletwatch.session import map_concurrently, scratch_location
from walletwatch.sources import files, schemas

logger = logging.getLogger(__name__)

VERSIONS_FOLDER = "_versions"
DATA_PREFIX = "data-"
PART = "part"
RECEIPT_PREFIX = "receipt:"
_URI_SCHEME = re.compile(r"[^/]+:")


@dataclass(frozen=True)
class Table:
    """A table's schema and data folders."""

    schema: str
    folders: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.read.schema(self.schema).parquet(*self.folders)
        # limit(0) tells the optimizer that the table is empty, so it can prune that part of the plan.
        return df if self.folders else df.limit(0)

    def plus(self, other: "Table") -> "Table":
        """Return a copy of this table with the folders of `other` appended."""
        return Table(self.schema, self.folders + other.folders)


@dataclass(frozen=True)
class WriteResult(Table):
    """Newly written data, with its row count and the full schema of the source DataFrame."""

    row_count: int


class Store:
    """A snapshot of the tables at `location`, taken on opening and updated by this instance's commits.

    A plain folder of `NAME.parquet` input tables is also a valid store. A location with no version yet
    is initialized as a shallow clone of `base`, sharing its files rather than copying them.

    `marks` are small JSON metadata values committed atomically with the data. Jobs record their progress
    there so that restarts are idempotent. Marks prefixed with RECEIPT_PREFIX apply only to restarts
    at this location, so a clone does not inherit them. `attachments` are folders of non-table
    artifacts, such as a CSV export or a saved forest model.
    """

    def __init__(self, spark: SparkSession, location: str, base: "Store | None" = None):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.version = 0
        self.tables: dict[str, Table] = {}
        self.attachments: dict[str, str] = {}
        self.marks: dict[str, Any] = {}
        versions = files.list_names(
            spark, files.join(self.location, VERSIONS_FOLDER), "*.json"
        )
        if versions:
            self._open_version(int(versions[-1].removesuffix(".json")))
        elif base:
            self.tables = dict(base.tables)
            self.attachments = dict(base.attachments)
            self.marks = {
                name: value
                for name, value in base.marks.items()
                if not name.startswith(RECEIPT_PREFIX)
            }
        else:
            self._open_plain_folder()

    def table(self, name: str) -> Table:
        """Return the current schema and folders of a table."""
        if name not in self.tables:
            raise FileNotFoundError(f"there is no table {name} at {self.location}")
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read(self.spark)

    def write(self, name: str, df: DataFrame) -> WriteResult:
        """Write `df` to a new folder. The data is not visible to readers until it is committed."""
        folder = self.fresh_folder(name)
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(folder)
        row_count = observation.get["rows"]
        logger.info("wrote %d rows of %s", row_count, name)
        return WriteResult(get_schema_ddl(df), (folder,), row_count)

    def write_all(self, dataframes: Mapping[str, DataFrame]) -> dict[str, WriteResult]:
        """Write several tables concurrently."""
        return dict(
            zip(
                dataframes,
                map_concurrently(
                    self.spark, lambda item: self.write(*item), dataframes.items()
                ),
            )
        )

    def write_parts(
        self, name: str, df: DataFrame, partition_col: Column
    ) -> dict[str, str]:
        """Write `df` partitioned by `partition_col` and return the new folders, keyed by partition value."""
        folder = self.fresh_folder(name)
        df.withColumn(PART, partition_col).write.parquet(folder, partitionBy=PART)
        partitions = files.list_names(self.spark, folder, f"{PART}=*")
        return {
            get_partition_value(partition): files.join(folder, partition)
            for partition in partitions
        }

    def write_routed(
        self, df: DataFrame, target_table: Column, columns: Mapping[str, Sequence[str]]
    ) -> dict[str, Table]:
        """Write each row to its `target_table` in a single pass. `columns` maps each table to its columns."""
        folders = self.write_parts(next(iter(columns)), df, target_table)
        return {
            name: Table(
                get_schema_ddl(df.select(*table_columns)),
                (folders[name],) if name in folders else (),
            )
            for name, table_columns in columns.items()
        }

    def commit(
        self,
        replace: Mapping[str, Table] | None = None,
        append: Mapping[str, Table] | None = None,
        marks: Mapping[str, Any] | None = None,
        attach: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically commit written folders and marks as a new version.

        Raises FileExistsError if another run has committed since this store was opened.
        """
        updated_tables = dict(replace or {})
        for name, new_data in (append or {}).items():
            updated_tables[name] = (
                self.tables[name].plus(new_data) if name in self.tables else new_data
            )
        tables = dict(self.tables)
        for name, table in updated_tables.items():
            tables[name] = Table(
                schemas.ddl(name) if name in schemas.COLUMNS else table.schema,
                table.folders,
            )
        all_marks = {**self.marks, **(marks or {})}
        attachments = {**self.attachments, **(attach or {})}
        manifest = {
            "tables": {name: self.describe(table) for name, table in tables.items()},
            "attachments": {
                name: self._relative(folder) for name, folder in attachments.items()
            },
            "marks": all_marks,
        }
        files.create_text(
            self.spark,
            self._version_file(self.version + 1),
            json.dumps(manifest, indent=1),
        )
        self.version, self.tables, self.attachments, self.marks = (
            self.version + 1,
            tables,
            attachments,
            all_marks,
        )
        logger.info("published version %d of %s", self.version, self.location)

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> dict[str, WriteResult]:
        """Replace some tables and append to others in one commit."""
        replace, append = replace or {}, append or {}
        results = self.write_all({**replace, **append})
        self.commit(
            {name: results[name] for name in replace},
            {name: results[name] for name in append},
            marks,
        )
        return results

    def unused_folders(self) -> list[str]:
        """List this store's folders that the current version does not reference: replaced or uncommitted data.

        Clones of this store and running jobs may still need them.
        """
        referenced = {
            folder.partition(f"/{PART}=")[0]
            for table in self.tables.values()
            for folder in table.folders
        }
        referenced |= set(self.attachments.values())
        data_folders = (
            files.join(self.location, name, folder)
            for name in (*self.tables, *self.attachments)
            for folder in files.list_names(
                self.spark, files.join(self.location, name), f"{DATA_PREFIX}*"
            )
        )
        return [folder for folder in data_folders if folder not in referenced]

    def describe(self, table: Table) -> dict[str, Any]:
        """Serialize `table` to a manifest entry. Paths inside the store are relative, so the store can be moved."""
        return {
            "schema": table.schema,
            "folders": list(map(self._relative, table.folders)),
        }

    def resolve(self, entry: Mapping[str, Any]) -> Table:
        """Deserialize a manifest entry produced by `describe`."""
        return Table(entry["schema"], tuple(map(self._absolute, entry["folders"])))

    def fresh_folder(self, name: str) -> str:
        """Generate a unique data folder path for the table or attachment `name`."""
        return files.join(self.location, name, DATA_PREFIX + uuid.uuid4().hex)

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.location}/")

    def _absolute(self, path: str) -> str:
        return path if _URI_SCHEME.match(path) else files.join(self.location, path)

    def _version_file(self, version: int) -> str:
        return files.join(self.location, VERSIONS_FOLDER, f"{version:010d}.json")

    def _open_version(self, version: int) -> None:
        manifest = json.loads(files.read_text(self.spark, self._version_file(version)))
        self.version, self.marks = version, manifest["marks"]
        self.tables = {
            name: self.resolve(entry) for name, entry in manifest["tables"].items()
        }
        self.attachments = {
            name: self._absolute(path)
            for name, path in manifest.get("attachments", {}).items()
        }

    def _open_plain_folder(self) -> None:
        for entry in files.list_names(
            self.spark, self.location, "{" + ",".join(schemas.COLUMNS) + "}.parquet"
        ):
            name = entry.removesuffix(".parquet")
            self.tables[name] = Table(
                schemas.ddl(name), (files.join(self.location, entry),)
            )


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as a DDL string."""
    return ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes)


def get_partition_value(folder: str) -> str:
    """Extract the partition value from the path of a folder written by `Store.write_parts`."""
    return folder.rpartition(f"{PART}=")[2]


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table from the store at `location`."""
    return Store(spark, location).read(name)


def open_output(
    spark: SparkSession, output: str | None, base: Store | None = None
) -> Store:
    """Open a job's output store at `output`, defaulting to a new store in shared scratch space."""
    return Store(spark, output or scratch_location(spark, "output"), base)


def open_copy(spark: SparkSession, location: str, output: str | None) -> Store:
    """Open a writable shallow clone of the warehouse at `location`. Pass the same path twice to update in place."""
    return open_output(spark, output, base=Store(spark, location))
