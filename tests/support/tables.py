"""Helpers for writing small input tables and reading tables without Spark."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from walletwatch.sources.schemas import COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
}


def add_file(base_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Add one Parquet file to a table's directory. Columns missing from a row are written as null."""
    table_dir = base_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        (name, ARROW_TYPES[data_type]) for name, data_type in COLUMNS[table].items()
    )
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{file_index}.parquet",
    )


def write_tables(base_dir: Path, files: int = 1, **tables: list[Mapping]) -> str:
    """Write each input table to `base_dir`, split round-robin across `files` files. Omitted tables are empty."""
    for table in COLUMNS:
        for file_index in range(files):
            add_file(base_dir, table, tables.get(table, [])[file_index::files])
    return str(base_dir)


def read_rows(location: str, table: str) -> list[dict]:
    return pq.read_table(Path(location) / f"{table}.parquet").to_pylist()


def run_sql(location: str, sql: str) -> list[dict]:
    """Run `sql` in DuckDB with the tables at `location` registered as views, and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in COLUMNS:
            path = Path(location) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
