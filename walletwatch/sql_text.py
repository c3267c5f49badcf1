"""Access to the reference SQL queries that define each job's result.

The queries live in the `sql` folder next to each job's code, target DuckDB views named after the
tables, and share no logic with the Spark code. The tests compare the two implementations.
"""

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def _sql_file(job: Callable) -> Traversable:
    package = job.__module__.rpartition(".")[0]
    return resources.files(package) / "sql" / f"{job.__name__}.sql"


def has_sql(job: Callable) -> bool:
    """Return whether `job` has a reference SQL query. Jobs with random, fitted or estimated results do not."""
    return _sql_file(job).is_file()


def read_job_sql(job: Callable) -> str:
    """Read the reference SQL query for `job`."""
    return _sql_file(job).read_text(encoding="utf-8")
