"""Reference DuckDB queries that specify each job's expected output from the source tables.

Each query lives in the ``sql`` folder next to its job and is written for clarity rather than
scale. The jobs never run these queries; they serve as documentation and as test oracles.
"""

from collections.abc import Callable
from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """Wrap a query with the shared CTEs it may reference, such as ``purchases``."""
    shared_ctes = (files("tillwise.plans") / "sql" / "definitions.sql").read_text(
        "utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"


def get_specification(job: Callable) -> str | None:
    """Return a job's reference query for its default settings, or None if SQL cannot express it."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
