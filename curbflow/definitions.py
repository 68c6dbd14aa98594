"""Reference DuckDB queries that define each job's expected output.

Every job with an exact result has a `sql/<job>.sql` file next to its module. The query is a naive
implementation that ignores data volume and skew, and the tests compare the job against it. It may
reference the shared CTEs in `sources/sql`, which are prepended as needed. If a job's output includes
the processing time, `sql/<job>_unstamped.sql` defines the remaining columns.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sources" / "sql"


def load_job_sql(job: Callable, suffix: str = "") -> str | None:
    """Load a job's reference query with its CTEs, or return None if its result cannot be expressed in SQL."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}{suffix}.sql"
    return prepend_shared_ctes(path.read_text()) if path.exists() else None


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that the statement references."""
    cte_paths = [
        path
        for path in sorted(_SHARED_SQL_DIR.glob("*.sql"))
        if re.search(rf"\b{path.stem}\b", statement)
    ]
    if not cte_paths:
        return statement
    ctes = ",\n".join(
        f"{path.stem} AS (\n{prepend_shared_ctes(path.read_text())})"
        for path in cte_paths
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
