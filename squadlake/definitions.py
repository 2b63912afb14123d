"""Reference SQL for job results with default arguments or the sample season's dates.

Each query is named after its job and stored in the ``sql`` directory next to the job's module.
The queries run on DuckDB against the source tables and favor readability over scalability. The
tests compare each job's output against them.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def add_shared_definitions(query: str) -> str:
    """Prepend the definitions in ``shared_terms.sql`` so that the query can reference them."""
    shared_sql_path = files("squadlake.plans") / "sql" / "shared_terms.sql"
    return f"{shared_sql_path.read_text('utf-8')}SELECT * FROM (\n{query})"


def get_job_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job, or ``None`` if it has none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_path = files(package) / "sql" / f"{job.__name__}.sql"
    return (
        add_shared_definitions(sql_path.read_text("utf-8"))
        if sql_path.is_file()
        else None
    )
