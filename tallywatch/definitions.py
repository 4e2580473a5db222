"""Reference SQL queries that define the jobs' expected results, in DuckDB's dialect.

The queries are written for clarity, not for scale, and share no code with the jobs, so the tests
use them as an independent oracle. Each is stored in the ``sql`` directory next to its job and reads
the source tables by name. A ``{{name}}`` placeholder references the result of another query.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the job ``name`` has a reference query; estimates and models have none."""
    return name in _SQL_FILES


def get_job_sql(name: str) -> str:
    """Return the reference query for the job ``name`` with all placeholders expanded."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(query: str) -> str:
    """Recursively inline each ``{{name}}`` reference as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{get_job_sql(match[1])})", query)
