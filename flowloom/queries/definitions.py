"""Reference DuckDB SQL for the built-in jobs. The tests compare each job's output against it.

``sql/<job>.sql`` defines a job's expected result and ``sql/steps`` holds intermediate queries; ``@name``
references either as a CTE. ``sql/rules`` holds fragments shared by several sources; ``@name`` inlines a
fragment, so it can reference the tables and columns of the enclosing query.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_REFERENCE_PATTERN = re.compile(r"@(\w+)")


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def get_job_sql(job: str) -> str:
    """Build the job's reference SQL as a single statement over views named after the raw tables."""
    ctes: dict[str, str] = {}

    def resolve(name: str) -> str:
        (path,) = _SQL_DIR.glob(f"**/{name}.sql")
        if name not in ctes:
            sql = _REFERENCE_PATTERN.sub(
                lambda match: resolve(match[1]), path.read_text(encoding="utf-8")
            )
            if path.parent.name == "rules":
                return f"(\n{sql})"
            ctes[name] = sql
        return name

    resolve(job)
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {job}"
