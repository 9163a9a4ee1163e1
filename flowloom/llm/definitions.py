"""Reference DuckDB SQL that defines the expected output of some corpus jobs. Tests compare each job against it."""

from pathlib import Path


def get_reference_sql(job_name: str) -> str:
    """Return the job's reference query, a single statement over views named after the tables."""
    return (
        Path(__file__)
        .with_name("sql")
        .joinpath(f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )
