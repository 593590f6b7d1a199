"""SQL that states, in DuckDB's dialect, what each job returns.

Each ``<name>.sql`` states, independently of the DataFrame code, what the job
of the same name returns over the raw tables registered as views under their
table names. Batch jobs keep theirs here, stream jobs in
``shoplens/streaming/sql``. The test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources

FOLDERS = ("shoplens.plans.sql", "shoplens.streaming.sql")


def _files():
    for package in FOLDERS:
        for path in resources.files(package).iterdir():
            if path.name.endswith(".sql"):
                yield path


def job_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    for path in _files():
        if path.name == f"{name}.sql":
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    """Names of all result SQL files."""
    return sorted(p.name[:-4] for p in _files())
