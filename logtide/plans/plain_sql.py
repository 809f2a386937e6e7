"""Plain-SQL statements of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, over tables registered as views under their
own names (``topic_log``, ``offset_commits``, ``minute_partials`` ...), what the job of
the same name returns.  The tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL statement of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
