"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file computes the rows of the job of the same name from the
raw tables, registered as views under their table names.  Tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
