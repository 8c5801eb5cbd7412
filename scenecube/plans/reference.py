"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes what the query of the same name returns,
with the same default parameters, over the input tables registered as views
under their names. It is written for DuckDB and works on whole images held as
lists, so it checks the Spark jobs, which work on chunked planes, along an
independent path.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Queries that have a reference SQL file."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: sql(n) for n in names()}
