"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

``warehouse.sql`` cleans the six raw tables into the typed warehouse as common
table expressions; each ``<query>.sql`` continues it with the query body. The
tests run them in DuckDB over the same raw tables and compare with Spark.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "warehouse.sql")


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``: the warehouse prelude plus its body."""
    return _read("warehouse.sql").rstrip() + "\n" + _read(f"{name}.sql")
