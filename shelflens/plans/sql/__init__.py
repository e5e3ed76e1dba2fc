"""What the jobs return, stated in plain DuckDB SQL with no regard for scale. The tests compare the two."""

from __future__ import annotations

from importlib import resources


def with_shared_views(query: str) -> str:
    """Make the views of ``shared_views.sql`` available to a query over the tables of a data folder."""
    return f"{_read_sql_file('shared_views')}\nSELECT * FROM (\n{query}\n)"


def duckdb_sql(job: str) -> str:
    return with_shared_views(_read_sql_file(job))


def _read_sql_file(name: str) -> str:
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
