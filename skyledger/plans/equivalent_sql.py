"""Equivalent DuckDB SQL for the queries, used as an independent reference for their results.

For results with free-form text, fitted values or estimates, `sql/partial` covers the remainder.
"""

from __future__ import annotations

from importlib.resources import files


def equivalent_sql(name: str) -> str:
    """Return self-contained SQL for a query. The archive tables must be registered by name."""
    return with_shared_models(_read_sql(name))


def with_shared_models(statement: str) -> str:
    """Prepend the model definitions in `sql/shared_models.sql` to a statement that uses them."""
    return f"{_read_sql('shared_models')}SELECT * FROM (\n{statement}\n)"


def has_equivalent_sql(name: str) -> bool:
    """Return whether the query has a SQL equivalent that covers its full result."""
    return (files(__package__) / "sql" / f"{name}.sql").is_file()


def _read_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
