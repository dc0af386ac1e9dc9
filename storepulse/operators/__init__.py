"""Reports, checks, table changes and ingestion steps as DataFrame functions.

``sql/`` holds, per report, a plain SQL statement of what the report returns,
written for an embedded engine over the same tables (one view per table name).
It states each result independently of the Spark code and serves as its test.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The SQL statement of what report ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def sql_statement_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
