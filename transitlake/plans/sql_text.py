"""Shared fragments of the SQL statements that state what each job returns."""

from __future__ import annotations

from transitlake.functions.columns import NA_TOKENS


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


NA_LIST_SQL = "(" + ", ".join(_quote(t) for t in NA_TOKENS) + ")"


def na(column: str) -> str:
    """SQL for a text column with pandas' NA tokens read as NULL."""
    return f"CASE WHEN {column} IN {NA_LIST_SQL} THEN NULL ELSE {column} END"


def na_select(columns: list[str]) -> str:
    return ", ".join(f"{na(c)} AS {c}" for c in columns)
