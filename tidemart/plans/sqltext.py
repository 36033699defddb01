"""Composition of the plain-SQL statements that state what each job returns.

Every job module keeps, next to its DataFrame code, a SQL text over the raw tables (registered as
views under their own names) that computes the same result. Tests run that SQL in an in-process
engine and compare. Shared intermediate tables are defined once and composed as CTEs.
"""

from __future__ import annotations


def with_ctes(ctes: list[tuple[str, str]], body: str) -> str:
    """``WITH name AS (sql), ... body``, keeping the first definition of a repeated name."""
    seen: dict[str, str] = {}
    for name, sql in ctes:
        seen.setdefault(name, sql)
    if not seen:
        return body
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in seen.items())
    return f"WITH {parts}\n{body}"
