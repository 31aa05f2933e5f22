"""Fragments for the DuckDB statements that state what the jobs return."""

from __future__ import annotations


def duck_split(expr: str, sep: str) -> str:
    """DuckDB form of the split rule: literal separator, trailing empty tokens dropped."""
    return (
        f"(CASE WHEN {expr} = '' THEN [''] "
        f"WHEN rtrim({expr}, '{sep}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, '{sep}'), '{sep}') END)"
    )


def duck_is_integer(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '-?[0-9]+'), false)"
