"""Text expressions.

Log lines are split the way the JVM's ``String.split`` splits them: on a single
literal character, keeping empty tokens between separators and dropping only
the trailing empty ones.  So ``'a  b '`` gives ``['a', '', 'b']``, ``' a'``
gives ``['', 'a']``, ``''`` gives ``['']`` and ``'   '`` gives ``[]``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(c: str | Column, sep: str) -> Column:
    """Splits on one literal character, dropping trailing empty tokens; NULL stays NULL."""
    if len(sep) != 1:
        raise ValueError("the separator must be a single character")
    value = _col(c)
    trimmed = F.rtrim(value, F.lit(sep))
    return (
        F.when(value == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(sep), -1))
    )


def split_plain(c: str | Column, sep: str) -> Column:
    """Splits on one literal character, keeping every token (trailing empty ones too)."""
    if len(sep) != 1:
        raise ValueError("the separator must be a single character")
    return F.split(_col(c), re.escape(sep), -1)


def holds_fields(parts: Column, n: int) -> Column:
    """Whether a line split plainly into ``parts`` has at least ``n`` fields under
    the trailing-drop rule, i.e. some field at position ``n`` or later is not empty.

    When it does, its first ``n`` fields are the same under both rules, so
    field extraction can use the plain split.  That split is a plain
    expression Spark evaluates once per row however many fields are read,
    which the conditional form of ``split_tokens`` is not.
    """
    if n <= 0:
        return F.lit(True)
    tail = F.array_join(F.slice(parts, n, F.size(parts)), "")
    enough = (F.size(parts) >= n) & (tail != F.lit(""))
    if n == 1:
        # The empty line is one empty field.
        enough = enough | ((F.size(parts) == 1) & (F.get(parts, 0) == F.lit("")))
    return F.coalesce(enough, F.lit(False))


def first_char(c: str | Column) -> Column:
    """First Unicode code point of a string; NULL for NULL or the empty string."""
    value = _col(c)
    # Spark strings index by code point, so a character outside the BMP stays whole.
    return F.when(value != F.lit(""), F.substring(value, 1, 1))


def tuple_text(*cols: str | Column) -> Column:
    """Renders values as ``(a,b,c)``, writing NULL as ``null``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
