"""Text rendering of results, all as built-in column expressions.

Saved result lines follow the bracketed row format ``[B,B-SEA]`` and
``[Asia,JP(Japan),[13, 50, 116]]``: fields joined by commas with no quoting or
escaping, NULL printed as ``null``, and lists printed as ``[a, b]``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the run stamp in output folder names, e.g. 2026-03-01-093000.
STAMP_FORMAT = "%Y-%m-%d-%H%M%S"


def route_string(*codes: Column | str) -> Column:
    """Codes along a walk joined by '-', NULL when any code is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(codes):
        if i:
            parts.append(F.lit("-"))
        parts.append(F.col(c) if isinstance(c, str) else c)
    return F.concat(*parts)


def _field(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def elevations_text(values: Column | str) -> Column:
    """A list printed as '[' items joined by ', ' ']'; NULL items print as null."""
    arr = F.col(values) if isinstance(values, str) else values
    return F.when(arr.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("["), F.array_join(arr, ", ", "null"), F.lit("]"))
    )


def row_line(*fields: Column | str) -> Column:
    """One saved line for a result row: '[' fields joined by ',' ']'.

    Array fields print as lists; other fields print as text, NULL as null.
    """
    rendered = []
    for f in fields:
        rendered.append(f if isinstance(f, Column) else F.col(f))
    parts: list[Column] = [F.lit("[")]
    for i, c in enumerate(rendered):
        if i:
            parts.append(F.lit(","))
        parts.append(c)
    parts.append(F.lit("]"))
    return F.concat(*parts)


def text_field(c: Column | str) -> Column:
    """A scalar field of a saved line."""
    return _field(F.col(c) if isinstance(c, str) else c)


def preview_cell(c: Column | str, width: int = 20) -> Column:
    """A console cell: text longer than ``width`` code points keeps ``width - 3`` and '...'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(
        F.char_length(col) > width, F.concat(F.substring(col, 1, width - 3), F.lit("..."))
    ).otherwise(col)


def run_stamp(now: _dt.datetime | None = None) -> str:
    """The run stamp for output folder names, from the given time or the current one."""
    return (now or _dt.datetime.now()).strftime(STAMP_FORMAT)
