"""Row-level checks of a wide series, written as SQL expressions over its day
columns so they run inside each row: falls from one calendar day to the next,
NULL cells, and day-by-day differences between two versions of a row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from casecurve.functions.sqltext import comma, date_lit, ident


def calendar_pairs(days: Sequence[tuple[str, dt.date]]) -> list[tuple[str, str, dt.date]]:
    """(previous column, column, day) for each day whose previous calendar day
    also has a column."""
    by_day = {d: c for c, d in days}
    out = []
    for c, d in days:
        prev = by_day.get(d - dt.timedelta(days=1))
        if prev is not None:
            out.append((prev, c, d))
    return out


def falls_sql(days: Sequence[tuple[str, dt.date]]) -> str:
    """Array of ``struct(day, previous, value)`` for every day whose cell is
    smaller than the previous calendar day's, both non-NULL.

    When the day columns are consecutive (the usual case) the cells become one
    array, compared with itself shifted by a day; otherwise each comparable pair
    is spelled out.
    """
    pairs = calendar_pairs(days)
    if not pairs:
        return "filter(array(struct(CAST(NULL AS DATE) AS day, CAST(NULL AS BIGINT) AS previous, CAST(NULL AS BIGINT) AS value)), x -> false)"
    consecutive = len(pairs) == len(days) - 1
    if consecutive:
        n = len(days)
        cells = f"array({comma(ident(c) for c, _ in days)})"
        shifted = (
            f"arrays_zip(sequence({date_lit(days[1][1])}, {date_lit(days[-1][1])}, INTERVAL 1 DAY), "
            f"slice({cells}, 1, {n - 1}), slice({cells}, 2, {n - 1}))"
        )
        return (
            f"transform(filter({shifted}, x -> x.`2` < x.`1`), "
            "x -> struct(x.`0` AS day, x.`1` AS previous, x.`2` AS value))"
        )
    cells = comma(
        f"struct({date_lit(d)} AS day, {ident(p)} AS previous, {ident(c)} AS value)" for p, c, d in pairs
    )
    return f"filter(array({cells}), x -> x.value < x.previous)"


def null_cells_sql(days: Sequence[tuple[str, dt.date]]) -> str:
    """Number of NULL day cells in the row."""
    if not days:
        return "0"
    return f"size(filter(array({comma(ident(c) for c, _ in days)}), x -> x IS NULL))"


def changed_cells_sql(names: Sequence[str], left: str, right: str) -> str:
    """Number of day columns whose cells differ between aliases ``left`` and
    ``right`` (a NULL against a value differs; NULL against NULL does not)."""
    if not names:
        return "0"
    a = f"array({comma(f'{left}.{ident(c)}' for c in names)})"
    b = f"array({comma(f'{right}.{ident(c)}' for c in names)})"
    return f"size(filter(arrays_zip({a}, {b}), x -> NOT (x.`0` <=> x.`1`)))"
