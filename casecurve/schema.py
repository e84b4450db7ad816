"""Naming conventions shared by every job.

Wide series carry one column per day. Inside the library a day column is always
named ``dYYYY_MM_DD`` (``d2021_05_02``); sources that deliver other headers, such as
the ``M/d/yy`` headers of the raw CSV files, are renamed to this form when read.
Keys are renamed to snake case (``province_state``, ``country_region``).
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

DAY_COLUMN = re.compile(r"^d(\d{4})_(\d{2})_(\d{2})$")

PROVINCE = "province_state"
COUNTRY = "country_region"
REGION_KEYS = (PROVINCE, COUNTRY)

# The reports' defaults: the day the country rankings are taken on, and the
# month starts bounding the month-over-month growth periods.
DEFAULT_AS_OF = dt.date(2021, 5, 2)
DEFAULT_GROWTH_START = dt.date(2020, 4, 1)
DEFAULT_GROWTH_END = dt.date(2021, 5, 1)
DEFAULT_MONTHS_FROM = dt.date(2020, 2, 1)
DEFAULT_MONTHS_TO = dt.date(2021, 5, 1)


class MissingDayError(ValueError):
    """A day that a job needs has no column in the wide series."""


def as_date(day: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def day_column(day: dt.date | str) -> str:
    """Column name holding the running total of ``day``."""
    d = as_date(day)
    return f"d{d.year:04d}_{d.month:02d}_{d.day:02d}"


def parse_day_column(name: str) -> dt.date | None:
    """The date a column name stands for, or None when it is not a valid day column."""
    m = DAY_COLUMN.match(name)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def day_columns(df: DataFrame) -> list[tuple[str, dt.date]]:
    """All day columns of a wide series as (name, date), in date order."""
    found = [(c, parse_day_column(c)) for c in df.columns]
    return sorted(((c, d) for c, d in found if d is not None), key=lambda cd: cd[1])


def require_days(df: DataFrame, days: Iterable[dt.date | str], what: str = "series") -> list[str]:
    """Names of the columns for ``days``; raise MissingDayError naming every absent one."""
    names = [day_column(d) for d in days]
    have = set(df.columns)
    missing = [n for n in names if n not in have]
    if missing:
        raise MissingDayError(
            f"{what} has no day column {', '.join(missing)}; "
            f"its days run {_span(df)}"
        )
    return names


def _span(df: DataFrame) -> str:
    days = day_columns(df)
    if not days:
        return "nowhere (no dYYYY_MM_DD columns)"
    return f"from {days[0][1].isoformat()} to {days[-1][1].isoformat()}"


def add_months(day: dt.date, months: int) -> dt.date:
    """Same day-of-month ``months`` later; only used on month starts."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, day.day)


def month_starts(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    """First days of the months from ``start`` to ``end``, both included."""
    first, last = as_date(start), as_date(end)
    if first.day != 1 or last.day != 1:
        raise ValueError(f"month starts must fall on the 1st, got {first} and {last}")
    if last < first:
        raise ValueError(f"end {last} precedes start {first}")
    out, d = [], first
    while d <= last:
        out.append(d)
        d = add_months(d, 1)
    return out


def consecutive_pairs(days: Sequence[dt.date]) -> list[tuple[dt.date, dt.date]]:
    return list(zip(days[:-1], days[1:]))
