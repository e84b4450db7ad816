"""SQL text for expressions over many day columns.

A wide series has hundreds of day columns. Building one Column object per day
from Python costs a round trip to the JVM each, which dominates planning time;
composing the expression as one SQL string and handing it to Spark once keeps
planning fast. The SQL forms of the growth-percent and ratio-text rules live
here and back both the wide jobs and the SQL functions registered for users;
the tests check that they agree with the Column forms in ``scalar``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable


def ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def date_lit(day: dt.date) -> str:
    return f"DATE'{day.isoformat()}'"


def str_lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# growthPercentage: NULL if either side is NULL, 0 when the earlier total is 0,
# else (later - earlier) / |earlier| * 100, in doubles.
GROWTH_PCT = (
    "CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN CAST(NULL AS DOUBLE) "
    "WHEN CAST({a} AS DOUBLE) = 0 THEN 0.0D "
    "ELSE (CAST({b} AS DOUBLE) - CAST({a} AS DOUBLE)) / abs(CAST({a} AS DOUBLE)) * 100.0D END"
)

# ratio: NULL if either side is NULL, the marker '0' for a zero denominator,
# else num / den * 100 printed at width 9 with two decimals and a '%'.
RATIO_TEXT = (
    "CASE WHEN ({n}) IS NULL OR ({d}) IS NULL THEN CAST(NULL AS STRING) "
    "WHEN CAST({d} AS DOUBLE) = 0 THEN '0' "
    "ELSE format_string('%9.2f%%', CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) * 100.0D) END"
)


def growth_pct_sql(a: str, b: str) -> str:
    return GROWTH_PCT.format(a=a, b=b)


def ratio_text_sql(n: str, d: str) -> str:
    return RATIO_TEXT.format(n=n, d=d)


def comma(parts: Iterable[str]) -> str:
    return ", ".join(parts)
