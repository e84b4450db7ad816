"""Running totals without gaps or falls, and with gaps filled.

``repair`` gives every region of a long series totals that never fall. The reports
that need totals as they were reported, falls included, only fill gaps:
``calendar_totals`` does that inside each row of a wide series, without a shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecurve.functions.sqltext import comma, ident
from casecurve.schema import day_column, day_columns


def repair(long: DataFrame, keys: Sequence[str], day: str = "day", value: str = "value") -> DataFrame:
    """One row per key and day: the largest value reported until then, and whether it was ``repaired``.

    A day whose rows don't hold that value (a gap or a fall) is repaired; days before a
    key's first number stay NULL. Repeated rows give no further ones, and a repaired
    series comes back unchanged.
    """
    held = long.groupBy(*keys, day).agg(F.max(value).alias("held"))
    until_now = Window.partitionBy(*keys).orderBy(day)
    highest = held.withColumn(value, F.max("held").over(until_now))
    repaired = F.col(value).isNotNull() & ~F.col("held").eqNullSafe(F.col(value))
    return highest.select(*keys, day, value, repaired.alias("repaired"))


def calendar_totals(wide: DataFrame, columns: dict[str, str], name: str = "totals") -> tuple[DataFrame, dt.date]:
    """Each row's running totals as an array with an element for every calendar day.

    NULL cells, and days without a column, take the row's last earlier value, or 0 if
    there is none. ``columns`` are the expressions kept beside it, by name. Returns the rows and
    the day of the first element.
    """
    days = day_columns(wide)
    if not days:
        raise ValueError("the series has no day columns")
    first, have = days[0][1], {d for _, d in days}
    calendar = [first + dt.timedelta(days=i) for i in range((days[-1][1] - first).days + 1)]
    cells = comma(ident(day_column(d)) if d in have else "CAST(NULL AS BIGINT)" for d in calendar)
    kept = [f"{expression} AS {ident(alias)}" for alias, expression in columns.items()]
    rows = wide.sparkSession.sql(f"SELECT {comma([*kept, f'array({cells}) AS _cells'])} FROM {{t}}", t=wide)
    earlier = "try_element_at(filter(slice(_cells, 1, i), y -> y IS NOT NULL), -1)"
    filled = f"transform(_cells, (x, i) -> coalesce(x, {earlier}, 0L))"
    return rows.select(*columns, F.expr(filled).alias(name)), first


def weekly_sql(totals: str) -> str:
    """The rise of an array of daily running totals over seven days (from 0 before the first)."""
    return f"transform({totals}, (x, i) -> x - IF(i >= 7, {totals}[i - 7], 0L))"
