"""Reshaping wide series: one day's snapshot and growth matrices.

(The long form lives with the totals in ``casecurve.operators.measures``.)
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.functions.sqltext import comma, growth_pct_sql, ident
from casecurve.operators.measures import period_name
from casecurve.schema import consecutive_pairs, day_column, month_starts, require_days


def snapshot(wide: DataFrame, keys: dict[str, str], day, value: str = "value") -> DataFrame:
    """The key columns renamed by ``keys`` (old -> new) and ``day``'s column as
    ``value``. One row per input row; only these columns are read."""
    (col,) = require_days(wide, [day])
    return wide.select(*[F.col(old).alias(new) for old, new in keys.items()], F.col(col).alias(value))


def growth_matrix(
    totals: DataFrame, keys: Sequence[str], start=None, end=None, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """One row per key with one double column per period (``Apr_May20`` ...).

    ``totals`` is a wide series holding the month starts. The columns are
    computed inside each row, so unlike a pivot of long rows it needs no
    shuffle and no list of distinct periods.
    """
    months = list(days) if days is not None else month_starts(start, end)
    require_days(totals, months)
    cols = [
        f"{growth_pct_sql(ident(day_column(a)), ident(day_column(b)))} AS {ident(period_name(a, b))}"
        for a, b in consecutive_pairs(months)
    ]
    items = comma([ident(k) for k in keys] + cols)
    return totals.sparkSession.sql(f"SELECT {items} FROM {{t}}", t=totals)
