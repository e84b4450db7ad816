"""Totals and changes of running totals.

Running totals are summed across regions, never across days. Two plan shapes
are used, by how many days a job needs:

* A few days (month starts): stay wide. One aggregation sums the needed day
  columns per key (partial sums per partition, then one small shuffle of
  per-key rows), and changes between days are arithmetic inside each row.
* Every day: unpivot to long rows inside the scan's stage and aggregate per
  key and day, again with partial sums before the shuffle.

Either way the time axis never needs a shuffle of raw rows, and a key holding a
large share of the rows is collapsed map-side before it reaches one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.functions.sqltext import comma, date_lit, growth_pct_sql, ident, str_lit
from casecurve.schema import (
    consecutive_pairs,
    day_column,
    day_columns,
    month_starts,
    require_days,
)


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _keys_sql(keys: dict[str, str] | Sequence[str]) -> list[str]:
    """``keys`` as SQL select items: a list of names, or {source: output name}."""
    if isinstance(keys, dict):
        return [f"{ident(src)} AS {ident(out)}" for src, out in keys.items()]
    return [ident(k) for k in keys]


def _key_names(keys: dict[str, str] | Sequence[str]) -> list[str]:
    return list(keys.values()) if isinstance(keys, dict) else list(keys)


def total_at(wide: DataFrame, keys: Sequence[str], day, name: str = "total") -> DataFrame:
    """Per key, the sum of ``day``'s column over the key's rows.

    NULL cells are skipped and an all-NULL group totals NULL; a NULL key is a
    group of its own. Raises ``MissingDayError`` when the day has no column.
    """
    (col,) = require_days(wide, [day])
    return wide.groupBy(*keys).agg(F.sum(col).alias(name))


def sum_by(wide: DataFrame, keys: Sequence[str], days: Sequence[dt.date]) -> DataFrame:
    """Collapse a wide series to one row per key, summing the columns of ``days``.

    The result is again a wide series (keys plus ``dYYYY_MM_DD`` columns), so the
    row-wise operators below apply to it. Only the keys and those day columns
    are read from storage. Meant for a handful of days; for every day use
    ``long_totals``.
    """
    names = require_days(wide, days)
    items = _keys_sql(keys) + [f"sum({ident(c)}) AS {ident(c)}" for c in names]
    group = comma(ident(k) for k in keys)
    return _spark(wide).sql(f"SELECT {comma(items)} FROM {{t}} GROUP BY {group}", t=wide)


#: Unpivoted cells that one task groups and sorts.
CELLS_PER_TASK = 250_000


def tasks_for(*series: DataFrame) -> int:
    """How many tasks should share the unpivoted cells of ``series``, read from files.

    Parquet gives the row counts from its footers.
    """
    cells = sum(wide.count() * max(1, len(day_columns(wide))) for wide in series)
    return max(1, -(-cells // CELLS_PER_TASK))


def highest_by(wide: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Collapse a wide series to one row per key with the largest total of every day, dealt by key over ``tasks``.

    Rows move while they still hold all their days, many times smaller than one row per
    day. Unpivoted afterwards, they can be grouped by key and day, or put in order within
    a key, where they are. The number of tasks is given because Spark would derive it from
    the size of the rows before they are unpivoted.
    """
    items = _keys_sql(keys) + [f"max({ident(c)}) AS {ident(c)}" for c, _ in day_columns(wide)]
    group = comma(ident(k) for k in keys)
    highest = _spark(wide).sql(f"SELECT {comma(items)} FROM {{t}} GROUP BY {group}", t=wide)
    return highest.repartition(tasks, *keys)


def to_long(
    wide: DataFrame,
    keys: dict[str, str] | Sequence[str],
    days: Sequence[dt.date] | None = None,
    value: str = "value",
    in_chunks: bool = True,
) -> DataFrame:
    """One row per input row and day: the keys, ``day`` (a date) and ``value``.

    NULL cells are kept. ``keys`` is a list of columns or {column: new name}.
    Only the listed days are read; ``days=None`` takes them all. The unpivot is a
    generator over an array of (day, value) structs inside the scan's stage; it
    runs several times faster than an ``UNPIVOT`` clause, whose expand step with
    one projection per day falls outside generated code for wide series. Row
    order is not meaningful. Turn ``in_chunks`` off for a series that is computed, not
    read from files: each chunk of days would compute it again.
    """
    if days is None:
        pairs = day_columns(wide)
    else:
        pairs = list(zip(require_days(wide, days), days))
    if not pairs:
        raise ValueError("the series has no day columns to unpivot")
    spark = _spark(wide)
    # Spark reads Parquet column-vectorised only while a scan has at most
    # spark.sql.codegen.maxFields columns; wider reads fall back to row-at-a-time
    # decoding. Unpivot the days in chunks that each stay under that limit and
    # union them: the same columns are read once in total, each chunk vectorised.
    width = max(1, int(spark.conf.get("spark.sql.codegen.maxFields", "100")) - len(keys) - 1) if in_chunks else len(pairs)
    parts = []
    for start in range(0, len(pairs), width):
        chunk = pairs[start : start + width]
        consecutive = all(b[1] - a[1] == dt.timedelta(days=1) for a, b in zip(chunk, chunk[1:]))
        if consecutive:
            # Consecutive days: explode the cells with their position and add the
            # position to the first day; smaller generated code than one struct per day.
            cells = comma(ident(c) for c, _ in chunk)
        else:
            cells = comma(f"struct({date_lit(d)} AS day, {ident(c)} AS {ident(value)})" for c, d in chunk)
        source, array = "{t}", f"array({cells})"
        if not in_chunks:
            # Put the days into an array first: a generator that reads few columns has generated code.
            names = keys if not isinstance(keys, dict) else keys.keys()
            source, array = f"(SELECT {comma([*map(ident, names), f'{array} AS _days'])} FROM {{t}})", "_days"
        if consecutive:
            items = comma(
                _keys_sql(keys) + [f"date_add({date_lit(chunk[0][1])}, _pos) AS day", f"_cell AS {ident(value)}"]
            )
            query = f"SELECT {items} FROM {source} LATERAL VIEW posexplode({array}) _cells AS _pos, _cell"
        else:
            query = f"SELECT {comma(_keys_sql(keys) + [f'inline({array})'])} FROM {source}"
        parts.append(spark.sql(query, t=wide))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def long_totals(
    wide: DataFrame,
    keys: dict[str, str] | Sequence[str],
    days: Sequence[dt.date] | None = None,
    value: str = "total",
) -> DataFrame:
    """Per key and day, the sum of the day's cells over the key's rows.

    Rows: keys, ``day``, ``value``. NULL cells are skipped and all-NULL gives
    NULL. The unpivot feeds a partial aggregation in the same stage, so only
    per-partition (key, day) sums are shuffled.
    """
    names = _key_names(keys)
    long = to_long(wide, keys, days, "cell")
    return long.groupBy(*names, "day").agg(F.sum("cell").alias(value))


def totals_by_date(
    long: DataFrame, keys: Sequence[str], dates: Sequence[dt.date], value: str = "value", day: str = "day"
) -> DataFrame:
    """Per key and each of ``dates``, the sum of ``value`` over a long series.

    Each total is that one day's value (a running total), not a sum over a
    span. The date filter is applied before the aggregation, so only the
    requested days are shuffled.
    """
    wanted = [F.lit(d).cast("date") for d in dates]
    kept = long.where(F.col(day).isin(*wanted))
    return kept.groupBy(*keys, day).agg(F.sum(value).alias(value))


def period_growth(
    totals: DataFrame,
    keys: dict[str, str] | Sequence[str],
    start=None,
    end=None,
    days: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Growth between consecutive month starts, one row per key and period.

    ``totals`` is a wide series holding the month-start columns (usually the
    output of ``sum_by``). Periods run from ``start`` to ``end``; each ends one
    month after it starts, so a missing month can never be bridged (its column is
    required). Rows: keys, ``period_start``, ``period_end``, ``period``
    (``Apr_May20``) and ``growth_pct`` (NULL rates kept).
    """
    months = list(days) if days is not None else month_starts(start, end)
    require_days(totals, months)
    periods = comma(
        f"struct({date_lit(a)} AS period_start, {date_lit(b)} AS period_end, "
        f"{str_lit(period_name(a, b))} AS period, "
        f"{growth_pct_sql(ident(day_column(a)), ident(day_column(b)))} AS growth_pct)"
        for a, b in consecutive_pairs(months)
    )
    items = comma(_keys_sql(keys) + [f"inline(array({periods}))"])
    return _spark(totals).sql(f"SELECT {items} FROM {{t}}", t=totals)


# English short month names, as period names print them.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def period_name(start: dt.date, end: dt.date) -> str:
    """``Apr_May20``: start month, ``_``, end month and the end's two-digit year."""
    return f"{MONTH_NAMES[start.month - 1]}_{MONTH_NAMES[end.month - 1]}{end.year % 100:02d}"


def daily_change(totals: DataFrame, keys: Sequence[str], first_day: dt.date) -> DataFrame:
    """Day-over-day change of each key's running total.

    ``totals`` holds one row per key and day (``day``, ``total``), as from
    ``long_totals``. ``new_cases`` is the total minus the previous calendar
    day's total; on ``first_day`` it is the total itself; NULL when either total
    is NULL or the previous day is absent. Falls give negative values.

    The previous day is found with a window per key. The rows are already one
    per key and day, so the window's shuffle carries aggregates, not raw rows.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_total = F.lag("total").over(w)
    change = (
        F.when(F.col("day") == F.lit(first_day), F.col("total"))
        .when(prev_day == F.date_sub(F.col("day"), 1), F.col("total") - prev_total)
        .otherwise(F.lit(None).cast("bigint"))
    )
    return totals.withColumn("new_cases", change)


def join_totals(parts: Sequence[DataFrame], key: str, how: str = "inner") -> DataFrame:
    """Join per-key totals side by side on ``key``.

    Each part must already hold one row per key (aggregate before joining, or
    rows multiply). With ``inner`` a key absent from any part, or NULL, drops.
    The parts are small after aggregation; Spark's adaptive execution turns the
    joins into broadcasts when their measured size allows.
    """
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, on=key, how=how)
    return out
