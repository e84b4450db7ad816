"""Forecasts of running totals, and how they compare with what was later reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.functions.sqltext import comma
from casecurve.operators.repair import calendar_totals
from casecurve.schema import as_date, day_columns, require_days
from casecurve.sources.series import load_dataset

#: By how much new cases may shrink or grow from one day to the next.
DAMPINGS = [round(0.8 + 0.02 * i, 2) for i in range(13)]
HORIZON = 28


def _sums(damping: float) -> list[float]:
    """For each day ahead, how many times today's new cases will have been added by then."""
    sums, step, total = [], 1.0, 0.0
    for _ in range(HORIZON):
        step *= damping
        total += step
        sums.append(total)
    return sums


def _array(values: list[float]) -> str:
    return f"array({comma(f'{v!r}D' for v in values)})"


def best_damping(totals: DataFrame) -> float:
    """The damping with the least error over all earlier forecasts of all rows.

    ``totals`` holds an array ``t`` of daily totals per row. Forecasts made every seven days are compared with the
    days behind them, as far as the arrays reach. Without such days the smallest damping is taken.
    """
    day = "abs(t[o] + greatest(t[o] - t[o - 7], 0) / 7 * c[h - 1] - t[o + h])"
    made = f"filter(sequence(0, size(t) div 7), k -> size(t) - {HORIZON + 8} >= 7 * k)"
    errors = (
        f"transform(array({comma(_array(_sums(d)) for d in DAMPINGS)}), c -> aggregate(transform({made}, k -> size(t) - {HORIZON + 1} - 7 * k), 0D, "
        f"(all, o) -> all + aggregate(sequence(1, {HORIZON}), 0D, (e, h) -> e + {day})))"
    )
    per_row = totals.select(F.expr(errors).alias("e"))
    total = per_row.agg(*(F.sum(F.col("e")[i]).alias(f"e{i}") for i in range(len(DAMPINGS)))).first()
    return min((e or 0.0, d) for e, d in zip(total, DAMPINGS))[1]


def state_case_forecast(spark: SparkSession, data_dir: str, last_day="2021-05-01") -> DataFrame:
    """Each state's confirmed total for the four weeks after ``last_day``, beside the reported one.

    New cases go on from the average of the last seven days and change by the same
    factor every day. The factor is the one that would have forecast the earlier weeks
    of all states best, so only days up to ``last_day`` enter a forecast.
    """
    last = as_date(last_day)
    series = load_dataset(spark, data_dir, "confirmed_US")
    require_days(series, [last], "confirmed_US")
    rows, first = calendar_totals(series, {"state": "province_state"})
    at = (last - first).days
    reported = [(d - first).days for _, d in day_columns(series)]
    daily = rows.select("state", F.posexplode("totals").alias("at", "total")).groupBy("state", "at").agg(F.sum("total").alias("total"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "total"))), lambda d: d["total"])
    states = daily.groupBy("state").agg(in_order.alias("all")).select("state", "all", F.slice("all", 1, at + 1).alias("t"))
    sums = _array(_sums(best_damping(states)))
    ahead = F.expr(
        f"transform(sequence(1, {HORIZON}), h -> struct(h, greatest(t[{at}] + greatest(t[{at}] - coalesce(get(t, {at - 7}), 0), 0) / 7 * {sums}[h - 1], 0D) AS forecast, "
        f"IF(array_contains(array({comma(str(r) for r in reported if at < r <= at + HORIZON) or '-1'}), {at} + h), get(all, {at} + h), NULL) AS actual))"
    )
    days = states.select("state", F.inline(ahead))
    return days.select("state", F.date_add(F.lit(last), F.col("h")).alias("day"), "forecast", "actual")
