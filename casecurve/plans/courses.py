"""How epidemics took their course: turning points, outcomes of treatment, and one table of all feeds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from casecurve.functions.sqltext import comma, ident
from casecurve.operators import tables
from casecurve.operators.measures import highest_by, tasks_for, to_long
from casecurve.operators.observations import usable
from casecurve.operators.repair import calendar_totals
from casecurve.plans.situation import composed
from casecurve.schema import COUNTRY, PROVINCE, as_date, day_columns, require_days
from casecurve.session import output_path
from casecurve.sources.reports import read_reports
from casecurve.sources.series import REPORTS_DATASET, dataset_path, load_dataset


def daily_arrays(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add up arrays of daily totals (``totals``) per key; each task adds up its own rows first."""
    daily = rows.select(key, F.posexplode("totals").alias("at", "total")).groupBy(key, "at").agg(F.sum("total").alias("total"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "total"))), lambda d: d["total"])
    return daily.groupBy(key).agg(in_order.alias(name))


def line_errors(y: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared errors and slopes of the lines through ``y[i:j]``, for all i and j at least ``least`` apart."""
    n = len(y)
    errors, slopes = np.full((n + 1, n + 1), np.inf), np.zeros((n + 1, n + 1))
    for i in range(n):
        for j in range(i + least, n + 1):
            x, part = np.arange(j - i) - (j - i - 1) / 2, y[i:j] - y[i:j].mean()
            slopes[i, j] = x @ part / (x @ x)
            errors[i, j] = ((part - slopes[i, j] * x) ** 2).sum()
    return errors, slopes


def best_phases(y: np.ndarray, phases: int, least: int) -> list[tuple[int, int, float, float]]:
    """Cut ``y`` into phases of at least ``least`` values, with one straight line each and the smallest squared error in all.

    Returns (start, end, slope, squared error) per phase. The best cut into k phases
    that ends at a place extends the best cut into k - 1 that ends earlier.
    """
    errors, slopes = line_errors(y, least)
    best, cuts = errors[0], []
    for _ in range(phases - 1):
        through = best[:, None] + errors
        cuts.append(through.argmin(axis=0))
        best = through.min(axis=0)
    if not np.isfinite(best[-1]):
        raise ValueError(f"{len(y)} weeks are too few for {phases} phases of {least}")
    ends = [len(y)]
    for cut in reversed(cuts):
        ends.append(int(cut[ends[-1]]))
    edges = [0, *reversed(ends)]
    return [(i, j, float(slopes[i, j]), float(errors[i, j])) for i, j in zip(edges, edges[1:])]


def state_turning_points(
    spark: SparkSession, data_dir: str, first_week="2020-01-25", last_week="2021-05-29", phases: int = 8, least_weeks: int = 4
) -> DataFrame:
    """The phases of each state's epidemic: spans of weeks in which new cases grew or shrank at a steady rate.

    Weeks are named by their last day. A phase is a straight line through the logarithms
    of its weeks' new cases; the cuts between phases leave the least squared error.
    """
    start, last = as_date(first_week), as_date(last_week)
    series = load_dataset(spark, data_dir, "confirmed_US")
    require_days(series, [start, last], "confirmed_US")
    rows, first = calendar_totals(series, {"state": "province_state"})
    ends = [(start - first).days + 7 * k for k in range((last - start).days // 7 + 1)]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for state, totals in zip(batch["state"], batch["totals"]):
                cases = np.maximum(np.diff(np.asarray(totals)[ends], prepend=0), 0)
                for k, (i, j, slope, error) in enumerate(best_phases(np.log1p(cases), phases, least_weeks), 1):
                    week = lambda at: start + dt.timedelta(weeks=at)
                    found.append((state, k, week(i), week(j - 1), float(np.expm1(slope) * 100), error))
            yield pd.DataFrame(found, columns=["state", "phase", "first_week", "last_week", "growth_pct", "squared_error"])

    schema = "state string, phase int, first_week date, last_week date, growth_pct double, squared_error double"
    return daily_arrays(rows, "state", "totals").mapInPandas(cut, schema)


@F.arrow_udf(ArrayType(LongType()))
def highest_until(cells: pa.Array) -> pa.Array:
    """The largest number up to each place of an array, 0 before the first. All arrays have the same length."""
    none = np.iinfo(np.int64).min
    values = cells.flatten()
    if pa.types.is_floating(values.type):
        values = pc.if_else(pc.is_nan(values), None, values).cast(pa.int64(), safe=False)
    values = pc.fill_null(values.cast(pa.int64()), none).to_numpy().reshape(len(cells), -1)
    highest = np.maximum.accumulate(values, axis=1)
    highest[highest == none] = 0
    ends = np.arange(len(cells) + 1, dtype=np.int32) * highest.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(highest.ravel()))


def best_delay(cases: np.ndarray, deaths: np.ndarray, most: int) -> int:
    """The delay in days at which deaths correlate best with earlier cases; the smallest of equals, 0 if there is none.

    Coefficients are compared as exact fractions, so rounding never decides.
    """
    x, y = cases.astype(object), deaths.astype(object)
    best, delay = None, 0
    for d in range(min(most, len(x) - 1) + 1):
        a, b = x[: len(x) - d], y[d:]
        n, sa, sb = len(a), a.sum(), b.sum()
        both, spread = n * (a @ b) - sa * sb, (n * (a @ a) - sa * sa) * (n * (b @ b) - sb * sb)
        if spread == 0:
            continue
        # The square with its sign grows with the coefficient.
        square = (both * abs(both), spread)
        if best is None or square[0] * best[1] > best[0] * square[1]:
            best, delay = square, d
    return delay


def treatment_outcome_trend(spark: SparkSession, data_dir: str, most_delay: int = 35) -> DataFrame:
    """Per country and quarter, the share of new cases that ended in death after the country's usual delay.

    Falls in a row's running totals are ignored. The delay is the one at which new
    deaths follow new cases most closely. Cases too recent to have an outcome are left out.
    """
    series = {name: load_dataset(spark, data_dir, name) for name in ("confirmed", "deaths")}
    held = [{d for _, d in day_columns(s)} for s in series.values()]
    days = sorted(held[0] & held[1])
    arrays = []
    for name, wide in series.items():
        cells = comma(ident(c) for c in require_days(wide, days))
        rows = wide.where(F.col(COUNTRY).isNotNull()).dropDuplicates()
        rows = spark.sql(f"SELECT {COUNTRY} AS country, array({cells}) AS cells FROM {{t}}", t=rows)
        arrays.append(daily_arrays(rows.select("country", highest_until("cells").alias("totals")), "country", name))
    quarters = np.array([dt.date(d.year, d.month - (d.month - 1) % 3, 1) for d in days])

    def outcomes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for country, *totals in zip(batch["country"], batch["confirmed"], batch["deaths"]):
                cases, deaths = (np.diff(np.asarray(t, dtype=np.int64), prepend=0) for t in totals)
                delay = best_delay(cases, deaths, most_delay)
                known = len(days) - delay
                for quarter in sorted(set(quarters)):
                    of = quarters[:known] == quarter
                    n, died = int(cases[:known][of].sum()), int(deaths[delay:][of].sum())
                    found.append((country, quarter, delay, n, died, died / n * 100 if n else 0.0))
            yield pd.DataFrame(found, columns=["country", "quarter", "delay_days", "cases", "deaths", "deaths_pct"])

    schema = "country string, quarter date, delay_days int, cases bigint, deaths bigint, deaths_pct double"
    return arrays[0].join(arrays[1], "country").mapInPandas(outcomes, schema)


#: The series that give each measure of the merged table.
MERGED_SERIES = {"confirmed": "confirmed", "deaths": "deaths", "recovered": "recovered_edit"}


def merged_region_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per region and day from the series, and from the current report where these have none.

    Series are dealt by region while they still have one row for all days, and reports once
    there is one per spelling and day. All feeds then meet in one grouping that moves no row.
    """
    pair, measures = [PROVINCE, COUNTRY], list(MERGED_SERIES)
    region = {f"{PROVINCE}_key": "province", f"{COUNTRY}_key": "country"}
    raw = read_reports(spark, dataset_path(data_dir, REPORTS_DATASET))
    series = {m: load_dataset(spark, data_dir, dataset) for m, dataset in MERGED_SERIES.items()}
    tasks = tasks_for(raw, *series.values())
    report = F.struct("last_update", "sno", *(F.col(m).cast("double").alias(m) for m in measures))
    reports = usable(raw).groupBy(*pair, "day").agg(F.max(report).alias("report"))
    cells = composed(reports, pair).select(*(F.col(k).alias(name) for k, name in region.items()), "day", "report")
    cells = cells.repartition(tasks, *region.values())
    for measure, wide in series.items():
        regions = highest_by(composed(wide, pair), list(region), tasks)
        long = to_long(regions, region, in_chunks=False).where("value IS NOT NULL")
        value = F.col("value").cast("double").alias(measure)
        cells = cells.unionByName(long.select(*region.values(), "day", value), allowMissingColumns=True)
    merged = cells.groupBy(*region.values(), "day").agg(*(F.max(c).alias(c) for c in (*measures, "report")))
    filled = [F.when(F.col(m).isNull() & F.col("report")[m].isNotNull(), 1).otherwise(0) for m in measures]
    values = [F.coalesce(m, F.col("report")[m]).alias(m) for m in measures]
    table = merged.select("province", "country", "day", *values, sum(filled[1:], filled[0]).alias("from_reports"))
    return table.where(F.coalesce(*measures).isNotNull())


def unified_region_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The table of all feeds' totals per region and day that other reports can start from.

    Written under ``out_dir`` (default: the session's shared folder), once for each state of the files.
    """
    base = out_dir or output_path(spark, "unified_region_days", data_dir)
    feeds = (REPORTS_DATASET, *MERGED_SERIES.values())
    run = "src" + tables.source_fingerprint(spark, *(dataset_path(data_dir, d) for d in feeds))
    return spark.read.parquet(tables.append_batch_once(merged_region_days(spark, data_dir), base, run))
