"""Month-over-month growth: totals at month starts, growth per period, the fastest
and slowest of each period, and growth matrices.

Plan shape: one scan reading only the key and month-start columns, one partial
aggregation to per-key totals (skipped for per-county series), growth computed
inside each row, then one ranking window whose rank filter runs as a
per-partition top-n before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casecurve.functions.scalar import growth_line
from casecurve.operators.measures import period_growth, sum_by, to_long
from casecurve.operators.ranking import extremes
from casecurve.operators.reshape import growth_matrix
from casecurve.schema import (
    COUNTRY,
    DEFAULT_GROWTH_END,
    DEFAULT_GROWTH_START,
    DEFAULT_MONTHS_FROM,
    DEFAULT_MONTHS_TO,
    PROVINCE,
    month_starts,
)
from casecurve.sources.series import load_dataset

EXTREME_COLUMNS = ["period_start", "period", "direction", "rank"]


def growth_extremes(
    wide: DataFrame, key: str, label: str, start, end, n: int = 5
) -> DataFrame:
    """Per period, the ``n`` keys whose summed series grew fastest (rates >= 0)
    and slowest. Output: period_start, period, direction, rank, ``label``,
    growth_pct.
    """
    months = month_starts(start, end)
    totals = sum_by(wide, [key], months)
    rates = period_growth(totals, {key: label}, days=months)
    ranked = extremes(rates, ["period_start", "period"], [label], n=n, floor=0.0)
    return ranked.select(*EXTREME_COLUMNS, label, "growth_pct")


def state_growth_extremes(
    spark: SparkSession,
    data_dir: str,
    start=DEFAULT_GROWTH_START,
    end=DEFAULT_GROWTH_END,
    n: int = 5,
    fmt: str = "parquet",
) -> DataFrame:
    """States whose confirmed totals grew fastest and slowest in each month."""
    wide = load_dataset(spark, data_dir, "confirmed_US", fmt)
    return growth_extremes(wide, PROVINCE, "state", start, end, n)


def state_death_growth_extremes(
    spark: SparkSession, data_dir: str, start=DEFAULT_GROWTH_START, end=DEFAULT_GROWTH_END, n: int = 5
) -> DataFrame:
    """States whose death totals grew fastest and slowest in each month."""
    wide = load_dataset(spark, data_dir, "deaths_US")
    return growth_extremes(wide, PROVINCE, "state", start, end, n)


def country_growth_extremes(
    spark: SparkSession, data_dir: str, start=DEFAULT_GROWTH_START, end=DEFAULT_GROWTH_END, n: int = 5
) -> DataFrame:
    """Countries whose confirmed totals grew fastest and slowest in each month."""
    wide = load_dataset(spark, data_dir, "confirmed")
    return growth_extremes(wide, COUNTRY, "country", start, end, n)


def county_growth_extremes(
    spark: SparkSession, data_dir: str, start=DEFAULT_GROWTH_START, end=DEFAULT_GROWTH_END, n: int = 5
) -> DataFrame:
    """Counties (each unit its own series) that grew fastest and slowest in each
    month across the whole country; ties go to the smaller uid."""
    wide = load_dataset(spark, data_dir, "confirmed_US")
    months = month_starts(start, end)
    keys = {"uid": "uid", "admin2": "county", PROVINCE: "state"}
    rates = period_growth(wide, keys, days=months)
    ranked = extremes(rates, ["period_start", "period"], ["uid"], n=n, floor=0.0)
    return ranked.select(*EXTREME_COLUMNS, "uid", "county", "state", "growth_pct")


def growth_extremes_report(
    spark: SparkSession,
    data_dir: str,
    start=DEFAULT_GROWTH_START,
    end=DEFAULT_GROWTH_END,
    n: int = 5,
    fmt: str = "parquet",
) -> DataFrame:
    """The state growth extremes with the console line of each row."""
    rows = state_growth_extremes(spark, data_dir, start, end, n, fmt)
    return rows.withColumn("line", growth_line("state", "growth_pct"))


def state_month_totals(
    spark: SparkSession, data_dir: str, start=DEFAULT_MONTHS_FROM, end=DEFAULT_MONTHS_TO
) -> DataFrame:
    """Each state's confirmed running total at each month start (one day's value)."""
    wide = load_dataset(spark, data_dir, "confirmed_US")
    months = month_starts(start, end)
    totals = sum_by(wide, [PROVINCE], months)
    return to_long(totals, {PROVINCE: "state"}, months, value="total")


def state_period_growth(
    spark: SparkSession, data_dir: str, start=DEFAULT_GROWTH_START, end=DEFAULT_GROWTH_END
) -> DataFrame:
    """Growth of each state's confirmed total per month-to-month period."""
    wide = load_dataset(spark, data_dir, "confirmed_US")
    months = month_starts(start, end)
    totals = sum_by(wide, [PROVINCE], months)
    rates = period_growth(totals, {PROVINCE: "state"}, days=months)
    return rates.select("state", "period_start", "period_end", "period", "growth_pct")


def state_growth_matrix(
    spark: SparkSession, data_dir: str, start=DEFAULT_GROWTH_START, end=DEFAULT_GROWTH_END
) -> DataFrame:
    """One row per state, one growth column per period."""
    wide = load_dataset(spark, data_dir, "confirmed_US")
    months = month_starts(start, end)
    return growth_matrix(sum_by(wide, [PROVINCE], months), [PROVINCE], days=months)


def country_growth_matrix(
    spark: SparkSession, data_dir: str, start=DEFAULT_GROWTH_START, end=DEFAULT_GROWTH_END
) -> DataFrame:
    """One row per country (the NULL country included), one growth column per period."""
    wide = load_dataset(spark, data_dir, "confirmed")
    months = month_starts(start, end)
    totals = sum_by(wide, [COUNTRY], months).withColumnRenamed(COUNTRY, "country")
    return growth_matrix(totals, ["country"], days=months)
