"""Whole-series jobs: snapshots, long forms, daily changes and the check of the
county series against the global one.

Jobs that need every day unpivot inside the scan's stage and aggregate per key
and day with partial sums; nothing is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.operators.measures import daily_change, long_totals, to_long
from casecurve.operators.reshape import snapshot
from casecurve.schema import COUNTRY, DEFAULT_AS_OF, PROVINCE, day_columns
from casecurve.sources.series import load_dataset, series_catalog


def series_snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Province, country and ``as_of``'s running total of every global confirmed row."""
    wide = load_dataset(spark, data_dir, "confirmed")
    return snapshot(wide, {PROVINCE: "province", COUNTRY: "country"}, as_of)


def global_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global confirmed, deaths and edited recovered series as one row per
    input row, day and measure (NULL cells and repeated rows kept)."""
    parts = []
    for dataset, measure in (("confirmed", "confirmed"), ("deaths", "deaths"), ("recovered_edit", "recovered")):
        long = to_long(load_dataset(spark, data_dir, dataset), {PROVINCE: "province", COUNTRY: "country"})
        parts.append(long.select(F.lit(measure).alias("measure"), "province", "country", "day", "value"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def us_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county confirmed and deaths series as one row per unit, day and measure."""
    parts = []
    for dataset, measure in (("confirmed_US", "confirmed"), ("deaths_US", "deaths")):
        keys = {"uid": "uid", "admin2": "county", PROVINCE: "state"}
        long = to_long(load_dataset(spark, data_dir, dataset), keys)
        parts.append(long.select(F.lit(measure).alias("measure"), "uid", "county", "state", "day", "value"))
    return parts[0].unionByName(parts[1])


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """New confirmed cases per country and day: the change of the country's
    running total from the previous calendar day (the total itself on the
    series' first day). Falls stay negative."""
    wide = load_dataset(spark, data_dir, "confirmed")
    days = day_columns(wide)
    if not days:
        raise ValueError("the confirmed series has no day columns")
    totals = long_totals(wide, {COUNTRY: "country"}, value="total")
    return daily_change(totals, ["country"], days[0][1]).select("country", "day", "total", "new_cases")


def us_global_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, the county series summed over its whole country against that
    country's total in the global confirmed series.

    Only the countries the county series names are read from the global series
    (a semi-join on the small set of names), then both sides are summed per
    country and day and joined.
    """
    us = load_dataset(spark, data_dir, "confirmed_US")
    glob = load_dataset(spark, data_dir, "confirmed")
    county = long_totals(us, {COUNTRY: "country"}, value="county_sum")
    names = us.select(F.col(COUNTRY).alias("country")).distinct()
    matched = glob.join(names, glob[COUNTRY] == names["country"], "left_semi")
    global_sums = long_totals(matched, {COUNTRY: "country"}, value="global_sum")
    joined = county.join(global_sums, ["country", "day"], "left")
    return joined.select(
        "country",
        "day",
        "county_sum",
        "global_sum",
        (F.col("county_sum") - F.col("global_sum")).alias("difference"),
    )


def load_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six wide series under the names the reports use (each also exposed to
    SQL under that name), with row counts and day ranges."""
    return series_catalog(spark, data_dir)
