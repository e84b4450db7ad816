"""Results depend neither on row order nor on partitioning, and splitting a
region into sub-regions leaves its totals unchanged."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casecurve.operators import observations as rules
from casecurve.operators.measures import daily_change, long_totals
from casecurve.plans.growth import growth_extremes
from casecurve.plans.rankings import ranked_totals
from casecurve.schema import day_columns
from casecurve.sources.reports import read_reports
from casecurve.sources.series import load_dataset
from support import rows, same_rows


@pytest.fixture(scope="module")
def confirmed(spark, sf001):
    return load_dataset(spark, sf001, "confirmed")


def layouts(df):
    """The same rows in one partition, in many, and in a shuffled order."""
    return [df.coalesce(1), df.repartition(7), df.orderBy(F.rand(11)).repartition(3)]


def test_growth_extremes_ignore_layout(confirmed):
    start, end = dt.date(2020, 4, 1), dt.date(2021, 5, 1)
    results = [rows(growth_extremes(w, "country_region", "country", start, end)) for w in layouts(confirmed)]
    for r in results[1:]:
        same_rows(results[0], r)


def test_rankings_ignore_layout(confirmed):
    results = [rows(ranked_totals(w, "country_region", "country", "c", dt.date(2021, 5, 2), 20)) for w in layouts(confirmed)]
    for r in results[1:]:
        same_rows(results[0], r)


def test_daily_change_ignores_layout(confirmed):
    first = day_columns(confirmed)[0][1]
    results = [
        rows(daily_change(long_totals(w, {"country_region": "country"}), ["country"], first)) for w in layouts(confirmed)
    ]
    for r in results[1:]:
        same_rows(results[0], r)


def test_current_reports_ignore_arrival_order(spark, sf001):
    raw = read_reports(spark, f"{sf001}/daily_reports.parquet")
    results = [rows(rules.current_reports(w)) for w in layouts(raw)]
    for r in results[1:]:
        same_rows(results[0], r)


def test_splitting_regions_keeps_country_totals(spark, confirmed):
    day = dt.date(2021, 5, 2)
    col = "d2021_05_02"
    # Split every row into two made-up sub-regions whose counts add up to the original.
    half = F.floor(F.col(col) / 2).cast("bigint")
    first = confirmed.withColumn("province_state", F.concat_ws("/", "province_state", F.lit("a"))).withColumn(col, half)
    second = confirmed.withColumn("province_state", F.concat_ws("/", "province_state", F.lit("b"))).withColumn(
        col, F.col(col) - half
    )
    split = first.unionByName(second)
    before = rows(ranked_totals(confirmed, "country_region", "country", "c", day, 20))
    after = rows(ranked_totals(split, "country_region", "country", "c", day, 20))
    same_rows(before, after)
