"""Nothing is lost where feeds are replaced, checkpoints are new or columns differ."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from casecurve.functions.scalar import wall_clock
from casecurve.plans.observations import observations_country_daily
from casecurve.plans.quality import edit_diff
from casecurve.plans.stats import state_trend_fit


def _feed(spark, folder: str, source: str, share: float) -> None:
    """Put the first part of a feed into ``folder`` as the single file of the day."""
    table = spark.read.parquet(f"{source}/daily_reports.parquet").toPandas()
    table.head(int(len(table) * share)).to_parquet(f"{folder}/daily_reports.parquet")


def test_day_column_of_one_version_counts_as_null(spark):
    raw = spark.createDataFrame([("a", "x", 1), ("b", "x", 1)], "province_state string, country_region string, d2020_01_22 long")
    edited = spark.createDataFrame(
        [("a", "x", 1, 5), ("b", "x", 1, None)],
        "province_state string, country_region string, d2020_01_22 long, d2020_01_23 long",
    )
    found = [(r.province, r.status, r.changed_days) for r in edit_diff(raw, edited).collect()]
    assert found == [("a", "changed", 1)]


@pytest.mark.parametrize("total", [7, 712])
def test_flat_series_has_no_trend(spark, scratch, total):
    days = [dt.date(2021, 5, 2) - dt.timedelta(days=i) for i in range(28)]
    columns = ", ".join(f"{total}L AS d{d:%Y_%m_%d}" for d in reversed(days))
    table = spark.sql(f"SELECT 1L AS uid, 'a' AS province_state, {columns}")
    table.toPandas().to_parquet(f"{scratch}/confirmed_us.parquet")
    (row,) = state_trend_fit(spark, scratch).collect()
    assert row.slope == 0 and row.doubling_days is None and row.days_used == 28


def test_stamps_must_be_real_times(spark):
    table = spark.createDataFrame([("2020-03-01 04:20:60",), ("2020-03-01 04:20:59\n",), ("2020-03-01 04:20:59",)], "t string")
    assert [r[0] is not None for r in table.select(wall_clock("t")).collect()] == [False, False, True]
