"""Approximate and fitted results checked against brute force on the same tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from casecurve.plans import observations, stats
from support import duck

MONTHS = [dt.date(2020 + (m - 1) // 12, (m - 1) % 12 + 1, 1) for m in range(4, 18)]


def growth(a, b):
    if pd.isna(a) or pd.isna(b):
        return None
    if a == 0:
        return 0.0
    return (float(b) - float(a)) / abs(float(a)) * 100.0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_county_growth_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    us = pq.read_table(f"{data_dir}/confirmed_us.parquet").to_pandas()
    got = {r["period_start"]: r for r in stats.county_growth_quantiles(spark, data_dir).collect()}
    for a, b in zip(MONTHS[:-1], MONTHS[1:]):
        ca, cb = f"d{a:%Y_%m_%d}", f"d{b:%Y_%m_%d}"
        rates = sorted(g for g in (growth(x, y) for x, y in zip(us[ca], us[cb])) if g is not None)
        n = len(rates)
        r = got[a]
        assert r["counties"] == n
        for p, q in ((0.05, r["q05"]), (0.5, r["q50"]), (0.95, r["q95"])):
            ranks = [i + 1 for i, v in enumerate(rates) if v == q]
            assert ranks, f"{q} is not one of the rates"
            target = math.ceil(p * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_state_trend_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    end = dt.date(2021, 5, 2)
    days = [end - dt.timedelta(days=27 - i) for i in range(28)]
    us = pq.read_table(f"{data_dir}/confirmed_us.parquet").to_pandas()
    sums = us.groupby("province_state")[[f"d{d:%Y_%m_%d}" for d in days]].sum(min_count=1)
    got = {r["state"]: r for r in stats.state_trend_fit(spark, data_dir).collect()}
    assert set(got) == set(sums.index)
    for state, row in sums.iterrows():
        xs = [i for i, v in enumerate(row.values) if not pd.isna(v) and v >= 0]
        ys = [math.log1p(row.values[i]) for i in xs]
        r = got[state]
        assert r["days_used"] == len(xs)
        if len(xs) < 2:
            assert r["slope"] is None and r["intercept"] is None
            continue
        slope, intercept = np.polyfit(xs, ys, 1)
        assert math.isclose(r["slope"], slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-9)
        if slope > 1e-12:
            assert math.isclose(r["doubling_days"], math.log(2) / r["slope"], rel_tol=1e-9)
        elif r["slope"] <= 0:
            assert r["doubling_days"] is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reporting_regions_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(
        duck(data_dir).execute(
            """
            SELECT CAST(try_strptime(observation_date, '%m/%d/%Y') AS DATE) AS day,
                   count(DISTINCT (coalesce(province_state, chr(0)) || chr(1) || coalesce(country_region, chr(0)),
                                   province_state IS NULL, country_region IS NULL))
            FROM daily_reports
            WHERE regexp_full_match(observation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              AND try_strptime(observation_date, '%m/%d/%Y') IS NOT NULL
            GROUP BY 1
            """
        ).fetchall()
    )
    got = {r["day"]: r["regions"] for r in observations.reporting_regions_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_growth_profile_clusters(spark, sf001):
    first = {r["uid"]: r["cluster"] for r in stats.growth_profile_clusters(spark, sf001, k=4).collect()}
    uids = pq.read_table(f"{sf001}/confirmed_us.parquet", columns=["uid"]).column(0).to_pylist()
    assert sorted(first) == sorted(uids)
    assert set(first.values()) <= set(range(4))
    second = {r["uid"]: r["cluster"] for r in stats.growth_profile_clusters(spark, sf001, k=4).collect()}
    assert first == second


def test_registered_functions_from_sql(spark, sf0001):
    got = stats.registered_functions(spark, sf0001).collect()
    assert got
    for r in got:
        expected = growth(r["before"], r["confirmed"])
        assert (r["growth_pct"] is None) == (expected is None)
        if expected is not None:
            assert math.isclose(r["growth_pct"], expected, rel_tol=1e-12, abs_tol=1e-12)
