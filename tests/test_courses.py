"""Turning points and outcome trends against brute force."""

from __future__ import annotations

import itertools
import re
import tracemalloc
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from casecurve.plans import courses
from casecurve.sources.reports import REPORT_SCHEMA
from support import duck


def test_phases_leave_the_least_error():
    draw = np.random.default_rng(5)
    for _ in range(20):
        y = draw.normal(size=13).cumsum()

        def error(i, j):
            x = np.arange(j - i)
            return ((y[i:j] - np.polyval(np.polyfit(x, y[i:j], 1), x)) ** 2).sum()

        cuts = [(0, *c, 13) for c in itertools.combinations(range(1, 13), 2)]
        want = min(sum(error(i, j) for i, j in zip(c, c[1:])) for c in cuts if min(np.diff(c)) >= 3)
        found = courses.best_phases(y, 3, 3)
        assert [i for i, *_ in found] + [13] == [0] + [j for _, j, *_ in found]
        assert all(j - i >= 3 for i, j, *_ in found)
        assert np.isclose(sum(e for *_, e in found), want)
    with pytest.raises(ValueError):
        courses.best_phases(np.zeros(8), 3, 3)


def day_cells(folder: str, table: str):
    """Distinct rows of a wide table: a dict of the key columns, and the cells by day."""
    found = duck(folder).execute(f"SELECT DISTINCT * FROM {table}")
    names = [d[0] for d in found.description]
    for row in found.fetchall():
        named = dict(zip(names, row))
        yield named, {date(*map(int, n[1:].split("_"))): v for n, v in named.items() if re.fullmatch(r"d\d{4}_\d\d_\d\d", n)}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_states_have_all_weeks_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    phases = defaultdict(list)
    for r in courses.state_turning_points(spark, data_dir).collect():
        phases[r.state].append(r)
    assert set(phases) == {row["province_state"] for row, _ in day_cells(data_dir, "confirmed_us")}
    for found in phases.values():
        found.sort(key=lambda r: r.phase)
        assert [r.phase for r in found] == list(range(1, 9))
        assert (found[0].first_week, found[-1].last_week) == (date(2020, 1, 25), date(2021, 5, 29))
        assert all(a.last_week + timedelta(weeks=1) == b.first_week for a, b in zip(found, found[1:]))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_outcomes_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    new = []
    for table in ("confirmed_global", "deaths_global"):
        totals = defaultdict(lambda: defaultdict(int))
        for row, cells in day_cells(data_dir, table):
            highest = None
            for day in sorted(cells):
                highest = max((v for v in (highest, cells[day]) if v is not None), default=None)
                totals[row["country_region"]][day] += int(highest or 0)
        new.append({c: np.diff([t[d] for d in sorted(t)], prepend=0) for c, t in totals.items() if c is not None})
        days = sorted(cells)
    want = {}
    for country in new[0].keys() & new[1].keys():
        cases, deaths = new[0][country], new[1][country]
        scores = []
        for delay in range(36):
            a, b = cases[: len(cases) - delay], deaths[delay:]
            scores.append(np.corrcoef(a, b)[0, 1] if a.std() and b.std() else -2)
        delay = int(np.argmax(np.round(scores, 12)))
        for i, day in enumerate(days):
            sums = want.setdefault((country, date(day.year, (day.month - 1) // 3 * 3 + 1, 1)), [delay, 0, 0])
            if i + delay < len(days):
                sums[1] += int(cases[i])
                sums[2] += int(deaths[i + delay])
    found = courses.treatment_outcome_trend(spark, data_dir).collect()
    assert {(r.country, r.quarter): [r.delay_days, r.cases, r.deaths] for r in found} == want
    assert all(np.isclose(r.deaths_pct, r.deaths / r.cases * 100 if r.cases else 0) for r in found)


def test_highest_totals_take_little_more_memory_than_their_cells():
    rows = [[None, 3, 2, 2**60 + 1, None, 7], [-4, None, -5, -3, 0, 1]]
    assert courses.highest_until.func(pa.array(rows)).to_pylist() == [[0, 3, 3, *[2**60 + 1] * 3], [-4, -4, -4, -3, 0, 1]]
    assert courses.highest_until.func(pa.array([[float("nan"), 2.5, 1.0]])).to_pylist() == [[0, 2, 2]]
    cells = pa.array([list(range(500))] * 2000)
    tracemalloc.start()
    courses.highest_until.func(cells)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * cells.nbytes


def test_spellings_of_a_region_are_merged_with_their_reports(spark, scratch):
    keys, days = "province_state string, country_region string", "d2021_01_01 long, d2021_01_03 long"
    series = {
        "confirmed_global": [("a", "Re\u0301union", 5, None), (" A ", "R\u00c9UNION", 7, None), (None, "x", None, None)],
        "deaths_global": [("a", "re\u0301union", None, 2)] * 2,
        "recovered_global_edit": [],
    }
    for name, rows in series.items():
        spark.createDataFrame(rows, f"{keys}, {days}").write.parquet(f"{scratch}/{name}.parquet")
    reports = [
        (1, "01/01/2021", "A", "r\u00e9union", "2021-01-02 10:00:00", 1.0, 3.0, None),
        (2, "01/01/2021", "a", "Re\u0301union", "1/2/2021 9:00", 2.0, 4.0, 4.0),
        (3, "01/02/2021", None, "x", None, None, 6.0, None),
        (4, "01/03/2021", None, "x", None, None, None, None),
        (5, "no day", None, "x", None, 9.0, 9.0, 9.0),
    ]
    spark.createDataFrame(reports, REPORT_SCHEMA).write.parquet(f"{scratch}/daily_reports.parquet")
    found = courses.unified_region_days(spark, scratch, f"{scratch}/out").collect()
    assert {tuple(r) for r in found} == {
        ("A", "R\u00c9UNION", date(2021, 1, 1), 7.0, 3.0, None, 1),
        ("A", "R\u00c9UNION", date(2021, 1, 3), None, 2.0, None, 0),
        (None, "X", date(2021, 1, 2), None, 6.0, None, 1),
    }
    assert len(found) == 3
