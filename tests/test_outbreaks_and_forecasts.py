"""Repaired series, outbreaks, near counties and forecasts on small made-up series."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest

from casecurve.operators.repair import calendar_totals, repair
from casecurve.plans.forecast import state_case_forecast
from casecurve.plans.outbreaks import counties_near_outbreaks, county_outbreaks
from casecurve.plans.quality import series_repair
from casecurve.schema import MissingDayError, day_column
from support import rows


def days_from(first: str, n: int) -> list[str]:
    return [day_column(dt.date.fromisoformat(first) + dt.timedelta(days=i)) for i in range(n)]


def write_counties(folder: str, columns: list[str], counties: list[dict]) -> None:
    """Write both county tables; a county gives its cells as ``cells``."""
    series = [{k: v for k, v in c.items() if k not in ("cells", "population")} | dict(zip(columns, c["cells"])) for c in counties]
    table = pd.DataFrame(series).astype({c: "Int64" for c in columns})
    table.to_parquet(f"{folder}/confirmed_us.parquet")
    residents = pd.DataFrame([{"uid": c["uid"], "population": c["population"]} for c in counties]).astype({"population": "Int64"})
    residents.to_parquet(f"{folder}/deaths_us.parquet")


def test_repair_fills_gaps_and_falls_once(spark):
    cells = [None, 3, None, 5, 4, 5, 9]
    data = [("a", i, v) for i, v in enumerate(cells)] * 2 + [("a", 1, 1), (None, 0, None), (None, 1, 0)]
    long = spark.createDataFrame(data, "key string, day int, value long")
    fixed = repair(long, ["key"])
    found = {(r.key, r.day): (r.value, r.repaired) for r in fixed.collect()}
    want = [(None, False), (3, False), (3, True), (5, False), (5, True), (5, False), (9, False)]
    assert found == {("a", i): w for i, w in enumerate(want)} | {(None, 0): (None, False), (None, 1): (0, False)}
    again = repair(fixed.drop("repaired"), ["key"])
    assert sorted(again.select("key", "day", "value").collect(), key=str) == sorted(fixed.select("key", "day", "value").collect(), key=str)
    assert again.where("repaired").isEmpty()


def test_series_repair_joins_the_rows_of_a_region(spark, scratch):
    # One day has no column; a region may lack a name, come twice or have no number at all.
    cells = "province_state string, country_region string, d2020_03_01 long, d2020_03_02 long, d2020_03_04 long"
    data = [("a", "x", 5, None, 7), ("a", "x", None, 6, 2), ("a", "x", None, 6, 2), (None, "x", 4, 3, None), (None, None, None, None, None), ("", "x", None, 0, 1)]
    spark.createDataFrame(data, cells).write.parquet(f"{scratch}/confirmed_global.parquet")
    for name in ("deaths_global", "recovered_global"):
        spark.createDataFrame([], cells).write.parquet(f"{scratch}/{name}.parquet")
    table = series_repair(spark, scratch, f"{scratch}/out").collect()
    found = {}
    for r in table:
        found.setdefault((r.measure, r.province, r.country), {})[r.day.day] = (r.value, r.repaired)
    assert len(table) == 12 and found == {
        ("confirmed", "a", "x"): {1: (5, False), 2: (6, False), 4: (7, False)},
        ("confirmed", None, "x"): {1: (4, False), 2: (4, True), 4: (4, True)},
        ("confirmed", None, None): {1: (None, False), 2: (None, False), 4: (None, False)},
        ("confirmed", "", "x"): {1: (None, False), 2: (0, False), 4: (1, False)},
    }


def test_totals_cover_days_without_a_column(spark):
    table = spark.sql("SELECT 'x' AS k, CAST(NULL AS BIGINT) AS d2020_03_01, 4L AS d2020_03_02, 2L AS d2020_03_05, CAST(NULL AS BIGINT) AS d2020_03_06")
    found, first = calendar_totals(table, {"k": "k"})
    assert found.first().totals == [0, 4, 4, 4, 2, 2] and first == dt.date(2020, 3, 1)


def test_outbreaks_of_counties_with_gaps(spark, scratch):
    columns = days_from("2020-03-01", 12)
    county = {"admin2": "A", "province_state": "S", "lat": 1.0, "lon": 1.0, "population": 1000}
    write_counties(scratch, columns, [
        county | {"uid": 1, "cells": [0, 1, None, 1, 3, 3, 3, 3, 3, 3, 4, 3]},
        county | {"uid": 2, "cells": [0] * 11 + [5], "population": None},
        county | {"uid": 3, "cells": [None] * 12},
        county | {"uid": 4, "cells": [0] * 11 + [5], "population": 0},
    ])
    found = [(r.uid, r.first_day.day, r.last_day.day, r.days, r.peak_day.day, r.peak_cases, r.peak_per_100k) for r in county_outbreaks(spark, scratch).collect()]
    # Over seven days the county rises by 0, 1, 1, 1, 3, 3, 3, 3, 2, 2, 3, 0.
    assert found == [(1, 2, 11, 10, 5, 3, 300.0)]


def test_near_counties_match_brute_force(spark, scratch):
    draw = random.Random(3)
    columns = days_from("2021-04-20", 13)
    places = [(draw.uniform(40, 44), draw.uniform(-3, 3)) for _ in range(90)]
    places += [(draw.uniform(-1, 1), draw.choice([179.8, -179.8])) for _ in range(30)] + [(89.9, draw.uniform(-180, 180)) for _ in range(10)] + [(0.0, 0.0)]
    counties = []
    for i, (lat, lon) in enumerate(places):
        cells = [0] * 12 + [draw.choice([0, 0, 50])]
        counties.append({"uid": i, "admin2": None, "province_state": "S", "lat": lat, "lon": lon, "population": 1000, "cells": cells})
    write_counties(scratch, columns, counties)

    def km(a, b):
        (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
        return 6371 * math.acos(min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))

    hit = [i for i, c in enumerate(counties[:-1]) if c["cells"][-1]]
    want = {}
    for i, place in enumerate(places[:-1]):
        near = sorted((km(place, places[j]), j) for j in hit if i not in hit)
        near = [n for n in near if n[0] <= 100]
        if near:
            want[i] = (len(near), near[0][1])
    found = counties_near_outbreaks(spark, scratch).collect()
    assert {r.uid: (r.outbreaks_near, r.nearest_uid) for r in found} == want
    assert all(math.isclose(r.nearest_km, km(places[r.uid], places[r.nearest_uid]), abs_tol=1e-3) for r in found)


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_forecast_beats_expecting_no_cases(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = state_case_forecast(spark, data_dir).collect()
    totals, first = calendar_totals(spark.read.parquet(f"{data_dir}/confirmed_us.parquet"), {"state": "province_state"})
    last = {}
    for r in totals.collect():
        last[r.state] = last.get(r.state, 0) + r.totals[(dt.date(2021, 5, 1) - first).days]
    assert len(found) == 28 * len(last) and all(r.forecast >= 0 for r in found)
    assert sum(abs(r.forecast - r.actual) for r in found) <= 0.7 * sum(abs(last[r.state] - r.actual) for r in found)


def test_forecast_uses_no_later_day(spark, scratch):
    columns = days_from("2020-10-01", 120)
    series = [10 * i + (i % 5) for i in range(120)]
    county = {"uid": 1, "admin2": "A", "province_state": "S", "lat": 1.0, "lon": 1.0, "population": 1}
    write_counties(scratch, columns, [county | {"cells": series}])
    before = rows(state_case_forecast(spark, scratch, "2021-01-10"))
    write_counties(scratch, columns, [county | {"cells": series[:102] + [0] * 18}])
    spark.catalog.clearCache()
    after = rows(state_case_forecast(spark, scratch, "2021-01-10"))
    assert [r[:3] for r in sorted(before)] == [r[:3] for r in sorted(after)]
    # The table ends 18 days later; only these have a reported total.
    assert [r[3] for r in sorted(after)] == [0] * 18 + [None] * 10
    with pytest.raises(MissingDayError):
        state_case_forecast(spark, scratch, "2022-01-01")
