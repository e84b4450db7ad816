"""Operator options that the jobs do not exercise on their own."""

from __future__ import annotations

import datetime as dt

import pytest

from casecurve.jobs import JOBS
from casecurve.operators.measures import totals_by_date
from casecurve.operators.ranking import extremes, top_ranked


@pytest.fixture
def rates(spark):
    # Made-up growth rates: ties, a NULL rate, negatives and zeros.
    rows = [
        ("a", 1, 10.0), ("b", 1, 10.0), ("c", 1, -5.0), ("d", 1, None), ("e", 1, 0.0),
        ("a", 2, -1.0), ("b", 2, 3.0),
    ]
    return spark.createDataFrame(rows, "k string, p int, growth_pct double")


def test_extremes_one_direction(rates):
    got = extremes(rates, ["p"], ["k"], n=2, directions=["max"]).orderBy("p", "rank").collect()
    assert [(r["p"], r["direction"], r["rank"], r["k"]) for r in got] == [
        (1, "max", 1, "a"), (1, "max", 2, "b"), (2, "max", 1, "b"),
    ]


def test_extremes_without_floor_ranks_negatives_in_max(rates):
    got = extremes(rates, ["p"], ["k"], n=5, floor=None, directions=["max"]).where("p = 2").orderBy("rank").collect()
    assert [r["k"] for r in got] == ["b", "a"]


def test_extremes_rejects_unknown_direction(rates):
    with pytest.raises(ValueError):
        extremes(rates, ["p"], ["k"], directions=["up"])


def test_top_ranked_rejects_non_positive_limit(rates):
    with pytest.raises(ValueError):
        top_ranked(rates, [rates["k"]], 0)


def test_totals_by_date_takes_one_day_each(spark):
    rows = [
        ("S", dt.date(2020, 2, 1), 5), ("S", dt.date(2020, 2, 1), 7), ("S", dt.date(2020, 2, 2), 100),
        ("T", dt.date(2020, 3, 1), None),
    ]
    long = spark.createDataFrame(rows, "state string, day date, value bigint")
    got = {(r["state"], r["day"]): r["value"] for r in totals_by_date(long, ["state"], [dt.date(2020, 2, 1), dt.date(2020, 3, 1)]).collect()}
    assert got == {("S", dt.date(2020, 2, 1)): 12, ("T", dt.date(2020, 3, 1)): None}


def test_every_job_is_listed_for_the_command_line():
    assert len(JOBS) == len(set(JOBS.values()))
    assert {"most_confirmed", "outcome_ratios", "state_growth_extremes", "report_batch"} <= set(JOBS)


def test_every_reference_statement_belongs_to_a_job():
    from casecurve.plans import reference_sql_names

    assert set(reference_sql_names()) <= set(JOBS)


def test_catalog_exposes_each_dataset_to_sql(spark, sf0001):
    from casecurve.plans.series import load_series_catalog

    catalog = {r["dataset"]: r["rows"] for r in load_series_catalog(spark, sf0001).collect()}
    assert set(catalog) == {"confirmed", "confirmed_US", "deaths", "deaths_US", "recovered", "recovered_edit"}
    for name, count in catalog.items():
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == count


def test_command_line_writes_a_job(spark, sf0001, scratch):
    from casecurve.__main__ import main

    out = f"{scratch}/most_confirmed"
    assert main(["most_confirmed", sf0001, "--out", out, "--param", "limit=3", "--param", "as_of=2021-05-01"]) == 0
    got = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in got] == [1, 2, 3]
    assert got[0]["confirmedCases"] >= got[1]["confirmedCases"] >= got[2]["confirmedCases"]


def test_falls_and_changes_across_a_gap_in_days(spark):
    from casecurve.operators.measures import daily_change, long_totals
    from casecurve.plans.quality import decreases

    # Made-up series with no column for 2020-01-03: the 4th is compared with nothing.
    wide = spark.createDataFrame(
        [("N", "A", 10, 8, 3), ("N", "A", 10, 8, 3), (None, "B", 5, None, 1)],
        "province_state string, country_region string, d2020_01_01 bigint, d2020_01_02 bigint, d2020_01_04 bigint",
    )
    falls = [tuple(r) for r in decreases(wide, "t").collect()]
    assert falls == [("t", "N", "A", dt.date(2020, 1, 2), 10, 8, 2)]
    totals = long_totals(wide, {"country_region": "country"}, value="total")
    got = {(r["country"], r["day"]): (r["total"], r["new_cases"]) for r in daily_change(totals, ["country"], dt.date(2020, 1, 1)).collect()}
    assert got[("A", dt.date(2020, 1, 1))] == (20, 20)
    assert got[("A", dt.date(2020, 1, 2))] == (16, -4)
    assert got[("A", dt.date(2020, 1, 4))] == (6, None)
    assert got[("B", dt.date(2020, 1, 2))] == (None, None)


def test_report_batch_writes_the_four_menu_reports(spark, sf0001, scratch):
    from casecurve.plans import batch, growth, outcomes, rankings
    from support import rows, same_rows

    listing = {r["report"]: (r["path"], r["rows"]) for r in batch.report_batch(spark, sf0001, out_dir=scratch).collect()}
    jobs = {
        "most_confirmed": rankings.most_confirmed,
        "most_deaths": rankings.most_deaths,
        "state_growth_extremes": growth.growth_extremes_report,
        "outcome_ratios": outcomes.outcome_ratios,
    }
    assert set(listing) == set(jobs)
    for name, job in jobs.items():
        path, count = listing[name]
        written = rows(spark.read.parquet(path))
        assert len(written) == count
        same_rows(written, rows(job(spark, sf0001)))
