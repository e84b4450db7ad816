"""Plan checks: no Python workers, pruned scans, and bounded per-partition top-n."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from casecurve.plans import courses, growth, observations, outcomes, quality, rankings, series, stats


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        rankings.most_confirmed,
        growth.state_growth_extremes,
        growth.county_growth_extremes,
        outcomes.outcome_ratios,
        series.daily_new_cases,
        quality.series_decreases,
        quality.recovered_edit_diff,
        observations.observations_country_daily,
        observations.observations_series_reconcile,
        stats.state_trend_fit,
        stats.county_growth_quantiles,
    ],
)
def test_no_python_in_plans(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_one_day_ranking_reads_two_columns(spark, sf0001):
    text = plan(rankings.most_confirmed(spark, sf0001))
    assert "ReadSchema: struct<country_region:string,d2021_05_02:bigint>" in text
    assert "TakeOrderedAndProject" in text


def test_growth_reads_month_starts_only_and_limits_per_partition(spark, sf0001):
    text = plan(growth.state_growth_extremes(spark, sf0001))
    schema_line = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert schema_line.count(":bigint") == 14
    assert "WindowGroupLimit" in text
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1


def test_report_to_series_join_is_not_broadcast_on_an_estimate(spark, sf0001):
    df = observations.observations_series_reconcile(spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in final


def test_all_day_unpivots_keep_scans_vectorised(spark, sf0001):
    text = plan(series.daily_new_cases(spark, sf0001))
    scans = [line for line in text.splitlines() if line.startswith("Batched:")]
    assert scans and all(line.strip() == "Batched: true" for line in scans)


def test_repaired_series_are_shuffled_before_they_are_unpivoted(spark, sf0001):
    text = quality.repaired_series(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    repaired, *measures = text.split("Generate ")
    assert len(measures) == 3 and "Window" in repaired and "Exchange" not in repaired
    assert all("Exchange" in wide for wide in measures)


def test_feeds_are_shuffled_before_they_are_unpivoted_and_merged(spark, sf0001):
    text = courses.merged_region_days(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    merged, feeds = text.split("Union", 1)
    assert "Aggregate" in merged and "Exchange" not in merged
    reports, *measures = feeds.split("Generate ")
    assert len(measures) == 3 and all("Exchange" in wide for wide in (reports, *measures))
