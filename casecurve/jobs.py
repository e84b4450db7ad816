"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from casecurve.plans import (
    batch,
    courses,
    forecast,
    growth,
    observations,
    outbreaks,
    outcomes,
    quality,
    rankings,
    series,
    situation,
    stats,
)
from casecurve.streaming import alerts
from casecurve.streaming import reports as report_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    "most_confirmed": rankings.most_confirmed,
    "most_deaths": rankings.most_deaths,
    "most_recovered": rankings.most_recovered,
    "most_confirmed_states": rankings.most_confirmed_states,
    "most_deaths_states": rankings.most_deaths_states,
    "most_confirmed_counties": rankings.most_confirmed_counties,
    "top_distinct_county_confirmed": rankings.top_distinct_county_confirmed,
    "state_growth_extremes": growth.state_growth_extremes,
    "state_death_growth_extremes": growth.state_death_growth_extremes,
    "country_growth_extremes": growth.country_growth_extremes,
    "county_growth_extremes": growth.county_growth_extremes,
    "growth_extremes_report": growth.growth_extremes_report,
    "state_month_totals": growth.state_month_totals,
    "state_period_growth": growth.state_period_growth,
    "state_growth_matrix": growth.state_growth_matrix,
    "country_growth_matrix": growth.country_growth_matrix,
    "country_totals_joined": outcomes.country_totals_joined,
    "outcome_ratios": outcomes.outcome_ratios,
    "state_outcome_ratios": outcomes.state_outcome_ratios,
    "country_monthly_totals": outcomes.country_monthly_totals,
    "state_deaths_per_capita": outcomes.state_deaths_per_capita,
    "series_snapshot": series.series_snapshot,
    "global_series_long": series.global_series_long,
    "us_series_long": series.us_series_long,
    "daily_new_cases": series.daily_new_cases,
    "us_global_reconcile": series.us_global_reconcile,
    "load_series_catalog": series.load_series_catalog,
    "series_decreases": quality.series_decreases,
    "series_quality_report": quality.series_quality_report,
    "recovered_edit_diff": quality.recovered_edit_diff,
    "load_observations": observations.load_observations,
    "observations_quarantine": observations.observations_quarantine,
    "observations_latest": observations.observations_latest,
    "observations_country_daily": observations.observations_country_daily,
    "most_confirmed_reports": observations.most_confirmed_reports,
    "observations_series_reconcile": observations.observations_series_reconcile,
    "reporting_regions_approx": observations.reporting_regions_approx,
    "observations_stream_latest": report_streams.observations_stream_latest,
    "observations_stream_country_totals": report_streams.observations_stream_country_totals,
    "observations_history": report_streams.observations_history,
    "outbreak_alerts_stream": alerts.outbreak_alerts_stream,
    "county_outbreaks": outbreaks.county_outbreaks,
    "counties_near_outbreaks": outbreaks.counties_near_outbreaks,
    "weekly_situation_report": situation.weekly_situation_report,
    "region_directory": situation.region_directory,
    "country_totals_as_known": situation.country_totals_as_known,
    "state_case_forecast": forecast.state_case_forecast,
    "series_repair": quality.series_repair,
    "state_turning_points": courses.state_turning_points,
    "treatment_outcome_trend": courses.treatment_outcome_trend,
    "unified_region_days": courses.unified_region_days,
    "county_growth_quantiles": stats.county_growth_quantiles,
    "state_trend_fit": stats.state_trend_fit,
    "growth_profile_clusters": stats.growth_profile_clusters,
    "registered_functions": stats.registered_functions,
    "report_batch": batch.report_batch,
    "csv_catalog_import": batch.csv_catalog_import,
}
