"""Measures side by side: confirmed, deaths and recovered per country, their
ratios, monthly totals with ranks, and deaths per capita.

Each series is aggregated per country before any join, so a country's provinces
never multiply across tables; the joined inputs are then one small row per
country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.functions.scalar import ratio_text
from casecurve.operators.measures import join_totals, sum_by, total_at
from casecurve.operators.ranking import rank_within, top_ranked
from casecurve.schema import (
    COUNTRY,
    DEFAULT_AS_OF,
    DEFAULT_MONTHS_FROM,
    DEFAULT_MONTHS_TO,
    PROVINCE,
    month_starts,
    require_days,
)
from casecurve.sources.series import load_dataset


def country_totals_joined(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    fmt: str = "parquet",
) -> DataFrame:
    """Per country present (by exact name) in all three series, the confirmed,
    deaths and recovered totals on ``as_of``. The NULL country drops."""
    confirmed = total_at(load_dataset(spark, data_dir, "confirmed", fmt), [COUNTRY], as_of, "confirmedCases")
    deaths = total_at(load_dataset(spark, data_dir, "deaths", fmt), [COUNTRY], as_of, "deaths")
    recovered = total_at(load_dataset(spark, data_dir, "recovered_edit", fmt), [COUNTRY], as_of, "recoveredPeople")
    joined = join_totals([confirmed, deaths, recovered], COUNTRY, "inner")
    return joined.select(F.col(COUNTRY).alias("country"), "confirmedCases", "deaths", "recoveredPeople")


def outcome_ratios(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    limit: int | None = 20,
    fmt: str = "parquet",
) -> DataFrame:
    """Per country, deaths/confirmed, recovered/confirmed and deaths/recovered as
    printed percentages, ranked by the deaths/confirmed text descending.

    The ranking sorts the printed text, as the console report does: a zero
    denominator prints as ``0`` and so sorts above every padded percentage.
    NULL texts come last and the country breaks ties.
    """
    joined = country_totals_joined(spark, data_dir, as_of, fmt)
    ratios = joined.select(
        "country",
        ratio_text("deaths", "confirmedCases").alias("deaths/confirmed"),
        ratio_text("recoveredPeople", "confirmedCases").alias("recovered/confirmed"),
        ratio_text("deaths", "recoveredPeople").alias("deaths/recovered"),
    )
    order = [F.col("`deaths/confirmed`").desc_nulls_last(), F.col("country").asc_nulls_last()]
    return top_ranked(ratios, order, limit).select(
        "rank", "country", "deaths/confirmed", "recovered/confirmed", "deaths/recovered"
    )


def country_monthly_totals(
    spark: SparkSession, data_dir: str, start=DEFAULT_MONTHS_FROM, end=DEFAULT_MONTHS_TO
) -> DataFrame:
    """Each country's confirmed, deaths and recovered totals at every month start,
    ranked by confirmed within the day.

    Every country of the confirmed series appears (the NULL one too); a measure
    is NULL where its series lacks the country. The joins match the NULL country
    to itself.
    """
    months = month_starts(start, end)
    names = require_days(load_dataset(spark, data_dir, "confirmed"), months)

    def monthly(dataset: str, measure: str) -> DataFrame:
        totals = sum_by(load_dataset(spark, data_dir, dataset), [COUNTRY], months)
        return totals.select(
            F.col(COUNTRY).alias("country"), *[F.col(c).alias(f"{measure}_{c}") for c in names]
        )

    confirmed = monthly("confirmed", "confirmed")
    deaths = monthly("deaths", "deaths")
    recovered = monthly("recovered_edit", "recovered")
    # Join the per-country rows while still wide (one row per country, not per
    # country and day); the NULL country matches itself.
    joined = (
        confirmed.alias("c")
        .join(deaths.alias("d"), F.col("c.country").eqNullSafe(F.col("d.country")), "left")
        .join(recovered.alias("r"), F.col("c.country").eqNullSafe(F.col("r.country")), "left")
    )
    cells = [
        F.struct(
            F.lit(day).cast("date").alias("day"),
            F.col(f"c.confirmed_{c}").alias("confirmed"),
            F.col(f"d.deaths_{c}").alias("deaths"),
            F.col(f"r.recovered_{c}").alias("recovered"),
        )
        for c, day in zip(names, months)
    ]
    long = joined.select(F.col("c.country").alias("country"), F.inline(F.array(*cells)))
    order = [F.col("confirmed").desc_nulls_last(), F.col("country").asc_nulls_last()]
    ranked = rank_within(long, ["day"], order, "confirmed_rank")
    return ranked.select("country", "day", "confirmed", "deaths", "recovered", "confirmed_rank")


def state_deaths_per_capita(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per state, deaths on ``as_of`` per 100,000 residents.

    Units with population 0 (unassigned rows) still add their deaths; the rate
    is NULL when either sum is NULL or the population is 0.
    """
    wide = load_dataset(spark, data_dir, "deaths_US")
    (col,) = require_days(wide, [as_of])
    sums = wide.groupBy(PROVINCE).agg(
        F.sum(col).alias("deaths"), F.sum("population").alias("population")
    )
    per_100k = F.when(
        F.col("population").isNotNull() & (F.col("population") != 0),
        F.col("deaths").cast("double") / F.col("population").cast("double") * F.lit(100000.0),
    )
    return sums.select(F.col(PROVINCE).alias("state"), "deaths", "population", per_100k.alias("per_100k"))



def state_outcome_ratios(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    limit: int | None = 20,
) -> DataFrame:
    """Per state, deaths per confirmed case on ``as_of`` from the county series,
    as the printed ratio text, ranked like ``outcome_ratios``.

    Each series is summed per state (exact text) before the join, and only
    states named in both series are kept.
    """
    confirmed = total_at(load_dataset(spark, data_dir, "confirmed_US"), [PROVINCE], as_of, "confirmedCases")
    deaths = total_at(load_dataset(spark, data_dir, "deaths_US"), [PROVINCE], as_of, "deaths")
    joined = join_totals([confirmed, deaths], PROVINCE, "inner")
    ratios = joined.select(
        F.col(PROVINCE).alias("state"),
        "confirmedCases",
        "deaths",
        ratio_text("deaths", "confirmedCases").alias("deaths/confirmed"),
    )
    order = [F.col("`deaths/confirmed`").desc_nulls_last(), F.col("state").asc_nulls_last()]
    return top_ranked(ratios, order, limit).select("rank", "state", "confirmedCases", "deaths", "deaths/confirmed")
