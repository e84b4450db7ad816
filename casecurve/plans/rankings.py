"""Who has the most: ranked totals of one day.

Each report sums one day's column per key (a two-column read), ranks keys by
total descending with NULL totals last and the key ascending (NULL key last) to
break ties, and keeps the first ``limit`` ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.operators.measures import total_at
from casecurve.operators.ranking import top_distinct, top_ranked
from casecurve.schema import COUNTRY, DEFAULT_AS_OF, PROVINCE, require_days
from casecurve.sources.series import load_dataset


def ranked_totals(wide: DataFrame, key: str, label: str, measure: str, as_of, limit: int | None) -> DataFrame:
    """``rank``, ``label`` (the key) and ``measure`` (its total on ``as_of``)."""
    totals = total_at(wide, [key], as_of, measure).withColumnRenamed(key, label)
    order = [F.col(measure).desc_nulls_last(), F.col(label).asc_nulls_last()]
    return top_ranked(totals, order, limit).select("rank", label, measure)


def most_confirmed(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    limit: int | None = 20,
    fmt: str = "parquet",
) -> DataFrame:
    """Countries with the most confirmed cases on ``as_of``, from the global series."""
    wide = load_dataset(spark, data_dir, "confirmed", fmt)
    return ranked_totals(wide, COUNTRY, "country", "confirmedCases", as_of, limit)


def most_deaths(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    limit: int | None = 20,
    fmt: str = "parquet",
) -> DataFrame:
    """Countries with the most deaths on ``as_of``, from the global series."""
    wide = load_dataset(spark, data_dir, "deaths", fmt)
    return ranked_totals(wide, COUNTRY, "country", "deaths", as_of, limit)


def most_recovered(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    limit: int | None = 20,
    fmt: str = "parquet",
) -> DataFrame:
    """Countries with the most recoveries on ``as_of``, from the edited recovered series."""
    wide = load_dataset(spark, data_dir, "recovered_edit", fmt)
    return ranked_totals(wide, COUNTRY, "country", "recoveries", as_of, limit)


def most_confirmed_states(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    limit: int | None = 20,
) -> DataFrame:
    """States with the most confirmed cases on ``as_of``, summed over their counties
    (unassigned and out-of-state rows included)."""
    wide = load_dataset(spark, data_dir, "confirmed_US")
    return ranked_totals(wide, PROVINCE, "state", "confirmedCases", as_of, limit)


def most_deaths_states(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, limit: int | None = 20) -> DataFrame:
    """States with the most deaths on ``as_of``, from the county deaths series."""
    wide = load_dataset(spark, data_dir, "deaths_US")
    return ranked_totals(wide, PROVINCE, "state", "deaths", as_of, limit)


def most_confirmed_counties(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    limit: int | None = 20,
) -> DataFrame:
    """Counties (each unit of the county series) with the most confirmed cases on
    ``as_of`` across the whole country; ties go to the smaller uid."""
    wide = load_dataset(spark, data_dir, "confirmed_US")
    (col,) = require_days(wide, [as_of])
    units = wide.select(
        "uid", F.col("admin2").alias("county"), F.col(PROVINCE).alias("state"), F.col(col).alias("confirmedCases")
    )
    order = [F.col("confirmedCases").desc_nulls_last(), F.col("uid").asc_nulls_last()]
    return top_ranked(units, order, limit).select("rank", "uid", "county", "state", "confirmedCases")


def top_distinct_county_confirmed(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """The ``k`` largest distinct county-level confirmed totals on ``as_of``."""
    wide = load_dataset(spark, data_dir, "confirmed_US")
    (col,) = require_days(wide, [as_of])
    values = wide.select(F.col(col).alias("value"))
    return top_distinct(values, "value", k).select("rank", "value")
