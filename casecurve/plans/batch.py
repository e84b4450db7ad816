"""The menu's four reports in one run, each written as a table.

Runs most confirmed, most deaths, state growth extremes (with their printed
lines) and outcome ratios, writes each under a fresh run folder, and returns
one row per report: its name, where it was written and how many rows it has.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.functions.scalar import strict_day
from casecurve.operators.measures import to_long
from casecurve.plans.growth import growth_extremes_report
from casecurve.plans.outcomes import outcome_ratios
from casecurve.plans.rankings import most_confirmed, most_deaths
from casecurve.schema import COUNTRY
from casecurve.session import output_path
from casecurve.sources.series import DATASET_TABLES, REPORTS_DATASET, dataset_path, load_dataset

MENU = (
    ("most_confirmed", most_confirmed),
    ("most_deaths", most_deaths),
    ("state_growth_extremes", growth_extremes_report),
    ("outcome_ratios", outcome_ratios),
)


def report_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Run and write the four menu reports over Parquet tables or raw CSV files; list what was written."""
    base = out_dir or output_path(spark, "report_batch", data_dir)
    run = f"{base.rstrip('/')}/run={uuid.uuid4().hex[:12]}"
    written = []
    for name, job in MENU:
        path = f"{run}/{name}"
        job(spark, data_dir, fmt=fmt).write.mode("errorifexists").parquet(path)
        written.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
            )
        )
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out


def catalog_cells(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Per dataset, country and day, how many cells hold a number, and their sum.

    Covers the six wide series and the daily reports (``covidData``, by confirmed
    cases). Groups without any number are kept, and repeated rows count each time.
    """
    reports = load_dataset(spark, data_dir, REPORTS_DATASET, fmt)
    parts = {REPORTS_DATASET: reports.select(COUNTRY, strict_day("observation_date").alias("day"), F.col("confirmed").alias("value"))}
    parts |= {name: to_long(load_dataset(spark, data_dir, name, fmt), [COUNTRY]) for name in DATASET_TABLES}
    out = None
    for name, cells in parts.items():
        # A quoted field may be empty; no name is no country.
        country = F.nullif(F.col(COUNTRY), F.lit("")).alias("country")
        totals = cells.groupBy(country, "day").agg(F.count("value").alias("cells"), F.sum("value").cast("double").alias("total"))
        totals = totals.select(F.lit(name).alias("dataset"), "*")
        out = totals if out is None else out.union(totals)
    return out


def csv_catalog_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the seven raw CSV files of ``data_dir``, run and write the menu's reports on them,
    and return what was loaded per dataset, country and day (see ``catalog_cells``).

    Each file is parsed once, into a table beside the reports that all of them read.
    """
    base = out_dir or output_path(spark, "report_batch", data_dir)
    loaded = f"{base.rstrip('/')}/loaded={uuid.uuid4().hex[:12]}"
    for name in (*DATASET_TABLES, REPORTS_DATASET):
        load_dataset(spark, data_dir, name, "csv").write.parquet(dataset_path(loaded, name))
    report_batch(spark, loaded, base)
    return catalog_cells(spark, loaded)
