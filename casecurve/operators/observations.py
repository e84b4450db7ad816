"""Rules for the daily report feed: which reports are usable, and which report is
current for a region and day.

A report's day is its ``observation_date`` read strictly as ``MM/dd/yyyy``.
Reports are keyed by day, province and country (exact text, NULL matching
NULL). Per key the latest readable ``last_update`` wins, ties go to the larger
serial number, and unreadable or missing stamps count as older than any
readable one. Exact copies share a serial number, so they pick the same winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from casecurve.functions.scalar import strict_day, wall_clock
from casecurve.operators.tables import winners

REPORT_KEY = ["day", "province_state", "country_region"]
# Winner order: the stamp as read (NULL lowest), then the serial number.
REPORT_ORDER = ["last_update", "sno"]

CURRENT_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("province_state", StringType()),
        StructField("country_region", StringType()),
        StructField("last_update", TimestampNTZType()),
        StructField("sno", LongType()),
        StructField("confirmed", DoubleType()),
        StructField("deaths", DoubleType()),
        StructField("recovered", DoubleType()),
    ]
)
CURRENT_COLUMNS = ["day", "province_state", "country_region", "sno", "last_update", "confirmed", "deaths", "recovered"]


def dated(raw: DataFrame) -> DataFrame:
    """Raw reports with ``day`` parsed and ``last_update`` read as a wall-clock time,
    in the column layout of the current-report table."""
    return raw.select(
        strict_day("observation_date").alias("day"),
        "province_state",
        "country_region",
        wall_clock("last_update").alias("last_update"),
        "sno",
        "confirmed",
        "deaths",
        "recovered",
    )


def usable(raw: DataFrame) -> DataFrame:
    """Reports with a readable day, ready to be keyed."""
    return dated(raw).where(F.col("day").isNotNull())


def current_reports(raw: DataFrame) -> DataFrame:
    """One current report per day and region, from a batch of raw reports."""
    return winners(usable(raw), REPORT_KEY, REPORT_ORDER).select(*CURRENT_COLUMNS)


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Reports a report job cannot use, with the first reason that applies:
    ``bad_date`` (no readable day), ``no_country``, ``no_measures`` (confirmed,
    deaths and recovered all NULL). Repeated rows stay repeated."""
    reason = (
        F.when(strict_day("observation_date").isNull(), F.lit("bad_date"))
        .when(F.col("country_region").isNull(), F.lit("no_country"))
        .when(
            F.col("confirmed").isNull() & F.col("deaths").isNull() & F.col("recovered").isNull(),
            F.lit("no_measures"),
        )
    )
    flagged = raw.select("sno", F.col("observation_date").alias("raw_date"), reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def country_daily(current: DataFrame) -> DataFrame:
    """Per day and country, sums over the current reports of its regions and the
    number of those reports. NULL measures are skipped; all-NULL sums are NULL."""
    return current.groupBy("day", F.col("country_region").alias("country")).agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.sum("recovered").alias("recovered"),
    )
