"""Alerts for regions whose cases surge, from the current reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecurve.schema import REGION_KEYS


def surge_alerts(reports: DataFrame, apart: int = 7) -> DataFrame:
    """Spans of surge days per region; ``reports`` has one row per region and ``day``.

    On a surge day the confirmed total is at least 100 and a tenth above that of seven days earlier.
    Successive surge days at most ``apart`` days from one another share an alert.
    """
    region = Window.partitionBy(*REGION_KEYS).orderBy("at")
    days = reports.select(*REGION_KEYS, F.unix_date("day").alias("at"), "day", "confirmed")
    days = days.withColumn("earlier", F.max("confirmed").over(region.rangeBetween(-7, -7)))
    rise = F.col("confirmed") - F.col("earlier")
    surges = days.withColumn("rise", rise).where("rise >= 100 AND rise * 10 >= earlier")
    first = F.coalesce(F.col("at") - F.lag("at").over(region) > apart, F.lit(True))
    surges = surges.withColumn("first", first.cast("int")).withColumn("alert", F.sum("first").over(region))
    return surges.groupBy(*REGION_KEYS, "alert").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("surge_days"),
        F.max("rise").alias("peak_rise"),
    ).drop("alert")
