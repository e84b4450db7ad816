"""Outbreaks in counties: when each began and ended, and which counties lie near one.

A county's day is in outbreak when its cases of the last seven days reach 100 per
100,000 residents. Everything up to that decision happens inside each county's row.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.operators.repair import calendar_totals, weekly_sql
from casecurve.schema import DEFAULT_AS_OF, as_date, day_column, day_columns
from casecurve.sources.series import load_dataset

#: Weekly cases per resident from which a day is in outbreak: 100 per 100,000.
IN_OUTBREAK = "cases * 1000 >= population"
EARTH_KM = 6371.0


def weekly_cases(spark: SparkSession, data_dir: str, until: dt.date | None = None) -> tuple[DataFrame, dt.date]:
    """Per county with residents: its names, place, population and ``weekly`` cases by day.

    Returns the rows and the day of the arrays' first element; ``until`` leaves out later days and needs a column.
    """
    series = load_dataset(spark, data_dir, "confirmed_US")
    if until is not None:
        late = [c for c, d in day_columns(series) if d > until]
        series = series.drop(*late)
    names = {"uid": "uid", "county": "admin2", "state": "province_state", "lat": "lat", "lon": "lon"}
    totals, first = calendar_totals(series, names)
    residents = load_dataset(spark, data_dir, "deaths_US").select("uid", "population").where("population > 0")
    weekly = totals.select(*names, F.expr(weekly_sql("totals")).alias("weekly"))
    return weekly.join(residents, "uid"), first


def county_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outbreak of every county: a longest run of days in outbreak, with its peak.

    Days in outbreak are numbered within their row; in a run, a day's place in the
    calendar minus its number stays the same. Each run lies in one row, so the
    partial aggregation reduces it before anything is shuffled.
    """
    counties, first = weekly_cases(spark, data_dir)
    rises = f"filter(transform(weekly, (cases, at) -> struct(at, cases)), x -> {IN_OUTBREAK.replace('cases', 'x.cases')})"
    days = counties.select("uid", "county", "state", "population", F.posexplode(F.expr(rises)).alias("n", "d"))
    runs = days.groupBy("uid", "county", "state", "population", (F.col("d.at") - F.col("n")).alias("run")).agg(
        F.min("d.at").alias("start"),
        F.max("d.at").alias("end"),
        F.min(F.struct((-F.col("d.cases")).alias("fewest"), F.col("d.at").alias("at"))).alias("peak"),
    )
    day = lambda at: F.date_add(F.lit(first), F.col(at))
    cases = -F.col("peak.fewest")
    return runs.select(
        "uid",
        "county",
        "state",
        day("start").alias("first_day"),
        day("end").alias("last_day"),
        (F.col("end") - F.col("start") + 1).alias("days"),
        day("peak.at").alias("peak_day"),
        cases.alias("peak_cases"),
        (cases / F.col("population") * 100000).alias("peak_per_100k"),
    )


def counties_near_outbreaks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, within_km: float = 100.0) -> DataFrame:
    """Counties without an outbreak on ``as_of`` that lie within ``within_km`` of one with an outbreak.

    Places become points on a unit sphere in a grid of cubes whose sides are as long as
    the distance searched, so whatever is near enough lies in the same or a
    neighbouring cube, at the poles and the date line too. Counties in outbreak are
    posted to all 27 cubes around them and meet the others by equal cubes.
    """
    day = as_date(as_of)
    counties, _ = weekly_cases(spark, data_dir, day)
    placed = counties.where("NOT (lat = 0 AND lon = 0)").withColumn("cases", F.element_at("weekly", -1))
    side = 2 * math.sin(min(within_km / EARTH_KM, math.pi) / 2) * (1 + 1e-9)
    point = {
        "x": F.cos(F.radians("lat")) * F.cos(F.radians("lon")),
        "y": F.cos(F.radians("lat")) * F.sin(F.radians("lon")),
        "z": F.sin(F.radians("lat")),
    }
    cubes = placed.select("uid", "county", "state", "lat", "lon", F.expr(IN_OUTBREAK).alias("hit"), *(F.floor(p / side).alias(c) for c, p in point.items()))
    around = "inline(transform(sequence(0, 26), i -> struct(x + i % 3 - 1 AS x, y + i div 3 % 3 - 1 AS y, z + i div 9 - 1 AS z)))"
    outbreaks = cubes.where("hit").selectExpr("uid AS near_uid", "lat AS near_lat", "lon AS near_lon", around)
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), 2)
    share = half("lat", "near_lat") + F.cos(F.radians("lat")) * F.cos(F.radians("near_lat")) * half("lon", "near_lon")
    pairs = cubes.where("NOT hit").join(outbreaks, ["x", "y", "z"])
    pairs = pairs.withColumn("km", 2 * EARTH_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))).where(F.col("km") <= within_km)
    near = pairs.groupBy("uid", "county", "state").agg(F.count(F.lit(1)).alias("outbreaks_near"), F.min(F.struct("km", "near_uid")).alias("n"))
    return near.select("uid", "county", "state", "outbreaks_near", F.col("n.near_uid").alias("nearest_uid"), F.col("n.km").alias("nearest_km"))
