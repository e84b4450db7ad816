"""Statistics over the county and state series: growth quantiles, log-linear
trend fits, clusters of growth profiles, and the shared rules called from SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.functions.sql import register_functions
from casecurve.functions.sqltext import comma, ident
from casecurve.operators.measures import period_growth, period_name, sum_by
from casecurve.operators.reshape import growth_matrix
from casecurve.schema import (
    COUNTRY,
    DEFAULT_AS_OF,
    DEFAULT_GROWTH_END,
    DEFAULT_GROWTH_START,
    PROVINCE,
    as_date,
    consecutive_pairs,
    day_column,
    month_starts,
    require_days,
)
from casecurve.sources.series import load_dataset, register_views


def county_growth_quantiles(
    spark: SparkSession,
    data_dir: str,
    start=DEFAULT_GROWTH_START,
    end=DEFAULT_GROWTH_END,
    accuracy: int = 10000,
) -> DataFrame:
    """Per period, the number of counties with a growth rate and approximate 5th,
    50th and 95th percentiles of those rates.

    Each task builds a quantile sketch per period and the sketches are merged,
    so no period's rates are ever gathered in one place. ``accuracy`` bounds
    the rank error by n / accuracy.
    """
    wide = load_dataset(spark, data_dir, "confirmed_US")
    months = month_starts(start, end)
    rates = period_growth(wide, ["uid"], days=months)
    q = F.percentile_approx("growth_pct", [0.05, 0.5, 0.95], accuracy)
    agg = rates.groupBy("period_start").agg(F.count("growth_pct").alias("counties"), q.alias("q"))
    return agg.select(
        "period_start",
        "counties",
        F.col("q")[0].alias("q05"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q95"),
    )


def usable_points_sql(days: list[dt.date]) -> str:
    """The row's day columns as points (x, t), x counting days from the first,
    without NULL and negative totals."""
    points = comma(
        f"struct(CAST({i} AS DOUBLE) AS x, CAST({ident(day_column(d))} AS DOUBLE) AS t)"
        for i, d in enumerate(days)
    )
    return f"filter(array({points}), p -> p.t IS NOT NULL AND p.t >= 0)"


def trend_fit_sql(points: str) -> str:
    """Struct of ordinary least squares sums over the points (x, y), where
    y = ln(1 + t) less its value at the first point: a flat series then sums to
    exactly 0, without rounding noise."""
    y = f"ln((1 + p.t) / (1 + {points}[0].t))"
    zero = "struct(0 AS n, 0.0D AS sx, 0.0D AS sy, 0.0D AS sxx, 0.0D AS sxy)"
    step = (
        f"(a, p) -> struct(a.n + 1 AS n, a.sx + p.x AS sx, a.sy + {y} AS sy, "
        f"a.sxx + p.x * p.x AS sxx, a.sxy + p.x * {y} AS sxy)"
    )
    return f"aggregate({points}, {zero}, {step})"


def state_trend_fit(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    window_days: int = 28,
) -> DataFrame:
    """Per state, ``y = intercept + slope * x`` fitted by least squares to
    ``y = ln(1 + total)`` over the ``window_days`` days ending at ``as_of``
    (x = days since the window's first day), and the doubling time ln 2 / slope.

    The state totals of the window are one wide aggregation; the fit is then
    computed inside each state's row.
    """
    last = as_date(as_of)
    days = [last - dt.timedelta(days=window_days - 1 - i) for i in range(window_days)]
    totals = sum_by(load_dataset(spark, data_dir, "confirmed_US"), [PROVINCE], days)
    sums = totals.sparkSession.sql(
        f"SELECT state, {trend_fit_sql('points')} AS s, ln(1 + get(points, 0).t) AS first_y "
        f"FROM (SELECT {ident(PROVINCE)} AS state, {usable_points_sql(days)} AS points FROM {{t}})",
        t=totals,
    )
    n = F.col("s.n")
    sx, sy, sxx, sxy = F.col("s.sx"), F.col("s.sy"), F.col("s.sxx"), F.col("s.sxy")
    slope = F.when(n >= 2, (n * sxy - sx * sy) / (n * sxx - sx * sx))
    intercept = F.when(n >= 2, (sy - slope * sx) / n + F.col("first_y"))
    fitted = sums.select("state", n.cast("int").alias("days_used"), slope.alias("slope"), intercept.alias("intercept"))
    doubling = F.when(F.col("slope") > 0, F.lit(0.6931471805599453) / F.col("slope"))
    return fitted.withColumn("doubling_days", doubling)


def growth_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    start=DEFAULT_GROWTH_START,
    end=DEFAULT_GROWTH_END,
    max_iter: int = 100,
    tol: float = 1e-6,
    seed: int = 7,
) -> DataFrame:
    """Group counties into ``k`` clusters of similar month-over-month growth.

    A county's profile is its growth in each period, scaled as
    ``asinh(growth_pct / 100)`` so that a few explosive rates from tiny bases do
    not dominate; a period without a rate counts as no growth. k-means (Spark
    MLlib, distributed) iterates until the centres move less than ``tol``; where
    ``max_iter`` passes are too few for that, it starts again with twice as many. Rows: uid, county, state, cluster, periods
    (number of periods with a rate).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    months = month_starts(start, end)
    wide = load_dataset(spark, data_dir, "confirmed_US")
    matrix = growth_matrix(wide, ["uid", "admin2", PROVINCE], days=months)
    labels = [period_name(a, b) for a, b in consecutive_pairs(months)]
    scaled = matrix.select(
        "uid",
        F.col("admin2").alias("county"),
        F.col(PROVINCE).alias("state"),
        sum(F.col(c).isNotNull().cast("int") for c in labels).alias("periods"),
        *[F.asinh(F.coalesce(F.col(c), F.lit(0.0)) / F.lit(100.0)).alias(c) for c in labels],
    )
    features = VectorAssembler(inputCols=labels, outputCol="features").transform(scaled)
    # k-means passes over its input once per iteration: materialise the profiles
    # once (in the shared checkpoint folder) instead of rescanning the series.
    features = features.checkpoint(eager=True)
    while True:
        model = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="features").fit(features)
        if model.summary.numIter < max_iter:
            break
        max_iter *= 2
    clustered = model.transform(features)
    return clustered.select("uid", "county", "state", F.col("prediction").cast("int").alias("cluster"), "periods")


def registered_functions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Register ``growthPercentage`` and ``ratio`` and use them from SQL: per
    country named alike in the confirmed and deaths series, growth of confirmed
    over the 30 days before ``as_of`` and the deaths/confirmed ratio text."""
    register_functions(spark)
    day = as_date(as_of)
    prior = day - dt.timedelta(days=30)
    views = {f"{name}_series": load_dataset(spark, data_dir, name) for name in ("confirmed", "deaths")}
    require_days(views["confirmed_series"], [prior, day], "the confirmed series")
    require_days(views["deaths_series"], [day], "the deaths series")
    register_views(views)
    now, before = ident(day_column(day)), ident(day_column(prior))
    c = ident(COUNTRY)
    return spark.sql(
        f"""
        WITH c AS (SELECT {c} AS country, sum({before}) AS before, sum({now}) AS confirmed
                   FROM confirmed_series GROUP BY {c}),
             d AS (SELECT {c} AS country, sum({now}) AS deaths FROM deaths_series GROUP BY {c})
        SELECT c.country, c.before, c.confirmed, d.deaths,
               growthPercentage(c.before, c.confirmed) AS growth_pct,
               ratio(d.deaths, c.confirmed) AS `deaths/confirmed`
        FROM c JOIN d ON c.country = d.country
        """
    )
