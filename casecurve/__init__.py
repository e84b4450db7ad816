"""casecurve: cumulative time series by region on Spark.

Load wide series (one running-total column per day) and a daily report feed,
rank regions by their totals, measure month-over-month growth and its extremes,
join measures into ratios, check series quality and keep current-report tables
up to date from batches or streams. Every job is a DataFrame plan built from
Spark built-ins; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
