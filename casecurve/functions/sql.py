"""The shared rules as SQL functions, for users who write reports in SQL.

``growthPercentage(first, second)`` and ``ratio(numerator, denominator)`` are
registered as SQL temporary functions whose bodies are plain SQL expressions, so
they run inside generated code like any built-in and never start a Python
worker. Spark does not accept them directly in ORDER BY; select the call under
an alias and sort by the alias.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from casecurve.functions.sqltext import growth_pct_sql, ratio_text_sql


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) ``growthPercentage`` and ``ratio`` in the session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION growthPercentage(first DOUBLE, second DOUBLE) "
        f"RETURNS DOUBLE RETURN {growth_pct_sql('first', 'second')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION ratio(numerator DOUBLE, denominator DOUBLE) "
        f"RETURNS STRING RETURN {ratio_text_sql('numerator', 'denominator')}"
    )
    return ["growthPercentage", "ratio"]
