"""The daily report feed: one row per report of a region's running totals on one day.

The feed is read with a declared schema (no inference pass). Its day arrives as
text; ``load_observations`` turns it into a date under the strict ``MM/dd/yyyy``
rule and keeps every row, readable or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from casecurve.functions.scalar import strict_day

# Declared schema of the feed, in file order.
REPORT_SCHEMA = StructType(
    [
        StructField("sno", LongType()),
        StructField("observation_date", StringType()),
        StructField("province_state", StringType()),
        StructField("country_region", StringType()),
        StructField("last_update", StringType()),
        StructField("confirmed", DoubleType()),
        StructField("deaths", DoubleType()),
        StructField("recovered", DoubleType()),
    ]
)

REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

#: Options that give back every value of a CSV file with a header: a quote inside a field is
#: doubled, fields may hold line breaks, and empty ones are NULL. Line breaks keep Spark from
#: splitting a file, so large feeds should come as several files.
CSV_OPTIONS = {"header": True, "nullValue": "", "escape": '"', "multiLine": True}


def read_reports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw feed with the declared schema; the day stays text.

    CSV files are bound by position, so the raw headers (``SNo``,
    ``ObservationDate``, ``Province/State`` ...) need no renaming; empty fields
    are NULL and unparsable numbers become NULL.
    """
    if fmt == "parquet":
        return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS)
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS).schema(REPORT_SCHEMA).csv(path)
    raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'csv'")


def load_observations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The feed with ``observation_date`` as a date.

    Text that is not exactly ``MM/dd/yyyy`` naming a real day becomes NULL. No
    row is dropped and no name is trimmed or re-cased.
    """
    raw = read_reports(spark, path, fmt)
    return raw.withColumn("observation_date", strict_day("observation_date"))
