"""Wide series: one row per region, one running-total column per day.

Parquet tables are read as they are. CSV files in the raw layout (headers such as
``Province/State``, ``Country/Region``, ``Long_`` and days as ``M/d/yy``) are
renamed on read to the library's names (see ``casecurve.schema``), so every
operator works on either source.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from casecurve.functions.sqltext import ident
from casecurve.schema import day_column, day_columns, parse_day_column
from casecurve.sources.reports import CSV_OPTIONS, read_reports

# Names the reports use for the six wide series, and the table each is stored as.
DATASET_TABLES = {
    "confirmed": "confirmed_global",
    "confirmed_US": "confirmed_us",
    "deaths": "deaths_global",
    "deaths_US": "deaths_us",
    "recovered": "recovered_global",
    "recovered_edit": "recovered_global_edit",
}

# File names of the same series in the raw CSV layout.
DATASET_CSV_FILES = {
    "confirmed": "time_series_covid_19_confirmed.csv",
    "confirmed_US": "time_series_covid_19_confirmed_US.csv",
    "deaths": "time_series_covid_19_deaths.csv",
    "deaths_US": "time_series_covid_19_deaths_US.csv",
    "recovered": "time_series_covid_19_recovered.csv",
    "recovered_edit": "time_series_covid_19_recovered_edit.csv",
}

# Raw CSV key headers and the names they take here.
CSV_KEY_NAMES = {
    "Province/State": "province_state",
    "Country/Region": "country_region",
    "Province_State": "province_state",
    "Country_Region": "country_region",
    "Lat": "lat",
    "Long": "lon",
    "Long_": "lon",
    "UID": "uid",
    "Admin2": "admin2",
    "FIPS": "fips",
    "Combined_Key": "combined_key",
    "Population": "population",
}

# Types of the keys that are numbers; CSV files hold them as text.
KEY_TYPES = {"uid": "BIGINT", "code3": "BIGINT", "population": "BIGINT", "fips": "DOUBLE", "lat": "DOUBLE", "lon": "DOUBLE"}

# The feed of daily reports: its table and its raw CSV file.
REPORTS_DATASET = "covidData"
REPORTS_TABLE, REPORTS_CSV_FILE = "daily_reports", "covid_19_data.csv"

_SHORT_DAY = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{2})$")


def csv_day_name(header: str) -> str | None:
    """``5/2/21`` -> ``d2021_05_02``; None for any other header.

    Two-digit years are read as 20yy, the only century the series cover.
    """
    m = _SHORT_DAY.match(header)
    if not m:
        return None
    try:
        day = dt.date(2000 + int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None
    return day_column(day)


def normalize_wide(df: DataFrame) -> DataFrame:
    """Rename raw headers to library names and give days and numeric keys their types.

    Text is converted with ``try_cast``, so cells that hold no number become NULL
    instead of failing the job. Whole counts may be written as decimals: ``12.0``
    is 12. A table already in the library's layout is returned untouched.
    """
    renames, casts = {}, {}
    for field in df.schema.fields:
        name = CSV_KEY_NAMES.get(field.name) or csv_day_name(field.name) or field.name
        if name != field.name:
            renames[field.name] = name
        if parse_day_column(name) is not None:
            if isinstance(field.dataType, StringType):
                whole = f"try_cast({ident(name)} AS BIGINT)"
                casts[name] = F.expr(f"coalesce({whole}, try_cast(try_cast({ident(name)} AS DOUBLE) AS BIGINT))")
            elif isinstance(field.dataType, IntegralType) and field.dataType.typeName() != "long":
                casts[name] = F.col(ident(name)).cast("bigint")
        elif name in KEY_TYPES and isinstance(field.dataType, StringType):
            casts[name] = F.expr(f"try_cast({ident(name)} AS {KEY_TYPES[name]})")
    if renames:
        df = df.withColumnsRenamed(renames)
    if casts:
        df = df.withColumns(casts)
    return df


def read_wide_series(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read one wide series from ``path``.

    ``fmt`` is ``parquet`` (default) or ``csv``. A CSV file is read with a header
    and empty fields as NULL. Without ``schema`` its columns come from the header
    and are converted as they are read, so no pass is spent on finding types.
    """
    if fmt == "parquet":
        return normalize_wide(spark.read.parquet(path))
    if fmt == "csv":
        reader = spark.read.options(**CSV_OPTIONS)
        reader = reader.schema(schema) if schema is not None else reader
        return normalize_wide(reader.csv(path))
    raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'csv'")


def dataset_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of dataset ``name`` under ``base`` (any Hadoop-compatible URI)."""
    names = DATASET_TABLES | {REPORTS_DATASET: REPORTS_TABLE}
    if name not in names:
        raise KeyError(f"unknown dataset {name!r}; known: {', '.join(names)}")
    base = base.rstrip("/")
    if fmt == "csv":
        return f"{base}/{(DATASET_CSV_FILES | {REPORTS_DATASET: REPORTS_CSV_FILE})[name]}"
    return f"{base}/{names[name]}.parquet"


def load_dataset(spark: SparkSession, base: str, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read dataset ``name`` (``confirmed``, ``deaths_US``, ..., or ``covidData``, the
    daily reports as they came) under ``base``; ``schema`` is for wide CSV files.

    Beyond a file's header or footer nothing is read until an action runs, so
    loading a dataset that no report uses costs nothing.
    """
    path = dataset_path(base, name, fmt)
    return read_reports(spark, path, fmt) if name == REPORTS_DATASET else read_wide_series(spark, path, fmt, schema)


def register_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Expose each DataFrame to SQL under its name, replacing any older view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def series_catalog(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Load the six wide series, expose each to SQL under its dataset name, and
    list each with its row count and day range.

    Row counts come from one aggregate per table (Parquet answers them from
    footers); the day range comes from the schema.
    """
    tables = {name: load_dataset(spark, base, name, fmt) for name in DATASET_TABLES}
    register_views(tables)
    parts = []
    for name, df in tables.items():
        days = day_columns(df)
        first = days[0][1] if days else None
        last = days[-1][1] if days else None
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("dataset"),
                F.col("rows"),
                F.lit(len(days)).cast("int").alias("day_columns"),
                F.lit(first).cast("date").alias("first_day"),
                F.lit(last).cast("date").alias("last_day"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
