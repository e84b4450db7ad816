"""Every version of a region's report of a day, with the time for which it held.

Reports of the same day and region are versions of one another, ordered by their
stamp (unreadable stamps first) and serial number. A version holds from its own
stamp until that of the next one.

The table keeps one current row per report. A late version changes its neighbours:
later ones move up by a number, and the one before it ends sooner. Their rows are
appended again with the larger number of ``known`` versions, which makes them win
over the older rows. The number only grows with the reports known, so neither a
repeated batch nor a restart changes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from casecurve.operators import tables
from casecurve.operators.observations import REPORT_KEY, usable

HISTORY_SCHEMA = StructType(
    [
        StructField("sno", LongType()),
        StructField("day", DateType()),
        StructField("province_state", StringType()),
        StructField("country_region", StringType()),
        StructField("version", IntegerType()),
        StructField("valid_from", TimestampNTZType()),
        StructField("valid_to", TimestampNTZType()),
        StructField("confirmed", DoubleType()),
        StructField("confirmed_change", DoubleType()),
        StructField("known", IntegerType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields if f.name != "known"]


def intervals(reports: DataFrame) -> DataFrame:
    """Number the versions of each day and region and set their times.

    ``reports`` holds ``sno``, the report key, ``valid_from`` and ``confirmed``, and
    each serial number once. ``confirmed_change`` is NULL for a first version and where
    either number is missing.
    """
    whole = Window.partitionBy(*REPORT_KEY)
    ordered = whole.orderBy(F.col("valid_from").asc_nulls_first(), "sno")
    return reports.select(
        "sno",
        *REPORT_KEY,
        F.row_number().over(ordered).alias("version"),
        "valid_from",
        F.lead("valid_from").over(ordered).alias("valid_to"),
        "confirmed",
        (F.col("confirmed") - F.lag("confirmed").over(ordered)).alias("confirmed_change"),
        F.count(F.lit(1)).over(whole).cast("int").alias("known"),
    )


def report_history(raw: DataFrame) -> DataFrame:
    """The history of a whole feed at once; copies (equal serial numbers) count once."""
    reports = usable(raw).withColumnRenamed("last_update", "valid_from")
    single = reports.select("sno", *REPORT_KEY, "valid_from", "confirmed").dropDuplicates(["sno"])
    return intervals(single).select(*HISTORY_COLUMNS)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table: one row per report."""
    return _known(spark, path).select(*HISTORY_COLUMNS)


def _known(spark: SparkSession, path: str, days: list | None = None) -> DataFrame:
    rows = tables.read_rows(spark, path, HISTORY_SCHEMA)
    rows = rows if days is None else rows.where(F.col("day").isin(days))
    return tables.winners(rows, ["sno"], ["known"])


def merge_history(raw: DataFrame, path: str, batch_id: str | None = None) -> bool:
    """Merge a batch of raw reports into the history table at ``path``.

    Only the days of the batch are read back, and only rows that are new or changed
    are appended. Returns whether there were any.
    """
    spark = raw.sparkSession
    reports = usable(raw).withColumnRenamed("last_update", "valid_from")
    days = [r.day for r in reports.select("day").distinct().collect()]
    if not days:
        return False
    before = _known(spark, path, days)
    columns = ["sno", *REPORT_KEY, "valid_from", "confirmed"]
    now = intervals(before.select(*columns).union(reports.select(*columns)).dropDuplicates(["sno"]))
    # Spark may not use the columns of ``before`` twice in one join without new names.
    old = before.select(F.col("sno").alias("old_sno"), F.struct("version", "valid_to", "confirmed_change").alias("old"))
    joined = now.join(old, F.col("sno") == F.col("old_sno"), "left")
    same = F.struct("version", "valid_to", "confirmed_change").eqNullSafe(F.col("old"))
    changed = joined.where(~same).select(*HISTORY_SCHEMA.fieldNames())
    return tables.append_if_any(changed, path, batch_id, ["day"])


def compact_history(spark: SparkSession, path: str) -> str:
    """Fold the history table's batches into one (see ``tables.compact``)."""
    return tables.compact(spark, path, HISTORY_SCHEMA, ["sno"], ["known"], ["day"])


def as_known(history: DataFrame, moment) -> DataFrame:
    """The version of each day and region that held at ``moment``, a time without zone.

    Unreadable stamps count as older than any time. A day and region whose first report came later is left out.
    """
    at = F.lit(moment).cast("timestamp_ntz")
    known = history.where(F.col("valid_from").isNull() | (F.col("valid_from") <= at))
    return tables.winners(known, REPORT_KEY, ["version"])
