"""Surge alerts kept up to date while daily reports stream in, late and out of order.

Each micro-batch is merged into the current-report table. Then the alerts of the
regions it touched are found again from all their reports, so a late report or a
revision can start, extend, join, split or withdraw an alert. A region's alerts are
one row of the alert table, and its newest version replaces the older ones whole.

A micro-batch repeated after a failure finds the same alerts and appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from casecurve.operators import tables
from casecurve.operators.alerts import surge_alerts
from casecurve.operators.observations import usable
from casecurve.plans.observations import compact_current_reports, read_current_reports, reports_path
from casecurve.schema import REGION_KEYS
from casecurve.session import output_path
from casecurve.streaming.reports import COMPACT_EVERY, checkpoint_path, merge_report_batch, report_stream, run_stream

ALERT = StructType(
    [
        StructField("first_day", DateType()),
        StructField("last_day", DateType()),
        StructField("surge_days", IntegerType()),
        StructField("peak_rise", DoubleType()),
    ]
)
ALERT_SCHEMA = StructType(
    [
        StructField("province_state", StringType()),
        StructField("country_region", StringType()),
        StructField("version", LongType()),
        StructField("alerts", ArrayType(ALERT)),
    ]
)


def _same_region(a: DataFrame, b: DataFrame):
    province, country = (a[c].eqNullSafe(b[c]) for c in REGION_KEYS)
    return province & country


def refresh_alerts(touched: DataFrame, reports: DataFrame, path: str, batch_id: str | None = None) -> bool:
    """Find the alerts of the ``touched`` regions again and append those that changed.

    A region that has no alert any more gets an empty list. Returns whether anything changed.
    """
    spark = touched.sparkSession
    theirs = reports.join(touched, _same_region(reports, touched), "left_semi")
    found = surge_alerts(theirs).groupBy(*REGION_KEYS).agg(
        F.array_sort(F.collect_list(F.struct(*ALERT.fieldNames()))).alias("alerts")
    )
    none = F.array().cast(ALERT_SCHEMA["alerts"].dataType)
    now = touched.join(found, _same_region(touched, found), "left").select(*(touched[c] for c in REGION_KEYS), F.coalesce("alerts", none).alias("alerts"))
    old = tables.current(spark, path, ALERT_SCHEMA, REGION_KEYS, ["version"]).withColumnRenamed("alerts", "before")
    changed = now.join(old, _same_region(now, old), "left").where(~F.col("alerts").eqNullSafe(F.coalesce("before", none)))
    version = F.lit(tables.next_version(spark, path, ALERT_SCHEMA)).cast("long").alias("version")
    return tables.append_if_any(changed.select(*(now[c] for c in REGION_KEYS), version, "alerts"), path, batch_id)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alert table: one row per alert."""
    return tables.current(spark, path, ALERT_SCHEMA, REGION_KEYS, ["version"]).select(*REGION_KEYS, F.inline("alerts"))


def outbreak_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> DataFrame:
    """Stream the feed, keep an alert for every region whose cases surge, and return all alerts.

    ``out_dir`` (default: the session's shared folder, one per source) holds the
    current reports, the alerts and the stream's checkpoint; running again resumes
    where the last run stopped.
    """
    base = out_dir or output_path(spark, "outbreak_alerts", data_dir)
    table, quarantine, alerts = f"{base}/table", f"{base}/quarantine", f"{base}/alerts"

    def handle(batch: DataFrame, epoch: int) -> None:
        if merge_report_batch(batch, epoch, table, quarantine):
            refresh_alerts(usable(batch).select(*REGION_KEYS).distinct(), read_current_reports(spark, table), alerts, f"e{epoch}")
        if compact_every and (epoch + 1) % compact_every == 0:
            compact_current_reports(spark, table)
            tables.compact(spark, alerts, ALERT_SCHEMA, REGION_KEYS, ["version"])

    source = reports_path(data_dir)
    run_stream(report_stream(spark, source, files_per_batch), checkpoint_path(spark, base, source), handle)
    return read_alerts(spark, alerts)
