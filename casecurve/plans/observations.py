"""Jobs over the daily report feed: loading, quarantine, the current report per
region and day (kept as an upserted table), country totals, the ranking of the
current reports, their check against the global series, and reporting counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.functions.scalar import strict_day
from casecurve.operators import observations as rules
from casecurve.operators import tables
from casecurve.operators.measures import to_long
from casecurve.operators.ranking import top_ranked
from casecurve.schema import DEFAULT_AS_OF, as_date
from casecurve.session import output_path
from casecurve.sources import reports as feed
from casecurve.sources.series import REPORTS_DATASET, dataset_path, load_dataset


def reports_path(data_dir: str, fmt: str = "parquet") -> str:
    return dataset_path(data_dir, REPORTS_DATASET, fmt)


def load_observations(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every report with its declared types and ``observation_date`` as a date
    (NULL unless the text is exactly ``MM/dd/yyyy`` and a real day)."""
    return feed.load_observations(spark, reports_path(data_dir, fmt), fmt)


def write_quarantine(quarantined: DataFrame, path: str, source: str) -> DataFrame:
    """Write the set-aside reports of one input to the quarantine table at
    ``path`` and return them as written. The batch is named after the input's
    fingerprint, so a rerun over unchanged files writes nothing new."""
    spark = quarantined.sparkSession
    batch = f"src{tables.source_fingerprint(spark, source)}"
    return spark.read.parquet(tables.append_batch_once(quarantined, path, batch))


def observations_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reports a report job cannot use, with the reason, written to a quarantine
    table (under ``out_dir``, by default the session's shared folder)."""
    source = reports_path(data_dir)
    raw = feed.read_reports(spark, source)
    path = out_dir or output_path(spark, "quarantine", data_dir)
    return write_quarantine(rules.quarantine_reasons(raw), path, source)


def upsert_current_reports(raw: DataFrame, table_path: str, batch_id: str | None = None) -> list:
    """Merge a batch of raw reports into the current-report table at ``table_path``
    and return the days the batch touched.

    Reports without a readable day are not merged (quarantine them with
    ``quarantine_reasons``). Merging the same reports again changes nothing.
    Only the table's rows for the batch's days are read back for the comparison;
    the list of days is bounded by the calendar.
    """
    usable = rules.usable(raw)
    days = [r["day"] for r in usable.select("day").distinct().collect()]
    if days:
        tables.upsert(
            usable,
            table_path,
            rules.CURRENT_SCHEMA,
            rules.REPORT_KEY,
            rules.REPORT_ORDER,
            batch_id=batch_id,
            sorted_by=["day"],
            within=F.col("day").isin(days),
        )
    return days


def read_current_reports(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-report table: one row per day and region."""
    cur = tables.current(spark, table_path, rules.CURRENT_SCHEMA, rules.REPORT_KEY, rules.REPORT_ORDER)
    return cur.select(*rules.CURRENT_COLUMNS)


def compact_current_reports(spark: SparkSession, table_path: str) -> str:
    """Fold the current-report table's batches into one base batch, so reads stop
    growing with the number of merges (see ``tables.compact``)."""
    return tables.compact(
        spark, table_path, rules.CURRENT_SCHEMA, rules.REPORT_KEY, rules.REPORT_ORDER, ["day"]
    )


def observations_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the feed into the current-report table and return the table.

    Reports whose day cannot be read go to the quarantine table instead. The
    table lives under ``out_dir`` (default: the session's shared folder, one
    table per source folder), so a rerun on the same feed leaves it unchanged.
    """
    source = reports_path(data_dir)
    raw = feed.read_reports(spark, source)
    base = out_dir or output_path(spark, "current_reports", data_dir)
    table = f"{base}/table"
    upsert_current_reports(raw, table)
    bad_days = rules.quarantine_reasons(raw).where(F.col("reason") == "bad_date")
    write_quarantine(bad_days, f"{base}/quarantine", source)
    return read_current_reports(spark, table)


def current_reports(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The current report per day and region, computed from the feed directly."""
    return rules.current_reports(feed.read_reports(spark, reports_path(data_dir, fmt), fmt))


def observations_country_daily(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Per day and country, totals over the current reports of its regions."""
    daily = rules.country_daily(current_reports(spark, data_dir, fmt))
    return daily.select("day", "country", "regions", "confirmed", "deaths", "recovered")


def most_confirmed_reports(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, limit: int | None = 20, fmt: str = "parquet"
) -> DataFrame:
    """Countries with the most confirmed cases on ``as_of`` by the current reports."""
    day = as_date(as_of)
    # A readable day is written in one way only, so the scan can filter the text itself.
    raw = feed.read_reports(spark, reports_path(data_dir, fmt), fmt).where(F.col("observation_date") == f"{day:%m/%d/%Y}")
    cur = rules.current_reports(raw).where(F.col("day") == F.lit(day))
    daily = rules.country_daily(cur)
    order = [F.col("confirmed").desc_nulls_last(), F.col("country").asc_nulls_last()]
    return top_ranked(daily, order, limit).select("rank", "country", "confirmed")


def observations_series_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current report's confirmed count against the global confirmed series
    cell of the same region and day.

    ``status`` is ``no_series`` when no series row has the region, ``equal``
    when the numbers agree (or both are NULL) and ``differ`` otherwise. Repeated
    series rows count once.
    """
    cur = current_reports(spark, data_dir).select(
        "day", "province_state", "country_region", F.col("confirmed").alias("reported")
    )
    series_rows = load_dataset(spark, data_dir, "confirmed").dropDuplicates().drop("lat", "lon")
    cells = to_long(series_rows, ["province_state", "country_region"], value="series")
    regions = series_rows.select("province_state", "country_region").distinct()

    regions = regions.withColumn("known", F.lit(True))
    # Both sides grow with the data, and Spark sizes an unpivot by its input
    # rather than by the rows it emits, so a broadcast could be chosen on an
    # estimate far below the real size; keep this join a sort-merge join.
    cells = cells.hint("merge")
    r, c, g = cur.alias("r"), cells.alias("c"), regions.alias("g")
    same_region = F.col("r.province_state").eqNullSafe(F.col("c.province_state")) & F.col(
        "r.country_region"
    ).eqNullSafe(F.col("c.country_region"))
    with_cell = r.join(c, same_region & (F.col("r.day") == F.col("c.day")), "left").select(
        "r.*", F.col("c.series"), F.col("c.day").isNotNull().alias("has_cell")
    )
    w = with_cell.alias("w")
    same_known = F.col("w.province_state").eqNullSafe(F.col("g.province_state")) & F.col(
        "w.country_region"
    ).eqNullSafe(F.col("g.country_region"))
    flagged = w.join(g, same_known, "left").select("w.*", F.col("g.known"))
    has_region = F.col("has_cell") | F.col("known").isNotNull()
    status = (
        F.when(~has_region, F.lit("no_series"))
        .when(
            (F.col("reported").isNull() & F.col("series").isNull())
            | (F.col("reported") == F.col("series").cast("double")),
            F.lit("equal"),
        )
        .otherwise(F.lit("differ"))
    )
    return flagged.select(
        "day", "province_state", "country_region", "reported", "series", status.alias("status")
    )


def reporting_regions_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per day, the approximate number of distinct regions that sent a report
    (revisions and repeats included). A HyperLogLog sketch per day, merged
    across partitions; ``rsd`` is its relative standard deviation."""
    raw = feed.read_reports(spark, reports_path(data_dir))
    dated = raw.select(
        strict_day("observation_date").alias("day"),
        # The sketch hashes NULL fields away, so the flags tell which name is missing.
        F.struct("province_state", "country_region", F.isnull("province_state"), F.isnull("country_region")).alias("region"),
    ).where(F.col("day").isNotNull())
    return dated.groupBy("day").agg(F.approx_count_distinct("region", rsd).alias("regions"))
