"""The weekly situation report, the directory of regions and what was known when."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from casecurve.functions.scalar import growth_pct
from casecurve.operators import tables
from casecurve.operators.observations import usable
from casecurve.operators.repair import calendar_totals
from casecurve.schema import COUNTRY, DEFAULT_MONTHS_FROM, DEFAULT_MONTHS_TO, PROVINCE, as_date
from casecurve.session import output_path
from casecurve.sources.reports import read_reports
from casecurve.sources.series import REPORTS_DATASET, dataset_path, load_dataset


def _week_totals(wide: DataFrame, name: str, other: str) -> DataFrame:
    """Running totals at the ends of weeks as ``name``, by country without regard to case and outer spaces."""
    rows, first = calendar_totals(wide.dropDuplicates(), {"country": f"upper(trim({COUNTRY}))"})
    saturday = (5 - first.weekday()) % 7
    weeks = F.expr(f"filter(transform(totals, (total, at) -> struct(at, total)), x -> x.at % 7 = {saturday})")
    cells = rows.select("country", F.inline(weeks))
    end = F.date_add(F.lit(first), F.col("at")).alias("week_end")
    return cells.select("country", end, F.col("total").alias(name), F.lit(None).cast("long").alias(other))


def weekly_situation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases and deaths per week (ending on Saturday), by country and for the world.

    Both series are added up in one pass over two grouping sets, and the weeks of one
    country or the world are then compared with the week before.
    """
    cases = _week_totals(load_dataset(spark, data_dir, "confirmed"), "cases", "deaths")
    deaths = _week_totals(load_dataset(spark, data_dir, "deaths"), "deaths", "cases")
    sets = [[F.col("week_end"), F.col("country")], [F.col("week_end")]]
    totals = cases.unionByName(deaths).groupingSets(sets, "week_end", "country").agg(
        F.grouping("country").alias("whole"), F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")
    )
    weeks = Window.partitionBy("whole", "country").orderBy("week_end")
    new = lambda c: F.col(c) - F.coalesce(F.lag(c).over(weeks), F.lit(0))
    report = totals.withColumns({"new_cases": new("cases"), "new_deaths": new("deaths")})
    change = growth_pct(F.lag("new_cases").over(weeks), "new_cases")
    scope = F.when(F.col("whole") == 1, "world").otherwise("country").alias("scope")
    return report.select(scope, "country", "week_end", "cases", "new_cases", "deaths", "new_deaths", change.alias("change_pct"))


#: The feeds that name regions, as (name in the directory, dataset).
REGION_FEEDS = (
    ("reports", REPORTS_DATASET),
    ("confirmed", "confirmed"),
    ("deaths", "deaths"),
    ("recovered", "recovered"),
    ("recovered_edit", "recovered_edit"),
)


@F.pandas_udf(StringType())
def compose(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def composed(names: DataFrame, columns: list[str]) -> DataFrame:
    """Add each name with composed accents (Unicode NFC), no outer spaces and in upper case, as ``<column>_key``.

    Spark has no function for the composition, so this runs in Python; pass distinct names.
    """
    return names.select("*", *(F.upper(F.trim(compose(c))).alias(f"{c}_key") for c in columns))


def region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spelling of a region in any feed: the spelling to use, and which feeds have it.

    Two spellings name the same region if they differ only in how accents are
    encoded, in outer spaces or in case. The one in most rows is used; ties go to the
    smaller country, then the smaller province.
    """
    pair = [PROVINCE, COUNTRY]
    feeds = None
    for name, dataset in REGION_FEEDS:
        rows = load_dataset(spark, data_dir, dataset).select(*pair, *(F.lit(name == n).alias(f"in_{n}") for n, _ in REGION_FEEDS))
        feeds = rows if feeds is None else feeds.union(rows)
    flags = [f"in_{n}" for n, _ in REGION_FEEDS]
    spellings = feeds.groupBy(*pair).agg(F.count(F.lit(1)).alias("rows"), *(F.bool_or(f).alias(f) for f in flags))
    region = Window.partitionBy(f"{PROVINCE}_key", f"{COUNTRY}_key").orderBy(F.col("rows").desc(), COUNTRY, PROVINCE)
    chosen = [F.first(c).over(region).alias(a) for c, a in ((PROVINCE, "province"), (COUNTRY, "country"))]
    return composed(spellings, pair).select(*pair, *chosen, "rows", *flags)


def region_directory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per region of all feeds, with its usual spelling and the feeds that have it.

    Writes the table that leads from each stored spelling to the usual one under
    ``out_dir`` (default: the session's shared folder), once for each state of the files.
    """
    base = out_dir or output_path(spark, "region_spellings", data_dir)
    run = "src" + tables.source_fingerprint(spark, *(dataset_path(data_dir, d) for _, d in REGION_FEEDS))
    spellings = spark.read.parquet(tables.append_batch_once(region_spellings(spark, data_dir), base, run))
    return spellings.groupBy("province", "country").agg(
        F.count(F.lit(1)).alias("spellings"), *(F.bool_or(f"in_{n}").alias(f"in_{n}") for n, _ in REGION_FEEDS)
    )


def country_totals_as_known(spark: SparkSession, data_dir: str, start=DEFAULT_MONTHS_FROM, end=DEFAULT_MONTHS_TO) -> DataFrame:
    """Each country's totals at every month start, from the reports made by then and from those known now.

    A region counts with its latest report of a day before the month start. Reports are
    first reduced to the best one per region and month in which they became usable; only
    these are then carried on to the later month starts.
    """
    region = [PROVINCE, COUNTRY]
    order = ["day", "last_update", "sno"]
    reports = usable(read_reports(spark, dataset_path(data_dir, REPORTS_DATASET))).drop("recovered")
    # A report is usable from the month start behind its day and, for what was known then, its stamp.
    both = reports.withColumn("then", F.explode(F.array(F.lit(True), F.lit(False))))
    known = F.when(F.col("then"), F.greatest("day", F.col("last_update").cast("date"))).otherwise(F.col("day"))
    posted = both.withColumn("cutoff", F.greatest(F.add_months(F.trunc(known, "month"), 1), F.lit(as_date(start))))
    first = tables.winners(posted.where(F.col("cutoff") <= F.lit(as_date(end))), [*region, "then", "cutoff"], order)
    later = F.explode(F.sequence("cutoff", F.lit(as_date(end)), F.expr("INTERVAL 1 MONTH")))
    carried = first.withColumn("cutoff", later)
    best = tables.winners(carried, [*region, "then", "cutoff"], order)
    of = lambda c, then: F.sum(F.when(F.col("then") == then, F.col(c)))
    totals = best.groupBy("cutoff", F.col(COUNTRY).alias("country")).agg(
        F.count_if("then").alias("regions"),
        of("confirmed", True).alias("confirmed"),
        of("deaths", True).alias("deaths"),
        of("confirmed", False).alias("confirmed_now"),
        of("deaths", False).alias("deaths_now"),
    )
    return totals.where("regions > 0")
