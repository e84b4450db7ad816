"""Quality jobs over the global wide series: where running totals fall, how many
copies, NULL cells and falls each region has (with unusable regions set aside),
and what the hand-edited recovered series changed.

Exact copies are collapsed by aggregations that first merge copies within each
partition, so a row repeated very many times never reaches one task in bulk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.functions.sqltext import ident, str_lit
from casecurve.operators import tables
from casecurve.operators.measures import highest_by, tasks_for, to_long
from casecurve.operators.quality import changed_cells_sql, falls_sql, null_cells_sql
from casecurve.operators.repair import repair
from casecurve.schema import COUNTRY, PROVINCE, day_columns
from casecurve.session import output_path
from casecurve.sources.series import dataset_path, load_dataset

# The global series checked, as (table name, dataset name).
GLOBAL_SERIES = (
    ("confirmed_global", "confirmed"),
    ("deaths_global", "deaths"),
    ("recovered_global", "recovered"),
    ("recovered_global_edit", "recovered_edit"),
)


def decreases(wide: DataFrame, table: str) -> DataFrame:
    """Every fall of a row's running total from one calendar day to the next.

    Rows without a fall are dropped first, then identical rows are collapsed,
    then each remaining row yields one output row per fall.
    """
    falls = falls_sql(day_columns(wide))
    falling = wide.where(F.expr(f"size({falls}) > 0")).dropDuplicates()
    return falling.sparkSession.sql(
        f"SELECT {str_lit(table)} AS `table`, {ident(PROVINCE)} AS province, {ident(COUNTRY)} AS country, "
        f"f.day, f.previous, f.value, f.previous - f.value AS `drop` "
        f"FROM {{t}} LATERAL VIEW inline({falls}) f",
        t=falling,
    )


def series_decreases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Falls of running totals in the four global series, one row per fall."""
    parts = [decreases(load_dataset(spark, data_dir, ds), table) for table, ds in GLOBAL_SERIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def region_quality(wide: DataFrame, table: str) -> DataFrame:
    """Per region (NULLs matching NULLs): copies, the most NULL cells and falls
    of any copy, and whether the region is unusable (NULL country, or copies
    that differ in any column)."""
    days = day_columns(wide)
    variants = wide.groupBy(*wide.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_variant = variants.sparkSession.sql(
        f"SELECT {ident(PROVINCE)}, {ident(COUNTRY)}, _copies, "
        f"{null_cells_sql(days)} AS null_cells, size({falls_sql(days)}) AS falls FROM {{t}}",
        t=variants,
    )
    report = per_variant.groupBy(PROVINCE, COUNTRY).agg(
        F.sum("_copies").alias("copies"),
        F.max("null_cells").alias("null_cells"),
        F.max("falls").alias("falls"),
        F.count(F.lit(1)).alias("_variants"),
    )
    quarantined = F.col(COUNTRY).isNull() | (F.col("_variants") > 1)
    return report.select(
        F.lit(table).alias("table"),
        F.col(PROVINCE).alias("province"),
        F.col(COUNTRY).alias("country"),
        "copies",
        "null_cells",
        "falls",
        quarantined.alias("quarantined"),
    )


def series_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quality report of the four global series, written as a table, with
    the rows of quarantined regions written to a separate table.

    Both tables go under ``out_dir`` (default: the session's shared folder), in
    a batch named after the inputs' fingerprint, so a rerun over unchanged
    files writes nothing new. Returns the report as written.
    """
    base = out_dir or output_path(spark, "series_quality", data_dir)
    run = "src" + tables.source_fingerprint(spark, *[dataset_path(data_dir, ds) for _, ds in GLOBAL_SERIES])
    sources = {table: load_dataset(spark, data_dir, ds) for table, ds in GLOBAL_SERIES}
    reports = [region_quality(wide, table) for table, wide in sources.items()]
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    # Write the report first; the quarantine then reads the small written report
    # instead of aggregating the series a second time.
    written = spark.read.parquet(tables.append_batch_once(report, f"{base}/report", run))
    held = []
    for table, wide in sources.items():
        bad = written.where(F.col("quarantined") & (F.col("table") == table)).select(
            F.col("province").alias(PROVINCE), F.col("country").alias(COUNTRY)
        )
        same = wide[PROVINCE].eqNullSafe(bad[PROVINCE]) & wide[COUNTRY].eqNullSafe(bad[COUNTRY])
        held.append(wide.join(bad, same, "left_semi").select(F.lit(table).alias("table"), *wide.columns))
    quarantine = held[0]
    for h in held[1:]:
        quarantine = quarantine.unionByName(h, allowMissingColumns=True)
    tables.append_batch_once(quarantine, f"{base}/quarantine", run)
    return written


def edit_diff(raw: DataFrame, edited: DataFrame) -> DataFrame:
    """Regions removed, added, or with changed day cells between two versions of
    a series. Identical repeated rows count once; regions match as exact text
    with NULL matching NULL. A day column that only one version has counts as
    NULL in the other.
    """
    shared = sorted({c for df in (raw, edited) for c, _ in day_columns(df)})
    raw, edited = (
        df.withColumns({c: F.lit(None).cast("long") for c in shared if c not in df.columns}) for df in (raw, edited)
    )
    keep = [PROVINCE, COUNTRY, *shared]
    r = raw.select(*keep).dropDuplicates()
    e = edited.select(*keep).dropDuplicates()
    changed = changed_cells_sql(shared, "r", "e")
    query = f"""
        SELECT CASE WHEN r._in IS NULL THEN e.{ident(PROVINCE)} ELSE r.{ident(PROVINCE)} END AS province,
               CASE WHEN r._in IS NULL THEN e.{ident(COUNTRY)} ELSE r.{ident(COUNTRY)} END AS country,
               CASE WHEN e._in IS NULL THEN 'removed' WHEN r._in IS NULL THEN 'added' ELSE 'changed' END AS status,
               CASE WHEN r._in IS NOT NULL AND e._in IS NOT NULL THEN {changed} END AS changed_days
        FROM (SELECT *, true AS _in FROM {{r}}) r
        FULL OUTER JOIN (SELECT *, true AS _in FROM {{e}}) e
          ON r.{ident(PROVINCE)} <=> e.{ident(PROVINCE)} AND r.{ident(COUNTRY)} <=> e.{ident(COUNTRY)}
    """
    diff = raw.sparkSession.sql(query, r=r, e=e)
    return diff.where((F.col("status") != "changed") | (F.col("changed_days") > 0))


def recovered_edit_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the hand-edited recovered series changed against the raw one."""
    raw = load_dataset(spark, data_dir, "recovered")
    edited = load_dataset(spark, data_dir, "recovered_edit")
    return edit_diff(raw, edited).select(
        "province", "country", "status", F.col("changed_days").cast("int").alias("changed_days")
    )


#: The series that are repaired; each gives the measure of its name.
REPAIRED_SERIES = ("confirmed", "deaths", "recovered")


def repaired_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global confirmed, deaths and recovered series by region and day, without gaps or falls."""
    series = {measure: load_dataset(spark, data_dir, measure) for measure in REPAIRED_SERIES}
    tasks = tasks_for(*series.values())
    cells = None
    for measure, wide in series.items():
        regions = highest_by(wide, [PROVINCE, COUNTRY], tasks)
        long = to_long(regions, {PROVINCE: "province", COUNTRY: "country"}, in_chunks=False)
        long = long.select(F.lit(measure).alias("measure"), "*")
        cells = long if cells is None else cells.union(long)
    return repair(cells, ["measure", "province", "country"])


def series_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The repaired global series, written as a table.

    Does by rule what the edited recovered series did by hand (see ``repair``). The table
    goes under ``out_dir`` (default: the session's shared folder); a rerun over
    unchanged files writes nothing new.
    """
    base = out_dir or output_path(spark, "series_repair", data_dir)
    run = "src" + tables.source_fingerprint(spark, *[dataset_path(data_dir, m) for m in REPAIRED_SERIES])
    return spark.read.parquet(tables.append_batch_once(repaired_series(spark, data_dir), base, run))
