"""Rankings: top-k reports, extremes per group and the k largest distinct values.

Every ranking breaks ties on a unique key, so ranks never depend on input order
or partitioning.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecurve.session import shared_root


def top_ranked(df: DataFrame, order: Sequence[Column], limit: int | None, rank: str = "rank") -> DataFrame:
    """The first ``limit`` rows (None: all) in ``order``, numbered from 1 in column ``rank``.

    ``order`` must be a total order (end it with a unique key). The sort with a
    limit plans as a distributed top-k (each partition keeps ``limit`` rows);
    the numbering then runs over at most ``limit`` rows. A complete ranking is
    numbered part by part (see ``all_ranked``).
    """
    if limit is None:
        return all_ranked(df, order, rank)
    if not isinstance(limit, int) or limit < 1:
        raise ValueError(f"limit must be a positive integer, got {limit!r}")
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def all_ranked(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Every row in ``order``, numbered from 1 in the long column ``rank``.

    The rows are sorted in ranges, one task each, and written to the session's shared
    folder with their place in their range. A row's rank is this place plus the sizes of
    all ranges before it, so only one number per range is ever brought together.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/casecurve/ranked/{uuid.uuid4().hex}"
    # Such an id has the number of the task in its upper bits and counts rows in the lower 33.
    df.orderBy(*order).withColumn(rank, F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_range", F.shiftright(rank, 33))
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    numbered = placed.join(sizes.select("_range", before.alias("_before")), "_range")
    place = F.col(rank).bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn(rank, place + F.col("_before") + 1).select(*df.columns, rank).orderBy(rank)


def rank_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], rank: str = "rank"
) -> DataFrame:
    """Number every row within its ``group`` in ``order``, from 1."""
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def extremes(
    rates: DataFrame,
    group: Sequence[str],
    tie_keys: Sequence[str],
    n: int = 5,
    floor: float | None = 0.0,
    rate: str = "growth_pct",
    directions: Sequence[str] = ("max", "min"),
) -> DataFrame:
    """Per ``group``, the ``n`` largest and the ``n`` smallest rates.

    Adds ``direction`` (``max`` or ``min``, as listed in ``directions``) and
    ``rank`` (1 = most extreme).
    NULL rates are never listed. ``max`` only admits rates ``>= floor``
    (``floor=None`` admits all); ``min`` admits any sign. Ties go to
    ``tie_keys`` ascending, NULLs last. A row may appear in both directions.

    Each row is doubled into its two directions and ranked once, so the input is
    read once and the rank filter becomes a per-partition top-n before the
    shuffle (Spark's window group limit).
    """
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    unknown = set(directions) - {"max", "min"}
    if unknown or not directions:
        raise ValueError(f"directions must be 'max' and/or 'min', got {list(directions)!r}")
    r = F.col(rate)
    both = rates.where(r.isNotNull()).withColumn(
        "direction", F.explode(F.array(*[F.lit(d) for d in dict.fromkeys(directions)]))
    )
    if floor is not None:
        both = both.where((F.col("direction") == "min") | (r >= F.lit(float(floor))))
    # Negate for "max" so both directions sort ascending; 0.0 - x keeps 0 unsigned.
    sort_key = F.when(F.col("direction") == "max", F.lit(0.0) - r).otherwise(r)
    w = Window.partitionBy(*group, "direction").orderBy(
        sort_key.asc(), *[F.col(k).asc_nulls_last() for k in tie_keys]
    )
    return both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_distinct(df: DataFrame, column: str, k: int = 5, rank: str = "rank") -> DataFrame:
    """The ``k`` largest distinct non-NULL values of ``column``, rank 1 the largest.

    A value repeated across rows counts once. Distinct values are found with a
    partial aggregation per partition before the shuffle, then a top-k.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return top_ranked(values, [F.col(column).desc()], k, rank)
