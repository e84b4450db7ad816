"""Intermediate tables in the folder that the whole cluster shares.

A written table cuts the lineage: an executor lost later costs one read, not a new
run of all earlier steps. Each table gets a folder of its own under
``<spark.checkpoint.dir>/llm/``; it is only needed until the job's result is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from casecurve.session import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that no other run uses."""
    return f"{shared_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str, **options) -> DataFrame:
    """``table`` written as Parquet, with the writer's ``options``, and read again.

    Zstandard takes less room than the default codec, and no buffers outside the heap that
    grow with the largest values.
    """
    spark = table.sparkSession
    path = new_folder(spark, name)
    table.write.options(**{"compression": "zstd"} | options).parquet(path)
    return spark.read.schema(table.schema).parquet(path)
