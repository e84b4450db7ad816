"""Where jobs keep the tables they write.

Tables that outlive a job (current reports, quarantine, quality reports) go under
the shared folder the cluster names in ``spark.checkpoint.dir``; a job never falls
back to a machine-local temporary folder, because executors on other hosts could
not see it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach, or pass an explicit output path"
        )
    return root.rstrip("/")


def output_path(spark: SparkSession, table: str, source: str) -> str:
    """Default home of ``table`` built from ``source``.

    The folder is named after the source location, so a rerun over the same
    input lands on the same table (and upserts leave it unchanged), while
    another input never mixes into it.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/casecurve/{table}/{tag}"
