"""Current-report tables and streams: merges are idempotent, streams resume
after a stop without losing or doubling reports, and the streamed tables equal
the batch results."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
from casecurve.plans import observations
from support import rows, same_rows


def split_feed(source: str, target: str, parts: int) -> list[Path]:
    """Copy the feed into ``parts`` Parquet files, in file order, under ``target``."""
    table = pq.read_table(source)
    folder = Path(target) / "daily_reports.parquet"
    folder.mkdir(parents=True)
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(path)
    return files


def batch_folders(path: str) -> list[str]:
    return sorted(p.name for p in Path(path).glob("batch=*"))


def test_upsert_rerun_leaves_table_unchanged(spark, sf0001, scratch):
    first = rows(observations.observations_latest(spark, sf0001, out_dir=scratch))
    folders = batch_folders(f"{scratch}/table")
    second = rows(observations.observations_latest(spark, sf0001, out_dir=scratch))
    same_rows(first, second)
    assert batch_folders(f"{scratch}/table") == folders
    same_rows(first, rows(observations.current_reports(spark, sf0001)))


def test_reruns_write_no_second_quarantine_or_report(spark, sf0001, scratch):
    from casecurve.plans import quality

    first = rows(observations.observations_quarantine(spark, sf0001, out_dir=f"{scratch}/q"))
    again = rows(observations.observations_quarantine(spark, sf0001, out_dir=f"{scratch}/q"))
    same_rows(first, again)
    assert len(batch_folders(f"{scratch}/q")) == 1
    report = rows(quality.series_quality_report(spark, sf0001, out_dir=f"{scratch}/s"))
    report_again = rows(quality.series_quality_report(spark, sf0001, out_dir=f"{scratch}/s"))
    same_rows(report, report_again)
    assert len(batch_folders(f"{scratch}/s/report")) == 1
    assert len(batch_folders(f"{scratch}/s/quarantine")) == 1
