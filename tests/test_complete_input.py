"""Raw CSV files give the same reports as tables, and rankings may be complete."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from casecurve.operators.ranking import top_ranked
from casecurve.plans.batch import report_batch
from casecurve.plans.observations import most_confirmed_reports, observations_country_daily
from casecurve.plans.rankings import most_confirmed
from casecurve.sources.series import DATASET_TABLES, dataset_path, load_dataset
from support import rows, same_rows


def test_reports_from_csv_files_equal_those_from_tables(spark, sf0001, scratch):
    for name in [*DATASET_TABLES, "covidData"]:
        pd.read_parquet(dataset_path(sf0001, name)).to_csv(dataset_path(scratch, name, "csv"), index=False)
    written = [report_batch(spark, sf0001, f"{scratch}/a"), report_batch(spark, scratch, f"{scratch}/b", fmt="csv")]
    tables, files = ({r.report: r.path for r in w.collect()} for w in written)
    assert len(tables) == 4 and tables.keys() == files.keys()
    for name in tables:
        same_rows(rows(spark.read.parquet(files[name])), rows(spark.read.parquet(tables[name])))
    for job in (observations_country_daily, most_confirmed_reports):
        same_rows(rows(job(spark, scratch, fmt="csv")), rows(job(spark, sf0001)))


def test_decimal_counts_survive_beside_text(spark, scratch):
    with open(dataset_path(scratch, "confirmed", "csv"), "w") as file:
        file.write("Province/State,Country/Region,Lat,Long,5/1/21,5/2/21\n,A,1.5,2,12.0,3\n,B,,x,n/a,\n,C,0,0,9007199254740993,4\n")
    found = [tuple(r) for r in load_dataset(spark, scratch, "confirmed", "csv").collect()]
    assert found == [(None, "A", 1.5, 2.0, 12, 3), (None, "B", None, None, None, None), (None, "C", 0.0, 0.0, 9007199254740993, 4)]


def test_complete_ranking(spark, sf0001):
    table = spark.range(0, 5000, 1, 7).withColumn("key", F.xxhash64("id"))
    found = top_ranked(table, [F.col("key").desc(), F.col("id")], None).collect()
    assert [r["rank"] for r in found] == list(range(1, 5001))
    assert [r["key"] for r in found] == sorted((r["key"] for r in found), reverse=True)
    whole = most_confirmed(spark, sf0001, limit=None).collect()
    assert [tuple(r) for r in whole[:20]] == [tuple(r) for r in most_confirmed(spark, sf0001).collect()]
    assert len(whole) > 20


def test_quotes_commas_and_line_breaks_survive(spark, scratch):
    # The names are made up to try the reader.
    names = ['A ""b"" c', " x, y ", "two\nlines", "back\\slash"]
    with open(dataset_path(scratch, "deaths", "csv"), "w") as file:
        file.write("Province/State,Country/Region,Lat,Long,5/1/21\n" + "".join(f'"{n}",Z,0,0,{i}\n' for i, n in enumerate(names)))
    with open(dataset_path(scratch, "covidData", "csv"), "w") as file:
        file.write("SNo,ObservationDate,Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\n")
        file.write("".join(f'{i},01/01/2021,"{n}",Z,,1.0,,\n' for i, n in enumerate(names)))
    for name in ("deaths", "covidData"):
        found = load_dataset(spark, scratch, name, "csv").select("province_state").collect()
        assert [r[0] for r in found] == [n.replace('""', '"') for n in names]
