"""Small hand-made series in the raw CSV layout, with the results read off the
rules by hand: ties, NULL cells, NULL countries, zero denominators, quoted
commas, growth from zero and falling totals."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from casecurve.operators.measures import to_long
from casecurve.operators.ranking import top_distinct
from casecurve.plans import growth, outcomes, rankings
from casecurve.schema import MissingDayError
from casecurve.sources.reports import load_observations
from casecurve.sources.series import DATASET_CSV_FILES, load_dataset

# Invented regions and counts, made up for these tests.
CONFIRMED = """Province/State,Country/Region,Lat,Long,5/1/21,5/2/21
North,Arvia,1.5,2.5,550,600
South,Arvia,1.0,2.0,390,400
,"Borvia, East",3.0,4.0,790,800
,Cendra,5.0,6.0,0,0
,Dovre,7.0,8.0,45,50
,Elbon,9.0,1.0,10,
,Farn,,,40,50
,Gault,2.0,2.0,0,0
,,0.0,0.0,6,7
"""
DEATHS = """Province/State,Country/Region,Lat,Long,5/1/21,5/2/21
North,Arvia,1.5,2.5,55,60
South,Arvia,1.0,2.0,39,40
,"Borvia, East",3.0,4.0,1,1
,Cendra,5.0,6.0,0,0
,Dovre,7.0,8.0,0,0
,Elbon,9.0,1.0,3,3
,Farn,,,4,5
,Gault,2.0,2.0,0,
,,0.0,0.0,1,2
"""
RECOVERED_EDIT = """Province/State,Country/Region,Lat,Long,5/1/21,5/2/21
,Arvia,1.2,2.2,,900
,"Borvia, East",3.0,4.0,,0
,Cendra,5.0,6.0,,0
,Dovre,7.0,8.0,,25
,Elbon,9.0,1.0,,6
,Gault,2.0,2.0,,0
,,0.0,0.0,,2
"""
CONFIRMED_US = """County,Province_State,4/1/20,4/15/20,5/1/20,6/1/20
Upper,Alder,60,100,200,220
Lower,Alder,40,70,100,110
Main,Birch,50,70,100,90
Main,Cedar,10,15,20,15
Main,Dogwood,0,10,40,80
Main,Elm,200,210,150,150
Main,Fir,80,90,100,50
Main,Gum,40,45,50,45
Main,Hazel,10,12,,30
"""
OBSERVATIONS = """SNo,ObservationDate,Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered
1,01/22/2020,North,Arvia,1/22/2020 17:00,1.0,0.0,0.0
2,05/02/2021,,"Borvia, East",2021-05-03 04:20:39,800.0,1.0,
3,not-a-date,,Dovre,,n/a,0.0,25.0
"""


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("csv")
    files = {
        DATASET_CSV_FILES["confirmed"]: CONFIRMED,
        DATASET_CSV_FILES["deaths"]: DEATHS,
        DATASET_CSV_FILES["recovered_edit"]: RECOVERED_EDIT,
        DATASET_CSV_FILES["confirmed_US"]: CONFIRMED_US,
        "covid_19_data.csv": OBSERVATIONS,
    }
    for name, text in files.items():
        (Path(folder) / name).write_text(text, encoding="utf-8")
    return str(folder)


def ranked(df):
    return [tuple(r)[1:] for r in df.orderBy("rank").collect()]


def test_most_confirmed(spark, csv_dir):
    got = ranked(rankings.most_confirmed(spark, csv_dir, fmt="csv"))
    assert got == [
        ("Arvia", 1000), ("Borvia, East", 800), ("Dovre", 50), ("Farn", 50),
        (None, 7), ("Cendra", 0), ("Gault", 0), ("Elbon", None),
    ]


def test_most_deaths(spark, csv_dir):
    got = ranked(rankings.most_deaths(spark, csv_dir, fmt="csv"))
    assert got == [
        ("Arvia", 100), ("Farn", 5), ("Elbon", 3), (None, 2), ("Borvia, East", 1),
        ("Cendra", 0), ("Dovre", 0), ("Gault", None),
    ]


def test_most_recovered(spark, csv_dir):
    got = ranked(rankings.most_recovered(spark, csv_dir, fmt="csv"))
    assert got == [
        ("Arvia", 900), ("Dovre", 25), ("Elbon", 6), (None, 2),
        ("Borvia, East", 0), ("Cendra", 0), ("Gault", 0),
    ]


def test_limit_keeps_first_ranks(spark, csv_dir):
    got = rankings.most_confirmed(spark, csv_dir, limit=3, fmt="csv")
    assert [r["rank"] for r in got.orderBy("rank").collect()] == [1, 2, 3]


def test_missing_day_is_an_error(spark, csv_dir):
    with pytest.raises(MissingDayError, match="d2021_05_03"):
        rankings.most_confirmed(spark, csv_dir, as_of="2021-05-03", fmt="csv")


def test_outcome_ratios(spark, csv_dir):
    got = ranked(outcomes.outcome_ratios(spark, csv_dir, fmt="csv"))
    assert got == [
        ("Cendra", "0", "0", "0"),
        ("Arvia", "    10.00%", "    90.00%", "    11.11%"),
        ("Borvia, East", "     0.13%", "     0.00%", "0"),
        ("Dovre", "     0.00%", "    50.00%", "     0.00%"),
        ("Elbon", None, None, "    50.00%"),
        ("Gault", None, "0", None),
    ]


def test_long_form_keeps_null_cells_of_a_text_column(spark, csv_dir):
    wide = load_dataset(spark, csv_dir, "recovered_edit", "csv")
    long = to_long(wide, ["province_state", "country_region"])
    values = [r["value"] for r in long.collect()]
    assert len(values) == 14
    assert sum(v is None for v in values) == 7


def test_state_growth_extremes(spark, csv_dir):
    df = growth.state_growth_extremes(spark, csv_dir, start="2020-04-01", end="2020-06-01", fmt="csv")
    got = {}
    for r in df.orderBy("period_start", "direction", "rank").collect():
        got.setdefault((r["period"], r["direction"]), []).append((r["state"], r["growth_pct"]))
    assert got[("Apr_May20", "max")] == [("Alder", 200.0), ("Birch", 100.0), ("Cedar", 100.0), ("Fir", 25.0), ("Gum", 25.0)]
    assert got[("Apr_May20", "min")] == [("Elm", -25.0), ("Dogwood", 0.0), ("Fir", 25.0), ("Gum", 25.0), ("Birch", 100.0)]
    assert got[("May_Jun20", "max")] == [("Dogwood", 100.0), ("Alder", 10.0), ("Elm", 0.0)]
    assert got[("May_Jun20", "min")] == [("Fir", -50.0), ("Cedar", -25.0), ("Birch", -10.0), ("Gum", -10.0), ("Elm", 0.0)]
    assert all(r["state"] != "Hazel" for r in df.collect())


def test_missing_month_start_is_an_error(spark, csv_dir):
    with pytest.raises(MissingDayError, match="d2020_07_01"):
        growth.state_growth_extremes(spark, csv_dir, start="2020-04-01", end="2020-07-01", fmt="csv")


def test_observations_keep_every_row(spark, csv_dir):
    df = load_observations(spark, f"{csv_dir}/covid_19_data.csv", "csv")
    got = [tuple(r) for r in df.orderBy("sno").collect()]
    assert got[0] == (1, dt.date(2020, 1, 22), "North", "Arvia", "1/22/2020 17:00", 1.0, 0.0, 0.0)
    assert got[1] == (2, dt.date(2021, 5, 2), None, "Borvia, East", "2021-05-03 04:20:39", 800.0, 1.0, None)
    assert got[2] == (3, None, None, "Dovre", None, None, 0.0, 25.0)


@pytest.mark.parametrize(
    "values, expected",
    [([11, 12, 14, 20, 80, 15], [80, 20, 15, 14, 12]), ([1, 2, 3, 4, 5, 5, 0], [5, 4, 3, 2, 1]), ([3, 3, None], [3])],
)
def test_top_distinct(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r["v"] for r in top_distinct(df, "v", 5).orderBy("rank").collect()]
    assert got == expected


def test_csv_headers_and_day_types_are_normalised(spark, tmp_path):
    # Made-up county rows in the raw US layout; one day column holds junk text.
    text = (
        "UID,Admin2,Province_State,Country_Region,Lat,Long_,Combined_Key,5/1/21,5/2/21\n"
        '1,Upper,Alder,Land,1.0,2.0,"Upper, Alder, Land",5,x\n'
        '2,Lower,Alder,Land,1.0,2.0,"Lower, Alder, Land",7,9\n'
    )
    path = tmp_path / "us.csv"
    path.write_text(text, encoding="utf-8")
    from casecurve.sources.series import read_wide_series

    df = read_wide_series(spark, str(path), "csv")
    assert df.columns == [
        "uid", "admin2", "province_state", "country_region", "lat", "lon", "combined_key",
        "d2021_05_01", "d2021_05_02",
    ]
    types = dict(df.dtypes)
    assert types["d2021_05_01"] == "bigint" and types["d2021_05_02"] == "bigint"
    assert sorted((r["uid"], r["d2021_05_02"]) for r in df.collect()) == [(1, None), (2, 9)]
