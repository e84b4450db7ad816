"""The shared rules: growth percent, ratio text, period names, report lines,
strict report days and report stamps."""

from __future__ import annotations

import datetime as dt


from casecurve.functions.scalar import growth_line, growth_pct, period_label, ratio_text, strict_day, wall_clock
from casecurve.functions.sql import register_functions
from casecurve.operators.measures import period_name


def test_growth_pct(spark):
    df = spark.createDataFrame(
        [(100, 150), (200, 150), (-50, -25), (0, 40), (0, None), (None, 5)], "a bigint, b bigint"
    )
    got = [r[0] for r in df.select(growth_pct("a", "b")).collect()]
    assert got == [50.0, -25.0, 50.0, 0.0, None, None]


def test_ratio_text(spark):
    df = spark.createDataFrame([(1, 3), (3, 2), (1, 800), (5, 0), (None, 0), (5, None)], "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio_text("n", "d")).collect()]
    assert got == ["    33.33%", "   150.00%", "     0.13%", "0", None, None]


def test_sql_functions_match_column_rules(spark):
    register_functions(spark)
    df = spark.createDataFrame(
        [(100, 150), (0, 40), (None, 5), (1, 800), (5, 0), (-3, 7)], "a bigint, b bigint"
    )
    df.createOrReplaceTempView("pairs")
    via_sql = spark.sql("SELECT growthPercentage(a, b) AS g, ratio(a, b) AS r FROM pairs").collect()
    via_cols = df.select(growth_pct("a", "b").alias("g"), ratio_text("a", "b").alias("r")).collect()
    assert [tuple(r) for r in via_sql] == [tuple(r) for r in via_cols]


def test_period_names(spark):
    assert period_name(dt.date(2020, 12, 1), dt.date(2021, 1, 1)) == "Dec_Jan21"
    assert period_name(dt.date(2020, 4, 1), dt.date(2020, 5, 1)) == "Apr_May20"
    df = spark.createDataFrame([(dt.date(2020, 12, 1), dt.date(2021, 1, 1))], "a date, b date")
    assert df.select(period_label("a", "b")).first()[0] == "Dec_Jan21"


def test_growth_line_pads_without_cutting(spark):
    long_name = "A" * 35
    df = spark.createDataFrame(
        [("Alder", 200.0), (long_name, -12.345), (None, 1.0), ("Birch", None)], "s string, g double"
    )
    lines = [r[0] for r in df.select(growth_line("s", "g")).collect()]
    assert lines[0] == "State: Alder" + " " * 23 + " Growth Rate: " + "   200.00" + "%"
    assert lines[1] == "State: " + long_name + " Growth Rate: " + "   -12.35%"
    assert lines[2:] == [None, None]


def test_strict_day(spark):
    # Made-up report dates covering each way the text can be unusable.
    texts = ["05/02/2021", "1/5/2021", "02/30/2021", "TBD", "not-a-date", "", None, "12/31/2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_day("t")).collect()]
    assert got == [dt.date(2021, 5, 2), None, None, None, None, None, None, dt.date(2020, 12, 31)]


def test_wall_clock(spark):
    texts = ["1/22/2020 17:00", "2021-05-03T04:20:39", "2021-05-03 04:20:39", "12/3/2020 9:05", "bad", None, "2/30/2020 1:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(wall_clock("t")).collect()]
    assert got == [
        dt.datetime(2020, 1, 22, 17, 0),
        dt.datetime(2021, 5, 3, 4, 20, 39),
        dt.datetime(2021, 5, 3, 4, 20, 39),
        dt.datetime(2020, 12, 3, 9, 5),
        None,
        None,
        None,
    ]
    assert str(df.select(wall_clock("t")).schema[0].dataType) == "TimestampNTZType()"
