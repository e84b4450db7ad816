"""Report versions and surge alerts while reports arrive late, twice and in any order."""

from __future__ import annotations

import datetime as dt
import random

from casecurve.operators import history
from casecurve.operators.observations import current_reports
from casecurve.plans.observations import read_current_reports
from casecurve.sources.reports import REPORT_SCHEMA
from casecurve.streaming.alerts import outbreak_alerts_stream, read_alerts, refresh_alerts
from support import rows, same_rows


def made_up_feed(n: int = 400) -> list[tuple]:
    """Reports made up for these tests: few regions and days, so most have several versions."""
    draw = random.Random(7)
    stamps = [None, "junk", "2021-01-05 10:00:00", "1/6/2021 9:30", "2021-01-07T00:00:00", "2021-02-01 00:00:00"]
    feed = []
    for sno in range(n):
        day = draw.choice(["01/01/2021", "01/02/2021", "1/2/2021", None, "01/03/2021"])
        confirmed = draw.choice([None, float(draw.randrange(100))])
        feed.append((sno, day, draw.choice([None, "North"]), draw.choice(["Arvia", None, " arvia"]), draw.choice(stamps), confirmed, 0.0, 0.0))
    return feed


def test_late_versions_take_their_place(spark, scratch):
    feed = made_up_feed()
    random.Random(8).shuffle(feed)
    for start in range(0, len(feed), 90):
        batch = spark.createDataFrame(feed[start : start + 90] + feed[:10], REPORT_SCHEMA)
        assert history.merge_history(batch, scratch)
        assert not history.merge_history(batch, scratch)
        if start == 180:
            history.compact_history(spark, scratch)
    found = history.read_history(spark, scratch)
    same_rows(rows(found), rows(history.report_history(spark.createDataFrame(feed, REPORT_SCHEMA))))
    assert found.count() == sum(1 for r in feed if r[1] and len(r[1]) == 10)


def test_history_tells_what_was_known(spark):
    feed = spark.createDataFrame(made_up_feed(), REPORT_SCHEMA)
    known = history.as_known(history.report_history(feed), dt.datetime(2021, 1, 6, 12))
    by_then = feed.where("last_update IS NULL OR last_update IN ('junk', '2021-01-05 10:00:00', '1/6/2021 9:30')")
    columns = ["day", "province_state", "country_region", "sno", "confirmed"]
    same_rows(rows(known.select(columns)), rows(current_reports(by_then).select(columns)))


def test_alerts_start_join_split_and_end(spark, scratch):
    schema = "day date, province_state string, country_region string, confirmed double"
    touched = spark.createDataFrame([(None, "Arvia")], "province_state string, country_region string")

    def alerts(changes: dict) -> list:
        """Alerts after a flat series with totals that rise by 200 on the days given."""
        total, data = 1000.0, []
        for i in range(60):
            total += changes.get(i, 0)
            data.append((dt.date(2021, 1, 1) + dt.timedelta(days=i), None, "Arvia", total))
        refresh_alerts(touched, spark.createDataFrame(data, schema), scratch)
        return sorted(((r.first_day - dt.date(2021, 1, 1)).days, (r.last_day - dt.date(2021, 1, 1)).days, r.surge_days) for r in read_alerts(spark, scratch).collect())

    assert alerts({10: 200}) == [(10, 16, 7)]
    assert alerts({10: 200, 30: 200}) == [(10, 16, 7), (30, 36, 7)]
    assert alerts({10: 200, 20: 200, 30: 200}) == [(10, 36, 21)]
    assert alerts({10: 200, 30: 200}) == [(10, 16, 7), (30, 36, 7)]
    assert alerts({}) == []


def test_read_current_reports_of_an_empty_table(spark, scratch):
    assert read_current_reports(spark, scratch).isEmpty()
