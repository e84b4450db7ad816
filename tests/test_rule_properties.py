"""The growth and ratio rules against a plain-Python statement of the same rules,
over many generated values (one Spark job per property)."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from casecurve.functions.scalar import growth_pct, ratio_text

counts = st.one_of(st.none(), st.integers(min_value=-(10**9), max_value=10**12))


def expected_growth(a, b):
    if a is None or b is None:
        return None
    if a == 0:
        return 0.0
    return (float(b) - float(a)) / abs(float(a)) * 100.0


def expected_ratio(n, d):
    if n is None or d is None:
        return None
    if d == 0:
        return "0"
    value = float(n) / float(d) * 100.0
    # Half up on the shortest decimal form of the double, as the reports print it.
    text = str(Decimal(repr(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    return f"{text:>9}%"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(counts, counts), min_size=1, max_size=200))
def test_growth_pct_property(spark, pairs):
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = [r[0] for r in df.select(growth_pct("a", "b")).collect()]
    for (a, b), g in zip(pairs, got):
        e = expected_growth(a, b)
        assert (g is None) == (e is None)
        if e is not None:
            assert math.isclose(g, e, rel_tol=1e-12, abs_tol=1e-12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(counts, counts), min_size=1, max_size=200))
def test_ratio_text_property(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio_text("n", "d")).collect()]
    for (n, d), text in zip(pairs, got):
        assert text == expected_ratio(n, d), (n, d)


rates = st.one_of(st.none(), st.sampled_from([-50.0, -0.5, 0.0, 0.0, 1.5, 10.0, 10.0, 250.0]), st.floats(-100, 1000))


def brute_extremes(rows, n):
    """Per period: n largest rates >= 0 and n smallest rates, ties to the name."""
    out = []
    for period in sorted({p for p, _, _ in rows}):
        present = [(k, r) for p, k, r in rows if p == period and r is not None]
        top = sorted((x for x in present if x[1] >= 0), key=lambda x: (-x[1], x[0]))[:n]
        low = sorted(present, key=lambda x: (x[1], x[0]))[:n]
        out += [(period, "max", i + 1, k, r) for i, (k, r) in enumerate(top)]
        out += [(period, "min", i + 1, k, r) for i, (k, r) in enumerate(low)]
    return sorted(out)


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 3), rates), min_size=1, max_size=60),
    st.integers(1, 6),
)
def test_extremes_property(spark, cells, n):
    from casecurve.operators.ranking import extremes

    # One made-up name per cell, so names are unique within a period.
    rows = [(p, f"k{i:03d}", r) for i, (p, r) in enumerate(cells)]
    df = spark.createDataFrame(rows, "p int, k string, growth_pct double")
    got = sorted(
        (r["p"], r["direction"], r["rank"], r["k"], r["growth_pct"])
        for r in extremes(df, ["p"], ["k"], n=n).collect()
    )
    assert got == brute_extremes(rows, n)


# Made-up report fields: readable and unreadable day texts and stamps.
day_texts = st.sampled_from(["05/01/2021", "05/02/2021", "5/2/2021", "TBD", None])
stamp_texts = st.sampled_from(
    ["5/2/2021 9:05", "2021-05-02T10:00:00", "2021-05-02 10:00:00", "2021-05-03 01:00:00", "junk", None]
)
STAMPS = {
    "5/2/2021 9:05": (2021, 5, 2, 9, 5, 0),
    "2021-05-02T10:00:00": (2021, 5, 2, 10, 0, 0),
    "2021-05-02 10:00:00": (2021, 5, 2, 10, 0, 0),
    "2021-05-03 01:00:00": (2021, 5, 3, 1, 0, 0),
}


def brute_current(reports):
    """Per readable day and region: latest readable stamp, then larger serial."""
    best = {}
    for sno, day, province, country, stamp, confirmed in reports:
        if day not in ("05/01/2021", "05/02/2021"):
            continue
        key = (day, province, country)
        rank = (STAMPS.get(stamp, (0,)), sno)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, sno, confirmed)
    return sorted(((k[0], k[1], k[2], v[1], v[2]) for k, v in best.items()), key=_nulls_last)


def _nulls_last(row):
    return tuple((x is None, str(x)) for x in row)


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(day_texts, st.sampled_from(["North", None]), st.sampled_from(["Arvia", None]), stamp_texts,
                  st.one_of(st.none(), st.floats(0, 100))),
        min_size=1,
        max_size=40,
    ),
    st.integers(0, 3),
)
def test_current_reports_property(spark, cells, copies):
    from casecurve.operators import observations as rules
    from casecurve.sources.reports import REPORT_SCHEMA

    reports = [(i + 1, d, p, c, s, v) for i, (d, p, c, s, v) in enumerate(cells)]
    # Exact copies share a serial number and must not change the winner.
    reports += reports[:copies]
    df = spark.createDataFrame([(sno, d, p, c, s, v, None, None) for sno, d, p, c, s, v in reports], REPORT_SCHEMA)
    got = sorted(
        (
            (r["day"].strftime("%m/%d/%Y"), r["province_state"], r["country_region"], r["sno"], r["confirmed"])
            for r in rules.current_reports(df).collect()
        ),
        key=_nulls_last,
    )
    assert got == brute_current(reports)
