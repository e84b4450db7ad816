"""Column expressions for the rules the reports share.

All of them are built from Spark built-ins, so they stay inside whole-stage code
generation and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def growth_pct(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Growth in percent from ``first`` to ``second``.

    NULL when either side is NULL, 0 when ``first`` is 0 (growth from nothing
    counts as none), otherwise ``(second - first) / |first| * 100`` in doubles.
    """
    a = _col(first).cast("double")
    b = _col(second).cast("double")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(a == 0, F.lit(0.0))
        .otherwise((b - a) / F.abs(a) * F.lit(100.0))
    )


def percent_text(value: ColumnOrName) -> Column:
    """A percentage printed as the reports print it: width 9, two decimals, then ``%``.

    Rounds half up on the decimal form. NULL stays NULL (``format_string`` would
    print ``nu%`` for it).
    """
    v = _col(value).cast("double")
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string("%9.2f%%", v)
    )


def ratio_text(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as a printed percentage.

    A zero denominator gives the bare marker ``"0"``; a NULL on either side gives
    NULL, even when the other side is a zero denominator. The quotient is taken
    first and then scaled by 100.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("string"))
        .when(d == 0, F.lit("0"))
        .otherwise(F.format_string("%9.2f%%", n / d * F.lit(100.0)))
    )


def period_label(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``Apr_May20``: start month, ``_``, end month and the end's two-digit year."""
    return F.concat(
        F.date_format(_col(start), "MMM"), F.lit("_"), F.date_format(_col(end), "MMMyy")
    )


def growth_line(state: ColumnOrName, rate: ColumnOrName) -> Column:
    """The console line of one growth extreme.

    ``State: `` then the name left-aligned in at least 28 characters (longer names
    are never cut), `` Growth Rate: `` and the rate as ``percent_text``. NULL
    when the name or the rate is NULL.
    """
    name = _col(state).cast("string")
    line = F.concat(
        F.lit("State: "), F.format_string("%-28s", name), F.lit(" Growth Rate: "), percent_text(rate)
    )
    return F.when(name.isNotNull(), line)


STRICT_DAY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def strict_day(text: ColumnOrName) -> Column:
    """A ``MM/dd/yyyy`` text as a date: two-digit month and day, four-digit year,
    and a real calendar day. Anything else (``1/5/2021``, ``TBD``, empty) is NULL."""
    t = _col(text)
    return F.when(t.rlike(STRICT_DAY), F.try_to_date(t, "MM/dd/yyyy"))


_US_STAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
_ISO_STAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"


def wall_clock(text: ColumnOrName) -> Column:
    """A report stamp as ``timestamp_ntz``.

    Accepted forms: ``M/d/yyyy H:mm`` (one- or two-digit month, day and hour),
    ``yyyy-MM-ddTHH:mm:ss`` and ``yyyy-MM-dd HH:mm:ss``. Unreadable text, or a
    stamp that is not a real time, is NULL. Each form is recognised by one
    pattern match; the fields are then cut out by position (the ISO forms are
    fixed-width) or by one split, and assembled without a time zone, so no
    zone rule can shift them.
    """
    t = _col(text)

    def cut(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    iso = F.try_make_timestamp_ntz(cut(1, 4), cut(6, 2), cut(9, 2), cut(12, 2), cut(15, 2), cut(18, 2))
    fields = F.split(t, "[/ :]")
    us = F.try_make_timestamp_ntz(
        fields[2].cast("int"), fields[0].cast("int"), fields[1].cast("int"),
        fields[3].cast("int"), fields[4].cast("int"), F.lit(0),
    )
    return F.when(t.rlike(_ISO_STAMP), iso).when(t.rlike(_US_STAMP), us)
