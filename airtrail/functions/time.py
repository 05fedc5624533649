"""Time expressions over separate date-part texts and `timestamp_ntz` columns.

Readings carry local clock time with no zone, so every expression here works
on wall-clock fields and never on the session time zone: every clock hour
exists, including the hour skipped by a daylight-saving change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Origin of the integer hour axis: ordinal 0 is 2010-12-31 00:00.
ORDINAL_ORIGIN = "2010-12-31"
ORDINAL_BASE_YEAR = 2011

# Years that date audits accept as plausible.
MIN_YEAR, MAX_YEAR = 1900, 2100


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_uint(text: Column | str) -> Column:
    """Base-10 digits (leading zeros allowed) as an int, else null."""
    c = _c(text)
    return F.when(_digits(c), c.try_cast("int"))


def _digits(c: Column) -> Column:
    return F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))


def days_in_month(year: Column, month: Column) -> Column:
    """Days in the month on the real (proleptic Gregorian) calendar."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def _clock(parts: list[Column | str], plausible: bool = False) -> Column:
    """Timestamp of 4 or 5 date-part texts, null unless each is digits only,
    they form a real date and time and, if `plausible`, the year is in range.

    Each part is tested and cast once and `try_make_timestamp_ntz` rejects
    impossible dates (31 November, 29 February of a common year, hour 24),
    so the expression stays small and inside whole-stage codegen.
    """
    cols = [_c(p) for p in parts]
    digits = _digits(cols[0])
    for c in cols[1:]:
        digits = digits & _digits(c)
    ints = [c.try_cast("int") for c in cols]
    minute = ints[4] if len(ints) > 4 else F.lit(0)
    ts = F.try_make_timestamp_ntz(ints[0], ints[1], ints[2], ints[3], minute, F.lit(0))
    return F.when(digits & ints[0].between(MIN_YEAR, MAX_YEAR) if plausible else digits, ts)


def valid_clock_hour(year: Column | str, month: Column | str, day: Column | str,
                     hour: Column | str) -> Column:
    """True when the four texts are digits forming a real date and an hour 0-23."""
    return _clock([year, month, day, hour]).isNotNull()


def valid_clock_minute(year, month, day, hour, minute) -> Column:
    """True when the five texts form a real date of a plausible year, an hour 0-23 and a minute 0-59."""
    return _clock([year, month, day, hour, minute], plausible=True).isNotNull()


def clock_hour(year, month, day, hour, fail: bool = True) -> Column:
    """The clock hour of four date-part texts as `timestamp_ntz`.

    With `fail`, an impossible date raises an error; otherwise it gives null.
    """
    ts = _clock([year, month, day, hour])
    if not fail:
        return ts
    bad = F.raise_error(F.concat_ws(
        "-", F.lit("impossible reading date"),
        *[F.coalesce(_c(x), F.lit("<null>")) for x in (year, month, day, hour)]))
    return F.coalesce(ts, bad.cast("timestamp_ntz"))


def clock_minute(year, month, day, hour, minute) -> Column:
    """The clock minute of five date-part texts as `timestamp_ntz`, null if impossible."""
    return _clock([year, month, day, hour, minute])


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock hours from `start` to `end` as a double, without any zone."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(3_600_000_000.0)


def hour_ordinal(ts: Column | str) -> Column:
    """Whole hours from 2010-12-31 00:00 on the real calendar, negative before it."""
    c = _c(ts)
    days = F.datediff(c.cast("date"), F.lit(ORDINAL_ORIGIN).cast("date"))
    return (days.cast("bigint") * 24 + F.hour(c)).cast("bigint")


def noleap_hour_ordinal(ts: Column | str) -> Column:
    """Hour ordinal on a 365-day calendar: 29 February and 1 March share a day.

    ((year - 2011) * 365 + days before the month in a common year + day) * 24 + hour.
    """
    c = _c(ts)
    before_month = F.dayofyear(F.make_date(F.lit(ORDINAL_BASE_YEAR), F.month(c), F.lit(1))) - 1
    days = (F.year(c) - ORDINAL_BASE_YEAR) * 365 + before_month + F.dayofmonth(c)
    return (days.cast("bigint") * 24 + F.hour(c)).cast("bigint")


def hour_label(ts: Column | str) -> Column:
    """Report label `year/month/day-hour:00:00` without padding, e.g. 2011/2/3-9:00:00."""
    c = _c(ts)
    return F.format_string("%d/%d/%d-%d:00:00", F.year(c), F.month(c), F.dayofmonth(c), F.hour(c))


def hourly_time_key(ts: Column | str) -> Column:
    """Time key of the hourly text output, `year-month-day-hour` without padding."""
    c = _c(ts)
    return F.format_string("%d-%d-%d-%d", F.year(c), F.month(c), F.dayofmonth(c), F.hour(c))
