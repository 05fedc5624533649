"""Time columns: clock hour, integer hour ordinals and report labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.functions.time import (
    ORDINAL_BASE_YEAR,
    ORDINAL_ORIGIN,
    clock_hour,
    hour_label,
    hour_ordinal,
    noleap_hour_ordinal,
)


def with_hour(df: DataFrame, fail: bool = True) -> DataFrame:
    """Add `hour_ts`, the clock hour of the year/month/day/hour texts.

    Parts are read as base-10 integers, so `2` and `02` give the same hour.
    An impossible date fails the job (or gives null when `fail` is false).
    """
    return df.withColumn("hour_ts", clock_hour("year", "month", "day", "hour", fail=fail))


def with_hour_ordinal(df: DataFrame, ts: str = "hour_ts", calendar: str = "gregorian",
                      out: str = "ordinal") -> DataFrame:
    """Place hours on an integer axis; 0 is 2010-12-31 00:00.

    `calendar='noleap'` gives the 365-day ordinals of legacy reports, where
    29 February and 1 March share a day.
    """
    if calendar == "gregorian":
        return df.withColumn(out, hour_ordinal(ts))
    if calendar == "noleap":
        return df.withColumn(out, noleap_hour_ordinal(ts))
    raise ValueError(f"unknown calendar {calendar!r}")


def from_hour_ordinal(df: DataFrame, ordinal: str = "ordinal", calendar: str = "gregorian",
                      out: str = "label_ts") -> DataFrame:
    """Recover the clock hour of an ordinal (the inverse of `with_hour_ordinal`).

    Under `'noleap'` every year has 365 days, so 29 February never comes back.
    """
    o = F.col(ordinal)
    if calendar == "gregorian":
        origin = F.lit(ORDINAL_ORIGIN).cast("timestamp_ntz")
        return df.withColumn(out, F.timestamp_add("HOUR", o, origin))
    if calendar == "noleap":
        d = F.floor(o / 24) - 1
        year = F.lit(ORDINAL_BASE_YEAR) + F.floor(d / 365)
        day_in_year = F.date_add(F.lit(f"{ORDINAL_BASE_YEAR}-01-01").cast("date"),
                                 F.pmod(d, F.lit(365)).cast("int"))
        ts = F.make_timestamp_ntz(year.cast("int"), F.month(day_in_year),
                                  F.dayofmonth(day_in_year), F.pmod(o, F.lit(24)).cast("int"),
                                  F.lit(0), F.lit(0))
        return df.withColumn(out, ts)
    raise ValueError(f"unknown calendar {calendar!r}")


def with_report_label(df: DataFrame, ts: str = "label_ts", out: str = "label") -> DataFrame:
    """Add the printed label `year/month/day-hour:00:00` (unpadded)."""
    return df.withColumn(out, hour_label(ts))


def legacy_label(ordinal: str = "noleap_ordinal") -> F.Column:
    """The label old reports printed for a 365-day hour ordinal, faults included.

    Old reports split the ordinal by truncating division into a day number
    and an hour (both negative for negative ordinals, so an hour can print as
    -1), put day numbers below 0 in 2010 (adding 365) and above 365 in 2012
    (subtracting 365), found the month on a 365-day calendar (month 0 when
    the day number is 0 or 366), and printed January days shifted back by 31
    (1 January is day -30).  Only 2010 to 2012 can appear.
    """
    o = F.col(ordinal)
    hour = o % 24
    d0 = F.expr(f"`{ordinal}` div 24")
    year = F.when(d0 < 0, 2010).when(d0 > 365, 2012).otherwise(2011)
    d = F.when(d0 < 0, d0 + 365).when(d0 > 365, d0 - 365).otherwise(d0)
    in_year = (d >= 1) & (d <= 365)
    date = F.date_add(F.lit(f"{ORDINAL_BASE_YEAR}-01-01").cast("date"), (d - 1).cast("int"))
    month = F.when(in_year, F.month(date)).otherwise(0)
    before = F.dayofyear(F.make_date(F.lit(ORDINAL_BASE_YEAR), F.greatest(month, F.lit(1)), F.lit(1))) - 1
    day = F.when(month == 0, d).when(month == 1, d - 31).otherwise(d - before)
    return F.format_string("%d/%d/%d-%d:00:00", year, month, day, hour)
