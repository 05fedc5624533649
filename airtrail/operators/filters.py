"""Acceptance filters of the hourly job: parameter, quality flag and site.

All three compare raw text exactly.  A null field means the cell was
absent: an absent parameter or flag passes, an absent site does not.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail.schema import CORE_SITES, OZONE, UNFLAGGED


def parameter_is(name: str = OZONE, keep_missing: bool = True) -> Column:
    c = F.col("param_name") == F.lit(name)
    return (F.col("param_name").isNull() | c) if keep_missing else F.coalesce(c, F.lit(False))


def unflagged(ok: str = UNFLAGGED) -> Column:
    return F.col("flag").isNull() | (F.col("flag") == F.lit(ok))


def site_in(sites: Iterable[str] = CORE_SITES) -> Column:
    return F.coalesce(F.col("site").isin(list(sites)), F.lit(False))


def filter_parameter(df: DataFrame, name: str = OZONE, keep_missing: bool = True) -> DataFrame:
    """Keep one pollutant; a row with no parameter cell passes by default."""
    return df.where(parameter_is(name, keep_missing))


def filter_unflagged(df: DataFrame, ok: str = UNFLAGGED) -> DataFrame:
    """Drop rows whose flag is present and is anything but `ok`."""
    return df.where(unflagged(ok))


def filter_sites(df: DataFrame, sites: Iterable[str] = CORE_SITES) -> DataFrame:
    """Keep listed sites, compared as text; an absent site is dropped."""
    return df.where(site_in(sites))


def filter_sites_from(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Keep rows whose site appears in a `sites` DataFrame (a semi-join).

    The planner broadcasts the site list when its size estimate is below the
    broadcast threshold and shuffles both sides otherwise.
    """
    return df.join(sites.select("site").where(F.col("site").isNotNull()), "site", "left_semi")


def accepted(df: DataFrame, name: str = OZONE, ok: str = UNFLAGGED,
             sites: Iterable[str] | None = CORE_SITES, keep_missing: bool = True) -> DataFrame:
    """Rows passing all three filters; `sites=None` skips the site list but
    still requires a site."""
    cond = parameter_is(name, keep_missing) & unflagged(ok)
    cond = cond & (site_in(sites) if sites is not None else F.col("site").isNotNull())
    return df.where(cond)
