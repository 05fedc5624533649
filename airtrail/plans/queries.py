"""Named jobs over a data folder, each a function of (spark, data_dir).

`data_dir` holds the input tables as `<name>.parquet`: landed lines
(`reading_lines`), the cell store (`store_cells`), the import log and the
`monitors`, `sites` and `parameters` lookup tables.  Each function returns
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.operators.filters import accepted, filter_sites_from
from airtrail.operators.graph import connected_components, neighbour_links
from airtrail.functions.time import noleap_hour_ordinal
from airtrail.operators import reshape as R
from airtrail.operators.reshape import from_cells, with_measure
from airtrail.operators.series import hourly_mean
from airtrail.operators.stats import pairwise_correlation, sigma_clipped_means
from airtrail.plans import air_index, curation, learned, monitoring, revisions
from airtrail.plans import hourly as H
from airtrail.plans import imports as I
from airtrail.plans import jobs as J
from airtrail.plans import store_audit as A
from airtrail.operators.timeaxis import from_hour_ordinal, legacy_label, with_hour
from airtrail.plans import summaries as S
from airtrail.plans.jobs import HOURLY_FIELDS
from airtrail.plans.tables import load
from airtrail.schema import CARBON_MONOXIDE, CORE_SITES, OZONE, POLLUTANT_IDS, UNFLAGGED
from airtrail.sources.lines import split_readings

# Fields the jobs that pool sites or parameters read from the cell store.
POOLED_FIELDS = (*HOURLY_FIELDS, "region", "param_id")


# ---------------------------------------------------------------- store side

def store_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide readings of the cell store: newest version of each cell, one row
    per row key, absent cells null."""
    return from_cells(load(spark, data_dir, "store_cells"))


def export_store_to_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell store as one wide reading per row key (see `store_readings`)."""
    return store_readings(spark, data_dir)


def hourly_store_readings(spark: SparkSession, data_dir: str,
                          fields: tuple[str, ...] = HOURLY_FIELDS) -> DataFrame:
    """Wide store readings restricted to `fields`; only those cells are read
    from the store and shuffled."""
    return from_cells(load(spark, data_dir, "store_cells"), fields, with_version=False)


def hourly_ozone_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of unflagged ozone readings per core site and clock hour."""
    return H.hourly_report(hourly_store_readings(spark, data_dir), OZONE, CORE_SITES)


def carbon_monoxide_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly job with the carbon monoxide parameter filter."""
    return H.hourly_report(hourly_store_readings(spark, data_dir), CARBON_MONOXIDE, CORE_SITES)


def rolling_ozone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward nine-hour rolling mean of hourly ozone per core site, NA when
    a window is incomplete."""
    return H.rolling_report(hourly_store_readings(spark, data_dir))


def used_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unflagged store readings of every site and parameter, with typed hour
    and value; an impossible date or unreadable value of a used reading fails."""
    r = hourly_store_readings(spark, data_dir, POOLED_FIELDS).where(
        F.col("param_id").isNotNull() & F.col("site").isNotNull()
        & (F.col("flag").isNull() | (F.col("flag") == UNFLAGGED)))
    return with_measure(with_hour(r))


def hourly_means_all_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean and count of unflagged readings for every site and parameter."""
    return hourly_mean(used_readings(spark, data_dir), ("site", "param_id"), with_count=True)


def region_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean of unflagged ozone per region text, pooling its sites."""
    readings = hourly_store_readings(spark, data_dir, POOLED_FIELDS)
    r = H.accepted_readings(readings, OZONE, sites=None).where(F.col("region").isNotNull())
    return r.groupBy("region", "hour_ts").agg(
        F.avg("value").alias("mean"), F.count_distinct("site").alias("n_sites"),
        F.count(F.lit(1)).alias("n_readings"))


def network_hourly_means(spark: SparkSession, data_dir: str,
                         network: str = "near_road") -> DataFrame:
    """Hourly ozone means for the sites of one network, from the sites table."""
    members = load(spark, data_dir, "sites").where(F.array_contains("networks", network))
    r = accepted(hourly_store_readings(spark, data_dir), OZONE, UNFLAGGED, sites=None)
    r = filter_sites_from(r, members)
    return hourly_mean(with_measure(with_hour(r)))


def wide_hourly_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per site and hour with the main pollutants' means as columns.

    A single aggregation of the used readings: each column averages only
    its parameter's values, so no pivot or join of hourly tables is needed.
    """
    used = used_readings(spark, data_dir)
    cols = [F.avg(F.when(F.col("param_id") == pid, F.col("value"))).alias(name)
            for name, pid in POLLUTANT_IDS.items()]
    return used.groupBy("site", "hour_ts").agg(*cols)


def ozone_nitrogen_dioxide_correlation(spark: SparkSession, data_dir: str,
                                       min_common: int = 24) -> DataFrame:
    """Correlation of hourly ozone and nitrogen dioxide at sites measuring both."""
    w = wide_hourly_pollutants(spark, data_dir)
    both = F.col("o3").isNotNull() & F.col("no2").isNotNull()
    x, y = F.when(both, F.col("o3")), F.when(both, F.col("no2"))
    g = w.groupBy("site").agg(F.count_if(both).alias("n_common"), F.corr(x, y).alias("r"),
                              F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    return g.where(F.col("n_common") >= min_common).select(
        "site", "n_common", F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("r")).alias("r"))


def inter_site_correlation(spark: SparkSession, data_dir: str, min_common: int = 48) -> DataFrame:
    """Pearson correlation of hourly ozone for each pair of core sites."""
    return pairwise_correlation(hourly_ozone_means(spark, data_dir), "site", CORE_SITES,
                                min_common=min_common)


def sigma_clipped_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ozone means after iterative 3-sigma clipping within each hour."""
    acc = H.accepted_readings(hourly_store_readings(spark, data_dir))
    return sigma_clipped_means(acc, ["site", "hour_ts"], "value", 3.0, 3)


def site_metadata_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ozone means with site name, region, county and location."""
    sites = load(spark, data_dir, "sites").select(
        "site", "site_name", "region", "county", "latitude", "longitude")
    return hourly_ozone_means(spark, data_dir).join(sites, "site", "left")


def regional_rollup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly ozone means by county, by region and overall, as grouping sets."""
    sites = load(spark, data_dir, "sites").select("site", "region", "county")
    j = hourly_ozone_means(spark, data_dir).join(sites, "site").withColumn(
        "year", F.year("hour_ts"))
    g = j.groupingSets([["year", "region", "county"], ["year", "region"], ["year"]],
                       "year", "region", "county").agg(
        F.count(F.lit(1)).alias("n_hours"), F.count_distinct("site").alias("n_sites"),
        F.avg("mean").alias("mean"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "county").when(F.col("gid") == 1, "region").otherwise("all")
    return g.select("year", level.alias("level"), "region", "county", "n_hours", "n_sites", "mean")


def connected_site_groups(spark: SparkSession, data_dir: str, max_km: float = 15.0) -> DataFrame:
    """Clusters of sites linked by great-circle distances of at most `max_km`."""
    sites = load(spark, data_dir, "sites").select("site", "latitude", "longitude")
    links = neighbour_links(sites, max_km)
    comp = connected_components(sites, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        "site", F.col("component").alias("group_site"), "group_size")


def neighbor_site_gap_fill(spark: SparkSession, data_dir: str, max_km: float = 15.0) -> DataFrame:
    """Missing hours of each core site filled from neighbours' same-hour means."""
    hourly = hourly_ozone_means(spark, data_dir)
    sites = load(spark, data_dir, "sites").select("site", "latitude", "longitude")
    links = neighbour_links(sites, max_km).select(F.col("a").alias("site"), F.col("b").alias("nb"))
    holes = S.missing_hours(hourly).join(sites.select("site"), "site", "left_semi")
    nb_means = hourly.select(F.col("site").alias("nb"), "hour_ts", F.col("mean").alias("nb_mean"))
    filled = holes.join(links, "site").join(nb_means, ["nb", "hour_ts"])
    return filled.groupBy("site", "hour_ts").agg(
        F.avg("nb_mean").alias("mean"), F.count(F.lit(1)).alias("n_neighbors"))


def cell_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cells written more than once, oldest and newest values."""
    return A.cell_version_history(load(spark, data_dir, "store_cells"))


def sparse_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows lacking any of the twelve expected cells."""
    return A.sparse_rows(load(spark, data_dir, "store_cells"))


def store_duplicate_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stored under two or more row keys."""
    return A.duplicate_imports(store_readings(spark, data_dir))


def stratified_reading_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                              seed: int = 42) -> DataFrame:
    """Reproducible sample of store readings at the same rate for every site."""
    return A.stratified_sample(store_readings(spark, data_dir), fraction, seed)


def eight_hour_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard eight-hour rolling ozone average labelled by its first hour."""
    return H.eight_hour_means(hourly_ozone_means(spark, data_dir))


def daily_max_eight_hour_ozone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum eight-hour ozone average (MDA8) per core site."""
    return H.daily_max_eight_hour(eight_hour_rolling_means(spark, data_dir))


def annual_fourth_highest_mda8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourth-highest MDA8 per core site and year."""
    return S.annual_fourth_highest(daily_max_eight_hour_ozone(spark, data_dir))


def ozone_exceedance_days(spark: SparkSession, data_dir: str, threshold: float = 70.0) -> DataFrame:
    """Days whose MDA8 exceeds `threshold`."""
    return S.exceedance_days(daily_max_eight_hour_ozone(spark, data_dir), threshold)


def daily_max_hourly_ozone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest hourly ozone mean per core site and day, with the earliest hour reaching it."""
    return S.daily_max_hourly(hourly_ozone_means(spark, data_dir))


def daily_site_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean ozone per core site, each hour weighing the same."""
    return S.daily_site_means(hourly_ozone_means(spark, data_dir))


def monthly_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours covered, mean, lowest and highest hourly ozone per core site and month."""
    return S.monthly_site_summary(hourly_ozone_means(spark, data_dir))


def diurnal_ozone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average hourly ozone by hour of day per core site over the whole record."""
    return S.diurnal_profile(hourly_ozone_means(spark, data_dir))


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average hourly ozone by hour of day per core site, weekdays and weekends apart."""
    return S.weekday_weekend_profile(hourly_ozone_means(spark, data_dir))


def daily_hour_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with an ozone mean per core site and day; days with 18 or more are complete."""
    return S.daily_hour_completeness(hourly_ozone_means(spark, data_dir))


def hour_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hourly ozone row on the real-calendar and the 365-day integer hour axis."""
    return S.hour_ordinals(hourly_ozone_means(spark, data_dir))


def hours_from_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock hours recovered from the integer hour axes, to read tables that kept
    only ordinals; on the 365-day axis 29 February comes back as 1 March."""
    ordinals = hour_ordinals(spark, data_dir).select("site", "ordinal", "noleap_ordinal")
    both = from_hour_ordinal(ordinals, "ordinal", out="hour_ts")
    return from_hour_ordinal(both, "noleap_ordinal", "noleap", out="noleap_hour_ts")


def site_annual_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core sites ranked within each year by annual mean ozone, highest first."""
    return S.site_annual_ranking(hourly_ozone_means(spark, data_dir))


def top_hourly_peaks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest hourly ozone means per core site and year, ties kept."""
    return S.top_hourly_peaks(hourly_ozone_means(spark, data_dir), k)


def hourly_change_spikes(spark: SparkSession, data_dir: str, min_jump: float = 40.0) -> DataFrame:
    """Hour-to-hour ozone jumps of at least `min_jump`, a sign of instrument faults."""
    return S.hourly_change_spikes(hourly_ozone_means(spark, data_dir), min_jump)


def ozone_episodes(spark: SparkSession, data_dir: str, level: float = 75.0) -> DataFrame:
    """Runs of consecutive hours with ozone above `level` per core site."""
    return S.ozone_episodes(hourly_ozone_means(spark, data_dir), level)


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing hours inside each core site's ozone record."""
    return S.missing_hour_gaps(hourly_ozone_means(spark, data_dir))


def gap_filled_hourly_series(spark: SparkSession, data_dir: str, max_gap: int = 3) -> DataFrame:
    """Hourly ozone with gaps of at most `max_gap` hours filled on a straight line."""
    return S.gap_filled_series(hourly_ozone_means(spark, data_dir), max_gap)


def approx_hourly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of hourly ozone per core site and month."""
    return S.approx_percentiles(hourly_ozone_means(spark, data_dir))


def ozone_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of monthly mean ozone per core site, per year."""
    return S.trend_fit(monthly_site_summary(spark, data_dir))


# ---------------------------------------------------------------- lines side

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "reading_lines")


def upsert_readings_by_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings: latest-landed line per monitor, parameter and minute."""
    return I.current_readings(_lines(spark, data_dir))


def latest_reading_per_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last reading each analyzer sent."""
    return I.latest_per_monitor(_lines(spark, data_dir), load(spark, data_dir, "monitors"))


def store_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store readings against landed readings of the same monitor minute."""
    store = A.store_by_natural_key(store_readings(spark, data_dir))
    return I.reconcile_store(store, I.current_for_keys(_lines(spark, data_dir), store))


def import_reading_files(spark: SparkSession, data_dir: str, batch_id: str = "b0") -> DataFrame:
    """Stored readings of one import batch of all landed lines."""
    return I.keyed_readings(_lines(spark, data_dir), batch_id)


def bulk_load_cells(spark: SparkSession, data_dir: str,
                    version: int = 1_356_998_400_000) -> DataFrame:
    """Twelve versioned cells per importable landed line."""
    return I.cells_of_lines(_lines(spark, data_dir), version)


def resume_import_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of landed files without a finished import run."""
    return I.resumed_readings(_lines(spark, data_dir), load(spark, data_dir, "import_log"))


def line_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed lines with twelve or more fields, as raw readings."""
    return split_readings(_lines(spark, data_dir))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines as twelve raw text fields with their file and line number;
    lines with fewer than twelve fields are left out, headers kept."""
    return line_readings(spark, data_dir)


def latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell store as a scan sees it: only the newest version of each
    (row_key, family, qualifier), copies counted once."""
    return R.latest_cells(load(spark, data_dir, "store_cells"))


def lines_to_rolling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling ozone report straight from landed lines: every line counts."""
    return H.rolling_report(line_readings(spark, data_dir))


def hourly_mean_from_lines_by_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ozone mean per analyzer from landed lines."""
    acc = H.accepted_readings(line_readings(spark, data_dir))
    return hourly_mean(acc, ("site", "cams"), with_count=True)


def hourly_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ozone means written as the kept hourly text and read back."""
    return J.hourly_text_round_trip(spark, hourly_ozone_means(spark, data_dir))


def incremental_rolling_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling report refreshed after the batch of files without a finished run.

    The earlier state is the report of the lines of files with a `done` run;
    the new batch is every other file.  Only windows touching an hour with a
    new accepted reading are recomputed.
    """
    lines = _lines(spark, data_dir)
    done = I.done_files(load(spark, data_dir, "import_log"))
    old = lines.join(done, "source_file", "left_semi")
    new = lines.join(done, "source_file", "left_anti")
    acc_old = H.accepted_readings(split_readings(old))
    acc_new = H.accepted_readings(split_readings(new))
    hourly_before = hourly_mean(acc_old)
    report_before = H.rolling_from_hourly(hourly_before)
    acc_all = acc_old.unionByName(acc_new)
    _, report = J.refresh_report(hourly_before, report_before, acc_all, acc_new)
    return report


def legacy_label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolling report with the labels old reports printed for each row.

    Each label hour is placed on the 365-day axis of old reports and decoded
    as they decoded it, so rows can be matched with archived report text;
    `same` marks rows whose old label equals the true one.
    """
    report = rolling_ozone_report(spark, data_dir).withColumn(
        "noleap_ordinal", noleap_hour_ordinal("label_ts"))
    return report.select("site", "label_ts", "label", "noleap_ordinal",
                         legacy_label("noleap_ordinal").alias("legacy_label"),
                         "n_hours", "mean").withColumn(
        "same", F.col("label") == F.col("legacy_label"))


def legacy_rolling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-hour ozone report as older reports computed it, on the 365-day
    hour axis, to reconcile archived report numbers with current ones."""
    return H.legacy_rolling_report(hourly_ozone_means(spark, data_dir))


# ------------------------------------------------------- store and lines together

def apply_corrections_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cell versions for stored values and flags that landed files correct,
    so reports stop using outdated ones."""
    return revisions.corrected_cells(load(spark, data_dir, "store_cells"), _lines(spark, data_dir))


def unified_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings and landed lines as one history, each monitor minute once
    in its newest form, to retire the cell store."""
    return revisions.unified_history(load(spark, data_dir, "store_cells"), _lines(spark, data_dir))


def published_report_revisions(spark: SparkSession, data_dir: str,
                               as_of: datetime = datetime(2012, 7, 1)) -> DataFrame:
    """Rolling ozone figures published at `as_of` that corrections and late
    imports have changed since."""
    return revisions.report_revisions(load(spark, data_dir, "store_cells"), as_of)


# ------------------------------------------------------------ current readings

def stuck_value_runs(spark: SparkSession, data_dir: str, min_hours: float = 2) -> DataFrame:
    """Stretches in which an analyzer keeps repeating one unflagged value, the
    mark of a frozen sensor."""
    return monitoring.stuck_value_runs(upsert_readings_by_natural_key(spark, data_dir), min_hours)


def colocated_monitor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly differences between analyzers of one parameter at one site, to
    find drift that pooled hourly means hide."""
    return monitoring.monitor_agreement(upsert_readings_by_natural_key(spark, data_dir),
                                        load(spark, data_dir, "monitors"))


def daily_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily air quality index per site over five pollutants, with the one that sets it."""
    return air_index.daily_index(upsert_readings_by_natural_key(spark, data_dir))


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each reading is given its analyzer's history, to catch faults
    that nobody flagged."""
    return monitoring.anomaly_scores(upsert_readings_by_natural_key(spark, data_dir))


# ------------------------------------------------------------ learned models

def flag_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely quality review is to flag each of the newest readings, learned
    from the earlier ones."""
    return learned.flag_likelihoods(upsert_readings_by_natural_key(spark, data_dir))


def next_hour_ozone_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour ozone per core site, forecast from recent hours and other
    pollutants, beside what was then measured."""
    hourly = wide_hourly_pollutants(spark, data_dir).where(F.col("site").isin(*CORE_SITES))
    return learned.next_hour_forecast(hourly)


def site_clustering_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core sites grouped by the shape of their daily ozone cycle."""
    return learned.profile_clusters(diurnal_ozone_profile(spark, data_dir))


# ------------------------------------------------------------ curated tables

def analysis_ready_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings with units and one spelling of sites and flags, each
    analyzer minute once: the table analysts start with."""
    return curation.analysis_ready(_lines(spark, data_dir), load(spark, data_dir, "parameters"))


def reading_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each landed reading with the period in which it was
    current, so any past report can be reproduced."""
    return curation.validity_history(_lines(spark, data_dir)).drop("confirmed_at")


def rekey_cell_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell store under keys without salt, so readings imported twice stop
    counting twice."""
    return curation.rekeyed_cells(load(spark, data_dir, "store_cells"))


def store_import_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between a reading's clock time and its storing, for each import
    batch, to find slow imports."""
    return A.import_lag(load(spark, data_dir, "store_cells"))
