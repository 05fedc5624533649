"""Physical-plan checks: pushdown, pruning, no Python evaluation, no cross joins."""

from __future__ import annotations

import pytest

from airtrail.plans import imports
from airtrail.plans import queries as Q
from airtrail.plans.imports import current_readings, latest_per_monitor
from airtrail.plans.store_audit import cell_version_history
from airtrail.sources.lines import read_lines_table
from airtrail.sources.store import read_cells


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cell_filters_reach_the_scan(spark, sf001):
    plan = _plan(Q.hourly_ozone_means(spark, sf001))
    assert "PushedFilters: [Or(" in plan and "EqualTo(family,date)" in plan


def test_lines_scan_reads_only_the_line(spark, sf001):
    plan = _plan(Q.lines_to_rolling_report(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize("name", ["rolling_ozone_report", "lines_to_rolling_report",
                                  "upsert_readings_by_natural_key", "daily_max_eight_hour_ozone",
                                  "hourly_means_all_parameters"])
def test_core_plans_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_store_pivot_needs_one_exchange(spark, sf001):
    plan = Q.export_store_to_wide_table(spark, sf001)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert text.count("Exchange") == 1


@pytest.mark.parametrize("name", ["connected_site_groups", "neighbor_site_gap_fill",
                                  "inter_site_correlation", "store_line_reconciliation",
                                  "site_metadata_enrichment"])
def test_no_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["network_hourly_means", "site_metadata_enrichment",
                                  "regional_rollup_summary"])
def test_small_site_table_is_broadcast_by_its_size(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_current_readings_are_sorted_in_shuffle_partitions_only(spark, sf001):
    plan = _plan(current_readings(read_lines_table(spark, f"{sf001}/reading_lines.parquet")))
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]


def test_more_lines_are_sorted_by_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(imports, "LINES_PER_TASK", 100)
    lines = read_lines_table(spark, f"{sf001}/reading_lines.parquet")
    assert current_readings(lines).rdd.getNumPartitions() == -(-lines.count() // 100)


def test_only_last_minutes_are_sorted_for_the_latest_reading(spark, sf001):
    lines = read_lines_table(spark, f"{sf001}/reading_lines.parquet")
    plan = _plan(latest_per_monitor(lines, spark.read.parquet(f"{sf001}/monitors.parquet")))
    assert "BroadcastHashJoin" in plan.rsplit("SortAggregate", 1)[1]


def test_cell_versions_need_one_exchange(spark, sf001):
    assert _plan(cell_version_history(read_cells(spark, f"{sf001}/store_cells.parquet"))).count("Exchange") == 1
