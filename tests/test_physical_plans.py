"""Tests for physical plan properties that determine whether queries scale to very large tables."""

import re

import pytest

from coachyard import open_tables
from coachyard.plans.serving import BUSINESS_REPORTS
from coachyard.quality import rows
from coachyard.quality.keys import check_foreign_keys
from coachyard.reports import occupancy, passengers, revenue, views
from coachyard.reports.common import ROLLUPS
from coachyard.scratch import materialize_bulk

QUERIES = [*BUSINESS_REPORTS, *(view.query for view in views.VIEWS)]


@pytest.fixture
def plan_of(huge, messy, capsys):
    """Return a function that captures a query's physical plan with all tables treated as large."""

    def explain(query):
        query(huge, messy).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_reports_avoid_python_udfs_cross_joins_and_forced_broadcasts(plan_of, query):
    plan = plan_of(query)
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoopJoin|BroadcastExchange", plan
    )
    assert "ReadSchema" in plan and "customer_name" not in plan


def test_date_filters_are_pushed_down_through_salted_join(plan_of):
    plan = plan_of(passengers.top_customers_after_hour)
    assert "_salt" in plan
    assert "GreaterThanOrEqual(boarding_date,2016-01-01)" in plan
    assert "LessThan(boarding_date,2016-05-01)" in plan


def test_ticket_count_uses_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of(occupancy.trips_in_load_band)
    assert "ReadSchema: struct<trip_id:bigint>" in plan and "partial_count" in plan


def test_top_k_queries_avoid_full_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of(revenue.top_trips_by_revenue)
    assert "WindowGroupLimit" in plan_of(views.top_routes_by_weekday)


def test_range_checks_are_pushed_down_to_parquet(plan_of):
    assert "LessThan(final_price,0.00)" in plan_of(rows.check_ranges)


def count_table_scans(df, table_name):
    leaf_seq = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [leaf_seq.apply(i) for i in range(leaf_seq.size())]
    files_per_scan = [
        leaf.relation().inputFiles()
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    ]
    return sum(
        any(f"/{table_name}.parquet" in file for file in files)
        for files in files_per_scan
    )


def test_foreign_key_check_scans_tickets_once_as_child_and_once_as_parent(huge, messy):
    assert count_table_scans(check_foreign_keys(huge, messy), "tickets") == 2


def test_report_suite_scans_tickets_eight_times(spark, messy):
    tables = open_tables(spark, messy)
    rollup_dfs = {
        rollup.name: materialize_bulk(rollup.summed(tables)) for rollup in ROLLUPS
    }
    report_dfs = [
        report(spark, tables.replacing(**rollup_dfs)) for report in BUSINESS_REPORTS
    ]
    assert (
        len(ROLLUPS) + sum(count_table_scans(df, "tickets") for df in report_dfs) == 8
    )
