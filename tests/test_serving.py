"""Tests for materialized reports, fact tables, aggregates and views."""

from datetime import date
from decimal import Decimal

from coachyard import Warehouse, open_tables
from coachyard.plans import changes, cleaning, publishing, serving
from coachyard.reports.views import VIEWS, city_trips_by_gender
from coachyard.statements import sql_statement
from tests.support import (
    assert_same_rows,
    to_multiset,
    change,
    deliver,
    run_sql,
    stopping_before_commit,
    to_tuples,
)


def test_restarted_suite_runs_only_missing_reports(spark, messy, output):
    with stopping_before_commit(9):
        serving.run_report_suite(spark, messy, output)
    assert len(Warehouse(spark, output).names()) == 8

    counts = dict(to_tuples(serving.run_report_suite(spark, messy, output)))
    warehouse = Warehouse(spark, output)
    assert warehouse.version == len(counts) == 21
    for report in serving.BUSINESS_REPORTS:
        expected = run_sql(messy, sql_statement(report))
        assert_same_rows(warehouse.read(report.__name__), expected)
        assert counts[report.__name__] == expected.num_rows


def test_changed_source_overwrites_reports_even_with_empty_results(
    spark, messy, empty, output
):
    serving.run_report_suite(spark, messy, output)
    counts_df = serving.run_report_suite(spark, empty, output)
    assert counts_df.count() == 21
    assert to_tuples(counts_df.where("row_count > 0")) == [("age_discount_total", 1)]


def test_fact_rebuild_overwrites_only_requested_month_partition(
    spark, tmp_path, output
):
    def make_tickets(price):
        dates = enumerate(["2017-01-31", "2017-02-01", None])
        return [
            {"ticket_id": n, "purchase_date": d, "final_price": price} for n, d in dates
        ]

    old_source, new_source = (
        deliver(tmp_path / price, tickets=make_tickets(price)) for price in "12"
    )
    serving.build_ticket_facts(spark, old_source, output)
    for _ in range(2):
        facts_df = serving.build_ticket_facts(
            spark, new_source, output, month=date(2017, 2, 14)
        )
        assert to_multiset(facts_df.select("ticket_id", "final_price")) == {
            (0, 1): 1,
            (1, 2): 1,
            (2, 1): 1,
        }
    assert all("purchase_month=" in file for file in facts_df.inputFiles())


def test_revenue_refresh_applies_changes_exactly_once_after_restart(
    spark, messy, output
):
    refresh = serving.refresh_revenue_after_changes
    with stopping_before_commit(2):
        refresh(spark, messy, output)
    assert Warehouse(spark, output).names() == [serving.ROUTE_REVENUE]
    for _ in range(2):
        assert_same_rows(
            refresh(spark, messy, output), run_sql(messy, sql_statement(refresh))
        )


def test_revenue_is_recomputed_after_another_job_rewrites_tickets(
    spark, tmp_path, output
):
    def refresh_totals():
        totals_df = serving.refresh_revenue_after_changes(spark, source, output)
        return to_tuples(totals_df.select("tickets_after", "revenue_after"))

    sale = {"trip_id": 1, "purchase_date": "2017-01-01"}
    source = deliver(
        tmp_path,
        trips=[{"trip_id": 1, "route_id": 5}],
        tickets=[sale | {"ticket_id": 1, "final_price": "-3"}],
        row_changes=[change(1, "tickets", "I", ticket_id=2, final_price="10", **sale)],
    )
    assert refresh_totals() == [(2, Decimal(7))]
    cleaning.delete_invalid_tickets(spark, source, output)
    assert refresh_totals() == [(1, Decimal(10))]


def test_views_switch_to_updated_tables_only_after_commit(
    spark, messy, tmp_path, output
):
    reference_output = str(tmp_path / "steps")
    changes.apply_guarded_changes(spark, messy, reference_output)
    cleaning.repair_trip_dates(spark, messy, reference_output)
    updated_tables = open_tables(spark, messy).updated_by(
        Warehouse(spark, reference_output)
    )

    session = spark.newSession()
    with stopping_before_commit():
        serving.refresh_views_after_changes(session, messy, output)
    assert not any(session.catalog.tableExists(view.name) for view in VIEWS)

    serving.refresh_views_after_changes(session, messy, output)
    stages_df = serving.refresh_views_after_changes(session, messy, output)
    for stage, tables in (("before", messy), ("after", updated_tables)):
        actual_df = stages_df.where(f"stage = '{stage}'").drop("stage")
        assert_same_rows(actual_df, city_trips_by_gender(spark, tables))
    for view in VIEWS:
        assert_same_rows(session.table(view.name), view.query(spark, updated_tables))


def test_fingerprint_changes_with_source_files(spark, tmp_path):
    tables = open_tables(spark, deliver(tmp_path / "an extract"))
    initial_fingerprint = tables.fingerprint("tickets", "trips")
    assert tables.fingerprint("tickets", "trips") == initial_fingerprint
    deliver(tmp_path / "an extract", tickets=[{"ticket_id": 1}])
    assert tables.fingerprint("tickets", "trips") != initial_fingerprint


def test_catalog_views_are_visible_across_sessions_and_reflect_new_batches(
    spark, messy, empty, output
):
    publishing.publish_catalog(open_tables(spark, empty), output)
    publishing.append_tickets(open_tables(spark, messy)["tickets"])
    summary_df = publishing.serve_current_views(spark, messy, output)
    totals = dict(
        to_tuples(
            summary_df.where(f"view_name = '{VIEWS[0].name}'").select(
                "delivery", "measure_total"
            )
        )
    )
    assert 0 < totals[1] < totals[2]
    reader_session = spark.newSession()
    for view in VIEWS:
        expected = run_sql(messy, sql_statement(view.query))
        assert_same_rows(
            reader_session.table(f"{publishing.DATABASE}.{view.name}"), expected
        )
        assert (
            2,
            view.name,
            len(expected),
            sum(expected[view.measure].to_pylist()),
        ) in to_multiset(summary_df)
