from datetime import date

import pytest

from coachyard import Warehouse
from coachyard.cli import build_parser, main
from coachyard.registry import discover_jobs
from coachyard.reports.revenue import top_trips_by_revenue
from tests.support import assert_same_rows, to_multiset


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_options_are_passed_to_report(spark, messy, output):
    options = ["--year", "2017", "--months", "5", "6", "--k", "2", "--save", output]
    main(["top_trips_by_revenue", messy, *options])
    expected_df = top_trips_by_revenue(spark, messy, 2017, [5, 6], 2)
    assert_same_rows(spark.read.parquet(output), expected_df)


def test_options_are_parsed_to_parameter_types():
    arguments = ["build_ticket_facts", "in", "--output", "out", "--month", "2017-02-01"]
    assert build_parser().parse_args(arguments).month == date(2017, 2, 1)


def test_job_requires_output_and_prints_result(spark, messy, output, capsys):
    with pytest.raises(SystemExit):
        main(["repair_trip_dates", messy])
    main(["repair_trip_dates", messy, "--output", output])
    assert "repaired" in capsys.readouterr().out and "trips" in Warehouse(spark, output)


def test_warehouse_tables_override_extract_tables(spark, messy, tmp_path, output):
    main(["repair_trip_dates", messy, "--output", output, "--show", "0"])
    main(["check_ranges", output, messy, "--save", str(tmp_path / "findings")])
    tables = to_multiset(
        spark.read.parquet(str(tmp_path / "findings")).select("table_name")
    )
    assert ("payments",) in tables and ("trips",) not in tables


def test_missing_table_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="Path does not exist"):
        main(["check_lengths", str(tmp_path)])
