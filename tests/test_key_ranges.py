"""Tests that key range filters enable Parquet data skipping without dropping matching keys."""

from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from coachyard import Warehouse
from coachyard.catalog.operational import OPERATIONAL
from coachyard.operators.conform import apply_column_defaults
from coachyard.operators.joins import KeySet, Lookup, lookup_selective
from coachyard.operators.key_ranges import SKIP_SCAN_BYTES, covering_ranges
from coachyard.operators.literals import create_literal_df
from coachyard.plans import constraints
from coachyard.plans.editing import StatementRejected, update_rows
from coachyard.scratch import materialize_bulk
from coachyard.sources.warehouse import Replace
from tests.meter import metered
from tests.support import to_multiset, change, deliver, new_session_with_settings

PAGE_ROWS = 100
DATA_SKIPPING_SETTINGS = {
    SKIP_SCAN_BYTES: "20000",
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    "spark.sql.autoBroadcastJoinThreshold": "20k",
}


@pytest.fixture(scope="module")
def skipping(spark):
    """Return a session where a few thousand rows count as large and span many Parquet pages."""
    return new_session_with_settings(spark, DATA_SKIPPING_SETTINGS)


@settings(max_examples=200)
@given(st.sets(st.integers(-40, 40), min_size=1, max_size=8), st.integers(1, 4))
def test_covering_ranges_minimize_total_width(ids, max_ranges):
    ids = sorted(ids)
    ranges = covering_ranges([(id_, id_) for id_ in reversed(ids)], max_ranges)
    assert len(ranges) <= max_ranges
    assert all(any(low <= id_ <= high for low, high in ranges) for id_ in ids)
    assert sum(high - low for low, high in ranges) == min(
        sum(
            ids[end - 1] - ids[start] for start, end in pairwise([0, *splits, len(ids)])
        )
        for splits in combinations(range(1, len(ids)), min(max_ranges, len(ids)) - 1)
    )


@pytest.mark.parametrize("size", [0, 1, 300])
def test_null_and_extreme_keys_match_exactly(spark, size):
    session = new_session_with_settings(spark, {SKIP_SCAN_BYTES: "0"})
    rng = Random(size)
    ids = [
        None,
        -(2**63),
        2**63 - 1,
        0,
        *(rng.randrange(-(2**40), 2**40) for _ in range(396)),
    ]
    rows = [
        (id_, rng.choice([None, -1, 2**31 - 1]), rng.choice([None, "a"])) for id_ in ids
    ]
    table_df = materialize_bulk(
        create_literal_df(session, "id long, part int, tag string", rows)
    )
    keys_df = create_literal_df(
        session, "id long, part int, tag string", rows[:size] * 2
    )
    assert to_multiset(KeySet(keys_df).matching(table_df)) == dict.fromkeys(
        rows[:size], 1
    )


@pytest.mark.parametrize("recent", [10, 10_000], ids=["broadcast", "beyond"])
def test_scan_skips_pages_without_matching_keys(skipping, tmp_path, output, recent):
    # Warehouse tables have precomputed hot keys. Other tables need a full scan to detect them.
    source_df = skipping.range(2**40, 2**40 + 400_000).selectExpr("id", "-id AS tag")
    table_df = Warehouse(skipping, output).store("t", source_df)
    ids_df = skipping.range(400_000 - recent, 400_000).union(
        skipping.range(0, 300_000, 50_000)
    )
    keys_df = materialize_bulk(
        ids_df.selectExpr(f"id + {2**40} AS id").union(skipping.range(1))
    )
    with metered(skipping, tmp_path) as metrics:
        assert KeySet(keys_df).matching(table_df).count() == recent + 6
        joined_df = lookup_selective(
            table_df, [Lookup(keys_df.withColumn("mark", lit(1)), ["id"])]
        )
        assert joined_df.count() == recent + 6
    # Allow for two scans (seven pages or the recent rows each) plus a few passes over the keys.
    assert metrics.rows_read < 20 * PAGE_ROWS + 20 * recent


def test_late_change_avoids_full_scan_of_table_and_log(skipping, tmp_path, output):
    def make_update(change_id, trip_id):
        return change(
            change_id,
            "trips",
            "U",
            trip_id=trip_id,
            trip_date="2017-01-01",
            **make_foreign_keys(change_id),
        )

    def make_foreign_keys(bus_id):
        return {"route_id": 1, "bus_id": bus_id}

    trips = [{"trip_id": n} for n in range(20_000)]
    initial_changes = [make_update(10 + n, n) for n in range(20_000)]
    source = deliver(tmp_path / "first", trips=trips, row_changes=initial_changes)
    constraints.enforce_reporting_constraints(skipping, source, output)

    late_source = deliver(
        tmp_path / "later", row_changes=[make_update(1, 500), make_update(30_000, 501)]
    )
    with metered(skipping, tmp_path) as metrics:
        constraints.enforce_reporting_constraints(skipping, late_source, output)
    assert 0 < metrics.rows_read < 10_000
    updated_df = (
        Warehouse(skipping, output).read("trips").where("trip_id IN (500, 501)")
    )
    assert to_multiset(updated_df.select("trip_id", "bus_id")) == {
        (500, 510): 1,
        (501, 30_000): 1,
    }


def test_update_avoids_full_scan_and_shuffle_of_table_and_parents(
    skipping, tmp_path, output
):
    ids_df = skipping.range(100_000).selectExpr(
        "id AS assignment_id", "id AS driver_id", "id AS trip_id"
    )
    warehouse = Warehouse(skipping, output)
    target_table = "DriverAssignments"
    warehouse.commit(
        {
            name: Replace(apply_column_defaults(ids_df, OPERATIONAL[name]))
            for name in ("Drivers", "Trips", target_table)
        }
    )
    keys_df = create_literal_df(skipping, "assignment_id long", [(500,), (99_999,)])
    next_driver, next_trip = (
        {column: col(column) + 1} for column in ("driver_id", "trip_id")
    )
    with metered(skipping, tmp_path) as metrics:
        with pytest.raises(StatementRejected) as exc_info:
            update_rows(warehouse, target_table, keys_df, next_driver | next_trip)
        update_rows(warehouse, target_table, keys_df, {"driver_id": lit(7)})
    assert list(exc_info.value.violations.values()) == [1, 1, 1]
    assert metrics.rows_read < 5000 and metrics.rows_shuffled < 500
    assert warehouse.read(target_table).where("driver_id = 7").count() == 3
