"""Test that rows read, shuffled and sampled scale with the change size, not the table size."""

from collections import Counter
from pathlib import Path
from random import Random
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from coachyard import Warehouse
from coachyard.operators import statistics
from coachyard.operators.joins import (
    KeySet,
    Lookup,
    lookup,
    lookup_selective,
    filter_new_keys,
)
from coachyard.operators.literals import create_literal_df
from coachyard.operators.mutations import REMOVED
from coachyard.operators.sizing import HOT_KEY_ROWS, hot_keys, is_broadcastable
from coachyard.plans import constraints
from coachyard.scratch import materialize_bulk
from coachyard.sources import warehouse as storage
from coachyard.sources.buckets import BUCKET_COLUMN, BUCKET_ROWS_CONF
from coachyard.sources.warehouse import Append, Replace, Upsert
from coachyard.statements import sql_statement
from coachyard.streaming import sales
from tests.meter import metered
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    to_multiset,
    change,
    deliver,
    run_sql,
    new_session_with_settings,
)

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
BLOOM_FILTER_BITS_CONF = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"


def test_small_payment_batch_reads_only_matching_buckets(spark, tmp_path, output):
    session = new_session_with_settings(spark, {BUCKET_ROWS_CONF: "100"})
    ticket_fields = {
        "customer_id": 1,
        "purchase_date": "2017-01-01",
        "purchase_time": 0,
    }
    payment_fields = {"status": "Completed", "updated_at": "2017-01-01 01:00"}

    def make_payments(ticket_ids):
        return [payment_fields | {"payment_id": n, "ticket_id": n} for n in ticket_ids]

    backlog = [ticket_fields | {"ticket_id": n} for n in range(12_800)]
    source = deliver(
        tmp_path, tickets=backlog, payments=make_payments(range(12_800, 25_600))
    )
    sales.stream_unpaid_tickets(session, source, output)
    for name in (sales.UNPAID_TICKETS, sales.EARLY_PAYMENTS):
        assert len(list(Path(output, name).glob(f"*/{BUCKET_COLUMN}=*"))) == 128

    deliver(tmp_path, payments=make_payments(range(10)))
    with metered(session, tmp_path) as metrics:
        unpaid_df = sales.stream_unpaid_tickets(session, source, output)
    # Each scan reads ten buckets of about 100 rows: one scan of payments, up to three of tickets.
    assert 1000 < metrics.rows_read < 4 * 1100 + 300
    assert to_multiset(unpaid_df.select("ticket_id")) == {
        (n,): 1 for n in range(10, 12_800)
    }


@pytest.mark.parametrize("max_folders", [2, storage.MAX_FOLDERS])
def test_read_by_keys_matches_filtered_table(spark, output, monkeypatch, max_folders):
    monkeypatch.setattr(storage, "MAX_FOLDERS", max_folders)
    session = new_session_with_settings(spark, {BUCKET_ROWS_CONF: "8"})
    warehouse = Warehouse(session, output)

    def make_df(ids, tag):
        return create_literal_df(
            session, "id long, tag string", [(n, f"{tag}{n}") for n in ids]
        )

    warehouse.commit({"t": Replace(make_df([*range(60), None], "a"), bucket_by=["id"])})
    changes_df = make_df(range(0, 40, 2), "b").selectExpr(
        "*", f"id % 4 = 0 AS {REMOVED}"
    )
    warehouse.commit({"t": Upsert(changes_df, ["id"])})
    warehouse.commit({"t": Append(make_df([4, 70], "c"))})
    # Upserting on a non-bucket column changes the bucket key (id) of the matched rows.
    rekeyed_df = create_literal_df(
        session, "id long, tag string", [(80, "a5"), (3, "a9")]
    )
    warehouse.commit({"t": Upsert(rekeyed_df, ["tag"])})

    keys_df = create_literal_df(
        session, "id int", [[n] for n in (2, 3, 4, 5, 8, 70, 80, 99, None, 2)]
    )
    expected = [
        (2, "b2"),
        (3, "a3"),
        (3, "a9"),
        (4, "c4"),
        (70, "c70"),
        (80, "a5"),
        (None, "aNone"),
    ]
    assert to_multiset(warehouse.read("t", keys_df)) == Counter(expected)
    assert warehouse.read("t", keys_df.limit(0)).isEmpty()
    assert warehouse.read("t").count() == 53


@pytest.fixture(scope="module")
def beyond_broadcast(spark):
    """Return a 400,000-row table and 4,000 keys that exceed the broadcast threshold."""
    session = new_session_with_settings(spark, {BROADCAST_THRESHOLD_CONF: "2k"})
    table_df = materialize_bulk(
        session.range(400_000).selectExpr("nullif(id, 7) AS id", "-id AS tag")
    )
    keys_df = session.range(-1000, 399_000, 100).selectExpr(
        "CAST(nullif(id, 0) AS int) AS id"
    )
    return table_df, materialize_bulk(keys_df)


def test_keys_above_broadcast_threshold_avoid_full_table_shuffle(
    beyond_broadcast, tmp_path
):
    table_df, keys_df = beyond_broadcast
    expected = {(n, -n): 1 for n in range(100, 399_000, 100)}
    assert not is_broadcastable(KeySet(keys_df).keys)
    with metered(table_df.sparkSession, tmp_path) as baseline_metrics:
        assert to_multiset(table_df.join(keys_df, "id", "left_semi")) == expected
    with metered(table_df.sparkSession, tmp_path) as filtered_metrics:
        assert to_multiset(KeySet(keys_df).matching(table_df)) == expected | {
            (None, -7): 1
        }
        assert filter_new_keys(keys_df, table_df, "id").count() == 11
        joined_df = lookup_selective(
            table_df, [Lookup(keys_df.withColumn("mark", lit(1)), ["id"])]
        )
        assert to_multiset(joined_df.drop("mark")) == expected
    assert (
        baseline_metrics.rows_shuffled > 400_000
        and filtered_metrics.rows_shuffled < 12 * 4000
    )


def test_keys_above_bloom_filter_capacity_match_exactly(spark):
    session = new_session_with_settings(
        spark, {BROADCAST_THRESHOLD_CONF: "-1", BLOOM_FILTER_BITS_CONF: "64"}
    )
    key_set = KeySet(session.range(0, 1000, 10))
    assert key_set.candidates(session.range(500)).count() == 500
    assert to_multiset(key_set.matching(session.range(500))) == {
        (n,): 1 for n in range(0, 500, 10)
    }


def test_incremental_uniqueness_check_shuffles_only_affected_values(
    spark, tmp_path, output
):
    session = new_session_with_settings(
        spark, {BROADCAST_THRESHOLD_CONF: "30k", BUCKET_ROWS_CONF: "1000"}
    )

    # The email addresses are synthetic.
    def make_insert(customer_id, username):
        return change(
            customer_id,
            "customers",
            "I",
            customer_id=customer_id,
            email=f"{username}@example.test",
        )

    existing_customers = [
        {"customer_id": -n, "email": f"old{n}@example.test"} for n in range(1, 10_001)
    ]
    first_batch = [make_insert(n, f"new{n}") for n in range(10, 10_010)]
    source = deliver(
        tmp_path / "all", customers=existing_customers, row_changes=first_batch
    )
    constraints.enforce_reporting_constraints(session, source, output)

    # One late insert supersedes an applied insert, two are duplicates, and one has no conflict.
    second_batch = [
        make_insert(1, "NEW77"),
        make_insert(20_000, "new78"),
        make_insert(20_001, "old5"),
        make_insert(2, "x"),
    ]
    incremental_source = deliver(tmp_path / "later", row_changes=second_batch)
    with metered(session, tmp_path) as metrics:
        verdicts_df = constraints.enforce_reporting_constraints(
            session, incremental_source, output
        )
    assert 0 < metrics.rows_shuffled < 500
    rejected_df = verdicts_df.where("NOT accepted").select(
        "statement_id", "broken_rules"
    )
    assert to_multiset(rejected_df) == {
        (77, "6"): 1,
        (20_000, "6"): 1,
        (20_001, "6"): 1,
    }
    customers_df = (
        Warehouse(session, output)
        .read("customers")
        .where("customer_id IN (1, 2, 77, 78)")
    )
    assert to_multiset(customers_df.select("customer_id")) == {
        (1,): 1,
        (2,): 1,
        (78,): 1,
    }

    deliver(tmp_path / "all", row_changes=second_batch)
    expected = run_sql(source, sql_statement(constraints.contested_unique_values))
    assert_same_rows(constraints.contested_unique_values(session, output), expected)


@pytest.fixture
def samples():
    """Clear the statistics cache and record the input files of each hot key sampling pass."""
    statistics._get_cached_profile.cache_clear()
    sampling_passes = []

    def spy_hot_keys(rows, keys):
        if keys:
            sampling_passes.append(tuple(sorted(rows.inputFiles())))
        return hot_keys(rows, keys)

    with mock.patch.object(statistics, "hot_keys", spy_hot_keys):
        yield sampling_passes


def test_statistics_are_persisted_per_table_version(spark, output, samples):
    session = new_session_with_settings(
        spark, LARGE_DATA_SETTINGS | {HOT_KEY_ROWS: "5000"}
    )

    def make_skewed_df(key):
        return session.range(30_000).selectExpr(
            "id", f"IF(id % 3 = 0, {key}, id) AS key"
        )

    def find_hot_keys_with_cold_cache():
        statistics._get_cached_profile.cache_clear()
        df = (
            Warehouse(session, output)
            .read("t")
            .where("id > 5")
            .selectExpr("key AS renamed")
        )
        return set(statistics.find_hot_join_keys(df, [["renamed"]])[0])

    first_hash, second_hash = session.sql("SELECT xxhash64(-1L), xxhash64(-2L)").first()
    Warehouse(session, output).commit({"t": Replace(make_skewed_df(-1))})
    assert (find_hot_keys_with_cold_cache(), len(samples)) == ({first_hash}, 1)
    Warehouse(session, output).commit({"t": Append(make_skewed_df(-2))})
    assert (find_hot_keys_with_cold_cache(), len(samples)) == (
        {first_hash, second_hash},
        2,
    )


def test_source_statistics_are_not_reused_after_fan_out_or_for_derived_keys(spark):
    session = new_session_with_settings(
        spark, LARGE_DATA_SETTINGS | {HOT_KEY_ROWS: "5000"}
    )
    uniform_df = materialize_bulk(session.range(30_000).selectExpr("id", "id AS key"))
    skewed_df = materialize_bulk(
        session.range(30_000).selectExpr("id * (id % 2) AS id")
    )
    zero_hash = list(session.sql("SELECT xxhash64(0L)").first())
    for df, expected in [
        (lookup(uniform_df, session.range(9), "id"), []),
        (uniform_df.join(skewed_df, "id"), zero_hash),
        (lookup(skewed_df, uniform_df, "id"), zero_hash),
        (uniform_df.selectExpr("key * (key % 2) AS key"), zero_hash),
        (
            uniform_df.selectExpr("key", "explode(sequence(1, IF(key = 0, 20000, 1)))"),
            zero_hash,
        ),
        (uniform_df.select("key").union(skewed_df), zero_hash),
    ]:
        assert statistics.find_hot_join_keys(df, [["key"]]) == [expected]
