"""Test that salted joins and sliced windows preserve results while reducing partition skew."""

from random import Random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id
from coachyard.operators.joins import (
    skew_join,
    lookup,
    lookup_unsorted,
    prefilter_by_keys,
    filter_new_keys,
)
from coachyard.operators.literals import create_literal_df
from coachyard.operators.ordered import OrderedGroups
from coachyard.operators.sizing import (
    HOT_KEY_ROWS,
    hot_keys,
    is_broadcastable,
    measured,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    to_multiset,
    new_session_with_settings,
    to_tuples,
)


@pytest.fixture
def session(spark):
    """Return a session with no broadcasts, 32 shuffle partitions and sampled hot key detection."""
    sampling_conf = {HOT_KEY_ROWS: "5000", "spark.sql.shuffle.partitions": "32"}
    return new_session_with_settings(spark, LARGE_DATA_SETTINGS | sampling_conf)


def make_skewed_df(session, num_rows=90_000):
    """Build a DataFrame whose keys are one third 0, one third null and one third unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return session.range(num_rows, numPartitions=16).selectExpr("id", key_expr)


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_sampling_detects_only_hot_keys(session):
    by_key, by_id = hot_keys(make_skewed_df(session), [["key"], ["id"]])
    assert set(by_key) == set(
        session.sql("SELECT xxhash64(0L), xxhash64(NULL)").first()
    )
    assert by_id == []


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(huge, how, nulls_match):
    df = make_skewed_df(huge, 300)
    # The lookup table has a narrower join key type than the left side, and one duplicate key.
    lookup_df = create_literal_df(
        huge, "key int, tag string", [(0, "a"), (0, "b"), (None, "c"), (4, "d")]
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = df.join(
        renamed_df, expr("key <=> other" if nulls_match else "key = other"), how
    )
    assert to_multiset(lookup(df, lookup_df, "key", how, nulls_match)) == to_multiset(
        expected_df.drop("other")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_unsorted_join_matches_plain_join(either, how):
    df = make_skewed_df(either, 300)
    lookup_df = create_literal_df(
        either, "key int, tag string", [(0, "a"), (0, "b"), (None, "c"), (4, "d")]
    )
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"), expr("key = other"), how
    )
    assert to_multiset(lookup_unsorted(df, lookup_df, "key", how)) == to_multiset(
        expected_df.drop("other")
    )


def test_unsorted_join_distributes_hot_key_across_partitions(session):
    session.conf.set("spark.coachyard.taskBytes", "400000")
    lookup_df = session.range(90_000).selectExpr("id AS key", "-id AS tag")
    assert (
        max_partition_fraction(
            lookup_unsorted(make_skewed_df(session), lookup_df, "key")
        )
        < 0.2
    )


def test_salting_distributes_hot_key_across_partitions(session):
    df = make_skewed_df(session)
    lookup_df = session.range(90_000).selectExpr("id AS key", "-id AS tag")
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 0.33
    assert max_partition_fraction(lookup(df, lookup_df, "key")) < 0.2


def test_salting_distributes_hot_key_from_single_input_partition(session):
    lookup_df = session.range(90_000).selectExpr("id AS key", "-id AS tag")
    assert (
        max_partition_fraction(
            lookup(make_skewed_df(session).coalesce(1), lookup_df, "key")
        )
        < 0.1
    )


def test_skew_join_balances_partitions_when_right_side_is_skewed(session):
    steps_df = session.range(180_000).selectExpr("id DIV 2 AS key", "id AS step")
    joined_df = skew_join(steps_df, make_skewed_df(session), "key")
    baseline_df = steps_df.join(make_skewed_df(session), "key")
    assert (
        max_partition_fraction(joined_df)
        < 0.1
        < 0.4
        < max_partition_fraction(baseline_df)
    )
    assert to_multiset(joined_df) == to_multiset(baseline_df)


def test_large_table_is_prefiltered_by_join_keys(spark):
    session = new_session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    )
    existing_df = session.range(100_000)
    incoming_df = create_literal_df(session, "id bigint", [[5], [-5], [None]])
    assert to_tuples(prefilter_by_keys(existing_df, incoming_df, "id")) == [(5,)]
    assert to_multiset(filter_new_keys(incoming_df, existing_df, "id")) == {
        (-5,): 1,
        (None,): 1,
    }


def test_compression_does_not_make_large_table_broadcastable(spark):
    session = new_session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    )
    df = session.range(200_000).selectExpr("id", "array(repeat('x', 50)) AS tags")
    assert not is_broadcastable(measured(df.drop("id")))
    assert is_broadcastable(measured(df.where("id < 1000")))


def test_window_values_match_row_by_row_reference(either):
    rng = Random(3)
    rows = [
        (
            rng.choice([None, 1, 1, 1, 2, step]),
            step,
            rng.choice([None] * 30 + [-step, step]),
        )
        for step in range(400)
    ]
    expected = []
    for group, step, value in rows:
        preceding = [v for g, s, v in rows if g == group and s < step]
        preceding_non_null = [v for v in preceding if v is not None]
        following = [v for g, s, v in rows if g == group and s > step and v is not None]
        neighbours = (
            preceding_non_null[-1] if preceding_non_null else None,
            following[0] if following else None,
        )
        preceding_max = max(preceding_non_null, default=None)
        expected.append(
            (group, step, value, *neighbours, preceding_max, len(preceding) + 1)
        )

    rng.shuffle(rows)
    windowed = (
        OrderedGroups.of(
            create_literal_df(either, "g int, step int, v int", rows), ["g"], ["step"]
        )
        .with_previous(previous=col("v"))
        .with_next(following=col("v"))
        .with_greatest_before(greatest=col("v"))
        .with_position("position")
    )
    assert to_tuples(windowed.rows.orderBy("step")) == expected


def test_slicing_distributes_skewed_group_across_partitions(session):
    numbered_df = (
        OrderedGroups.of(make_skewed_df(session), ["key"], ["id"])
        .with_position("position")
        .rows
    )
    assert max_partition_fraction(numbered_df.where("position > 0")) < 0.2
    assert numbered_df.where("key = 0 AND position <> id / 3 + 1").isEmpty()
