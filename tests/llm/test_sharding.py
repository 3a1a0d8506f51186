from collections import Counter
from math import comb

import numpy as np
import pytest

from coachyard.llm.sharding import (
    CommunicationMatrix,
    draw_without_replacement,
    compute_partition_sizes,
    shuffle_into_shards,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, to_tuples


def test_draw_without_replacement_is_hypergeometric():
    rng = np.random.default_rng(0)
    counts = Counter(
        draw_without_replacement(rng, np.array([3, 5]), 4)[0] for _ in range(7000)
    )
    for k in range(4):
        assert counts[k] / 7000 == pytest.approx(
            comb(3, k) * comb(5, 4 - k) / 70, abs=0.02
        )


def test_independently_computed_matrix_rows_have_exact_marginals_at_trillion_scale():
    source_sizes = np.array([4 * 10**12, 0, 17, 10**12, 3 * 10**9])
    matrix = CommunicationMatrix(
        source_sizes, compute_partition_sizes(source_sizes.sum(), 7), seed=-3
    )
    rows = np.array([matrix.row(source) for source in range(5)])
    assert rows.min() >= 0
    assert rows.sum(axis=1).tolist() == source_sizes.tolist()
    assert rows.sum(axis=0).tolist() == matrix.targets.tolist()


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(spark):
    df = spark.range(0, 8003, numPartitions=5)
    assignments = to_tuples(shuffle_into_shards(df, 4, seed=1))
    assert sorted(id_ for id_, _, _ in assignments) == list(range(8003))
    for shard, size in enumerate([2001, 2001, 2001, 2000]):
        slots, ids = np.array(
            sorted(
                (slot, id_)
                for id_, row_shard, slot in assignments
                if row_shard == shard
            )
        ).T
        assert slots.tolist() == list(range(size))
        assert abs(np.corrcoef(slots, ids)[0, 1]) < 0.1
        assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.1
        assert ids.mean() == pytest.approx(4001, abs=200)
    assert to_multiset(shuffle_into_shards(df, 4, seed=1)) == Counter(assignments)
    assert to_multiset(shuffle_into_shards(df, 4, seed=2)) != Counter(assignments)


def test_assigns_all_edge_case_rows_with_more_shards_than_rows(spark):
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), 20
    )
    assert to_multiset(sharded_df.select("doc_id", "text")) == Counter(
        make_edge_case_rows()
    )
    assert sorted(to_tuples(sharded_df.select("shard", "slot"))) == [
        (n, 0) for n in range(len(make_edge_case_rows()))
    ]
    assert_conflicting_columns_preserved(sharded_df)


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(shuffle_into_shards(documents(spark, []), 3)) == []
