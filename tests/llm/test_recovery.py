"""Test that results are unchanged when they are recomputed after executor loss."""

import pytest

from coachyard.llm import queries
from tests.support import to_multiset

SHUFFLING_QUERIES = [
    queries.document_shards,
    queries.chat_transcripts,
    queries.repeated_passages,
    queries.duplicate_classes,
]


def simulate_executor_loss(spark):
    """Discard the shuffle outputs and cached blocks of a local session's only executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("query", SHUFFLING_QUERIES)
def test_result_is_unchanged_after_executor_loss(spark, data_dir, query):
    result = query(spark, str(data_dir / "sf0.001"))
    before = to_multiset(result)
    simulate_executor_loss(spark)
    assert before and to_multiset(result) == before


def test_simulated_executor_loss_forces_shuffle_recomputation(spark):
    nondeterministic_expr = "reflect('java.util.UUID', 'randomUUID') AS id"
    shuffled_df = spark.range(4).selectExpr(nondeterministic_expr).repartition(2, "id")
    before = to_multiset(shuffled_df)
    assert to_multiset(shuffled_df) == before
    simulate_executor_loss(spark)
    assert to_multiset(shuffled_df) != before
