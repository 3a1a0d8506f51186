"""Write a stream's micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from coachyard.operators.literals import create_empty_like
from coachyard.scratch import materialize_bulk
from coachyard.sources.warehouse import Warehouse, Write


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    build_writes: Callable[[DataFrame], Mapping[str, Write]],
) -> DataFrame:
    """Commit the writes for all available micro-batches and return the table ``table_name``.

    The batch id is committed atomically with its writes. If Spark replays a batch because the job
    stopped before its checkpoint was updated, the batch is recognised and skipped.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # Evaluate the batch exactly once, even if skipped, so streaming state advances. Reading it
        # back through the caller's session restores adaptive execution, which streaming disables.
        materialized_df = materialize_bulk(batch, reader=warehouse.spark)
        if batch_id > warehouse.marks.get(table_name, -1):
            warehouse.commit(
                build_writes(materialized_df), marks={table_name: batch_id}
            )

    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.folder}/_streams/{table_name}")
        .foreachBatch(commit_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if table_name not in warehouse:
        # No input files have arrived yet, so create the tables from an empty batch.
        warehouse.commit(build_writes(create_empty_like(stream_df)))
    return warehouse.read(table_name)
