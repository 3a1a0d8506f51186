"""Intermediate results, kept in the folder that the cluster names in ``spark.checkpoint.dir``.

That folder is shared, so what is written there outlives the loss of any executor.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a scratch directory."""
    return f"{_scratch_root(spark).rstrip('/')}/coachyard/{prefix}-{uuid4().hex}"


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coachyard-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and read the result back from Parquet.

    This truncates the lineage like a checkpoint, but also allows column pruning and gives Spark
    size statistics for choosing a join strategy. Compression is disabled because millions of
    repetitive rows could otherwise fall below the broadcast threshold.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="none"
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bulk(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> DataFrame:
    """Like :func:`materialize`, but compressed like a source table, for full copies of feeds.

    The result is read back with the ``reader`` session, if provided.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "bulk")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
