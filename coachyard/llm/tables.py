"""Helpers for reading corpus tables and building document keys."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, substring, unhex

MAX_DOC_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def read_optional_table(
    spark: SparkSession, source: str, name: str
) -> DataFrame | None:
    try:
        return read_corpus_table(spark, source, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def text_digest() -> Column:
    """Return ``digest``, a 128-bit hash of the full text. Null text is treated as empty."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16).alias("digest")


def doc_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key that orders null ids last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def wrap_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return struct("*").alias("row")


def unwrap_row(wrapped_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``new_columns``, replacing fields of the same name."""
    names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return wrapped_df.select(
        *[col("row")[name].alias(name) for name in names],
        *[column.alias(name) for name, column in new_columns.items()],
    )
