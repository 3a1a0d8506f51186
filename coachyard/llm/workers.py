"""Helpers for running this package's Arrow UDFs on executors in size-bounded slices."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from coachyard.llm.arrays import batch_runs, lengths_to_offsets
from coachyard.scratch import new_scratch_path
from coachyard.sources.files import write_bytes_atomically

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on every executor, including executors added later."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'code')}.zip"
        write_bytes_atomically(spark, path, archive.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)


def iter_slices(values: pa.Array, slice_size: int) -> Iterator[slice]:
    """Yield row slices of about ``slice_size`` bytes or list elements, with at least one row each.

    Struct arrays are sized by their first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(values).fill_null(
        0
    )
    for start, end in batch_runs(lengths_to_offsets(lengths.to_numpy()), slice_size):
        yield slice(start, end)


def sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = 1 << 19,
) -> Callable[[Column], Column]:
    """Create an iterator Arrow UDF that applies ``func`` to slices of about ``slice_size`` bytes.

    Spark sizes its batches by row count. Slicing them keeps NumPy's temporary arrays small
    regardless of text length.
    """
    ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield func(batch[row_slice])

    return arrow_udf(apply, return_type)


def summary_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = 1 << 18,
) -> Callable[[Column], Column]:
    """Create a scalar variant of :func:`sliced_udf` for a function with small results.

    Spark runs each iterator UDF in its own worker process, whereas scalar UDFs can share one.
    """
    ship_package(spark)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in iter_slices(batch, slice_size)]
        )

    return arrow_udf(apply, return_type)
