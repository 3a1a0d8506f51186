"""Batch jobs that load, modify and write tables, and their previews.

A job takes a Spark session, a ``source`` of tables and an ``output`` directory, which it manages as
a :class:`~coachyard.sources.warehouse.Warehouse`. If ``output`` is omitted, it writes to a new
directory under ``spark.checkpoint.dir``. Jobs that modify a table start from the version in the
output, if one exists; loads and derived tables read only the source. All jobs are idempotent: they
can be interrupted and rerun on the same output without losing or duplicating rows.
"""
