"""Built-in queries: each takes ``(spark, source)`` and returns a DataFrame.

``source`` is a directory containing the input tables as ``NAME.parquet``. To query a store or use a
different model version or topic count, pass an :class:`~topicloom.queries.inputs.Archive` instead.
The source is never modified: a query that runs a job publishes its output to a new store in the
cluster's shared directory.

Queries that can be expressed in SQL have a DuckDB equivalent in the matching ``*_sql`` module, and
the tests compare the two results.
"""
