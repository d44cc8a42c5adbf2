"""Predefined queries. Each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` is the collector's export. Queries that do not read responses or file listings, or run a layer's job, also
accept a lake root and read from its tables. ``folder`` is never modified: queries that write tables use the shared
work folder and return the written data.

The files in ``sql/`` are independent DuckDB implementations of the same queries; the tests compare their results.
"""
