"""Predefined queries that each run one job or report on a directory of input tables.

A query is a function of ``(spark, tables)``. Queries that publish tables also accept ``output``,
the warehouse root, which defaults to a scratch directory removed when the application exits.

Where the result can be expressed in SQL, a DuckDB statement of the same name is stored alongside
the query and used as the reference in tests. See :mod:`billwright.queries.sql`.
"""
