"""Business jobs, with one package per line of business.

Each package contains its calculations and entry points, a `queries` module of predefined runs that
take `(spark, data_dir)`, and a `sql` module of equivalent DuckDB reference queries that the tests
use to cross-check the results.
"""
