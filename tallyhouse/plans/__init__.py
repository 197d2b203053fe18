"""Load jobs and reports, with one package per subject area.

In each package, ``queries`` runs the jobs and reports on a directory of Parquet tables, and
``duckdb_sql`` provides equivalent SQL that the tests use as a reference. The other modules
operate on DataFrames and take their thresholds and targets as arguments.
"""
