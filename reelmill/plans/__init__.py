"""Batch jobs and reports.

Each module defines functions that operate on DataFrames or a `Lake`, followed by `run_<name>(spark, inputs)`
entry points that apply them to the input tables. The matching `_sql` module provides reference queries in
DuckDB SQL, which the tests use to verify the Spark results.
"""
