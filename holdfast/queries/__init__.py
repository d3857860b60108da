"""Predefined queries over a folder of stored tables, each a function of `(spark, tables)`.

An optional third argument overrides the default settings, which the query docstrings assume.
Queries that write output use a new subfolder of the cluster's shared folder; call the corresponding
job in `holdfast.plans` to choose the output path.

Each `*_sql` module provides independent reference implementations in DuckDB SQL, over views named
after the tables. The tests compare the Spark and DuckDB results.
"""
