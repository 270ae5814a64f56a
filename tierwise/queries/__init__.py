"""Predefined queries on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output also take an ``output_dir``, which defaults to a new directory under the
cluster's shared directory. Each ``*_sql`` module defines the expected results of the corresponding
Spark module in DuckDB SQL.
"""

TOPICS = (
    "ledger",
    "customers",
    "profiles",
    "trading",
    "clusterings",
    "groupings",
    "segmentation",
    "feeds",
    "estimates",
)
