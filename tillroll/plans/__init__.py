"""Predefined queries. Each takes a SparkSession and a raw data directory, and returns a DataFrame.

Queries that write tables or models use a new warehouse in the cluster's shared directory. The
`*_sql` modules hold reference implementations in DuckDB SQL, which the tests compare against.
"""
