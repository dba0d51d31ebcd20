"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables declared in ``tickstream.sources.tables``. Queries that
run a stream or write files use a new working directory and return the written output.

Each ``x_sql`` module holds DuckDB SQL reference implementations of the queries in module ``x``,
as constants named after them. The tests compare the results of the two.
"""
