"""Jobs exposed as functions that take a Spark session and a data directory of named Parquet tables.

Tables and models written by a query go to the directory set in `spark.marquee.queryOutputDir`, which should be
unique to each query. If it is unset, they are temporary and last only for the lifetime of the application.

Queries expressible in SQL have an adjacent constant with the equivalent DuckDB SQL, and the tests compare the results.
"""
