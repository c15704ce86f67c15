"""Predefined queries with the signature ``query(spark, folder)`` over a folder of Parquet tables.

``lesionlake.sources.tables`` describes the tables. Queries that write data use a new scratch folder
and never modify their input. The ``*_SQL`` constants are independent reference implementations in
DuckDB SQL, which the tests compare against the Spark results.
"""
