"""Ready-made queries, each a function of a session and a folder of Parquet tables.

A query that writes takes an ``out`` folder and uses a fresh one in the workspace by default.
The ``*_sql`` modules state the same results in DuckDB SQL, which the tests compare against.
"""
