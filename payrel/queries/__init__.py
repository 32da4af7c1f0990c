"""Predefined queries, each taking a SparkSession and a folder of Parquet tables.

Queries that write data use scratch space and return what they read back. Where a result can be
expressed in plain SQL, a ``*_SQL`` constant next to the query holds the DuckDB equivalent. It is
the reference implementation, written for clarity over scale, and tests check the query against it.
"""
