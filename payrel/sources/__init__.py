"""Readers and writers: Parquet, CSV deliveries, published tables and relational databases."""
