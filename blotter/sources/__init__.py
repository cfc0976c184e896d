"""Readers for the incident, ratings and log tables in Parquet, delimited text and raw lines."""
