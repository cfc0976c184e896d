"""Reusable DataFrame operators: filters, aggregates, rankings, keyed tables and k-means."""
