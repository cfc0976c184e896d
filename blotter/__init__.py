"""Spark analytics for public-safety incident records, ratings services and web logs.

The package reads raw incident exports, ratings files and access logs, derives
date fields with column expressions, counts and ranks incidents, loads keyed
tables with last-write-wins semantics, clusters communities with seeded
k-means and keeps running counts over streams.  Every job is a DataFrame plan
that Spark optimizes and distributes; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
