"""The named analyses, each a function from input DataFrames to a result DataFrame.

Modules group them by subject: incidents, date fields, quality, reports,
ratings, recommendations, web logs, keyed loads, line ingestion, history, places,
clustering, approximate statistics, prediction and forecasting.  Beside many analyses sits a DuckDB SQL text
stating the same result, which the tests use as an independent check.
"""
