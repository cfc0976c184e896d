"""The project's scalar functions, callable by name from SQL.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN <expr>``), not
Python UDFs: the body is a built-in expression that Spark inlines into the
plan, so a query calling them keeps whole-stage code generation and never
ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from blotter.functions.dates import DATE_TIME_PATTERN, INVALID_MONTH, MONTH_ABBREVIATIONS, MONTH_TOKEN_PATTERN


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly (quotes and backslashes escaped)."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


_MONTHS = "array(" + ", ".join(sql_string(m) for m in MONTH_ABBREVIATIONS) + ")"
_TOKEN = f"regexp_extract(d, {sql_string(DATE_TIME_PATTERN)}, 1)"

FUNCTION_BODIES = {
    # Month name of the first month/day/year hour:minute match; null without one.
    "DateToMonth": ("d STRING", f"""CASE WHEN d IS NULL OR NOT d RLIKE {sql_string(DATE_TIME_PATTERN)} THEN NULL
             WHEN {_TOKEN} RLIKE {sql_string(MONTH_TOKEN_PATTERN)}
               THEN element_at({_MONTHS}, CAST({_TOKEN} AS INT))
             ELSE {sql_string(INVALID_MONTH)} END"""),
    # Type and description joined by '_', a null part written 'null'.
    "TypeDescription": ("a STRING, b STRING", "concat(coalesce(a, 'null'), '_', coalesce(b, 'null'))"),
}
# SQL function names are case-insensitive, so ``Upper`` is Spark's built-in
# ``upper``, which already gives upper case and null for null.
BUILT_IN_NAMES = ["Upper"]


def register_functions(spark: SparkSession) -> list[str]:
    """Make ``DateToMonth``, ``TypeDescription`` and ``Upper`` callable from SQL in this session.

    Returns the names now callable.
    """
    for name, (params, body) in FUNCTION_BODIES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS STRING RETURN {body}")
    return list(FUNCTION_BODIES) + BUILT_IN_NAMES
