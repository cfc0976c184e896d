"""DuckDB SQL fragments that restate the date readings of ``blotter.functions.dates``.

The reference SQL beside the analyses is built from these, so that each
check restates the date rules once, in a second engine.
"""

from __future__ import annotations

from blotter.functions.dates import (DATE_TIME_PATTERN, INVALID_MONTH, MONTH_ABBREVIATIONS,
                                     MONTH_TOKEN_PATTERN, WEEKDAY_ABBREVIATIONS)


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


P = _lit(DATE_TIME_PATTERN)


def has_date_time(col: str) -> str:
    return f"({col} IS NOT NULL AND regexp_matches({col}, {P}))"


def token(col: str, group: int) -> str:
    return f"(CASE WHEN {has_date_time(col)} THEN regexp_extract({col}, {P}, {group}) END)"


def month_name(col: str) -> str:
    months = "[" + ", ".join(_lit(m) for m in MONTH_ABBREVIATIONS) + "]"
    t = token(col, 1)
    return (f"(CASE WHEN NOT {has_date_time(col)} THEN NULL "
            f"WHEN regexp_matches({t}, {_lit(MONTH_TOKEN_PATTERN)}) THEN {months}[CAST({t} AS INTEGER)] "
            f"ELSE {_lit(INVALID_MONTH)} END)")


def full_year(col: str) -> str:
    t = token(col, 3)
    return f"(CASE WHEN length({t}) = 2 THEN '20' || {t} ELSE {t} END)"


def hour_bucket(col: str) -> str:
    h = token(col, 4)
    m = f"upper({token(col, 6)})"
    hi = f"TRY_CAST({h} AS HUGEINT)"
    h24 = f"(CASE WHEN {m} = 'AM' THEN {hi} % 12 WHEN {m} = 'PM' THEN {hi} % 12 + 12 END)"
    return (f"(CASE WHEN {m} = '' THEN {h} || '-' || CAST({hi} + 1 AS VARCHAR) "
            f"ELSE CAST({h24} AS VARCHAR) || '-' || CAST({h24} + 1 AS VARCHAR) END)")


def _lenient(month: str, day: str, year: str, year_text: str) -> str:
    yf = f"(CASE WHEN length({year_text}) = 2 THEN {year} + 2000 ELSE {year} END)"
    date = (f"CASE WHEN greatest({yf}, {month} // 12, {day} // 366) <= 10000 THEN "
            f"CAST(DATE '2000-01-01' + to_months(({yf} - 2000) * 12 + {month} - 1) + to_days({day} - 1) AS DATE) END")
    return f"(SELECT CASE WHEN d BETWEEN DATE '0001-01-01' AND DATE '9999-12-31' THEN d END FROM (SELECT {date} AS d))"


def incident_day(col: str) -> str:
    head = f"split_part({col}, ' ', 1)"
    parts = [f"split_part({head}, '/', {i})" for i in (1, 2, 3)]
    body = _lenient(f"TRY_CAST({parts[0]} AS INTEGER)", f"TRY_CAST({parts[1]} AS INTEGER)",
                    f"TRY_CAST({parts[2]} AS INTEGER)", parts[2])
    return f"(CASE WHEN {col} IS NOT NULL AND regexp_matches({head}, '^[0-9]+/[0-9]+/[0-9]+$') THEN {body} END)"


def weekday_name(day_expr: str) -> str:
    days = "[" + ", ".join(_lit(d) for d in WEEKDAY_ABBREVIATIONS) + "]"
    return f"({days}[dayofweek({day_expr}) + 1])"


def days_between(start: str, end: str) -> str:
    return f"(date_diff('day', {incident_day(start)}, {incident_day(end)}))"


def moment_key(col: str) -> str:
    yt = token(col, 3)
    day = _lenient(f"TRY_CAST({token(col, 1)} AS INTEGER)", f"TRY_CAST({token(col, 2)} AS INTEGER)",
                   f"TRY_CAST({yt} AS INTEGER)", yt)
    hour = f"TRY_CAST({token(col, 4)} AS BIGINT)"
    minute = f"TRY_CAST({token(col, 5)} AS BIGINT)"
    m = f"upper({token(col, 6)})"
    h24 = f"(CASE WHEN {m} = 'AM' THEN {hour} % 12 WHEN {m} = 'PM' THEN {hour} % 12 + 12 ELSE {hour} END)"
    return f"(CAST(date_diff('day', DATE '1970-01-01', {day}) AS BIGINT) * 1440 + {h24} * 60 + {minute})"


def composite_key(*cols: str, sep: str = "_") -> str:
    return f" || {_lit(sep)} || ".join(f"coalesce({c}, 'null')" for c in cols)


def top(select: str, measure: str, keys: list[str], k: int, descending: bool = True) -> str:
    direction = "DESC" if descending else "ASC"
    order = ", ".join([f"{measure} {direction}"] + [f"{key} ASC NULLS FIRST" for key in keys])
    return f"SELECT * FROM ({select}) ORDER BY {order} LIMIT {k}"
