"""Date fields derived from incident date text, as Spark column expressions.

Incident dates arrive as text in mixed styles (``6/9/13 22:15``,
``06/09/2013 10:15:00 PM``, ``3/5/14``) with junk mixed in.  Two readings are
used throughout:

* The *date-time match*: the first place in the text of digits ``/`` digits
  ``/`` digits, optional white space, digits ``:`` digits.  It yields the
  month, day, year, hour and minute tokens as written, and an ``AM``/``PM``
  marker if one follows the time.  Month names, full years and hour labels
  come from it; text without it (junk, null, a date with no time) yields null.
* The *incident day*: the text before the first space split on ``/`` into
  month, day and year numbers, read leniently so that out-of-range months and
  days roll over (``2/30/14`` is 2014-03-02, ``13/1/14`` is 2015-01-01, a zero
  counts back).  A two-digit year means 20yy; other years are taken as
  written.

Everything is built from built-in functions, so it stays inside whole-stage
code generation and never leaves the JVM.  Two forms give the same values:
column functions (``month_name``, ``incident_day``, ...) for ad-hoc use, and
staged DataFrame transforms (``with_date_time_fields``, ``with_incident_day``,
``with_processing_days``) that the jobs use because they keep the generated
code small (see the note above the transforms).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Month abbreviations, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
INVALID_MONTH = "Invalid month"
# Weekday abbreviations as Spark's dayofweek numbers them (1 = Sunday).
WEEKDAY_ABBREVIATIONS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

DATE_TIME_PATTERN = r"(\d+)/(\d+)/(\d+)\s*(\d+):(\d+)(?::\d+)?\s*([AaPp][Mm])?"
THREE_NUMBERS_PATTERN = r"^\d+/\d+/\d+$"
MONTH_TOKEN_PATTERN = r"^(0?[1-9]|1[0-2])$"
_TOKEN_NAMES = ["month", "day", "year", "hour", "minute", "meridiem"]

# The calendar repeats every 400 years of so many days.
CYCLE_DAYS = 146_097
# Spark's dates, 0001-01-01 to 9999-12-31, as days since 1970.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896
# A month, day or year beyond this can't give such a date; it keeps the sums inside 64 bits.
LARGEST_NUMBER = 10_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_date_time(text) -> Column:
    """True where the text holds a month/day/year hour:minute match."""
    return _col(text).rlike(DATE_TIME_PATTERN)


def date_time_token(text, group: int) -> Column:
    """One token of the first date-time match (1 month .. 5 minute, 6 AM/PM); null without a match."""
    t = _col(text)
    return F.when(t.rlike(DATE_TIME_PATTERN), F.regexp_extract(t, DATE_TIME_PATTERN, group))


def date_parts(text) -> Column:
    """Struct of the month, day, year, hour and minute tokens of the first date-time match.

    Tokens stay text as written; the struct is null when the text has no match.
    """
    t = _col(text)
    names = _TOKEN_NAMES[:5]
    return F.when(t.rlike(DATE_TIME_PATTERN),
                  F.struct(*[F.regexp_extract(t, DATE_TIME_PATTERN, i + 1).alias(n) for i, n in enumerate(names)]))


# -- rules on tokens ---------------------------------------------------------
#
# Each rule takes token columns (text as written, null when the text had no
# match) and is shared by the column functions and the staged transforms.

def _month_rule(month_token: Column) -> Column:
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return (F.when(month_token.isNull(), F.lit(None).cast("string"))
            .when(month_token.rlike(MONTH_TOKEN_PATTERN), F.element_at(months, month_token.cast("int")))
            .otherwise(F.lit(INVALID_MONTH)))


def _full_year_rule(year_token: Column) -> Column:
    return F.when(F.length(year_token) == 2, F.concat(F.lit("20"), year_token)).otherwise(year_token)


def _hour24_rule(hour: Column, meridiem_token: Column) -> Column:
    meridiem = F.upper(meridiem_token)
    return (F.when(meridiem == "AM", hour % 12)
            .when(meridiem == "PM", hour % 12 + 12)
            .otherwise(hour))


def _hour_bucket_rule(hour_token: Column, meridiem_token: Column, hour24: Column) -> Column:
    plain = F.concat(hour_token, F.lit("-"), (hour_token.try_cast("decimal(37,0)") + 1).cast("string"))
    converted = F.concat(hour24.cast("string"), F.lit("-"), (hour24 + 1).cast("string"))
    return F.when(meridiem_token == "", plain).otherwise(converted)


def _year_number(year_text: Column) -> Column:
    """The year as a number: a two-digit year means 20yy."""
    year = year_text.try_cast("bigint")
    return F.when(F.length(year_text) == 2, year + 2000).otherwise(year)


def _lenient_date(month: Column, day: Column, year: Column) -> Column:
    """The date with months and days rolled over; null where Spark has no such date."""
    usable = F.greatest(month, day, year) <= LARGEST_NUMBER
    months = F.when(usable, year * 12 + month - 1)
    in_cycle = F.pmod(months, F.lit(4800))
    first = F.make_date((F.floor(in_cycle / 12) + 2000).cast("int"), (in_cycle % 12 + 1).cast("int"), F.lit(1))
    days = F.unix_date(first) + (F.floor(months / 4800) - 5) * CYCLE_DAYS + day - 1
    return F.when(days.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(days.cast("int")))


def _moment_rule(day: Column, hour24: Column, minute: Column) -> Column:
    return F.try_add(F.try_add(F.unix_date(day).cast("bigint") * 1440, F.try_multiply(hour24, F.lit(60))), minute)


# -- column functions ----------------------------------------------------------

def month_name(text) -> Column:
    """``Jan``..``Dec`` for a month token 1-12 (one leading zero allowed), else ``Invalid month``."""
    return _month_rule(date_time_token(text, 1))


def full_year(text) -> Column:
    """The year token with ``20`` in front when it has two digits, otherwise as written."""
    return _full_year_rule(date_time_token(text, 3))


def hour_bucket(text) -> Column:
    """Hour label such as ``0-1``, ``09-10`` or ``23-24``.

    The hour token stays as written (so ``9`` and ``09`` give different
    labels); when ``AM``/``PM`` follows the time the hour is first made
    24-hour and unpadded (12 AM is 0, 1 PM is 13).
    """
    hour_token, meridiem_token = date_time_token(text, 4), date_time_token(text, 6)
    return _hour_bucket_rule(hour_token, meridiem_token,
                             _hour24_rule(hour_token.try_cast("bigint"), meridiem_token))


def has_three_numbers(text) -> Column:
    """True where the text before the first space is three ``/``-separated numbers."""
    return F.coalesce(F.substring_index(_col(text), " ", 1).rlike(THREE_NUMBERS_PATTERN), F.lit(False))


def incident_day(text) -> Column:
    """The day named by the text before the first space, read leniently (see module doc)."""
    head = F.substring_index(_col(text), " ", 1)
    parts = F.split(head, "/")
    return F.when(head.rlike(THREE_NUMBERS_PATTERN),
                  _lenient_date(F.get(parts, 0).try_cast("bigint"), F.get(parts, 1).try_cast("bigint"),
                                _year_number(F.get(parts, 2))))


def weekday_name(day) -> Column:
    """``Sun``..``Sat`` for a date column."""
    names = F.array(*[F.lit(d) for d in WEEKDAY_ABBREVIATIONS])
    # Guard the null day explicitly: element_at over a folded literal array
    # does not reliably return null for a null index.
    return F.when(_col(day).isNotNull(), F.element_at(names, F.dayofweek(_col(day))))


def days_between(start_text, end_text) -> Column:
    """Signed calendar days from the incident day of ``start_text`` to that of ``end_text``."""
    return F.datediff(incident_day(end_text), incident_day(start_text))


def moment_key(text) -> Column:
    """A sortable minute count for the date-time written in the text.

    Month/day/year (rolled over like :func:`incident_day`, two-digit years
    as 20yy) and then hour:minute with AM/PM honoured.  Null when the text
    has no date-time, so such rows sort lowest.
    """
    day = _lenient_date(date_time_token(text, 1).try_cast("bigint"), date_time_token(text, 2).try_cast("bigint"),
                        _year_number(date_time_token(text, 3)))
    hour24 = _hour24_rule(date_time_token(text, 4).try_cast("bigint"), date_time_token(text, 6))
    return _moment_rule(day, hour24, date_time_token(text, 5).try_cast("bigint"))


# -- staged transforms ---------------------------------------------------------
#
# The column functions above are exact but nest deeply when combined: every
# token re-runs the pattern, and a derived field repeats its tokens.  One
# such expression compiles to a single large generated method, too large for
# the JVM to compile to machine code, so it runs interpreted.  The transforms
# below compute the same fields in stages: the pattern runs once per token in
# a first projection, plain arithmetic on those tokens follows in later
# projections.  Catalyst keeps the stages apart because merging them would
# repeat the costly token expressions, so each generated method stays small.

def _tmp(out: str, name: str) -> str:
    return f"__{out}__{name}"


def with_date_time_fields(df: DataFrame, text: str, *, month: str | None = None,
                          full_year: str | None = None, hour_bucket: str | None = None,
                          moment: str | None = None) -> DataFrame:
    """Add the fields of the first date-time match of ``text`` as columns.

    ``month``, ``full_year``, ``hour_bucket`` and ``moment`` name the output
    columns wanted (same values as :func:`month_name`, :func:`full_year`,
    :func:`hour_bucket` and :func:`moment_key`); all are null without a match.
    """
    key = f"{text}_dt"
    needs = {1}  # token 1 is non-empty exactly when the pattern matched
    if full_year:
        needs |= {3}
    if hour_bucket:
        needs |= {4, 6}
    if moment:
        needs |= {2, 3, 4, 5, 6}
    raw = {i: _tmp(key, f"raw_{_TOKEN_NAMES[i - 1]}") for i in needs}
    tok = {i: _tmp(key, _TOKEN_NAMES[i - 1]) for i in needs}
    # Stage 1: one regex evaluation per token ("" when the text has no match).
    staged = df.withColumns({raw[i]: F.regexp_extract(F.col(text), DATE_TIME_PATTERN, i) for i in sorted(needs)})
    # Stage 2: tokens as the column functions see them (null without a match), and numbers.
    matched = F.col(raw[1]) != ""
    staged = staged.withColumns({tok[i]: F.when(matched, F.col(raw[i])) for i in sorted(needs)})
    t = {i: F.col(tok[i]) for i in needs}
    numbers = {}
    if hour_bucket or moment:
        numbers[_tmp(key, "hour24")] = _hour24_rule(t[4].try_cast("bigint"), t[6])
    if moment:
        numbers[_tmp(key, "day")] = _lenient_date(t[1].try_cast("bigint"), t[2].try_cast("bigint"), _year_number(t[3]))
    if numbers:
        staged = staged.withColumns(numbers)
    # Stage 3: the fields, by the same rules as the column functions.
    outputs = {}
    if month:
        outputs[month] = _month_rule(t[1])
    if full_year:
        outputs[full_year] = _full_year_rule(t[3])
    if hour_bucket:
        outputs[hour_bucket] = _hour_bucket_rule(t[4], t[6], F.col(_tmp(key, "hour24")))
    if moment:
        outputs[moment] = _moment_rule(F.col(_tmp(key, "day")), F.col(_tmp(key, "hour24")),
                                       t[5].try_cast("bigint"))
    staged = staged.withColumns(outputs)
    return staged.drop(*[c for c in staged.columns if c.startswith(f"__{key}__")])


def with_incident_day(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the incident day of ``text`` (same value as :func:`incident_day`)."""
    parts = _tmp(out, "parts")
    head = F.substring_index(F.col(text), " ", 1)
    staged = df.withColumn(parts, F.when(head.rlike(THREE_NUMBERS_PATTERN), F.split(head, "/")))
    p = F.col(parts)
    staged = staged.withColumns({_tmp(out, "m"): p[0].try_cast("bigint"), _tmp(out, "d"): p[1].try_cast("bigint"),
                                 _tmp(out, "y"): _year_number(p[2])})
    staged = staged.withColumn(out, _lenient_date(*(F.col(_tmp(out, k)) for k in ("m", "d", "y"))))
    return staged.drop(parts, _tmp(out, "m"), _tmp(out, "d"), _tmp(out, "y"))


def with_processing_days(df: DataFrame, start_text: str, end_text: str, out: str) -> DataFrame:
    """Add ``out``: signed days from the incident day of ``start_text`` to that of ``end_text``."""
    a, b = _tmp(out, "start"), _tmp(out, "end")
    staged = with_incident_day(with_incident_day(df, start_text, a), end_text, b)
    return staged.withColumn(out, F.datediff(F.col(b), F.col(a))).drop(a, b)
