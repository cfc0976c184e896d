"""Filters, grouped counts, rankings and last-write-wins reduction.

Every aggregate here is a plain ``groupBy().agg()``, so Spark plans a
partial aggregate before the shuffle and a final one after it: a key that
holds a third of all rows costs one partial row per map task, not a third of
the data on one reducer.  Rankings use ``orderBy().limit()``, which Spark
plans as a single top-k (``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import numeric_equals


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- filters -----------------------------------------------------------------

def where_equal(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal the given texts exactly (case-sensitive); an AND of equalities."""
    conditions = [F.col(column) == F.lit(value) for column, value in values.items()]
    return df.filter(reduce(lambda a, b: a & b, conditions)) if conditions else df


def where_in(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose column is one of ``values``."""
    return df.filter(F.col(column).isin(list(values)))


def where_numeric_equal(df: DataFrame, column: str, number: float) -> DataFrame:
    """Rows whose text column reads as a number equal to ``number``."""
    return df.filter(numeric_equals(column, number))


def where_matches(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows where the regex is found anywhere in the column."""
    return df.filter(F.col(column).rlike(pattern))


def having(aggregated: DataFrame, predicate: Column) -> DataFrame:
    """Filter on an aggregate's output."""
    return aggregated.filter(predicate)


# -- aggregates --------------------------------------------------------------

def count_by(df: DataFrame, *keys, name: str = "n") -> DataFrame:
    """Rows per key; a null key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_present_by(df: DataFrame, keys: list[str], required: list[str], name: str = "n") -> DataFrame:
    """Rows per key, leaving out the groups in which a ``required`` key is null.

    The null groups are dropped after aggregating, by a count of rows whose
    required keys are present.  Filtering before the aggregate would be
    pushed down by the optimizer and re-evaluate the (derived) key
    expressions in the filter; this way each is computed once.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(name), F.count(F.when(present, 1)).alias("_present"))
            .filter(F.col("_present") > 0).drop("_present"))


def count_non_null_by(df: DataFrame, keys, column: str, name: str = "n") -> DataFrame:
    """Per key, the number of rows whose ``column`` is not null (a null-key group counts 0 when keyed on it)."""
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.col(column)).alias(name))


def sum_by(df: DataFrame, keys, column, name: str) -> DataFrame:
    """Integer sum per key, as bigint."""
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    return df.groupBy(*keys).agg(F.sum(_c(column).cast("bigint")).alias(name))


def int_mean(column) -> Column:
    """Sum divided by count, truncated toward zero (``-7`` over 2 is ``-3``); null when no value.

    Spark's integral ``div`` truncates like JVM integer division, which
    ``floor(avg(x))`` would not do for negative sums.
    """
    c = _c(column).cast("bigint")
    return F.call_function("div", F.sum(c), F.count(c))


def int_mean_by(df: DataFrame, keys, column, name: str) -> DataFrame:
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    return df.groupBy(*keys).agg(int_mean(column).alias(name))


def mean_by(df: DataFrame, keys, column, name: str) -> DataFrame:
    """Double mean of a column read as a number; unparsable values and nulls are ignored."""
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    return df.groupBy(*keys).agg(F.avg(_c(column).try_cast("double")).alias(name))


def pivot_counts(df: DataFrame, row: str, column: str, values: list[str],
                 measure: str = "n", names: list[str] | None = None) -> DataFrame:
    """Long ``(row, column, measure)`` counts to one wide row per ``row``, 0 where absent.

    The pivot values are given, so Spark needs no extra pass to find them.
    """
    wide = df.groupBy(row).pivot(column, values).agg(F.sum(measure))
    names = names or values
    return wide.select(row, *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("bigint").alias(n)
                              for v, n in zip(values, names)])


def latest_by_key(df: DataFrame, keys: list[str], order_cols: list, value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row that is greatest in ``order_cols``.

    Nulls order lowest, ties fall to the value columns themselves.  This is
    ``max`` over a struct, an ordinary partial-then-final aggregate, so a key
    repeated many times still collapses on the map side before the shuffle.
    """
    ordered = F.struct(*[(_c(c)).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                       *[F.col(v).alias(v) for v in value_cols])
    best = df.groupBy(*keys).agg(F.max(ordered).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in value_cols])


# -- rankings ----------------------------------------------------------------

def _key_order(keys) -> list[Column]:
    return [_c(k).asc_nulls_first() for k in keys]


def sort_by(df: DataFrame, measure: str, keys, descending: bool = True) -> DataFrame:
    """Global sort on a measure, ties broken by the keys ascending, nulls first."""
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    first = F.col(measure).desc() if descending else F.col(measure).asc()
    return df.orderBy(first, *_key_order(keys))


def top_k(df: DataFrame, measure: str, keys, k: int) -> DataFrame:
    """The ``k`` rows with the largest measure, ties by key ascending, nulls first."""
    return sort_by(df, measure, keys, descending=True).limit(k)


def bottom_k(df: DataFrame, measure: str, keys, k: int) -> DataFrame:
    """The ``k`` rows with the smallest measure, ties by key ascending, nulls first."""
    return sort_by(df, measure, keys, descending=False).limit(k)
