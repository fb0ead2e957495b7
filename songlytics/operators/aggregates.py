"""Filters, counts and means used by the catalog questions.

All aggregations are hash aggregates with a map-side partial step, so a key
that holds a large share of the rows is combined inside each task before
anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where every given text column is non-empty (no trimming)."""
    condition = F.lit(True)
    for name in columns:
        condition = condition & (F.col(name) != "")
    return df.where(condition)


def above_threshold(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Rows whose value, widened to double, is strictly above ``threshold``.

    A stored 32-bit ``0.7`` is just below the double 0.7, so it is excluded;
    widening first keeps that behaviour on every engine.
    """
    return df.where(F.col(column).cast("double") > F.lit(float(threshold)))


def drop_words(df: DataFrame, column: str, words: Iterable[str]) -> DataFrame:
    """Rows whose value is not in the given set of words."""
    return df.where(~F.col(column).isin(list(words)))


def count_distinct(df: DataFrame, *columns: str, alias: str = "n") -> DataFrame:
    """Exact number of distinct tuples of ``columns``, as one row."""
    return df.agg(F.count_distinct(*[F.col(c) for c in columns]).alias(alias))


def count_by(df: DataFrame, *keys: str | Column, alias: str = "n") -> DataFrame:
    """Rows per key tuple, repeats included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def mean_by(df: DataFrame, key: str, value: str, alias: str = "mean") -> DataFrame:
    """Double-precision mean of ``value`` per ``key``."""
    return df.groupBy(key).agg(F.avg(F.col(value).cast("double")).alias(alias))
