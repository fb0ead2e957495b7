"""Render numbers as plain decimal text with built-in expressions.

A written float is the shortest decimal that reads back as the same value at
its own precision (32-bit for FLOAT, 64-bit for DOUBLE), in plain notation
with at least one digit after the point: ``-5.5``, ``0.0``, ``0.0001``.

The shortest form is searched over 1..9 (FLOAT) or 1..17 (DOUBLE)
significant digits with one compact array expression, then rewritten from
scientific to plain notation in a second projection.  Formatting is meant for
written reports, whose rows are few; the expressions are SQL text so that a
projection is built in a single call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (ByteType, DataType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType)

# Significant digits that always suffice to round-trip a value.
_MAX_DIGITS = {"FLOAT": 9, "DOUBLE": 17}

# Sign, first digit, other digits and exponent of ``-d.ddde±x`` text.
_SCIENTIFIC = "'^(-?)([0-9])[.]?([0-9]*)[eE]([+-]?[0-9]+)$'"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def shortest_scientific_sql(value: str, sql_type: str) -> str:
    """SQL: the shortest ``d.ddde±x`` text that parses back to ``value``.

    NULL for NULL, zero and non-finite values, which ``plain_decimal_sql``
    renders directly.
    """
    finite = (f"{value} IS NOT NULL AND {value} != 0 AND NOT isnan({value}) "
              f"AND abs({value}) != CAST('Infinity' AS {sql_type})")
    candidates = (f"transform(sequence(1, {_MAX_DIGITS[sql_type]}), p -> format_string("
                  f"concat('%.', CAST(p - 1 AS STRING), 'e'), CAST({value} AS DOUBLE)))")
    first_exact = f"element_at(filter({candidates}, s -> CAST(s AS {sql_type}) = {value}), 1)"
    return f"CASE WHEN {finite} THEN {first_exact} END"


def plain_decimal_sql(value: str, scientific: str) -> str:
    """SQL: plain decimal text for ``value`` given its shortest scientific form."""
    def part(i):
        return f"regexp_extract({scientific}, {_SCIENTIFIC}, {i})"

    digits = f"coalesce(nullif(regexp_replace(concat({part(2)}, {part(3)}), '0+$', ''), ''), '0')"
    point = f"(CAST({part(4)} AS INT) + 1)"
    n = f"length({digits})"
    body = (f"CASE WHEN {point} <= 0 THEN concat('0.', repeat('0', -{point}), {digits}) "
            f"WHEN {point} >= {n} THEN concat({digits}, repeat('0', {point} - {n}), '.0') "
            f"ELSE concat(substr({digits}, 1, {point}), '.', substr({digits}, {point} + 1)) END")
    return (f"CASE WHEN {value} IS NULL THEN '' "
            f"WHEN isnan({value}) THEN 'NaN' "
            f"WHEN {value} > 0 AND {scientific} IS NULL THEN 'Infinity' "
            f"WHEN {value} < 0 AND {scientific} IS NULL THEN '-Infinity' "
            f"WHEN {value} = 0 THEN CASE WHEN startswith(CAST({value} AS STRING), '-') "
            f"THEN '-0.0' ELSE '0.0' END "
            f"ELSE concat({part(1)}, {body}) END")


def _kind(data_type: DataType) -> str | None:
    if isinstance(data_type, FloatType):
        return "FLOAT"
    if isinstance(data_type, DoubleType):
        return "DOUBLE"
    if isinstance(data_type, (ByteType, ShortType, IntegerType, LongType)):
        return "INTEGER"
    return None


def with_formatted_columns(df: DataFrame, suffix: str = "__text") -> DataFrame:
    """Add ``<column><suffix>`` text for every numeric column of ``df``.

    Integers become plain digits; floats and doubles become shortest plain
    decimals at their own precision.  Other columns get no text column.
    """
    kinds = [(f.name, _kind(f.dataType)) for f in df.schema.fields]
    fractional = [(n, k) for n, k in kinds if k in ("FLOAT", "DOUBLE")]
    staged = df.selectExpr("*", *[
        f"{shortest_scientific_sql(quoted(n), k)} AS {quoted(n + suffix + '_sci')}"
        for n, k in fractional])
    texts = []
    for n, k in kinds:
        if k in ("FLOAT", "DOUBLE"):
            texts.append(f"{plain_decimal_sql(quoted(n), quoted(n + suffix + '_sci'))} "
                         f"AS {quoted(n + suffix)}")
        elif k == "INTEGER":
            texts.append(f"coalesce(CAST({quoted(n)} AS STRING), '') AS {quoted(n + suffix)}")
    return staged.selectExpr(*[quoted(n) for n, _ in kinds], *texts)
