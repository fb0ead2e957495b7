"""Column expressions that turn delimited text fields into typed values.

Every expression here is a built-in Spark expression, so parsing runs inside
whole-stage code generation on the executors and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line is blank when it is empty or holds only whitespace (Unicode aware).
BLANK_LINE_PATTERN = r"(?U)^\s*$"

# Characters a plain decimal number field may hold: ASCII digits, signs, the
# point, exponent letters and ASCII whitespace (trimmed by the cast).
DECIMAL_CHARACTERS = "0123456789+-.eE \t\n\r\f\x0b"

# Characters an integer field may hold: ASCII digits and signs, no spaces.
INTEGER_CHARACTERS = "0123456789+-"

FIELD_SEPARATOR = ";"


def is_blank(text: Column) -> Column:
    """True when the text is empty or whitespace only."""
    return F.coalesce(text, F.lit("")).rlike(BLANK_LINE_PATTERN)


def split_fields(text: Column) -> Column:
    """Split on every ``;`` with no quoting; trailing empty fields are kept."""
    return F.split(F.coalesce(text, F.lit("")), FIELD_SEPARATOR, -1)


FIELDS_COLUMN = "_fields"


def with_fields(lines: DataFrame, text_column: str = "line") -> DataFrame:
    """Add the split fields of each line as an array column, computed once.

    The array comes out of a one-element ``explode``, which yields exactly
    one row per line.  The optimizer never pushes a predicate on a
    generator's output below the generator, so a filter on a parsed field
    (``artist_id != ''``) reads this array instead of splitting the line again
    for every field it touches.  Filters on the raw line (header, blank lines)
    still reach the scan.
    """
    fields = F.explode(F.array(split_fields(F.col(text_column)))).alias(FIELDS_COLUMN)
    return lines.select("*", fields)


def field_count(text: Column) -> Column:
    """Number of fields in a delimited line: its ``;`` count plus one.

    The separators are counted from a length difference, without building
    the array of fields.
    """
    raw = F.coalesce(text, F.lit(""))
    return (F.length(raw) - F.length(F.replace(raw, F.lit(FIELD_SEPARATOR), F.lit(""))) + 1
            ).cast("int")


def field(fields: Column, index: int) -> Column:
    """The 0-based field ``index`` as text; a missing field reads as ``''``."""
    return F.coalesce(F.get(fields, index), F.lit(""))


# SQL text of the character set above: chr() keeps the control characters
# out of the statement.
_DECIMAL_CHARACTERS_SQL = "concat('0123456789+-.eE ', chr(9), chr(10), chr(11), chr(12), chr(13))"
_FLOAT_ZERO_SQL = "CAST(0 AS FLOAT)"
_FLOAT_INFINITY_SQL = "CAST('Infinity' AS FLOAT)"


def parsed_float_sql(text: str) -> str:
    """SQL for the field's 32-bit value when it is a plain decimal number, else NULL.

    A field qualifies when it holds only digits, signs, points, exponent
    letters and ASCII whitespace (a character map, no regular expression)
    and Spark's cast accepts it; the cast ignores surrounding whitespace and
    rejects misplaced signs, points or exponents.  Words such as ``nan``,
    ``NA`` or ``Infinity`` and Java-only forms such as ``1.5f`` or hex
    never pass the character check.  Values beyond the 32-bit range become
    infinite, which ``zero_if_invalid_sql`` turns into 0.
    """
    return (f"CASE WHEN translate(coalesce({text}, ''), {_DECIMAL_CHARACTERS_SQL}, '') = '' "
            f"THEN try_cast({text} AS FLOAT) END")


def zero_if_invalid_sql(value: str) -> str:
    """SQL replacing NULL and non-finite 32-bit values by 0.0.

    Adding +0.0 turns ``-0.0`` into ``0.0`` so that it sorts and groups as zero.
    """
    return (f"coalesce(CASE WHEN abs({value}) < {_FLOAT_INFINITY_SQL} "
            f"THEN {value} + {_FLOAT_ZERO_SQL} END, {_FLOAT_ZERO_SQL})")


def parsed_int_sql(text: str) -> str:
    """SQL for the field as a 32-bit int when it is a sign and digits only, else NULL."""
    return (f"CASE WHEN translate(coalesce({text}, ''), '{INTEGER_CHARACTERS}', '') = '' "
            f"THEN try_cast({text} AS INT) END")


def field_sql(fields: str, index: int) -> str:
    """SQL for the 0-based field ``index`` of a split array, ``''`` when missing."""
    return f"coalesce(get({fields}, {int(index)}), '')"


def parsed_float(text: str) -> Column:
    """The 32-bit value of a text column (by name or SQL), NULL when not a number."""
    return F.expr(parsed_float_sql(text))


def zero_if_invalid(value: str) -> Column:
    """A parsed float column (by name or SQL) with NULL and non-finite as 0.0."""
    return F.expr(zero_if_invalid_sql(value))


def float_or_zero(text: str) -> Column:
    """A text column (by name or SQL) as a 32-bit float; bad text gives 0.0."""
    return F.expr(zero_if_invalid_sql(parsed_float_sql(text)))


def parsed_int(text: str) -> Column:
    """A text column (by name or SQL) as an int when it is sign and digits, else NULL."""
    return F.expr(parsed_int_sql(text))


def int_or_zero(text: str) -> Column:
    """A text column (by name or SQL) as an int; anything but sign and digits gives 0.

    ``2.0``, `` 7`` and out-of-range values give 0; ``+5`` and ``07`` parse.
    """
    return F.expr(f"coalesce({parsed_int_sql(text)}, 0)")
