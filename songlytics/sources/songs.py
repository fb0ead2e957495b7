"""Song files: typed song rows and line-level validation.

A song line has 26 fields split on every ``;`` with no quoting.  Only 13
fields are used, at fixed 0-based positions.  Bad numbers become zero and
missing text fields become ``''``, so no column of a song row is ever NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.functions.parsing import (FIELDS_COLUMN, field_count, field_sql, is_blank,
                                          parsed_float_sql, parsed_int_sql, with_fields,
                                          zero_if_invalid_sql)
from songlytics.sources.lines import data_lines

# Number of fields in a well-formed song line.
SONG_FIELD_COUNT = 26

# 0-based positions of the text fields of a song line.
SONG_TEXT_FIELDS = {
    "song_id": 23,
    "title": 24,
    "artist_id": 16,
    "artist_name": 17,
    "album": 22,
}

# 0-based positions of the 32-bit float fields of a song line.
SONG_FLOAT_FIELDS = {
    "duration": 5,
    "loudness": 6,
    "tempo": 7,
    "key_confidence": 9,
    "artist_familiarity": 19,
    "artist_hotness": 20,
    "song_hotness": 25,
}

# 0-based position of the integer key field (0-11).
SONG_KEY_FIELD = 8

SONG_COLUMNS = [
    "file_name", "line_no", "song_id", "title", "artist_id", "artist_name", "album",
    "duration", "loudness", "tempo", "song_key", "key_confidence", "artist_familiarity",
    "artist_hotness", "song_hotness",
]

# The numeric song columns, in the order profiles list them.
SONG_NUMERIC_COLUMNS = [
    "duration", "loudness", "tempo", "song_key", "key_confidence", "artist_familiarity",
    "artist_hotness", "song_hotness",
]


def raw_song_column_sql(name: str, fields: str = FIELDS_COLUMN) -> str:
    """SQL for a song column before defaults: text as is, numbers parsed or NULL."""
    if name in SONG_TEXT_FIELDS:
        return field_sql(fields, SONG_TEXT_FIELDS[name])
    if name in SONG_FLOAT_FIELDS:
        return parsed_float_sql(f"get({fields}, {SONG_FLOAT_FIELDS[name]})")
    if name == "song_key":
        return parsed_int_sql(f"get({fields}, {SONG_KEY_FIELD})")
    raise KeyError(name)


def with_defaults_sql(name: str, value: str) -> str:
    """SQL applying a song column's default to its raw value: numbers default to 0."""
    if name in SONG_FLOAT_FIELDS:
        return zero_if_invalid_sql(value)
    if name == "song_key":
        return f"coalesce({value}, 0)"
    return value


def parse_song_lines(lines: DataFrame, extra_columns=()) -> DataFrame:
    """Typed song rows for the given lines, one per line, no filtering.

    ``extra_columns`` names line-table columns to carry along (e.g. ``landed_at``).
    Parsing is staged in three projections (split, parse, defaults) so that
    each line is split once and each field is cast once, which also keeps the
    generated code small.  Expressions are written as SQL text so that a
    projection is built in one call rather than one call per expression.
    """
    names = SONG_COLUMNS[2:]
    carried = ["file_name", "CAST(line_no AS INT) AS line_no", *extra_columns]
    raw = with_fields(lines).selectExpr(
        *carried, *[f"{raw_song_column_sql(c)} AS {c}" for c in names])
    return raw.selectExpr("file_name", "line_no",
                          *[f"{with_defaults_sql(c, c)} AS {c}" for c in names], *extra_columns)


def read_song_info(lines: DataFrame, extra_columns=()) -> DataFrame:
    """Song rows from a song line table: one per data line, repeats kept.

    Line 1 of every file (its header) and blank lines are dropped.  Short
    lines read missing fields as ``''``; extra fields are ignored.
    """
    return parse_song_lines(data_lines(lines), extra_columns)


def song_line_issues(lines: DataFrame) -> DataFrame:
    """Lines the song reader skips or that have the wrong number of fields.

    Header lines are not checked.  ``reason`` is ``blank``, ``short`` (fewer
    than 26 fields) or ``long`` (more than 26); ``n_fields`` is 1 for blank
    lines.  Well-formed lines never appear, even with bad values.
    """
    text = F.coalesce(F.col("line"), F.lit(""))
    n_fields = F.when(is_blank(text), F.lit(1)).otherwise(field_count(text))
    reason = (F.when(is_blank(text), F.lit("blank"))
              .when(field_count(text) < SONG_FIELD_COUNT, F.lit("short"))
              .when(field_count(text) > SONG_FIELD_COUNT, F.lit("long")))
    return (lines.where(F.col("line_no") != 1)
            .select("file_name", F.col("line_no").cast("int").alias("line_no"),
                    reason.alias("reason"), n_fields.cast("int").alias("n_fields"),
                    text.alias("line"))
            .where(F.col("reason").isNotNull()))


# DuckDB SQL for the song rows of ``read_song_info`` over a view named
# ``song_info_lines``; the oracle queries use it as a common table expression.
SQL_DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _sql_float(index: int) -> str:
    raw = f"TRY_CAST(nullif(regexp_extract(coalesce(f[{index + 1}], ''), '{SQL_DECIMAL_PATTERN}', 1), '') AS FLOAT)"
    return f"CASE WHEN isfinite({raw}) AND {raw} <> 0 THEN {raw} ELSE CAST(0 AS FLOAT) END"


def _sql_text(index: int) -> str:
    return f"coalesce(f[{index + 1}], '')"


def _sql_column(name: str) -> str:
    if name in SONG_TEXT_FIELDS:
        return _sql_text(SONG_TEXT_FIELDS[name])
    if name in SONG_FLOAT_FIELDS:
        return _sql_float(SONG_FLOAT_FIELDS[name])
    return (f"CASE WHEN regexp_matches(coalesce(f[{SONG_KEY_FIELD + 1}], ''), '^[+-]?[0-9]+$') "
            f"THEN coalesce(TRY_CAST(f[{SONG_KEY_FIELD + 1}] AS INTEGER), 0) ELSE 0 END")


SONG_ROWS_SQL = (
    "SELECT file_name, CAST(line_no AS INTEGER) AS line_no, "
    + ", ".join(f"{_sql_column(name)} AS {name}" for name in SONG_COLUMNS[2:])
    + " FROM (SELECT file_name, line_no, landed_at, string_split(coalesce(line, ''), ';') AS f "
    + "FROM song_info_lines WHERE line_no <> 1 AND NOT regexp_matches(coalesce(line, ''), '^\\s*$'))"
)
