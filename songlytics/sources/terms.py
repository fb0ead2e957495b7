"""Artist-term and similar-artist files, and plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.functions.parsing import FIELDS_COLUMN, field, is_blank, split_fields, with_fields
from songlytics.sources.lines import data_lines


def read_artist_terms(lines: DataFrame) -> DataFrame:
    """(artist id, genre term) rows, one per data line that names a term.

    Fields are kept exactly as written (no trimming, case kept).  A line with
    no second field or an empty one gives no row; extra fields are ignored;
    an empty artist id stays ``''``; repeated lines give repeated rows.
    """
    fields = F.col(FIELDS_COLUMN)
    return (with_fields(data_lines(lines))
            .select("file_name", F.col("line_no").cast("int").alias("line_no"),
                    field(fields, 0).alias("artist_id"), field(fields, 1).alias("term"))
            .where(F.col("term") != ""))


def artist_term_line_issues(lines: DataFrame) -> DataFrame:
    """Term lines that give no term row or are malformed, with the first reason.

    Reasons, checked in order: ``blank``, ``no_term`` (second field missing
    or empty), ``no_artist`` (first field empty), ``long`` (over two fields).
    """
    text = F.coalesce(F.col("line"), F.lit(""))
    fields = split_fields(text)
    reason = (F.when(is_blank(text), F.lit("blank"))
              .when(field(fields, 1) == "", F.lit("no_term"))
              .when(field(fields, 0) == "", F.lit("no_artist"))
              .when(F.size(fields) > 2, F.lit("long")))
    return (lines.where(F.col("line_no") != 1)
            .select("file_name", F.col("line_no").cast("int").alias("line_no"),
                    reason.alias("reason"), text.alias("line"))
            .where(F.col("reason").isNotNull()))


def read_similar_artists(lines: DataFrame) -> DataFrame:
    """Directed (artist id, similar artist id) pairs, one per data line.

    A missing second field reads as ``''``; repeated and self pairs stay.
    """
    fields = F.col(FIELDS_COLUMN)
    return (with_fields(data_lines(lines))
            .select("file_name", F.col("line_no").cast("int").alias("line_no"),
                    field(fields, 0).alias("artist_id"),
                    field(fields, 1).alias("similar_artist_id")))


def read_text_lines(lines: DataFrame) -> DataFrame:
    """A plain text file as rows ``(file_name, line_no, value)``; no header."""
    return lines.select("file_name", F.col("line_no").cast("int").alias("line_no"),
                        F.coalesce(F.col("line"), F.lit("")).alias("value"))


# DuckDB SQL for the rows of ``read_artist_terms`` over ``artist_term_lines``.
ARTIST_TERMS_SQL = (
    "SELECT file_name, CAST(line_no AS INTEGER) AS line_no, coalesce(f[1], '') AS artist_id, "
    "coalesce(f[2], '') AS term FROM (SELECT file_name, line_no, "
    "string_split(coalesce(line, ''), ';') AS f FROM artist_term_lines "
    "WHERE line_no <> 1 AND NOT regexp_matches(coalesce(line, ''), '^\\s*$')) "
    "WHERE coalesce(f[2], '') <> ''"
)

# DuckDB SQL for the rows of ``read_similar_artists`` over ``similar_artist_lines``.
SIMILAR_ARTISTS_SQL = (
    "SELECT file_name, CAST(line_no AS INTEGER) AS line_no, coalesce(f[1], '') AS artist_id, "
    "coalesce(f[2], '') AS similar_artist_id FROM (SELECT file_name, line_no, "
    "string_split(coalesce(line, ''), ';') AS f FROM similar_artist_lines "
    "WHERE line_no <> 1 AND NOT regexp_matches(coalesce(line, ''), '^\\s*$'))"
)
