"""Plain text questions: lines containing given substrings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.functions.text import contains_text

DEFAULT_NEEDLES = ("a", "b")


def lines_containing(text_lines: DataFrame, needles: Sequence[str] = DEFAULT_NEEDLES) -> DataFrame:
    """Per needle, the number of lines containing it (literal, case-sensitive).

    All needles are counted in one scan; the per-needle counts are then
    turned into rows.
    """
    needles = list(needles)
    if not needles or any(not n for n in needles):
        raise ValueError("needles must be a non-empty list of non-empty strings")
    counts = text_lines.agg(*[F.count_if(contains_text(F.col("value"), n)).alias(f"n{i}")
                              for i, n in enumerate(needles)])
    rows = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("n_lines"))
                     for i, n in enumerate(needles)])
    return counts.select(F.explode(rows).alias("r")).select(
        "r.needle", F.col("r.n_lines").cast("long").alias("n_lines"))


def readme_line_counts(text_lines: DataFrame) -> DataFrame:
    """One row: lines containing ``a`` and lines containing ``b``."""
    return text_lines.agg(
        F.count_if(contains_text(F.col("value"), "a")).cast("long").alias("lines_with_a"),
        F.count_if(contains_text(F.col("value"), "b")).cast("long").alias("lines_with_b"))


def line_count_message(counts: DataFrame) -> DataFrame:
    """The counts as one text row: ``Lines with a: N, Lines with b: M``."""
    return counts.select(F.format_string("Lines with a: %d, Lines with b: %d",
                                         "lines_with_a", "lines_with_b").alias("message"))


_TEXT = "WITH text_lines AS (SELECT file_name, line_no, line AS value FROM readme_lines) "

READ_TEXT_LINES_SQL = "SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line AS value FROM readme_lines"
README_LINE_COUNTS_SQL = _TEXT + (
    "SELECT count(*) FILTER (WHERE contains(value, 'a')) AS lines_with_a, "
    "count(*) FILTER (WHERE contains(value, 'b')) AS lines_with_b FROM text_lines")
LINES_CONTAINING_SQL = _TEXT + (
    "SELECT 'a' AS needle, count(*) FILTER (WHERE contains(value, 'a')) AS n_lines FROM text_lines "
    "UNION ALL SELECT 'b', count(*) FILTER (WHERE contains(value, 'b')) FROM text_lines")
