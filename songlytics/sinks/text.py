"""Text outputs: rankings as comma-separated lines, counts as ``label: value``.

A new run replaces the output of earlier ones (``sinks.runs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from songlytics.functions.formatting import quoted, with_formatted_columns
from songlytics.functions.text import NON_LABEL_PATTERN
from songlytics.sinks.runs import replace_output
from songlytics.sources.lines import read_delivered_files


def ranking_lines(ranking: DataFrame) -> DataFrame:
    """(line_no, line) for a ranking: the column names, then one line per row.

    Text labels keep only ASCII letters, digits and spaces; numbers are plain
    decimals.  Rows keep the ranking's order, so the ranking must be sorted.
    """
    suffix = "__text"
    formatted = with_formatted_columns(ranking, suffix)
    fields = []
    for f in ranking.schema.fields:
        if isinstance(f.dataType, StringType):
            fields.append(f"regexp_replace(coalesce({quoted(f.name)}, ''), "
                          f"'{NON_LABEL_PATTERN}', '')")
        elif f.name + suffix in formatted.columns:
            fields.append(quoted(f.name + suffix))
        else:
            fields.append(f"coalesce(CAST({quoted(f.name)} AS STRING), '')")
    header = ",".join(ranking.columns).replace("'", "''")
    rows = formatted.selectExpr("monotonically_increasing_id() + 1 AS position",
                                f"concat_ws(',', {', '.join(fields)}) AS line")
    lines = rows.unionByName(
        ranking.sparkSession.range(1).selectExpr("CAST(0 AS BIGINT) AS position",
                                                 f"'{header}' AS line"))
    return lines.selectExpr("CAST(row_number() OVER (ORDER BY position) AS INT) AS line_no", "line")


def count_lines(counts: DataFrame) -> DataFrame:
    """(line_no, line) with one ``name: value`` line per column of a one-row table."""
    items = F.array(*[F.struct(F.lit(i + 1).alias("line_no"),
                               F.concat(F.lit(f"{c}: "), F.col(c).cast("string")).alias("line"))
                      for i, c in enumerate(counts.columns)])
    return counts.select(F.explode(items).alias("r")).select(
        F.col("r.line_no").cast("int").alias("line_no"), "r.line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write (line_no, line) rows as one text file in line order.

    The input is a short report, so one task writes it.
    """
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("errorifexists").text(path))


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a text output folder, in file order."""
    return read_delivered_files(spark, path).select("line_no", "line")


def write_ranking(ranking: DataFrame, out_dir: str) -> str:
    """Write a sorted ranking to ``out_dir`` in place of an earlier one; returns the run folder."""
    return replace_output(ranking.sparkSession, out_dir, lambda path: write_lines(ranking_lines(ranking), path))


def write_counts(counts: DataFrame, out_dir: str) -> str:
    """Write a one-row count table as ``name: value`` lines, likewise; returns the run folder."""
    return replace_output(counts.sparkSession, out_dir, lambda path: write_lines(count_lines(counts), path))
