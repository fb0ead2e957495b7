"""Raw line tables: one row per physical line of a delivered file.

Every job starts from a line table with the columns

    line_id BIGINT, file_name STRING, line_no INT, line STRING, landed_at TIMESTAMP

where ``(file_name, line_no)`` identifies a line and ``line_no`` is 1-based.
Line tables are stored as Parquet; ``read_delivered_files`` builds the same
table straight from delivered text files, compressed or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from songlytics.functions.parsing import is_blank
from songlytics.session import materialize

LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
    StructField("landed_at", TimestampType()),
])

LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table (a file or a folder of files)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_delivered_files(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """Read delivered text files into a line table, numbering lines per file.

    Spark splits large uncompressed files into blocks read by different
    tasks, so a line's number is not known inside its task.  Each task's rows
    keep file order, so the number is rebuilt from a tiny per-block table:
    the count of lines in earlier blocks of the same file plus the line's
    position inside its block.  That table is written first, so Spark knows
    how small it is and sends it to the lines; they don't leave their tasks.
    Reading fails if a file was cut into other blocks the second time, rather
    than losing lines.  Compressed files are read whole (one block each).
    ``landed_at`` is the file's modification time.  ``with_path`` adds each
    line's full ``file_path``.
    """
    raw = (spark.read.text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.col("_metadata.file_modification_time").alias("landed_at"),
                   F.monotonically_increasing_id().alias("position")))
    blocks = (raw.groupBy("file_path", "block_start")
              .agg(F.min("position").alias("first_position"), F.count(F.lit(1)).alias("n")))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = materialize(blocks.select(
        "file_path", "block_start", "first_position",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before")), "line-blocks")
    numbered = raw.join(blocks, ["file_path", "block_start"], "left")
    line_no = F.col("lines_before") + F.col("position") - F.col("first_position") + 1
    columns = [
        F.col("position").alias("line_id"),
        "file_name",
        F.coalesce(line_no.cast("int"), F.raise_error(F.lit("a file changed while its lines were numbered"))
                   .cast("int")).alias("line_no"),
        "line",
        "landed_at",
    ]
    return numbered.select(*columns, *(["file_path"] if with_path else []))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry data: not line 1 of a file (its header), not blank."""
    return lines.where((F.col("line_no") != 1) & ~is_blank(F.col("line")))
