"""Reading the corpus tables, and small helpers that several operators share."""

from __future__ import annotations

import ctypes
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The six ASCII white-space characters; a word is a run of anything else.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Words in a text as a long; null counts as an empty text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def whole_row(df: DataFrame, columns: list[str] | None = None) -> Column:
    """All columns of a table, or those named, as the struct ``row``; any names will do."""
    return F.struct(*("`" + name.replace("`", "``") + "`" for name in columns or df.columns)).alias("row")


def fresh_name(taken: list[str], stem: str) -> str:
    """A column name that no column of ``taken`` has, whatever its case."""
    lower = {name.lower() for name in taken}
    return stem if stem.lower() not in lower else f"{stem}_{uuid.uuid4().hex}"


def give_back_memory() -> None:
    """Return freed memory to the system, where the C library can; the next step may run in the same process."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
