"""Removing lines that many documents share, such as menus, banners and signatures.

Every document's lines are exploded with their positions and normalised: white space
at both ends goes and A-Z become small letters.  Lines are known by a 128-bit hash of
that form.  A line found in too many documents is dropped from all of them but the
one with the smallest id, and each text is put together again from the positions that
stay.

Only hashes and positions are shuffled to find shared lines.  Lines that stand in very
many documents would fill one task, so the most frequent ones, 10,000 at most, are sent
to the lines instead; what is left is spread evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm.tables import SPACES, read_table, whole_row
from songlytics.session import materialize

#: Shorter lines are never dropped: brackets, numbers, single words.
MIN_CHARS = 10
#: Documents that must hold a line before it counts as shared.
MIN_DOCS = 2
#: Most lines that are sent to every task.
SENT_LINES = 10_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def small_letters(text: Column) -> Column:
    """A-Z as small letters, other letters as they are."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def hashed_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(id, text_hash, position, line) for every line that is long enough; ``docs`` has the first two and body."""
    lines = docs.select("id", "text_hash", F.posexplode(F.split("body", "\n")).alias("position", "raw"))
    trimmed = F.btrim("raw", F.lit(SPACES))
    return (lines.where(F.char_length(trimmed) >= min_chars)
            .select("id", "text_hash", "position", F.unhex(F.md5(small_letters(trimmed))).alias("line")))


def shared_lines(lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(line, keeper, n_docs): lines of several documents and the smallest id that holds each."""
    return (lines.select("line", "id").distinct().groupBy("line")
            .agg(F.min("id").alias("keeper"), F.count(F.lit(1)).alias("n_docs"))
            .where(F.col("n_docs") >= max(2, min_docs)))


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(row, n_lines, n_dropped, kept) for every row of ``docs``; ``kept`` is the text that stays.

    A null or empty text is one empty line.  Rows with the same id are one document:
    they never make a line shared, and all of them keep the lines that the id keeps.
    Rows without an id are one document too, the last to keep a line.  Repeated lines
    within the keeping document all stay.  Columns of ``docs`` come back unchanged
    inside ``row``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(whole_row(docs), F.col(key).alias("id"), F.unhex(F.md5(body)).alias("text_hash"),
                       body.alias("body"))
    lines = materialize(hashed_lines(rows, min_chars), "document-lines")
    shared = materialize(shared_lines(lines, min_docs), "shared-lines")
    total = shared.agg(F.sum("n_docs")).first()[0] or 0
    often = F.col("n_docs") > total // SENT_LINES  # fewer than SENT_LINES lines can be that frequent
    frequent, others = F.broadcast(shared.where(often)), shared.where(~often)
    found = lines.join(frequent, "line").unionByName(
        lines.join(frequent, "line", "left_anti").join(others, "line"))
    gone = (found.where(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy("id", "text_hash")
            .agg(F.collect_set("position").alias("gone"))
            .select(F.col("id").alias("gone_id"), F.col("text_hash").alias("gone_hash"), "gone"))

    def put_together(parts: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("gone"))
        return F.array_join(F.transform(stay, lambda at: F.get(parts, at)), "\n")

    # The one-element array has the text split once, not once for each line.
    left = F.get(F.transform(F.array(F.split("body", "\n")), put_together), 0)
    same = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("text_hash") == F.col("gone_hash"))
    return rows.join(gone, same, "left").select(
        "row", F.size(F.split("body", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("body")).otherwise(left).alias("kept"))


def lines_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them went, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("row.doc_id", "n_lines", "n_dropped",
                                          F.sha2("kept", 256).alias("kept_sha256"))
