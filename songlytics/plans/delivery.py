"""Checks on delivered files: bad lines, repeats, re-deliveries, arrival counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlytics.functions.parsing import field_count, is_blank
from songlytics.session import materialize
from songlytics.sources.lines import data_lines
from songlytics.sources.songs import SONG_FIELD_COUNT, SONG_ROWS_SQL, read_song_info


WEEK_SECONDS = 7 * 86_400
#: Monday, 5 January 1970, in seconds of Unix time.
FIRST_MONDAY = 4 * 86_400


def repeated_song_lines(song_lines: DataFrame) -> DataFrame:
    """Data line texts that occur at least twice, with occurrences and files."""
    return (data_lines(song_lines)
            .groupBy("line")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("file_name").alias("n_files"))
            .where(F.col("n") >= 2))


def file_order(song_lines: DataFrame) -> DataFrame:
    """(file_name, file_rank): delivered files numbered by landing time, then name.

    One row per file, so the single ordered window runs over file metadata
    only, never over lines.
    """
    files = song_lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return files.select("file_name", F.row_number().over(
        Window.orderBy("landed_at", "file_name")).alias("file_rank"))


def redelivered_song_lines(song_lines: DataFrame) -> DataFrame:
    """Data lines whose exact text already occurred in an earlier-landed file.

    Files are ordered by landing time, then name.  ``first_file_name`` is the
    earliest file holding the text.  Each line carries its file's rank, so
    the per-text aggregation is a hash aggregate over integers; only texts
    seen in two or more files are joined back.  The answer depends only on
    the files' order, not on how they arrive.  The ranks are written first, so
    that Spark knows their size and sends them to the lines, not the reverse.
    """
    ranks = materialize(file_order(song_lines), "file-ranks")
    lines = (data_lines(song_lines).select("file_name", "line_no", "line")
             .join(ranks, "file_name"))
    spread = (lines.groupBy("line")
              .agg(F.min("file_rank").alias("first_rank"), F.max("file_rank").alias("last_rank"))
              .where(F.col("first_rank") != F.col("last_rank")))
    first_files = ranks.select(F.col("file_rank").alias("first_rank"),
                               F.col("file_name").alias("first_file_name"))
    return (lines.join(spread, "line")
            .where(F.col("file_rank") > F.col("first_rank"))
            .join(first_files, "first_rank")
            .select("file_name", F.col("line_no").cast("int").alias("line_no"),
                    "first_file_name"))


def file_arrival_counts(song_lines: DataFrame) -> DataFrame:
    """Per delivered file: landing time, lines, data rows and bad lines by reason."""
    text = F.coalesce(F.col("line"), F.lit(""))
    body = F.col("line_no") != 1
    blank = is_blank(text)
    n_fields = field_count(text)
    return (song_lines.groupBy("file_name")
            .agg(F.min("landed_at").alias("landed_at"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(body & ~blank).alias("n_rows"),
                 F.count_if(body & blank).alias("n_blank"),
                 F.count_if(body & ~blank & (n_fields < SONG_FIELD_COUNT)).alias("n_short"),
                 F.count_if(body & ~blank & (n_fields > SONG_FIELD_COUNT)).alias("n_long")))


def weekly_catalog_growth(song_lines: DataFrame) -> DataFrame:
    """Per landing week: delivered files, data rows and song ids seen for the first time.

    A week starts on Monday at midnight UTC, whatever the session's time zone.
    A song id is new in the week of the earliest file holding it; the empty id
    counts like any other.  Every step is a hash aggregate, so a song id on many
    rows is combined map-side before its first week is known.
    """
    since_monday = F.pmod(F.unix_seconds("landed_at") - FIRST_MONDAY, F.lit(WEEK_SECONDS))
    week = F.timestamp_seconds(F.unix_seconds("landed_at") - since_monday).alias("week")
    files = (song_lines.groupBy(week)
             .agg(F.count_distinct("file_name").alias("n_files")))
    songs = read_song_info(song_lines, ("landed_at",))
    rows = songs.groupBy(week).agg(F.count(F.lit(1)).alias("n_rows"))
    first_seen = (songs.groupBy("song_id").agg(F.min("landed_at").alias("landed_at"))
                  .groupBy(week).agg(F.count(F.lit(1)).alias("n_new_songs")))
    return (files.join(rows, "week", "left").join(first_seen, "week", "left")
            .select("week", F.col("n_files").cast("long").alias("n_files"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_new_songs", F.lit(0)).cast("long").alias("n_new_songs")))


_DATA_LINES = ("WITH lines AS (SELECT * FROM song_info_lines WHERE line_no <> 1 "
               "AND NOT regexp_matches(coalesce(line, ''), '^\\s*$')) ")

REPEATED_SONG_LINES_SQL = _DATA_LINES + (
    "SELECT line, count(*) AS n, count(DISTINCT file_name) AS n_files FROM lines "
    "GROUP BY 1 HAVING count(*) >= 2")
REDELIVERED_SONG_LINES_SQL = _DATA_LINES + (
    "SELECT l.file_name, CAST(l.line_no AS INTEGER) AS line_no, f.first_file AS first_file_name "
    "FROM lines l JOIN (SELECT line, arg_min(file_name, (landed_at, file_name)) AS first_file, "
    "min((landed_at, file_name)) AS first_key FROM lines GROUP BY 1) f USING (line) "
    "WHERE (l.landed_at, l.file_name) > f.first_key")
FILE_ARRIVAL_COUNTS_SQL = (
    "SELECT file_name, min(landed_at) AS landed_at, count(*) AS n_lines, "
    "count(*) FILTER (WHERE line_no <> 1 AND NOT regexp_matches(line, '^\\s*$')) AS n_rows, "
    "count(*) FILTER (WHERE line_no <> 1 AND regexp_matches(line, '^\\s*$')) AS n_blank, "
    "count(*) FILTER (WHERE line_no <> 1 AND NOT regexp_matches(line, '^\\s*$') "
    "AND len(string_split(line, ';')) < 26) AS n_short, "
    "count(*) FILTER (WHERE line_no <> 1 AND NOT regexp_matches(line, '^\\s*$') "
    "AND len(string_split(line, ';')) > 26) AS n_long FROM song_info_lines GROUP BY 1")
SONG_LINE_ISSUES_SQL = (
    "SELECT file_name, CAST(line_no AS INTEGER) AS line_no, reason, CAST(n_fields AS INTEGER) "
    "AS n_fields, line FROM (SELECT file_name, line_no, line, "
    "CASE WHEN regexp_matches(line, '^\\s*$') THEN 1 ELSE len(string_split(line, ';')) END "
    "AS n_fields, CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank' "
    "WHEN len(string_split(line, ';')) < 26 THEN 'short' "
    "WHEN len(string_split(line, ';')) > 26 THEN 'long' END AS reason "
    "FROM song_info_lines WHERE line_no <> 1) WHERE reason IS NOT NULL")
ARTIST_TERM_LINE_ISSUES_SQL = (
    "SELECT file_name, CAST(line_no AS INTEGER) AS line_no, reason, line FROM ("
    "SELECT file_name, line_no, line, CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank' "
    "WHEN coalesce(string_split(line, ';')[2], '') = '' THEN 'no_term' "
    "WHEN string_split(line, ';')[1] = '' THEN 'no_artist' "
    "WHEN len(string_split(line, ';')) > 2 THEN 'long' END AS reason "
    "FROM artist_term_lines WHERE line_no <> 1) WHERE reason IS NOT NULL")
WEEKLY_CATALOG_GROWTH_SQL = (
    "WITH songs AS (SELECT s.*, l.landed_at FROM (" + SONG_ROWS_SQL + ") s "
    "JOIN song_info_lines l USING (file_name, line_no)), "
    "files AS (SELECT date_trunc('week', landed_at) AS week, count(DISTINCT file_name) AS n_files "
    "FROM song_info_lines GROUP BY 1), "
    "rows_ AS (SELECT date_trunc('week', landed_at) AS week, count(*) AS n_rows FROM songs GROUP BY 1), "
    "firsts AS (SELECT date_trunc('week', first_at) AS week, count(*) AS n_new_songs FROM "
    "(SELECT song_id, min(landed_at) AS first_at FROM songs GROUP BY 1) GROUP BY 1) "
    "SELECT f.week, f.n_files, coalesce(r.n_rows, 0) AS n_rows, "
    "coalesce(n.n_new_songs, 0) AS n_new_songs FROM files f LEFT JOIN rows_ r USING (week) "
    "LEFT JOIN firsts n USING (week)")
