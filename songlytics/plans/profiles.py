"""Per-artist, per-album and per-field profiles of the song catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.functions.parsing import with_fields
from songlytics.sources.lines import data_lines
from songlytics.sources.songs import (SQL_DECIMAL_PATTERN, SONG_FLOAT_FIELDS, SONG_KEY_FIELD,
                                      SONG_NUMERIC_COLUMNS, SONG_ROWS_SQL, raw_song_column_sql,
                                      with_defaults_sql)


def artist_summary(songs: DataFrame) -> DataFrame:
    """One row per non-empty artist id: rows, distinct songs/names/albums, maxima.

    The distinct counts are planned as one expand-and-aggregate whose first
    shuffle is keyed by (artist, value), so a very prolific artist is spread
    over many tasks instead of landing in one.
    """
    return (songs.where(F.col("artist_id") != "")
            .groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("song_id").alias("n_songs"),
                 F.count_distinct("artist_name").alias("n_names"),
                 F.count_distinct(F.when(F.col("album") != "", F.col("album"))).alias("n_albums"),
                 F.max("artist_familiarity").alias("max_familiarity"),
                 F.max("artist_hotness").alias("max_hotness")))


def album_summary(songs: DataFrame) -> DataFrame:
    """One row per (artist id, album) with both non-empty: rows, songs, total duration."""
    return (songs.where((F.col("artist_id") != "") & (F.col("album") != ""))
            .groupBy("artist_id", "album")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("song_id").alias("n_songs"),
                 F.sum(F.col("duration").cast("double")).alias("total_duration")))


def artist_name_variants(songs: DataFrame) -> DataFrame:
    """Non-empty artist ids that appear under two or more names, with the names.

    Rows are first reduced to one per (id, name), so the name list is built
    from distinct pairs only and its size is the number of spellings.
    """
    pairs = (songs.where(F.col("artist_id") != "")
             .groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("n_names"),
                 F.sort_array(F.collect_list("artist_name")).alias("names"),
                 F.sum("n").alias("n_rows"))
            .where(F.col("n_names") >= 2))


def song_id_conflicts(songs: DataFrame) -> DataFrame:
    """Non-empty song ids carried by more than one distinct (title, artist id) pair."""
    tracks = (songs.where(F.col("song_id") != "")
              .groupBy("song_id", "title", "artist_id").agg(F.count(F.lit(1)).alias("n")))
    return (tracks.groupBy("song_id")
            .agg(F.sum("n").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_tracks"),
                 F.count_distinct("title").alias("n_titles"),
                 F.count_distinct("artist_id").alias("n_artists"))
            .where(F.col("n_tracks") > 1)
            .select("song_id", "n_rows", "n_titles", "n_artists"))


def song_metric_profile(song_lines: DataFrame) -> DataFrame:
    """Per numeric song field: rows, rows defaulted to 0 by bad text, min, max, mean.

    A value is defaulted when its text is empty, missing, not a plain decimal
    number (for the key: not a sign and digits) or overflows to infinity.
    One scan of the data lines computes all forty statistics at once; the
    eight result rows are then unfolded from the single summary row.
    """
    raw = with_fields(data_lines(song_lines)).selectExpr(
        *[f"{raw_song_column_sql(c)} AS {c}" for c in SONG_NUMERIC_COLUMNS])
    stats = ["count(1) AS n_rows"]
    for c in SONG_NUMERIC_COLUMNS:
        value = f"CAST({with_defaults_sql(c, c)} AS DOUBLE)"
        invalid = (f"{c} IS NULL" if c == "song_key"
                   else f"({c} IS NULL OR NOT abs({c}) < CAST('Infinity' AS FLOAT))")
        stats += [f"count_if({invalid}) AS {c}__n_defaulted", f"min({value}) AS {c}__min",
                  f"max({value}) AS {c}__max", f"avg({value}) AS {c}__mean"]
    summary = raw.agg(*[F.expr(e) for e in stats])
    rows = ", ".join(
        f"struct('{c}' AS field, n_rows, CAST({c}__n_defaulted AS BIGINT) AS n_defaulted, "
        f"{c}__min AS min_value, {c}__max AS max_value, {c}__mean AS mean_value)"
        for c in SONG_NUMERIC_COLUMNS)
    return summary.selectExpr(f"inline(array({rows}))")


_SONGS = f"WITH songs AS ({SONG_ROWS_SQL}) "

ARTIST_SUMMARY_SQL = _SONGS + (
    "SELECT artist_id, count(*) AS n_rows, count(DISTINCT song_id) AS n_songs, "
    "count(DISTINCT artist_name) AS n_names, count(DISTINCT nullif(album, '')) AS n_albums, "
    "max(artist_familiarity) AS max_familiarity, max(artist_hotness) AS max_hotness "
    "FROM songs WHERE artist_id <> '' GROUP BY 1")
ALBUM_SUMMARY_SQL = _SONGS + (
    "SELECT artist_id, album, count(*) AS n_rows, count(DISTINCT song_id) AS n_songs, "
    "sum(CAST(duration AS DOUBLE)) AS total_duration FROM songs "
    "WHERE artist_id <> '' AND album <> '' GROUP BY 1, 2")
ARTIST_NAME_VARIANTS_SQL = _SONGS + (
    "SELECT artist_id, count(DISTINCT artist_name) AS n_names, "
    "list_sort(list(DISTINCT artist_name)) AS names, count(*) AS n_rows FROM songs "
    "WHERE artist_id <> '' GROUP BY 1 HAVING count(DISTINCT artist_name) >= 2")
SONG_ID_CONFLICTS_SQL = _SONGS + (
    "SELECT song_id, count(*) AS n_rows, count(DISTINCT title) AS n_titles, "
    "count(DISTINCT artist_id) AS n_artists FROM songs WHERE song_id <> '' GROUP BY 1 "
    "HAVING count(DISTINCT (title, artist_id)) > 1")

# Per field: the parsed value before defaults (NULL when the text is bad).
_SQL_FIELD_CHECKS = {
    name: (f"NOT regexp_matches(coalesce(f[{SONG_KEY_FIELD + 1}], ''), '^[+-]?[0-9]+$') "
           f"OR TRY_CAST(f[{SONG_KEY_FIELD + 1}] AS INTEGER) IS NULL")
    if name == "song_key" else
    (f"NOT coalesce(isfinite(TRY_CAST(nullif(regexp_extract(coalesce(f[{SONG_FLOAT_FIELDS[name] + 1}], "
     f"''), '{SQL_DECIMAL_PATTERN}', 1), '') AS FLOAT)), false)")
    for name in SONG_NUMERIC_COLUMNS
}
SONG_METRIC_PROFILE_SQL = (
    f"WITH songs AS ({SONG_ROWS_SQL}), raw AS (SELECT string_split(coalesce(line, ''), ';') AS f "
    "FROM song_info_lines WHERE line_no <> 1 AND NOT regexp_matches(coalesce(line, ''), '^\\s*$')) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS field, (SELECT count(*) FROM songs) AS n_rows, "
        f"(SELECT count(*) FROM raw WHERE {_SQL_FIELD_CHECKS[name]}) AS n_defaulted, "
        f"(SELECT min(CAST({name} AS DOUBLE)) FROM songs) AS min_value, "
        f"(SELECT max(CAST({name} AS DOUBLE)) FROM songs) AS max_value, "
        f"(SELECT avg(CAST({name} AS DOUBLE)) FROM songs) AS mean_value"
        for name in SONG_NUMERIC_COLUMNS))
