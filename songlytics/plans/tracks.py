"""The song table with one row per track, and estimates for its missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlytics.functions.parsing import FIELD_SEPARATOR, with_fields
from songlytics.operators.regression import fit_linear
from songlytics.session import materialize
from songlytics.sources.lines import data_lines
from songlytics.sources.songs import (SONG_COLUMNS, SONG_ROWS_SQL, raw_song_column_sql, read_song_info,
                                      with_defaults_sql)

HOTNESS_INPUTS = ("artist_hotness", "artist_familiarity", "duration", "loudness", "tempo")


def latest_tracks(song_lines: DataFrame, columns: Sequence[str] = SONG_COLUMNS) -> DataFrame:
    """One row per non-empty track id: its latest song row as a whole, and its number of rows.

    Latest means landed last, then the greatest file name, then the greatest line
    number.  Taking the greatest row is combined map-side, so a track delivered very
    often costs one row per task.  ``columns`` are the song columns to keep.
    """
    lines = song_lines.withColumn("track_id", F.substring_index(F.coalesce("line", F.lit("")), FIELD_SEPARATOR, 1))
    songs = read_song_info(lines, ("track_id", "landed_at")).where("track_id != ''")
    values = [c for c in columns if c not in ("file_name", "line_no")]
    latest = F.max(F.struct("landed_at", "file_name", "line_no", *values)).alias("latest")
    return (songs.groupBy("track_id").agg(latest, F.count(F.lit(1)).alias("n_rows"))
            .select("track_id", "latest.file_name", "latest.line_no", "latest.landed_at",
                    *[f"latest.{c}" for c in values], "n_rows"))


def missing_song_hotness(song_lines: DataFrame) -> DataFrame:
    """Estimated hotness of every song row without a usable value, from a linear fit over the others."""
    names = ("song_id", "title", *HOTNESS_INPUTS)
    rows = (with_fields(data_lines(song_lines))
            .selectExpr("file_name", "CAST(line_no AS INT) AS line_no",
                        *[f"{raw_song_column_sql(c)} AS {c}" for c in (*names, "song_hotness")])
            .selectExpr("file_name", "line_no", *[f"{with_defaults_sql(c, c)} AS {c}" for c in names],
                        f"{with_defaults_sql('song_hotness', 'song_hotness')} AS song_hotness",
                        "coalesce(abs(song_hotness) < CAST('Infinity' AS FLOAT), false) AS known"))
    fitted = fit_linear(rows.where("known"), HOTNESS_INPUTS, "song_hotness")
    predicted = F.lit(None).cast("double") if fitted is None else fitted
    return rows.where("NOT known").select("file_name", "line_no", "song_id", "title",
                                          predicted.alias("predicted_hotness"))


def same_recordings(tracks: DataFrame, max_gap: float = 1.0) -> DataFrame:
    """For every track, the recording that it is: tracks of one artist, title and length.

    Titles agree if their letters and digits do, whatever the case.  Lengths agree
    within ``max_gap`` seconds, and such agreements form chains.  Tracks without an
    artist, a title or a length are recordings of their own.

    Tracks are first merged by artist, title and length in steps of half the gap:
    those of one step agree anyway.  What is put in order is then one row per step,
    so a song delivered a million times is no more work for a task than one
    delivered once for each length.
    """
    title = F.regexp_replace(F.upper("title"), r"[^\p{L}\p{Nd}]+", "")
    rows = materialize(tracks.select("track_id", "artist_id", title.alias("title"),
                                     F.col("duration").cast("double").alias("duration")), "recording-tracks")
    comparable = "artist_id != '' AND title != '' AND duration != 0"
    step = F.rint(F.col("duration") / (max_gap / 2)) if max_gap else F.col("duration")
    song, near = ["artist_id", "title"], rows.where(comparable).withColumn("step", step)
    steps = near.groupBy(*song, "step").agg(
        F.min("duration").alias("shortest"), F.max("duration").alias("longest"),
        F.min("track_id").alias("first"), F.count(F.lit(1)).alias("n"))
    by_length = Window.partitionBy(*song).orderBy("step")
    apart = F.col("shortest") - F.lag("longest").over(by_length) > max_gap
    chains = (steps.withColumn("apart", F.when(apart, 1).otherwise(0))
              .withColumn("chain", F.sum("apart").over(by_length)))
    chain = Window.partitionBy(*song, "chain")
    recordings = chains.select(*song, "step", F.min("first").over(chain).alias("recording_id"),
                               F.sum("n").over(chain).alias("n_tracks"))
    alone = rows.where(f"NOT ({comparable})").selectExpr("track_id", "track_id AS recording_id", "1L AS n_tracks")
    return near.join(recordings, [*song, "step"]).select("track_id", "recording_id", "n_tracks").unionByName(alone)


LATEST_TRACKS_SQL = (
    f"WITH songs AS ({SONG_ROWS_SQL}), rows AS (SELECT s.*, l.landed_at, string_split(l.line, ';')[1] AS track_id "
    "FROM songs s JOIN song_info_lines l USING (file_name, line_no)) "
    "SELECT track_id, file_name, line_no, landed_at, " + ", ".join(SONG_COLUMNS[2:]) + ", n_rows FROM ("
    "SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS r, "
    "count(*) OVER (PARTITION BY track_id) AS n_rows FROM rows WHERE track_id <> '') WHERE r = 1")
# Tracks in the order of their lengths; a gap begins a new recording.
SAME_RECORDINGS_SQL = (
    f"WITH tracks AS ({LATEST_TRACKS_SQL}), keyed AS (SELECT track_id, artist_id, CAST(duration AS DOUBLE) AS d, "
    "regexp_replace(upper(title), '[^\\p{L}\\p{Nd}]', '', 'g') AS name FROM tracks), "
    "songs_of AS (SELECT *, CASE WHEN artist_id = '' OR name = '' OR d = 0 THEN track_id ELSE '' END AS alone "
    "FROM keyed), gaps AS (SELECT *, CASE WHEN d - lag(d) OVER (PARTITION BY artist_id, name, alone ORDER BY d, "
    "track_id) > 1 THEN 1 ELSE 0 END AS apart FROM songs_of), "
    "chains AS (SELECT *, sum(apart) OVER (PARTITION BY artist_id, name, alone ORDER BY d, track_id) AS chain "
    "FROM gaps) SELECT track_id, min(track_id) OVER w AS recording_id, count(*) OVER w AS n_tracks FROM chains "
    "WINDOW w AS (PARTITION BY artist_id, name, alone, chain)")
