"""Ready-to-run jobs over a folder of line tables.

Each job takes a session and the folder holding the catalog's Parquet line
tables (``song_info_lines``, ``artist_term_lines``, ``similar_artist_lines``
and ``readme_lines``) and returns a lazy DataFrame; the caller decides how to
collect or write it.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from songlytics.plans import approx, catalog, delivery, genres, profiles, similar, sound, text, tracks
from songlytics.session import scratch_path
from songlytics.sinks import catalog as catalog_sink
from songlytics.sinks import ingest, report
from songlytics.sinks import text as sinks
from songlytics.sinks.runs import replace_table
from songlytics.sources.lines import read_line_table
from songlytics.sources.songs import read_song_info
from songlytics.sources.terms import (read_artist_terms,
                                      read_similar_artists)
from songlytics.sources.terms import read_text_lines as _read_text_lines

logger = logging.getLogger(__name__)

SONG_LINES = "song_info_lines"
TERM_LINES = "artist_term_lines"
SIMILAR_LINES = "similar_artist_lines"
README_LINES = "readme_lines"


def line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The line table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return read_line_table(spark, os.path.join(tables_dir, f"{name}.parquet"))


def songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed song rows of the song line table."""
    return read_song_info(line_table(spark, tables_dir, SONG_LINES))


def terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(artist id, genre term) rows of the term line table."""
    return read_artist_terms(line_table(spark, tables_dir, TERM_LINES))


def similar_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed similar-artist pairs of the similar-artist line table."""
    return read_similar_artists(line_table(spark, tables_dir, SIMILAR_LINES))


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the notes text, one row per line."""
    return _read_text_lines(line_table(spark, tables_dir, README_LINES))


# Readers and validation.

def read_song_info_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed song rows: one per data line, fixed field positions, bad numbers as 0."""
    return songs(spark, tables_dir)


def read_artist_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre term rows; lines without a term give none."""
    return terms(spark, tables_dir)


def read_similar_artists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar-artist pairs, repeats and self pairs kept."""
    return similar_artists(spark, tables_dir)


def read_text_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the notes text with its file and line number."""
    return text_lines(spark, tables_dir)


def song_line_issues_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write songs and, beside them, the lines the reader skips or finds malformed; return the latter."""
    run = ingest.ingest_song_lines(line_table(spark, tables_dir, SONG_LINES),
                                   out_dir or scratch_path(spark, "song_lines"))
    return spark.read.parquet(f"{run}/quarantine")


def artist_term_line_issues_job(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Write terms and, beside them, the lines that give none or are malformed; return the latter."""
    run = ingest.ingest_artist_term_lines(line_table(spark, tables_dir, TERM_LINES),
                                          out_dir or scratch_path(spark, "term_lines"))
    return spark.read.parquet(f"{run}/quarantine")


# Catalog questions.

def artist_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-empty artist ids."""
    return catalog.artist_count(songs(spark, tables_dir))


def song_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct song ids, the empty id included."""
    return catalog.song_count(songs(spark, tables_dir))


def album_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (artist id, album) pairs with both non-empty."""
    return catalog.album_count(songs(spark, tables_dir))


def catalog_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct artists, songs and albums in one row from one scan."""
    return catalog.catalog_counts(songs(spark, tables_dir))


def loudest_songs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top song rows by loudness, repeats kept."""
    return catalog.loudest_songs(songs(spark, tables_dir), k)


def longest_songs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top song rows by duration, repeats kept."""
    return catalog.longest_songs(songs(spark, tables_dir), k)


def fastest_songs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top song rows by tempo, repeats kept."""
    return catalog.fastest_songs(songs(spark, tables_dir), k)


def top_k_songs_by_metric(spark: SparkSession, tables_dir: str, metric: str = "duration",
                          k: int = 5, direction: str = "desc") -> DataFrame:
    """Top song rows by any numeric song column, either direction."""
    return catalog.top_k_songs_by_metric(songs(spark, tables_dir), metric, k, direction)


def familiar_artists(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top distinct (artist id, name, familiarity) triples."""
    return catalog.familiar_artists(songs(spark, tables_dir), k)


def hottest_songs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top distinct (title, song id, hotness) triples."""
    return catalog.hottest_songs(songs(spark, tables_dir), k)


def hottest_artists(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top distinct (artist id, name, hotness) triples."""
    return catalog.hottest_artists(songs(spark, tables_dir), k)


def popular_keys(spark: SparkSession, tables_dir: str, k: int = 5,
                 threshold: float = catalog.KEY_CONFIDENCE_THRESHOLD) -> DataFrame:
    """Keys with the most confidently detected song rows."""
    return catalog.popular_keys(songs(spark, tables_dir), k, threshold)


def key_counts(spark: SparkSession, tables_dir: str,
               threshold: float = catalog.KEY_CONFIDENCE_THRESHOLD) -> DataFrame:
    """Song rows per key among confidently detected keys."""
    return catalog.key_counts(songs(spark, tables_dir), threshold)


def prolific_artists(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(artist id, name) pairs with the most song rows."""
    return catalog.prolific_artists(songs(spark, tables_dir), k)


def prolific_artists_with_ties(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Like prolific_artists, keeping every pair tied with the last one."""
    return catalog.prolific_artists_with_ties(songs(spark, tables_dir), k)


def artist_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song rows per exact (artist id, name) pair."""
    return catalog.artist_row_counts(songs(spark, tables_dir))


def common_title_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Most frequent cleaned title words, stop words removed."""
    return catalog.common_title_words(songs(spark, tables_dir), k)


def title_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every cleaned title word."""
    return catalog.title_word_counts(songs(spark, tables_dir))


# Genres.

def hottest_genres(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Genre terms with the highest mean artist hotness over song rows."""
    return genres.hottest_genres(songs(spark, tables_dir), terms(spark, tables_dir), k)


def genre_hotness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean artist hotness and pair count for every genre term."""
    return genres.genre_hotness(songs(spark, tables_dir), terms(spark, tables_dir))


def genre_artist_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: artists carrying it and its term rows."""
    return genres.genre_artist_counts(terms(spark, tables_dir))


def term_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms differing only by case or surrounding spaces, which split a genre."""
    return genres.term_case_variants(terms(spark, tables_dir))


def top_songs_per_genre(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The hottest distinct songs of each genre's artists."""
    return genres.top_songs_per_genre(songs(spark, tables_dir), terms(spark, tables_dir), k)


def artists_without_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists with songs but no genre term (absent from genre rankings)."""
    return genres.artists_without_terms(songs(spark, tables_dir), terms(spark, tables_dir))


def terms_without_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist ids with genre terms but no songs."""
    return genres.terms_without_songs(songs(spark, tables_dir), terms(spark, tables_dir))


def artist_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: its song rows and its terms, which are its weight in the genre ranking."""
    return genres.artist_genre_profile(songs(spark, tables_dir), terms(spark, tables_dir))


def related_genres(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per term: the terms most alike in who carries them."""
    return genres.related_genres(terms(spark, tables_dir), k)


def missing_artist_terms(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Terms for artists that have songs but none, from the artists they list as similar."""
    return genres.missing_artist_terms(songs(spark, tables_dir), terms(spark, tables_dir),
                                       similar_artists(spark, tables_dir), k)


# Tracks and sound.

def latest_tracks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the song table with one row per track, from its latest delivery, and return it."""
    return replace_table(tracks.latest_tracks(line_table(spark, tables_dir, SONG_LINES)),
                         out_dir or scratch_path(spark, "latest_tracks"))


def same_recordings(spark: SparkSession, tables_dir: str, max_gap: float = 1.0) -> DataFrame:
    """Per track: the recording that it shares with tracks of the same artist, title and length."""
    columns = ("artist_id", "title", "duration")
    return tracks.same_recordings(tracks.latest_tracks(line_table(spark, tables_dir, SONG_LINES), columns), max_gap)


def missing_song_hotness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated hotness of the songs delivered without a usable value."""
    return tracks.missing_song_hotness(line_table(spark, tables_dir, SONG_LINES))


def song_sound_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """All songs in ``k`` clusters by length, loudness and tempo."""
    return sound.song_sound_clusters(songs(spark, tables_dir), k)


def similar_sounding_songs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per track: the ``k`` other tracks that sound most like it."""
    return sound.similar_sounding_songs(tracks.latest_tracks(line_table(spark, tables_dir, SONG_LINES), sound.SOUND), k)


# Profiles.

def artist_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per artist id."""
    return profiles.artist_summary(songs(spark, tables_dir))


def album_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (artist id, album): rows, songs, total running time."""
    return profiles.album_summary(songs(spark, tables_dir))


def artist_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist ids appearing under several names, with the names."""
    return profiles.artist_name_variants(songs(spark, tables_dir))


def song_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song ids shared by tracks with different titles or artists."""
    return profiles.song_id_conflicts(songs(spark, tables_dir))


def song_metric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric field: rows, defaulted rows, minimum, maximum, mean."""
    return profiles.song_metric_profile(line_table(spark, tables_dir, SONG_LINES))


# Delivered files.

def repeated_song_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data line texts occurring more than once across files."""
    return delivery.repeated_song_lines(line_table(spark, tables_dir, SONG_LINES))


def redelivered_song_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines repeating a line of an earlier-landed file."""
    return delivery.redelivered_song_lines(line_table(spark, tables_dir, SONG_LINES))


def file_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered song file: landing time, lines, rows and bad lines."""
    return delivery.file_arrival_counts(line_table(spark, tables_dir, SONG_LINES))


def weekly_catalog_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing week: delivered files, data rows and first-seen song ids."""
    return delivery.weekly_catalog_growth(line_table(spark, tables_dir, SONG_LINES))


# Text.

def lines_containing(spark: SparkSession, tables_dir: str,
                     needles=text.DEFAULT_NEEDLES) -> DataFrame:
    """Per needle, the lines of the notes text containing it."""
    return text.lines_containing(text_lines(spark, tables_dir), needles)


def readme_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the notes text containing 'a' and containing 'b'; also logged as a sentence."""
    counts = text.readme_line_counts(text_lines(spark, tables_dir))
    logger.info(text.line_count_message(counts).first()["message"])
    return counts


# Similar artists.

def similar_artist_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: distinct artists it lists and artists listing it."""
    return similar.similar_artist_degrees(similar_artists(spark, tables_dir))


def similar_artist_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of the similar-artist graph."""
    return similar.similar_artist_groups(similar_artists(spark, tables_dir))


def similar_artist_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence score of every artist in the similar-artist graph."""
    return similar.similar_artist_influence(similar_artists(spark, tables_dir))


def similar_artist_suggestions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per artist: the artists most often listed by those it lists, which its list lacks."""
    return similar.similar_artist_suggestions(similar_artists(spark, tables_dir), k)


def similar_artist_genre_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per similar-artist pair: genre terms of each side and how many they share."""
    return similar.similar_artist_genre_overlap(similar_artists(spark, tables_dir),
                                                terms(spark, tables_dir))


# Estimates.

def approx_catalog_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct artists, songs and albums estimated with HLL sketches."""
    return approx.approx_catalog_counts(songs(spark, tables_dir))


def approx_common_title_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Most frequent title words from a frequent-items sketch."""
    return approx.approx_common_title_words(songs(spark, tables_dir), k)


def approx_prolific_artists(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(artist id, name) pairs with most rows from a frequent-items sketch."""
    return approx.approx_prolific_artists(songs(spark, tables_dir), k)


def approx_song_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of duration, loudness and tempo from summaries."""
    return approx.approx_song_metric_quantiles(songs(spark, tables_dir))


# Written outputs.  Without an output folder, a fresh folder under the
# session's shared checkpoint root is used.

def write_ranking(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the loudest songs as a text ranking and return the lines read back."""
    out_dir = out_dir or scratch_path(spark, "write_ranking")
    run = sinks.write_ranking(catalog.loudest_songs(songs(spark, tables_dir)), out_dir)
    return sinks.read_written_lines(spark, run)


def write_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog counts as ``label: value`` lines and return them read back."""
    out_dir = out_dir or scratch_path(spark, "write_counts")
    run = sinks.write_counts(catalog.catalog_counts(songs(spark, tables_dir)), out_dir)
    return sinks.read_written_lines(spark, run)


def catalog_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write tracks, artists, albums, terms and similar artists as clean tables; return their sizes."""
    run = catalog_sink.write_catalog_tables(
        *[line_table(spark, tables_dir, name) for name in (SONG_LINES, TERM_LINES, SIMILAR_LINES)],
        out_dir or scratch_path(spark, "catalog_tables"))
    return catalog_sink.table_sizes(spark, run)


def catalog_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer all catalog questions, write them, and return every written line."""
    out_dir = out_dir or scratch_path(spark, "catalog_report")
    return report.catalog_report(line_table(spark, tables_dir, SONG_LINES),
                                 line_table(spark, tables_dir, TERM_LINES), out_dir)


def register_catalog_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the typed tables as temporary views for ``spark.sql``.

    Views: ``songs``, ``artist_terms``, ``similar_artists`` and ``text_lines``.
    They are lazy: each query parses only the columns it uses.
    """
    views = {
        "songs": songs(spark, tables_dir),
        "artist_terms": terms(spark, tables_dir),
        "similar_artists": similar_artists(spark, tables_dir),
        "text_lines": text_lines(spark, tables_dir),
    }
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return list(views)
