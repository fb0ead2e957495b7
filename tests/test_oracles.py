"""Every query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from songlytics import jobs
from songlytics.plans import catalog, delivery, genres, profiles, similar, text, tracks
from songlytics.sources.songs import SONG_ROWS_SQL
from songlytics.sources.terms import ARTIST_TERMS_SQL, SIMILAR_ARTISTS_SQL
from tests.conftest import assert_rows_match, duck

# (job, reference SQL, row order is part of the answer)
CASES = {
    "read_song_info": (jobs.read_song_info_job, SONG_ROWS_SQL, False),
    "read_artist_terms": (jobs.read_artist_terms_job, ARTIST_TERMS_SQL, False),
    "read_similar_artists": (jobs.read_similar_artists_job, SIMILAR_ARTISTS_SQL, False),
    "artist_count": (jobs.artist_count, catalog.ARTIST_COUNT_SQL, True),
    "song_count": (jobs.song_count, catalog.SONG_COUNT_SQL, True),
    "album_count": (jobs.album_count, catalog.ALBUM_COUNT_SQL, True),
    "catalog_counts": (jobs.catalog_counts, catalog.CATALOG_COUNTS_SQL, True),
    "loudest_songs": (jobs.loudest_songs, catalog.LOUDEST_SONGS_SQL, True),
    "longest_songs": (jobs.longest_songs, catalog.LONGEST_SONGS_SQL, True),
    "fastest_songs": (jobs.fastest_songs, catalog.FASTEST_SONGS_SQL, True),
    "top_k_songs_by_metric": (jobs.top_k_songs_by_metric, catalog.TOP_K_SONGS_BY_METRIC_SQL, True),
    "familiar_artists": (jobs.familiar_artists, catalog.FAMILIAR_ARTISTS_SQL, True),
    "hottest_songs": (jobs.hottest_songs, catalog.HOTTEST_SONGS_SQL, True),
    "hottest_artists": (jobs.hottest_artists, catalog.HOTTEST_ARTISTS_SQL, True),
    "key_counts": (jobs.key_counts, catalog.KEY_COUNTS_SQL, False),
    "popular_keys": (jobs.popular_keys, catalog.POPULAR_KEYS_SQL, True),
    "artist_row_counts": (jobs.artist_row_counts, catalog.ARTIST_ROW_COUNTS_SQL, False),
    "prolific_artists": (jobs.prolific_artists, catalog.PROLIFIC_ARTISTS_SQL, True),
    "prolific_artists_with_ties": (jobs.prolific_artists_with_ties,
                                   catalog.PROLIFIC_ARTISTS_WITH_TIES_SQL, True),
    "title_word_counts": (jobs.title_word_counts, catalog.TITLE_WORD_COUNTS_SQL, False),
    "common_title_words": (jobs.common_title_words, catalog.COMMON_TITLE_WORDS_SQL, True),
    "genre_hotness": (jobs.genre_hotness, genres.GENRE_HOTNESS_SQL, False),
    "hottest_genres": (jobs.hottest_genres, genres.HOTTEST_GENRES_SQL, True),
    "genre_artist_counts": (jobs.genre_artist_counts, genres.GENRE_ARTIST_COUNTS_SQL, False),
    "term_case_variants": (jobs.term_case_variants, genres.TERM_CASE_VARIANTS_SQL, False),
    "top_songs_per_genre": (jobs.top_songs_per_genre, genres.TOP_SONGS_PER_GENRE_SQL, False),
    "artists_without_terms": (jobs.artists_without_terms, genres.ARTISTS_WITHOUT_TERMS_SQL, False),
    "terms_without_songs": (jobs.terms_without_songs, genres.TERMS_WITHOUT_SONGS_SQL, False),
    "artist_summary": (jobs.artist_summary, profiles.ARTIST_SUMMARY_SQL, False),
    "album_summary": (jobs.album_summary, profiles.ALBUM_SUMMARY_SQL, False),
    "artist_name_variants": (jobs.artist_name_variants, profiles.ARTIST_NAME_VARIANTS_SQL, False),
    "song_id_conflicts": (jobs.song_id_conflicts, profiles.SONG_ID_CONFLICTS_SQL, False),
    "song_metric_profile": (jobs.song_metric_profile, profiles.SONG_METRIC_PROFILE_SQL, False),
    "repeated_song_lines": (jobs.repeated_song_lines, delivery.REPEATED_SONG_LINES_SQL, False),
    "redelivered_song_lines": (jobs.redelivered_song_lines, delivery.REDELIVERED_SONG_LINES_SQL,
                               False),
    "file_arrival_counts": (jobs.file_arrival_counts, delivery.FILE_ARRIVAL_COUNTS_SQL, False),
    "weekly_catalog_growth": (jobs.weekly_catalog_growth, delivery.WEEKLY_CATALOG_GROWTH_SQL,
                              False),
    "song_line_issues": (jobs.song_line_issues_job, delivery.SONG_LINE_ISSUES_SQL, False),
    "artist_term_line_issues": (jobs.artist_term_line_issues_job,
                                delivery.ARTIST_TERM_LINE_ISSUES_SQL, False),
    "read_text_lines": (jobs.read_text_lines_job, text.READ_TEXT_LINES_SQL, False),
    "readme_line_counts": (jobs.readme_line_counts, text.README_LINE_COUNTS_SQL, True),
    "lines_containing": (jobs.lines_containing, text.LINES_CONTAINING_SQL, False),
    "similar_artist_degrees": (jobs.similar_artist_degrees, similar.SIMILAR_ARTIST_DEGREES_SQL,
                               False),
    "similar_artist_groups": (jobs.similar_artist_groups, similar.SIMILAR_ARTIST_GROUPS_SQL, False),
    "similar_artist_genre_overlap": (jobs.similar_artist_genre_overlap,
                                     similar.SIMILAR_ARTIST_GENRE_OVERLAP_SQL, False),
    "similar_artist_suggestions": (jobs.similar_artist_suggestions, similar.SIMILAR_ARTIST_SUGGESTIONS_SQL,
                                   False),
    "artist_genre_profile": (jobs.artist_genre_profile, genres.ARTIST_GENRE_PROFILE_SQL, False),
    "latest_tracks": (jobs.latest_tracks, tracks.LATEST_TRACKS_SQL, False),
    "same_recordings": (jobs.same_recordings, tracks.SAME_RECORDINGS_SQL, False),
    "related_genres": (jobs.related_genres, genres.RELATED_GENRES_SQL, False),
    "missing_artist_terms": (jobs.missing_artist_terms, genres.MISSING_ARTIST_TERMS_SQL, False),
}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, size):
    import os

    from tests.conftest import data_root
    tables = os.path.join(data_root(), size)
    job, sql, ordered = CASES[name]
    actual = [tuple(r) for r in job(spark, tables).collect()]
    expected = duck(tables).execute(sql).fetchall()
    assert_rows_match(actual, expected, ordered)
