"""Results that must not change with layout, and that scale exactly with repeats."""

import os

import pytest
from pyspark.sql import functions as F

from songlytics import jobs
from songlytics.plans import catalog, genres
from songlytics.sources import read_artist_terms, read_song_info
from tests.conftest import assert_rows_match


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return jobs.line_table(spark, sf001, jobs.SONG_LINES)


@pytest.fixture(scope="module")
def term_rows(spark, sf001):
    return jobs.terms(spark, sf001)


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_repartitioning_changes_nothing(lines, term_rows):
    songs = read_song_info(lines)
    shuffled = read_song_info(lines.repartition(7))
    for question in (catalog.catalog_counts, catalog.loudest_songs, catalog.hottest_songs,
                     catalog.prolific_artists, catalog.common_title_words):
        assert collect(question(songs)) == collect(question(shuffled))
    assert_rows_match(collect(genres.hottest_genres(songs, term_rows)),
                      collect(genres.hottest_genres(shuffled, term_rows.repartition(5))), True)


def test_doubled_rows_keep_distinct_answers_and_double_counts(lines, term_rows):
    songs = read_song_info(lines)
    doubled = read_song_info(lines.unionByName(lines))
    for question in (catalog.catalog_counts, catalog.familiar_artists, catalog.hottest_songs,
                     catalog.hottest_artists):
        assert collect(question(songs)) == collect(question(doubled))
    assert_rows_match(collect(genres.hottest_genres(songs, term_rows)),
                      collect(genres.hottest_genres(doubled, term_rows)), True)
    for question in (catalog.key_counts, catalog.artist_row_counts, catalog.title_word_counts):
        once = {r[:-1]: r[-1] for r in collect(question(songs))}
        twice = {r[:-1]: r[-1] for r in collect(question(doubled))}
        assert twice == {k: 2 * v for k, v in once.items()}


def test_top_songs_per_genre_equals_brute_force(lines, term_rows):
    from pyspark.sql import Window
    songs = read_song_info(lines)
    pairs = (songs.join(term_rows, "artist_id")
             .select("term", "title", "song_id", "song_hotness").distinct())
    w = Window.partitionBy("term").orderBy(F.desc("song_hotness"), "title", "song_id")
    brute = (pairs.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
             .select("term", "rank", "title", "song_id", "song_hotness"))
    assert sorted(collect(genres.top_songs_per_genre(songs, term_rows))) == sorted(collect(brute))


def test_odd_tables_parse_without_failing(spark, odd_dir):
    songs = jobs.songs(spark, odd_dir)
    assert songs.count() > 0
    assert songs.where(" OR ".join(f"{c} IS NULL" for c in songs.columns)).count() == 0
    terms = read_artist_terms(jobs.line_table(spark, odd_dir, jobs.TERM_LINES))
    assert terms.where("term = ''").count() == 0
    assert os.path.basename(odd_dir) == "odd"


def test_sql_over_registered_views_matches_the_jobs(spark, sf001):
    assert jobs.register_catalog_views(spark, sf001) == [
        "songs", "artist_terms", "similar_artists", "text_lines"]
    by_sql = spark.sql(
        "SELECT artist_id, artist_name, count(*) AS n FROM songs GROUP BY 1, 2 "
        "ORDER BY n DESC, artist_id, artist_name LIMIT 5")
    assert collect(by_sql) == collect(jobs.prolific_artists(spark, sf001))
    genres_sql = spark.sql(
        "SELECT term, avg(CAST(artist_hotness AS DOUBLE)) AS avg_hotness, count(*) AS n_pairs "
        "FROM songs JOIN artist_terms USING (artist_id) GROUP BY term")
    assert_rows_match(collect(genres_sql), collect(jobs.genre_hotness(spark, sf001)), False)
