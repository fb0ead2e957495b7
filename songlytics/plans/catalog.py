"""The catalog questions: distinct counts, song and artist rankings, keys, words.

Every function takes typed song rows (``read_song_info``) and returns a lazy
DataFrame.  Rankings break metric ties by the other output columns,
ascending, so results are deterministic; text compares by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.functions.text import STOP_WORDS, title_word_rows
from songlytics.operators.aggregates import count_by
from songlytics.operators.ranking import top_k, top_k_distinct, top_k_with_ties
from songlytics.sources.songs import SONG_ROWS_SQL

# Song metrics that ``top_k_songs_by_metric`` can rank by.
RANKABLE_METRICS = ("duration", "loudness", "tempo", "key_confidence", "song_hotness")

# Key confidence above which a detected key counts as reliable.
KEY_CONFIDENCE_THRESHOLD = 0.7


def _non_empty_artist():
    return F.col("artist_id") != ""


def _album_pair():
    return (F.col("artist_id") != "") & (F.col("album") != "")


def artist_count(songs: DataFrame) -> DataFrame:
    """Distinct non-empty artist ids (one row, ``n_artists``)."""
    return songs.agg(F.count_distinct(F.when(_non_empty_artist(), F.col("artist_id")))
                     .alias("n_artists"))


def song_count(songs: DataFrame) -> DataFrame:
    """Distinct song ids, ``''`` included (one row, ``n_songs``)."""
    return songs.agg(F.count_distinct("song_id").alias("n_songs"))


def album_count(songs: DataFrame) -> DataFrame:
    """Distinct (artist id, album) pairs with both non-empty (``n_albums``)."""
    return songs.agg(F.count_distinct(F.when(_album_pair(), F.col("artist_id")), F.col("album"))
                     .alias("n_albums"))


def catalog_counts(songs: DataFrame) -> DataFrame:
    """The three distinct counts in one row from a single scan."""
    return songs.agg(
        F.count_distinct(F.when(_non_empty_artist(), F.col("artist_id"))).alias("n_artists"),
        F.count_distinct("song_id").alias("n_songs"),
        F.count_distinct(F.when(_album_pair(), F.col("artist_id")), F.col("album"))
        .alias("n_albums"))


def top_k_songs_by_metric(songs: DataFrame, metric: str, k: int = 5,
                          direction: str = "desc") -> DataFrame:
    """Song rows ranked by one numeric column; repeated rows stay repeated.

    Returns ``title, song_id, value``; ties go by title, then song id.
    """
    if metric not in RANKABLE_METRICS:
        raise ValueError(f"metric must be one of {RANKABLE_METRICS}")
    if direction not in ("desc", "asc"):
        raise ValueError("direction must be 'desc' or 'asc'")
    rows = songs.select("title", "song_id", F.col(metric).alias("value"))
    first = F.col("value").desc() if direction == "desc" else F.col("value").asc()
    return top_k(rows, [first, "title", "song_id"], k)


def _song_ranking(songs: DataFrame, metric: str, k: int) -> DataFrame:
    rows = songs.select("title", "song_id", metric)
    return top_k(rows, [F.col(metric).desc(), "title", "song_id"], k)


def loudest_songs(songs: DataFrame, k: int = 5) -> DataFrame:
    """Top song rows by loudness, duplicates kept."""
    return _song_ranking(songs, "loudness", k)


def longest_songs(songs: DataFrame, k: int = 5) -> DataFrame:
    """Top song rows by duration, duplicates kept."""
    return _song_ranking(songs, "duration", k)


def fastest_songs(songs: DataFrame, k: int = 5) -> DataFrame:
    """Top song rows by tempo, duplicates kept."""
    return _song_ranking(songs, "tempo", k)


def familiar_artists(songs: DataFrame, k: int = 5) -> DataFrame:
    """Top distinct (artist id, name, familiarity) triples."""
    cols = ["artist_id", "artist_name", "artist_familiarity"]
    return top_k_distinct(songs, cols, [F.col("artist_familiarity").desc(),
                                        "artist_id", "artist_name"], k)


def hottest_songs(songs: DataFrame, k: int = 5) -> DataFrame:
    """Top distinct (title, song id, song hotness) triples."""
    cols = ["title", "song_id", "song_hotness"]
    return top_k_distinct(songs, cols, [F.col("song_hotness").desc(), "title", "song_id"], k)


def hottest_artists(songs: DataFrame, k: int = 5) -> DataFrame:
    """Top distinct (artist id, name, artist hotness) triples."""
    cols = ["artist_id", "artist_name", "artist_hotness"]
    return top_k_distinct(songs, cols, [F.col("artist_hotness").desc(),
                                        "artist_id", "artist_name"], k)


def key_counts(songs: DataFrame, threshold: float = KEY_CONFIDENCE_THRESHOLD) -> DataFrame:
    """Song rows per key among rows whose key confidence exceeds ``threshold``.

    The threshold is applied inside the aggregate (``count_if``) rather than as
    a filter: a filter on a parsed field would be pushed below the parsing
    projections and re-split every line for each use of the field.  Keys with
    no kept row are dropped afterwards, which gives the same rows.
    """
    kept = F.col("key_confidence").cast("double") > F.lit(float(threshold))
    return (songs.groupBy("song_key").agg(F.count_if(kept).alias("n"))
            .where(F.col("n") > 0))


def popular_keys(songs: DataFrame, k: int = 5,
                 threshold: float = KEY_CONFIDENCE_THRESHOLD) -> DataFrame:
    """The ``k`` keys with the most confidently detected song rows."""
    return top_k(key_counts(songs, threshold), [F.col("n").desc(), "song_key"], k)


def artist_row_counts(songs: DataFrame) -> DataFrame:
    """Song rows per exact (artist id, artist name) pair."""
    return count_by(songs, "artist_id", "artist_name")


def prolific_artists(songs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (artist id, name) pairs with the most song rows."""
    return top_k(artist_row_counts(songs), [F.col("n").desc(), "artist_id", "artist_name"], k)


def prolific_artists_with_ties(songs: DataFrame, k: int = 5) -> DataFrame:
    """Like ``prolific_artists`` but keeps every pair tied with the k-th."""
    return top_k_with_ties(artist_row_counts(songs), "n",
                           [F.col("n").desc(), "artist_id", "artist_name"], k)


def title_word_counts(songs: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Occurrences of every cleaned title word, stop words removed."""
    return count_by(title_word_rows(songs, "title", stop_words), "word")


def common_title_words(songs: DataFrame, k: int = 5, stop_words=STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent title words."""
    return top_k(title_word_counts(songs, stop_words), [F.col("n").desc(), "word"], k)


# Reference SQL (DuckDB, over the raw line tables) stating what each question
# returns.  DuckDB lower-cases with simple mappings, so the title-word
# statements apply the two full-mapping rules explicitly: the word-final sigma
# and the dotted capital I, which becomes i followed by a combining dot.
_SONGS = f"WITH songs AS ({SONG_ROWS_SQL}) "

ARTIST_COUNT_SQL = _SONGS + "SELECT count(DISTINCT artist_id) AS n_artists FROM songs WHERE artist_id <> ''"
SONG_COUNT_SQL = _SONGS + "SELECT count(DISTINCT song_id) AS n_songs FROM songs"
ALBUM_COUNT_SQL = _SONGS + (
    "SELECT count(*) AS n_albums FROM (SELECT DISTINCT artist_id, album FROM songs "
    "WHERE artist_id <> '' AND album <> '')")
CATALOG_COUNTS_SQL = _SONGS + (
    "SELECT (SELECT count(DISTINCT artist_id) FROM songs WHERE artist_id <> '') AS n_artists, "
    "(SELECT count(DISTINCT song_id) FROM songs) AS n_songs, "
    "(SELECT count(*) FROM (SELECT DISTINCT artist_id, album FROM songs "
    "WHERE artist_id <> '' AND album <> '')) AS n_albums")
LOUDEST_SONGS_SQL = _SONGS + "SELECT title, song_id, loudness FROM songs ORDER BY 3 DESC, 1, 2 LIMIT 5"
LONGEST_SONGS_SQL = _SONGS + "SELECT title, song_id, duration FROM songs ORDER BY 3 DESC, 1, 2 LIMIT 5"
FASTEST_SONGS_SQL = _SONGS + "SELECT title, song_id, tempo FROM songs ORDER BY 3 DESC, 1, 2 LIMIT 5"
TOP_K_SONGS_BY_METRIC_SQL = _SONGS + (
    "SELECT title, song_id, duration AS value FROM songs ORDER BY 3 DESC, 1, 2 LIMIT 5")
FAMILIAR_ARTISTS_SQL = _SONGS + (
    "SELECT DISTINCT artist_id, artist_name, artist_familiarity FROM songs "
    "ORDER BY 3 DESC, 1, 2 LIMIT 5")
HOTTEST_SONGS_SQL = _SONGS + (
    "SELECT DISTINCT title, song_id, song_hotness FROM songs ORDER BY 3 DESC, 1, 2 LIMIT 5")
HOTTEST_ARTISTS_SQL = _SONGS + (
    "SELECT DISTINCT artist_id, artist_name, artist_hotness FROM songs "
    "ORDER BY 3 DESC, 1, 2 LIMIT 5")
KEY_COUNTS_SQL = _SONGS + (
    "SELECT song_key, count(*) AS n FROM songs WHERE CAST(key_confidence AS DOUBLE) > 0.7 "
    "GROUP BY 1")
POPULAR_KEYS_SQL = _SONGS + (
    "SELECT song_key, count(*) AS n FROM songs WHERE CAST(key_confidence AS DOUBLE) > 0.7 "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5")
ARTIST_ROW_COUNTS_SQL = _SONGS + (
    "SELECT artist_id, artist_name, count(*) AS n FROM songs GROUP BY 1, 2")
PROLIFIC_ARTISTS_SQL = _SONGS + (
    "SELECT artist_id, artist_name, count(*) AS n FROM songs GROUP BY 1, 2 "
    "ORDER BY 3 DESC, 1, 2 LIMIT 5")
PROLIFIC_ARTISTS_WITH_TIES_SQL = _SONGS + (
    "SELECT artist_id, artist_name, n FROM (SELECT artist_id, artist_name, count(*) AS n, "
    "rank() OVER (ORDER BY count(*) DESC) AS r FROM songs GROUP BY 1, 2) WHERE r <= 5 "
    "ORDER BY 3 DESC, 1, 2")

# Characters kept by title cleaning: letters and Java's whitespace set.
_SQL_KEEP = (r"[^\p{L}\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}"
             r"\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]")
_SQL_CASED = r"\p{Ll}\p{Lu}\p{Lt}"
_SQL_STOP = ", ".join(f"'{w}'" for w in STOP_WORDS)
_SQL_WORDS = (
    "SELECT unnest(string_split(regexp_replace(lower(replace(regexp_replace(title, "
    f"'{_SQL_KEEP}', '', 'g'), 'İ', 'i' || chr(775))), "
    f"'([{_SQL_CASED}])σ([^{_SQL_CASED}]|$)', '\\1ς\\2', 'g'), ' ')) AS word FROM songs")
TITLE_WORD_COUNTS_SQL = _SONGS + (
    f"SELECT word, count(*) AS n FROM ({_SQL_WORDS}) WHERE word <> '' "
    f"AND word NOT IN ({_SQL_STOP}) GROUP BY 1")
COMMON_TITLE_WORDS_SQL = TITLE_WORD_COUNTS_SQL + " ORDER BY 2 DESC, 1 LIMIT 5"
