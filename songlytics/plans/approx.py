"""Single-pass estimates of the catalog counts, rankings and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.functions.text import STOP_WORDS, title_word_rows
from songlytics.operators.sketches import approx_distinct, approx_heavy_hitters, approx_quantiles

QUANTILE_FIELDS = ("duration", "loudness", "tempo")
QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_catalog_counts(songs: DataFrame) -> DataFrame:
    """Estimated distinct artists, songs and albums (within 3%, exact for 0).

    Sketches leave out empty strings, so the empty song id is counted on its own.
    """
    artist = F.when(F.col("artist_id") != "", F.col("artist_id"))
    # Fields never contain ";" (it separates them), so "artist;album" is one album.
    album = F.when((F.col("artist_id") != "") & (F.col("album") != ""),
                   F.concat_ws(";", "artist_id", "album"))
    return songs.agg(approx_distinct(artist).alias("n_artists"),
                     (approx_distinct(F.col("song_id"))
                      + F.coalesce(F.max((F.col("song_id") == "").cast("long")), F.lit(0)))
                     .alias("n_songs"),
                     approx_distinct(album).alias("n_albums"))


def approx_common_title_words(songs: DataFrame, k: int = 5, stop_words=STOP_WORDS) -> DataFrame:
    """Estimated ``k`` most frequent title words with their estimated counts."""
    words = title_word_rows(songs, "title", stop_words)
    return approx_heavy_hitters(words, "word", k).orderBy(F.col("n").desc(), "word")


def approx_prolific_artists(songs: DataFrame, k: int = 5) -> DataFrame:
    """Estimated ``k`` (artist id, name) pairs with the most song rows.

    Fields never contain ``;`` (it separates them), so the pair is one string
    joined by ``;`` for the sketch and split back afterwards.
    """
    pairs = songs.select(F.concat_ws(";", "artist_id", "artist_name").alias("pair"))
    top = approx_heavy_hitters(pairs, "pair", k)
    parts = F.split(F.col("pair"), ";", 2)
    return (top.select(parts[0].alias("artist_id"), parts[1].alias("artist_name"), "n")
            .orderBy(F.col("n").desc(), "artist_id", "artist_name"))


def approx_song_metric_quantiles(songs: DataFrame,
                                 fields: Sequence[str] = QUANTILE_FIELDS,
                                 probabilities: Sequence[float] = QUANTILE_PROBABILITIES
                                 ) -> DataFrame:
    """Estimated quantiles (field, p, value) of duration, loudness and tempo."""
    return approx_quantiles(songs, fields, probabilities)
