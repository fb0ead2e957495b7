"""The whole catalog as clean tables whose ids refer to each other."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.plans.tracks import latest_tracks
from songlytics.session import materialize
from songlytics.sinks.runs import replace_output
from songlytics.sources.songs import read_song_info
from songlytics.sources.terms import read_artist_terms, read_similar_artists
from songlytics.streaming.aggregates import artist_latest_updates, artist_rows

TABLES = ("tracks", "artists", "albums", "artist_terms", "similar_artists")
REJECTED = "rejected_pairs"


def write_catalog_tables(song_lines: DataFrame, term_lines: DataFrame, similar_lines: DataFrame, out_dir: str) -> str:
    """Write the tables of ``TABLES`` in place of an earlier run's; returns the folder that holds them.

    Every artist id in them stands in ``artists``.  Distinct term and similar-artist
    pairs that name another artist, none, or the same one twice are in
    ``rejected_pairs`` (table_name, artist_id, value) instead.  All tables appear
    together, so a reader never sees tables of two runs.
    """
    def write(run: str) -> None:
        def save(table: DataFrame, name: str) -> DataFrame:
            path = os.path.join(run, name)
            table.write.parquet(path)
            return table.sparkSession.read.schema(table.schema).parquet(path)

        tracks = save(latest_tracks(song_lines), "tracks")
        artists = save(artist_rows(artist_latest_updates(read_song_info(song_lines, ("landed_at",)))), "artists")
        save(tracks.where("artist_id != '' AND album != ''").select("artist_id", "album").distinct(), "albums")

        def known(column: str) -> DataFrame:
            return artists.select(F.col("artist_id").alias(column), F.lit(True).alias(f"{column}_known"))

        tags = read_artist_terms(term_lines).select("artist_id", "term").distinct()
        tags = materialize(tags.join(known("artist_id"), "artist_id", "left")
                           .withColumn("kept", F.col("artist_id_known").isNotNull()), "catalog-terms")
        pairs = read_similar_artists(similar_lines).select("artist_id", "similar_artist_id").distinct()
        pairs = materialize(pairs.join(known("artist_id"), "artist_id", "left")
                            .join(known("similar_artist_id"), "similar_artist_id", "left")
                            .withColumn("kept", F.expr("artist_id_known IS NOT NULL AND similar_artist_id_known "
                                                       "IS NOT NULL AND artist_id != similar_artist_id")),
                            "catalog-pairs")
        save(tags.where("kept").select("artist_id", "term"), "artist_terms")
        save(pairs.where("kept").select("artist_id", "similar_artist_id"), "similar_artists")
        save(tags.where("NOT kept").selectExpr("'artist_terms' AS table_name", "artist_id", "term AS value").unionByName(
            pairs.where("NOT kept").selectExpr("'similar_artists' AS table_name", "artist_id",
                                               "similar_artist_id AS value")), REJECTED)
    return replace_output(song_lines.sparkSession, out_dir, write)


def table_sizes(spark: SparkSession, run: str) -> DataFrame:
    """Per table of a written catalog: its rows, and the pairs rejected from it."""
    rejected = spark.read.parquet(os.path.join(run, REJECTED))

    def size(name: str) -> DataFrame:
        rows = spark.read.parquet(os.path.join(run, name)).select(F.lit(True).alias("kept")).unionByName(
            rejected.where(F.col("table_name") == name).select(F.lit(False).alias("kept")))
        return rows.agg(F.count_if("kept").alias("n_rows"), F.count_if(~F.col("kept")).alias("n_rejected")).select(
            F.lit(name).alias("table_name"), "n_rows", "n_rejected")
    return reduce(DataFrame.unionByName, map(size, TABLES))
