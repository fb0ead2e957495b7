"""Songs by how they sound: length, loudness and tempo."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.operators.clustering import k_means, nearest_centre
from songlytics.operators.neighbours import CELL_ROWS, nearest_points
from songlytics.operators.ranking import top_k_per_group
from songlytics.operators.skew import MIN_ROWS, spread_join
from songlytics.session import materialize

SOUND = ("duration", "loudness", "tempo")
POSITION = tuple(f"{name}_position" for name in SOUND)


def with_positions(songs: DataFrame) -> DataFrame:
    """Add the distance of each sound value from its mean, in standard deviations; 0 for a constant."""
    stats = songs.agg(*[F.avg(c) for c in SOUND], *[F.stddev_pop(F.col(c).cast("double")) for c in SOUND]).first()
    return songs.withColumns({
        position: (F.col(name).cast("double") - F.lit(mean)) / F.lit(spread) if spread else F.lit(0.0)
        for name, position, mean, spread in zip(SOUND, POSITION, stats[:3], stats[3:])})


def song_sound_clusters(songs: DataFrame, k: int = 5) -> DataFrame:
    """Every song row with its sound values and the one of ``k`` clusters that it is in.

    Equal positions are merged before clustering and always share a cluster.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = materialize(with_positions(songs.select("file_name", "line_no", *SOUND)), "song-positions")
    points = materialize(rows.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n")), "song-points")
    centres = k_means(points, POSITION, k)
    return rows.select("file_name", "line_no", *SOUND, nearest_centre(POSITION, centres).cast("int").alias("cluster"))


def similar_sounding_songs(tracks: DataFrame, k: int = 5, cell_rows: int = CELL_ROWS,
                           min_rows: int = MIN_ROWS) -> DataFrame:
    """For every track, the ``k`` other tracks nearest to it by length, loudness and tempo.

    Each value counts in standard deviations over all tracks; a constant one and a
    value that isn't finite count as 0.  Tracks that sound exactly alike are merged for
    the search: a position needs only its first ``k + 1`` tracks to serve all of them.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sounds = tracks.select("track_id", *[
        F.when(F.abs(c) < float("inf"), F.col(c).cast("double")).otherwise(0.0).alias(c) for c in SOUND])
    sounds = materialize(sounds, "track-sounds")
    spreads = sounds.agg(*[F.stddev_pop(c) for c in SOUND]).first()
    # Adding 0 turns -0 into 0.
    position = F.struct(*[(F.col(c) / F.lit(s) + F.lit(0.0) if s else F.lit(0.0)).alias(c)
                          for c, s in zip(SOUND, spreads)])
    rows = materialize(sounds.select("track_id", position.alias("position")), "track-positions")
    first = top_k_per_group(rows, ["position"], ["track_id"], k + 1)
    points = materialize(first.groupBy("position").agg(F.min("track_id").alias("id"),
                                                       F.collect_list("track_id").alias("tracks")), "track-points")
    near = nearest_points(points.select("id", "position.*"), SOUND, k, cell_rows)
    near = near.unionByName(points.select("id", F.col("id").alias("near_id"), F.lit(0.0).alias("distance")))
    lists = (near.join(points.select(F.col("id").alias("near_id"), "tracks"), "near_id")
             .select("id", "distance", F.explode("tracks").alias("similar_track_id")).groupBy("id")
             .agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "similar_track_id"))), 1, k + 1).alias("near"))
             .join(points.select("id", "position"), "id").select("position", "near"))
    others = F.slice(F.filter("near", lambda other: other["similar_track_id"] != F.col("track_id")), 1, k)
    return (spread_join(rows, lists, "position", min_rows)
            .select("track_id", F.posexplode(others).alias("place", "other"))
            .select("track_id", (F.col("place") + 1).alias("rank"), "other.similar_track_id", "other.distance"))
