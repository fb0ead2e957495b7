"""Tracks that sound alike, against comparing all pairs."""

import numpy as np
import pytest

from songlytics import jobs
from songlytics.plans.sound import SOUND, similar_sounding_songs

TRACK = "track_id string, duration float, loudness float, tempo float"


def check(tracks: list, got: list, k: int) -> None:
    """Every track has its k nearest others, at their true distances."""
    place = {t[0]: i for i, t in enumerate(tracks)}
    points = np.array([t[1:] for t in tracks], dtype=float)
    points = np.where(np.isfinite(points), points, 0)
    spread = points.std(axis=0)
    points = points / np.where(spread > 0, spread, np.inf)
    lists = {t: [] for t in place}
    for row in sorted(got, key=lambda r: (r["track_id"], r["rank"])):
        lists[row["track_id"]].append(row)
    for track, rows in lists.items():
        apart = np.sqrt(((points - points[place[track]]) ** 2).sum(axis=1))
        others = [r["similar_track_id"] for r in rows]
        assert [r["rank"] for r in rows] == list(range(1, min(k, len(tracks) - 1) + 1))
        assert track not in others and len(set(others)) == len(others)
        assert np.allclose([r["distance"] for r in rows], apart[[place[o] for o in others]], rtol=1e-9, atol=1e-12)
        exact = np.sort(np.delete(apart, place[track]))[:k]
        assert np.allclose([r["distance"] for r in rows], exact, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("k", [1, 4])
def test_neighbours_match_all_pairs_across_cells(spark, k):
    rng = np.random.default_rng(5)
    values = np.vstack([
        rng.normal([240, -9, 120], [60, 4, 30], (700, 3)), rng.normal([30, -30, 0], [1, 1, 0], (200, 3)),
        np.tile([0, 0, 0], (150, 1)), np.tile([200, -5, 100], (3, 1)),  # many at one position, and just three
        [[9000, 0, 0], [float("nan"), -5, 100], [200, float("-inf"), 100]]]).astype(np.float32)
    tracks = [(f"T{i:04d}", *map(float, v)) for i, v in enumerate(values)]
    got = similar_sounding_songs(spark.createDataFrame(tracks, TRACK), k, cell_rows=60, min_rows=50).collect()
    check(tracks, got, k)


def test_few_tracks_list_all_others(spark):
    tracks = [("A", 1.0, 0.0, 5.0), ("B", 2.0, 0.0, 5.0), ("C", 4.0, 0.0, 5.0)]
    assert not similar_sounding_songs(spark.createDataFrame([], TRACK)).count()
    for n in range(1, 4):
        check(tracks[:n], similar_sounding_songs(spark.createDataFrame(tracks[:n], TRACK)).collect(), 5)


def test_delivered_tracks_have_their_neighbours(spark, sf0001):
    tracks = jobs.tracks.latest_tracks(jobs.line_table(spark, sf0001, jobs.SONG_LINES), SOUND)
    check([tuple(r) for r in tracks.select("track_id", *SOUND).collect()],
          jobs.similar_sounding_songs(spark, sf0001).collect(), 5)
