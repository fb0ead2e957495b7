"""One row per track, sound clusters and estimated hotness, against direct solutions."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from songlytics import jobs
from songlytics.operators.clustering import k_means, nearest_centre
from songlytics.operators.regression import fit_linear
from songlytics.plans.sound import song_sound_clusters

SONG = "file_name string, line_no int, duration float, loudness float, tempo float"


def test_a_redelivered_file_adds_no_track(spark, sf0001, tmp_path):
    lines = jobs.line_table(spark, sf0001, jobs.SONG_LINES)
    first_file = lines.orderBy("landed_at").first()["file_name"]
    again = lines.where(F.col("file_name") == first_file).withColumns({
        "file_name": F.lit("~again.csv"), "landed_at": F.expr("landed_at + INTERVAL 400 DAYS"),
        "line_id": F.col("line_id") + 10 ** 9})
    tables, out = str(tmp_path / "tables"), str(tmp_path / "tracks")
    lines.unionByName(again).write.parquet(os.path.join(tables, "song_info_lines.parquet"))
    before = {r["track_id"]: r for r in jobs.latest_tracks(spark, sf0001, out).collect()}
    after = {r["track_id"]: r for r in jobs.latest_tracks(spark, tables, out).collect()}
    assert before.keys() == after.keys() and all(r["file_name"] == "~again.csv" or r == before[i]
                                                 for i, r in after.items())
    assert spark.read.parquet(out).count() == len(after)  # the second run replaced the first


def position(rows: list) -> np.ndarray:
    points = np.array([r[2:5] for r in rows], dtype=float)
    spread = points.std(axis=0)
    return (points - points.mean(axis=0)) / np.where(spread > 0, spread, np.inf)


def test_clusters_reach_a_known_best_split(spark):
    rng = np.random.default_rng(3)
    middles = np.array([[200, -5, 120], [260, -20, 90], [100, -10, 180], [600, -8, 60], [0, 0, 0]])
    points = np.concatenate([m + rng.normal(size=(n, 3)) * [3, 0.4, 2] for m, n in
                             zip(middles, (3000, 600, 300, 40, 20))])
    rows = [("f", i, *map(float, p)) for i, p in enumerate(points)] + [("g", 1, *map(float, points[0]))]
    got = song_sound_clusters(spark.createDataFrame(rows, SONG)).orderBy("file_name", "line_no").collect()
    truth = np.append(np.repeat(np.arange(5), (3000, 600, 300, 40, 20)), 0)
    assert len({(t, r["cluster"]) for t, r in zip(truth, got)}) == 5


@pytest.mark.parametrize("size", ["sf0001", "sf001"])
def test_clusters_keep_their_error_bounds(spark, size, request):
    rows = song_sound_clusters(jobs.songs(spark, request.getfixturevalue(size))).collect()
    points, labels = position(rows), np.array([r["cluster"] for r in rows])
    centres = np.stack([points[labels == c].mean(axis=0) for c in range(5)])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    own = distances[np.arange(len(rows)), labels]
    assert np.mean(own > distances.min(axis=1) * (1 + 1e-9)) <= 0.01
    best = np.inf
    for seed in range(40):  # plain restarts from random rows
        tried = points[np.random.default_rng(seed).choice(len(points), 5, replace=False)]
        for _ in range(60):
            nearest = ((points[:, None] - tried) ** 2).sum(axis=2).argmin(axis=1)
            tried = np.stack([points[nearest == c].mean(axis=0) if (nearest == c).any() else tried[c]
                              for c in range(5)])
        best = min(best, ((points[:, None] - tried) ** 2).sum(axis=2).min(axis=1).sum())
    assert own.sum() <= 1.05 * best


def test_few_or_no_songs_have_clusters_too(spark):
    rows = [("f", i, 1.0, 2.0, 3.0) for i in range(4)]
    assert {r["cluster"] for r in song_sound_clusters(spark.createDataFrame(rows, SONG)).collect()} == {0}
    assert song_sound_clusters(spark.createDataFrame([], SONG)).collect() == []


def test_centres_follow_row_counts(spark):
    # One-dimensional, so that all splits into two can be tried.
    values = [(-3.0, 5), (-2.0, 1), (0.0, 9), (1.0, 2), (4.0, 3)]
    points = spark.createDataFrame(values, "x double, n long")
    centres = k_means(points, ["x"], 2)
    got = {r["x"]: r["c"] for r in points.select("x", nearest_centre(["x"], centres).alias("c")).collect()}

    def cost(parts):
        means = [sum(x * n for x, n in part) / sum(n for _, n in part) for part in parts]
        return sum(n * (x - m) ** 2 for part, m in zip(parts, means) for x, n in part)
    best = min(((values[:i], values[i:]) for i in range(1, 5)), key=cost)
    assert {frozenset(x for x, _ in part) for part in best} == {
        frozenset(x for x in got if got[x] == c) for c in (0, 1)}


def test_estimated_hotness_equals_a_direct_solution(spark, sf001):
    songs = {(r["file_name"], r["line_no"]): r for r in jobs.songs(spark, sf001).collect()}
    got = {(r["file_name"], r["line_no"]): r["predicted_hotness"] for r in jobs.missing_song_hotness(spark, sf001).collect()}
    n_defaulted = jobs.song_metric_profile(spark, sf001).where("field = 'song_hotness'").first()["n_defaulted"]
    assert len(got) == n_defaulted
    inputs = ("artist_hotness", "artist_familiarity", "duration", "loudness", "tempo")
    matrix = {k: [1.0, *(r[c] for c in inputs)] for k, r in songs.items()}
    known = [k for k in songs if k not in got]
    solution = np.linalg.lstsq(np.array([matrix[k] for k in known]),
                               np.array([songs[k]["song_hotness"] for k in known]), rcond=None)[0]
    assert np.allclose([got[k] for k in got], [np.dot(matrix[k], solution) for k in got], rtol=1e-7, atol=1e-9)


def test_a_fit_bears_constant_and_dependent_inputs(spark):
    rows = [(float(i), 0.1, 2.0 * i, 3.0 * i + 1) for i in range(20)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, y double")
    fitted = fit_linear(frame, ["a", "b", "c"], "y")
    assert all(abs(r["f"] - r["y"]) < 1e-8 for r in frame.select("y", fitted.alias("f")).collect())
    assert fit_linear(frame.where("false"), ["a"], "y") is None


def test_influence_equals_a_direct_solution(spark, sf0001, sf001):
    from songlytics.plans.similar import similar_artist_influence
    # A long chain, a ring with a tail, and a hub that lists nobody.
    made = [(f"c{i}", f"c{i + 1}") for i in range(40)] + [("r1", "r2"), ("r2", "r1"), ("t", "r1")]
    made += [(f"x{i:03}", "hub") for i in range(300)] + [("x001", "hub"), ("", "x1"), ("q", "q")]
    tables = [spark.createDataFrame(made, "artist_id string, similar_artist_id string"),
              jobs.similar_artists(spark, sf0001), jobs.similar_artists(spark, sf001)]
    for table in tables:
        got = {r["artist_id"]: r["score"] for r in similar_artist_influence(table).collect()}
        pairs = {tuple(r) for r in table.select("artist_id", "similar_artist_id").collect()
                 if r[0] and r[1] and r[0] != r[1]}
        names = sorted(set(itertools.chain.from_iterable(pairs)))
        at, n = {name: i for i, name in enumerate(names)}, len(names)
        moves = np.zeros((n, n))
        for a, b in pairs:
            moves[at[b], at[a]] = 1
        out = moves.sum(axis=0)
        moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
        exact = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
        assert got.keys() == at.keys() and abs(sum(got.values()) - 1) < 1e-6
        assert max(abs(got[name] / exact[i] - 1) for name, i in at.items()) < 1e-3
    assert similar_artist_influence(tables[0].where("false")).collect() == []


def test_suggestions_split_much_listed_artists(spark):
    from songlytics.plans.similar import similar_artist_suggestions
    pairs = [(f"a{i}", "hub") for i in range(60)] + [("hub", f"h{i}") for i in range(7)]
    pairs += [("a1", "b"), ("b", "h6"), ("b", "a1"), ("a1", "h0"), ("a1", "a1"), ("a2", "")]
    table = spark.createDataFrame(pairs, "artist_id string, similar_artist_id string")
    want = {f"a{i}": [(f"h{j}", 1) for j in range(5)] for i in range(60)}
    want["a1"] = [("h6", 2)] + [(f"h{j}", 1) for j in range(1, 5)]
    want["b"] = [("h0", 1), ("hub", 1)]
    for min_rows in (3, 10_000):
        got = {}
        for r in similar_artist_suggestions(table, min_rows=min_rows).orderBy("artist_id", "rank").collect():
            got.setdefault(r["artist_id"], []).append((r["suggested_artist_id"], r["n_via"]))
        assert got == want
