"""Related genres, suggested terms, recordings and the clean catalog, on cases with a known answer."""

import itertools
import os
import random
from fractions import Fraction

from songlytics import jobs
from songlytics.plans.genres import missing_artist_terms, related_genres
from songlytics.plans.tracks import same_recordings


def by_key(rows, key, *values):
    found = {}
    for row in sorted(rows, key=lambda r: (r[key], r["rank"])):
        found.setdefault(row[key], []).append(tuple(row[v] for v in values))
    return found


def test_related_genres_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    tags = [(f"a{draw.randrange(12)}", f"t{draw.randrange(25)}") for _ in range(120)]
    tags += [("many", f"own{i:02}") for i in range(30)] + [("many", "t1"), ("", "t1"), ("", "own01"), ("lone", "alone")]
    tags += tags[:20]
    carriers = {}
    for artist, term in tags:
        if artist:
            carriers.setdefault(term, set()).add(artist)
    for k, min_rows in itertools.product((1, 5, 100), (3, 10_000)):
        want = {}
        for term, artists in carriers.items():
            others = [(-Fraction(len(artists & theirs), len(artists | theirs)), other, len(artists & theirs))
                      for other, theirs in carriers.items() if other != term and artists & theirs]
            if others:
                want[term] = [(other, n, float(-overlap)) for overlap, other, n in sorted(others)[:k]]
        got = related_genres(spark.createDataFrame(tags, "artist_id string, term string"), k, min_rows).collect()
        assert by_key(got, "term", "related_term", "n_shared", "overlap") == want


def test_missing_terms_come_from_listed_artists_only(spark):
    songs = spark.createDataFrame([("new",), ("new",), ("tagged",), ("shy",), ("",)], "artist_id string")
    terms = spark.createDataFrame([("tagged", "rock"), ("b", "Rock"), ("b", "rock"), ("b", "rock"), ("c", "jazz"),
                                   ("", "lost")], "artist_id string, term string")
    similar = spark.createDataFrame(
        [("new", "tagged"), ("new", "b"), ("new", "b"), ("new", "c"), ("new", ""), ("new", "new"), ("tagged", "c"),
         ("c", "shy"), ("songless", "b")], "artist_id string, similar_artist_id string")
    for min_rows in (1, 10_000):
        got = missing_artist_terms(songs, terms, similar, 2, min_rows).collect()
        assert by_key(got, "artist_id", "term", "n_via") == {"new": [("rock", 2), ("Rock", 1)]}


def test_recordings_are_chains_of_near_lengths(spark):
    tracks = [("t1", "a", "Hey, Jude!", 100.0), ("t2", "a", "HEY JUDE", 101.0), ("t3", "a", "hey jude", 101.9),
              ("t0", "a", "Hey Jude", 103.0), ("t4", "a", "Hey Jude (Live)", 100.0), ("t5", "b", "Hey Jude", 100.0),
              ("t6", "a", "Hey Jude", 0.0), ("t7", "a", "Hey Jude", 0.0), ("t8", "", "Hey Jude", 100.0),
              ("t9", "", "Hey Jude", 100.0), ("u1", "a", "!!!", 9.0), ("u2", "a", "???", 9.0),
              ("v1", "a", "stra\u00dfe 2", 7.25), ("v2", "a", "STRASSE2", 7.25)]
    rows = spark.createDataFrame(tracks, "track_id string, artist_id string, title string, duration float")
    alone = {t: (t, 1) for t in ("t0", "t4", "t5", "t6", "t7", "t8", "t9", "u1", "u2")}
    together = {t: ("t1", 3) for t in ("t1", "t2", "t3")} | {"v1": ("v1", 2), "v2": ("v1", 2)}

    def found(max_gap):
        return {r["track_id"]: (r["recording_id"], r["n_tracks"]) for r in same_recordings(rows, max_gap).collect()}
    assert found(1.0) == alone | together
    assert found(0.0) == alone | {t: (t, 1) for t in ("t1", "t2", "t3")} | {"v1": ("v1", 2), "v2": ("v1", 2)}
    assert found(1.2) == alone | together | {t: ("t0", 4) for t in ("t0", "t1", "t2", "t3")}


def test_recordings_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(9)
    tracks = [(f"t{i:03}", "a", "x", float(draw.randrange(1, 400)) / 4 * draw.choice((1, -1))) for i in range(120)]
    recording = {t[0]: t[0] for t in tracks}
    for _ in tracks:
        for a, b in itertools.combinations(tracks, 2):
            if abs(a[3] - b[3]) <= 0.75:
                recording[a[0]] = recording[b[0]] = min(recording[a[0]], recording[b[0]])
    rows = spark.createDataFrame(tracks, "track_id string, artist_id string, title string, duration float")
    assert {r["track_id"]: r["recording_id"] for r in same_recordings(rows, 0.75).collect()} == recording


def test_clean_catalog_refers_to_its_own_artists(spark, sf0001, odd_dir, tmp_path):
    for tables in (odd_dir, sf0001):  # the second run replaces the first
        sizes = {r["table_name"]: (r["n_rows"], r["n_rejected"])
                 for r in jobs.catalog_tables(spark, tables, str(tmp_path / "catalog")).collect()}
        run, = (tmp_path / "catalog").glob("run=*")
        written = {name: [tuple(r) for r in spark.read.parquet(os.path.join(run, name)).collect()] for name in sizes}
        songs = jobs.songs(spark, tables)
        artists = {r[0] for r in songs.select("artist_id").distinct().collect()} - {""}
        assert sorted(r[0] for r in written["artists"]) == sorted(artists)
        tracks = jobs.latest_tracks(spark, tables).collect()
        assert sorted(written["tracks"]) == sorted(tuple(r) for r in tracks)
        assert sorted(written["albums"]) == sorted({(r["artist_id"], r["album"]) for r in tracks
                                                    if r["artist_id"] and r["album"]})
        tags = {(r["artist_id"], r["term"]) for r in jobs.terms(spark, tables).collect()}
        assert sorted(written["artist_terms"]) == sorted(t for t in tags if t[0] in artists)
        pairs = {(r["artist_id"], r["similar_artist_id"]) for r in jobs.similar_artists(spark, tables).collect()}
        good = {p for p in pairs if set(p) <= artists and p[0] != p[1]}
        assert sorted(written["similar_artists"]) == sorted(good)
        n_tags = len(written["artist_terms"])
        assert sizes == {name: (len(rows), 0) for name, rows in written.items()} | {
            "artist_terms": (n_tags, len(tags) - n_tags), "similar_artists": (len(good), len(pairs - good))}
        rejected = spark.read.parquet(os.path.join(run, "rejected_pairs")).collect()
        assert sorted(tuple(r) for r in rejected) == sorted(
            [("artist_terms", *t) for t in tags if t[0] not in artists]
            + [("similar_artists", *p) for p in pairs - good])
