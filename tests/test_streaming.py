"""Streaming jobs over a landing folder of line-table files built by the test."""

import datetime
import os

import pytest

from songlytics import streaming
from songlytics.sources.lines import LINE_SCHEMA
from songlytics.streaming import aggregates

HEADER = ";".join(f"h{i}" for i in range(26))


def song_line(song_id: str, key: str, confidence: str) -> str:
    # An invented song line: only the id, key and key confidence matter here.
    fields = ["x"] * 26
    fields[23], fields[8], fields[9] = song_id, key, confidence
    return ";".join(fields)


def land(spark, landing: str, name: str, lines, day: int) -> None:
    landed = datetime.datetime(2026, 1, day)
    rows = [(i, name, i + 1, line, landed) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(landing, f"{day:02d}-{name}"))


def test_nothing_landed_gives_zero_counts_and_empty_tables(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    counts = streaming.streaming_catalog_counts(spark, str(landing), str(tmp_path / "out"),
                                                str(tmp_path / "ckpt"))
    assert [tuple(r) for r in counts.collect()] == [(0, 0, 0)]
    keys = streaming.streaming_key_counts(spark, str(landing), str(tmp_path / "keys"),
                                          str(tmp_path / "ckpt-keys"))
    assert keys.collect() == []


def test_key_counts_follow_landed_files_across_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, "a.csv", [HEADER, song_line("S1", "7", "0.9"),
                                   song_line("S2", "7", "0.7"), ""], 1)
    first = streaming.streaming_key_counts(spark, landing + "/*", out, ckpt, snapshot_every=1)
    assert [tuple(r) for r in first.collect()] == [(7, 1)]
    land(spark, landing, "b.csv", [HEADER, song_line("S3", "2.0", "0.8"),
                                   song_line("S4", "7", "1.0")], 2)
    second = streaming.streaming_key_counts(spark, landing + "/*", out, ckpt, snapshot_every=1)
    assert sorted(tuple(r) for r in second.collect()) == [(0, 1), (7, 2)]


def test_a_file_updates_only_the_genres_of_its_own_artists(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "means")

    def line(artist: str, hotness: str) -> str:  # an invented song line
        fields = ["x"] * 26
        fields[16], fields[20] = artist, hotness
        return ";".join(fields)

    land(spark, landing, "1.csv", [HEADER, line("a", "0.5"), line("a", "1"), line("b", "2"), line("a", "9e33")], 1)
    land(spark, landing, "2.csv", [HEADER, line("b", "4"), line("c", "1")], 2)
    terms = spark.createDataFrame([("a", "rock"), ("a", "rock"), ("b", "pop"), ("a", "pop")],
                                  "artist_id string, term string")
    means = streaming.streaming_genre_hotness(spark, landing + "/*", terms, out, str(tmp_path / "ckpt"))
    got = {r["term"]: (r["avg_hotness"], r["n_pairs"]) for r in means.collect()}
    assert got == {"rock": (pytest.approx(3e33), 6), "pop": (pytest.approx(1.8e33), 5)}
    assert {r["term"] for r in spark.read.parquet(out + "/batch_id=1").collect()} == {"pop"}


@pytest.mark.parametrize("job", [streaming.streaming_catalog_counts, streaming.streaming_key_counts,
                                 streaming.streaming_title_word_counts])
def test_a_stream_has_state_partitions_of_its_own(spark, tmp_path, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    land(spark, str(tmp_path / "landing"), "a.csv", [HEADER, song_line("S1", "7", "0.9")], 1)
    job(spark, str(tmp_path / "landing") + "/*", str(tmp_path / "out"), str(tmp_path / "ckpt"))
    parts = [p for p in os.listdir(tmp_path / "ckpt" / "state" / "0") if p.isdigit()]
    assert len(parts) == 16 and spark.conf.get("spark.sql.shuffle.partitions") == before != "16"
    assert "RocksDB" in (tmp_path / "ckpt" / "offsets" / "0").read_text()


def test_terms_are_not_broadcast_for_every_file(spark):
    # Ranges have known sizes, small enough for a broadcast.
    songs = spark.range(1).selectExpr("string(id) AS artist_id", "float(id) AS artist_hotness")
    terms = spark.range(1).selectExpr("string(id) AS artist_id", "'rock' AS term")
    sums = aggregates.genre_sum_updates(songs, terms)
    assert "SortMergeJoin" in sums._jdf.queryExecution().executedPlan().toString()
    assert [r["n_pairs"] for r in sums.collect()] == [1]


def test_batches_before_a_snapshot_are_left_alone(spark, tmp_path):
    out = str(tmp_path / "out")
    for batch, n in enumerate((1, 5, 7)):
        spark.createDataFrame([("a" if batch else "b", n)], "word string, n long").write.parquet(f"{out}/batch_id={batch}")
    streaming.read_current(spark, out, ["word"], upto=1).write.parquet(f"{out}/_snapshots/upto=1")
    # Deliberately broken for the test: nothing may look into the first batch any more.
    (tmp_path / "out" / "batch_id=0" / "a.parquet").write_bytes(b"not a table")
    assert sorted(map(tuple, streaming.read_current(spark, out, ["word"]).collect())) == [("a", 7), ("b", 1)]
