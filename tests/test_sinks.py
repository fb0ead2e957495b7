"""Written outputs: number formatting, label cleaning, rankings, counts, the report."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from songlytics import jobs
from songlytics.functions.formatting import with_formatted_columns
from songlytics.functions.text import sanitize_label
from songlytics.plans import catalog
from songlytics.sinks import text as sinks
from songlytics.sinks.runs import latest_run_folder
from songlytics.sinks.report import catalog_report


def plain(value, dtype) -> str:
    """Shortest round-trip plain decimal text, as NumPy renders it."""
    text = np.format_float_positional(dtype(value), unique=True, trim="-")
    return text if "." in text else text + ".0"


def test_float_and_double_text_is_shortest_plain_decimal(spark):
    rng = random.Random(7)
    values = [0.0, -5.5, 1e-4, 12345678.0, 0.002, 0.1, 1e-7, 3.4e38, 1.17549435e-38,
              0.7, 1e21, 123456789012.0, -0.000123]
    values += [rng.uniform(-1e3, 1e3) for _ in range(200)]
    values += [10 ** rng.uniform(-30, 30) for _ in range(200)]
    df = spark.createDataFrame([(float(v), float(v)) for v in values], "f float, d double")
    got = with_formatted_columns(df).select("f", "d", "f__text", "d__text").collect()
    for row in got:
        assert row["f__text"] == plain(row["f"], np.float32), row
        assert row["d__text"] == plain(row["d"], np.float64), row


def test_labels_keep_ascii_letters_digits_and_spaces(spark):
    # An invented label with accents, punctuation and a double space to be.
    df = spark.createDataFrame([("Café / Jay-Z, Jr.",), ("",)], "s string")
    assert [r[0] for r in df.select(sanitize_label(F.col("s"))).collect()] == [
        "Caf  JayZ Jr", ""]


def test_ranking_round_trip_and_run_versions(spark, sf0001, tmp_path):
    songs = jobs.songs(spark, sf0001)
    ranking = catalog.loudest_songs(songs)
    expected = ranking.collect()
    out = str(tmp_path / "loudest")
    first = sinks.write_ranking(ranking, out)
    second = sinks.write_ranking(ranking, out)
    assert first != second and latest_run_folder(spark, out) == second
    lines = sinks.read_written_lines(spark, second).orderBy("line_no").collect()
    assert lines[0]["line"] == "title,song_id,loudness"
    assert [r["line_no"] for r in lines] == list(range(1, len(expected) + 2))
    for row, line in zip(expected, lines[1:]):
        title, song_id, loudness = line["line"].split(",")
        assert title == "".join(c for c in row["title"] if c.isascii() and (c.isalnum() or c == " "))
        assert song_id == row["song_id"]
        assert np.float32(float(loudness)) == np.float32(row["loudness"])


def test_empty_ranking_writes_header_only(spark, tmp_path):
    empty = spark.createDataFrame([], "term string, avg_hotness double")
    run = sinks.write_ranking(empty, str(tmp_path / "empty"))
    assert [tuple(r) for r in sinks.read_written_lines(spark, run).collect()] == [
        (1, "term,avg_hotness")]


def test_counts_are_label_value_lines(spark, sf0001, tmp_path):
    counts = catalog.catalog_counts(jobs.songs(spark, sf0001))
    n = counts.first()
    run = sinks.write_counts(counts, str(tmp_path / "counts"))
    got = sinks.read_written_lines(spark, run).orderBy("line_no").collect()
    assert [r["line"] for r in got] == [f"n_artists: {n[0]}", f"n_songs: {n[1]}",
                                        f"n_albums: {n[2]}"]


def test_report_writes_every_question(spark, sf0001, tmp_path):
    song_lines = jobs.line_table(spark, sf0001, jobs.SONG_LINES)
    term_lines = jobs.line_table(spark, sf0001, jobs.TERM_LINES)
    out = str(tmp_path / "report")
    report = catalog_report(song_lines, term_lines, out).collect()
    by_question = {}
    for row in report:
        by_question.setdefault(row["question"], []).append((row["line_no"], row["line"]))
    assert sorted(by_question) == list(range(1, 12))
    assert [line for _, line in sorted(by_question[1])][0].startswith("n_artists: ")
    assert sorted(by_question[9])[0] == (1, "song_key,n")
    songs = jobs.songs(spark, sf0001)
    keys = catalog.popular_keys(songs).collect()
    assert [line for _, line in sorted(by_question[9])[1:]] == [f"{r[0]},{r[1]}" for r in keys]
    runs = [d for d in os.listdir(out) if d.startswith("run=")]
    assert len(runs) == 1
    assert sorted(d for d in os.listdir(os.path.join(out, runs[0]))
                  if d.startswith("question=")) == sorted(f"question={q}" for q in range(1, 12))


@pytest.mark.parametrize("name", ["write_ranking", "write_counts"])
def test_jobs_return_written_lines(spark, sf0001, tmp_path, name):
    lines = getattr(jobs, name)(spark, sf0001, str(tmp_path / name)).collect()
    assert len(lines) >= 3


def test_ingest_writes_rows_and_quarantine(spark, sf0001, tmp_path):
    from songlytics.sinks.ingest import ingest_artist_term_lines, ingest_song_lines
    song_lines = jobs.line_table(spark, sf0001, jobs.SONG_LINES)
    run = ingest_song_lines(song_lines, str(tmp_path / "songs"))
    assert spark.read.parquet(os.path.join(run, "songs")).count() == jobs.songs(
        spark, sf0001).count()
    quarantined = spark.read.parquet(os.path.join(run, "quarantine"))
    assert set(r[0] for r in quarantined.select("reason").distinct().collect()) <= {
        "blank", "short", "long"}
    assert quarantined.count() == jobs.song_line_issues_job(spark, sf0001).count()
    term_lines = jobs.line_table(spark, sf0001, jobs.TERM_LINES)
    term_run = ingest_artist_term_lines(term_lines, str(tmp_path / "terms"))
    assert spark.read.parquet(os.path.join(term_run, "terms")).count() == jobs.terms(
        spark, sf0001).count()
