"""Extreme and late input: huge and tiny values, empty ids, old files, ties, large k."""

import logging
import os
import time

from pyspark.sql import functions as F

from songlytics import jobs
from songlytics.operators.ranking import top_k_with_ties
from songlytics.operators.sketches import approx_heavy_hitters
from songlytics.plans.approx import approx_catalog_counts


def test_the_empty_song_id_counts_in_the_estimate(spark):
    songs = spark.createDataFrame([("a", "", "x"), ("b", "", "y")], "artist_id string, song_id string, album string")
    assert approx_catalog_counts(songs).first()["n_songs"] == 1
    assert approx_catalog_counts(songs.where("false")).first()["n_songs"] == 0


def test_estimated_top_k_takes_a_large_k(spark):
    items = spark.range(30_000).select(F.col("id").cast("string").alias("item"))
    assert approx_heavy_hitters(items, "item", 20_000).count() == 20_000


def test_ties_at_the_cut_are_kept(spark):
    rows = spark.createDataFrame([("a", 3), ("b", 2), ("c", 2), ("d", 1)], "name string, n int")
    got = [[r["name"] for r in top_k_with_ties(rows, "n", [F.desc("n"), "name"], k).collect()] for k in (0, 1, 2, 9)]
    assert got == [[], ["a"], ["a", "b", "c"], ["a", "b", "c", "d"]]


def test_line_jobs_write_their_quarantine_and_report_their_sentence(spark, sf0001, tmp_path, caplog):
    for job, name in ((jobs.song_line_issues_job, "songs"), (jobs.artist_term_line_issues_job, "terms")):
        out = str(tmp_path / name)
        n = job(spark, sf0001, out).count()
        assert n == spark.read.parquet(f"{out}/run=*/quarantine").count()
        assert spark.read.parquet(f"{out}/run=*/{name}").count() > 0
    with caplog.at_level(logging.INFO, logger="songlytics.jobs"):
        counts = jobs.readme_line_counts(spark, sf0001).first()
    assert f"Lines with a: {counts[0]}, Lines with b: {counts[1]}" in caplog.text
