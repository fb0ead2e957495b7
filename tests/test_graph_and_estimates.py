"""Connected components against union-find; estimates against exact answers."""

import random

import pytest
from pyspark.sql import functions as F

from songlytics import jobs
from songlytics.operators.graph import connected_components
from songlytics.plans import approx, catalog


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def graphs():
    rng = random.Random(11)
    # A long path with shuffled ids: its diameter is large.
    ids = [f"N{rng.randrange(10**6):06d}-{i}" for i in range(150)]
    rng.shuffle(ids)
    yield [(ids[i], ids[i + 1]) for i in range(len(ids) - 1)]
    # A hub that many nodes point at, plus repeats, both directions and self loops.
    hub = [("HUB", f"L{i:03d}") for i in range(60)] + [(f"L{i:03d}", "HUB") for i in range(5)]
    yield hub + [("L001", "L001"), ("X1", "X2"), ("X2", "X1"), ("X3", "X3")]
    for seed in range(3):
        r = random.Random(seed)
        yield [(f"V{r.randrange(80)}", f"V{r.randrange(80)}") for _ in range(90)]


@pytest.mark.parametrize("edges", list(graphs()))
def test_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find_components(edges)


def test_similar_artist_groups_cover_every_paired_id(spark, sf0001):
    groups = jobs.similar_artist_groups(spark, sf0001)
    assert groups.groupBy("artist_id").count().where("count > 1").count() == 0
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"),
                                           F.max("group_size").alias("size"))
    assert sizes.where("n != size").count() == 0


@pytest.fixture(scope="module")
def songs(spark, sf001):
    return jobs.songs(spark, sf001).cache()


def test_approx_counts_within_three_percent(songs):
    exact = catalog.catalog_counts(songs).first()
    estimate = approx.approx_catalog_counts(songs).first()
    for e, a in zip(exact, estimate):
        assert abs(a - e) <= 0.03 * e


def test_approx_counts_are_zero_for_no_rows(songs):
    assert tuple(approx.approx_catalog_counts(songs.limit(0)).first()) == (0, 0, 0)


def test_approx_title_words_within_bounds(songs):
    exact = {r["word"]: r["n"] for r in catalog.title_word_counts(songs).collect()}
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[4]
    got = approx.approx_common_title_words(songs).collect()
    assert len(got) == 5
    for row in got:
        assert abs(row["n"] - exact[row["word"]]) <= 0.001 * total
        assert exact[row["word"]] >= kth - 0.002 * total


def test_approx_prolific_artists_within_bounds(songs):
    exact = {(r[0], r[1]): r[2] for r in catalog.artist_row_counts(songs).collect()}
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[4]
    for row in approx.approx_prolific_artists(songs).collect():
        t = exact[(row["artist_id"], row["artist_name"])]
        assert abs(row["n"] - t) <= 0.001 * total and t >= kth - 0.002 * total


def test_approx_quantiles_within_rank_error(songs):
    values = {f: sorted(r[0] for r in songs.select(f).collect())
              for f in approx.QUANTILE_FIELDS}
    for row in approx.approx_song_metric_quantiles(songs).collect():
        column = values[row["field"]]
        n = len(column)
        positions = [i + 1 for i, v in enumerate(column) if v == row["value"]]
        assert positions, row
        assert min(abs(r - row["p"] * n) for r in positions) <= 0.01 * n
