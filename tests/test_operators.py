"""The reusable operators on small invented tables, against brute-force answers."""

import random

import numpy as np

from pyspark.sql import functions as F

from songlytics.functions.text import contains_text, title_words
from songlytics.operators import (above_threshold, count_by, count_distinct, drop_empty,
                                  drop_words, mean_by, top_k, top_k_distinct, top_k_per_group,
                                  top_k_with_ties)


def rows(df):
    return [tuple(r) for r in df.collect()]


def sample(spark, n=300, seed=5):
    rng = random.Random(seed)
    data = [(rng.choice(["a", "b", "c", "", "Ä"]), rng.choice(["x", "y", ""]),
             rng.choice([0.7, 0.8, 0.1, 0.0, -1.5, 2.25])) for _ in range(n)]
    # A hot key holding a third of the rows.
    data += [("hot", "x", 0.5)] * (n // 2)
    return data, spark.createDataFrame(data, "k string, g string, v float")


def test_filters(spark):
    data, df = sample(spark)
    assert df.transform(lambda d: drop_empty(d, "k", "g")).count() == sum(
        1 for k, g, _ in data if k and g)
    # A stored 32-bit 0.7 lies just below the double 0.7 and is excluded.
    assert above_threshold(df, "v", 0.7).count() == sum(1 for *_, v in data if v > 0.70000001)
    assert drop_words(df, "k", ["a", "hot"]).count() == sum(
        1 for k, *_ in data if k not in ("a", "hot"))


def test_counts_and_means(spark):
    data, df = sample(spark)
    assert rows(count_distinct(df, "k", "g")) == [(len({(k, g) for k, g, _ in data}),)]
    by_key = {}
    for k, _, v in data:
        by_key.setdefault(k, []).append(v)
    assert dict(rows(count_by(df, "k"))) == {k: len(v) for k, v in by_key.items()}
    means = dict(rows(mean_by(df, "k", "v")))
    for k, values in by_key.items():
        exact = sum(float(np.float32(v)) for v in values) / len(values)
        assert abs(means[k] - exact) < 1e-12


def test_top_k_variants(spark):
    data, df = sample(spark)
    order = [F.col("v").desc(), "k", "g"]
    ranked = sorted(data, key=lambda r: (-r[2], r[0], r[1]))
    assert rows(top_k(df, order, 7)) == ranked[:7]
    distinct = sorted(set(data), key=lambda r: (-r[2], r[0], r[1]))
    assert rows(top_k_distinct(df, ["k", "g", "v"], order, 4)) == distinct[:4]
    counts = rows(count_by(df, "k", "g"))
    with_ties = rows(top_k_with_ties(count_by(df, "k", "g"), "n",
                                     [F.col("n").desc(), "k", "g"], 3))
    expected = sorted((c for c in counts if sum(1 for o in counts if o[2] > c[2]) < 3),
                      key=lambda c: (-c[2], c[0], c[1]))
    assert with_ties == expected
    per_group = rows(top_k_per_group(df.distinct(), ["g"], order, 2).select("g", "rank", "k", "v"))
    for g in {r[1] for r in data}:
        best = sorted({r for r in data if r[1] == g}, key=lambda r: (-r[2], r[0], r[1]))[:2]
        got = sorted((r for r in per_group if r[0] == g), key=lambda r: r[1])
        assert [(r[2], r[3]) for r in got] == [(b[0], b[2]) for b in best]


def test_title_words_and_contains(spark):
    # Invented titles covering punctuation, digits, accents, Greek and tabs.
    df = spark.createDataFrame([("Rock-n-Roll love",), ("ΟΔΟΣ ΣΑΣ",), ("a\tb  The 1999",),
                                (None,)], "t string")
    got = [r[0] for r in df.select(title_words(F.col("t"))).collect()]
    assert got == [["rocknroll", "love"], ["οδος", "σας"], ["a\tb"], []]
    assert [r[0] for r in df.select(contains_text(F.col("t"), "o")).collect()] == [
        True, False, False, False]
