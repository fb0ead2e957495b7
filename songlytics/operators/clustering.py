"""k-means over all rows, started from a small weighted sample.

How good a split is depends on the starting centres.  They are sought on a sample of
bounded size, in which rows far from the middle are likelier and weigh less, so that
the cost of any set of centres is nearly the same on it as on all rows (a lightweight
coreset: Bachem, Lucic and Krause, KDD 2018).  Many starts are tried there and the
best one goes on over all rows, one aggregation per step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Expected rows of the sample, and starts that are tried on it.
SAMPLE_ROWS = 10_000
STARTS = 20
#: Steps over all rows, at most, and the movement of centres that ends them.
MAX_STEPS = 100
TOLERANCE = 2e-3


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = np.zeros((len(points), len(centres)))
    for x, centre in zip(points.T, centres.T):
        squares += (x[:, None] - centre) ** 2
    return squares


def _starting_centres(points: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    """k points, each drawn by its weighted squared distance to those before it (k-means++)."""
    centres = points[random.choice(len(points), p=weights / weights.sum())][None, :]
    while len(centres) < k:
        cost = weights * _squared_distances(points, centres).min(axis=1)
        if not cost.sum():
            break  # fewer different points than centres
        centres = np.vstack([centres, points[random.choice(len(points), p=cost / cost.sum())]])
    return centres


def cluster_sample(points: np.ndarray, weights: np.ndarray, k: int, starts: int = STARTS) -> np.ndarray:
    """The best centres for weighted points among several starts, each improved until it stays."""
    random, best, least = np.random.default_rng(0), None, np.inf
    for _ in range(starts):
        centres, before = _starting_centres(points, weights, k, random), np.inf
        while True:
            distances = _squared_distances(points, centres)
            nearest = distances.argmin(axis=1)
            cost = float(weights @ distances.min(axis=1))
            if cost >= before * (1 - 1e-4):
                break
            before = cost
            mass = np.bincount(nearest, weights, len(centres))
            sums = np.stack([np.bincount(nearest, weights * x, len(centres)) for x in points.T], axis=1)
            centres = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1e-300)[:, None], centres)
        if cost < least:
            best, least = centres, cost
    return best


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """The number of the centre nearest to a row; the first of equally near ones."""
    distances = [sum((F.pow(F.col(c) - F.lit(x), 2) for c, x in zip(columns, centre)), F.lit(0.0))
                 for centre in centres.tolist()]
    return F.array_min(F.array(*(F.struct(d.alias("distance"), F.lit(i).alias("number"))
                                 for i, d in enumerate(distances))))["number"]


def weighted_sample(points: DataFrame, columns: Sequence[str], rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` of the points with their ``weight``; ``points`` has distinct positions and ``n``.

    Which points are taken depends on their positions only, so reruns agree.
    """
    square = sum((F.pow(c, 2) for c in columns), F.lit(0.0))  # positions are centred
    total, spread = points.agg(F.sum("n"), F.sum(F.col("n") * square)).first()
    chance = F.col("n") / F.lit(float(total or 1)) / 2
    chance += F.when(F.lit(bool(spread)), F.col("n") * square / F.lit(float(spread or 1)) / 2).otherwise(chance)
    chance = F.least(chance * rows, F.lit(1.0))
    drawn = F.pmod(F.xxhash64(*columns), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return points.where(drawn < chance).select(*columns, (F.col("n") / chance).alias("weight"))


def k_means(points: DataFrame, columns: Sequence[str], k: int) -> np.ndarray:
    """Up to ``k`` centres for centred ``points``, which have distinct positions and ``n`` rows each."""
    sample = np.array(weighted_sample(points, columns).collect(), dtype=float).reshape(-1, len(columns) + 1)
    if not len(sample):
        return np.zeros((1, len(columns)))
    centres = cluster_sample(sample[:, :-1], sample[:, -1], k)
    for _ in range(MAX_STEPS):
        means = (points.groupBy(nearest_centre(columns, centres).alias("cluster"))
                 .agg(*[F.sum(F.col(c) * F.col("n")) / F.sum("n") for c in columns]).collect())
        moved = centres.copy()
        for cluster, *mean in means:
            moved[cluster] = mean
        done = np.abs(moved - centres).max() < TOLERANCE
        centres = moved
        if done:
            break
    return centres
