"""Exact nearest neighbours of all points among themselves, without comparing all pairs.

A small sample cuts space into cells of about equally many points.  Each cell first
looks for neighbours within itself, which tells every point how far it has to look at
most.  Only points that near a border ask the cells beyond it as well.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.session import materialize

#: Points in a cell, about, and sampled points for each cell.
CELL_ROWS = 20_000
SAMPLE_ROWS = 20
#: Points that are compared with every point asking for them, and askers at a time.
LEAF_ROWS = 256
BLOCK_ROWS = 4096

#: A cell's number, or an axis, a border on it and what lies up to it and beyond.
Cells = int | tuple[int, float, "Cells", "Cells"]


def split_cells(points: np.ndarray, n_cells: int) -> Cells:
    """Cut space at medians into up to ``n_cells`` cells, each with some of the points."""
    numbers = itertools.count()

    def split(points: np.ndarray, n: int) -> Cells:
        spread = np.ptp(points, axis=0) if n > 1 and len(points) else np.zeros(1)
        if not spread.any():
            return next(numbers)
        axis = int(np.where(spread > 0, points.std(axis=0), -1).argmax())
        x = np.sort(points[:, axis])
        border = float(min(x[(len(x) - 1) // 2], x[x < x[-1]][-1]))
        below = points[:, axis] <= border
        n_below = min(max(round(n * below.mean()), 1), n - 1)
        return axis, border, split(points[below], n_below), split(points[~below], n - n_below)

    return split(points, n_cells)


def cells_in_reach(cells: Cells, points: np.ndarray, reach: np.ndarray,
                   rows: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Cells with the points that have some of the cell within their reach; at 0, their own cell."""
    rows = np.arange(len(points)) if rows is None else rows
    if isinstance(cells, int):
        yield cells, rows
        return
    axis, border, below, beyond = cells
    x = points[rows, axis]
    for side, touched in ((below, x - reach[rows] <= border), (beyond, x + reach[rows] > border)):
        if touched.any():
            yield from cells_in_reach(side, points, reach, rows[touched])


def nearest(queries: np.ndarray, points: np.ndarray, k: int,
            reach: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distances and row numbers of each query's ``k`` nearest points at other positions.

    Missing ones are infinitely far.  Points beyond ``reach`` may be left out.
    """
    leaves = split_cells(points, math.ceil(len(points) / LEAF_ROWS))
    members = dict(cells_in_reach(leaves, points, np.zeros(len(points))))
    squares = np.full((len(queries), k), np.inf)
    found = np.full((len(queries), k), -1)
    home = np.full(len(queries), -1)

    def compare(leaf: int, rows: np.ndarray) -> None:
        for block in np.array_split(rows, math.ceil(len(rows) / BLOCK_ROWS)):
            apart = sum((queries[block, axis, None] - points[members[leaf], axis]) ** 2
                        for axis in range(points.shape[1]))
            apart[apart == 0] = np.inf
            apart = np.hstack([squares[block], apart])
            number = np.hstack([found[block], np.broadcast_to(members[leaf], (len(block), len(members[leaf])))])
            best = np.argpartition(apart, k - 1, axis=1)[:, :k]
            squares[block] = np.take_along_axis(apart, best, axis=1)
            found[block] = np.take_along_axis(number, best, axis=1)

    for leaf, rows in cells_in_reach(leaves, queries, np.zeros(len(queries))):
        home[rows] = leaf
        compare(leaf, rows)
    farthest = np.sqrt(squares.max(axis=1)) * (1 + 1e-9)
    for leaf, rows in cells_in_reach(leaves, queries, farthest if reach is None else np.minimum(farthest, reach)):
        if len(rows := rows[home[rows] != leaf]):
            compare(leaf, rows)
    return np.sqrt(squares), found


def nearest_points(points: DataFrame, columns: Sequence[str], k: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(id, near_id, distance): the ``k`` nearest other points of each, or all if there are fewer.

    ``points`` is a stored table with an ``id`` and finite ``columns`` of type double; no two
    points share a position.  The work of a task is bounded by the size of a cell.
    """
    columns, key = list(columns), points.schema["id"].dataType.simpleString()
    n = points.count()
    n_cells = math.ceil(n / cell_rows)
    drawn = F.pmod(F.xxhash64(*columns), F.lit(1 << 32)) < int((1 << 32) * min(1.0, n_cells * SAMPLE_ROWS / max(n, 1)))
    sample = points.where(drawn).select(*columns).toArrow().to_pandas().to_numpy(dtype=float)
    cells = split_cells(sample, n_cells)
    position = ", ".join(f"`{c}` double" for c in columns)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for cell, rows in cells_in_reach(cells, frame[columns].to_numpy(), np.zeros(len(frame))):
                yield frame.iloc[rows].assign(cell=cell)

    def answer(queries: pd.DataFrame, held: pd.DataFrame, reach: np.ndarray | None = None) -> pd.DataFrame:
        distances, found = nearest(queries[columns].to_numpy(), held[columns].to_numpy(), k, reach)
        ids = held["id"].to_numpy()
        return queries.assign(reach=distances.max(axis=1), near=[
            [{"distance": d, "near_id": ids[i]} for d, i in zip(*pair) if i >= 0]
            for pair in zip(distances.tolist(), found.tolist())])

    def within(held: pd.DataFrame) -> pd.DataFrame:
        return answer(held, held)

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            reach = frame["reach"].to_numpy() * (1 + 1e-9)
            for cell, rows in cells_in_reach(cells, frame[columns].to_numpy(), reach):
                asking = frame.iloc[rows]
                yield asking[asking["cell"] != cell].assign(cell=cell)

    def beyond(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or held.empty:
            return pd.DataFrame({"id": [], "near": []}, dtype=object)
        return answer(queries, held, queries["reach"].to_numpy() * (1 + 1e-9))[["id", "near"]]

    near = f"near array<struct<distance: double, near_id: {key}>>"
    placed = points.select("id", *columns).mapInPandas(place, f"id {key}, {position}, cell int")
    inside = materialize(placed.groupBy("cell").applyInPandas(
        within, f"id {key}, {position}, cell int, reach double, {near}"), "nearest-inside")
    asked = inside.drop("near").mapInPandas(ask, f"id {key}, {position}, cell int, reach double")
    outside = (asked.groupBy("cell").cogroup(inside.select("id", *columns, "cell").groupBy("cell"))
               .applyInPandas(beyond, f"id {key}, {near}"))
    return (inside.select("id", "near").unionByName(outside).groupBy("id")
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
            .select("id", F.inline("near")).select("id", "near_id", "distance"))
