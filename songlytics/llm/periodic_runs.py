"""Finding stretches of text that repeat with a period, such as looping model output.

A run is a stretch of words that repeats with its smallest period four times or more
and can't be extended.  Every run holds a block whose length is a power of two, at
least the period, starting at a multiple of half that length; the block comes again
exactly one period further on.  So each such block is looked for in the words after it.

The suffixes of a text are sorted by their first 1, 2, 4, ... words, which puts all
places of a block next to each other.  A wavelet tree over that order answers where the
block comes next.  Occurrences so close together are evenly spaced, so the distance to
the next is the only period to try; comparing the text with itself at that distance
gives the whole run.  Blocks with a word that doesn't come again soon enough are passed
over, and most texts need no search at all.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.llm.tables import whole_row

#: Times that a run repeats its period, at least, and its least number of words.
MIN_REPEATS = 4
MIN_WORDS = 6

Run = tuple[int, int, int]  # first word, number of words, period


class RangeSuccessor:
    """A wavelet tree: the least value above a bound in any range of an array."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(len(values).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            zeros_before = np.concatenate([[0], np.cumsum(~ones, dtype=np.int32)])
            self.levels.append((bit, zeros_before))
            values = np.concatenate([values[~ones], values[ones]])

    def _descend(self, low: np.ndarray, high: np.ndarray, choose) -> None:
        for bit, zeros_before in self.levels:
            z_low, z_high = zeros_before[low], zeros_before[high]
            right = choose(bit, z_high - z_low)
            low = np.where(right, zeros_before[-1] + low - z_low, z_low)
            high = np.where(right, zeros_before[-1] + high - z_high, z_high)

    def successors(self, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
        """For each range [low, high), the least value greater than ``above``; -1 if none is."""
        smaller, found = np.zeros(len(low), dtype=np.int64), np.zeros(len(low), dtype=np.int64)

        def count_smaller(bit: int, zeros: np.ndarray) -> np.ndarray:
            right = (above + 1 >> bit & 1).astype(bool)
            smaller[right] += zeros[right]
            return right

        def pick(bit: int, zeros: np.ndarray) -> np.ndarray:
            right = left_over >= zeros
            left_over[right] -= zeros[right]
            found[right] += 1 << bit
            return right

        self._descend(low, high, count_smaller)
        left_over = smaller.copy()
        self._descend(low, high, pick)
        return np.where(smaller < high - low, found, -1)


def likely_blocks(codes: np.ndarray) -> list[np.ndarray]:
    """For lengths 1, 2, 4, ...: starts of blocks whose words all come again within that distance."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    distance = np.full(n, n)
    same = codes[order[1:]] == codes[order[:-1]]
    distance[order[:-1][same]] = np.diff(order)[same]
    blocks, width = [], 1
    while width < n and MIN_REPEATS * (width // 2 + 1) <= n:
        starts = np.arange(0, len(distance), max(1, width // 2))
        blocks.append(starts[distance[starts] <= width])
        distance = np.maximum(distance[:-width], distance[width:])
        width *= 2
    return blocks


def next_occurrences(codes: np.ndarray, blocks: list[np.ndarray]) -> set[Run]:
    """(start, distance) of each given block that comes again, with the distance to its next place."""
    n, width, key = len(codes), 1, codes
    starts, lows, highs = [], [], []
    for wanted in blocks:
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], key[order[1:]] != key[order[:-1]]]))
        rank = np.empty(n + 1, dtype=np.int64)
        rank[order] = np.repeat(first, np.diff(np.append(first, n)))
        rank[n] = -1
        low = rank[wanted]
        starts.append(wanted)
        lows.append(low)
        highs.append(np.append(first, n)[np.searchsorted(first, low, "right")])
        key = rank[:n] * (n + 1) + rank[np.minimum(np.arange(n) + width, n)] + 1
        width *= 2
    start = np.concatenate(starts)
    found = RangeSuccessor(order).successors(np.concatenate(lows), np.concatenate(highs), start)
    return set(zip(start[found >= 0].tolist(), (found - start)[found >= 0].tolist()))


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs of a text's words, by their start and period."""
    numbers = defaultdict(count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    blocks = likely_blocks(codes)
    if not any(map(len, blocks)):
        return []
    by_period = defaultdict(list)
    for start, period in next_occurrences(codes, blocks):
        by_period[period].append(start)
    runs = set()
    for period, starts in by_period.items():
        breaks = np.concatenate([[-1], np.flatnonzero(codes[:-period] != codes[period:]), [len(codes) - period]])
        at = np.unique(np.searchsorted(breaks, starts))
        lengths = breaks[at] - breaks[at - 1] - 1 + period
        long = lengths >= max(MIN_WORDS, MIN_REPEATS * period)
        runs |= {(start, length, period) for start, length in
                 zip((breaks[at - 1] + 1)[long].tolist(), lengths[long].tolist())}
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words that are left when every run keeps its first period only, joined by a space."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(word for word, inside in zip(words, np.cumsum(change).tolist()) if not inside)


def strongest(runs: list[Run]) -> Run | None:
    """The run that repeats its period most often; of equal ones the first, then the shortest period."""
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_TYPE = "struct<start: long, length: long, period: long>"


def _as_run(run: Run | None) -> dict | None:
    return run and dict(zip(("start", "length", "period"), run))


def find_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """(row, runs, strongest, collapsed) for every row of ``docs``.

    Words are runs of anything but ASCII white space, numbered from 0.  ``runs`` are in
    order of start, then period.  ``collapsed`` is the text with each run cut down to its
    first period and words joined by a space.  Null and empty texts have no words: no runs,
    a null ``strongest`` and an empty ``collapsed``.  Columns of ``docs`` come back
    unchanged inside ``row``.
    """
    @F.arrow_udf(f"runs array<{_RUN_TYPE}>, strongest {_RUN_TYPE}, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        found, strong, left = [], [], []
        for body in texts:
            words = (body.as_py() or "").encode().split()
            runs = find_runs(words)
            found.append([_as_run(run) for run in runs])
            strong.append(_as_run(strongest(runs)))
            left.append(collapse(words, runs) if runs else b" ".join(words))
        return pa.StructArray.from_arrays(
            [pa.array(found, pa.list_(_RUN)), pa.array(strong, _RUN), pa.array(left, pa.string())],
            ["runs", "strongest", "collapsed"])

    return docs.select(whole_row(docs), search(F.col(text)).alias("found")).select("row", "found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document with doc_id and text: its number of runs, the strongest one, and digests of all and of what is left."""
    found = find_periodic_runs(docs)
    as_text = F.transform("runs", lambda run: F.format_string(
        "%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(as_text, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
