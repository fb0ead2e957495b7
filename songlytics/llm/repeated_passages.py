"""Removing passages that repeat anywhere in the corpus, through suffix arrays.

Every byte covered by a 200-byte string that also starts elsewhere is removed.
Sorting all suffixes of a corpus in one place is out of reach, so texts are first
cut into pieces by their content: equal strings always lie in pieces with the same
anchor.  Most anchors occur once and are done with.  Pieces that occur as a whole
again are repeated throughout.  What remains are pieces that share an anchor but
differ, mostly the edges of repeated passages.

These are dealt to shards by their anchor.  Each shard sorts the suffixes of its
pieces by Larsson and Sadakane's refinement, derives the common prefixes of
neighbours by Kasai's method, and so finds the strings that occur in it again.
The pieces of a very frequent anchor are dealt to several shards; these pass on
one key for each different string, and keys of several shards are merged by binary
search.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm.tables import read_table
from songlytics.session import materialize

MIN_BYTES = 200
#: Bytes of the n-gram that picks a window's place; a power of two.
ANCHOR_BYTES = 32
#: Starts handled at a time, so that a very long text needs little memory.
STARTS_AT_ONCE = 1 << 19
#: Starts in a piece, at most.
PIECE_STARTS = 4096

#: Bytes of an anchor's different pieces that one shard takes, about.
ANCHOR_SHARD_BYTES = 5 << 19
#: Bytes that are sorted together, about, unless one anchor has more.
SHARD_BYTES = 1 << 20
#: Rows, and bytes in them, that are handed on together.
ROWS_AT_ONCE, ROW_BYTES_AT_ONCE = 50_000, 1 << 22
#: Keys that one task merges, about.
KEYS_AT_ONCE = 500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(31)


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` bytes, for a power of two, built by doubling."""
    hashes = (codes.astype(np.uint64) + np.uint64(1)) * _MIX
    step = 1
    while step < width:
        hashes = hashes[:-step] * _MIX_2 + hashes[step:]
        hashes = (hashes ^ (hashes >> _SHIFT)) * _MIX
        step *= 2
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    least, step = values, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return np.minimum(least[:len(values) - width + 1], least[width - step:][:len(values) - width + 1])


def cut_pieces(data: bytes, min_bytes: int = MIN_BYTES) -> list[tuple[int, int, int, int, bool]]:
    """Each piece of a text: first start, number of starts, anchor, content hash, inner repeats.

    A start is a place with ``min_bytes`` bytes after it.  Neighbouring starts
    whose bytes have the same least anchor hash make up a piece, so equal strings
    always lie in pieces with equal anchors.  A piece can only hold a string twice
    if it holds its anchor twice.
    """
    pieces, reach = [], min_bytes - ANCHOR_BYTES
    for at in range(0, len(data) - min_bytes + 1, STARTS_AT_ONCE):
        part = data[at:at + STARTS_AT_ONCE + min_bytes - 1]
        hashes = window_hashes(np.frombuffer(part, dtype=np.uint8), ANCHOR_BYTES)
        least = window_minima(hashes, reach + 1)
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        if np.diff(np.append(first, len(least))).max() > PIECE_STARTS:
            first = np.union1d(first, np.arange(0, len(least), PIECE_STARTS))
        anchors = least[first]
        for a, b, anchor, signed in zip(first.tolist(), np.append(first[1:], len(least)).tolist(),
                                        anchors, anchors.view(np.int64).tolist()):
            pieces.append((at + a, b - a, signed, xxhash.xxh3_64_intdigest(part[a:b + min_bytes - 1]) - (1 << 63),
                           int(np.count_nonzero(hashes[a:b + reach] == anchor)) > 1))
    return pieces


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order, by refining groups of equal beginnings.

    Groups that hold a single suffix are left alone; the others are split by the
    groups of the suffixes that follow, twice as far on each time.
    """
    n = len(codes)
    padded = np.concatenate([codes.astype(np.int64) + 1, np.zeros(7, dtype=np.int64)])
    key = np.zeros(n, dtype=np.int64)
    for at in range(7):  # seven characters of nine bits; the end comes before any byte
        key = key << 9 | padded[at:at + n]
    order = np.argsort(key)
    key = key[order]
    first = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    width = 7
    while not first.all():
        open_at = np.flatnonzero(~first | ~np.append(first[1:], True))
        starts = order[open_at]
        key = rank[starts] * (n + 1) + rank[np.minimum(starts + width, n)] + 1
        by_key = np.argsort(key)
        starts, key = starts[by_key], key[by_key]
        order[open_at] = starts
        first[open_at] = np.concatenate([[True], key[1:] != key[:-1]])
        rank[starts] = np.maximum.accumulate(np.where(first[open_at], open_at, 0))
        width *= 2
    return order


def common_prefixes(codes: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place in the order, the bytes its suffix shares with the one before, up to ``most``.

    Going through the text, this falls by one at most from a start to the next,
    so each comparison begins where the last one ended.  Many short stretches of
    the text are gone through side by side, and eight bytes compared at a time.
    """
    n, steps = len(codes), 64
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    padded = np.append(codes, np.zeros(8, dtype=np.uint8))
    words = np.zeros(n + 1, dtype=np.uint64)
    for i in range(8):
        words |= padded[i:i + n + 1].astype(np.uint64) << np.uint64(8 * i)
    at = np.arange(0, n, steps)
    shared, length = np.zeros(n, dtype=np.int64), np.zeros(len(at), dtype=np.int64)
    for _ in range(steps):
        other = before[at]
        length = np.where(other < 0, 0, np.maximum(length - 1, 0))
        room = np.minimum(n - np.maximum(at, other), most)
        active = np.flatnonzero((other >= 0) & (length < room))
        while len(active):
            differ = words[at[active] + length[active]] ^ words[other[active] + length[active]]
            lowest = differ & (~differ + np.uint64(1))
            equal = np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8).astype(np.int64)
            length[active] = np.minimum(length[active] + equal, room[active])
            active = active[(equal == 8) & (length[active] < room[active])]
        shared[at] = length
        at = at[:np.count_nonzero(at + 1 < n)] + 1
        length = length[:len(at)]
    return shared[order]


def equal_strings(pieces: list[bytes], min_bytes: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every start in the pieces: its piece, its place there, and the class of its string.

    Starts have the same class if the ``min_bytes`` bytes after them are equal.
    """
    codes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    order = suffix_array(codes)
    classes = np.empty(len(codes), dtype=np.int64)
    classes[order] = np.cumsum(common_prefixes(codes, order, min_bytes) < min_bytes)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    piece = np.repeat(np.arange(len(pieces)), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    valid = place + min_bytes <= sizes[piece]
    return piece[valid], place[valid], classes[valid]


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbouring numbers in a sorted array."""
    breaks = np.flatnonzero(np.diff(places) > 1)
    return places[np.concatenate([[0], breaks + 1])], places[np.append(breaks, len(places) - 1)]


def search_shard(rows: pd.DataFrame, min_bytes: int = MIN_BYTES) -> pd.DataFrame:
    """Runs of starts whose strings occur in the shard again, and keys to compare with other shards.

    Pieces that occur several times in the corpus are known to be repeated; they
    only lend their strings.
    """
    piece, place, classes = equal_strings(rows["body"].tolist(), min_bytes)
    single = rows["copies"].to_numpy()[piece] == 1
    again = np.bincount(classes)[classes] > 1
    found = []
    wanted = np.flatnonzero(again & single)
    if len(wanted):
        # Pieces lie apart by more than any run is long, so that no run crosses from one to the next.
        lows, highs = _runs(piece[wanted] * (4 * PIECE_STARTS) + place[wanted])
        at = lows // (4 * PIECE_STARTS)
        start = rows["start"].to_numpy()[at]
        found.append(pd.DataFrame({"text_hash": rows["text_hash"].to_numpy()[at],
                                   "low": start + lows % (4 * PIECE_STARTS),
                                   "high": start + highs % (4 * PIECE_STARTS), "gram": None}))
    spread = np.flatnonzero(rows["shards"].to_numpy()[piece] > 1)
    if len(spread):
        _, one = np.unique(classes[spread], return_index=True)
        one = spread[one]
        bodies = rows["body"].tolist()
        grams = [hashlib.blake2b(bodies[p][a:a + min_bytes], digest_size=16).digest()
                 for p, a in zip(piece[one].tolist(), place[one].tolist())]
        start = rows["start"].to_numpy()[piece[one]] + place[one]
        settled = again[one] | ~single[one]
        found.append(pd.DataFrame({"text_hash": rows["text_hash"].to_numpy()[piece[one]],
                                   "low": start, "high": np.where(settled, -1, start), "gram": grams}))
    return pd.concat(found) if found else pd.DataFrame(
        {"text_hash": [], "low": [], "high": [], "gram": []})


def merge_keys(rows: pd.DataFrame) -> pd.DataFrame:
    """Starts whose string another shard has too, found by binary search in all keys."""
    grams = np.array([g + b"." for g in rows["gram"]])  # the mark keeps trailing zero bytes
    merged = np.sort(grams)
    several = np.searchsorted(merged, grams, "right") - np.searchsorted(merged, grams, "left") > 1
    return rows.loc[several & (rows["high"] >= 0).to_numpy(), ["text_hash", "low", "high"]]


def repeated_starts(texts: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(text_hash, low, high): all runs of starts whose strings also start elsewhere.

    ``texts`` has text_hash and the compressed ``body`` of every row.  Equal texts
    have equal hashes, and each of them is repeated throughout.
    """
    def cut(text_hash: int, body: bytes) -> list[tuple]:
        data = zlib.decompress(body)
        return [(text_hash, *piece) for piece in cut_pieces(data, min_bytes)]

    schema = "text_hash long, start long, size int, anchor long, content long, inner boolean"
    pieces = materialize(texts.mapInPandas(_row_by_row(cut, ["text_hash", "body"], schema), schema), "passage-pieces")
    shared = (pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("inner").alias("inner"))
              .where("n > 1 OR inner").select("anchor"))
    pieces = materialize(pieces.join(shared, "anchor"), "passage-shared")
    contents = pieces.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("inner").alias("inner"),
        F.min(F.struct("text_hash", "start", "size")).alias("at"))
    contents = materialize(contents, "passage-contents")
    whole = (pieces.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
             .select("text_hash", F.col("start").alias("low"), F.expr("start + size - 1").alias("high")).distinct())

    mixed = (contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents"),
                                            F.sum(F.col("at.size") + min_bytes - 1).alias("n_bytes"),
                                            F.max(F.col("inner") & (F.col("copies") == 1)).alias("inner"))
             .where("contents > 1 OR inner").select("anchor", "n_bytes"))
    shards = F.ceil(F.col("n_bytes") / ANCHOR_SHARD_BYTES).cast("int")
    edges = (contents.join(mixed, "anchor").withColumn("shards", shards)
             .select("anchor", "at.*", "copies", "shards", F.pmod("content", "shards").alias("shard")))
    wanted = edges.groupBy("text_hash").agg(
        F.collect_list(F.struct("start", "size", "anchor", "shard", "shards", "copies")).alias("pieces"))

    def fetch(text_hash: int, body: bytes, wanted_pieces: list[dict]) -> Iterator[tuple]:
        data = zlib.decompress(body)
        return ((text_hash, *p.values(), data[p["start"]:p["start"] + p["size"] + min_bytes - 1])
                for p in wanted_pieces)

    one_each = texts.dropDuplicates(["text_hash"])
    schema = ("text_hash long, start long, size int, anchor long, shard int, shards int, copies long, "
              "body binary")
    edges = one_each.join(wanted, "text_hash").mapInPandas(
        _row_by_row(fetch, ["text_hash", "body", "pieces"], schema), schema)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            # Cut behind the anchor with which a batch is full; the last one may go on in the next frame.
            ends = np.flatnonzero((held[["anchor", "shard"]].diff().iloc[1:] != 0).any(axis=1)) + 1
            sizes, at = np.cumsum(held["body"].map(len).to_numpy()), 0
            for end in ends:
                if sizes[end - 1] - (sizes[at - 1] if at else 0) >= SHARD_BYTES:
                    yield search_shard(held.iloc[at:end].reset_index(drop=True), min_bytes)
                    at = end
            held = held.iloc[at:].reset_index(drop=True)
        if held is not None and len(held):
            yield search_shard(held, min_bytes)

    found = materialize(edges.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
                        .mapInPandas(search, "text_hash long, low long, high long, gram binary"), "passage-runs")
    keys = found.where("gram IS NOT NULL")
    tasks = max(1, keys.count() // KEYS_AT_ONCE)
    across = (keys.groupBy(F.pmod(F.xxhash64("gram"), F.lit(tasks)))
              .applyInPandas(merge_keys, "text_hash long, low long, high long"))
    return whole.unionByName(found.where("gram IS NULL").drop("gram")).unionByName(across)


def _row_by_row(make, columns: list[str], schema: str):
    """For mapInPandas: calls ``make`` with each row's columns and joins the rows it returns."""
    names = [field.split()[0] for field in schema.split(", ")]

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        n_bytes = 0
        for frame in frames:
            for values in zip(*(frame[c] for c in columns)):
                for row in make(*values):
                    held.append(row)
                    n_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
                    if len(held) >= ROWS_AT_ONCE or n_bytes >= ROW_BYTES_AT_ONCE:
                        yield pd.DataFrame(held, columns=names)
                        held, n_bytes = [], 0
        if held:
            yield pd.DataFrame(held, columns=names)
    return batches


def remove_runs(data: bytes, runs: list[tuple[int, int]], min_bytes: int = MIN_BYTES) -> tuple[bytes, list]:
    """What is left of a text, and the removed spans, after the strings at the runs' starts are taken out."""
    spans: list[list[int]] = []
    for low, high in sorted(runs):
        if spans and low <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], high + min_bytes)
        else:
            spans.append([low, high + min_bytes])
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    min_bytes: int = MIN_BYTES) -> DataFrame:
    """(key, n_bytes, kept, spans) for every row: what is left of its text, and what went.

    Texts are taken as UTF-8, so what is left are bytes: a cut may fall inside a
    character.  A null text counts as empty.  Spans are [start, end) in bytes and
    don't touch.  Rows with equal texts repeat each other.
    """
    @F.pandas_udf("binary")
    def compressed(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: zlib.compress(body.encode(), 1))

    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(body).alias("text_hash"), compressed(body).alias("body"))
    runs = (repeated_starts(rows.select("text_hash", "body"), min_bytes).groupBy("text_hash")
            .agg(F.collect_list(F.struct("low", "high")).alias("runs")))

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for body, found in zip(frame["body"], frame["runs"]):
                data = zlib.decompress(body)
                pairs = [(r["low"], r["high"]) for r in found] if found is not None else []
                out.append((len(data), *remove_runs(data, pairs, min_bytes)))
            yield pd.DataFrame(out, columns=["n_bytes", "kept", "spans"]).assign(key=frame["key"].to_numpy())

    kind = docs.schema[key].dataType.simpleString()
    return rows.join(runs, "text_hash", "left").mapInPandas(
        remove, f"key {kind}, n_bytes long, kept binary, spans array<array<long>>")


def passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much of it repeats elsewhere, and a digest of what is left."""
    removed = remove_repeated(read_table(spark, tables_dir, "documents"))
    return removed.select(
        F.col("key").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
