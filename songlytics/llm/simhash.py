"""SimHash near-duplicates, found through a Golay code.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in at most
four bits are near-duplicates.  To find such pairs without comparing all of them,
a fingerprint is cut into three segments.  The perfect Golay code decodes any 23
bits to the one codeword within three bits; a segment also gets the codewords
exactly four bits away, at most five.  Two segments that differ in one bit then
always share a codeword: the one that either of them decodes to.

Four differing bits over three segments leave one segment equal, or two segments
with exactly one differing bit each.  So a fingerprint is looked up by each of its
segments as it is, and by codewords of two segments together.  That alone would bring
many unrelated fingerprints together, so some of the other bits join the key: up to
four differing bits leave one of five blocks equal, and the two that are left for the
third segment in the second case leave one of three.  Fingerprints that share a key
are compared.

A group of copies can fill a key.  Equal fingerprints are therefore merged first,
and each key's members are compared with one of them, its leader.  That puts most of them
in one group; only members of other groups are compared with the rest.

All tables here grow with the corpus, so they are joined by sorting; a broadcast would
bring them to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlytics.llm.tables import give_back_memory, read_table, whole_row
from songlytics.operators.graph import connected_components
from songlytics.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Shingles hashed at a time, so that a very long text needs little memory.
SHINGLES_AT_ONCE = 200_000
#: Fingerprints whose keys, some hundred each, are made at a time.
PRINTS_AT_ONCE = 1000
#: Fingerprints in a task that makes keys.  Their table is small, so Spark would leave it to a few tasks.
PRINTS_PER_TASK = 10_000

#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the binary Golay code of length 23.
GOLAY_GENERATOR = 0b110001110101


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words.

    A bit is set if more than half of the shingles' hashes have it.  Repeated
    shingles count each time; a text shorter than a shingle is one as a whole.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        stop = min(n, at + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:stop].tolist(), last[at:stop].tolist())], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _syndromes(vectors: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator."""
    rest = vectors.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_GENERATOR << (bit - 11)), rest)
    return rest


def _error_patterns() -> np.ndarray:
    """For each remainder, the up to six error patterns of at most four bits; -1 if fewer.

    The first is the one of at most three bits that every remainder has.
    """
    table = np.full((1 << 11, 6), -1, dtype=np.int64)
    used = np.zeros(1 << 11, dtype=np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        for pattern, rest in zip(patterns.tolist(), _syndromes(patterns).tolist()):
            table[rest, used[rest]] = pattern
            used[rest] += 1
    return table


def near_codewords(segments: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of each segment, nearest first; -1 for none."""
    errors = patterns[_syndromes(segments)]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> 11)


def _bits(values: np.ndarray, at: int, width: int) -> np.ndarray:
    return (values.astype(np.uint64) >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)


def search_keys(prints: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: fingerprints within ``MAX_DISTANCE`` bits always share a key."""
    parts = [_bits(prints, at, width) for at, width in SEGMENTS]
    rows, keys = [], []

    def add(table: int, which: np.ndarray, found: np.ndarray, others: np.ndarray, width: int, blocks: int) -> None:
        """Each key once for every block of the other bits, which are ``width`` wide."""
        edges = [width * i // blocks for i in range(blocks + 1)]
        for block, (low, high) in enumerate(zip(edges, edges[1:])):
            rows.append(which)
            keys.append((8 * table + block << 40) + (found << 10) + _bits(others, low, high - low))

    widths = [width for _, width in SEGMENTS]
    for table, part in enumerate(parts):
        a, b = (i for i in range(3) if i != table)
        add(table, np.arange(len(prints)), part, parts[a] + (parts[b] << widths[a]), widths[a] + widths[b], 5)
    words = [near_codewords(part, patterns) for part in parts]
    for table, (a, b) in enumerate(combinations(range(3), 2), start=3):
        third = 3 - a - b
        # One segment's own codeword with each near one of the other covers both directions.
        for i, j in [(0, j) for j in range(6)] + [(i, 0) for i in range(1, 6)]:
            both = np.flatnonzero((words[a][:, i] >= 0) & (words[b][:, j] >= 0))
            add(table, both, (words[a][both, i] << 12) + words[b][both, j], parts[third][both], widths[third], 3)
    return np.concatenate(rows), np.concatenate(keys)


def with_fingerprints(docs: DataFrame, text: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the column ``fingerprint``, a long with the 64 bits, replacing one of that name."""
    kept = [c for c in docs.columns if c.lower() != "fingerprint"]
    rows = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_body"))

    @F.arrow_udf("long")
    def prints(bodies: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(b.as_py(), shingle_words) for b in bodies), np.uint64, len(bodies))
        give_back_memory()
        return pa.array(found.view(np.int64))

    return rows.select(*kept, prints("_body").alias("fingerprint"))


def _near(a: str, b: str, max_distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance


def group_fingerprints(points: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(fingerprint, group) for every fingerprint that has a near one; the group is its smallest.

    ``points`` has distinct fingerprints.
    """
    if max_distance > MAX_DISTANCE:
        raise ValueError(f"the keys find pairs of up to {MAX_DISTANCE} differing bits")

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = _error_patterns()
        for frame in frames:
            prints = frame["fingerprint"].to_numpy()
            for at in range(0, len(prints), PRINTS_AT_ONCE):
                part = prints[at:at + PRINTS_AT_ONCE]
                rows, found = search_keys(part.view(np.uint64), patterns)
                yield pd.DataFrame({"key": found, "fingerprint": part[rows]})

    tasks = 1 + points.count() // PRINTS_PER_TASK
    keyed = (points.select("fingerprint").repartition(tasks, "fingerprint")
             .mapInPandas(keys, "key long, fingerprint long"))
    leaders = (keyed.groupBy("key").agg(F.min("fingerprint").alias("leader"), F.count(F.lit(1)).alias("size"))
               .where("size > 1").select("key", "leader"))
    members = materialize(keyed.join(leaders.hint("merge"), "key"), "simhash-keys")

    stars = members.where((F.col("fingerprint") != F.col("leader")) & _near("fingerprint", "leader", max_distance))
    first = connected_components(stars.select("fingerprint", "leader").distinct(),
                                 "fingerprint", "leader")
    first = materialize(first.select("node", "component"), "simhash-groups")

    def with_group(rows: DataFrame, of: str, name: str) -> DataFrame:
        groups = first.select(F.col("node").alias(of), F.col("component").alias(name))
        return rows.join(groups.hint("merge"), of, "left").withColumn(name, F.coalesce(name, of))

    # Most members of a key are in one group by now.  The others are compared with those of other groups.
    grouped = materialize(with_group(members.select("key", "fingerprint"), "fingerprint", "own"), "simhash-members")
    main = (grouped.groupBy("key", "own").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
            .agg(F.max_by("own", F.struct("n", "own")).alias("main"), F.count(F.lit(1)).alias("groups"))
            .where("groups > 1").select("key", "main"))
    apart = grouped.join(main.hint("merge"), "key").where("own != main").select(
        "key", F.col("fingerprint").alias("other"), F.col("own").alias("other_group"))
    links = materialize(apart.join(grouped.hint("merge"), "key")
                        .where((F.col("own") != F.col("other_group")) & _near("fingerprint", "other", max_distance))
                        .select("own", "other_group").distinct(), "simhash-links")
    second = connected_components(links, "own", "other_group")
    nodes = first.unionByName(second.select("node", F.col("node").alias("component"))
                              .join(first.select("node").hint("merge"), "node", "left_anti"))
    return (nodes.join(second.select(F.col("node").alias("component"),
                                     F.col("component").alias("joined")).hint("merge"), "component", "left")
            .select(F.col("node").alias("fingerprint"), F.coalesce("joined", "component").alias("group")))


def _grouped_rows(docs: DataFrame, doc_id: str, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                  max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, group, component_id) for every row; groups are fingerprints."""
    rows = materialize(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                         shingle_words=shingle_words).select("doc_id", "fingerprint"),
                       "simhash-fingerprints")
    points = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-points")
    groups = materialize(group_fingerprints(points, max_distance), "simhash-components")
    points = points.join(groups.hint("merge"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("group", "fingerprint").alias("group"))
    least = points.groupBy("group").agg(F.min("least").alias("component_id"))
    named = points.join(least.hint("merge"), "group").select("fingerprint", "group", "component_id")
    return rows.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "group", "component_id")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    ``component_id`` is the smallest id that links lead to, the row's own
    included.  Texts without words, null ones too, have the fingerprint zero and
    are linked like any other.  Repeated ids are rows of their own; a null id is
    never the smallest, unless a group has no other.
    """
    return _grouped_rows(docs, doc_id, **options).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` with one of each group of near-duplicates: that with the smallest id.

    Unrelated texts all stay, also if their ids are null or the same.
    """
    first = _grouped_rows(docs, doc_id, **options).groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("first_id"), F.col("first.fingerprint").alias("first_print"))
    rows = with_fingerprints(docs.select(whole_row(docs), F.col(doc_id).alias("id"),
                                         F.col(options.get("text", "text")).alias("text")))
    return (rows.select("row", "id", "fingerprint")
            .join(first.hint("merge"), F.expr("id <=> first_id AND fingerprint = first_print"), "left_semi")
            .dropDuplicates(["id", "fingerprint"]).select("row.*"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the near-duplicate group it is in."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
