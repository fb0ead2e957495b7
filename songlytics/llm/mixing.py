"""Mixing a corpus's sources to target weights.

Each source's documents are dealt into blocks by a hash.  Its target then fixes a
quota: how many times all of its blocks are used, and which blocks are used once
more.  The quotas are exact; chance only decides where the blocks go.  A tree
splits them among the output shards: at every node, a multivariate
hypergeometric draw says how many of each source's blocks go left, just as if all
blocks had been shuffled and cut in half.  A shard's blocks are the next ones of
each source in a permuted order, so no two shards share one, and rows are finally
shuffled within their shard by another hash.

Only tables with a row per source and block, or per source and shard, are planned
centrally; documents get their shards in one pass without being shuffled for it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlytics.llm.tables import fresh_name, read_table, word_count, whole_row

WEIGHTS = (5.0, 2.0, 1.0)
#: The mix's size over that of all documents.
MIX_SIZE = 1.5
#: No source is used more often than this.
MAX_REPEATS = 2.0
#: Blocks each source is dealt into.
BLOCKS = 4096
#: The end of a quota is settled document by document among at least so many.
SETTLED_ROWS = 256
#: Output shards, at least, and the characters of text that one holds, about.
SHARDS = 16
SHARD_CHARS = 256_000_000
SEED = 20_240_601

PLAN_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType()),
    T.StructField("passes", T.IntegerType()), T.StructField("last_block", T.IntegerType()),
    T.StructField("open_to", T.IntegerType()), T.StructField("last_key", T.LongType()),
    T.StructField("extra_keys", T.ArrayType(T.LongType())),
    T.StructField("shard_ends", T.ArrayType(T.LongType())),
])


def capped_targets(sizes: list[int], weights: list[float], total: float,
                   max_repeats: float = MAX_REPEATS) -> list[float]:
    """Shares of ``total`` by weight, none above ``max_repeats`` times its size.

    What a capped source can't take is shared again among the others by weight,
    until none is above its cap.
    """
    targets = [0.0] * len(sizes)
    open_sources, left = list(range(len(sizes))), float(total)
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        over = [i for i in open_sources if unit * weights[i] > max_repeats * sizes[i]]
        for i in over or open_sources:
            targets[i] = max_repeats * sizes[i] if over else unit * weights[i]
        if not over:
            break
        left -= sum(targets[i] for i in over)
        open_sources = [i for i in open_sources if i not in set(over)]
    return targets


def split_blocks(quotas: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks that each shard gets of each source: rows are shards, columns sources.

    Columns add up to the quotas exactly, and shards differ by a block at most.
    """
    dealt = np.zeros((shards, len(quotas)), dtype=np.int64)
    waiting = [(0, shards, np.asarray(quotas, dtype=np.int64))]
    while waiting:
        first, end, counts = waiting.pop()
        if end - first == 1:
            dealt[first] = counts
            continue
        middle = (first + end) // 2
        share = int(counts.sum()) * (middle - first) // (end - first)
        rng = np.random.default_rng([seed, first, end])
        left = rng.multivariate_hypergeometric(counts, share, method="marginals")
        waiting += [(first, middle, left), (middle, end, counts - left)]
    return dealt


def _dealt(docs: DataFrame, text: str, source: str, seed: int) -> DataFrame:
    """Every row as a struct, with its source, size, block and key within the block."""
    content = F.xxhash64(F.lit(seed), *(F.col(c) for c in ("doc_id", text) if c in docs.columns))
    rows = docs.select(whole_row(docs), F.col(source).alias("source"),
                       word_count(F.col(text)).alias("size"), content.alias("key"))
    return rows.withColumn("block", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(BLOCKS)).cast("int"))


def _fill(frame: pd.DataFrame) -> pd.DataFrame:
    """For the end of one source's quota: rows up to a key, then single ones that still fit.

    Rows with the same key stay together.  The largest that fits comes next each
    time, so that little of the quota is left open.
    """
    by_key = frame.groupby("key")["size"].sum().sort_index()
    quota = float(frame["open_size"].iloc[0])
    n_fit = int((by_key.cumsum() <= quota).sum())
    best = None
    for n in range(n_fit, max(n_fit - 16, -1), -1):  # a shorter start may leave a better end
        left, extra = quota - float(by_key.iloc[:n].sum()), []
        rest = by_key.iloc[n:].sort_values(kind="stable")
        while len(extra) < 16 and (at := int(rest.searchsorted(left, side="right"))):
            extra.append(int(rest.index[at - 1]))
            left -= float(rest.iloc[at - 1])
            rest = rest.drop(rest.index[at - 1])
        if len(rest) and rest.iloc[0] < 2 * left:  # nearer with it than without it
            extra.append(int(rest.index[0]))
            left -= float(rest.iloc[0])
        if best is None or abs(left) < abs(best[0]):
            best = left, n, extra
    _, n, extra = best
    return pd.DataFrame({"source_no": [int(frame["source_no"].iloc[0])],
                         "last_key": [int(by_key.index[n - 1]) if n else None],
                         "extra_keys": [extra]}).astype({"last_key": "Int64"})


def plan_mix(rows: DataFrame, shards: int = SHARDS, mix_size: float = MIX_SIZE,
             weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """One row per source: its size, target, and which of its blocks go where."""
    spark = rows.sparkSession
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("size"),
                                                 F.count(F.lit(1)).alias("rows"))
    held = blocks.groupBy("source").agg(
        F.sum("size").alias("size"),
        F.sort_array(F.collect_list(F.struct("block", "size", "rows"))).alias("blocks")).collect()
    # UTF-8 sorts by code point; null comes last.
    held.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in held]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(held))],
                             mix_size * sum(sizes))
    plans, cut = [], []
    for number, (row, size, target) in enumerate(zip(held, sizes, targets)):
        passes = min(int(target // size), int(MAX_REPEATS)) if size else 0
        left, last_block, open_to = target - passes * size, -1, -1
        if left > 0:
            sums = np.zeros((2, BLOCKS))
            for b in row["blocks"]:
                sums[:, b["block"]] = b["size"], b["rows"]
            before = np.cumsum(sums, axis=1)
            last_block = int(np.searchsorted(before[0], left, side="right"))
            settled = before[1][last_block] - sums[1][last_block] + SETTLED_ROWS
            open_to = min(max(last_block, int(np.searchsorted(before[1], settled))), BLOCKS - 1)
            cut.append((row["source"], last_block, open_to, number,
                        left - float(sums[0][:last_block].sum())))
        plans.append((row["source"], size, target, passes,
                      last_block, open_to))
    quotas = np.array([passes * BLOCKS + open_to + 1 for *_, passes, _, open_to in plans],
                      dtype=np.int64)
    ends = np.cumsum(split_blocks(quotas, shards, seed), axis=0)
    filled = {}
    if cut:
        open_blocks = spark.createDataFrame(
            cut, "source string, first int, last int, source_no int, open_size double")
        at_end = F.expr("r.source <=> o.source AND r.block BETWEEN o.first AND o.last")
        filled = {r["source_no"]: r for r in rows.select("source", "block", "key", "size").alias("r")
                  .join(open_blocks.alias("o"), at_end)
                  .select("source_no", "open_size", "key", "size").groupBy("source_no")
                  .applyInPandas(_fill, "source_no int, last_key long, extra_keys array<long>")
                  .collect()}
    return spark.createDataFrame(
        [(*plan, filled[i]["last_key"] if i in filled else None,
          filled[i]["extra_keys"] if i in filled else [], ends[:, i].tolist())
         for i, plan in enumerate(plans)], PLAN_SCHEMA)


def _shard_of(position: Column) -> Column:
    """The shard whose share of the source's permuted blocks holds this position."""
    return F.size(F.filter("shard_ends", lambda end: end <= position))


def assign_copies(docs: DataFrame, text: str = "text", source: str = "source",
                  shards: int = SHARDS, mix_size: float = MIX_SIZE,
                  weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """For every row, the shards its copies go to: (row, size, source_size, target, key, shards).

    ``row`` holds the input's columns.  A document is used whole, as many times
    as the array has entries: never more than twice.  Null texts count as empty,
    a null source as a source of its own.  The same rows give the same mix.
    """
    rows = _dealt(docs, text, source, seed)
    plan = plan_mix(rows, shards, mix_size, weights, seed)
    # The order in which blocks are used: multiplying by an odd number permutes 0 .. BLOCKS - 1.
    permuted = F.pmod(F.col("block").cast("long") * 1597 + seed, F.lit(BLOCKS))
    once_more = ((F.col("block") < F.col("last_block"))
                 | (F.col("block").between(F.col("last_block"), F.col("open_to"))
                    & (F.coalesce(F.col("key") <= F.col("last_key"), F.lit(False))
                       | F.array_contains("extra_keys", F.col("key")))))
    passes = F.filter(F.array(
        F.when(F.col("passes") >= 1, permuted), F.when(F.col("passes") >= 2, BLOCKS + permuted),
        F.when(once_more, F.col("passes").cast("long") * BLOCKS + F.col("block"))),
        lambda position: position.isNotNull())
    return (rows.alias("d").join(F.broadcast(plan.alias("p")), F.expr("d.source <=> p.source"))
            .select("row", "size", "source_size", "target", "key",
                    F.transform(passes, _shard_of).alias("shards")))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", mix_size: float = MIX_SIZE,
                shard_chars: int = SHARD_CHARS, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated as planned, each shard shuffled.

    There are as many shards as keep each near ``shard_chars`` characters, and each is a
    partition of its own: writing the result gives one shuffled file per shard.
    """
    n_chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    shards = max(SHARDS, math.ceil(mix_size * n_chars / shard_chars))
    shard, order = (fresh_name(docs.columns, stem) for stem in ("mix_shard", "mix_order"))
    copies = (assign_copies(docs, text, source, shards, mix_size, **options)
              .select("row", "key", F.posexplode("shards").alias("copy", "shard")))
    return (copies.select("row.*", F.col("shard").alias(shard),
                          F.xxhash64("key", "copy").alias(order))
            .repartitionById(shards, F.col(shard)).sortWithinPartitions(order).drop(shard, order))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    copies = assign_copies(read_table(spark, tables_dir, "documents"))
    return copies.select("row.doc_id", "size", "source_size", "target",
                         (F.col("size") * F.size("shards")).alias("taken"), "shards")
