"""Single-pass approximate aggregates with known error bounds.

Each estimate is a mergeable sketch built by Spark's built-in aggregates, so
partial sketches are combined map-side and the result does not depend on how
the input is split: HyperLogLog sketches for distinct counts, a frequent-items
sketch for heavy hitters and Greenwald-Khanna summaries for quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log2 of the HyperLogLog sketch's register count: 2^16 registers give a
# relative standard error of about 0.4%, so 3% is over seven standard errors.
# The sketch is one binary buffer (64 KB at most), merged map-side.
DISTINCT_LG_K = 16

# Items a frequent-items sketch tracks; its count error is at most
# 3.5 / (tracked items rounded up to a power of two) of the total weight.
TRACKED_ITEMS = 16384

# Quantile summary accuracy; the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(value: Column, lg_k: int = DISTINCT_LG_K) -> Column:
    """Approximate distinct count of non-null string or integer values (0 for none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)), F.lit(0))


def approx_heavy_hitters(df: DataFrame, item: str, k: int,
                         tracked: int = TRACKED_ITEMS) -> DataFrame:
    """(item, n): the k most frequent values of a string column with estimated counts.

    At least four times ``k`` items are tracked.  Spark tracks a million at most,
    so ``k`` can't be larger than that.
    """
    tracked = min(max(tracked, 4 * k), 1_000_000)
    sketch = df.agg(F.expr(f"approx_top_k(`{item}`, {int(k)}, {int(tracked)})").alias("top"))
    return (sketch.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias(item), F.col("t.count").cast("long").alias("n")))


def approx_quantiles(df: DataFrame, fields: Sequence[str], probabilities: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(field, p, value) estimates for every field and probability.

    Every value is one of the field's values; its rank is within n/accuracy
    of p * n.
    """
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    summaries = df.agg(*[F.percentile_approx(f, ps, accuracy).alias(f) for f in fields])
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"),
                 F.zip_with(ps, F.col(f), lambda p, v: F.struct(p.alias("p"), v.alias("value")))
                 .alias("points"))
        for f in fields])
    return (summaries.select(F.explode(rows).alias("r"))
            .select("r.field", F.explode("r.points").alias("pt"))
            .select("field", F.col("pt.p").alias("p"), F.col("pt.value").alias("value")))
