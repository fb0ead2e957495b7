"""Top-k operators.

``top_k`` is a sort-and-limit that Spark executes as a per-partition top-k
followed by a merge of k rows per partition (``TakeOrderedAndProject``): no
full sort and no shuffle of the input.  The window-based variants rely on
Spark's group-limit pushdown, which trims every partition to its local top k
before the shuffle, so a hot group never sends more than k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Largest k for which Spark trims groups before it shuffles them.
GROUP_LIMIT = 1000
#: Parts that groups are split into for a larger k.
GROUP_PARTS = 256


def _columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, order: Sequence[Column | str], k: int = 5) -> DataFrame:
    """The first ``k`` rows in the given total order (fewer if the input is short).

    ``order`` must be a total order over the output columns so that ties in
    the metric are broken the same way on every run.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    return df.orderBy(*_columns(order)).limit(k)


def top_k_distinct(df: DataFrame, columns: Sequence[str], order: Sequence[Column | str],
                   k: int = 5) -> DataFrame:
    """Top ``k`` distinct tuples of ``columns``; repeated rows count once.

    De-duplication is a hash aggregate with a map-side partial step, so
    copies of a hot tuple collapse inside each task before the shuffle.
    """
    return top_k(df.select(*columns).distinct(), order, k)


def top_k_with_ties(df: DataFrame, metric: Column | str, order: Sequence[Column | str],
                    k: int = 5) -> DataFrame:
    """Every row that fewer than ``k`` rows beat strictly on ``metric`` (descending).

    Ties at the cut are all kept, so the result can exceed ``k`` rows.
    """
    metric_col = F.col(metric) if isinstance(metric, str) else metric
    scored = df.withColumn("_metric", metric_col)
    cut = top_k(scored.select("_metric"), [F.col("_metric").desc()], k).agg(F.min("_metric").alias("_cut"))
    return (scored.join(F.broadcast(cut), F.col("_metric") >= F.col("_cut"))  # cut is a single row
            .drop("_metric", "_cut").orderBy(*_columns(order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                    k: int, rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in the given order, numbered 1..k.

    For a ``k`` too large for Spark's group limit, groups are first split into
    parts by their rows' contents and each part is cut to ``k`` rows, so that a
    hot group is not ranked by one task as a whole.  The result is the same.
    """
    def ranked(rows: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*_columns(order))
        return (rows.withColumn(rank_column, F.row_number().over(window))
                .where(F.col(rank_column) <= k))

    if k > GROUP_LIMIT:
        part = F.pmod(F.xxhash64(*df.columns), F.lit(GROUP_PARTS))
        df = ranked(df.withColumn("_part", part), *group, "_part").drop("_part", rank_column)
    return ranked(df, *group)
