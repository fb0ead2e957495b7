"""Joins whose frequent keys are split among tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most keys that are split, and so most rows that are sent to every task to say so.
SPLIT_KEYS = 1000
#: A key with fewer rows is never split.
MIN_ROWS = 10_000


def spread_join(left: DataFrame, right: DataFrame, key: str, min_rows: int = MIN_ROWS) -> DataFrame:
    """``left.join(right, key)`` where no task gets a frequent key of ``left`` as a whole.

    A key with more than a thousandth of the rows of ``left`` has them dealt into
    parts; its rows in ``right`` are repeated for every part.  Fewer than a thousand
    keys can be that frequent.  ``left`` is read twice, so pass a stored table.
    """
    limit = max(min_rows, left.count() // SPLIT_KEYS)
    frequent = F.broadcast(left.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > limit)
                           .select(key, F.ceil(F.col("_rows") / limit).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = left.join(frequent, key, "left").withColumn("_part", F.pmod(F.xxhash64(*left.columns), parts).cast("int"))
    repeated = right.join(frequent, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts").join(repeated.drop("_parts"), [key, "_part"]).drop("_part")
