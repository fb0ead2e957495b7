"""Graph operators with DataFrame joins: connected components and influence scores.

For connected components, the alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) rewires edges toward the
smallest node id of each component and converges in O(log^2 n) rounds.  Each
round is a few hash aggregates and equi-joins against a one-row-per-node
table, so a node with a huge degree never has to fit in one task: its edges
are joined against a single small row, split by adaptive skew handling.  The node
table grows with the graph, so it is joined by sorting and never passes through the
driver, as a broadcast does.  The edge set is checkpointed to the
session's shared checkpoint folder every round so lineage stays short and a
lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.session import checkpoint_root, materialize

#: Share of a node's influence that it passes on.
DAMPING = 0.85
#: Rounds that are planned and run as one job.
ROUNDS_AT_ONCE = 5
#: Largest relative change of a score in the last job.  What later rounds would still add is at
#: most some 40 times that, for up to a billion nodes, so scores are right to 0.1%.
SETTLED = 2.5e-5


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges as (hi, lo) with hi > lo; self loops dropped."""
    return (edges.select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo"))
            .where(F.col("hi") != F.col("lo"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("m"))
    smallest = smallest.select("node", F.least("node", "m").alias("m"))
    larger = both.where(F.col("other") > F.col("node"))
    rewired = larger.join(smallest.hint("merge"), "node").select(
        F.col("other").alias("hi"), F.col("m").alias("lo"))
    return _oriented(rewired)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    rewired = edges.join(smallest.hint("merge"), "hi").select(
        F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = smallest.select("hi", F.col("m").alias("lo"))
    return _oriented(rewired.unionByName(centre))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points a leaf at its component's smallest node.

    That holds when every high end has exactly one edge and no low end is
    also a high end; both conditions are checked by one job that stops at
    the first violation.
    """
    highs = edges.groupBy("hi").agg(F.count(F.lit(1)).alias("degree"))
    branching = highs.where(F.col("degree") > 1).select("hi")
    chained = (edges.select(F.col("lo").alias("hi"))
               .join(highs.select("hi").hint("merge"), "hi", "left_semi"))
    return branching.unionByName(chained).limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """(node, component) for every node of an edge list; component = min node id.

    ``edges`` holds undirected edges between non-null ids; repeats, both
    directions and self loops are allowed.  Nodes that only have self loops
    do not appear.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    current = _oriented(edges.select(F.col(src).alias("hi"), F.col(dst).alias("lo")))
    current = current.checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError("connected components did not converge")
    leaves = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return leaves.unionByName(roots)


def influence_scores(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = DAMPING,
                     settled: float = SETTLED, max_rounds: int = 500) -> DataFrame:
    """(node, score): how much a node is pointed at by nodes that are themselves pointed at.

    ``edges`` holds distinct directed edges between different nodes.  A node shares
    its score equally among the nodes it points at; one that points at none shares
    it among all.  Scores sum to 1.  What all nodes get alike only changes the scale,
    so it is left out until the end.  Each round is one join of the edges to a row
    per node and one aggregation, combined map-side, so a node that very many point
    at costs one row per task.  Rounds go on until no score changes noticeably.
    """
    edges = materialize(edges.select(F.col(src).alias("node"), F.col(dst).alias("target")), "influence-edges")
    nodes = (edges.select("node", F.lit(1).alias("out")).unionByName(
        edges.select(F.col("target").alias("node"), F.lit(0).alias("out")))
        .groupBy("node").agg(F.sum("out").alias("n_out"), F.lit(1.0).alias("score")))
    scores = materialize(nodes, "influence-nodes")
    passes_on = F.coalesce(F.sum(F.when(F.col("n_out") > 0, F.col("score"))), F.lit(0.0))
    n, passed = scores.agg(F.count(F.lit(1)), passes_on).first()
    total, change = float(n), 1.0
    for _ in range(0, max_rounds, ROUNDS_AT_ONCE):
        if not n or change <= settled:
            return scores.select("node", (F.col("score") / F.lit(total or 1.0)).alias("score"))
        # In this scale, a round leaves the sum of all scores as it is.
        scale = n / (total - damping * passed)
        everyone = scores.select("node", F.lit(0.0).alias("share"), "n_out",
                                 (F.col("score") * F.lit(scale)).alias("before"))
        current = everyone.select("node", "n_out", F.col("before").alias("score"))
        for _ in range(ROUNDS_AT_ONCE):
            shares = edges.join(current.where("n_out > 0"), "node").select(
                F.col("target").alias("node"), (F.col("score") / F.col("n_out")).alias("share"),
                F.lit(0).cast("long").alias("n_out"), F.lit(0.0).alias("before"))
            current = shares.unionByName(everyone).groupBy("node").agg(
                F.max("n_out").alias("n_out"), F.max("before").alias("before"),
                (1.0 + F.lit(damping) * F.sum("share")).alias("score"))
        scores = materialize(current, "influence-scores")
        total, passed, change = scores.agg(
            F.sum("score"), passes_on, F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()
    raise RuntimeError("influence scores did not settle")
