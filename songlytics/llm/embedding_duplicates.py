"""Near-duplicate embeddings through iterative quantisation.

A rotation is learnt that turns vectors into balanced binary codes: principal
directions first, then alternately the nearest codes and the rotation that fits
them best.  Vectors that point the same way get codes that differ in few bits.
Codes are cut into substrings; each vector is stored under its substrings and
looked up under those and all that differ in one bit, so vectors meet whose codes
differ in at most one bit somewhere.  Pairs with close codes are then ranked by the
cosine of the original vectors.

Equal vectors with the same label are merged first, so thousands of copies cost no
more than one vector.  All tables grow with the vectors, so they are joined by sorting;
a broadcast would bring them to the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlytics.llm.tables import read_table
from songlytics.operators.graph import connected_components
from songlytics.session import materialize

MIN_COSINE = 0.98
#: Vectors that the rotation is learnt from, at most; every vector is indexed.
MAX_TRAINING_VECTORS = 20_000
CODE_BITS = 64
SUBSTRINGS = 4
#: Codes further apart than this are not ranked; vectors with a cosine of 0.98
#: differ in about four of 64 bits, unrelated ones in about 32.
MAX_CODE_DISTANCE = 20
ITERATIONS = 50
SEED = 7


def learn_rotation(vectors: np.ndarray, bits: int = CODE_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection of unit vectors such that the signs of the result are good codes.

    Vectors with fewer dimensions than ``bits`` get several rotations side by side.
    """
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    directions = directions[:, ::-1][:, :bits]
    reduced = centred @ directions
    projections: list[np.ndarray] = []
    while sum(p.shape[1] for p in projections) < bits:
        rng = np.random.default_rng([SEED, len(projections)])
        rotation, _ = np.linalg.qr(rng.normal(size=(reduced.shape[1],) * 2))
        for _ in range(ITERATIONS):
            codes = np.where(reduced @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(codes.T @ reduced)
            rotation = (left @ right).T
        projections.append(directions @ rotation)
    return mean, np.hstack(projections)[:, :bits]


def unit_vectors(embeddings: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    vectors = np.stack(embeddings.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def binary_codes(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Codes of unit vectors, as signed 64-bit integers."""
    bits = (vectors - mean) @ projection >= 0
    return np.packbits(bits, axis=1, bitorder="little").view("<i8")[:, 0]


def _codes_of(points: DataFrame) -> DataFrame:
    """Add every vector's code, from a rotation learnt on a bounded sample."""
    share = min(1.0, MAX_TRAINING_VECTORS / max(1, points.count()))
    # Arrow brings the vectors to the driver as they are, not as a Python object for every number.
    sample = (points.select("embedding").sample(fraction=share, seed=SEED)
              .limit(MAX_TRAINING_VECTORS).toArrow().to_pandas()["embedding"])
    models = {length: learn_rotation(unit_vectors(group))
              for length, group in sample.groupby(sample.map(len))}

    @F.pandas_udf("long")
    def codes(embeddings: pd.Series) -> pd.Series:
        found = pd.Series(0, index=embeddings.index, dtype="int64")
        for length, group in embeddings.groupby(embeddings.map(len)):
            if length not in models:  # too rare for the sample: any fixed rotation will do
                basis = np.vstack([np.eye(length), -np.eye(length)])
                models[length] = learn_rotation(basis)
            found[group.index] = binary_codes(unit_vectors(group), *models[length])
        return found

    return points.withColumn("code", codes("embedding"))


def close_codes(coded: DataFrame) -> DataFrame:
    """Pairs (a, b) of points of a class whose codes are close, each once, a < b.

    ``coded`` has point, class and code.  A pair meets in every table where its
    substrings differ in one bit at most, and is taken from the first of these.
    """
    width = CODE_BITS // SUBSTRINGS
    part = f"(shiftrightunsigned(code, {width} * table) & {2 ** width - 1})"
    stored = (coded.select("class", "point", "code", F.explode(F.sequence(F.lit(0), F.lit(SUBSTRINGS - 1)))
                           .alias("table")).withColumn("key", F.expr(part)))
    flips = F.array(F.lit(0), *(F.lit(1 << i) for i in range(width))).cast("array<long>")
    sought = stored.select("class", F.col("point").alias("other"), F.col("code").alias("other_code"),
                           "table", F.explode(flips).alias("flip"), F.col("key").alias("exact"))
    sought = sought.withColumn("key", F.expr("exact ^ flip")).drop("exact", "flip")
    earlier = " AND ".join(
        f"(table <= {t} OR bit_count(shiftrightunsigned(code ^ other_code, {width * t}) & {2 ** width - 1}) > 1)"
        for t in range(SUBSTRINGS - 1))
    return (stored.hint("merge").join(sought, ["class", "table", "key"])
            .where(f"point < other AND bit_count(code ^ other_code) <= {MAX_CODE_DISTANCE} AND {earlier}")
            .select(F.col("point").alias("a"), F.col("other").alias("b")))


@F.pandas_udf(T.DoubleType())
def cosine(left: pd.Series, right: pd.Series) -> pd.Series:
    """Cosines of pairs of vectors, in double precision."""
    found = pd.Series(0.0, index=left.index)
    for _, group in left.groupby(left.map(len)):
        found[group.index] = np.einsum("ij,ij->i", unit_vectors(group), unit_vectors(right[group.index]))
    return found


def link_embeddings(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    label: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row.

    Rows are linked if their labels are equal and not null and their vectors have
    a cosine of ``min_cosine`` or more.  Vectors that are null, empty, zero or
    hold a null or a value that isn't finite are linked with nothing, and
    neither are vectors of different lengths.  ``component_id`` is the smallest
    id that links lead to, the row's own included.
    """
    # Adding 0 turns -0.0 into 0.0, so that equal vectors have equal contents.
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                          F.transform(embedding, lambda x: x + F.lit(0).cast("float")).alias("embedding"))
    usable = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    points = materialize(
        rows.where("usable").groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"))
        .withColumn("point", F.monotonically_increasing_id()), "embedding-points")
    coded = materialize(_codes_of(points).select(
        "point", "code", F.struct("label", F.size("embedding").alias("length")).alias("class")),
        "embedding-codes")
    sides = [points.select(F.col("point").alias(x), F.col("embedding").alias(f"{x}_vector"),
                           F.col("copies").alias(f"{x}_copies")) for x in "ab"]
    links = materialize(close_codes(coded).join(sides[0].hint("merge"), "a").join(sides[1].hint("merge"), "b")
                        .where(cosine("a_vector", "b_vector") >= min_cosine)
                        .select("a", "b", "a_copies", "b_copies"), "embedding-links")
    linked = (links.select(F.col("a").alias("point"), F.col("b_copies").alias("n"))
              .unionByName(links.select(F.col("b").alias("point"), F.col("a_copies").alias("n")))
              .groupBy("point").agg(F.sum("n").alias("linked")))
    groups = connected_components(links, "a", "b").select(F.col("node").alias("point"), "component")
    points = (points.join(linked.hint("merge"), "point", "left").join(groups.hint("merge"), "point", "left")
              .withColumn("component", F.coalesce("component", "point")))
    least = points.groupBy("component").agg(F.min("least").alias("component_id"))
    named = points.join(least.hint("merge"), "component").select(
        "label", "embedding", "component_id",
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return (rows.where("usable").join(named.hint("merge"), ["label", "embedding"])
            .select("vec_id", "n_links", "component_id").unionByName(alone))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its links, its group of near-duplicates, and whether a corpus should keep it."""
    linked = link_embeddings(read_table(spark, tables_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
