"""Similar-artist graph questions: degrees, groups, influence and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.operators.graph import connected_components, influence_scores
from songlytics.operators.ranking import top_k_per_group
from songlytics.operators.skew import MIN_ROWS, spread_join
from songlytics.session import materialize
from songlytics.sources.terms import ARTIST_TERMS_SQL, SIMILAR_ARTISTS_SQL


def similar_pairs(similar: DataFrame) -> DataFrame:
    """Distinct directed pairs with two non-empty, different ids."""
    return (similar.where((F.col("artist_id") != "") & (F.col("similar_artist_id") != "")
                          & (F.col("artist_id") != F.col("similar_artist_id")))
            .select("artist_id", "similar_artist_id").distinct())


def similar_artist_degrees(similar: DataFrame) -> DataFrame:
    """Per artist: distinct ids it lists as similar (out) and ids listing it (in)."""
    pairs = similar_pairs(similar)
    out_degree = pairs.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_out"))
    in_degree = (pairs.groupBy(F.col("similar_artist_id").alias("artist_id"))
                 .agg(F.count(F.lit(1)).alias("n_in")))
    return (out_degree.join(in_degree, "artist_id", "full_outer")
            .select("artist_id", F.coalesce("n_out", F.lit(0)).cast("long").alias("n_out"),
                    F.coalesce("n_in", F.lit(0)).cast("long").alias("n_in")))


def similar_artist_groups(similar: DataFrame) -> DataFrame:
    """Connected components of the undirected similar-artist graph.

    ``group_id`` is the smallest id of the component, ``group_size`` its ids.
    """
    components = connected_components(similar_pairs(similar), "artist_id", "similar_artist_id")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (components.join(sizes, "component")
            .select(F.col("node").alias("artist_id"), F.col("component").alias("group_id"),
                    F.col("group_size").cast("long").alias("group_size")))


def similar_artist_genre_overlap(similar: DataFrame, terms: DataFrame) -> DataFrame:
    """Per distinct similar-artist pair: distinct genre terms of each side and shared ones.

    Pairs are those of ``similar_pairs``.  Terms are reduced to distinct
    (artist, term) rows first; the pair side is joined to the first artist's
    terms and then matched on (second artist, term), so a pair emits at most
    one row per term of its first artist, never pairs of terms.
    """
    pairs = similar_pairs(similar)
    tags = terms.select("artist_id", "term").distinct()
    n_terms = tags.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
    first_tags = pairs.join(tags, "artist_id")
    shared = (first_tags.join(tags.select(F.col("artist_id").alias("similar_artist_id"), "term"),
                              ["similar_artist_id", "term"], "left_semi")
              .groupBy("artist_id", "similar_artist_id")
              .agg(F.count(F.lit(1)).alias("n_shared_terms")))
    left_terms = n_terms.select("artist_id", F.col("n").alias("n_terms"))
    right_terms = n_terms.select(F.col("artist_id").alias("similar_artist_id"),
                                 F.col("n").alias("n_similar_terms"))
    return (pairs.join(left_terms, "artist_id", "left")
            .join(right_terms, "similar_artist_id", "left")
            .join(shared, ["artist_id", "similar_artist_id"], "left")
            .select("artist_id", "similar_artist_id",
                    F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
                    F.coalesce("n_similar_terms", F.lit(0)).cast("long").alias("n_similar_terms"),
                    F.coalesce("n_shared_terms", F.lit(0)).cast("long").alias("n_shared_terms")))


def similar_artist_influence(similar: DataFrame) -> DataFrame:
    """Score of every paired id: being listed by influential artists counts for more."""
    scores = influence_scores(similar_pairs(similar), "artist_id", "similar_artist_id")
    return scores.select(F.col("node").alias("artist_id"), "score")


def similar_artist_suggestions(similar: DataFrame, k: int = 5, min_rows: int = MIN_ROWS) -> DataFrame:
    """For each artist, the ``k`` ids most often listed by the artists it lists, without its own list.

    An artist that very many list would have all paths through it in one task; its
    rows are split (``min_rows`` is the least number of rows for that).
    """
    pairs = materialize(similar_pairs(similar), "similar-pairs")
    listed = pairs.select("artist_id", F.col("similar_artist_id").alias("via"))
    further = pairs.select(F.col("artist_id").alias("via"), F.col("similar_artist_id").alias("suggested_artist_id"))
    candidates = (spread_join(listed, further, "via", min_rows).where("artist_id != suggested_artist_id")
                  .groupBy("artist_id", "suggested_artist_id").agg(F.count(F.lit(1)).alias("n_via")))
    known = pairs.withColumnRenamed("similar_artist_id", "suggested_artist_id")
    unknown = candidates.join(known, ["artist_id", "suggested_artist_id"], "left_anti")
    ranked = top_k_per_group(unknown, ["artist_id"], [F.desc("n_via"), "suggested_artist_id"], k)
    return ranked.select("artist_id", F.col("rank").cast("int").alias("rank"), "suggested_artist_id", "n_via")


_PAIR_VIEWS = (f"similar_rows AS ({SIMILAR_ARTISTS_SQL}), pairs AS (SELECT DISTINCT artist_id, "
          "similar_artist_id FROM similar_rows WHERE artist_id <> '' AND similar_artist_id <> '' "
          "AND artist_id <> similar_artist_id) ")

SIMILAR_ARTIST_DEGREES_SQL = "WITH " + _PAIR_VIEWS + (
    "SELECT artist_id, coalesce(o.n_out, 0) AS n_out, coalesce(i.n_in, 0) AS n_in FROM "
    "(SELECT artist_id, count(*) AS n_out FROM pairs GROUP BY 1) o FULL OUTER JOIN "
    "(SELECT similar_artist_id AS artist_id, count(*) AS n_in FROM pairs GROUP BY 1) i "
    "USING (artist_id)")
# Recursive reachability: every id's component is the set of ids it reaches.
SIMILAR_ARTIST_GROUPS_SQL = "WITH RECURSIVE " + _PAIR_VIEWS + (
    ", edges AS (SELECT artist_id AS a, similar_artist_id AS b FROM pairs UNION "
    "SELECT similar_artist_id, artist_id FROM pairs), "
    "reach AS (SELECT a AS node, a AS other FROM edges UNION "
    "SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other) "
    "SELECT node AS artist_id, min(other) AS group_id, count(DISTINCT other) AS group_size "
    "FROM reach GROUP BY 1")
SIMILAR_ARTIST_GENRE_OVERLAP_SQL = (
    "WITH " + _PAIR_VIEWS + ", terms AS (" + ARTIST_TERMS_SQL + "), "
    "tags AS (SELECT DISTINCT artist_id, term FROM terms) "
    "SELECT p.artist_id, p.similar_artist_id, "
    "(SELECT count(*) FROM tags t WHERE t.artist_id = p.artist_id) AS n_terms, "
    "(SELECT count(*) FROM tags t WHERE t.artist_id = p.similar_artist_id) AS n_similar_terms, "
    "(SELECT count(*) FROM tags a JOIN tags b USING (term) WHERE a.artist_id = p.artist_id "
    "AND b.artist_id = p.similar_artist_id) AS n_shared_terms FROM pairs p")
SIMILAR_ARTIST_SUGGESTIONS_SQL = "WITH " + _PAIR_VIEWS + (
    "SELECT artist_id, CAST(rank AS INTEGER) AS rank, suggested_artist_id, n_via FROM ("
    "SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n_via DESC, suggested_artist_id) AS rank FROM ("
    "SELECT a.artist_id, b.similar_artist_id AS suggested_artist_id, count(*) AS n_via "
    "FROM pairs a JOIN pairs b ON b.artist_id = a.similar_artist_id "
    "WHERE a.artist_id <> b.similar_artist_id AND NOT EXISTS (SELECT 1 FROM pairs p WHERE "
    "p.artist_id = a.artist_id AND p.similar_artist_id = b.similar_artist_id) GROUP BY 1, 2)) WHERE rank <= 5")
