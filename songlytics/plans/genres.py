"""Genre questions: songs joined to the artists' genre terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.operators import joins
from songlytics.operators.aggregates import count_by
from songlytics.operators.ranking import top_k, top_k_per_group
from songlytics.operators.skew import MIN_ROWS, spread_join
from songlytics.plans.similar import similar_pairs
from songlytics.session import materialize
from songlytics.sources.songs import SONG_ROWS_SQL
from songlytics.sources.terms import ARTIST_TERMS_SQL, SIMILAR_ARTISTS_SQL


def genre_hotness(songs: DataFrame, terms: DataFrame) -> DataFrame:
    """Per term: mean artist hotness over (song row, term row) pairs and the pair count."""
    return joins.genre_hotness(songs, terms)


def hottest_genres(songs: DataFrame, terms: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` terms with the highest mean artist hotness."""
    ranked = genre_hotness(songs, terms).select("term", "avg_hotness")
    return top_k(ranked, [F.col("avg_hotness").desc(), "term"], k)


def genre_artist_counts(terms: DataFrame) -> DataFrame:
    """Per term: distinct artist ids carrying it and its number of term rows."""
    return terms.groupBy("term").agg(F.count_distinct("artist_id").alias("n_artists"),
                                     F.count(F.lit(1)).alias("n_rows"))


def term_case_variants(terms: DataFrame) -> DataFrame:
    """Genre terms that differ only by letter case or surrounding spaces.

    Terms compare exactly everywhere else, so 'Rock', ' rock' and 'rock' are
    three genres; this lists every such family under its normalized form
    (trimmed of spaces, lower-cased) with its spellings, their term rows and
    the distinct artists carrying any of them.
    """
    normalized = F.lower(F.trim(F.col("term")))
    spellings = (terms.withColumn("normalized", normalized)
                 .groupBy("normalized", "term").agg(F.count(F.lit(1)).alias("n")))
    families = (spellings.groupBy("normalized")
                .agg(F.count(F.lit(1)).alias("n_spellings"),
                     F.sort_array(F.collect_list("term")).alias("spellings"),
                     F.sum("n").alias("n_rows"))
                .where(F.col("n_spellings") >= 2))
    artists = (terms.withColumn("normalized", normalized)
               .groupBy("normalized").agg(F.count_distinct("artist_id").alias("n_artists")))
    return families.join(artists, "normalized").select(
        "normalized", "n_spellings", "spellings", "n_rows", "n_artists")


def top_songs_per_genre(songs: DataFrame, terms: DataFrame, k: int = 3) -> DataFrame:
    """For every term, the ``k`` hottest distinct songs of the artists carrying it.

    A term's top songs are among the top ``k`` songs of each of its artists,
    so each artist is first cut to its own top ``k`` (the group limit runs
    inside every task before the shuffle, which keeps the most prolific
    artist from landing in one task), and only those candidates meet the
    terms.
    """
    order = [F.col("song_hotness").desc(), "title", "song_id"]
    artist_songs = songs.select("artist_id", "title", "song_id", "song_hotness").distinct()
    per_artist = top_k_per_group(artist_songs, ["artist_id"], order, k, "_artist_rank")
    carriers = terms.select("artist_id", "term").distinct()
    candidates = (per_artist.join(carriers, "artist_id")
                  .select("term", "title", "song_id", "song_hotness").distinct())
    ranked = top_k_per_group(candidates, ["term"], order, k, "rank")
    return ranked.select("term", F.col("rank").cast("int").alias("rank"), "title", "song_id",
                         "song_hotness")


def artists_without_terms(songs: DataFrame, terms: DataFrame) -> DataFrame:
    """Non-empty artist ids with songs but no term row, with their song rows.

    Both sides are reduced to one row per artist before the anti-join, so an
    artist with a large share of the rows is collapsed map-side.
    """
    counts = count_by(songs.where(F.col("artist_id") != ""), "artist_id", alias="n_rows")
    return counts.join(terms.select("artist_id").distinct(), "artist_id", "left_anti")


def terms_without_songs(songs: DataFrame, terms: DataFrame) -> DataFrame:
    """Artist ids (``''`` included) with term rows but no song row.

    Both sides are reduced to one row per artist before the anti-join.
    """
    n_terms = terms.groupBy("artist_id").agg(F.count_distinct("term").alias("n_terms"))
    return n_terms.join(songs.select("artist_id").distinct(), "artist_id", "left_anti")


def artist_genre_profile(songs: DataFrame, terms: DataFrame) -> DataFrame:
    """Per artist id of either table: its song rows and its terms, the most repeated first.

    Both sides are reduced to one row per artist, or per artist and term, before
    they meet.
    """
    tags = joins.term_multiplicity(terms).groupBy("artist_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("n_term_rows")).alias("order"), "term"))).alias("tags"))
    profile = count_by(songs, "artist_id", alias="n").join(tags, "artist_id", "full_outer")
    ranked = F.transform("tags", lambda tag: F.struct(tag["term"].alias("term"), (-tag["order"]).alias("n_rows")))
    none = F.array().cast("array<struct<term: string, n_rows: bigint>>")
    return profile.select("artist_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_song_rows"),
                          F.coalesce(ranked, none).alias("terms"))


def related_genres(terms: DataFrame, k: int = 5, min_rows: int = MIN_ROWS) -> DataFrame:
    """For every term, the ``k`` terms most alike in who carries them.

    ``overlap`` is the share of artists with either term that have both.  Terms with
    exactly the same artists form a family and are compared as one, so an artist with
    a great many terms of its own adds one member to compare, not a pair for every
    two of them.  A term's list comes from its family's ``k + 1`` nearest families, its
    own included, and from their ``k + 1`` first terms: one more than needed, as the
    term itself may be among them.
    """
    tags = materialize(terms.where("artist_id != ''").select("artist_id", "term").distinct(), "genre-tags")
    # Two 64-bit hashes of the set of artists, whatever their order.
    carriers = [F.bit_xor(F.xxhash64(F.lit(seed), "artist_id")).alias(f"carriers_{seed}") for seed in (1, 2)]
    by_term = tags.groupBy("term").agg(F.count(F.lit(1)).alias("n"), *carriers)
    same = ["n", "carriers_1", "carriers_2"]
    members = materialize(by_term.join(by_term.groupBy(*same).agg(F.min("term").alias("family")), same)
                          .select("term", "family", "n"), "genre-families")

    held = materialize(tags.join(members.where("term = family"), "term").select("artist_id", "family", "n"),
                       "genre-holders")
    others = held.select("artist_id", F.col("family").alias("other"), F.col("n").alias("other_n"))
    shared = (spread_join(held, others, "artist_id", min_rows).where("family < other")
              .groupBy("family", "other").agg(F.count(F.lit(1)).alias("n_shared"),
                                              (F.first("n") + F.first("other_n")).alias("n_both")))
    links = shared.selectExpr("inline(array(struct(family, other), struct(other AS family, family AS other)))",
                              "n_shared", "n_shared / (n_both - n_shared) AS overlap")
    within = (members.groupBy("family").agg(F.first("n").alias("n_shared"), F.count(F.lit(1)).alias("size"))
              .where("size > 1").selectExpr("family", "family AS other", "n_shared", "1D AS overlap"))
    nearest = top_k_per_group(links.unionByName(within), ["family"], [F.desc("overlap"), "other"], k + 1)
    first = top_k_per_group(members, ["family"], ["term"], k + 1).select(
        F.col("family").alias("other"), F.col("term").alias("related_term"))
    candidates = top_k_per_group(nearest.drop("rank").join(first, "other"), ["family"],
                                 [F.desc("overlap"), "related_term"], k + 1)
    lists = candidates.groupBy("family").agg(F.sort_array(F.collect_list(
        F.struct("rank", "related_term", "n_shared", "overlap"))).alias("related"))
    return (members.join(lists, "family")
            .selectExpr("term", f"posexplode(slice(filter(related, r -> r.related_term != term), 1, {int(k)}))")
            .selectExpr("term", "pos + 1 AS rank", "col.related_term", "col.n_shared", "col.overlap"))


def missing_artist_terms(songs: DataFrame, terms: DataFrame, similar: DataFrame, k: int = 5,
                         min_rows: int = MIN_ROWS) -> DataFrame:
    """For artists with songs but no term, the ``k`` terms that most of the artists they list carry.

    Only the lists of such artists meet the terms; an artist that very many of them
    list has its rows split (``min_rows`` is the least number of rows for that).
    """
    untagged = artists_without_terms(songs, terms).select("artist_id")
    listed = materialize(similar_pairs(similar).join(untagged, "artist_id", "left_semi")
                         .withColumnRenamed("similar_artist_id", "via"), "untagged-lists")
    tags = terms.select(F.col("artist_id").alias("via"), "term").distinct()
    votes = (spread_join(listed, tags, "via", min_rows)
             .groupBy("artist_id", "term").agg(F.count(F.lit(1)).alias("n_via")))
    ranked = top_k_per_group(votes, ["artist_id"], [F.desc("n_via"), "term"], k)
    return ranked.select("artist_id", F.col("rank").cast("int").alias("rank"), "term", "n_via")


_BOTH = f"WITH songs AS ({SONG_ROWS_SQL}), terms AS ({ARTIST_TERMS_SQL}) "

GENRE_HOTNESS_SQL = _BOTH + (
    "SELECT term, avg(CAST(artist_hotness AS DOUBLE)) AS avg_hotness, count(*) AS n_pairs "
    "FROM songs JOIN terms USING (artist_id) GROUP BY 1")
HOTTEST_GENRES_SQL = _BOTH + (
    "SELECT term, avg(CAST(artist_hotness AS DOUBLE)) AS avg_hotness "
    "FROM songs JOIN terms USING (artist_id) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5")
GENRE_ARTIST_COUNTS_SQL = f"WITH terms AS ({ARTIST_TERMS_SQL}) " + (
    "SELECT term, count(DISTINCT artist_id) AS n_artists, count(*) AS n_rows FROM terms GROUP BY 1")
TOP_SONGS_PER_GENRE_SQL = _BOTH + (
    "SELECT term, CAST(rank AS INTEGER) AS rank, title, song_id, song_hotness FROM ("
    "SELECT term, title, song_id, song_hotness, row_number() OVER (PARTITION BY term "
    "ORDER BY song_hotness DESC, title, song_id) AS rank FROM (SELECT DISTINCT t.term, "
    "s.title, s.song_id, s.song_hotness FROM songs s JOIN terms t USING (artist_id))) "
    "WHERE rank <= 3")
ARTISTS_WITHOUT_TERMS_SQL = _BOTH + (
    "SELECT artist_id, count(*) AS n_rows FROM songs WHERE artist_id <> '' "
    "AND artist_id NOT IN (SELECT artist_id FROM terms) GROUP BY 1")
TERMS_WITHOUT_SONGS_SQL = _BOTH + (
    "SELECT artist_id, count(DISTINCT term) AS n_terms FROM terms "
    "WHERE artist_id NOT IN (SELECT artist_id FROM songs) GROUP BY 1")
TERM_CASE_VARIANTS_SQL = f"WITH terms AS ({ARTIST_TERMS_SQL}) " + (
    "SELECT lower(trim(term, ' ')) AS normalized, count(DISTINCT term) AS n_spellings, "
    "list_sort(list(DISTINCT term)) AS spellings, count(*) AS n_rows, "
    "count(DISTINCT artist_id) AS n_artists FROM terms GROUP BY 1 "
    "HAVING count(DISTINCT term) >= 2")
ARTIST_GENRE_PROFILE_SQL = _BOTH + (
    ", n_songs AS (SELECT artist_id, count(*) AS n FROM songs GROUP BY 1), tags AS ("
    "SELECT artist_id, list({'term': term, 'n_rows': n} ORDER BY n DESC, term) AS terms FROM ("
    "SELECT artist_id, term, count(*) AS n FROM terms GROUP BY 1, 2) GROUP BY 1) "
    "SELECT artist_id, coalesce(n, 0) AS n_song_rows, coalesce(terms, []) AS terms "
    "FROM n_songs FULL OUTER JOIN tags USING (artist_id)")
RELATED_GENRES_SQL = _BOTH + (
    ", tags AS (SELECT DISTINCT artist_id, term FROM terms WHERE artist_id <> ''), "
    "sizes AS (SELECT term, count(*) AS n FROM tags GROUP BY 1), "
    "shared AS (SELECT a.term, b.term AS related_term, count(*) AS n_shared FROM tags a JOIN tags b "
    "USING (artist_id) WHERE a.term <> b.term GROUP BY 1, 2), "
    "compared AS (SELECT s.*, n_shared / (x.n + y.n - n_shared) AS overlap FROM shared s "
    "JOIN sizes x ON x.term = s.term JOIN sizes y ON y.term = s.related_term) "
    "SELECT term, CAST(rank AS INTEGER) AS rank, related_term, n_shared, overlap FROM (SELECT *, row_number() "
    "OVER (PARTITION BY term ORDER BY overlap DESC, related_term) AS rank FROM compared) WHERE rank <= 5")
MISSING_ARTIST_TERMS_SQL = _BOTH + (
    f", similar_rows AS ({SIMILAR_ARTISTS_SQL}), "
    "untagged AS (SELECT DISTINCT artist_id FROM songs WHERE artist_id <> '' "
    "AND artist_id NOT IN (SELECT artist_id FROM terms)), "
    "votes AS (SELECT artist_id, t.term, count(DISTINCT similar_artist_id) AS n_via FROM untagged "
    "JOIN similar_rows USING (artist_id) JOIN terms t ON t.artist_id = similar_artist_id "
    "WHERE similar_artist_id <> '' GROUP BY 1, 2) "
    "SELECT artist_id, CAST(rank AS INTEGER) AS rank, term, n_via FROM (SELECT *, row_number() "
    "OVER (PARTITION BY artist_id ORDER BY n_via DESC, term) AS rank FROM votes) WHERE rank <= 5")
