"""Phrases of two and three words that stand together more often than chance explains.

A phrase is cut in two; its score is the share of the first part's occurrences that go
on as the phrase, times that of the second part's, in millionths.  The cut with the
lowest score counts, so a phrase scores high only if none of its words stands as often
elsewhere.

Words and pairs are counted in one pass.  Three-word phrases are far more, and most can't
matter, so they are grown by branch and bound.  A phrase can't score above the count of the
pair that it begins with over that of its first word, nor above that of the pair that it ends
with over that of its last word.  A further pass counts the three-word phrases for which both
are high enough, down to a bound that a few times as many pairs reach by their own score as are
wanted, and all phrases around those pairs.  All phrases above that bound are then known for
certain, and so is what they displace.  Languages where enough of them survive are settled; the
others go on with a lower bound.

What a pair may be part of is sent to the tasks as a bit map of fixed size.  Pairs that share a
bit are counted in vain, which costs time but changes nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlytics.llm.tables import give_back_memory, read_table
from songlytics.operators.ranking import top_k_per_group
from songlytics.session import materialize

TOP = 2000
MIN_COUNT = 10
#: A phrase goes if a longer one around it has at least this share of its count, in percent.
DISPLACED_PERCENT = 50
MILLION = 1_000_000
NO_LANGUAGE = "und"

#: Pairs grown at first, as a multiple of the phrases wanted, and the growth from then on.
FRONTIER_GROWTH = 8
#: Bits of the map that names the pairs to grow.
FRONTIER_BITS = 1 << 25
#: What a pair may be to a three-word phrase that matters: its beginning, its end, or a pair that it may displace.
BEGINS, ENDS, STANDS = range(3)
#: Characters of text that a task counts before it passes the counts on.
CHARS_AT_ONCE = 2_000_000
#: Rows of counts that are passed on together, as Spark keeps memory for the largest batch that it got.
ROWS_AT_ONCE = 10_000

PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
TO_STOPS = bytes.maketrans(PIECE_ENDS.encode(), b"." * len(PIECE_ENDS))
COUNTS = "lang string, phrase string, n long"


def texts_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """A language and some of its texts, again and again until all texts were given."""
    held, chars = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held[lang.as_py()].append(text := text.as_py())
            chars += len(text)
            if chars >= CHARS_AT_ONCE:
                yield from held.items()
                held, chars = defaultdict(list), 0
    yield from held.items()


def words_in_order(texts: list[str]) -> pa.DictionaryArray:
    """All words of the texts, A-Z in small letters, with a full stop at punctuation marks, line ends and text ends.

    The first one is a full stop, so its number is 0.
    """
    text = "\n".join(["", *texts, ""]).encode().lower().translate(TO_STOPS).replace(b".", b" . ").strip()
    return pc.list_flatten(pc.ascii_split_whitespace(pa.array([text], pa.string()))).dictionary_encode()


def words_and_pairs(words: pa.DictionaryArray) -> Iterator[list[np.ndarray]]:
    numbers = words.indices.to_numpy()
    is_word = numbers > 0
    yield [numbers[is_word]]
    is_pair = is_word[:-1] & is_word[1:]
    yield [numbers[:-1][is_pair], numbers[1:][is_pair]]


def grown_phrases(frontier: bytes) -> Callable[[pa.DictionaryArray], Iterator[list[np.ndarray]]]:
    """Finds the three-word phrases that matter by what the frontier's bit map says of their pairs."""
    def find(words: pa.DictionaryArray) -> Iterator[list[np.ndarray]]:
        numbers, bits = words.indices.to_numpy(), np.frombuffer(frontier, np.uint8)
        hashes = np.array([xxhash.xxh64_intdigest(word, 42) for word in words.dictionary.to_numpy(False)], np.uint64)
        pairs = (hashes[numbers[:-1]] ^ hashes[numbers[1:]] >> np.uint64(1)) % np.uint64(FRONTIER_BITS)

        def may(role: int) -> np.ndarray:
            at = pairs ^ np.uint64(role)
            return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        stands, is_word = may(STANDS), numbers > 0
        matters = may(BEGINS)[:-1] & may(ENDS)[1:] | stands[:-1] | stands[1:]
        starts = np.flatnonzero(matters & is_word[:-2] & is_word[1:-1] & is_word[2:])
        yield [numbers[starts], numbers[starts + 1], numbers[starts + 2]]
    return find


def phrase_counts(texts: DataFrame, find: Callable[[pa.DictionaryArray], Iterator[list[np.ndarray]]]) -> DataFrame:
    """(lang, phrase, n): the phrases found in all ``texts``, which have lang and text.

    ``find`` gives phrases of one length at a time, as the numbers of their first words, second words and so on.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, some in texts_by_language(batches):
            words = words_in_order(some)
            for columns in find(words):
                names = [f"word_{i}" for i in range(len(columns))]
                found = (pa.table(columns, names).group_by(names, use_threads=False)
                         .aggregate([([], "count_all")]))
                parts = [words.dictionary.take(found[name].combine_chunks()) for name in names]
                counts = pa.table({"lang": pa.repeat(lang, len(found)),
                                   "phrase": pc.binary_join_element_wise(*parts, " "), "n": found["count_all"]})
                yield from counts.to_batches(ROWS_AT_ONCE)
        give_back_memory()

    return texts.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def first_words(phrase: str, n: int) -> Column:
    return F.substring_index(phrase, " ", n)


def last_words(phrase: str, n: int) -> Column:
    return F.substring_index(phrase, " ", -n)


def score(a: str, left: str, right: str) -> Column:
    """a * a / (left * right) in millionths, rounded down; exact for counts of up to 15 digits."""
    return F.expr(f"CAST(CAST({MILLION} * CAST({a} AS DECIMAL(15)) * CAST({a} AS DECIMAL(15)) AS DECIMAL(38)) "
                  f"div CAST(CAST({left} AS DECIMAL(15)) * CAST({right} AS DECIMAL(15)) AS DECIMAL(38)) AS BIGINT)")


def counted_as(counts: DataFrame, phrase: str, n: str) -> DataFrame:
    return counts.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))


def scored_pairs(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) for every pair."""
    parts = pairs.select("lang", "phrase", F.col("n").alias("a"), first_words("phrase", 1).alias("first"),
                         last_words("phrase", 1).alias("last"))
    return (parts.join(counted_as(words, "first", "l"), ["lang", "first"])
            .join(counted_as(words, "last", "r"), ["lang", "last"])
            .select("lang", "phrase", "a", "l", "r", score("a", "l", "r").alias("score")))


def scored_triples(words: DataFrame, pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) for every three-word phrase, by its lowest-scoring cut."""
    parts = triples.select("lang", "phrase", F.col("n").alias("a"),
                           first_words("phrase", 1).alias("w1"), last_words("phrase", 2).alias("w23"),
                           first_words("phrase", 2).alias("w12"), last_words("phrase", 1).alias("w3"))
    for counts, part in ((words, "w1"), (pairs, "w23"), (pairs, "w12"), (words, "w3")):
        parts = parts.join(counted_as(counts, part, f"n_{part}"), ["lang", part])
    cuts = [F.struct(score("a", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"),
                     F.col(right).alias("r")) for k, left, right in ((1, "n_w1", "n_w23"), (2, "n_w12", "n_w3"))]
    return parts.select("lang", "phrase", "a", F.least(*cuts).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def lowest_bounds(pairs: DataFrame, wanted: int) -> DataFrame:
    """(lang, least): a score that at least ``wanted`` pairs of a language reach; 0 where there are fewer."""
    band = F.floor(F.log2(F.col("score") + 1) * 16)
    reached = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("band")))
    bands = (pairs.groupBy("lang", band.alias("band")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("low"))
             .withColumn("reached", reached))
    enough = F.max(F.when(F.col("reached") >= wanted, F.col("low")))
    return bands.groupBy("lang").agg(F.coalesce(enough, F.lit(0)).alias("least"))


def frontier_bits(pairs: DataFrame) -> bytes:
    """The bit map with a bit for all that each pair may be to phrases that score ``least``, a column of ``pairs``.

    It is never longer than ``FRONTIER_BITS``.
    """
    roles = F.array(F.when(F.expr(f"{MILLION} * a div l >= least"), BEGINS),
                    F.when(F.expr(f"{MILLION} * a div r >= least"), ENDS),
                    F.when(F.expr("score >= least"), STANDS))
    pair = F.xxhash64(first_words("phrase", 1)).bitwiseXOR(
        F.shiftrightunsigned(F.xxhash64(last_words("phrase", 1)), 1))
    pairs = pairs.select(F.pmod(pair, F.lit(FRONTIER_BITS)).alias("pair"),
                         F.explode(F.array_compact(roles)).alias("role"))
    bit = F.col("pair").bitwiseXOR(F.col("role")) + 1
    found = (pairs.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    bits = bytearray(FRONTIER_BITS >> 3)
    for row in found.collect():
        at = (row["part"] - 1) * len(row["bits"])
        bits[at:at + len(row["bits"])] = row["bits"]
    return bytes(bits)


def top_phrases(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, text: str = "text",
                lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of every language.

    a, l and r count the phrase and its two parts, n all words of the language.  Phrases
    found fewer than ``min_count`` times, or mostly inside a longer one, don't count.
    Equal scores are ordered by a, then by the phrase.  A null language is ``und``; null
    and empty texts have no words.  Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = materialize(phrase_counts(texts, words_and_pairs)
                         .withColumn("words", F.when(F.contains("phrase", F.lit(" ")), 2).otherwise(1))
                         .where((F.col("words") == 1) | (F.col("n") >= min_count)), "phrase-counts")
    frequent = counts.where(F.col("n") >= min_count)
    words, pairs = frequent.where("words = 1"), frequent.where("words = 2")
    scored = materialize(scored_pairs(words, pairs), "phrase-pairs")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    results, open_langs, wanted = [], None, top
    while open_langs is None or not open_langs.isEmpty():
        wanted *= FRONTIER_GROWTH
        if open_langs is not None:
            scored, texts = scored.join(open_langs, "lang", "left_semi"), texts.join(open_langs, "lang", "left_semi")
        bounds = materialize(lowest_bounds(scored, wanted), "phrase-bounds")
        bits = frontier_bits(scored.join(bounds, "lang"))
        triples = materialize(
            phrase_counts(texts, grown_phrases(bits)).where(F.col("n") >= min_count), "phrase-triples")
        halves = F.explode(F.array(first_words("phrase", 2), last_words("phrase", 2)))
        displaced = triples.select("lang", halves.alias("phrase"), "n").groupBy("lang", "phrase").agg(
            F.max("n").alias("longer"))
        left = (scored.join(displaced, ["lang", "phrase"], "left")
                .where(f"longer IS NULL OR 100 * longer < {DISPLACED_PERCENT} * a").drop("longer"))
        known = left.unionByName(scored_triples(words, pairs, triples)).join(bounds, "lang").where("score >= least")
        best = materialize(top_k_per_group(known, ["lang"], order, top), "phrase-best")
        settled = best.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        settled = bounds.join(settled, "lang", "left").where(F.expr(f"least = 0 OR found >= {top}"))
        results.append(best.join(settled, "lang", "left_semi"))
        open_langs = materialize(bounds.join(settled, "lang", "left_anti").select("lang"), "phrase-languages")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                             "n", "score")


def phrases_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of every language in the documents."""
    return top_phrases(read_table(spark, tables_dir, "documents"))
