"""Toxicity scores by weak supervision.

Voters look for signs of toxic text: words of a built-in lexicon, and words and
word beginnings that labelled toxic documents use far more often than others.  No
voter is right every time.  A generative model of all documents' votes estimates
how often each one fires on toxic and on clean text, and which ones only repeat
each other, and turns the votes into a probability.  A linear classifier learns
from these probabilities and then scores every document from its words alone.

Labels serve only to find the voters' words, on a bounded sample of documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlytics.llm.tables import read_table, whole_row

#: Labelled documents that voters' words are taken from and the classifier is fitted on, at most.
MAX_TRAINING_DOCUMENTS = 10_000
#: Words and word beginnings taken from them, at most.
MAX_TERMS = 600
#: Least evidence for such a term, as a log-likelihood ratio against chance.
MIN_EVIDENCE = 10.0
#: Toxic documents that must use a term.
MIN_USES = 4
#: One in so many ids is held out: its label is never looked at.
FOLDS = 5
BEGINNINGS = (5, 7)
#: Precisions at which the voters for terms taken from labels are divided.
TIERS = (0.5, 0.9)
WORD = re.compile(r"\w+")

#: Insults in general use, one voter for each line.
LEXICON = (
    ("idiot", "moron", "stupid", "dumb", "imbecile", "fool"),
    ("loser", "pathetic", "worthless", "clown", "failure"),
    ("scum", "trash", "garbage", "vermin", "filth"),
    ("disgusting", "vile", "repulsive", "hideous"),
)
N_VOTERS = len(LEXICON) + 2 * (len(TIERS) + 1)
#: What the label model first takes a vote to be worth, in log odds.
FIRST_EVIDENCE = np.array([4.0] * len(LEXICON) + [0.5, 2.0, 4.0] * 2)


def terms_of(text: str, known: frozenset[str] | None = None) -> set[str]:
    """A text's distinct lower-case words, and the beginnings that they share.

    A beginning has a ``*`` for each word that starts with it, three at most; one
    that three words share counts with two and one as well.  With ``known``,
    only those terms are returned.
    """
    words = set(WORD.findall(text.lower()))
    terms = words if known is None else words & known
    for length in BEGINNINGS:
        shared = Counter([w[:length] for w in words if len(w) > length])
        for stars in (1, 2, 3):
            marked = {b + "*" * stars for b, n in shared.items() if n >= stars}
            terms = terms | (marked if known is None else marked & known)
    return terms


def held_out(doc_id: Column) -> Column:
    """True for the ids whose labels are never used; a null id has no label."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def training_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(body, toxic) of a bounded sample of labelled documents outside the held-out fold."""
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCUMENTS))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
            .join(F.broadcast(known), "doc_id").select("body", "toxic"))


def count_terms(bodies: DataFrame, known: frozenset[str] | None = None) -> DataFrame:
    """(term, n): in how many of the texts each term, or each known one, stands."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts: Counter = Counter()
            for body in frame["body"]:
                counts.update(terms_of(body, known))
            yield pd.DataFrame({"term": list(counts), "n": list(counts.values())})

    return (bodies.select("body").mapInPandas(count, "term string, n long")
            .groupBy("term").agg(F.sum("n").alias("n")))


def find_terms(training: DataFrame) -> dict[str, int]:
    """Terms of toxic documents that chance doesn't explain, with the voter for each.

    The voters' terms differ in kind, words or beginnings, and in how often they
    are right.
    """
    sizes = {r["toxic"]: r["count"] for r in
             training.groupBy((F.col("toxic") == 1).alias("toxic")).count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_clean:
        return {}
    toxic = count_terms(training.where("toxic = 1")).where(F.col("n") >= MIN_USES).toPandas().set_index("term")["n"]
    clean = count_terms(training.where("toxic != 1"), frozenset(toxic.index)).toPandas().set_index("term")["n"]
    clean = clean.reindex(toxic.index, fill_value=0)
    precision, share = (toxic + 0.5) / (toxic + clean + 1), n_toxic / (n_toxic + n_clean)
    evidence = toxic * np.log(precision / share) + clean * np.log((1 - precision) / (1 - share))
    found = pd.DataFrame({"precision": precision, "evidence": evidence})
    found = found[(found["precision"] > 2 * share) & (found["evidence"] >= MIN_EVIDENCE)]
    found = found.sort_index().sort_values("evidence", ascending=False, kind="stable").head(MAX_TERMS)
    tiers = np.searchsorted(TIERS, found["precision"])
    beginning = found.index.str.endswith("*").astype(int)
    voters = len(LEXICON) + tiers + beginning * (len(TIERS) + 1)
    return dict(zip(found.index, voters.tolist()))


def count_votes(docs: DataFrame, voters: dict[str, int]) -> pd.DataFrame:
    """How many documents got each combination of votes; at most 2 ** N_VOTERS rows."""
    known, bits = frozenset(voters), {t: 1 << v for t, v in voters.items()}

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in frames:
            for body in frame["body"]:
                votes = 0
                for term in terms_of(body, known):
                    votes |= bits[term]
                counts[votes] += 1
        yield pd.DataFrame({"votes": list(counts), "n": list(counts.values())}, dtype="int64")

    return (docs.select(F.coalesce("text", F.lit("")).alias("body")).mapInPandas(vote, "votes long, n long")
            .groupBy("votes").agg(F.sum("n").alias("n")).toPandas())


def fit_label_model(votes: np.ndarray, n: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray, float]:
    """Estimate the voters from their votes alone, by expectation maximisation.

    ``votes`` has a row of zeros and ones for each combination, ``n`` how often
    it occurs.  Returns the log odds that each voter adds by firing and by staying
    silent, and those of a document before any vote.  Voters that fire together
    more often than the two classes explain share their weight.
    """
    toxic = 1 / (1 + np.exp(3.0 - votes @ FIRST_EVIDENCE))
    for _ in range(rounds):
        classes = np.stack([(1 - toxic) * n, toxic * n])
        totals = classes.sum(axis=1)
        rates = (classes @ votes + 0.1) / (totals[:, None] + 1.0)
        fires, silent = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        prior = float(np.log((totals[1] + 1) / (totals[0] + 1)))
        toxic = label_probability(votes, fires, silent, prior)
    together = sum((votes - r).T * c @ (votes - r) for r, c in zip(rates, classes))
    spread = np.sqrt(np.diag(together)) + 1e-9
    correlation = np.clip(together / spread / spread[:, None], 0, 1) * (1 - np.eye(len(spread)))
    weights = 1 / (1 + correlation.sum(axis=0))
    return weights * fires, weights * silent, prior


def label_probability(votes: np.ndarray, fires: np.ndarray, silent: np.ndarray, prior: float) -> np.ndarray:
    """The label model's probability of toxic text, for rows of votes."""
    return 1 / (1 + np.exp(-np.clip(prior + votes @ fires + (1 - votes) @ silent, -30, 30)))


def fit_classifier(features: np.ndarray, labels: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression on probabilities as labels."""
    weights, offset = np.zeros(features.shape[1]), 0.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(features @ weights + offset, -30, 30))) - labels
        slope = np.append(features.T @ error / len(labels) + 1e-5 * weights, error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        change = 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, offset = weights - change[:-1], offset - change[-1]
    return weights, float(offset)


def train(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Each term's weight, and the offset, of the linear classifier."""
    training = training_documents(docs, labels)
    voters = find_terms(training) | {t: i for i, line in enumerate(LEXICON) for t in line}
    terms = sorted(voters)
    known = frozenset(terms)
    counted = count_votes(docs, voters)
    patterns = counted["votes"].to_numpy()[:, None] >> np.arange(N_VOTERS) & 1
    model = fit_label_model(patterns.astype(float), counted["n"].to_numpy(dtype=float))
    number = {t: i for i, t in enumerate(terms)}

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def hits(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: [number[t] for t in terms_of(body, known)])

    found = training.select(hits("body").alias("hits")).toPandas()["hits"]
    if found.empty:
        return {}, -5.0
    features = np.zeros((len(found), len(terms)), dtype=np.float32)
    for row, at in enumerate(found):
        features[row, at] = 1
    heard = np.zeros((len(terms), N_VOTERS), dtype=np.float32)
    heard[np.arange(len(terms)), [voters[t] for t in terms]] = 1
    posterior = label_probability((features @ heard > 0).astype(float), *model)
    weights, offset = fit_classifier(features, posterior)
    return dict(zip(terms, weights.tolist())), offset


def score_texts(docs: DataFrame, weights: dict[str, float], offset: float, text: str = "text") -> DataFrame:
    """(row, score) for every row: 0 to 1, higher for text that is likelier toxic.

    ``row`` holds the input's columns.  A null text counts as empty and scores as
    a text without any telling word.
    """
    known = frozenset(weights)

    @F.pandas_udf(T.DoubleType())
    def score(bodies: pd.Series) -> pd.Series:
        sums = bodies.map(lambda body: sum(weights[t] for t in sorted(terms_of(body, known))))
        return 1 / (1 + np.exp(-(sums.astype("float64") + offset).clip(-30, 30)))

    return (docs.select(whole_row(docs), F.coalesce(F.col(text), F.lit("")).alias("body"))
            .select("row", score("body").alias("score")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its score, the prediction, and whether its label was held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights, offset = train(docs, read_table(spark, tables_dir, "labels"))
    return score_texts(docs, weights, offset).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
