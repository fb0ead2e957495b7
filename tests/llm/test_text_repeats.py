"""Phrases, shared lines and periodic runs against brute force.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from songlytics.llm import line_dedup, periodic_runs, phrases

SPACES = " \t\n\x0b\x0c\r"
ODD = "doc_id long, text string, lang string, `a.b` string, ROW int"


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def words_of(rng: random.Random, n: int, letters: str = "abcdéF") -> str:
    return "".join(rng.choice(letters) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty texts, repeated rows and ids, a long line, and columns with clashing or dotted names."""
    rng = random.Random(4)
    texts = [words_of(rng, n) for n in (400, 300, 900, 50, 3)] + [None, "", "\n\n", "Menu | Home | About\nown text\n"]
    texts += [f"\t menu | home | ABOUT \r\n{i} É shared\n  É shared line\n\x0b" for i in range(4)] + ["x " * 30_000]
    rows = [(i, t, rng.choice(["en", "de", None, "und"]), "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[8], (None, texts[9], "en", None, None),
                                  (None, texts[10], None, None, None), (9, texts[8], "en", None, None)], ODD)


def phrases_by_brute_force(rows, top, min_count):
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", ascii_lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, counts in found.items():
        frequent = [p for p in counts if len(p) > 1 and counts[p] >= min_count]
        longer = Counter()
        for p in frequent:
            if len(p) == 3:
                for half in (p[:2], p[1:]):
                    longer[half] = max(longer[half], counts[p])
        best = []
        for p in frequent:
            a = counts[p]
            if len(p) == 3 or not longer[p] or 100 * longer[p] < 50 * a:
                score, k = min((10 ** 6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], start=1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("top, growth", [(2000, 8), (3, 1), (12, 2)])
def test_phrases_match_brute_force_however_far_they_are_grown(docs, monkeypatch, top, growth):
    monkeypatch.setattr(phrases, "FRONTIER_GROWTH", growth)
    want = sorted(phrases_by_brute_force([(r["text"], r["lang"]) for r in docs.collect()], top, 10))
    assert want and sorted(tuple(r) for r in phrases.top_phrases(docs, top).collect()) == want


def test_only_three_word_phrases_that_can_matter_are_counted(spark):
    pairs = spark.createDataFrame([
        ("new york", 90, 100, 100, 810_000), ("york city", 80, 100, 100, 640_000),  # both may be part of one
        ("rare the", 10, 10, 90_000, 111), ("the end", 10, 90_000, 10, 111), ("the rare", 10, 90_000, 10, 111),
        ("end of", 10, 10, 90_000, 111)], "phrase string, a long, l long, r long, score long")
    texts = spark.createDataFrame([("en", "In New York City. The rare the end of"), ("en", "york, city new york"),
                                   ("de", "")], "lang string, text string")

    def counted(least):
        frontier = phrases.frontier_bits(pairs.withColumn("least", F.lit(least)))
        return {r["phrase"]: r["n"] for r in phrases.phrase_counts(texts, phrases.grown_phrases(frontier)).collect()}

    assert counted(700_000) == {"in new york": 1, "new york city": 1, "city new york": 1, "rare the end": 1}
    assert counted(900_001) == {"rare the end": 1}


def test_only_ascii_spaces_and_marks_part_words():
    odd = "a\x1cb\x85c\u2028d\xa0e\x00 İX\tß"
    words = phrases.words_in_order([odd, "", " y\x0b\x0cZ.."])
    assert [w for w in words.to_pylist() if w != "."] == ["a\x1cb\x85c\u2028d\xa0e\x00", "İx", "ß", "y", "z"]
    assert words.to_pylist()[0] == "."


def test_scores_are_exact_for_large_counts(spark):
    a, left, right = 999_999_999_989, 10 ** 12 + 39, 10 ** 12 + 61
    got = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases.score("a", "l", "r"))
    assert got.first()[0] == 10 ** 6 * a * a // (left * right)


@pytest.mark.parametrize("sent", [10_000, 1])
def test_shared_lines_stay_in_the_first_document_only(docs, monkeypatch, sent):
    monkeypatch.setattr(line_dedup, "SENT_LINES", sent)  # so that lines are sent, or looked up
    rows = docs.collect()
    holders = defaultdict(set)

    def key(line):
        return ascii_lower(line.strip(SPACES))

    for r in rows:
        for line in (r["text"] or "").split("\n"):
            holders[key(line)].add(float("inf") if r["doc_id"] is None else r["doc_id"])
    want = Counter()
    for r in rows:
        doc_id, lines = float("inf") if r["doc_id"] is None else r["doc_id"], (r["text"] or "").split("\n")
        left = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == doc_id]
        want[r["doc_id"], len(lines), len(lines) - len(left), "\n".join(left)] += 1
    got = line_dedup.drop_shared_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "kept").collect()
    assert Counter(map(tuple, got)) == want and sum(r["n_dropped"] for r in got) > 8


def runs_by_brute_force(words):
    runs = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(6, 4 * period) and not any(
                    words[start:start + length - p] == words[start + p:start + length] for p in range(1, period)):
                runs.add((start, length, period))
            at = max(at, start + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_periodic_runs_match_brute_force():
    rng = random.Random(9)
    n_found = 0
    for _ in range(1500):
        words = []
        for _ in range(rng.randrange(6)):
            loop = [b"%d" % rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randrange(1, 13))]
            words += (loop * rng.randrange(1, 9))[:rng.randrange(1, 70)]
        want = runs_by_brute_force(words)
        assert periodic_runs.find_runs(words) == want
        n_found += len(want)
    assert n_found > 1000


def test_least_greater_values_in_ranges():
    rng = np.random.default_rng(2)
    values = rng.permutation(37)
    low = rng.integers(0, 37, 500)
    high = low + rng.integers(0, 38 - low)
    above = rng.integers(-1, 37, 500)
    want = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, above)]
    assert periodic_runs.RangeSuccessor(values).successors(low, high, above).tolist() == want


def test_collapsed_texts_and_the_strongest_run(docs):
    for r in periodic_runs.find_periodic_runs(docs).collect():
        words = (r["row"]["text"] or "").encode().split()
        runs = [tuple(run) for run in r["runs"]]
        assert len(words) > 2000 or runs == runs_by_brute_force(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
        assert best == (r["strongest"] and tuple(r["strongest"]))


@pytest.mark.parametrize("make", [phrases.top_phrases, line_dedup.drop_shared_lines, periodic_runs.find_periodic_runs,
                                  periodic_runs.run_digests])
def test_empty_tables_give_empty_results(docs, make):
    assert make(docs.where("false")).collect() == []
