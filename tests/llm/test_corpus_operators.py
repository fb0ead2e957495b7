"""The corpus operators against brute force, exact round trips and odd rows.

All texts, credentials and vectors here are made up for the tests.
"""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from songlytics.llm import (byte_pairs, embedding_duplicates, license_scan, mixing, quality, repeated_passages,
                            secret_scan, simhash, toxicity, url_filter)

WORDS = "the river bends past an old mill where nobody has lived since spring came late that year".split()
DOCS = "doc_id long, text string, source string, n_chars long, kept string, ROW string"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, an empty text, repeated rows and ids, copies, and columns with clashing names."""
    texts = [prose(1, 300), prose(1, 300), prose(2, 80) + " " + prose(1, 120), None, "", "x", prose(3, 5000),
             'password: "hunter2hunter2" é token=abc AKIA' + "Q7" * 10, "ab " * 300]
    rows = [(i, t, None if i == 2 else f"s{i % 3}", len(t or ""), "k", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "x", None, None, None, None)], DOCS)


def test_fragments_encode_like_the_whole_text():
    from tokenizers import Tokenizer
    definition = byte_pairs.read_tokenizer()
    encoder, whole = byte_pairs.FragmentEncoder(definition), Tokenizer.from_str(definition)
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list(" \n\t's1é!　\U0001f642ab"), 30)) for _ in range(2000)]
    for text in [*texts, "a <|endoftext|> b", "", " ", prose(4, 3000)]:
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_decoding_gives_the_text_back(docs):
    definition = byte_pairs.read_tokenizer()
    encoded = byte_pairs.encode_texts(docs.withColumn("want", F.coalesce("text", F.lit(""))), definition)
    rows = byte_pairs.decode_tokens(encoded, definition).collect()
    assert len(rows) == 11 and all(r["text"] == r["want"] for r in rows)


def test_repeated_passages_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(repeated_passages, "ANCHOR_SHARD_BYTES", 500)  # so that shards have to be merged
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    counts = Counter(b[i:i + 200] for _, b in rows for i in range(len(b) - 199))
    want = []
    for doc_id, b in rows:
        gone = {j for i in range(len(b) - 199) if counts[b[i:i + 200]] > 1 for j in range(i, i + 200)}
        want.append((doc_id, len(b), bytes(c for i, c in enumerate(b) if i not in gone)))
    got = [(r["key"], r["n_bytes"], bytes(r["kept"])) for r in repeated_passages.remove_repeated(docs).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(got, key=order) == sorted(want, key=order)


def test_suffix_order_and_common_prefixes():
    for size, letters in ((1, 1), (40, 1), (600, 2)):
        data = np.random.default_rng(size).integers(0, letters, size).astype(np.uint8)
        text, order = data.tobytes(), repeated_passages.suffix_array(data)
        assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
        for before, at, n in zip(order, order[1:], repeated_passages.common_prefixes(data, order, 50)[1:]):
            assert text[before:before + n] == text[at:at + n]
            assert n == 50 or text[before + n:before + n + 1] != text[at + n:at + n + 1]


def test_close_fingerprints_always_share_a_key():
    rng, patterns = np.random.default_rng(0), simhash._error_patterns()
    left = rng.integers(0, 2 ** 64, 3000, dtype=np.uint64)
    right = left.copy()
    for _ in range(4):
        right ^= np.uint64(1) << rng.integers(0, 64, len(left), dtype=np.uint64)
    keys = [set(zip(*(a.tolist() for a in simhash.search_keys(p, patterns)))) for p in (left, right)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(left)))


def test_near_duplicate_groups_match_brute_force(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == 11
    prints = {r["fingerprint"] & (2 ** 64 - 1) for r in rows}
    group = {p: p for p in prints}
    for _ in prints:  # the smallest neighbour's group, until nothing changes
        group = {p: min(group[q] for q in prints if (p ^ q).bit_count() <= 4) for p in prints}
    least = {}
    for r in rows:
        if r["doc_id"] is not None:
            g = group[r["fingerprint"] & (2 ** 64 - 1)]
            least[g] = min(least.get(g, r["doc_id"]), r["doc_id"])
    assert all(r["component_id"] == least[group[r["fingerprint"] & (2 ** 64 - 1)]] for r in rows)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(least.values())


def test_unrelated_texts_stay_whatever_their_ids(spark):
    texts = [prose(seed, 200) for seed in range(20, 26)]
    ids = [None, None, None, 7, 7, 8]
    docs = spark.createDataFrame([*zip(ids, texts), (None, texts[0]), (9, texts[5])], "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted(zip(ids, texts), key=str)


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    vectors = np.vstack([base, base[:20] + rng.normal(size=(20, 16)) * 0.1, base[:3]])
    rows = [(i, [float(np.float32(x)) for x in v], i % 2 if i < 40 else (i - 40) % 20 % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None), (104, [], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r["n_links"] for r in embedding_duplicates.link_embeddings(frame).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert got == {i: int(n) - 1 for i, n in enumerate(linked.sum(1))} | {r[0]: 0 for r in odd}


def test_secret_places_match_a_plain_search_and_the_ledger_is_reused(docs, tmp_path):
    ledger = str(tmp_path / "ledger")
    rows = secret_scan.scan_with_ledger(docs, ledger).collect()
    assert len(rows) == 11
    for r in rows:
        text = r["row"]["text"] or ""
        want = [m.span() for m in re.finditer(r'password: "hunter2hunter2|AKIA[A-Z0-9]{16,}', text)]
        assert [(s["start"], s["end"]) for s in r["spans"]] == want
    size = docs.sparkSession.read.parquet(ledger).count()
    secret_scan.scan_with_ledger(docs, ledger).count()
    assert docs.sparkSession.read.parquet(ledger).count() == size == docs.fillna("", "text").select("text").distinct().count()
    clean = secret_scan.redact_documents(docs, ledger)
    assert clean.columns == docs.columns and clean.where("text LIKE '%hunter2%'").count() == 0


def test_private_keys_go_as_a_whole(spark, tmp_path):
    # Made-up keys: letters in the shape of Base64 lines.
    begin, end, lines = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", ["Qm9n" * 16] * 30 + ["Zz09"]
    key = "\n".join([begin, *lines])
    texts = {f"a\n{key}\n{end}\nb c": "a\n[SECRET]\nb c", f"a\n{key}\nb c": "a\n[SECRET]\nb c",
             f'"{key}\n{end}"'.replace("\n", "\\n"): '"[SECRET]"', f"see {begin} in files": "see [SECRET] in files",
             f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{lines[0]}": "[SECRET]",
             f"{key}\n{end}\nand\n{key}\n{end}": "[SECRET]\nand\n[SECRET]",
             f"{begin} " + "long prose - and more. " * 20_000: "[SECRET] " + "long prose - and more. " * 20_000}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_documents(docs, str(tmp_path / "keys")).collect()}
    assert [clean[i] for i in range(len(texts))] == list(texts.values())


def test_url_rules_and_model(spark):
    urls = ["http://a.example.net/en/1", "https://example.net/de/2", "http://m.example.org/fr/3", "ftp://X.ORG/en/4?q#z",
            None, "", "no scheme", "http://notexample.com/de/5", "http://example.com/de/6"]
    rows = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    rules = {r["row"]["url"]: (r["rule"], r["verdict"]) for r in rows}
    assert len(rows) == len(urls) and all(r["verdict"] in ("allow", "block") for r in rows)
    assert rules[urls[0]] == ("example.net/en/", "allow") and rules[urls[1]] == ("net/", "block")
    assert rules[urls[2]] == ("org/fr/", "allow") and rules[urls[7]][0] is None
    assert {(r["host"], r["path"]) for r in rows if r["row"]["url"] == urls[3]} == {("x.org", "/en/4")}


def test_url_model_knows_long_contexts(spark, monkeypatch):
    # Both endings consist of the same three-letter pieces.
    good, bad = "--xabcy--zabcw--", "--xabcw--zabcy--"
    urls = [f"http://example.net/en/{good}", f"http://example.net/de/{bad}", f"http://h.info/{good}", f"http://h.info/{bad}"]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    sent = {r["row"]["url"]: r["score"] for r in url_filter.filter_urls(frame).collect()}
    assert sent[urls[2]] > sent[urls[3]] + 0.01
    monkeypatch.setattr(url_filter, "SENT_ROWS", 0)
    assert {r["row"]["url"]: r["score"] for r in url_filter.filter_urls(frame).collect()} == pytest.approx(sent)


def test_license_rules_follow_the_order_of_sentences(spark):
    bsd = [license_scan.SENTENCES[k] for k in ("bsd-allowed", "bsd-source", "bsd-binary", "bsd-endorse")]
    texts = ["\n".join(bsd), " ".join(bsd[:3]), " ".join(reversed(bsd)), "Title\nReleased under the MIT License.", None, ""]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = {r["row"]["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(frame).collect()}
    assert got == {0: ["BSD-3-Clause"], 1: ["BSD-2-Clause"], 2: [], 3: ["MIT"], 4: [], 5: []}


def test_common_license_notices(spark):
    free = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU "
    texts = {
        f"{free}General Public License as published by\nthe Free Software Foundation; either version 2 of the "
        "License, or\n(at your option) any later version.": ["GPL-2.0"],
        f"{free.replace(';', ':')}Lesser General Public License as published by\nthe Free Software Foundation, "
        "either version 3 of the License, or\n(at your option) any later version.": ["LGPL-3.0"],
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of "
        "the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */":
            ["MPL-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.":
            ["CC-BY-SA-4.0"],
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free": ["Unlicense"],
        "// SPDX-License-Identifier: MIT\nint main() {}\n": ["MIT"],
        "# All rights reserved.\n# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "We met at MIT.\nMIT\nversion 2 of the License.": []}
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["row"]["text"]: r["licenses"] for r in license_scan.scan_licenses(frame).collect()} == texts


def test_license_notices_between_other_lines(spark):
    texts = {"# Copyright 2020 X\n# Licensed under the MIT License\n# Author Y": ["mit-short-2"],
             "Title\n * Released under\n *\n * the MIT License\nAuthor": ["mit-short"],
             "Licensed under CC BY-NC 4.0\nsome words\nAll rights reserved": ["cc-by-nc-4", "all-rights"],
             "x\nLicensed under the Apache License, Version 2.0\n(the \"License\");": ["apache-grant"],
             "x\nnot Released under the MIT License\ny": []}
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = {r["row"]["doc_id"]: r["sentence_ids"] for r in license_scan.scan_licenses(frame).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_text_measures_and_verdicts(spark, docs):
    assert quality.text_measures("a b c a b c\n#x\n#x\n \n") == (8, 10, 2, 1, 6)
    good = spark.createDataFrame([(0, 1), (0, 0), (None, 1)], "doc_id long, quality int")
    for labels in (good, good.where("false")):
        rows = quality.judge_against_labels(docs, labels).collect()
        assert len(rows) == 11 and all(r["kept"] <= (r["n_words"] >= 50) for r in rows)


def test_likeness_counts_every_ngram_on_its_own(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.2, 400) % 10 ** 9) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int")
    grams = [(words := t.split()) + list(zip(words, words[1:])) for t in texts]
    whole, good = (Counter(g for part in parts for g in part) for parts in (grams, grams[::3]))
    share = good.total() / whole.total()
    want = [np.mean([np.log((good[g] + 2 * share) / (whole[g] + 2) / share) for g in part]) for part in grams]
    assert len(whole) > 65_536
    for chunk_chars in (10 ** 9, 100_000):  # one chunk, and several
        rows = quality.judge_against_labels(docs, labels, chunk_chars=chunk_chars).collect()
        got = {r["row"]["doc_id"]: r["log_ratio"] for r in rows}
        assert np.allclose([got[i] for i in range(300)], want, atol=1e-5)


def test_counts_travel_in_few_bytes_and_come_back_whole():
    rng = np.random.default_rng(3)
    n_all = np.minimum(rng.zipf(1.8, 100_000), 10 ** 12)
    n_trusted = rng.binomial(n_all, 0.3)
    packed = quality._pack_counts(n_trusted, n_all)
    assert (quality._unpack_counts(*packed) == [n_trusted, n_all]).all()
    assert sum(map(len, packed)) < 0.85 * (len(quality._pack(n_trusted)) + len(quality._pack(n_all)))


def test_values_are_added_up_for_any_number_of_texts():
    rng = np.random.default_rng(4)
    lengths = rng.integers(0, 9, 100)
    hashes = rng.integers(0, 50, lengths.sum()).astype(np.uint64) << np.uint64(54)
    different, places = np.unique(hashes, return_inverse=True)
    values = rng.random(len(different))
    want = [part.sum() for part in np.split(values[places], np.cumsum(lengths)[:-1])]
    for bits in (60, 57):  # there is room for 16 texts, and for all
        shifted = hashes >> np.uint64(64 - bits)
        assert np.allclose(quality.sums_by_text(shifted, lengths, values, bits), want)


def test_every_trusted_document_counts(spark):
    docs = spark.range(120_000).selectExpr("id AS doc_id", "concat('w', id) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id < 110000) AS quality")
    judged = quality.judge_against_labels(docs, labels).groupBy(F.expr("row.doc_id < 110000").alias("good"))
    scores = {r["good"]: (r["low"], r["high"]) for r in
              judged.agg(F.min("log_ratio").alias("low"), F.max("log_ratio").alias("high")).collect()}
    assert scores[True][0] == scores[True][1] > scores[False][1]


def test_mix_meets_its_targets(spark):
    assert mixing.capped_targets([10, 100], [5, 1], 110) == [20, 90]
    dealt = mixing.split_blocks(np.array([7, 0, 30]), 5)
    assert dealt.sum(0).tolist() == [7, 0, 30] and np.ptp(dealt.sum(1)) <= 1
    rows = [(i, prose(i, 20 + i % 50), None if i % 3 == 2 else f"s{i % 3}") for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for r in mixing.assign_copies(frame).collect():
        assert len(r["shards"]) <= 2
        taken[r["row"]["source"]] += r["size"] * len(r["shards"])
        target[r["row"]["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())


def test_a_larger_mix_has_more_shards_each_a_partition(spark):
    rows = [(i, prose(i, 20 + i % 50), f"s{i % 3}") for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    n_shards = -(-15 * sum(len(text) for _, text, _ in rows) // 10 // 8000)
    assert n_shards > mixing.SHARDS
    planned = Counter((shard, r["row"]["doc_id"]) for r in mixing.assign_copies(frame, shards=n_shards).collect()
                      for shard in r["shards"])
    mixed = mixing.mix_sources(frame, shard_chars=8000).select("*", F.spark_partition_id().alias("part"))
    assert Counter((r["part"], r["doc_id"]) for r in mixed.collect()) == planned
    assert {shard for shard, _ in planned} == set(range(n_shards))


def test_toxic_words_are_learnt_and_labels_held_out(spark):
    # An invented insult that no lexicon holds.
    rows = [(i, prose(i, 60) + (" grumblewort" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    scores = {r["row"]["doc_id"]: r["score"] for r in
              toxicity.score_texts(docs, *toxicity.train(docs, labels)).collect()}
    assert len(scores) == 601 and all((scores[i] >= 0.5) == bool(y) for i, _, y in rows) and scores[9999] < 0.5


@pytest.mark.parametrize("make", [
    lambda d, s: repeated_passages.remove_repeated(d), lambda d, s: simhash.near_duplicate_groups(d),
    lambda d, s: simhash.keep_one_of_each(d), lambda d, s: mixing.mix_sources(d), lambda d, s: license_scan.scan_licenses(d),
    lambda d, s: secret_scan.scan_with_ledger(d, s), lambda d, s: byte_pairs.encode_texts(d, byte_pairs.read_tokenizer()),
    lambda d, s: url_filter.filter_urls(d, "text"),
    lambda d, s: embedding_duplicates.link_embeddings(d.selectExpr("doc_id AS vec_id", "array(1.0F) AS embedding", "1 AS label")),
])
def test_empty_tables_give_empty_results(docs, make, tmp_path):
    assert make(docs.where("doc_id = -1"), str(tmp_path / "ledger")).count() == 0
