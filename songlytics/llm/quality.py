"""Quality rules for documents: fixed text measures and a target-likeness score.

Words and word pairs are counted twice: over trusted documents and over all.  A
document's score is the mean, over its n-grams, of the log ratio of the two; text
made of things that trusted documents hardly use scores far below zero.  Every
document is held against the same threshold, so the decision depends on nothing
but its text and the corpus.

Every n-gram of the corpus has counts of its own, so the table grows with the
corpus and is never in one place.  Documents are dealt into chunks.  A chunk lists
its different n-grams once, cut into slices by their hash; each slice adds up what
all chunks sent and answers each with the corpus's counts of its n-grams, in the
same order.  A very common word is thus one entry per chunk, not one per document.
Texts and counts travel compressed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlytics.llm.tables import give_back_memory, read_table, whole_row

#: Bits of an n-gram's hash, at least.  There are always 256 hashes or more for every
#: character of the corpus, so that hardly any two n-grams share one.
HASH_BITS = 40
#: Occurrences, at the corpus's own share of trusted ones, added to every n-gram's
#: counts.  With two, n-grams that stand only once in the corpus can't fail a text.
SMOOTHING = 2.0
#: Characters of text in a chunk, about.
CHUNK_CHARS = 16_000_000
#: How hard texts are compressed for their way to their chunk.  Higher levels take longer and save hardly more.
TEXT_LEVEL = 6
#: Documents whose mean log ratio lies below this are unlike trusted text.
MIN_LOG_RATIO = -0.5
MIN_WORDS = 50
#: Most words, in percent, that may lie in repeated three-word windows.
MAX_REPEATED_PERCENT = 50

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_measures(text: str) -> tuple[int, int, int, int, int]:
    """The five counts of ``MEASURES`` for one text.

    Lines without a word never count as repeats.  A word counts as repeated when
    it lies in a three-word window that the text holds at least twice.
    """
    words = text.encode().split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        covered = 0  # words before this position are counted already
        for start, window in enumerate(windows):
            if counts[window] > 1:
                repeated += start + 3 - max(start, covered)
                covered = start + 3
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def ngram_hashes(text: str, bits: int) -> np.ndarray:
    """Hashes, of so many bits, of a text's tokens and token pairs.

    Tokens are runs of letters and digits, or runs of other visible characters.
    """
    tokens = TOKEN.findall(text.lower().encode())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate([hashes, pairs]) >> np.uint64(64 - bits)


def log_ratios(n_trusted: np.ndarray, n_all: np.ndarray, share: float) -> np.ndarray:
    """Log of an n-gram's share of trusted occurrences over the whole corpus's share.

    Zero everywhere when no trusted document has any text.
    """
    if not share:
        return np.zeros(len(n_all))
    return np.log((n_trusted + SMOOTHING * share) / (n_all + SMOOTHING) / share)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers compressed with all first bytes together, then all second ones and so on."""
    data = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(data: bytes, dtype: type) -> np.ndarray:
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def _pack_counts(n_trusted: np.ndarray, n_all: np.ndarray) -> tuple[bytes, bytes]:
    """Both counts of every n-gram: in one byte if they are below 15, as most are, else apart and in full."""
    large = n_all >= 15  # trusted occurrences are never more than all
    both = np.where(large, 255, n_all * 16 + n_trusted).astype(np.uint8)
    return _pack(both), _pack(np.concatenate([n_trusted[large], n_all[large]]))


def _unpack_counts(small: bytes, large: bytes) -> np.ndarray:
    """The counts as two rows: trusted occurrences and all."""
    both = _unpack(small, np.uint8)
    counts = np.stack([both % 16, both // 16]).astype(np.int64)
    counts[:, both == 255] = _unpack(large, np.int64).reshape(2, -1)
    return counts


def _starts(hashes: np.ndarray) -> np.ndarray:
    """Where each different hash begins among sorted ones."""
    is_new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_new[1:])
    return np.flatnonzero(is_new)


def _count_sorted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different hash, in order, and how often it occurs; sorts ``hashes`` in place, as copies are slow."""
    hashes.sort()
    starts = _starts(hashes)
    return hashes[starts], np.diff(starts, append=len(hashes))


def sums_by_text(hashes: np.ndarray, lengths: np.ndarray, values: np.ndarray, bits: int) -> np.ndarray:
    """For each text the sum of its n-grams' values.

    ``hashes`` has the n-grams of all texts in a row, ``lengths`` how many each text has
    and ``values`` one for each different hash, in order.  Some texts at a time are sorted
    together, with a text's number in the bits that a hash leaves free: looking n-grams up
    in order is much faster, and small arrays use the same memory again.
    """
    different, _ = _count_sorted(hashes.copy())
    free, at_once = np.uint64(64 - bits), min(1000, 1 << (64 - bits))
    ends, sums = np.concatenate([[0], np.cumsum(lengths)]), np.zeros(len(lengths))
    for first in range(0, len(lengths), at_once):
        of = lengths[first:first + at_once]
        keys = hashes[ends[first]:ends[first + len(of)]] << free
        keys |= np.repeat(np.arange(len(of), dtype=np.uint64), of)
        keys.sort()
        ngrams = keys >> free
        starts = _starts(ngrams)
        found = values[np.searchsorted(different, ngrams[starts])]
        texts = (keys & np.uint64((1 << (64 - bits)) - 1)).astype(np.int64)
        sums[first:first + len(of)] = np.bincount(
            texts, np.repeat(found, np.diff(starts, append=len(ngrams))), len(of))
    return sums


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each chunk as one compressed table: (chunk, docs)."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=TEXT_LEVEL))
    for batch in batches:
        chunks, packed = pc.unique(batch["chunk"]), []
        for chunk in chunks:
            with pa.BufferOutputStream() as out:
                with pa.ipc.new_stream(out, batch.schema, options=options) as table:
                    table.write_batch(batch.filter(pc.equal(batch["chunk"], chunk)))
                packed.append(out.getvalue().to_pybytes())
        yield pa.record_batch({"chunk": chunks, "docs": pa.array(packed, pa.binary())})


def _unpack_rows(part: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(table).read_all() for table in part["docs"].to_pylist())


def _texts(docs: pa.Table) -> Iterator[str]:
    """A chunk's texts, one at a time."""
    return (text.as_py() or "" for text in pc.struct_field(docs["row"], "text"))


def _chunk_ngrams(docs: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """How many n-grams each text of a chunk has, and the hashes of all of them in a row."""
    hashes = [ngram_hashes(text, bits) for text in _texts(docs)]
    return np.array([len(h) for h in hashes], dtype=np.int64), np.concatenate([np.zeros(0, np.uint64), *hashes])


def count_ngrams(rows: DataFrame, trusted: DataFrame, chunks: int, bits: int) -> DataFrame:
    """For every chunk and slice, the whole corpus's counts of the chunk's n-grams, and its totals.

    ``rows`` has packed documents with row and id, ``trusted`` the ids of trusted
    documents and their chunks.  There are as many slices as chunks.
    """
    columns = "chunk int, slice int, small binary, large binary, all_trusted long, all_ngrams long"

    def count(part: pa.Table, good: pa.Table) -> pa.Table:
        if not part.num_rows:  # labels of documents that aren't there
            return pa.table({name: pa.array([], kind) for name, kind in (
                ("chunk", pa.int32()), ("slice", pa.int32()), ("small", pa.binary()), ("large", pa.binary()),
                ("all_trusted", pa.int64()), ("all_ngrams", pa.int64()), ("hashes", pa.binary()))})
        docs = _unpack_rows(part)
        lengths, hashes = _chunk_ngrams(docs, bits)
        is_trusted = pc.is_in(docs["id"], value_set=good["id"].combine_chunks()).to_numpy()
        of_trusted, trusted_counts = _count_sorted(hashes[np.repeat(is_trusted.astype(bool), lengths)])
        different, n_all = _count_sorted(hashes)
        n_trusted = np.zeros(len(different), np.int64)
        n_trusted[np.searchsorted(different, of_trusted)] = trusted_counts
        ends = [(i << bits) // chunks for i in range(1, chunks)]
        cuts = [0, *np.searchsorted(different, np.array(ends, dtype=np.uint64)), len(different)]
        parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        small, large = zip(*(_pack_counts(n_trusted[p], n_all[p]) for p in parts))
        return pa.table({
            "chunk": pa.array([part["chunk"][0].as_py()] * len(parts), pa.int32()),
            "slice": pa.array(range(len(parts)), pa.int32()),
            "small": pa.array(small, pa.binary()),
            "large": pa.array(large, pa.binary()),
            # Every slice hears of every chunk, and so knows the corpus's totals.
            "all_trusted": pa.array([int(trusted_counts.sum())] * len(parts), pa.int64()),
            "all_ngrams": pa.array([len(hashes)] * len(parts), pa.int64()),
            "hashes": pa.array([_pack(np.diff(different[p], prepend=np.uint64(0))) for p in parts], pa.binary())})

    def add_up(sent: pa.Table) -> pa.Table:
        def hashes() -> Iterator[np.ndarray]:  # a chunk's at a time; unpacking them twice is cheap
            return (np.cumsum(_unpack(h.as_py(), np.uint64), dtype=np.uint64) for h in sent["hashes"])

        different, _ = _count_sorted(np.concatenate(list(hashes())))
        sums = np.zeros((2, len(different)), np.int64)
        for part, small, large in zip(hashes(), sent["small"], sent["large"]):
            sums[:, np.searchsorted(different, part)] += _unpack_counts(small.as_py(), large.as_py())
        small, large = zip(*(_pack_counts(*sums[:, np.searchsorted(different, part)]) for part in hashes()))
        answers = {"small": pa.array(small, pa.binary()), "large": pa.array(large, pa.binary())}
        totals = {name: pa.array([pc.sum(sent[name]).as_py()] * sent.num_rows, pa.int64())
                  for name in ("all_trusted", "all_ngrams")}
        return pa.table({"chunk": sent["chunk"], "slice": sent["slice"]} | answers | totals)

    counts = rows.groupBy("chunk").cogroup(trusted.groupBy("chunk")).applyInArrow(
        count, f"{columns}, hashes binary")
    return counts.groupBy("slice").applyInArrow(add_up, columns)


def judge_against_labels(docs: DataFrame, labels: DataFrame, min_log_ratio: float = MIN_LOG_RATIO,
                         chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Add the measures, the score and the verdict to every row.

    Documents labelled as good quality are the trusted ones.  ``docs`` needs
    doc_id and text, ``labels`` doc_id and quality.  Repeated labels of a document
    count as good if one of them does; null ids match nothing.  Repeated documents
    are judged, and counted, row by row.  A null text counts as empty and fails, as
    it has too few words.  Columns of ``docs`` come back unchanged inside the struct
    column ``row``.
    """
    n_chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks, bits = 1 + n_chars // chunk_chars, max(HASH_BITS, n_chars.bit_length() + 8)

    def dealt(key: Column) -> Column:
        return F.pmod(key, F.lit(chunks)).cast("int").alias("chunk")

    hashed = F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.col("doc_id").cast("string")))
    rows = docs.select(whole_row(docs), hashed.alias("id"),
                       dealt(F.coalesce(hashed, F.xxhash64("text"))))
    packed = rows.mapInArrow(_pack_rows, "chunk int, docs binary")
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select(hashed.alias("id"), dealt(hashed)).distinct()

    def judge(part: pa.Table, answers: pa.Table) -> pa.Table:
        docs, answers = _unpack_rows(part), answers.sort_by("slice")
        lengths, hashes = _chunk_ngrams(docs, bits)
        n_trusted, n_all = np.concatenate([_unpack_counts(small.as_py(), large.as_py()) for small, large
                                           in zip(answers["small"], answers["large"])], axis=1)
        share = answers["all_trusted"][0].as_py() / max(1, answers["all_ngrams"][0].as_py())
        sums = sums_by_text(hashes, lengths, log_ratios(n_trusted, n_all, share), bits)
        del hashes, n_trusted, n_all
        measured = np.array([text_measures(text) for text in _texts(docs)], np.int64).reshape(-1, len(MEASURES))
        give_back_memory()
        return pa.table({"row": docs["row"]} | dict(zip(MEASURES, measured.T.copy()))
                        | {"log_ratio": sums / np.maximum(lengths, 1)})

    counts = count_ngrams(packed, good, chunks, bits)
    judged = packed.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        judge, T.StructType([rows.schema["row"], *(T.StructField(name, T.LongType()) for name in MEASURES),
                             T.StructField("log_ratio", T.DoubleType())]))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document: ``kept`` is what a corpus should keep."""
    judged = judge_against_labels(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                  read_table(spark, tables_dir, "labels"))
    return judged.select("row.doc_id", *MEASURES, "base_failed", "kept", "log_ratio")
