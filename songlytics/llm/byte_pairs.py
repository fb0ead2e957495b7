"""Byte-level BPE encoding and decoding with forced boundaries.

A vocabulary leaves many byte pairs out: no token contains a letter followed by
a space, for example.  A merge can never join the two bytes of such a pair, so a
text can be cut there and the fragments encoded on their own; their ids in order
are the ids of the whole text.  However long a text is, only a few words of it are
merged at a time.

The tokenizer also splits a text into words by a pattern before it merges bytes.
The pattern looks across some borders, such as the end of a run of spaces, so
only pairs of a visible ASCII character and a white-space byte are used as cuts:
the pattern always starts a new word there, whatever surrounds it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlytics.llm.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies of this family split a text into words.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Of the possible cuts, one in each stretch of so many bytes is made.
FRAGMENT_BYTES = 256
#: Texts are handed to Spark in pieces of about this many tokens.
TOKENS_PER_BATCH = 2_000_000


@lru_cache(maxsize=1)
def byte_of_character() -> dict[str, int]:
    """The printable stand-in that byte-level vocabularies use for every byte.

    Visible Latin-1 characters stand for themselves; the other bytes follow in
    order from U+0100.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes each token id stands for."""
    model = json.loads(tokenizer_json)
    to_byte = byte_of_character()
    by_id = {i: bytes(to_byte[c] for c in token) for token, i in model["model"]["vocab"].items()}
    by_id |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


def forced_boundaries(vocabulary: Iterable[bytes]) -> np.ndarray:
    """A 256 x 256 table: True where a text may be cut between two bytes."""
    joined = np.zeros((256, 256), dtype=bool)
    for token in vocabulary:
        codes = np.frombuffer(token, dtype=np.uint8)
        joined[codes[:-1], codes[1:]] = True
    usable = np.zeros((256, 256), dtype=bool)
    usable[0x21:0x7F, [0x20, *range(0x09, 0x0E)]] = True
    return usable & ~joined


def split_fragments(data: bytes, cuts: np.ndarray, stretch: int = FRAGMENT_BYTES) -> list[bytes]:
    """The fragments of a text between forced boundaries: the first of every ``stretch`` bytes."""
    codes = np.frombuffer(data, dtype=np.uint8)
    at = np.flatnonzero(cuts[codes[:-1], codes[1:]]) + 1
    at = at[np.diff(at // stretch, prepend=-1) > 0].tolist()
    return [data[a:b] for a, b in zip([0, *at], [*at, len(data)])]


class FragmentEncoder:
    """Encodes texts fragment by fragment.

    The vocabulary's ids must follow the order of its merges, as they do in
    byte-level vocabularies: an id is then also the merge's priority.
    """

    def __init__(self, tokenizer_json: str):
        special = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        vocabulary = token_bytes(tokenizer_json)
        ranks = {t: i for i, t in enumerate(vocabulary) if i not in special.values()}
        self.encoding = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.special = list(special)
        self.cuts = forced_boundaries(vocabulary)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of one text; no text has none."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        if any(s in text for s in self.special):
            encode = partial(self.encoding.encode, allowed_special="all")
        else:
            encode = self.encoding.encode_ordinary
        fragments = split_fragments(text.encode(), self.cuts)
        return np.concatenate([np.array(encode(f.decode()), dtype=np.int32) for f in fragments])


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array, *without: str) -> pa.RecordBatch:
    gone = {n.lower() for n in (name, *without)}
    kept = [i for i, n in enumerate(batch.schema.names) if n.lower() not in gone]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), values],
                                      names=[*(batch.schema.names[i] for i in kept), name])


def _schema_with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema if f.name.lower() != name.lower()),
                         T.StructField(name, kind)])


def encode_texts(df: DataFrame, tokenizer_json: str, text: str = "text",
                 tokens: str = "tokens", keep_text: bool = True) -> DataFrame:
    """Add the token ids of each row's text as an array<int> column.

    Ids equal those of the tokenizer applied to the whole text, special tokens
    written out in a text included.  A null or empty text has no ids.  Every
    other column passes through; one already named like ``tokens`` is replaced.
    Without ``keep_text`` the text is left out, which spares the memory to send it back.
    """
    dropped = () if keep_text else (text,)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder(tokenizer_json)
        for batch in batches:
            first, held, ids = 0, 0, []
            column = batch.column(batch.schema.get_field_index(text))
            for row in range(batch.num_rows):
                ids.append(encoder.encode(column[row].as_py()))
                held += len(ids[-1])
                if held >= TOKENS_PER_BATCH or row == batch.num_rows - 1:
                    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(offsets),
                                                     pa.array(np.concatenate(ids)))
                    yield _with_column(batch.slice(first, len(ids)), tokens, lists, *dropped)
                    first, held, ids = row + 1, 0, []

    return df.mapInArrow(encode, _schema_with(df.drop(*dropped), tokens, T.ArrayType(T.IntegerType())))


def _ids_of(tokens: pa.ListScalar) -> list[int]:
    return tokens.values.drop_null().to_numpy().tolist() if tokens.is_valid else []


def decode_tokens(df: DataFrame, tokenizer_json: str, tokens: str = "tokens",
                  text: str = "text") -> DataFrame:
    """Add the text that each row's token ids stand for; null ids give an empty text.

    Special tokens are written out, and bytes that form no character become
    U+FFFD.  A column already named like ``text`` is replaced.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(tokenizer_json)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(tokens))
            texts = [b"".join(map(table.__getitem__, _ids_of(column[row])))
                     .decode("utf-8", "replace") for row in range(batch.num_rows)]
            yield _with_column(batch, text, pa.array(texts, pa.string()))

    return df.mapInArrow(decode, _schema_with(df, text, T.StringType()))


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's definition from ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as file:
        return file.read()


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; per document its token count and digests.

    ``ids_sha256`` covers the decimal ids joined by commas, ``decoded_sha256``
    the decoded text, so both can be compared across runs and tokenizers.
    """
    tokenizer_json = read_tokenizer()
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, tokenizer_json, keep_text=False)
    decoded = decode_tokens(encoded, tokenizer_json)
    return decoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
