"""A training corpus made from raw documents: the stages in order, and how to run them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm import byte_pairs, mixing, quality, secret_scan, simhash
from songlytics.llm.tables import read_table
from songlytics.session import materialize, scratch_path


#: Characters that the quality rules take at a time.  Rows carry all their columns here, so it is less
#: than when texts are judged alone; the verdicts are the same.
QUALITY_CHUNK_CHARS = 8_000_000


def drop_poor_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    judged = quality.judge_against_labels(docs, read_table(spark, tables_dir, "labels"),
                                          chunk_chars=QUALITY_CHUNK_CHARS)
    return judged.where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark; the documents stay."""
    return secret_scan.redact_documents(docs, scratch_path(spark, "secret-ledger"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to meet its target, and shuffle them."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The finished corpus: every document with its token ids."""
    docs = docs.select("doc_id", "source", "lang", "text")
    encoded = byte_pairs.encode_texts(docs, byte_pairs.read_tokenizer(), keep_text=False)
    return encoded.select("doc_id", "source", "lang", "tokens",
                          F.size("tokens").alias("n_tokens"))


STAGES = [
    ("quality rules", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the documents; each starts from the written result of the last."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
