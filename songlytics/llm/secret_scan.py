"""Secret scans with a ledger of scanned contents.

Texts are addressed by the SHA-256 of their content, so a text that stands in
many places, or comes back in a later delivery, is one blob.  The ledger records
which blobs were scanned with which version of the rules and what was found.  A
scan reads only blobs that the ledger has no entry for, adds theirs, and then
joins the findings to every row that has the blob's content.

Everything runs as built-in expressions.  Spark's pattern functions return
matches but not their places; the places follow from the lengths of the matches
and of the gaps between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm.tables import read_table, whole_row
from songlytics.session import scratch_path


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and how many characters a group must have."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


PEM_LABEL = r"[A-Z ]{0,40}PRIVATE KEY-----"
#: What may stand between a key's lines: white space, escaped line ends, and marks of quotes and comments.
PEM_GAP = r"""(?:[\s>#*|"',]|\\[nr])"""
#: From the first line of a key to its last.  Where that is missing, to the end of the
#: lines in Base64, of which the last may be short.
PEM_KEY = (rf"-----BEGIN {PEM_LABEL}(?:(?:[^-]|-(?!----))*+-----END {PEM_LABEL}"
           rf"|(?:{PEM_GAP}*+(?:Proc-Type|DEK-Info):[^\n\\]*+)*+(?:{PEM_GAP}*+[A-Za-z0-9+/=]{{16,}}+)++"
           rf"(?:{PEM_GAP}++(?:[A-Za-z0-9+/=]{{4}}){{1,3}}+(?=[\s\\\"']|\z))?+|)")

#: In the order in which spans with the same start are listed.
RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*"""
                         r"""["']?([A-Za-z0-9+/_.=-]+)""", group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", PEM_KEY),
)
#: Counted and digested on their own in the documents' report.
BASE_KINDS = ("assign", "access", "hex")
#: Raise with any change of the rules: every blob is then scanned again.
RULES_VERSION = 2

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
LEDGER_SCHEMA = f"blob string, rules_version int, spans {SPANS}"


def rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Where a rule matches: leftmost matches that don't overlap, in code points.

    Matches whose group is too short are found first and then left out, so they
    still hide what lies inside them.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    sized = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"),
                         sized.alias("sized"))
    empty = F.array().cast(SPANS)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        long_enough = F.length(part["sized"]) >= rule.min_length  # null after the last match
        return F.struct(end.alias("at"),
                        F.when(long_enough, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    found = F.aggregate(parts, start, add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(empty)


def find_secrets(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """All spans of all rules in a text, by start and then by the rules' order."""
    return F.array_sort(F.concat(*(rule_spans(text, rule, i) for i, rule in enumerate(rules))))


def scan_with_ledger(docs: DataFrame, ledger: str, text: str = "text",
                     carry: list[str] | None = None, rules: tuple[SecretRule, ...] = RULES,
                     rules_version: int = RULES_VERSION) -> DataFrame:
    """Scan what the ledger lacks, record it there, and return every row's findings.

    ``ledger`` is a folder of Parquet files that all executors can read; it may
    not exist yet.  The result holds the input's columns, or those named by
    ``carry``, in the struct ``row``, with ``blob`` and ``spans``.  A null text counts as empty.  Rows with equal
    texts share one scan and get the same spans.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    known = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
             .where(F.col("rules_version") == rules_version))
    blobs = (docs.select(F.sha2(body, 256).alias("blob"), body.alias("body"))
             .join(known.select("blob"), "blob", "left_anti").dropDuplicates(["blob"]))
    (blobs.select("blob", F.lit(rules_version).alias("rules_version"),
                  find_secrets(F.col("body"), rules).alias("spans"))
     .write.mode("append").parquet(ledger))
    found = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
             .where((F.col("rules_version") == rules_version) & (F.size("spans") > 0))
             .select("blob", "spans").dropDuplicates(["blob"]))
    rows = docs.select(whole_row(docs, carry), F.sha2(body, 256).alias("blob"))
    return (rows.join(found, "blob", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(SPANS))))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by a mark; overlapping spans become one."""
    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return (F.when(span["end"] <= state["at"], state)
                .when(span["start"] < state["at"],
                      F.struct(span["end"].alias("at"), state["out"].alias("out")))
                .otherwise(F.struct(span["end"].alias("at"),
                                    F.concat(state["out"], gap, F.lit(mark)).alias("out"))))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace,
                       lambda state: F.concat(state["out"], F.substring(
                           text, state["at"] + 1, F.length(text))))


def redact_documents(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by a mark.

    A column ``n_chars`` is set to the new length; texts without secrets, null
    ones too, stay as they are.
    """
    found = scan_with_ledger(docs, ledger, text)
    clean = F.when(F.size("spans") > 0, redact(F.col(f"row.{text}"), F.col("spans"))).otherwise(F.col(f"row.{text}"))
    columns = {text: clean} | ({"n_chars": F.length(clean).cast(docs.schema["n_chars"].dataType)}
                               if "n_chars" in docs.columns else {})
    return found.select(*(F.when(F.size("spans") > 0, columns[c]).otherwise(F.col(f"row.`{c}`")).alias(c)
                          if c in columns else F.col(f"row.`{c}`") for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets of each kind, their places, and a digest to compare scans by.

    The scan starts a ledger of its own; pass a lasting one to
    ``scan_with_ledger`` to scan only what is new.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_with_ledger(docs, scratch_path(spark, "secret-ledger"), carry=["doc_id"])
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long")
              .alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("row.doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
