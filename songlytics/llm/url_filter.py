"""URL filters: host and path rules, and a character language model for the rest.

Rules judge the URLs they fit.  Those URLs also teach two variable-order Markov
models, one of accepted and one of rejected URLs: the chance of each character
after the ones before it.  Chances after a long context are smoothed with those
after a shorter one, and a character that was never seen after a long context is
judged by the longest one it was seen after.  A URL that no rule fits is judged by
the difference of its log-likelihoods under the two models, divided by its length,
against a threshold that is calibrated on the URLs the rules have judged.

Everything runs as built-in expressions.  Equal URLs are counted with their number
and scored once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm.tables import read_table, whole_row
from songlytics.session import materialize

#: (host, path, verdict); a rule fits its host, all subdomains, and paths that start like its own.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Characters of the longest n-gram: the judged one and those before it.
ORDER = 5
#: Weight of the shorter context's chance, in characters seen.
SMOOTHING = 2.0
#: Visible ASCII characters, one for all others, and the two ends of a URL.
ALPHABET = 97
#: Tables of n-grams with more rows are joined by key instead of being sent to every task.
SENT_ROWS = 1_000_000
OTHER, FIRST, LAST = "\u007f", "\u0001", "\u0002"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    chosen = F.lit(None)
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                       F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _ngrams(url: Column) -> Column:
    """One n-gram for each character of a URL and its end, with the characters before it."""
    padded = F.concat(F.lit(FIRST * (ORDER - 1)), F.regexp_replace(url, r"[^\x21-\x7E]", OTHER),
                      F.lit(LAST))
    return F.transform(F.sequence(F.lit(1), F.length(url) + 1),
                       lambda i: F.substring(padded, i, F.lit(ORDER)))


def _to_join(table: DataFrame) -> DataFrame:
    """A written table, marked to be sent to every task if it is small enough for that."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def train_models(urls: DataFrame) -> list[DataFrame]:
    """Log ratios of the accepted over the rejected model, for n-grams of 1 .. ORDER characters.

    ``urls`` has url, verdict and n, the number of times to count it.
    """
    counts = (urls.select("verdict", "n", F.explode(_ngrams(F.col("url"))).alias("gram"))
              .groupBy("gram").agg(*(F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0))
                                     .alias(v) for v in ("allow", "block"))))
    counts = materialize(counts, "url-ngrams")
    models: list[DataFrame] = []
    for length in range(1, ORDER + 1):
        grams = counts.groupBy(F.substring("gram", ORDER + 1 - length, length).alias("gram")).agg(
            F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = F.substring("gram", 1, length - 1).alias("context")
        totals = grams.groupBy(context).agg(F.sum("allow").alias("all_allow"),
                                            F.sum("block").alias("all_block"))
        grams = grams.withColumn("context", context).join(totals, "context")
        if models:
            shorter = models[-1].select(F.col("gram").alias("shorter"), F.col("p_allow").alias("q_allow"),
                                        F.col("p_block").alias("q_block"))
            grams = (grams.withColumn("shorter", F.substring("gram", 2, length - 1))
                     .join(_to_join(shorter), "shorter"))
        else:
            grams = grams.withColumns({f"q_{v}": F.lit(1.0 / ALPHABET) for v in ("allow", "block")})
        chance = {v: (F.col(v) + SMOOTHING * F.col(f"q_{v}")) / (F.col(f"all_{v}") + SMOOTHING)
                  for v in ("allow", "block")}
        models.append(materialize(grams.select(
            "gram", chance["allow"].alias("p_allow"), chance["block"].alias("p_block"),
            F.log(chance["allow"] / chance["block"]).alias(f"ratio_{length}")), "url-model"))
    return models


def score_urls(urls: DataFrame, models: list[DataFrame]) -> DataFrame:
    """(url, score): the mean log ratio over a URL's characters, each by its longest known n-gram."""
    grams = urls.select("url", F.explode(_ngrams(F.col("url"))).alias("whole"))
    different = grams.select("whole").distinct()
    for length, model in enumerate(models, start=1):
        known = model.select(F.col("gram").alias(f"gram_{length}"), f"ratio_{length}")
        different = (different.withColumn(f"gram_{length}", F.substring("whole", ORDER + 1 - length, length))
                     .join(_to_join(known), f"gram_{length}", "left"))
    ratio = F.coalesce(*(F.col(f"ratio_{n}") for n in range(ORDER, 0, -1)), F.lit(0.0))
    judged = materialize(different.select("whole", ratio.alias("ratio")), "url-ngram-ratios")
    return grams.join(_to_join(judged), "whole").groupBy("url").agg(F.avg("ratio").alias("score"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score at which accepted and rejected URLs are equally far off, in their own spread.

    Minus infinity, which accepts everything, unless the rules judged URLs both ways.
    """
    rows = {r["verdict"]: r for r in scored.where("verdict IS NOT NULL").groupBy("verdict").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if len(rows) < 2:
        return float("-inf")
    allow, block = rows["allow"], rows["block"]
    spread = allow["spread"] + block["spread"]
    share = block["spread"] / spread if spread else 0.5
    return block["mean"] + share * (allow["mean"] - block["mean"])


def filter_urls(pages: DataFrame, url: str = "url", carry: list[str] | None = None,
                rules=RULES) -> DataFrame:
    """Judge every row's URL: (row, host, path, rule, score, verdict).

    ``row`` holds the input's columns, or those named by ``carry``.  A null URL
    counts as empty: no host, no path, no rule, and a score of its own.
    """
    body = F.coalesce(F.col(url), F.lit(""))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    distinct = pages.select(body.alias("url")).groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    distinct = (distinct.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
                .select("url", "n", rule["verdict"].alias("verdict")))
    models = train_models(distinct.where("verdict IS NOT NULL"))
    scored = materialize(distinct.join(score_urls(distinct, models), "url"), "url-scores")
    threshold = calibrated_threshold(scored)
    rows = (pages.select(whole_row(pages, carry), body.alias("url"))
            .join(scored.select("url", "score"), "url", "left")
            .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
            .withColumn("fitting", rule))
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return rows.select("row", "host", "path", F.col("fitting.rule").alias("rule"), "score",
                       F.coalesce("fitting.verdict", by_model).alias("verdict"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL, with its host, path and the rule that decided, if any."""
    judged = filter_urls(read_table(spark, tables_dir, "pages"), carry=["page_id"])
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "score")
