"""URL filtering: explicit rules first, then gradient-boosted trees on lexical features.

A crawler must decide on a page before fetching it, from the address alone. The
trees see its length, depth, digit ratio, entropy, numbers of parameters and
hyphens, and how often its host's suffix was bad among the labelled addresses.

The suffixes are counted over all labelled addresses, so that rare ones have
their share too; only the trees are fitted to a bounded sample. Scoring is one
pass over all rows in the JVM.

* NULL addresses, and those without ``://``, have an empty host and path; the trees judge them too.
* With labels of one kind only, or none, there is nothing to learn: every address is allowed.
* Repeated rows are judged alike; further columns of the input are left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.columns import computed, let
from tillflow.llm.work_tables import stored
from tillflow.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host with its subdomains, from a path on."""

    verdict: str
    host: str
    path: str = "/"


#: Areas that a language or topic crawl has settled by hand.
RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Words in the names of hosts that exist for spam or advertising; they label addresses for training.
BAD_HOST_WORDS = ("pills", "casino", "bets", "spam", "ads", "porn", "viagra", "loans", "track")

FEATURES = ("length", "host_length", "depth", "digit_ratio", "entropy", "n_params", "n_hyphens", "n_labels",
            "suffix_bad_share", "suffix_log_count")


@dataclass(frozen=True)
class Training:
    """Size of the training sample and shape of the trees."""

    #: The trees are fitted to at most about so many labelled addresses, chosen by a hash of the address.
    max_rows: int = 50_000
    trees: int = 20
    depth: int = 4
    seed: int = 7
    #: Addresses at or above this probability are blocked.
    threshold: float = 0.5


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z in lower case) and ``path``; both empty where there is no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(F.col(url), r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.withColumns({"host": F.coalesce(F.translate(host, upper, lower), F.lit("")),
                              "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))})


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``rule`` (host and path) and ``verdict``; NULL if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r.host + r.path))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in reversed(ordered):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    def of(chars: Column) -> Column:
        shares = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda x: x == c)) / F.size(chars))
        return F.aggregate(shares, F.lit(0.0), lambda total, share: total - share * F.log2(share))

    return F.when(F.length(text) > 0, let(F.split(text, ""), of)).otherwise(0.0)


def _suffix(parts: Column) -> Column:
    """The last three labels of a host."""
    return F.concat_ws(".", F.slice(parts, F.greatest(F.size(parts) - 2, F.lit(1)), 3))


def _lexical(pages: DataFrame, url: str) -> DataFrame:
    address = F.coalesce(F.col(url), F.lit(""))
    parts = F.split("host", r"\.")
    return computed(pages, {
        "suffix": _suffix(parts),
        "length": F.length(address).cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": F.size(F.array_remove(F.split("path", "/"), "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(address, "[^0-9]+", "")) / F.greatest(F.length(address), F.lit(1)),
        "entropy": _entropy(F.col("host")),
        "n_params": F.length(F.regexp_replace(address, "[^=]+", "")).cast("double"),
        "n_hyphens": F.length(F.regexp_replace("host", "[^-]+", "")).cast("double"),
        "n_labels": F.size(parts).cast("double")})


def host_word_labels(pages: DataFrame, url: str = "url") -> DataFrame:
    """Labelled addresses: ``url`` and ``bad``, 1 where a word of the host's name is a known bad one."""
    words = F.split("host", "[^a-z0-9]+")
    bad = F.arrays_overlap(words, F.array(*[F.lit(word) for word in BAD_HOST_WORDS]))
    return with_parts(pages.select(F.col(url).alias("url")).distinct()).filter("host <> ''").select(
        "url", bad.cast("double").alias("bad"))


class UrlModel:
    """Boosted trees and the suffix statistics that they were trained with."""

    def __init__(self, trees: object | None, suffixes: DataFrame | None, training: Training):
        self.trees, self.suffixes, self.training = trees, suffixes, training

    def score(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """``pages`` with ``host``, ``path``, the features and ``bad_probability``."""
        rows = _lexical(with_parts(pages, url), url)
        if self.trees is None or self.suffixes is None:
            return rows.withColumn("bad_probability", F.lit(0.0))
        rows = rows.join(self.suffixes, "suffix", "left").fillna(0.0, ["suffix_bad_share", "suffix_log_count"])
        scored = self.trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))
        return scored.withColumn("bad_probability", F.get(vector_to_array("probability"), F.lit(1)))


def train(labelled: DataFrame, training: Training = Training()) -> UrlModel:
    """Fit the trees on ``url`` and ``bad`` (0 or 1).

    The suffix statistics of a training row leave out that row, so the trees
    don't learn to read its own label from them.
    """
    suffix = _suffix(F.split("host", r"\.")).alias("suffix")
    sums = stored(with_parts(labelled).groupBy(suffix).agg(F.sum("bad").alias("bad_sum"), F.count("*").alias("n")),
                  "suffix-labels")
    suffixes = sums.select("suffix", (F.col("bad_sum") / F.col("n")).alias("suffix_bad_share"),
                           F.log1p("n").alias("suffix_log_count"))
    total = sums.agg(F.sum("n")).first()[0] or 0
    share = min(1.0, training.max_rows / max(total, 1))
    picked = labelled.filter(F.pmod(F.xxhash64("url", F.lit(training.seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = _lexical(with_parts(picked), "url").cache()
    kinds = {row["bad"] for row in rows.select("bad").distinct().limit(2).collect()}
    if len(kinds) < 2:
        return UrlModel(None, None, training)
    held_out = rows.join(sums, "suffix").withColumns({
        "suffix_bad_share": (F.col("bad_sum") - F.col("bad")) / F.greatest(F.col("n") - 1, F.lit(1)),
        "suffix_log_count": F.log1p("n")})
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(held_out).select("features", "bad")
    trees = GBTClassifier(labelCol="bad", maxIter=training.trees, maxDepth=training.depth, seed=training.seed).fit(table)
    return UrlModel(trees, suffixes, training)


def judge_urls(pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = RULES, key: str = "page_id",
               url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_probability`` of every row."""
    rows = model.score(pages.select(F.col(key).alias("page_id"), F.col(url).alias("url")))
    rows = computed(rows, {"fit": rule_for(F.col("host"), F.col("path"), rules)})
    learned = F.when(F.col("bad_probability") >= model.training.threshold, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                       F.coalesce("fit.verdict", learned).alias("verdict"), "bad_probability")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address alone."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, train(host_word_labels(pages)))
