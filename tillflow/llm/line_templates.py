"""Line deduplication by log-template tree.

Sites print the same line with other names, dates and numbers in it. Lines are
sorted into a tree of fixed depth: first by their number of tokens, then by
their leading tokens. Within a leaf, a token that too few documents have at its
place is a variable field and becomes ``<*>``. Lines that then read alike are
one template. A template that many documents hold is boilerplate: its first
line in the corpus stays, all others are dropped.

Equal lines need no such tree. However short they are, and however many numbers
they hold, they are a template of their own unless a wider one covers them.

Counts are sums that combine before the shuffle, so a line on a third of all
pages costs one row per map task. Only places and hashes of lines move between
machines until the dropped places meet the texts, once, at the end.

* Lines are equal if their tokens are; blank lines are never dropped.
* A document counts once for a template, however many of its lines follow it.
* NULL and empty texts have no lines to drop and stay as they are.
* Rows that share a key and a text are one document; each gets the same result.
* The first line of a template is the one with the smallest key (NULL first), then the highest up.
* A text whose lines are all dropped becomes empty.
* Further columns of the input stay, save those named like the result's.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.columns import let, split_words
from tillflow.llm.work_tables import stored
from tillflow.sources.tables import read_table

WILDCARD = "<*>"


@dataclass(frozen=True)
class Tree:
    """Shape of the tree, and what counts as a template."""

    #: Leading tokens that choose a line's leaf, after their number.
    depth: int = 3
    #: Shorter lines say too little to be told from ordinary text, unless they are equal.
    min_tokens: int = 4
    #: Documents that a template, and a constant token in its leaf, must occur in.
    min_documents: int = 8
    #: Share of a template's tokens that must be constant, unless its lines are equal.
    min_constant: float = 0.6


def _masked(line: Column, tokens: Column) -> Column:
    """The tokens of a line; those with a digit are variable from the start."""
    masked = F.transform(tokens, lambda token: F.when(token.rlike("[0-9]"), WILDCARD).otherwise(token))
    return F.when(line.rlike("[0-9]"), masked).otherwise(tokens)


def _lines(documents: DataFrame, tree: Tree, key: str, text: str) -> DataFrame:
    """All lines but blank ones, with their place and tokens; ``leaf`` is NULL for those too short for the tree."""
    rows = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"),
                            F.posexplode(F.split(text, "\n")).alias("at", "line"))
    rows = rows.select("key", "version", "at", "line", split_words(F.col("line")).alias("words"))
    rows = rows.filter(F.size("words") > 0).select(
        "key", "version", "at", F.xxhash64("words").alias("exact"), _masked(F.col("line"), F.col("words")).alias("tokens"))
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, tree.depth))
    return rows.withColumns({"leaf": F.when(F.size("tokens") >= tree.min_tokens, leaf),
                             "line_hash": F.xxhash64("tokens")})


def _templates(busy_lines: DataFrame, tree: Tree) -> DataFrame:
    """``line_hash`` and ``template`` of the lines that follow a template with enough constants."""
    distinct = stored(busy_lines.groupBy("leaf", "line_hash").agg(
        F.any_value("tokens").alias("tokens"), F.count("*").alias("n")), "distinct-lines")
    tokens = distinct.select("leaf", "line_hash", "n", F.posexplode("tokens").alias("place", "token"))
    constant = (tokens.filter(F.col("token") != WILDCARD).groupBy("leaf", "place", "token")
                .agg(F.sum("n").alias("n")).filter(F.col("n") >= tree.min_documents)
                .select("leaf", "place", "token", F.lit(True).alias("constant")))
    fields = tokens.join(constant, ["leaf", "place", "token"], "left").groupBy("leaf", "line_hash").agg(
        F.sort_array(F.collect_list(F.struct("place", F.when(F.col("constant"), F.col("token")).alias("token"))))
        .alias("fields"))
    shares = F.size(F.filter("fields", lambda f: f["token"].isNotNull())) / F.size("fields")
    return fields.filter(shares >= tree.min_constant).select(
        "line_hash", F.xxhash64("leaf", "fields").alias("template"))


def repeated_lines(documents: DataFrame, tree: Tree = Tree(), key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The lines to drop: ``key``, ``version`` (hash of the text) and ``dropped``, their sorted places."""
    lines = _lines(documents, tree, key, text)
    places = stored(lines.drop("tokens"), "line-places")
    busy = stored(places.filter("leaf is not null").groupBy("leaf").count().filter(F.col("count") >= tree.min_documents).select("leaf"),
                  "line-leaves")
    templates = stored(_templates(lines.join(busy, "leaf", "left_semi"), tree), "line-templates")
    equal = places.groupBy("exact", "line_hash", F.col("leaf").isNull().alias("short")).count().filter(
        F.col("count") >= tree.min_documents)
    covered = equal.join(templates.select("line_hash", F.lit(False).alias("short")), ["line_hash", "short"], "left_anti")
    equal = stored(covered.select("exact"), "equal-lines")
    columns = ["template", "key", "version", "at"]
    matches = places.filter("leaf is not null").join(templates, "line_hash").select(columns).union(
        places.join(equal, "exact").withColumn("template", F.col("exact")).select(columns))
    found = matches.groupBy("template", "key", "version").agg(F.collect_set("at").alias("places"))
    found = stored(found, "line-matches")
    recurring = found.groupBy("template").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "version", F.array_min("places").alias("at"))).alias("first")
    ).filter(F.col("n") >= tree.min_documents)
    is_first = F.col("key").eqNullSafe(F.col("first.key")) & (F.col("version") == F.col("first.version"))
    dropped = F.when(is_first, F.array_remove("places", F.col("first.at"))).otherwise(F.col("places"))
    return (found.join(recurring, "template").select("key", "version", dropped.alias("places"))
            .groupBy("key", "version").agg(F.sort_array(F.flatten(F.collect_list("places"))).alias("dropped")))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted places ``dropped``, as slices between them."""
    def between(edges: Column) -> Column:
        return F.flatten(F.transform(F.slice(edges, F.lit(1), F.size(edges) - 1), lambda edge, k: F.slice(
            lines, edge + 2, F.get(edges, k + 1) - edge - 1)))

    return let(F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines))), between)


def drop_repeated_lines(documents: DataFrame, tree: Tree = Tree(), key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``documents`` with repeated template lines removed from their texts.

    Adds ``n_lines`` and ``n_lines_dropped``.
    """
    own = documents.drop("n_lines", "n_lines_dropped")
    dropped = repeated_lines(documents, tree, key, text).select(
        F.col("key").alias("_key"), F.col("version").alias("_version"), F.col("dropped").alias("_dropped"))
    joined = own.join(dropped, own[key].eqNullSafe(dropped["_key"]) & (F.xxhash64(own[text]) == dropped["_version"]),
                      "left")
    lines = F.split(F.col(text), "\n")
    rest = let(lines, lambda all_lines: F.array_join(_without(all_lines, F.col("_dropped")), "\n"))
    return joined.select(
        *[F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(rest).alias(text) if c == text else F.col(c)
          for c in own.columns],
        F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_lines_dropped"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the template lines that other documents repeat."""
    documents = read_table(spark, folder, "documents")
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_lines_dropped", "text")
