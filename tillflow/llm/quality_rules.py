"""Line-first cleaning: remove bad lines, then reject documents that lose too much.

Web text mixes prose with menus, symbol runs and legal notices. Judging lines
before documents keeps a good article that carries a footer, and rejects a page
that is nothing but footer. Everything is a column expression on one row: a
document is judged where it is read, with no shuffle.

* A text that is NULL or has no words gets zero counts and is rejected.
* Repeated rows are judged alike, each on its own; an empty table gives an empty one.
* The result has the operator's columns only; join others by the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.columns import computed, let, split_words
from tillflow.sources.tables import read_table

#: Phrases of notices, in lower case; a short line that holds one is boilerplate.
BOILERPLATE = (
    "all rights reserved", "licensed under", "released under the", "terms of service", "terms of use",
    "privacy policy", "cookie policy", "use cookies", "enable javascript", "lorem ipsum", "click here to",
    "subscribe to our newsletter",
)
#: Whole lines that only lead to other pages, in lower case.
NAVIGATION = (
    "home", "menu", "about us", "contact us", "contact", "log in", "login", "sign in", "sign up", "register",
    "search", "share", "next", "previous", "next page", "previous page", "back to top", "read more", "skip to content",
)


@dataclass(frozen=True)
class Rules:
    """Thresholds of the line and document rules."""

    #: A document needs so many words.
    min_words: int = 50
    #: At most this share of the words may lie in three-word runs that occur again, in percent.
    max_repeated_percent: int = 50
    #: Share of marks such as ``# * $ % & | < > !`` in a line's characters; prose has next to none.
    max_marks_share: float = 0.05
    #: Notices are short; a long paragraph that mentions one stays.
    notice_chars: int = 200
    #: A document is rejected if its failing lines hold more than this share of its characters.
    max_lost_share: float = 0.5


def _repeated_words(words: Column) -> Column:
    """Words inside three-word runs that the text has twice or more, the first included.

    Each run becomes one number: the high bits of its hash, then its place in as
    many low bits as the text needs. Sorted, equal runs are neighbours; their
    words are compared too, so hashes that agree by chance don't count.
    """
    size = F.size(words)
    starts = F.when(size >= 3, F.sequence(F.lit(0), size - 3)).otherwise(F.array().cast("array<int>"))
    places = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(size))) - 1

    def run(at: Column) -> Column:
        return F.slice(words, at.cast("int") + 1, 3)

    def again(mask: Column) -> Column:
        numbers = F.sort_array(F.transform(starts, lambda at: F.xxhash64(
            F.get(words, at), F.get(words, at + 1), F.get(words, at + 2)).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(at)))

        def both(one: Column, other: Column) -> Column:
            one_at, other_at = one.bitwiseAND(mask), other.bitwiseAND(mask)
            return F.when((one.bitwiseOR(mask) == other.bitwiseOR(mask)) & (run(one_at) == run(other_at)),
                          F.array(one_at, other_at))

        pairs = let(numbers, lambda found: F.zip_with(
            F.slice(found, F.lit(1), F.greatest(F.size(found) - 1, F.lit(0))), F.slice(found, F.lit(2), F.size(found)),
            both))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))))

    def covered(found: Column) -> Column:
        """Each run adds the words up to the next one, three at most."""
        steps = F.transform(found, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(found, k + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return let(let(places, again), covered)


def _line_fails(line: Column, rules: Rules) -> Column:
    marks = F.length(F.regexp_replace(line, r"[^#*$%&|<>!]+", ""))
    low = F.lower(F.trim(line))
    punctuation = marks > rules.max_marks_share * F.length(line)
    navigation = low.isin(*NAVIGATION)
    boilerplate = low.rlike("|".join(BOILERPLATE))
    return punctuation | ((F.length(line) <= rules.notice_chars) & (navigation | boilerplate))


def judge_documents(documents: DataFrame, rules: Rules = Rules(), key: str = "doc_id", text: str = "text",
                    carry: bool = False) -> DataFrame:
    """Judge every document; one row for each row of the input.

    Returns ``doc_id``, the measures ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (too few words or
    too much repetition), ``kept``, ``n_lines``, ``n_lines_removed`` and
    ``clean_text``, the text without its failing lines. With ``carry``, all
    columns of the input come along as the struct ``row``.
    """
    own = F.struct(*[documents[c] for c in documents.columns]) if carry else F.lit(None)
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), own.alias("row"))
    body = F.coalesce("text", F.lit(""))
    rows = computed(rows, {"words": split_words(body), "lines": F.split(body, "\n")})
    full = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    good = F.filter("lines", lambda line: ~_line_fails(line, rules))
    rows = computed(rows, {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": let(full, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("words")),
        "good": good})
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words"))
    clean = F.when(F.col("text").isNotNull(), F.array_join("good", "\n"))
    kept = ~failed & (F.length(clean) >= (1 - rules.max_lost_share) * F.length("text"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        kept.alias("kept"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("good")).cast("long").alias("n_lines_removed"), clean.alias("clean_text"), *(["row"] if carry else []))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    return judge_documents(read_table(spark, folder, "documents")).drop("clean_text")
