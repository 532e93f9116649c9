"""Phrases: words that stand together more often than apart.

Every run of one to four words gets a Rabin-Karp fingerprint, taken from prefix
polynomials over the bytes of many texts at once. A shuffle adds up equal
fingerprints; each keeps a pointer to one of its occurrences. Only what is
frequent is then read back from the text the pointer leads to. A second hash, whose
smallest and greatest value travel with each fingerprint, shows where different
phrases met in one; those are counted again by their text.

A phrase can't be frequent unless its parts are. So words are counted first, then
pairs of frequent words, then longer runs of frequent pairs. The filter between
these steps has a fixed size: it may let rare phrases through, which are counted
and dropped, but never holds back a frequent one.

* A NULL text has no words; a NULL language counts as ``und``.
* Repeated rows count as often as they stand in the table; further columns are left out.
* An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.bit_table import bit_table, perhaps_in
from tillflow.llm.columns import only
from tillflow.llm.word_arrays import Words, find_words, group_starts, mix, runs, slices, word_class
from tillflow.llm.work_tables import stored
from tillflow.sources.tables import read_table

#: A phrase ends at these; within it, words are split at spaces and tabs.
STOPS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
LONGEST = 4
#: Runs of words that a task adds up before it passes them on.
GATHERED = 1 << 19
#: Bits of a pointer that give the place in the text; the others tell texts apart.
PLACE_BITS = 30
_U64 = np.uint64
_WORDS = word_class(SPACES + STOPS, fold_case=True)
_STOPS = np.isin(np.arange(256), list(STOPS))
_COUNTS = "key bigint, n bigint, at bigint, low bigint, high bigint"


@dataclass(frozen=True)
class Collocations:
    """Which phrases count, and which of them are returned."""

    #: Occurrences that a phrase needs.
    least: int = 30
    #: A phrase goes if a longer one around it has this percentage of its occurrences.
    covered: int = 80
    #: Phrases returned for each language.
    top: int = 2000
    #: Bits of a fingerprint.
    bits: int = 60


class Fingerprints:
    """The runs of words of some texts, by the place of their first word.

    ``tints`` has a number for each text's language, so that equal phrases of two
    languages have different keys.
    """

    def __init__(self, texts: pa.Array, tints: np.ndarray, bits: int):
        self.words: Words = find_words(texts, _WORDS)
        self.text_of = self.words.text_of()
        self.tint = tints[self.text_of]
        self.shift = _U64(64 - bits)
        stops = np.zeros(len(self.words.data) + 1, dtype=np.int32)
        np.cumsum(_STOPS[self.words.data], out=stops[1:])
        start, end = self.words.start, self.words.end
        #: Whether a word and the next one belong to one piece of a text.
        self.joined = np.zeros(len(start), dtype=bool)
        self.joined[:-1] = (self.text_of[1:] == self.text_of[:-1]) & (stops[start[1:]] == stops[end[:-1]])

    def inside(self, length: int) -> np.ndarray:
        """Whether a run of ``length`` words that begins here lies in one piece."""
        whole = np.ones(len(self.joined), dtype=bool)
        for k in range(length - 1):
            whole[:len(whole) - k] &= self.joined[k:]
            whole[len(whole) - k:] = False
        return whole

    def keys(self, length: int) -> np.ndarray:
        """Fingerprints of all runs of ``length`` words, with the length in their last bits."""
        hashes, _ = runs(self.words, length)
        return mix(hashes + self.tint) >> self.shift << _U64(3) | _U64(length)

    def checks(self, length: int) -> np.ndarray:
        """Second hashes of the same runs."""
        hashes, total = self.words.hashes, np.zeros(len(self.words.hashes), dtype=_U64)
        for k in range(min(length, len(hashes))):
            total[:len(hashes) - k] += mix(hashes[k:] + _U64(k + 1))
        return total

    def places(self) -> np.ndarray:
        """The number of each word in its text."""
        return np.arange(len(self.text_of)) - self.words.first[self.text_of]

    def phrase(self, at: int, length: int) -> str:
        """The text of a run, A-Z in lower case, with single spaces."""
        found = (self.words.data[self.words.start[i]:self.words.end[i]].tobytes() for i in range(at, at + length))
        return b" ".join(word.lower() for word in found).decode("utf-8", "replace")


def _added_up(parts: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each key: occurrences, least pointer, least and greatest check."""
    key, n, at, check = np.concatenate(parts, axis=1)
    order = np.argsort(key)
    key, check = key[order], check[order].view(np.int64)
    first = group_starts(key)

    def each(function: np.ufunc, values: np.ndarray) -> pa.Array:
        return pa.array(function.reduceat(values, first) if len(first) else values[:0], pa.int64())

    return pa.RecordBatch.from_arrays([
        pa.array(key[first].view(np.int64)), each(np.add, n[order].view(np.int64)),
        each(np.minimum, at[order].view(np.int64)), each(np.minimum, check), each(np.maximum, check)],
        names=["key", "n", "at", "low", "high"])


def _total_key(tints: np.ndarray) -> np.ndarray:
    """The key under which all words of a language are counted; its last bits are 0."""
    return tints >> _U64(4) << _U64(3)


def _key_table(rows: DataFrame) -> np.ndarray:
    """A membership table of keys, without the bits that hold the length."""
    return bit_table(rows.select(F.shiftright("key", 3).alias("key")), "key")


def _perhaps(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return perhaps_in(table, keys >> _U64(3))


def _counted(texts: DataFrame, lengths: tuple[int, ...], shape: Collocations, frequent: np.ndarray | None) -> DataFrame:
    """Occurrences of all runs whose next shorter level is ``frequent``; with words come the totals of each language."""
    sent, words = texts.sparkSession.sparkContext.broadcast(frequent), frequent is None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                tints = part.column("tint").to_numpy().view(_U64)
                marks = part.column("mark").to_numpy().view(_U64) << _U64(PLACE_BITS)
                found = Fingerprints(part.column("text"), tints, shape.bits)
                at = marks[found.text_of] | found.places().astype(_U64)
                known = np.ones(len(at), dtype=bool)
                if words:
                    sizes = np.diff(found.words.first).astype(_U64)
                    full = sizes > 0
                    parts.append(np.stack([_total_key(tints), sizes, marks, np.zeros_like(marks)])[:, full])
                else:
                    known = _perhaps(sent.value, found.keys(lengths[0] - 1)) & found.inside(lengths[0] - 1)
                for length in lengths:
                    good = found.inside(length)
                    for k in range(1 if words else length - lengths[0] + 2):
                        good[:len(good) - k] &= known[k:]
                    ones = np.ones(int(good.sum()), dtype=_U64)
                    parts.append(np.stack([found.keys(length)[good], ones, at[good], found.checks(length)[good]]))
                    waiting += len(ones)
                if waiting >= GATHERED:
                    yield _added_up(parts)
                    parts, waiting = [], 0
        if parts:
            yield _added_up(parts)

    sums = texts.select("text", "tint", "mark").mapInArrow(count, _COUNTS).groupBy("key").agg(
        F.sum("n").alias("n"), F.min("at").alias("at"), F.min("low").alias("low"), F.max("high").alias("high"))
    return stored(sums.filter((F.col("n") >= shape.least) | (F.col("key") % 8 == 0)), "frequent-phrases")


def _read_back(texts: DataFrame, frequent: DataFrame, shape: Collocations) -> DataFrame:
    """``lang``, ``phrase``, ``size``, ``n``, ``key`` and ``alone`` of frequent fingerprints, from the text.

    The least pointer of a phrase leads to the text with the smallest mark, so that
    few texts serve most phrases. ``alone`` is false where phrases share a fingerprint.
    """
    wanted = frequent.withColumn("mark", F.shiftrightunsigned("at", PLACE_BITS)).groupBy("mark").agg(
        F.collect_list(F.struct("key", "n", "at", "low", "high")).alias("wanted"))  # no more than the text has runs
    wanted = stored(wanted, "wanted-phrases")
    sent = texts.sparkSession.sparkContext.broadcast(bit_table(wanted, "mark"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(perhaps_in(sent.value, batch.column("mark").to_numpy().view(_U64))))

    picked = texts.select("copy", "mark", "tint", "lang", "text").mapInArrow(
        pick, "copy bigint, mark bigint, tint bigint, lang string, text string")
    once = picked.groupBy("copy").agg(*[F.any_value(c).alias(c) for c in ("mark", "tint", "lang", "text")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for begin, end in slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                found = Fingerprints(part.column("text"), part.column("tint").to_numpy().view(_U64), shape.bits)
                totals = _total_key(part.column("tint").to_numpy().view(_U64)).tolist()
                keys = [found.keys(length) if length else None for length in range(LONGEST + 1)]
                checks = [found.checks(length).view(np.int64) if length else None for length in range(LONGEST + 1)]
                fit = [found.inside(length) if length else None for length in range(LONGEST + 1)]
                for i, (lang, asked) in enumerate(zip(part.column("lang").to_pylist(), part.column("wanted").to_pylist(),
                                                      strict=True)):
                    for one in asked:
                        length, at = one["key"] % 8, int(found.words.first[i]) + one["at"] % (1 << PLACE_BITS)
                        if not length and one["key"] == totals[i]:
                            rows.append((lang, None, 0, one["n"], one["key"], True))
                        elif length and at < found.words.first[i + 1] and fit[length][at] and keys[length][at] == one["key"]:
                            alone = one["low"] == one["high"] == checks[length][at]
                            rows.append((lang, found.phrase(at, length), length, one["n"], one["key"], bool(alone)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(
                    (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()))],
                names=["lang", "phrase", "size", "n", "key", "alone"])

    return once.join(wanted, "mark").select("tint", "lang", "text", "wanted").mapInArrow(
        read, "lang string, phrase string, size int, n bigint, key bigint, alone boolean").dropDuplicates(["key"])


def _counted_by_text(texts: DataFrame, shared: DataFrame, shape: Collocations) -> DataFrame:
    """The phrases behind fingerprints that several share, counted by their text."""
    sent = texts.sparkSession.sparkContext.broadcast(_key_table(shared))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                found = Fingerprints(part.column("text"), part.column("tint").to_numpy().view(_U64), shape.bits)
                keys, langs, phrases, sizes = [], [], [], []
                for length in range(1, LONGEST + 1):
                    at = np.flatnonzero(found.inside(length) & _perhaps(sent.value, found.keys(length)))
                    keys.append(found.keys(length)[at].view(np.int64))
                    langs.append(found.text_of[at])
                    phrases += [found.phrase(i, length) for i in at.tolist()]
                    sizes += [length] * len(at)
                yield pa.RecordBatch.from_arrays([
                    part.column("lang").take(pa.array(np.concatenate(langs))), pa.array(phrases, pa.string()),
                    pa.array(sizes, pa.int32()), pa.array(np.concatenate(keys))], names=["lang", "phrase", "size", "key"])

    counts = texts.select("tint", "lang", "text").mapInArrow(count, "lang string, phrase string, size int, key bigint")
    counts = counts.groupBy("lang", "phrase", "size", "key").agg(F.count("*").alias("n"))
    return counts.join(shared.select("key"), "key", "left_semi").filter(F.col("n") >= shape.least)


def frequent_phrases(documents: DataFrame, shape: Collocations = Collocations(), lang: str = "lang",
                     text: str = "text") -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words) and ``n`` of all frequent runs of one to four words.

    The rows of size 0 hold the number of all words of each language.
    """
    texts = only(documents, {"lang": lang, "text": text}).filter("text is not null")
    texts = texts.withColumn("lang", F.coalesce("lang", F.lit("und")))
    texts = texts.withColumn("copy", F.xxhash64("lang", "text")).withColumns({
        "tint": F.xxhash64("lang"), "mark": F.shiftrightunsigned("copy", PLACE_BITS + 1)})
    words = _counted(texts, (1,), shape, None)
    pairs = _counted(texts, (2,), shape, _key_table(words))
    longer = _counted(texts, (3, 4), shape, _key_table(pairs))
    found = stored(_read_back(texts, words.union(pairs).union(longer), shape), "phrases")
    columns = ["lang", "phrase", "size", "n"]
    shared = found.filter("not alone")
    if shared.isEmpty():
        return found.select(columns)
    return stored(found.filter("alone").select(columns).union(
        _counted_by_text(texts, shared, shape).select(columns)), "phrases")


def _joined(words: Column, first: int, size: int) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def _weakest_cuts(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """For each candidate the cut with the lowest score: ``score``, ``l`` and ``r``."""
    words = F.split("phrase", " ")
    halves = [F.when(F.col("size") > k, F.struct(F.lit(2 * k + side).alias("half"), half.alias("part")))
              for k in range(1, LONGEST) for side, half in enumerate((_joined(words, 1, k), F.array_join(
                  F.slice(words, k + 1, LONGEST), " ")))]
    parts = candidates.select("lang", "phrase", "n", F.inline(F.filter(F.array(*halves), lambda half: half.isNotNull())))
    counts = phrases.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("n").alias("part_n"))
    counted = parts.join(counts, (F.col("lang") == F.col("_lang")) & (F.col("part") == F.col("_part")))
    halves = {f"h{half}": F.max(F.when(F.col("half") == half, F.col("part_n"))) for half in range(2, 2 * LONGEST)}
    wide = counted.groupBy("lang", "phrase", "n").agg(*[value.alias(name) for name, value in halves.items()])
    cuts = []
    for k in range(1, LONGEST):
        left, right = F.col(f"h{2 * k}"), F.col(f"h{2 * k + 1}")
        together = left.cast("decimal(20,0)") + right.cast("decimal(20,0)")
        score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * F.col("n").cast("decimal(20,0)"), together)
        cuts.append(F.when(left.isNotNull(), F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"),
                                                      right.alias("r"))))
    return wide.withColumn("cut", F.least(*cuts)).select("lang", "phrase", "n", "cut.score", "cut.l", "cut.r")


def _covered(candidates: DataFrame) -> DataFrame:
    """For each phrase inside a longer candidate, the most occurrences of such a candidate."""
    words = F.split("phrase", " ")
    inner = [F.when(F.col("size") > max(size, first + size - 2), _joined(words, first, size))
             for size in range(2, LONGEST) for first in range(1, LONGEST - size + 2)]
    inside = candidates.filter("size > 2").select("lang", "n", F.explode(F.array_distinct(F.array_compact(F.array(*inner)))))
    return inside.groupBy(F.col("lang").alias("_lang"), F.col("col").alias("_phrase")).agg(F.max("n").alias("around"))


def collocations(documents: DataFrame, shape: Collocations = Collocations(), lang: str = "lang",
                 text: str = "text") -> DataFrame:
    """The strongest phrases of two to four words of each language.

    Cutting a phrase in two gives the score ``2 n / (l + r)`` in millionths, where
    ``l`` and ``r`` are the occurrences of its parts; its weakest cut counts.
    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l``, ``r``,
    ``n`` (all words of the language) and ``score``.
    """
    phrases = frequent_phrases(documents, shape, lang, text)
    totals = phrases.filter("size = 0").select(F.col("lang").alias("_lang"), F.col("n").alias("total"))
    phrases = phrases.filter("size > 0")
    candidates = phrases.filter("size > 1")
    around = _covered(candidates)
    left = stored(_weakest_cuts(candidates, phrases), "scored-phrases").join(
        around, (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_phrase")), "left").drop("_lang")
    wide = "decimal(20,0)"
    left = left.filter(F.col("around").isNull() | (
        F.col("around").cast(wide) * 100 < F.col("n").cast(wide) * shape.covered))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    best = left.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= shape.top)
    return best.join(totals, F.col("lang") == F.col("_lang")).select(
        "lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that stand out in the documents."""
    return collocations(read_table(spark, folder, "documents"))
