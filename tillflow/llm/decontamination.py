"""Finding benchmark passages in documents by winnowing.

A run of shared words is found through fingerprints: of each window of
consecutive word groups, both sides keep the group with the smallest hash. A
shared run as long as the window keeps the same group on both sides, so a join
on the kept hashes misses none. Each hit is then extended word by word, and
counts only if the words themselves agree over a full window.

A bit table of fixed size, made from the benchmark's fingerprints, travels to
the tasks that read the documents; only fingerprints that it may hold leave
them. It never decides: a fuller table only lets more of them through to the join.

* NULL texts and texts without words have zero counts and are clean.
* A benchmark item of fewer words than a window is one window of its own length.
* Repeated documents are judged each on its own; repeated items count once by their id.
* An empty benchmark leaves every document clean; further columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.bit_table import bit_table, perhaps_in
from tillflow.llm.columns import only
from tillflow.llm.word_arrays import ALPHANUMERIC, Words, find_words, runs, slices
from tillflow.llm.work_tables import stored
from tillflow.sources.tables import read_table


@dataclass(frozen=True)
class Winnowing:
    """Length of the passages that must be found, and of the groups that are hashed."""

    window: int = 10
    group: int = 4


_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_HIT = "length int, gram bigint, place int, around array<string>"
_HIT_TYPE = pa.struct([("length", pa.int32()), ("gram", pa.int64()), ("place", pa.int32()),
                       ("around", pa.list_(pa.string()))])


def kept_groups(words: Words, shape: Winnowing) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the word groups that winnowing keeps."""
    groups, _ = runs(words, shape.group)
    width = shape.window - shape.group + 1
    if len(groups) < width:
        return np.zeros(0, dtype=np.int64), groups[:0]
    windows = np.lib.stride_tricks.sliding_window_view(groups, width)[:, ::-1]
    last = np.repeat(words.first[1:], np.diff(words.first))[:len(windows)]
    begin = np.flatnonzero(np.arange(len(windows)) + shape.window <= last)
    places = np.unique(begin + width - 1 - windows[begin].argmin(axis=1))
    return places, groups[places]


def _around(words: Words, text: int, place: int, length: int, reach: int) -> list[str | None]:
    """The words from ``reach`` before to ``reach`` behind a group; None beyond the text's ends."""
    low, high = words.first[text], words.first[text + 1]
    return [words.data[words.start[i]:words.end[i]].tobytes().translate(_LOWER).decode("utf-8", "replace")
            if low <= i < high else None for i in range(place - reach, place + length + reach)]


def _fingerprints(words: Words, shape: Winnowing, short_lengths: list[int],
                  bits: np.ndarray | None) -> dict[int, list[dict]]:
    """Fingerprints by text, those that the bit table can't hold left out."""
    found: dict[int, list[dict]] = {}
    text_of = words.text_of()
    sizes = np.diff(words.first)
    for length in [shape.window, *short_lengths]:
        whole = length == shape.window
        if whole:
            places, grams = kept_groups(words, shape)
        else:
            grams, inside = runs(words, length)
            if bits is None:  # items: only those that are one short window
                inside &= sizes[text_of] == length
            places = np.flatnonzero(inside)
            grams = grams[places]
        if bits is not None:
            may = perhaps_in(bits, grams)
            places, grams = places[may], grams[may]
        size, reach = (shape.group, shape.window - shape.group) if whole else (length, 0)
        for place, gram in zip(places.tolist(), grams.view(np.int64).tolist(), strict=True):
            text = int(text_of[place])
            found.setdefault(text, []).append({
                "length": length, "gram": gram, "place": place - int(words.first[text]),
                "around": _around(words, text, place, size, reach)})
    return found


def _fingerprint_rows(rows: DataFrame, shape: Winnowing, short_lengths: list[int],
                      bits: np.ndarray | None) -> DataFrame:
    """``row``, ``id``, ``n_words`` and ``hits`` for each text."""
    sent = rows.sparkSession.sparkContext.broadcast(bits)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                words = find_words(part.column("text"), ALPHANUMERIC)
                hits = _fingerprints(words, shape, short_lengths, sent.value)
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), part.column("id"), pa.array(np.diff(words.first), pa.int64()),
                    pa.array([hits.get(i, []) for i in range(len(part))], pa.list_(_HIT_TYPE))],
                    names=["row", "id", "n_words", "hits"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"row bigint, id {kind}, n_words bigint, hits array<struct<{_HIT}>>")


def _run_length(same: Column, pattern: str) -> Column:
    return F.length(F.regexp_extract(same, pattern, 0))


def _covered(spans: Column) -> Column:
    """Number of words that lie in any of the sorted spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(spans, start, lambda done, span: F.struct(
        (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["reach"]), F.lit(0))).alias("n"),
        F.greatest(done["reach"], span["end"]).alias("reach")), lambda done: done["n"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, shape: Winnowing = Winnowing(),
                       key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """Every document with the benchmark passages in it.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a passage), ``spans``
    (sorted ``start`` and ``end`` in words), ``items`` (ids as sorted strings)
    and ``contaminated``, and ``row``, which tells repeated documents apart.
    """
    numbered = {"row": F.monotonically_increasing_id()}
    item_rows = only(benchmark, {"id": item_key, "text": text}).withColumns(numbered)
    every = list(range(1, shape.window))
    items = stored(_fingerprint_rows(item_rows, shape, every, None)
                   .select(F.col("id").cast("string").alias("item"), F.inline("hits")), "benchmark-fingerprints")
    short = [row["length"] for row in items.filter(F.col("length") < shape.window).select("length").distinct().collect()]
    rows = only(documents, {"id": key, "text": text}).withColumns(numbered)
    scanned = stored(_fingerprint_rows(rows, shape, sorted(short), bit_table(items, "gram")), "document-fingerprints")

    hits = scanned.select("row", F.inline("hits")).join(
        items.select("item", "length", "gram", F.col("around").alias("item_around")), ["length", "gram"])
    same = F.array_join(F.zip_with("around", "item_around", lambda a, b: F.when(a == b, "1").otherwise("0")), "")
    whole = F.col("length") == shape.window
    reach = F.when(whole, shape.window - shape.group).otherwise(0)
    size = F.when(whole, shape.group).otherwise(F.col("length"))
    hits = hits.withColumns({"same": same, "reach": reach, "size": size}).filter(
        F.substring("same", F.col("reach") + 1, F.col("size")) == F.repeat(F.lit("1"), F.col("size")))
    left = _run_length(F.substring("same", F.lit(1), F.col("reach")), "1*$")
    right = _run_length(F.substring("same", F.col("reach") + F.col("size") + 1, F.col("reach")), "^1*")
    spans = hits.withColumns({"start": F.col("place") - left, "end": F.col("place") + F.col("size") + right})
    spans = spans.filter(F.col("end") - F.col("start") >= F.col("length"))
    found = spans.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
                                     F.sort_array(F.collect_set("item")).alias("items"))
    n_hit = F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long")
    return scanned.select("row", F.col("id").alias("doc_id"), "n_words").join(found, "row", "left").select(
        "row", "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
