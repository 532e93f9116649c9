"""Removing passages that an earlier document has already.

A passage counts from a number of consecutive words on. The corpus is cut into
shards so that equal passages always meet: every window of that many words goes
where the smallest hash among its word groups sends it. Only windows whose
smallest group occurs in two documents or more go anywhere. Each shard then
builds a compressed FM-index of its passages and searches it backward for every
window, which gives the windows that also start in a document with a smaller key.

* NULL texts have no words; a text shorter than a window loses nothing.
* A document with a NULL key keeps all its words, and no other loses words to it.
* Rows that share a key are no reason to remove words from each other; equal ones get equal results.
* Words are told apart by 32 bits within a shard, where their neighbours are equal already.
* Further columns of the input are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.columns import only
from tillflow.llm.fm_index import FMIndex
from tillflow.llm.word_arrays import PLAIN, Words, find_words, runs, slices
from tillflow.llm.work_tables import stored
from tillflow.sources.tables import read_table


@dataclass(frozen=True)
class Passages:
    """Length of the passages, of the hashed word groups, and passages in a shard."""

    window: int = 13
    group: int = 4
    shard_size: int = 100_000


def _smallest_groups(words: Words, shape: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window its first word and the place of its smallest group; and the hashes of all groups."""
    groups, _ = runs(words, shape.group)
    width = shape.window - shape.group + 1
    if len(groups) < width:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, groups
    choices = np.lib.stride_tricks.sliding_window_view(groups, width)
    last = np.repeat(words.first[1:], np.diff(words.first))[:len(choices)]
    begin = np.flatnonzero(np.arange(len(choices)) + shape.window <= last)
    return begin, begin + choices[begin].argmin(axis=1), groups


def _group_rows(rows: DataFrame, shape: Passages) -> DataFrame:
    """``id``, ``version``, ``place`` and ``gram`` of every group that is the smallest of a window."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                words = find_words(part.column("text"), PLAIN)
                places = np.unique(_smallest_groups(words, shape)[1])
                text = words.text_of()[places]
                ids = part.select(["id", "version"]).take(pa.array(text))
                grams = runs(words, shape.group)[0][places].view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    *ids.columns, pa.array((places - words.first[text]).astype(np.int32)), pa.array(grams)],
                    names=["id", "version", "place", "gram"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, version bigint, place int, gram bigint")


def _passages(rows: DataFrame, shape: Passages) -> DataFrame:
    """``gram``, ``id``, ``version``, ``start`` and ``words`` of the runs of windows that share a listed group."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                words = find_words(part.column("text"), PLAIN)
                first, chosen, groups = _smallest_groups(words, shape)
                listed = np.zeros(len(words.hashes), dtype=bool)
                for text, places in enumerate(part.column("places")):
                    listed[words.first[text] + np.asarray(places.values)] = True
                first, chosen = first[listed[chosen]], chosen[listed[chosen]]
                if not len(first):
                    continue
                cuts = np.flatnonzero((np.diff(first) != 1) | (np.diff(chosen) != 0)) + 1
                low, high = first[np.concatenate([[0], cuts])], first[np.concatenate([cuts - 1, [-1]])] + shape.window
                text = words.text_of()[low]
                sizes = high - low
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - low, sizes)
                numbers = (words.hashes[at] >> np.uint64(32)).astype(np.uint32)
                binary = pa.Array.from_buffers(pa.binary(), len(low), [
                    None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(numbers)])
                ids = part.select(["id", "version"]).take(pa.array(text))
                grams = groups[chosen[np.concatenate([[0], cuts])]].view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(grams), *ids.columns, pa.array((low - words.first[text]).astype(np.int32)), binary],
                    names=["gram", "id", "version", "start", "words"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"gram bigint, id {kind}, version bigint, start int, words binary")


def repeated_windows(words: list[bytes], ids: np.ndarray, window: int) -> list[np.ndarray]:
    """For each passage (32-bit numbers), which of its windows also start in one with a smaller id.

    Equal passages are indexed once, with their smallest id.
    """
    distinct: dict[bytes, int] = {}
    which = np.array([distinct.setdefault(passage, len(distinct)) for passage in words])
    owners = np.full(len(distinct), ids.max())
    np.minimum.at(owners, which, ids)
    passages = [np.frombuffer(passage, dtype=np.uint32) for passage in distinct]
    sizes = np.array([len(passage) for passage in passages])
    numbers = np.unique(np.concatenate(passages), return_inverse=True)[1] + 1
    text = np.zeros(len(numbers) + len(passages), dtype=np.int64)
    text[np.arange(len(numbers)) + np.repeat(np.arange(len(passages)), sizes)] = numbers  # a 0 ends each passage
    index = FMIndex(text, int(text.max()) + 1)
    first = np.cumsum(sizes + 1) - sizes - 1
    counts = sizes - window + 1
    begin = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    key = np.zeros(len(begin), dtype=np.uint64)
    for k in range(window):
        key = key * np.uint64(0x9E3779B97F4A7C15) + text[begin + k].astype(np.uint64)
    _, example, same = np.unique(key, return_index=True, return_inverse=True)  # each pattern is searched once
    low, high = index.search(np.lib.stride_tricks.sliding_window_view(text, window)[begin[example]])
    ids_in_order = np.append(np.repeat(owners, sizes + 1)[index.places], ids.max())
    order = np.argsort(low)
    smallest = np.empty(len(low), dtype=ids.dtype)
    smallest[order] = np.minimum.reduceat(ids_in_order, np.stack([low[order], high[order]], axis=1).ravel())[::2]
    smallest = np.split(smallest[same], np.cumsum(counts)[:-1])
    return [smallest[passage] < own for passage, own in zip(which.tolist(), ids.tolist(), strict=True)]


def _repeated_spans(passages: DataFrame, shape: Passages) -> DataFrame:
    """``id``, ``version``, ``start`` and ``end`` of words to remove, shard by shard."""
    def search(shard: pa.Table) -> pa.Table:
        found = repeated_windows(shard["words"].to_pylist(), shard["id"].to_numpy(), shape.window)
        which, low, high = [], [], []
        starts = shard["start"].to_numpy()
        for row, windows in enumerate(found):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], windows, [False]])))
            for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                which.append(row)
                low.append(starts[row] + begin)
                high.append(starts[row] + end - 1 + shape.window)
        ids = shard.select(["id", "version"]).take(pa.array(which, pa.int64()))
        return ids.append_column("start", pa.array(low, pa.int32())).append_column("end", pa.array(high, pa.int32()))

    kind = passages.schema["id"].dataType.simpleString()
    return passages.groupBy("shard").applyInArrow(search, f"id {kind}, version bigint, start int, end int")


def _without_spans(rows: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                words = find_words(part.column("text"), PLAIN)
                drop = np.zeros(len(words.start) + 1, dtype=np.int32)
                for text, spans in enumerate(part.column("spans").to_pylist()):
                    for span in spans or ():
                        drop[words.first[text] + span["start"]] += 1
                        drop[words.first[text] + span["end"]] -= 1
                dropped = np.cumsum(drop)[:-1] > 0
                kept, removed = [], []
                for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    stay = np.flatnonzero(~dropped[low:high]) + low
                    removed.append(high - low - len(stay))
                    kept.append(b" ".join([words.data[a:b].tobytes() for a, b in zip(
                        words.start[stay].tolist(), words.end[stay].tolist(), strict=True)]))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(np.diff(words.first), pa.int64()), pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept_text string")


def drop_repeated_passages(documents: DataFrame, shape: Passages = Passages(), key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (its words, one space between) for every row."""
    rows = only(documents, {"id": key, "text": text}).withColumn("version", F.xxhash64("text"))
    named = ["id", "version"]
    same_gram = Window.partitionBy("gram")
    groups = _group_rows(rows.filter(F.col("id").isNotNull()), shape).withColumns(
        {"low": F.min("id").over(same_gram), "high": F.max("id").over(same_gram)}).filter("low < high")
    places = stored(groups.groupBy(*named).agg(F.collect_set("place").alias("places")), "shared-groups")
    total = places.agg(F.sum(F.size("places")).alias("n")).first()["n"] or 0
    shards = max(1, -(-total // shape.shard_size))
    passages = _passages(rows.join(places, named), shape)
    passages = passages.withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(shards))).drop("gram")
    spans = _repeated_spans(passages, shape).groupBy(*named).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = spans.select(F.col("id").alias("_id"), F.col("version").alias("_version"), "spans")
    joined = rows.join(spans, (rows["id"] == spans["_id"]) & (rows["version"] == spans["_version"]), "left")
    return _without_spans(joined.select("id", "text", "spans"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, and a digest of what is left without repeated passages."""
    kept = drop_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
