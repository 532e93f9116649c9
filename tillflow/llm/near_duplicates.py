"""Near duplicates by b-bit MinHash.

Two texts are linked if their sets of word shingles are similar enough; linked
texts, directly or through others, form a group. Texts with equal sets become
one node first, however many there are. For each node the smallest hashes under
many hash functions are kept: in bands, which bring candidates together, and by
their low bits alone, which take 40 bytes and give an estimate of the similarity,
corrected for bits that agree by chance. Links are confirmed on the full sets.

A group of thousands has millions of linked pairs, but fewer links than nodes
hold it together. So each bucket of a band puts forward only a spanning forest of
its candidates, and the forests join into clusters that no candidate pair leaves.
The full sets of a cluster then meet in one place, where links are confirmed
until every two members are in one group or known to be apart. A bucket or
cluster too large for a task is dealt out as pairs of its parts, so that any two
members still meet.

* A text of fewer words than a shingle is one shingle; one without words, or NULL, is linked with nothing.
* A pair at the threshold is missed with a probability under one in ten million: it may share no band, or its
  estimate may lie below the margin.
* Equal rows are copies of each other; a NULL key counts as none when the smallest key is chosen.
* Further columns of the input are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.bit_table import bit_table, perhaps_in
from tillflow.llm.columns import only
from tillflow.llm.components import Forest, connected_components
from tillflow.llm.word_arrays import FOLDED, Words, find_words, mix, runs, slices
from tillflow.llm.work_tables import stored
from tillflow.sources.tables import read_table

#: Members of a bucket that one task compares at once.
BUCKET = 4096
_U64 = np.uint64


@dataclass(frozen=True)
class MinHash:
    """What counts as near, and the size of the signatures."""

    shingle: int = 5
    #: Linked if 100 * common >= percent * all shingles.
    percent: int = 85
    bands: int = 32
    rows: int = 5
    #: How far below the threshold an estimate may lie, in similarity; six standard deviations.
    margin: float = 0.2

    @property
    def size(self) -> int:
        return self.bands * self.rows


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, in order of the texts, and where each text's begin."""
    hashes, inside = runs(words, length)
    sizes = np.diff(words.first)
    for short in range(1, length):
        at = words.first[:-1][sizes == short]
        whole, _ = runs(words, short)
        hashes[at], inside[at] = mix(whole[at] + _U64(short)), True
    counts = np.concatenate([[0], np.cumsum(inside)])
    return hashes[inside], counts[words.first]


def _sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    hashes, first = shingle_hashes(words, length)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        yield np.unique(hashes[begin:end])


def _node(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a set."""
    return np.array([shingles.sum(), mix(shingles ^ _U64(len(shingles))).sum()], dtype=_U64).tobytes()


def _signatures(documents: DataFrame, shape: MinHash) -> DataFrame:
    """``id``, ``n`` (shingles), ``node``, ``bands`` and ``bits`` of every document."""
    factors = np.random.default_rng(1).integers(0, 1 << 31, shape.size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                sets = list(_sets(find_words(part.column("text"), FOLDED), shape.shingle))
                counts = np.array([len(s) for s in sets])
                full = np.flatnonzero(counts)
                minima = np.zeros((len(sets), shape.size), dtype=_U64)
                if len(full):
                    values = (np.concatenate(sets) >> _U64(32)).astype(np.uint32)
                    starts = (np.cumsum(counts) - counts)[full]
                    for k, factor in enumerate(factors):
                        minima[full, k] = np.minimum.reduceat(values * factor, starts)
                mixed = mix(minima + _U64(1))
                keys = np.zeros((len(sets), shape.bands), dtype=_U64)
                for row in range(shape.rows):
                    keys = mix(keys + mixed[:, row::shape.rows]) + np.arange(shape.bands, dtype=_U64)
                low = (mixed & _U64(3)).astype(np.uint8).reshape(len(sets), -1, 4)
                bits = low[:, :, 0] | low[:, :, 1] << 2 | low[:, :, 2] << 4 | low[:, :, 3] << 6
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(counts, pa.int64()),
                    pa.array([_node(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([b.tobytes() for b in bits], pa.binary())], names=["id", "n", "node", "bands", "bits"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(sign, f"id {kind}, n bigint, node binary, bands array<bigint>, bits binary")


def _dealt(members: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """``columns`` of all members that share a ``group`` with another, by ``bucket``.

    A bucket is a group, or two parts of one too large for a task.
    """
    shared = members.groupBy(group).count().filter("count > 1")
    parts = F.ceil(F.col("count") / BUCKET).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.xxhash64(
        group, F.least(own, other), F.greatest(own, other)))
    dealt = members.join(shared, group).select(F.explode(pairs).alias("bucket"), *columns)
    return dealt.repartition("bucket").sortWithinPartitions("bucket")


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole buckets from rows that come sorted by bucket."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        numbers = batch.column("bucket").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(batch)]
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            if waiting and waiting[0].column("bucket")[0].as_py() != numbers[begin]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(begin, end - begin))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _likely(bits: np.ndarray, one: slice, shape: MinHash) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a few members with later ones whose estimated similarity is near enough."""
    other = bits[one, None, :] ^ bits[None, :, :]
    differing = np.bitwise_count((other | other >> _U64(1)) & _U64(0x5555555555555555)).sum(axis=2, dtype=np.int32)
    # Two bits agree by chance in a quarter of the places that differ.
    estimate = 1 - differing / shape.size / 0.75
    a, b = np.nonzero(estimate >= shape.percent / 100 - shape.margin)
    later = b > a + one.start
    return a[later] + one.start, b[later]


def _bits(bucket: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(bucket["bits"].to_pylist()), dtype=_U64).reshape(len(bucket), -1)


def _pair_batch(nodes: list[bytes], pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([nodes[pair[k]] for pair in pairs], pa.binary()) for k in (0, 1)],
                                      names=["a", "b"])


def _candidates(buckets: DataFrame, shape: MinHash) -> DataFrame:
    """A spanning forest of the candidate pairs of each bucket."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _by_bucket(batches):
            bits, forest, kept = _bits(bucket), Forest(), []
            for begin in range(0, len(bucket), 64):
                a, b = _likely(bits, slice(begin, min(begin + 64, len(bucket))), shape)
                kept += [pair for pair in zip(a.tolist(), b.tolist(), strict=True) if forest.join(*pair)]
            yield _pair_batch(bucket["node"].to_pylist(), kept)

    return buckets.mapInArrow(compare, "a binary, b binary").distinct()


def linked_pairs(sets: list[np.ndarray], bits: np.ndarray, shape: MinHash) -> list[tuple[int, int]]:
    """Links, confirmed on the full sets, that join all members of each group."""
    sizes = np.array([len(s) for s in sets])
    flat, first = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(len(sets))
    links = []

    def near(one: int, others: np.ndarray) -> np.ndarray:
        counts = sizes[others]
        ends = np.cumsum(counts)
        values = flat[np.arange(ends[-1]) + np.repeat(first[others] - ends + counts, counts)]
        at = np.minimum(np.searchsorted(sets[one], values), sizes[one] - 1)
        common = np.add.reduceat(sets[one][at] == values, ends - counts, dtype=np.int64)
        return others[100 * common >= shape.percent * (counts + sizes[one] - common)]

    for begin in range(0, len(sets), 64):
        a, b = _likely(bits, slice(begin, min(begin + 64, len(sets))), shape)
        for one in np.unique(a).tolist():
            others = b[a == one]
            while len(others := others[group[others] != group[one]]):
                # One at a time while links are found; the rest at once when one fails.
                found = near(one, others[:1])
                others = others[1:]
                if not len(found) and len(others):
                    found, others = near(one, others), others[:0]
                for other in found.tolist():
                    if group[other] != group[one]:
                        links.append((one, other))
                        group[group == group[other]] = group[one]
    return links


def _confirmed(clusters: DataFrame, shape: MinHash) -> DataFrame:
    """Links that hold the groups of each cluster together."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster in _by_bucket(batches):
            sets = [np.frombuffer(value, dtype=_U64) for value in cluster["shingles"].to_pylist()]
            yield _pair_batch(cluster["node"].to_pylist(), linked_pairs(sets, _bits(cluster), shape))

    return clusters.mapInArrow(confirm, "a binary, b binary")


def _full_sets(documents: DataFrame, needed: DataFrame, shape: MinHash) -> DataFrame:
    """``node`` and ``shingles`` (sorted 64-bit hashes) of the needed nodes, each from one document.

    ``needed`` has the nodes with the key of the document that stands for each.
    """
    sent = documents.sparkSession.sparkContext.broadcast(
        bit_table(needed.select(F.xxhash64("id").alias("mark")), "mark"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(perhaps_in(sent.value, batch.column("mark").to_numpy().view(_U64))))
            for begin, end in slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                sets = list(_sets(find_words(part.column("text"), FOLDED), shape.shingle))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array([_node(s) for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "node", "shingles"])

    kind = documents.schema["id"].dataType.simpleString()
    sets = documents.withColumn("mark", F.xxhash64("id")).mapInArrow(read, f"id {kind}, node binary, shingles binary")
    named = needed.select("node", F.col("id").alias("_id"))
    return sets.join(named, "node").filter(F.col("id").eqNullSafe(F.col("_id"))).dropDuplicates(["node"]).select(
        "node", "shingles")


def near_duplicate_groups(documents: DataFrame, shape: MinHash = MinHash(), key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest key) and ``kept`` for every row."""
    rows = only(documents, {"id": key, "text": text})
    signed = stored(_signatures(rows, shape), "signatures")
    nodes = stored(signed.filter("n > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.any_value("bands").alias("bands"), F.any_value("bits").alias("bits")), "nodes")
    banded = nodes.select(F.explode("bands").alias("band"), "node", "bits")
    candidates = stored(_candidates(_dealt(banded, "band", ["node", "bits"]), shape), "candidates")
    trees = connected_components(candidates)
    roots = trees.select(F.col("root").alias("node"), "root").distinct()
    clustered = stored(nodes.select("node", "id", "bits").join(trees.union(roots), "node"), "clusters")
    sets = stored(_full_sets(rows, clustered, shape), "shingle-sets")
    members = clustered.join(sets, "node").select("root", "node", "bits", "shingles")
    roots = connected_components(_confirmed(_dealt(members, "root", ["node", "bits", "shingles"]), shape))

    groups = nodes.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = groups.join(smallest, "root").select("node", "component_id")
    found = signed.select("id", "n", "node").join(groups, "node", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
