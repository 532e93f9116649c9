"""The best documents for each of many queries, ranked by the terms they share.

Documents are indexed in segments. A segment lists, for each term that any query
has, the documents with it. To rank a segment for a query, its short lists are
added up term by term into accumulators. These then act as one more list, bounded
by their highest sum, beside the long lists, and all are read document by document:
once ten documents are found, lists that together can't lift a document above the
tenth are no longer read but only looked up, and documents that can't get there are
skipped.

A segment holds a bounded amount of text, whatever the size of the corpus. Queries
travel to the segments in blocks of bounded size. Only a segment's best documents
for a query leave it.

* A text without terms, or NULL, is not a document; as a query it finds nothing.
* Repeated documents are ranked each on its own; equal scores by ascending id, NULL last.
* Repeated queries with one id and text are one query; further columns are left out.
* Terms are told apart by 64 bits of their hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.bit_table import bit_table, perhaps_in
from tillflow.llm.columns import only
from tillflow.llm.word_arrays import ALPHANUMERIC, find_words, group_starts, slices
from tillflow.llm.work_tables import stored
from tillflow.sources.tables import read_table

#: Bytes of text in a segment; a longer text has one of its own.
SEGMENT_BYTES = 16 << 20
#: Bytes of queries that are ranked at once.
BLOCK_BYTES = 4 << 20
#: Lists with at most this part of a segment's documents are added up first.
SHORT = 1 / 16
#: Documents read at once from the long lists.
STRETCH = 2048
_U64 = np.uint64


@dataclass(frozen=True)
class Corpus:
    """What a score needs to know of all documents: their number, and that of their terms."""

    documents: int
    terms: int

    def weight(self, holding: int) -> int:
        """The weight of a term that ``holding`` documents have."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def impacts(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What occurrences of a term bring to documents of so many terms, before its weight."""
        length = 25 + 75 * sizes * self.documents // self.terms
        return 1_000_000_000 * counts // (1000 * counts + 8 * length)


@dataclass
class Scored:
    """Documents in ascending order, each with a score."""

    documents: np.ndarray
    scores: np.ndarray

    @property
    def bound(self) -> int:
        return int(self.scores.max()) if len(self.scores) else 0

    def between(self, first: int, last: int) -> Scored:
        begin, end = np.searchsorted(self.documents, (first, last))
        return Scored(self.documents[begin:end], self.scores[begin:end])

    def of(self, documents: np.ndarray) -> np.ndarray:
        """The scores of these documents, 0 where they aren't listed."""
        if not len(self.documents):
            return np.zeros(len(documents), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.documents, documents), len(self.documents) - 1)
        return np.where(self.documents[at] == documents, self.scores[at], 0)


def added_up(lists: list[Scored]) -> Scored:
    """One list with the sums of several."""
    if len(lists) < 2:
        return lists[0] if lists else Scored(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
    documents = np.concatenate([one.documents for one in lists])
    order = np.argsort(documents, kind="stable")
    documents = documents[order]
    first = group_starts(documents)
    scores = np.concatenate([one.scores for one in lists])[order]
    return Scored(documents[first], np.add.reduceat(scores, first) if len(first) else scores)


def best_documents(lists: list[Scored], size: int, top: int, short: float = SHORT, stretch: int = STRETCH) -> Scored:
    """The ``top`` documents out of ``size`` with the highest sums above 0, the best first."""
    small = [one for one in lists if len(one.documents) <= short * size]
    iterators = [added_up(small)] + [one for one in lists if len(one.documents) > short * size]
    iterators.sort(key=lambda one: one.bound)
    bounds = np.cumsum([one.bound for one in iterators])
    documents, scores, least = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 0
    for first in range(0, size, stretch):
        # Documents that stand only in the lists before ``must`` stay at or under the least score.
        must = int(np.searchsorted(bounds, least, side="right"))
        if must == len(iterators):
            break
        found = added_up([one.between(first, first + stretch) for one in iterators[must:]])
        for i in range(must - 1, -1, -1):
            hopeful = found.scores + bounds[i] > least
            found = Scored(found.documents[hopeful], found.scores[hopeful])
            if not len(found.documents):
                break
            found.scores = found.scores + iterators[i].of(found.documents)
        better = found.scores > least
        documents = np.concatenate([documents, found.documents[better]])
        scores = np.concatenate([scores, found.scores[better]])
        order = np.lexsort((documents, -scores))[:top]
        documents, scores = documents[order], scores[order]
        least = int(scores[-1]) if len(scores) == top else 0
    return Scored(documents, scores)


def _query_terms(queries: DataFrame) -> np.ndarray:
    """A membership table of the terms of all queries."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                found = np.unique(find_words(batch.column("text")[begin:end], ALPHANUMERIC).hashes)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["term"])

    return bit_table(queries.select("text").mapInArrow(terms, "term bigint"), "term")


def _segment(ids: list[pa.Array], sizes: list[np.ndarray], postings: list[np.ndarray]) -> pa.RecordBatch:
    """One row with the documents of a segment, in order of their ids, and the list of each term."""
    keys = pa.concat_arrays(ids)
    order = np.asarray(pc.sort_indices(keys)).astype(np.int64)
    number = np.empty(len(order), dtype=_U64)
    number[order] = np.arange(len(order), dtype=_U64)
    term, document, count = np.concatenate(postings, axis=1)
    document = number[document.astype(np.int64)]
    sort = np.lexsort((document, term))
    term = term[sort]
    first = group_starts(term)
    lengths = np.diff(np.append(first, len(term)))
    whole = np.concatenate(sizes)[order]
    return pa.RecordBatch.from_arrays([
        pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys.take(pa.array(order))),
        pa.array([int(np.count_nonzero(whole))]), pa.array([int(whole.sum())]), pa.array([whole.astype("<u4").tobytes()]),
        pa.array([term[first].view(np.int64)], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
        pa.array([document[sort].astype("<u4").tobytes()]), pa.array([count[sort].astype("<u4").tobytes()])],
        names=["ids", "documents", "total", "sizes", "terms", "lengths", "listed", "counts"])


def _index(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Segments with the lists of all terms that a query may have."""
    sent = documents.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, postings, known, held = [], [], [], 0, 0
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                words = find_words(part.column("text"), ALPHANUMERIC)
                if held and held + len(words.data) > SEGMENT_BYTES:
                    yield _segment(ids, sizes, postings)
                    ids, sizes, postings, known, held = [], [], [], 0, 0
                asked = perhaps_in(sent.value, words.hashes)
                term, document = words.hashes[asked], words.text_of()[asked]
                order = np.lexsort((term, document))
                term, document = term[order], document[order]
                first = group_starts(term, document)
                count = np.diff(np.append(first, len(term)))
                postings.append(np.stack([term[first], (document[first] + known).astype(_U64), count.astype(_U64)]))
                ids.append(part.column("id"))
                sizes.append(np.diff(words.first))
                known, held = known + len(part), held + len(words.data)
        if ids:
            yield _segment(ids, sizes, postings)

    kind = documents.schema["id"].dataType.simpleString()
    return stored(documents.mapInArrow(index, (
        f"ids array<{kind}>, documents bigint, total bigint, sizes binary, terms array<bigint>, lengths array<bigint>, "
        "listed binary, counts binary")), "segments")


def _ranked(segments: DataFrame, corpus: Corpus, queries: list[tuple[int, dict[int, int]]], top: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of each segment's best documents, for queries as weights by term."""
    sent = segments.sparkSession.sparkContext.broadcast(queries)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                get = {name: batch.column(name)[row] for name in ("ids", "sizes", "terms", "lengths", "listed", "counts")}
                sizes, listed, counts = (np.frombuffer(get[name].as_py(), dtype="<u4").astype(np.int64)
                                         for name in ("sizes", "listed", "counts"))
                impacts = corpus.impacts(counts, sizes[listed])
                ends = np.cumsum(get["lengths"].values.to_numpy()).tolist()
                places = dict(zip(get["terms"].values.to_numpy().tolist(), zip([0, *ends[:-1]], ends), strict=True))
                numbers, found = [], []
                for number, weights in sent.value:
                    lists = [Scored(listed[slice(*places[term])], impacts[slice(*places[term])] * weight)
                             for term, weight in weights.items() if term in places]
                    found.append(best_documents(lists, len(sizes), top))
                    numbers += [number] * len(found[-1].documents)
                at = np.concatenate([one.documents for one in found])
                yield pa.RecordBatch.from_arrays([
                    pa.array(numbers, pa.int64()), get["ids"].values.take(pa.array(at)),
                    pa.array(np.concatenate([one.scores for one in found]))], names=["query", "doc_id", "score"])

    kind = segments.schema["ids"].dataType.elementType.simpleString()
    return segments.select("ids", "sizes", "terms", "lengths", "listed", "counts").mapInArrow(
        rank, f"query bigint, doc_id {kind}, score bigint")


def ranked_search(documents: DataFrame, queries: DataFrame, top: int = 10, key: str = "doc_id", text: str = "text",
                  query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents of each query.

    A document's score adds up, over the terms of the query, the term's weight (the
    rarer, the higher) times what its occurrences bring (more for each, but less and
    less, and less in a long document).
    """
    asked = only(queries, {"item_id": query_key, "text": query_text}).distinct()
    asked = stored(asked.withColumn("query", F.xxhash64("item_id", "text")), "queries")
    segments = _index(only(documents, {"id": key, "text": text}), _query_terms(asked))
    whole = segments.agg(F.sum("documents").alias("documents"), F.sum("total").alias("terms")).first()
    corpus = Corpus(whole["documents"] or 0, whole["terms"] or 0)
    holding = stored(segments.select(F.inline(F.arrays_zip("terms", "lengths"))).groupBy("terms").agg(
        F.sum("lengths").alias("n")), "term-documents")

    spark, found = documents.sparkSession, None
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    for block in range(max(1, blocks)):
        rows = asked.filter(F.pmod("query", F.lit(max(1, blocks))) == block).select("query", "text").collect()
        words = find_words(pa.array([row["text"] for row in rows], pa.string()), ALPHANUMERIC)
        terms = spark.createDataFrame([(term,) for term in np.unique(words.hashes).view(np.int64).tolist()], "terms bigint")
        weights = {row["terms"]: corpus.weight(row["n"]) for row in holding.join(terms, "terms").collect()}
        ready = []
        for row, first, last in zip(rows, words.first[:-1], words.first[1:], strict=True):
            repeats = zip(*np.unique(words.hashes[first:last].view(np.int64), return_counts=True), strict=True)
            ready.append((row["query"], {int(t): int(n) * weights[int(t)] for t, n in repeats if weights.get(int(t))}))
        part = _ranked(segments, corpus, [one for one in ready if one[1]], top)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(asked, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
