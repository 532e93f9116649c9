"""Mixture-controlled packing of token streams into training windows.

Each source is a queue of its documents' tokens. Deficit round-robin gives every
window a quantum of each source in proportion to its target share; what rounding
holds back in one window is owed to the next. With whole-number shares that
schedule has a closed form: after ``k`` windows the first ``q`` queues have sent
``floor(k * window * C(q) / T)`` tokens, where ``C(q)`` are their tokens and ``T``
are all. So each task finds the windows of its own documents by arithmetic,
deficits carry over windows and partitions alike, and every window but the last
is full.

Unless told otherwise, the shares are those of the corpus, so that all queues run
dry together. With other shares some run dry early; those left then fill the
windows in proportion, and each token is still packed once. Sources too small for
one token a window share a queue, in which the documents of each are spread evenly.

* A NULL or empty text is its end token alone.
* NULL sources are a source of their own; so are repeated rows documents of their own.
* An empty table gives no pieces; further columns are left out.
"""

from __future__ import annotations

import json
import os
import re
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.columns import only
from tillflow.llm.word_arrays import slices
from tillflow.llm.work_tables import stored
from tillflow.sources.tables import read_table

WINDOW = 2048
#: The id that ends a document.
END_ID = 1
#: Memory for the ids of words that a task has met; it is free again when the task ends.
REMEMBERED_BYTES = 96 << 20
#: What a remembered word takes besides its letters and ids.
ENTRY_BYTES = 160
#: Target shares are rounded to whole numbers of these.
UNITS = 1_000_000


class TextEncoder:
    """Ids of texts by a tokenizer file.

    Where the tokenizer drops white space and lowers case (``WORDWISE``), words
    encode on their own. They repeat far more often than texts, so each is looked up
    once for many texts, and the ids of its letters and marks are remembered, up to a
    number of bytes; those used last stay. Words of Latin letters then skip the text
    stages, which only lower their case and write their bytes as characters. Any
    other tokenizer encodes whole texts itself.
    """

    #: The text stages under which words encode on their own.
    WORDWISE = {
        "normalizer": {"type": "Sequence", "normalizers": [
            {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "behavior": "Removed", "invert": True,
             "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    }
    MARKS = ".,;:!?*%&$#|()-"
    PLAIN = re.compile(rf"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{MARKS}]*)")
    #: The character for each byte: itself if it can be printed, else the next one from 256 on.
    HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    CHARACTERS = {b: 256 + k for k, b in enumerate(HIDDEN)}

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        stages = {name: getattr(self.tokenizer, name) for name in self.WORDWISE}
        self.wordwise = all(stages[name] is not None and json.loads(stages[name].__getstate__()) == stage
                            for name, stage in self.WORDWISE.items())
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, text: str) -> bytes:
        found = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def _remember(self, word: str, ids: bytes) -> bytes:
        self.known[word] = ids
        self.held += ENTRY_BYTES + len(word) + len(ids)
        if self.held > REMEMBERED_BYTES // 2:
            self.known, self.older, self.held = {}, self.known, 0
        return ids

    def _part(self, part: str, letters: bool) -> bytes:
        if ids := self.known.get(part):
            return ids
        if ids := self.older.get(part):
            return self._remember(part, ids)
        if letters:
            spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self.CHARACTERS)
            found = [token.id for token in self.tokenizer.model.tokenize(spelled)]
            return self._remember(part, struct.pack(f"<{len(found)}I", *found))
        return self._remember(part, self._ids(part))

    def _word(self, word: str) -> bytes:
        if ids := self.known.get(word):
            return ids
        letters = word.rstrip(self.MARKS)
        if letters.isascii() and letters.isalpha():
            letters = letters.lower()
            ids = self.known.get(letters) or self._part(letters, True)
            return ids if len(letters) == len(word) else ids + self._part(word[len(letters):], False)
        match = self.PLAIN.fullmatch(word)
        if match is None:
            return self._part(word, False) if word else b""
        return self._part(match[1].lower(), True) + (self._part(match[2], False) if match[2] else b"")

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers (NULL: none). Each word is looked up once for all texts."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.wordwise:
            return [np.frombuffer(self._ids(text), dtype="<u4") for text in texts.to_pylist()]
        spaced = pc.replace_substring(pc.replace_substring(texts, "\n", " "), "\t", " ")
        words = pc.split_pattern(spaced, " ")
        distinct = words.flatten().dictionary_encode()
        found = [self._word(word) for word in distinct.dictionary.to_numpy(zero_copy_only=False)]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        which = np.asarray(distinct.indices)
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        # Where a word's ids begin among those of the distinct words, less where they begin in the texts.
        shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        places = np.repeat(shift, sizes[which]) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), dtype="<u4")[places]
        offsets = np.asarray(words.offsets)
        return np.split(ids, ends[offsets[1:-1] - offsets[0]])

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        return self.encode_all(pa.array([text], pa.string()))[0].tobytes()


def tokenized(documents: DataFrame, tokenizer: str, key: str = "doc_id", source: str = "source",
              text: str = "text") -> DataFrame:
    """The ids of every document, with its place among those of its source in the same part of the table."""
    rows = only(documents, {"id": key, "source": source, "text": text}).withColumn("part", F.spark_partition_id())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)  # of this task alone, so that no worker keeps its memory
        end = np.array([END_ID], dtype="<u4")
        sent: dict[object, int] = {}
        for whole in batches:
            for first, last in slices(whole.column("text")):
                batch = whole.slice(first, last - first)
                ids = [np.concatenate([found, end]) for found in encoder.encode_all(batch.column("text"))]
                places = []
                for name, found in zip(batch.column("source").to_pylist(), ids, strict=True):
                    places.append(sent.get(name, 0))
                    sent[name] = places[-1] + len(found)
                small = pa.array([found.astype("<u2").tobytes() if found.max() < 65536 else found.tobytes()
                                  for found in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([
                    batch.column("id"), batch.column("source"), batch.column("part"), pa.array(places, pa.int64()),
                    pa.array([len(found) for found in ids], pa.int64()), small],
                    names=["id", "source", "part", "place", "n", "ids"])

    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("id", "source")}
    return rows.mapInArrow(encode, f"id {kinds['id']}, source {kinds['source']}, part int, place bigint, n bigint, "
                                   "ids binary")


def _queues(tokens: DataFrame, window: int, shares: Mapping[str | None, float]) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Where each source's tokens of each part begin, and the tokens and weight of each queue.

    ``queue`` is the source's own, or that of the small sources, which are ``shared``.
    Besides those with a target, at most ``window`` sources have a queue of their own.
    """
    sums = stored(tokens.groupBy("source", "part").agg(F.sum("n").alias("n")), "source-tokens")
    sources = sums.groupBy("source").agg(F.sum("n").alias("n"))
    has_target = F.lit(False)
    for name in shares:
        has_target = has_target | F.col("source").eqNullSafe(F.lit(name))
    chosen = [(row["source"], row["n"], round(shares[row["source"]] * UNITS)) for row in sources.filter(has_target).collect()]
    others = sources.filter(~has_target).agg(F.sum("n")).first()[0] or 0
    left = UNITS - sum(units for _, _, units in chosen)
    if left < (others > 0) or any(units <= 0 for _, _, units in chosen):
        raise ValueError("target shares must be positive and leave a part of the window for the other sources")
    least = -(-others * UNITS // (max(left, 1) * window))
    large = [(row["source"], row["n"]) for row in
             sources.filter(~has_target & (F.col("n") >= least)).orderBy(F.desc("n"), "source").collect()]
    rest = others - sum(n for _, n in large)
    if large and 0 < rest < least:
        rest += large.pop()[1]  # too few tokens for a queue without the smallest of the large ones
    queues = [(True, name, n, n * left) for name, n in large] + [(False, None, rest, rest * left)] * (rest > 0)
    queues += [(True, name, n, units * max(others, 1)) for name, n, units in chosen]
    queues.sort(key=lambda queue: Fraction(queue[2], queue[3]))  # the first to run dry comes first
    shared = next((i for i, queue in enumerate(queues) if not queue[0]), 0)
    numbers = sums.sparkSession.createDataFrame(
        [(name, i) for i, (own, name, _, _) in enumerate(queues) if own],
        f"name {sums.schema['source'].dataType.simpleString()}, queue int")
    rows = sums.join(F.broadcast(numbers), sums["source"].eqNullSafe(numbers["name"]), "left")
    whole = Window.partitionBy("source")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), F.coalesce("queue", F.lit(shared)).alias("queue"),
        F.col("queue").isNull().alias("shared"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
        F.sum("n").over(whole).alias("size"))
    return stored(starts, "source-starts"), [(n, weight) for _, _, n, weight in queues]


def _spread(rows: DataFrame, window: int, total: int) -> DataFrame:
    """Places in the shared queue, by ``_source`` and ``_first``: each source's documents at even distances."""
    phase = F.pmod(F.xxhash64("source"), F.lit(UNITS)) / UNITS
    at = rows.select("source", "first", "n", ((F.col("first") + phase * F.col("n")) / F.col("size")).alias("at"))
    at = stored(at.withColumn("stretch", F.floor(F.col("at") * (total // (256 * window) + 1))), "shared-queue")
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = at.groupBy("stretch").agg(F.sum("n").alias("n")).select(
        "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("stretch").orderBy("at", "source", "first").rowsBetween(Window.unboundedPreceding, -1)
    return at.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(stretches, "stretch").select(
        F.col("source").alias("_source"), F.col("first").alias("_first"), (F.col("begin") + F.col("inside")).alias("place"))


def _running(numbers: Sequence[int]) -> list[int]:
    return [0, *np.cumsum(np.array(numbers, dtype=object)).tolist()] if numbers else [0]


def run_dry(totals: list[int], weights: list[int]) -> list[int]:
    """Tokens that all queues have sent when each runs dry, from their running totals and weights."""
    out = []
    for i in range(len(totals) - 1):
        size, weight = totals[i + 1] - totals[i], weights[i + 1] - weights[i]
        out.append(totals[i] - (-size * (weights[-1] - weights[i]) // weight))
    return out


def pieces_of(first: int, size: int, queue: int, totals: list[int], window: int, weights: list[int] | None = None,
              dry: Sequence[int] = ()) -> Iterator[tuple[int, int, int, int]]:
    """Sequence, offset in it, start and length of each piece of a document.

    ``first`` is the document's place in its queue; ``totals`` are the running
    sums of the queues' tokens, from 0, and ``weights`` those of their weights, if
    these differ; ``dry`` then tells when each queue runs dry, in rising order.
    """
    total, low, high = totals[-1], totals[queue], totals[queue + 1]
    weights = weights or totals

    def sent(sequences: int) -> tuple[int, int]:
        """Tokens sent by the queues before this one, and by those up to it."""
        tokens = min(sequences * window, total)
        if not dry:
            return tokens * weights[queue] // weights[-1], tokens * weights[queue + 1] // weights[-1]
        done = bisect_right(dry, tokens)
        more, weight = tokens - totals[done], weights[-1] - weights[done]
        return tuple(totals[q] if q <= done else totals[done] + more * (weights[q] - weights[done]) // weight
                     for q in (queue, queue + 1))

    at, end = first, first + size
    if dry:
        reached = bisect_left(range(total // window + 1), first, key=lambda k: sent(k)[1] - sent(k)[0])
    else:
        reached = first * total // ((high - low) * window)
    sequence = max(0, reached - 2)
    before = sent(sequence)
    while at < end:
        after = sent(sequence + 1)
        stop = min(end, after[1] - after[0])
        if stop > at:
            yield sequence, after[0] - before[0] + at - (before[1] - before[0]), at - first, stop - at
            at = stop
        sequence, before = sequence + 1, after


def pack(documents: DataFrame, tokenizer: str, window: int = WINDOW, key: str = "doc_id", source: str = "source",
         text: str = "text", shares: Mapping[str | None, float] | None = None) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of ``window`` tokens.

    ``shares`` gives sources their part of each window; the others divide what is
    left in proportion to their tokens.

    Returns ``doc_id``, ``start`` and ``length`` in the document's ids, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    tokens = stored(tokenized(documents, tokenizer, key, source, text), "tokens")
    starts, queues = _queues(tokens, window, shares or {})
    totals, weights = _running([n for n, _ in queues]), _running([weight for _, weight in queues])
    dry = run_dry(totals, weights) if shares else []
    rows = tokens.join(starts, tokens["source"].eqNullSafe(starts["_source"]) & (tokens["part"] == starts["_part"]))
    rows = rows.withColumn("first", F.col("first") + F.col("place"))
    columns = ["id", "ids", "n", "queue", "first"]
    if small := starts.filter("shared").select("queue").first():
        places = _spread(rows.filter("shared"), window, queues[small["queue"]][0])
        spread = rows.filter("shared").drop("_source", "place").join(
            places, F.col("source").eqNullSafe(places["_source"]) & (F.col("first") == places["_first"]))
        rows = rows.filter("not shared").select(columns).union(
            spread.select("id", "ids", "n", "queue", F.col("place").alias("first")))
    rows = rows.select(columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, pieces, parts = [], [], []
            columns = (batch.column(name).to_pylist() for name in ("ids", "n", "queue", "first"))
            for row, (ids, n, queue, first) in enumerate(zip(*columns, strict=True)):
                numbers = np.frombuffer(ids, dtype="<u2" if len(ids) == 2 * n else "<u4").astype("<u4").tobytes()
                for piece in pieces_of(first, n, queue, totals, window, weights, dry):
                    which.append(row)
                    pieces.append(piece)
                    parts.append(numbers[4 * piece[2]:4 * (piece[2] + piece[3])])
            sequence, offset, start, length = np.array(pieces, dtype=np.int64).reshape(-1, 4).T
            taken = batch.select(["id", "n"]).take(pa.array(which, pa.int64()))
            yield pa.RecordBatch.from_arrays([
                taken.column("id"), pa.array(start), pa.array(length), pa.array(parts, pa.binary()), taken.column("n"),
                pa.array(sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                "sequence_id bigint, offset bigint")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = pack(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
