"""Token counts under a unigram vocabulary, without making the tokens.

Budgets need to know how many tokens a text has, not which. An Aho-Corasick
automaton lists all vocabulary pieces in a word; dynamic programming keeps, for
each end, the best score and the number of pieces on the way there. Ties follow
the tokenizers: of equal scores the path whose last piece begins first wins.
A character that no piece covers costs one token for each of its UTF-8 bytes.

No piece reaches from a word into the next one's space, so words count on their
own, and each task remembers the words that it has seen.

* NULL and empty texts have no tokens.
* Repeated rows are counted alike; further columns of the input are left out.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.columns import only
from tillflow.sources.tables import read_table

SPACE = "▁"
#: An uncovered character scores so much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words that a task remembers; beyond that it starts anew.
REMEMBERED = 1_000_000


class UnigramCounter:
    """Counts the pieces of the best segmentation of a text."""

    WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        pieces = list(pieces)
        crossing = [p for p, _ in pieces if SPACE in p.lstrip(SPACE) or ("\n" in p and p != "\n")]
        if crossing:
            raise ValueError(f"pieces that reach beyond a word can't be counted by word: {crossing[:3]}")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def _count(self, word: str) -> int:
        best, counts = [0.0], [0]
        matches = self.automaton.iter(word)
        end, found = next(matches, (-1, None))
        for at, char in enumerate(word):
            top, count = None, 0
            while end == at:  # longer pieces, which begin earlier, come first
                length, score = found
                score += best[at + 1 - length]
                if top is None or score > top:
                    top, count = score, counts[at + 1 - length] + 1
                end, found = next(matches, (-1, None))
            if char not in self.single:
                score = best[at] + self.unknown
                if top is None or score > top:
                    top, count = score, counts[at] + len(char.encode("utf-8", "surrogatepass"))
            best.append(top)
            counts.append(count)
        return counts[-1]

    def count(self, text: str) -> int:
        if not text:
            return 0
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        words = self.WORD.findall(SPACE + text.replace(" ", SPACE))
        for word in words:
            if word not in known:
                known[word] = self._count(word)
        return sum(map(known.__getitem__, words))


def vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece file with their scores, without its control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


@lru_cache(maxsize=1)
def counter(path: str) -> UnigramCounter:
    """One counter for each Python worker, so its memory outlasts a task."""
    return UnigramCounter(vocabulary(path))


def count_tokens(documents: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row."""
    rows = only(documents, {"doc_id": key, "text": text})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(vocabulary_file)
        for batch in batches:
            numbers = [counts.count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(numbers, pa.int64())],
                                             names=["doc_id", "n_tokens"])

    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens bigint")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
