"""From raw documents to packed training sequences, in stages.

Each stage works on what the one before it kept. A stage's result is written as
Parquet and read again, so that a stage starts from files and not from the work
of all stages before it. Documents carry their columns through all stages but the
last, whatever these are called.

* Documents with a NULL or empty text don't pass the quality rules.
* Of repeated rows one stays; rows that share an id, or have none, are judged each by its own text.
* An empty table stays empty in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.decontamination import find_contamination
from tillflow.llm.line_templates import drop_repeated_lines
from tillflow.llm.near_duplicates import MinHash, near_duplicate_groups
from tillflow.llm.packing import default_tokenizer, pack
from tillflow.llm.quality_rules import judge_documents
from tillflow.llm.work_tables import stored
from tillflow.sources.tables import read_table

#: Near copies share four fifths of their word shingles. The wide margin leaves the decision to the full sets.
NEAR_COPIES = MinHash(percent=80, margin=0.22)


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document as one stored ``row``, with a ``number`` that tells rows apart whatever their ids are."""
    return stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")),
                  "numbered-documents")


def _matching(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """The numbered documents whose ``number`` is among ``rows``, with their own columns."""
    return numbered.join(rows, "number", "left_semi").select("row.*")


def _with_text(rows: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The ``columns`` of the carried ``row``, with a new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return rows.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in columns])


def clean_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return _with_text(judge_documents(docs, carry=True).filter("kept"), "clean_text", docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many others repeat; those left with no text go."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    rest = drop_repeated_lines(docs.select("doc_id", "text", others))
    return _with_text(rest.filter((F.length("text") > 0) | (F.col("n_lines_dropped") == 0)), "text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest id, NULL ids last."""
    numbered = _numbered(docs)
    key = F.col("row.doc_id")
    order = F.struct(key.isNull().alias("unnamed"), key.alias("doc_id"), "number").alias("order")
    groups = near_duplicate_groups(numbered.select(order, "row.text"), NEAR_COPIES, key="order")
    return _matching(numbered, groups.filter("kept").select("doc_id.number"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark, each row judged by its own text."""
    numbered = _numbered(docs)
    found = find_contamination(numbered.select("number", "row.text"), read_table(spark, sf_dir, "benchmark"), key="number")
    return _matching(numbered, found.filter(~F.col("contaminated")).select(F.col("doc_id").alias("number")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, in full training sequences."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", clean_text),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
