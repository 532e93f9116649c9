"""The pipeline's stages one after the other, on tables of the test data."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stages_narrow_the_corpus_and_keep_its_columns(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.stored(stage(spark, docs, path), f"stage-{k}")
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            assert 0 < docs.count() <= before
            before = docs.count()
    assert docs.select("doc_id").distinct().count() <= before


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    # Made-up words. One changed word of 60 leaves 51 of 61 shingles in common, two leave 46 of 66.
    words = [f"word{i}" for i in range(60)]
    once, twice = [*words[:30], "other", *words[31:]], [*words[:20], "other", *words[21:40], "new", *words[41:]]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate((words, once, twice))],
                                 "doc_id int, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(row["doc_id"] for row in left.collect()) == [0, 2]


def test_rows_that_share_an_id_are_judged_each_on_its_own(spark, tmp_path):
    # Made-up words.
    one, two, leak = (" ".join(f"{name}{i}" for i in range(40)) for name in ("one", "two", "leak"))
    schema = "doc_id int, text string"
    docs = spark.createDataFrame([(1, one), (1, one), (None, one), (None, two), (None, two), (1, leak), (None, leak)], schema)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == [(1, leak), (1, one), (None, two)]
    spark.createDataFrame([(7, leak)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(row["text"] for row in clean) == [one] * 3 + [two] * 2


def test_columns_of_any_name_come_through_and_an_empty_table_stays_empty(spark, small):
    # Names that the operators use for their own columns.
    names = ["clean_text", "n_lines", "n_lines_dropped", "_row", "row", "number", "kept", "words", "order", "key", "_key"]
    docs = spark.read.parquet(f"{small}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(f"{name} of "), "doc_id").alias(name) for name in names])
    for start in (docs, docs.limit(0)):
        rest = start
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
            rest = corpus_pipeline.stored(stage(spark, rest, small), f"named-{k}")
            assert rest.columns == docs.columns
            assert rest.isEmpty() == start.isEmpty()
            for name in names:
                assert rest.filter(F.col(name) != F.concat(F.lit(f"{name} of "), "doc_id")).isEmpty()
        assert corpus_pipeline.pack_sequences(spark, rest, small).isEmpty() == start.isEmpty()
