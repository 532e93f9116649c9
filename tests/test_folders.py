"""Receipt files read from a folder, in batch and as a stream of arrivals."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from golden import GOLDEN_COMPAT, GOLDEN_XML
from tillflow.plans import shredding
from tillflow.session import  prepare
from tillflow.sources.files import drop_folder


def test_folder_read_shreds_like_a_table(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    (folder / "a.xml").write_text(GOLDEN_XML, encoding="utf-8")
    (folder / "b.xml").write_text(GOLDEN_XML.replace("10107", "10108"), encoding="utf-8")
    (folder / "notes.txt").write_text("not a receipt file", encoding="utf-8")
    files = drop_folder(spark, str(folder), glob="*.xml")
    staged = shredding.staging_rows(shredding.parse_files(files), "compat")
    assert staged.count() == 2 * len(GOLDEN_COMPAT)
    assert {r["filename"] for r in staged.select("filename").distinct().collect()} == {"a.xml", "b.xml"}


def test_large_files_reach_the_parser_a_few_at_a_time(spark):
    # Twelve made-up files of 3 MB each.
    files = prepare(spark).range(0, 12, 1, 1).select(F.repeat(F.lit("x"), 3_000_000).cast("binary").alias("content"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    found = [row["bytes"] for row in files.mapInArrow(sizes, "bytes bigint").collect()]
    assert sum(found) > 36_000_000 and max(found) < 12_000_000
