"""Rewritten files replace their rows; the receipts are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_bag
from golden import GOLDEN_XML
from tillflow.plans import load, rewrites
from tillflow.session import new_schema_dir

OTHER_DAY = GOLDEN_XML.replace("2021-03-04", "2021-03-05")


def _files(spark, **contents):
    rows = [(f"in/{name}.xml", dt.datetime(2021, 3, 6, version), len(text), text.encode())
            for name, (version, text) in contents.items()]
    return spark.createDataFrame(rows, "path string, modified timestamp_ntz, size bigint, content binary")


def _rows(spark, base):
    return {r["filename"]: (r["header_rows"], r["position_rows"], r["tender_rows"])
            for r in rewrites.rows_by_version(spark, base).collect()}


def test_header_moves_to_the_next_file_and_left_days_are_emptied(spark):
    base = new_schema_dir(spark, "t_rewrites")
    assert rewrites.load_changes(_files(spark, a=(1, GOLDEN_XML), b=(1, GOLDEN_XML)), base) == 2
    assert _rows(spark, base) == {"a.xml": (3, 3, 2), "b.xml": (0, 3, 2)}
    # The first file's dated receipt moves to another day, so the second file gives the header it gave.
    assert rewrites.load_changes(_files(spark, a=(2, OTHER_DAY), b=(1, GOLDEN_XML)), base) == 1
    assert _rows(spark, base) == {"a.xml": (3, 3, 2), "b.xml": (1, 3, 2)}
    # Now no file has receipts of the first day, and one file is no longer readable.
    assert rewrites.load_changes(_files(spark, a=(2, OTHER_DAY), b=(2, "<POSLog>")), base) == 1
    assert _rows(spark, base) == {"a.xml": (3, 3, 2)}
    assert rewrites.load_changes(_files(spark, a=(2, OTHER_DAY), b=(2, "<POSLog>")), base) == 0
    lines = spark.read.parquet(f"{base}/transaction_positions")
    header = spark.read.parquet(f"{base}/transaction_header")
    assert lines.join(header, ["header_id", "receipt_date"], "left_semi").count() == lines.count() == 3


def test_stopped_load_is_repeated(spark, monkeypatch):
    base = new_schema_dir(spark, "t_rewrites_stopped")
    rewrites.load_changes(_files(spark, a=(1, GOLDEN_XML)), base)
    replace = rewrites.replace_days

    def fail_at_tender(rows, path, days):
        if path.endswith("tender"):
            raise OSError("storage is away")
        replace(rows, path, days)

    monkeypatch.setattr(rewrites, "replace_days", fail_at_tender)
    with pytest.raises(OSError):
        rewrites.load_changes(_files(spark, a=(2, OTHER_DAY)), base)
    monkeypatch.undo()
    # Back to the first version: its ledger entry alone would say that nothing has changed.
    assert rewrites.load_changes(_files(spark, a=(1, GOLDEN_XML)), base) == 1
    assert _rows(spark, base) == {"a.xml": (3, 3, 2)}
    dates = {r["receipt_date"] for r in spark.read.parquet(f"{base}/transaction_positions").collect()}
    assert dates == {dt.date(2021, 3, 4)}


def test_replacing_rows_works_them_out_once_and_empties_the_other_days(spark, tmp_path):
    path, worked_out = str(tmp_path / "days"), spark.sparkContext.accumulator(0)

    def day(number):
        worked_out.add(1)
        return f"2021-03-0{number}"

    rows = spark.range(1, 4).select("id", F.udf(day)("id").alias(rewrites.DAY))
    rewrites.replace_days(rows, path, [])
    assert worked_out.value == 3
    days = ["2021-03-01", "2021-03-02"]
    rewrites.replace_days(rows.where("id = 1"), path, days)
    assert {r["id"] for r in spark.read.parquet(path).collect()} == {1, 3}
    rewrites.replace_days(rows.where("id > 9"), path, days)
    assert [r["id"] for r in spark.read.parquet(path).collect()] == [3]


def test_rejected_rows_are_those_of_one_load(spark):
    bad_header = GOLDEN_XML.replace(">6.00<", ">six<").replace("<SequenceNumber>42<", "<SequenceNumber><")
    bad_lines = GOLDEN_XML.replace("<Quantity>2<", "<Quantity>two<").replace("<Amount>1.00<", "<Amount>one<").replace(
        "2021-03-04<", "someday<")
    # The first receipt of "c" has its header in "a", so what is wrong with its own totals doesn't make a header fail.
    files = _files(spark, a=(1, GOLDEN_XML), b=(1, bad_lines), c=(1, bad_header), d=(1, bad_lines))
    base, once = new_schema_dir(spark, "t_rejected"), new_schema_dir(spark, "t_rejected_once")
    rewrites.load_changes(files, base)
    load.run_load(files, once, profile="corrected")
    got, want = (spark_bag(spark.read.parquet(f"{folder}/quarantine_rows").selectExpr(
        "target", "staging_id", "transform(failures, f -> f.column_name || f.reason || f.value)")) for folder in (base, once))
    assert got == want
    assert {target for target, *_ in got} == {"header", "positions", "tender"}
