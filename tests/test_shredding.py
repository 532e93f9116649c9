"""Receipt files to staging rows: a hand-worked file, odd files, and the SQL form."""

from __future__ import annotations

import datetime as dt
import tracemalloc

from pyspark.sql import functions as F

from compare import bag, spark_bag
from golden import GOLDEN_COLUMNS, GOLDEN_COMPAT, GOLDEN_XML
from tillflow.operators import xml_split
from tillflow.operators.shred import (ITEM_FIELDS, ITEM_PATH, NRF_NS, PREFIXES, RECEIPT_FIELDS, RECORD_STEP,
                                      STAGING_TEXT_COLUMNS)
from tillflow.plans import shredding, sql_functions
from tillflow.sources.files import files_table

FILE_SCHEMA = "path string, modified timestamp_ntz, size bigint, content binary"


def _files(spark, docs: dict[str, bytes]):
    rows = [(p, dt.datetime(2021, 3, 5), len(c), bytearray(c)) for p, c in docs.items()]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_golden_file_compat(spark):
    parsed = shredding.parse_files(_files(spark, {"drop/a.xml": GOLDEN_XML.encode()}))
    staged = shredding.staging_rows(parsed, "compat").select(*GOLDEN_COLUMNS)
    assert sorted(tuple(r) for r in staged.collect()) == sorted(GOLDEN_COMPAT)


def test_golden_file_corrected_keeps_returns_and_labels(spark):
    parsed = shredding.parse_files(_files(spark, {"drop/a.xml": GOLDEN_XML.encode()}))
    rows = shredding.staging_rows(parsed, "corrected").orderBy("header_id").collect()
    labels = [r["lineitem_satzart"] for r in rows[:5]]
    assert labels == ["Sale", "Sale", "Return", "Tender", "Tender"]
    assert rows[2]["item_id"] == "C3" and rows[2]["item_type"] == "Deposit"
    # Counts are kept for receipts without line items under the corrected rules.
    assert rows[6]["transaction_count"] == "9"


def test_unreadable_files_give_no_rows(spark):
    # Made-up broken files: empty, truncated, and one declaring a DOCTYPE.
    docs = {
        "drop/empty.xml": b"",
        "drop/cut.xml": GOLDEN_XML.encode()[:300],
        "drop/dtd.xml": b'<?xml version="1.0"?><!DOCTYPE POSLog [<!ENTITY a "b">]><POSLog/>',
        "drop/good.xml": GOLDEN_XML.encode(),
    }
    parsed = shredding.parse_files(_files(spark, docs))
    status = {r["path"]: r["status"] for r in shredding.file_validation_df(parsed).collect()}
    assert status == {"drop/empty.xml": "empty", "drop/cut.xml": "not_well_formed",
                      "drop/dtd.xml": "doctype", "drop/good.xml": "ok"}
    staged = shredding.staging_rows(parsed, "compat")
    assert {r["filename"] for r in staged.select("filename").distinct().collect()} == {"good.xml"}
    assert staged.count() == len(GOLDEN_COMPAT)


def test_header_ids_are_dense_in_file_order(spark):
    docs = {"b/x.xml": GOLDEN_XML.encode(), "a/y.xml": GOLDEN_XML.encode(), "c/a.xml": GOLDEN_XML.encode()}
    staged = shredding.staging_rows(shredding.parse_files(_files(spark, docs)), "compat")
    rows = staged.orderBy("header_id").select("header_id", "filename").collect()
    assert [r["header_id"] for r in rows] == list(range(1, 3 * len(GOLDEN_COMPAT) + 1))
    assert [r["filename"] for r in rows[:: len(GOLDEN_COMPAT)]] == ["a.xml", "x.xml", "y.xml"]


def test_sql_function_matches_bulk_staging(spark, small, odd):
    for folder in (small, odd):
        bulk = shredding.staging_rows(shredding.parse_files(files_table(spark, folder)), "compat")
        bulk = bulk.join(files_table(spark, folder).select(
            "path", F.substring_index("path", "/", -1).alias("filename")), "filename")
        want = spark_bag(bulk.select("path", *STAGING_TEXT_COLUMNS))
        got = spark_bag(sql_functions.shred_receipts_sql(spark, folder))
        assert got == want


def test_line_counts_match_staging(spark, small):
    parsed = shredding.parse_files(files_table(spark, small))
    counts = shredding.transaction_line_counts_df(parsed)
    total = counts.agg(F.sum("staging_rows")).first()[0]
    assert total == shredding.staging_rows(parsed, "compat").count()
    assert bag(counts.select("path", "transactions").collect()) == bag(
        shredding.xml_records_df(parsed).groupBy("path").count().collect())


def _many_receipts(n: int, end: str = "</POSLog>") -> bytes:
    """A made-up file of ``n`` receipts with two lines each, and every third without any."""
    receipts = "".join(
        f"<Transaction><SequenceNumber>{k}</SequenceNumber><RetailTransaction>"
        + ("<LineItem><Sale><ItemID>7</ItemID></Sale></LineItem><LineItem/>" if k % 3 else "")
        + "</RetailTransaction></Transaction>\n" for k in range(1, n + 1))
    return f'<POSLog xmlns="{NRF_NS}">{receipts}{end}'.encode()


def test_a_large_file_gives_every_receipt_once_and_a_damaged_one_none(spark):
    parsed = shredding.parse_files(_files(spark, {"a.xml": _many_receipts(9000), "b.xml": _many_receipts(9000, "")}), elements=False)
    rows = parsed.where("tx_index IS NOT NULL").select(
        "path", "tx_index", "tx_linenum", "rows_before", F.col("fields.bon_id").cast("int"), F.size("items")).collect()
    expected, before = [], 0
    for k in range(1, 9001):
        expected.append(("a.xml", k, k, before, k, 2 if k % 3 else 0))
        before += 2 if k % 3 else 1
    assert sorted(map(tuple, rows)) == expected
    files = parsed.where("tx_index IS NULL").select("path", "status", "transactions", "item_total", "empty_records", "item_rows")
    assert sorted(map(tuple, files.collect())) == [
        ("a.xml", "ok", 9000, 12000, 3000, 15000), ("b.xml", "not_well_formed", None, None, None, None)]


def test_reading_holds_only_some_receipts_of_a_large_file_as_objects():
    steps = xml_split.document_steps(RECORD_STEP, ITEM_PATH, PREFIXES, RECEIPT_FIELDS, ITEM_FIELDS)
    content, taken = _many_receipts(9000), []
    tracemalloc.start()
    try:
        _, _, _, rest = xml_split.read_fields(content, steps, len(RECEIPT_FIELDS), len(ITEM_FIELDS),
                                              lambda records: taken.append(len(records)), 500)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(taken) + len(rest) == 9000
    assert peak < len(content)
