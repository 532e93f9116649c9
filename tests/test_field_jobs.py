"""The receipt, item and payment fields of a small file, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from compare import assert_same
from golden import GOLDEN_XML
from tillflow.plans import shredding


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("fields")
    content = GOLDEN_XML.encode()
    spark.createDataFrame([("in/a.xml", dt.datetime(2021, 3, 5), len(content), content)],
                          "path string, modified timestamp_ntz, size bigint, content binary").write.parquet(
        str(base / "poslog_files.parquet"))
    return str(base)


def test_receipt_fields(spark, folder):
    md5 = hashlib.md5(GOLDEN_XML.encode()).hexdigest()
    nothing = (None,) * 5
    assert_same(shredding.transaction_fields(spark, folder), [
        ("in/a.xml", 1, 3, "101", "a.xml", md5, "10107", "2", "41", "2021-03-04", "0042", "Transaction", "0.39", "1", "3",
         "2021-03-04T09:15:00", "Kim", "EUR", "2.1", "6.00"),
        ("in/a.xml", 2, 16, "202", "a.xml", md5, "20201", None, "41", None, None, "Transaction", None, None, None, *nothing),
        ("in/a.xml", 3, 17, "101", "a.xml", md5, "10107", None, "42", None, None, "Transaction", None, None, None, *nothing)])


def test_item_fields(spark, folder):
    nothing = (None,) * 6
    assert_same(shredding.sale_fields(spark, folder), [
        ("in/a.xml", 1, 1, 3, 8, "Sale", "Stock", "A1", "Tea & honey", "2.50", "0.50", "2", "2.50", "Scanned"),
        ("in/a.xml", 1, 2, 3, 9, "None", "Stock", "B2", None, "1.75", None, "1", "1.75", None),
        ("in/a.xml", 1, 3, 3, 10, "Sale", "Deposit", *nothing, "Keyed"),
        ("in/a.xml", 1, 4, 3, 11, "None", None, *nothing, None),
        ("in/a.xml", 1, 5, 3, 12, "None", None, *nothing, None)])


def test_payment_fields(spark, folder):
    assert_same(shredding.tender_fields(spark, folder), [
        ("in/a.xml", 1, 4, 3, 11, "Sale", "Cash", "5.00"), ("in/a.xml", 1, 5, 3, 12, None, "Voucher", "1.00")])
