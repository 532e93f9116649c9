"""Archives read in parts give what whole-file parsing gives, wherever the parts begin."""

from __future__ import annotations

import pytest
from golden import GOLDEN_XML
from pyspark.sql import functions as F

from tillflow.operators import shred
from tillflow.plans import load
from tillflow.session import new_schema_dir

# Made-up receipts among markup that hides tags and tag ends from a careless reader.
TRICKY = """﻿<?xml version='1.0' encoding='utf-8'?>\r
<!-- <POSLog> > --><p:POSLog a="1 > 0" b='"' xmlns:p="http://www.nrf-arts.org/IXRetail/namespace/">
 text > text <p:Transaction note="/>"><p:RetailStoreID>101é</p:RetailStoreID><p:SequenceNumber>1</p:SequenceNumber>
  <p:RetailTransaction><!-- </p:Transaction> <p:LineItem> - ><![CDATA[ --><p:LineItem q='">"'><p:Sale a="'>'" ItemType="x">
   <p:ItemID><![CDATA[</p:ItemID> ]] > <a>]]></p:ItemID></p:Sale></p:LineItem><?pi </p:Transaction> ?>
   <p:Transaction><p:SequenceNumber>7</p:SequenceNumber></p:Transaction></p:RetailTransaction></p:Transaction>
 <p:Transaction/><p:Other><p:Transaction/></p:Other><!-- > <p:Transaction> -->
 <Transaction xmlns="http://www.nrf-arts.org/IXRetail/namespace/"><SequenceNumber>2</SequenceNumber>
 <RetailTransaction>\r\n<LineItem><Tender TypeCode=">"><Amount>5</Amount></Tender></LineItem><LineItem/></RetailTransaction></Transaction>
</p:POSLog><!-- end > -->
"""
MAPPING = {"record_step": shred.RECORD_STEP, "item_path": shred.ITEM_PATH, "prefixes": shred.PREFIXES}


@pytest.fixture
def small_blocks(spark):
    """Files are dealt out in blocks of a few hundred bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


DAMAGED = {
    "no-end": GOLDEN_XML.replace("</POSLog>", ""),
    "cut-end": GOLDEN_XML.rstrip()[:-1],
    "wrong-end": GOLDEN_XML.replace("</POSLog>", "</PosLog>"),
    "two-roots": GOLDEN_XML + "<more/>",
    "bad-text": GOLDEN_XML.replace("Tea &amp; honey", "Tea & honey"),
    "bad-between": GOLDEN_XML.replace("<Transaction>", "&nothing; <Transaction>", 1),
    "crossed": GOLDEN_XML.replace("</SequenceNumber></Transaction>", "</Transaction></SequenceNumber>"),
    "latin": GOLDEN_XML.replace("UTF-8", "ISO-8859-1"),
    "no-xml": "not a receipt",
}


def test_loads_into_tables_with_history_give_out_new_ids(spark, small):
    base = new_schema_dir(spark, "t_history")
    got = load.receipt_history_load(spark, small, base)
    header, positions, tender = (spark.read.parquet(f"{base}/transaction_{name}") for name in ("header", "positions", "tender"))
    earlier = [spark.read.parquet(f"{small}/receipt_{name}.parquet") for name in ("header", "positions", "tender")]
    last = max(int(table.agg(F.max("header_id")).first()[0]) for table in earlier)
    for now, old in zip((header, positions, tender), earlier, strict=True):
        assert now.where(F.col("header_id") <= last).count() == old.count()
    new = header.where(F.col("header_id") > last)
    assert new.count() == new.select("header_id").distinct().count() > 0
    once = load.receipt_load_corrected(spark, small).where("table_name = 'header'").first()["rows_written"]
    assert new.count() == 2 * once
    # Counted again in plain Python.
    files = {}
    for row in header.select("filename", "md5", "header_id").collect():
        files.setdefault((row[0], row[1]), []).append(row[2])
    lines, payments = ([row[0] for row in table.select("header_id").collect()] for table in (positions, tender))
    want = {(*key, len(ids), len(set(ids)), sum(i in set(ids) for i in lines), sum(i in set(ids) for i in payments))
            for key, ids in files.items()}
    assert set(map(tuple, got.collect())) == want
