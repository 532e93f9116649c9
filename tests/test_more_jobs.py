"""Late uploads, duplicate clean-up, manifest ids, the SQL listing function and the fetch check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_bag
from golden import GOLDEN_XML
from tillflow.plans import listing, load, shredding
from tillflow.sources.tables import read_table

LISTING_SCHEMA = "listed_at timestamp_ntz, dir string, entry string, facts string"


def test_late_receipts_brute_force(spark):
    # Made-up files: the golden receipts (business day 2021-03-04 for two of three) modified later.
    docs = [("d/a.xml", dt.datetime(2021, 3, 5, 23, 0)), ("d/b.xml", dt.datetime(2021, 3, 9, 1, 0))]
    files = spark.createDataFrame([(p, m, 1, bytearray(GOLDEN_XML.encode())) for p, m in docs],
                                  "path string, modified timestamp_ntz, size bigint, content binary")
    got = {r["retail_store_id"]: (r["late_receipts"], r["max_days_late"])
           for r in shredding.late_receipts_report_df(shredding.parse_files(files)).collect()}
    # a.xml is one day late (not counted); b.xml is five days late for its dated receipt.
    assert got == {"10107": (1, 5)}


def test_duplicate_cleanup_keeps_one_copy(spark, odd):
    header, positions, tender = (read_table(spark, odd, f"receipt_{n}") for n in ("header", "positions", "tender"))
    heads, pos, ten = load.deduplicate_receipts(header, positions, tender)
    receipts = header.select("md5", "xml_linenum").distinct().count()
    assert heads.count() == receipts
    assert heads.select("md5", "xml_linenum").distinct().count() == receipts
    assert pos.groupBy("md5", "xml_linenum", "lineitem_linenum").count().where(F.col("count") > 1).count() == 0
    lowest = header.groupBy("md5", "xml_linenum").agg(F.min("header_id").alias("header_id"))
    assert spark_bag(heads.select("md5", "xml_linenum", "header_id")) == spark_bag(lowest)
    assert ten.join(heads.select("md5", "xml_linenum", F.col("header_id").alias("h")),
                    ["md5", "xml_linenum"]).where(F.col("header_id") != F.col("h")).count() == 0


def test_manifest_enqueue_ids_follow_the_ledger(spark, medium):
    lst, ledger = read_table(spark, medium, "dir_listing"), read_table(spark, medium, "load_ledger")
    rows = listing.manifest_enqueue_df(lst, ledger)
    top = ledger.agg(F.max("id")).first()[0] or 0
    ids = sorted(r["id"] for r in rows.collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    assert rows.where(F.col("loaded").isNotNull()).count() == 0
    assert rows.count() == listing.latest_files(lst).count()


def test_sql_listing_function_matches_latest_files(spark, odd):
    lst = read_table(spark, odd, "dir_listing")
    assert spark_bag(listing.list_files_sql(spark, odd)) == spark_bag(listing.latest_files(lst))


def test_fetch_reports_missing_and_size(spark):
    t = dt.datetime(2024, 3, 1, 8)
    # Made-up listing and file table: one file present, one missing.
    lst = spark.createDataFrame([(t, "/in/", "a.xml", "type=file;size=3;"), (t, "/in/", "b.xml", "type=file;size=9;")],
                                LISTING_SCHEMA)
    files = spark.createDataFrame([("/in/a.xml", bytearray(b"<a/>"))], "path string, content binary")
    got = {r["file_name"]: (r["listed_size"], r["fetched_size"]) for r in listing.file_fetch_df(lst, files).collect()}
    assert got == {"a.xml": (3, 4), "b.xml": (9, None)}
