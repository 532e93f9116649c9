"""Typing, quarantine, checksums, record labels and the ledger merge on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from golden import GOLDEN_XML
from tillflow.operators import staging as stg
from tillflow.operators.shred import STAGING_TEXT_COLUMNS
from tillflow.plans import listing, shredding
from tillflow.sources.files import file_md5

STAGING_SCHEMA = "header_id bigint, " + ", ".join(f"{c} string" for c in STAGING_TEXT_COLUMNS)


def _staging(spark, rows: list[dict]):
    return spark.createDataFrame([tuple([r.get("header_id")] + [r.get(c) for c in STAGING_TEXT_COLUMNS])
                                  for r in rows], STAGING_SCHEMA)


def test_conversions_and_reasons(spark):
    # Made-up staging values, good and bad.
    rows = [
        {"header_id": 1, "retail_store_id": "10107", "receipt_date": "2024-02-29", "grand_total": "12.345",
         "quantity": "2", "receipt_date_time": "2024-02-29T10:11:12", "operator_id": "0042"},
        {"header_id": 2, "retail_store_id": " 7", "receipt_date": "2023-02-29", "grand_total": "1e5",
         "quantity": "", "receipt_date_time": "2024-02-29 10:11:12", "operator_id": "123456"},
        {"header_id": 3, "retail_store_id": "99999999999", "workstation_id": "123456"},
    ]
    typed = {r["header_id"]: r for r in stg.typed_view(_staging(spark, rows)).collect()}
    assert typed[1]["store_id"] == Decimal("10107") and typed[1]["receipt_date"] == dt.date(2024, 2, 29)
    assert typed[1]["grand_total"] == Decimal("12.35") and typed[1]["quantity"] == 2.0
    assert typed[1]["receipt_date_time"] == dt.datetime(2024, 2, 29, 10, 11, 12)
    assert all(typed[2][c] is None for c in ("store_id", "receipt_date", "grand_total", "quantity",
                                             "receipt_date_time"))
    assert typed[3]["store_id"] is None and typed[3]["workstation_id"] is None
    reasons = {(r["header_id"], r["column_name"]): r["reason"]
               for r in stg.quarantine_rows(_staging(spark, rows)).collect()}
    assert reasons == {
        (2, "retail_store_id"): "not_a_number", (2, "receipt_date"): "not_a_date",
        (2, "grand_total"): "not_a_number", (2, "receipt_date_time"): "not_a_time",
        (2, "operator_id"): "too_long", (3, "retail_store_id"): "out_of_range",
        (3, "workstation_id"): "out_of_range",
    }


def test_a_final_newline_is_part_of_the_value(spark):
    from tillflow.functions.convert import convert

    values = {"int": ("7\n", "decimal(10,0)"), "amount": ("1.5\n", "decimal(31,2)"), "double": ("1.5\n", "double"),
              "date": ("2024-01-02\n", "date"), "time": ("2024-01-02T03:04:05\n", "timestamp_ntz")}
    for kind, (text, target) in values.items():
        typed, reason = convert(F.lit(text), kind, target)
        row = spark.range(1).select(typed.alias("typed"), reason.alias("reason")).first()
        assert row["typed"] is None and row["reason"] is not None, kind


def test_empty_text_is_null(spark):
    rows = [{"header_id": 1, "bon_id": "", "item_id": " ", "mandant": None}]
    norm = stg.normalize(_staging(spark, rows)).first()
    assert norm["bon_id"] is None and norm["item_id"] == " " and norm["mandant"] is None


def test_md5_matches_hashlib(spark, small):
    files = spark.read.parquet(f"{small}/poslog_files.parquet")
    want = {r["path"]: hashlib.md5(bytes(r["content"])).hexdigest() for r in files.collect()}
    assert {r["path"]: r["md5"] for r in file_md5(files).collect()} == want


def test_record_type_labels(spark):
    files = spark.createDataFrame([("d/a.xml", dt.datetime(2024, 1, 1), 1, bytearray(GOLDEN_XML.encode()))],
                                  "path string, modified timestamp_ntz, size bigint, content binary")
    labels = shredding.record_type_df(shredding.parse_files(files))
    got = {(r["tag"], r["label"]) for r in labels.collect()}
    assert ("Transaction", "Transaction") in got
    # Line items with an entry method are sales; one without is labelled None.
    assert ("LineItem", "Sale") in got and ("LineItem", "None") in got
    assert ("Tender", "Tender") in got
    per_receipt = labels.where(F.col("tag") == "Transaction").count()
    assert per_receipt == 3


def test_ledger_merge_rules(spark):
    t0, t1 = dt.datetime(2024, 3, 1, 8), dt.datetime(2024, 3, 2, 8)
    # Made-up listings of one folder and a ledger.
    listing_rows = [
        (t0, "/in/", "old.xml", "type=file;size=5;modify=20240229100000;"),
        (t1, "/in/", "a.xml", "type=file;size=10;modify=20240301003000.25;"),
        (t1, "/in/", "a.xml", "type=file;size=10;modify=20240301003000.25;"),
        (t1, "/in/", "b.xml", None),
        (t1, "/in/", "c.txt", "type=file;size=1;modify=20240301003000;"),
        (t1, "/in/", "sub", "type=dir;modify=20240301003000;"),
    ]
    ledger_rows = [
        (1, "a.xml", 10, dt.datetime(2024, 3, 1, 0, 30), dt.datetime(2024, 3, 1, 1)),
        (2, "a.xml", 10, dt.datetime(2024, 3, 1, 0, 30), dt.datetime(2024, 3, 1, 2)),
        (3, "gone.xml", 7, dt.datetime(2024, 2, 1), None),
        (4, "gone.xml", 8, dt.datetime(2024, 2, 2), dt.datetime(2024, 2, 3)),
    ]
    lst = spark.createDataFrame(listing_rows, "listed_at timestamp_ntz, dir string, entry string, facts string")
    ledger = spark.createDataFrame(ledger_rows, "id bigint, file_name string, file_size bigint, "
                                                "last_changed timestamp_ntz, loaded timestamp_ntz")
    got = {r["file_name"]: tuple(r)[1:] for r in listing.ledger_merge_df(lst, ledger).collect()}
    assert got == {
        "a.xml": (10, dt.datetime(2024, 3, 1, 0, 30), dt.datetime(2024, 3, 1, 2)),
        "b.xml": (-1, dt.datetime(2020, 1, 1, 20), None),
        "gone.xml": (8, dt.datetime(2024, 2, 2), dt.datetime(2024, 2, 3)),
    }


def test_ledger_merge_matches_sql(spark, medium, odd):
    from compare import assert_same, duckdb_rows

    for folder in (medium, odd):
        assert_same(listing.ledger_merge(spark, folder),
                    duckdb_rows(folder, listing.LEDGER_MERGE_SQL, ["dir_listing", "load_ledger"]))


def test_manifests_and_facts_match_sql(spark, medium, odd):
    from compare import assert_same, duckdb_rows

    for folder in (medium, odd):
        assert_same(listing.file_manifest(spark, folder),
                    duckdb_rows(folder, listing.FILE_MANIFEST_SQL, ["dir_listing"]))
        assert_same(listing.file_manifest_names_only(spark, folder),
                    duckdb_rows(folder, listing.FILE_MANIFEST_NAMES_ONLY_SQL, ["dir_listing"]))
        assert_same(listing.parse_listing_facts(spark, folder),
                    duckdb_rows(folder, listing.PARSE_LISTING_FACTS_SQL, ["dir_listing"]))


def test_md5_and_fetch_match_sql(spark, medium, odd):
    from compare import assert_same, duckdb_rows

    for folder in (medium, odd):
        assert_same(shredding.file_md5(spark, folder), duckdb_rows(folder, shredding.FILE_MD5_SQL, ["poslog_files"]))
        assert_same(listing.file_fetch(spark, folder),
                    duckdb_rows(folder, listing.FILE_FETCH_SQL, ["dir_listing", "poslog_files"]))


def test_listed_files_and_reset_match_sql(spark, medium, odd):
    from compare import assert_same, duckdb_rows
    from tillflow.plans import load

    for folder in (medium, odd):
        assert_same(listing.list_files_sql(spark, folder),
                    duckdb_rows(folder, listing.LIST_FILES_SQL, ["dir_listing"]))
        assert_same(load.reset_work_tables(spark, folder),
                    duckdb_rows(folder, load.RESET_WORK_TABLES_SQL,
                                ["receipt_staging", "load_ledger", "receipt_header", "receipt_positions",
                                 "receipt_tender"]))
