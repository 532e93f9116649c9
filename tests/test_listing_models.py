"""Listing facts, the forecast and the return model on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillflow.plans import listing

LISTING_SCHEMA = "listed_at timestamp_ntz, dir string, entry string, facts string"


def test_listing_facts_and_diff(spark):
    t1, t2 = dt.datetime(2024, 3, 1, 8), dt.datetime(2024, 3, 2, 8)
    # Made-up folder listings in the MLSD fact format.
    rows = [
        (t1, "/in/", "a.xml", "modify=20240301003000;perm=adfr;size=10;type=file;"),
        (t1, "/in/", "b.xml", "Type=File;Size=20;Modify=20240301003001.5;"),
        (t1, "/in/", "sub", "type=dir;modify=20240301003000;"),
        (t1, "/in/", "a.xml", "modify=20240301003000;perm=adfr;size=10;type=file;"),
        (t2, "/in/", "a.xml", "modify=20240302003000;size=11;type=file;"),
        (t2, "/in/", "c.xml", "modify=20240302003000;size=5;type=file;"),
        (t2, "/in/", "x.xml", None),
    ]
    df = spark.createDataFrame(rows, LISTING_SCHEMA)
    facts = {(r["listed_at"], r["entry"]): r for r in listing.parse_listing_facts_df(df).collect()}
    assert len(facts) == 5
    b = facts[(t1, "b.xml")]
    assert (b["entry_type"], b["size"]) == ("file", 20)
    assert b["modify_time"] == dt.datetime(2024, 3, 1, 0, 30, 1, 500000)
    manifest = listing.file_manifest_df(df)
    assert manifest.count() == 4
    assert manifest.where(F.col("file_name") == "b.xml").first()["last_changed"] == dt.datetime(2024, 3, 1, 0, 30, 1)
    diff = {(r["listed_at"], r["file_name"]): r["change"] for r in listing.listing_snapshot_diff_df(df).collect()}
    assert diff == {(t1, "a.xml"): "added", (t1, "b.xml"): "added", (t2, "a.xml"): "changed",
                    (t2, "b.xml"): "removed", (t2, "c.xml"): "added"}


def _headers(spark, rows):
    return spark.createDataFrame(rows, "header_id int, md5 string, xml_linenum int, store_id int, "
                                       "operator_id string, grand_total decimal(31,2), "
                                       "receipt_date_time timestamp_ntz")


def _tenders(spark, rows):
    return spark.createDataFrame(rows, "header_id int, md5 string, xml_linenum int, tender_type string, "
                                       "tender_amount double")


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
def test_snapshot_diff_matches_sql(spark, request, folder_name):
    from compare import assert_same, duckdb_rows

    folder = request.getfixturevalue(folder_name)
    assert_same(listing.listing_snapshot_diff(spark, folder),
                duckdb_rows(folder, listing.LISTING_SNAPSHOT_DIFF_SQL, ["dir_listing"]))
