"""Loads into the tables of a schema, read back by their names."""

from __future__ import annotations

from collections import defaultdict

from tillflow.plans import load
from tillflow.session import new_schema_dir


def test_tables_of_a_schema_hold_exactly_the_last_load(spark, small):
    name = "t_receipt_tables"
    spark.sql(f"CREATE DATABASE {name}")
    spark.sql(f"CREATE VIEW {name}.xml_source AS SELECT 1 AS something_else")
    first = sorted(map(tuple, load.receipt_tables_load(spark, small, name).collect()), key=str)
    assert sorted(map(tuple, load.receipt_tables_load(spark, small, name).collect()), key=str) == first

    base = new_schema_dir(spark, "t_tables")
    written = {row["table_name"]: row["rows_written"] for row in load.receipt_load_corrected(spark, small, base).collect()}
    for table, target in (("xml_source", "manifest"), ("xml_staging", "staging"), ("transaction_header", "header"),
                          ("transaction_positions", "positions"), ("transaction_tender", "tender")):
        assert spark.table(f"{name}.{table}").count() == written[target]
        declared = [part.split(" ")[0] for part in load.TABLE_DDL[table].split(", ")]
        assert spark.table(f"{name}.{table}").columns == declared
    assert spark.table(f"{name}.xml_source").where("loaded IS NULL").isEmpty()

    # The same sums in plain Python, from a load into a folder.
    stores, totals = {}, defaultdict(lambda: [0, None, 0, 0])
    for row in spark.read.parquet(f"{base}/transaction_header").collect():
        stores[row["header_id"]] = row["store_id"]
        sums = totals[row["store_id"]]
        sums[0] += 1
        if row["grand_total"] is not None:
            sums[1] = (sums[1] or 0) + row["grand_total"]
    for place, table in ((2, "positions"), (3, "tender")):
        for row in spark.read.parquet(f"{base}/transaction_{table}").select("header_id").collect():
            if row["header_id"] in stores:
                totals[stores[row["header_id"]]][place] += 1
    assert first == sorted(((store, *sums) for store, sums in totals.items()), key=str)
