"""Exported receipt files load back to the stored receipts, lines and payments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from tillflow.operators.staging import normalize, typed_columns
from tillflow.operators.targets import TARGET_COLUMNS
from tillflow.plans import export
from tillflow.plans.shredding import write_staging
from tillflow.session import new_schema_dir
from tillflow.sources.files import drop_folder
from tillflow.sources.tables import read_table

# Columns that a load takes from the file or derives from other columns.
DERIVED = {"header_id", "mandant", "filename", "md5", "xml_linenum", "satzart"}


@pytest.mark.parametrize("name", ["small", "odd"])
def test_export_loads_back(spark, request, name):
    folder = request.getfixturevalue(name)
    base = new_schema_dir(spark, "t_export")
    stored = dict(zip(("header", "positions", "tender"), export.single_receipts(
        *[read_table(spark, folder, f"receipt_{t}") for t in ("header", "positions", "tender")])))
    files = export.receipt_file_export(spark, folder, f"{base}/files").collect()
    keys = [(r["store_id"], r["workstation_id"], r["receipt_date"]) for r in files]
    assert len(set(keys)) == len(keys) == stored["header"].select(*export.FILE_KEY).distinct().count()
    assert sum(r["receipts"] for r in files) == stored["header"].count()
    assert sum(r["positions"] for r in files) == stored["positions"].count()
    assert sum(r["tenders"] for r in files) == stored["tender"].count()
    staging = normalize(write_staging(drop_folder(spark, f"{base}/files"), f"{base}/staging", "corrected"))
    typed = typed_columns()
    loaded = staging.select("filename", *[typed.get(c, F.col(c)).alias(c) for c in TARGET_COLUMNS["tender"][4:]],
                            F.col("lineitem_satzart").alias("lineitem_kind"), "item_type", "item_id", "item_description", "entry_method",
                            *[typed[c].alias(c) for c in ("regular_sales_unit_price", "discount_amount", "quantity")])
    receipts = loaded.select("filename", *TARGET_COLUMNS["header"][4:]).distinct()
    for rows, want in ((receipts, stored["header"]),
                       (loaded.where(F.col("lineitem_kind").isin("Sale", "Return")), stored["positions"]),
                       (loaded.where(F.col("lineitem_kind") == "Tender"), stored["tender"])):
        columns = [c for c in want.columns if c in rows.columns and c not in DERIVED]
        blank = [F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in want.select(*columns).dtypes]
        assert_same(rows.select(*columns), [tuple(r) for r in want.select(*blank).collect()])


def test_receipts_are_picked_once(spark, odd, tmp_path):
    header, positions, tender = (read_table(spark, odd, f"receipt_{t}") for t in ("header", "positions", "tender"))
    picked = spark.sparkContext.accumulator(0)

    def store(value):
        picked.add(1)
        return value

    counted = header.withColumn("store_id", F.udf(store, header.schema["store_id"].dataType)("store_id"))
    kept = export.single_receipts(counted, positions, tender, str(tmp_path))
    assert 0 < picked.value <= header.count()
    for rows, alone in zip(kept, export.single_receipts(header, positions, tender)):
        assert_same(rows, [tuple(r) for r in alone.collect()])
