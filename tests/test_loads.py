"""Full loads: compat and corrected runs, resume, incremental and streaming."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_bag
from tillflow.operators.shred import STAGING_TEXT_COLUMNS
from tillflow.plans import load
from tillflow.plans.publish import write_targets
from tillflow.session import new_schema_dir, new_work_dir, path_exists
from tillflow.sources.files import files_table

T = dt.datetime(2024, 1, 2, 3, 4, 5)
KEY_FREE = ["header_id", "load_id", "staging_id"]


def _table(spark, base, name):
    df = spark.read.parquet(f"{base}/{name}")
    return df.drop(*[c for c in KEY_FREE if c in df.columns])


def test_compat_load_counts_and_stamp(spark, small):
    base = new_schema_dir(spark, "t_compat")
    res = load.run_load(files_table(spark, small), base, profile="compat", load_time=T)
    manifest = spark.read.parquet(f"{base}/xml_source")
    assert manifest.count() == files_table(spark, small).count()
    assert manifest.where(F.col("loaded") != F.lit(T)).count() == 0
    staging = spark.read.parquet(f"{base}/xml_staging")
    assert res.counts["staging"] == staging.count()
    # compat: one header per receipt number text.
    assert res.counts["header"] == staging.where(F.col("bon_id").isNotNull()).select("bon_id").distinct().count() \
        + (1 if staging.where(F.col("bon_id").isNull()).count() else 0) - _rejected(spark, base, "header")


def _rejected(spark, base, target):
    q = spark.read.parquet(f"{base}/quarantine_rows")
    return q.where(F.col("target") == target).count()


def test_resume_equals_clean_run(spark, odd):
    files = files_table(spark, odd)
    clean = new_schema_dir(spark, "t_clean")
    load.run_load(files, clean, profile="corrected", load_time=T, load_id="L1")
    resumed = new_schema_dir(spark, "t_resumed")
    load.run_load(files, resumed, profile="corrected", load_time=T, load_id="L1", stop_after="positions")
    load.run_load(files, resumed, profile="corrected", load_time=T, load_id="L1")
    for name in ("transaction_header", "transaction_positions", "transaction_tender"):
        assert spark_bag(spark.read.parquet(f"{resumed}/{name}")) == spark_bag(spark.read.parquet(f"{clean}/{name}"))


def test_incremental_skips_loaded_files(spark, small):
    base = new_schema_dir(spark, "t_incr")
    ledger = f"{base}/load_ledger"
    spark.createDataFrame([], "id bigint, file_name string, file_size bigint, last_changed timestamp_ntz, "
                              "loaded timestamp_ntz").write.parquet(ledger)
    files = files_table(spark, small)
    first = {r["path"]: r["action"] for r in load.run_incremental(files, ledger, base, T).collect()}
    assert "skipped" not in first.values()
    second = {r["path"]: r["action"] for r in load.run_incremental(files, ledger, base, T).collect()}
    assert {p for p, a in first.items() if a == "loaded"} == {p for p, a in second.items() if a == "skipped"}


def test_appended_loads_share_no_header_id(spark, small, tmp_path):
    from tillflow.plans import load
    from tillflow.sources.files import files_table

    files = files_table(spark, small).orderBy("path").limit(4)
    paths = [r["path"] for r in files.select("path").collect()]
    ledger, target = str(tmp_path / "ledger"), str(tmp_path / "tables")
    spark.read.parquet(f"{small}/load_ledger.parquet").limit(0).write.parquet(ledger)
    for part in (paths[:2], paths[2:]):
        load.run_incremental(files_table(spark, small).where(F.col("path").isin(part)), ledger, target)
    header = spark.read.parquet(f"{target}/transaction_header")
    assert header.count() == header.select("header_id").distinct().count() > 0


def test_create_tables_reports_rows_that_do_not_fit(spark, odd):
    report = load.create_receipt_tables(spark, odd)
    per_table = {r["table_name"]: r for r in report.select(
        "table_name", "row_count", "source_rows", "source_rows_too_long").distinct().collect()}
    assert set(per_table) == set(load.TABLE_DDL)
    assert all(r["row_count"] == 0 for r in per_table.values())
    header = spark.read.parquet(f"{odd}/receipt_header.parquet")
    limits = load.text_limits(load.HEADER_DDL)
    too_long = header.where(" OR ".join(
        f"coalesce(char_length({c}) > {n}, false)" for c, n in limits.items())).count()
    assert per_table["transaction_header"]["source_rows"] == header.count()
    assert per_table["transaction_header"]["source_rows_too_long"] == too_long


def test_incremental_run_stopped_before_its_ledger_rows_can_be_repeated(spark, small, tmp_path):
    files = files_table(spark, small).orderBy("path").limit(3)
    target = str(tmp_path / "tables")
    tables = []
    for run in ("stopped", "repeated"):
        ledger = str(tmp_path / run)  # without the first run's rows, as if it had stopped before them
        spark.read.parquet(f"{small}/load_ledger.parquet").limit(0).write.parquet(ledger)
        load.run_incremental(files, ledger, target, T)
        tables.append([spark_bag(spark.read.parquet(f"{target}/transaction_{name}"))
                       for name in ("header", "positions", "tender")])
    assert tables[0] == tables[1]
    assert all(tables[0])


def test_created_tables_are_empty_after_earlier_ones_held_rows(spark, tmp_path):
    place = str(tmp_path / "it's here")
    for _ in range(2):
        declared = load.create_tables(spark, "t_created_twice", place)
        assert {r["row_count"] for r in declared.select("row_count").collect()} == {0}
        spark.sql("INSERT INTO t_created_twice.xml_source VALUES (1, 'a.xml', 10, NULL, NULL)")
        assert spark.table("t_created_twice.xml_source").count() == 1


def test_rejected_rows_are_found_without_a_second_copy_of_the_good_ones(spark):
    lines = [("1", "10.5", "4"), ("2", "no price", "5"), ("3", None, "6")]
    given = ["bon_id", "regular_sales_unit_price", "item_id"]
    staging = spark.createDataFrame([(k, *line) for k, line in enumerate(lines)], ["header_id", *given]).select(
        "header_id", *[F.col(c) if c in given else F.lit(None).cast("string").alias(c) for c in STAGING_TEXT_COLUMNS])
    base, work = new_schema_dir(spark, "t_checked"), new_work_dir(spark, "t_checked")
    counts, bad = write_targets(staging, base, "compat", work)
    assert counts == {"header": 3, "positions": 2, "tender": 0}
    assert [(r["target"], r["staging_id"], [f["column_name"] for f in r["failures"]]) for r in bad.collect()] == [
        ("positions", 1, ["regular_sales_unit_price"])]
    assert not path_exists(spark, f"{work}/candidates_positions")
