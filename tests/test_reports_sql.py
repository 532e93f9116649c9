"""Reports and staging queries against their plain-SQL statements, on sample and odd data."""

from __future__ import annotations

import pytest

from compare import assert_same, duckdb_rows
from tillflow.plans import publish, reports

TABLES = ["receipt_header", "receipt_positions", "receipt_tender", "receipt_staging"]

CASES = {
    "daily_store_sales": (reports.daily_store_sales, reports.DAILY_STORE_SALES_SQL),
    "tender_mix_by_store_month": (reports.tender_mix_by_store_month, reports.TENDER_MIX_BY_STORE_MONTH_SQL),
    "top_items_per_tenant": (reports.top_items_per_tenant, reports.TOP_ITEMS_PER_TENANT_SQL),
    "hourly_traffic_by_store": (reports.hourly_traffic_by_store, reports.HOURLY_TRAFFIC_BY_STORE_SQL),
    "till_sequence_gaps": (reports.till_sequence_gaps, reports.TILL_SEQUENCE_GAPS_SQL),
    "duplicate_receipts_across_files": (reports.duplicate_receipts_across_files,
                                        reports.DUPLICATE_RECEIPTS_ACROSS_FILES_SQL),
    "sales_rollup_tenant_store_day": (reports.sales_rollup_tenant_store_day,
                                      reports.SALES_ROLLUP_TENANT_STORE_DAY_SQL),
    "item_catalog_latest": (reports.item_catalog_latest, reports.ITEM_CATALOG_LATEST_SQL),
    "returns_rate_by_item": (reports.returns_rate_by_item, reports.RETURNS_RATE_BY_ITEM_SQL),
    "basket_size_distribution": (reports.basket_size_distribution, reports.BASKET_SIZE_DISTRIBUTION_SQL),
    "store_item_rolling_units": (reports.store_item_rolling_units, reports.STORE_ITEM_ROLLING_UNITS_SQL),
    "operator_directory": (reports.operator_directory, reports.OPERATOR_DIRECTORY_SQL),
    "totals_reconciliation": (reports.totals_reconciliation, reports.TOTALS_RECONCILIATION_SQL),
    "tenant_prefix": (publish.tenant_prefix, publish.TENANT_PREFIX_SQL),
    "empty_to_null": (publish.empty_to_null, publish.EMPTY_TO_NULL_SQL),
    "staging_typed_fields": (publish.staging_typed_fields, publish.STAGING_TYPED_FIELDS_SQL),
    "staging_quarantine": (publish.staging_quarantine, publish.STAGING_QUARANTINE_SQL),
    "header_load_compat": (publish.header_load_compat, publish.HEADER_LOAD_COMPAT_SQL),
    "header_load_corrected": (publish.header_load_corrected, publish.HEADER_LOAD_CORRECTED_SQL),
    "positions_load_compat": (publish.positions_load_compat, publish.POSITIONS_LOAD_COMPAT_SQL),
    "tender_load_compat": (publish.tender_load_compat, publish.TENDER_LOAD_COMPAT_SQL),
    "tender_load_corrected": (publish.tender_load_corrected, publish.TENDER_LOAD_CORRECTED_SQL),
    "staging_publish": (publish.staging_publish, publish.STAGING_PUBLISH_SQL),
    "receipt_number_collisions": (publish.receipt_number_collisions, publish.RECEIPT_NUMBER_COLLISIONS_SQL),
    "price_change_history": (reports.price_change_history, reports.PRICE_CHANGE_HISTORY_SQL),
    "operator_shift_sessions": (reports.operator_shift_sessions, reports.OPERATOR_SHIFT_SESSIONS_SQL),
}


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    job, sql = CASES[name]
    assert_same(job(spark, folder), duckdb_rows(folder, sql, TABLES))


def _price_history_one_window(positions):
    """The same intervals with one window over all of an item's sales."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    sales = reports.price_sales(positions)
    w = Window.partitionBy("item_id").orderBy(*reports.PRICE_ORDER)
    prev = F.lag("price").over(w)
    flagged = sales.withColumn("_new", F.when(prev.isNull() | (prev != F.col("price")), 1).otherwise(0))
    runs = flagged.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_run = runs.groupBy("item_id", "_run").agg(
        F.min_by("receipt_date_time", F.struct(*reports.PRICE_ORDER)).alias("valid_from"),
        F.first("price").alias("price"), F.count("*").alias("sales"))
    return per_run.withColumn("valid_to", F.lead("valid_from").over(
        Window.partitionBy("item_id").orderBy("_run"))).select("item_id", "valid_from", "valid_to", "price", "sales")


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
def test_price_history_matches_single_window(spark, request, folder_name):
    from compare import spark_bag
    from tillflow.sources.tables import read_table

    positions = read_table(spark, request.getfixturevalue(folder_name), "receipt_positions")
    assert spark_bag(reports.price_change_history_df(positions)) == spark_bag(_price_history_one_window(positions))


@pytest.mark.parametrize("chunk", ["day", "minute"])
def test_price_history_same_for_any_bucket(spark, odd, chunk):
    from compare import spark_bag
    from tillflow.sources.tables import read_table

    positions = read_table(spark, odd, "receipt_positions")
    assert spark_bag(reports.price_change_history_df(positions, chunk=chunk)) == \
        spark_bag(_price_history_one_window(positions))


def test_price_history_runs_across_days(spark):
    import datetime as dt

    def t(day, hour):
        return dt.datetime(2024, 1, day, hour)

    # Made-up sales of one item: price 1.0 over two days, 2.0, back to 1.0 the next day.
    rows = [(1, "A", "m1", 1, 1, "Sale", t(1, 9), 1.0), (2, "A", "m2", 1, 1, "Sale", t(1, 10), 1.0),
            (3, "A", "m3", 1, 1, "Sale", t(2, 9), 1.0), (4, "A", "m4", 1, 1, "Sale", t(2, 11), 2.0),
            (5, "A", "m5", 1, 1, "Sale", t(3, 9), 1.0)]
    pos = spark.createDataFrame(rows, "header_id int, item_id string, md5 string, xml_linenum int, "
                                      "lineitem_linenum int, lineitem_kind string, receipt_date_time timestamp_ntz, "
                                      "regular_sales_unit_price double")
    got = sorted(tuple(r) for r in reports.price_change_history_df(pos).collect())
    assert got == [("A", t(1, 9), t(2, 11), 1.0, 3), ("A", t(2, 11), t(3, 9), 2.0, 1), ("A", t(3, 9), None, 1.0, 1)]


def _sessions_one_window(header, gap_minutes=30):
    """The same sessions with one window over all receipts of a till and operator."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = reports.shift_receipts(header)
    w = Window.partitionBy(*reports.SHIFT_KEY).orderBy(*reports.SHIFT_ORDER)
    prev = F.lag("receipt_date_time").over(w)
    gap = F.timestamp_diff("SECOND", prev, F.col("receipt_date_time"))
    flagged = rows.withColumn("_new", F.when(prev.isNull() | (gap > gap_minutes * 60), 1).otherwise(0))
    sess = flagged.withColumn("_s", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sess.groupBy(*reports.SHIFT_KEY, "_s").agg(
        F.min("receipt_date_time").alias("session_start"), F.max("receipt_date_time").alias("session_end"),
        F.count("*").alias("receipts")).drop("_s")


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
def test_shift_sessions_match_single_window(spark, request, folder_name):
    from compare import spark_bag
    from tillflow.sources.tables import read_table

    header = read_table(spark, request.getfixturevalue(folder_name), "receipt_header")
    assert spark_bag(reports.operator_shift_sessions_df(header)) == spark_bag(_sessions_one_window(header))


@pytest.mark.parametrize("chunk", ["day", "minute"])
def test_shift_sessions_same_for_any_bucket(spark, odd, chunk):
    from compare import spark_bag
    from tillflow.sources.tables import read_table

    header = read_table(spark, odd, "receipt_header")
    assert spark_bag(reports.operator_shift_sessions_df(header, chunk=chunk)) == \
        spark_bag(_sessions_one_window(header))


def test_shift_session_crosses_midnight(spark):
    import datetime as dt

    # Made-up receipts of one operator: 23:50, 00:10 (same shift), then 01:00 (new shift).
    times = [dt.datetime(2024, 1, 1, 23, 50), dt.datetime(2024, 1, 2, 0, 10), dt.datetime(2024, 1, 2, 1, 0)]
    rows = [(i + 1, f"m{i}", 1, 7, 2, "0042", t) for i, t in enumerate(times)]
    header = spark.createDataFrame(rows, "header_id int, md5 string, xml_linenum int, store_id int, "
                                         "workstation_id int, operator_id string, receipt_date_time timestamp_ntz")
    got = sorted(tuple(r) for r in reports.operator_shift_sessions_df(header).collect())
    assert got == [(7, 2, "0042", times[0], times[1], 2), (7, 2, "0042", times[2], times[2], 1)]


def test_typed_fields_edge_values_match_sql(spark, tmp_path):
    from compare import assert_same, duckdb_rows
    from tillflow.operators.staging import STAGING_COLUMNS

    # Made-up staging values at the edges of each conversion rule.
    cases = [
        {"retail_store_id": "007", "bon_id": "+12", "grand_total": "1.005", "quantity": ".5",
         "receipt_date": "2024-02-29", "receipt_date_time": "2024-02-29T23:59:59"},
        {"retail_store_id": "-3", "bon_id": "12345678901", "grand_total": "-2.345", "quantity": "5.",
         "receipt_date": "2023-02-29", "receipt_date_time": "2024-01-01T24:00:00"},
        {"retail_store_id": " 7", "bon_id": "1.0", "grand_total": "1e3", "quantity": "9" * 400,
         "receipt_date": "2024-1-01", "receipt_date_time": "2024-01-01T10:00:00.5"},
        {"workstation_id": "123456", "tx_linenum": "0000000000001", "transaction_tax": ".", "item_count": "10.",
         "lineitem_linenum": "9223372036854775807", "receipt_date_time": "2024-01-01 10:00:00"},
        {"workstation_id": "99999", "lineitem_linenum": "9223372036854775808", "tender_amount": "-0",
         "discount_amount": "", "transaction_count": "0.995", "receipt_date_time": "2024-01-01T10:00:00+01:00"},
    ]
    rows = [tuple(i + 1 if c == "header_id" else case.get(c) for c in STAGING_COLUMNS) for i, case in enumerate(cases)]
    schema = ", ".join(f"{c} {'bigint' if c == 'header_id' else 'string'}" for c in STAGING_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "receipt_staging.parquet"))
    assert_same(publish.staging_typed_fields(spark, str(tmp_path)),
                duckdb_rows(str(tmp_path), publish.STAGING_TYPED_FIELDS_SQL, ["receipt_staging"]))
    assert_same(publish.staging_quarantine(spark, str(tmp_path)),
                duckdb_rows(str(tmp_path), publish.STAGING_QUARANTINE_SQL, ["receipt_staging"]))
    for job, sql in [(publish.header_load_corrected, publish.HEADER_LOAD_CORRECTED_SQL),
                     (publish.tender_load_corrected, publish.TENDER_LOAD_CORRECTED_SQL)]:
        assert_same(job(spark, str(tmp_path)), duckdb_rows(str(tmp_path), sql, ["receipt_staging"]))
