"""Sales, payment and audit reports over the typed receipt tables.

Every report counts each receipt once (see :mod:`tillflow.operators.receipts`).
The DataFrame forms take the tables; the ``(spark, folder)`` forms read
``receipt_header``, ``receipt_positions`` and ``receipt_tender`` from a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.receipts import (
    RECEIPT_KEY, canonical_headers, canonical_positions, lowest_id_rows, rows_of_headers)
from tillflow.operators.targets import POSITION_COLUMNS
from tillflow.sources.tables import read_table


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, f"receipt_{n}") for n in names]


def _signed_quantity() -> Column:
    return F.when(F.col("lineitem_kind") == "Return", -F.col("quantity")).otherwise(F.col("quantity"))


# --- reconciliation -------------------------------------------------------------------

def line_amount() -> Column:
    """Price (2 places) times quantity (3 places), exact, to cents half up, less discount; negative for returns."""
    price = F.round(F.col("regular_sales_unit_price").cast("decimal(20,6)"), 2)
    qty = F.round(F.col("quantity").cast("decimal(20,6)"), 3)
    gross = F.round(price * qty, 2)
    discount = F.coalesce(F.round(F.col("discount_amount").cast("decimal(20,6)"), 2), F.lit(0).cast("decimal(20,2)"))
    net = (gross - discount).cast("decimal(31,2)")
    return F.when(F.col("lineitem_kind") == "Return", -net).otherwise(net)


def totals_reconciliation_df(header: DataFrame, positions: DataFrame, tender: DataFrame) -> DataFrame:
    """Receipts whose grand total differs from the sum of their lines or their payments."""
    heads = canonical_headers(header, ["grand_total"])
    zero = F.lit(0).cast("decimal(31,2)")
    lines = rows_of_headers(positions, heads).groupBy(*RECEIPT_KEY).agg(
        F.sum(line_amount()).cast("decimal(31,2)").alias("line_total"), F.count("*").alias("n_lines"))
    pays = rows_of_headers(tender, heads).groupBy(*RECEIPT_KEY).agg(
        F.sum(F.round(F.col("tender_amount").cast("decimal(20,6)"), 2)).cast("decimal(31,2)").alias("tender_total"),
        F.count("*").alias("n_pays"))
    df = (heads.select(*RECEIPT_KEY, "header_id", "grand_total")
          .join(lines, RECEIPT_KEY, "left").join(pays, RECEIPT_KEY, "left"))
    df = df.withColumns({
        "line_total": F.coalesce("line_total", zero),
        "tender_total": F.coalesce("tender_total", zero),
        "_any": F.coalesce("n_lines", F.lit(0)) + F.coalesce("n_pays", F.lit(0)) > 0,
    })
    dl = F.col("grand_total") != F.col("line_total")
    dt = F.col("grand_total") != F.col("tender_total")
    status = (F.when(F.col("grand_total").isNull(), F.when(F.col("_any"), F.lit("no_total")))
              .when(dl & dt, F.lit("both")).when(dl, F.lit("lines")).when(dt, F.lit("tender")))
    return df.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *RECEIPT_KEY, "header_id", "grand_total", "line_total", "tender_total", "status")


def totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return totals_reconciliation_df(*_tables(spark, folder, "header", "positions", "tender"))


# --- sales ------------------------------------------------------------------------------

def daily_store_sales_df(header: DataFrame, positions: DataFrame) -> DataFrame:
    """Per store and business day: receipts with a total, revenue, units sold, returned lines."""
    heads = canonical_headers(header, ["store_id", "receipt_date", "grand_total"])
    per_receipt = rows_of_headers(positions, heads).groupBy(*RECEIPT_KEY).agg(
        F.sum(F.when(F.col("lineitem_kind") == "Sale", F.col("quantity"))).alias("units"),
        F.count(F.when(F.col("lineitem_kind") == "Return", F.lit(1))).alias("returns"))
    df = heads.select(*RECEIPT_KEY, "store_id", "receipt_date", "grand_total").join(per_receipt, RECEIPT_KEY, "left")
    return df.groupBy("store_id", "receipt_date").agg(
        F.count("grand_total").alias("receipts"),
        F.sum("grand_total").cast("decimal(31,2)").alias("revenue"),
        F.sum("units").alias("units_sold"),
        F.coalesce(F.sum("returns"), F.lit(0)).cast("bigint").alias("returned_lines"))


def daily_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    return daily_store_sales_df(*_tables(spark, folder, "header", "positions"))


def tender_mix_by_store_month_df(tender: DataFrame) -> DataFrame:
    """Per tenant, store, month and payment type: number and value of payments."""
    pays = lowest_id_rows(tender)
    return pays.groupBy("mandant", "store_id", F.trunc("receipt_date", "month").alias("month"), "tender_type").agg(
        F.count("*").alias("payments"), F.sum("tender_amount").alias("amount"))


def tender_mix_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    return tender_mix_by_store_month_df(*_tables(spark, folder, "tender"))


def top_items_per_tenant_df(positions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` items per tenant by net units (returns subtract)."""
    pos = canonical_positions(positions).where(F.col("item_id").isNotNull())
    units = pos.groupBy("mandant", "item_id").agg(F.sum(_signed_quantity()).alias("net_units"))
    w = Window.partitionBy("mandant").orderBy(F.col("net_units").desc_nulls_last(), F.col("item_id").asc())
    ranked = units.withColumn("item_rank", F.row_number().over(w)).where(F.col("item_rank") <= top)
    return ranked.select("mandant", F.col("item_rank").cast("int"), "item_id", "net_units")


def top_items_per_tenant(spark: SparkSession, folder: str) -> DataFrame:
    return top_items_per_tenant_df(*_tables(spark, folder, "positions"))


def returns_rate_by_item_df(positions: DataFrame, min_lines: int = 20) -> DataFrame:
    """Per item with at least ``min_lines`` lines: sold lines, returned lines and return rate."""
    pos = canonical_positions(positions).where(F.col("item_id").isNotNull())
    agg = pos.groupBy("item_id").agg(
        F.count(F.when(F.col("lineitem_kind") == "Sale", F.lit(1))).alias("sold_lines"),
        F.count(F.when(F.col("lineitem_kind") == "Return", F.lit(1))).alias("returned_lines"),
        F.count("*").alias("_lines"))
    total = F.col("sold_lines") + F.col("returned_lines")
    return agg.where(F.col("_lines") >= min_lines).select(
        "item_id", "sold_lines", "returned_lines",
        F.when(total > 0, F.col("returned_lines") / total).alias("return_rate"))


def returns_rate_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return returns_rate_by_item_df(*_tables(spark, folder, "positions"))


def sales_rollup_tenant_store_day_df(header: DataFrame) -> DataFrame:
    """Receipts and revenue by tenant, store and day, with store, tenant and overall subtotals."""
    heads = canonical_headers(header, ["mandant", "store_id", "receipt_date", "grand_total"]).where(F.col("grand_total").isNotNull())
    agg = heads.rollup("mandant", "store_id", "receipt_date").agg(
        F.count("*").alias("receipts"), F.sum("grand_total").cast("decimal(31,2)").alias("revenue"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("day")).when(F.col("_gid") == 1, F.lit("store"))
             .when(F.col("_gid") == 3, F.lit("tenant")).otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "mandant", "store_id", "receipt_date", "receipts", "revenue")


def sales_rollup_tenant_store_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales_rollup_tenant_store_day_df(*_tables(spark, folder, "header"))


def hourly_traffic_by_store_df(header: DataFrame) -> DataFrame:
    """Receipts per store by weekday (1 Monday to 7 Sunday) and hour of day."""
    heads = canonical_headers(header, ["store_id", "receipt_date_time"]).where(F.col("receipt_date_time").isNotNull())
    return heads.groupBy(
        "store_id",
        (F.weekday("receipt_date_time") + 1).cast("int").alias("weekday"),
        F.hour("receipt_date_time").cast("int").alias("hour"),
    ).agg(F.count("*").alias("receipts"))


def hourly_traffic_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_traffic_by_store_df(*_tables(spark, folder, "header"))


def item_catalog_latest_df(positions: DataFrame) -> DataFrame:
    """Latest description, type and price per item, with first and last sale dates."""
    pos = canonical_positions(positions).where(F.col("item_id").isNotNull())
    latest_key = F.struct("receipt_date_time", "header_id", "lineitem_linenum")
    latest = F.max_by(F.struct(F.col("item_description").alias("description"), "item_type",
                               F.col("regular_sales_unit_price").alias("price")), latest_key)
    agg = pos.groupBy("item_id").agg(
        latest.alias("_l"), F.min("receipt_date").alias("first_seen"), F.max("receipt_date").alias("last_seen"),
        F.count("*").alias("lines"))
    return agg.select("item_id", "_l.description", "_l.item_type", "_l.price", "first_seen", "last_seen", "lines")


def item_catalog_latest(spark: SparkSession, folder: str) -> DataFrame:
    return item_catalog_latest_df(*_tables(spark, folder, "positions"))


def price_sales(positions: DataFrame) -> DataFrame:
    """Sale positions with item, time and price: (item_id, receipt_date_time, header_id,
    lineitem_linenum, md5, xml_linenum, price)."""
    pos = canonical_positions(positions).where(
        (F.col("lineitem_kind") == "Sale") & F.col("item_id").isNotNull()
        & F.col("receipt_date_time").isNotNull() & F.col("regular_sales_unit_price").isNotNull())
    return pos.select("item_id", *PRICE_ORDER, F.col("regular_sales_unit_price").alias("price"))


# Order of an item's sales: time, then header id and line, then the receipt key for ties.
PRICE_ORDER = ["receipt_date_time", "header_id", "lineitem_linenum", "md5", "xml_linenum"]


def price_change_history_df(positions: DataFrame, chunk: str = "hour") -> DataFrame:
    """Validity intervals of each item's regular price: one row per run of an unchanged price.

    A run starts at an item's first sale and wherever the price differs from the
    sale before it. Sales are ordered per item by time, header id and line. To
    keep an item with a large share of all sales out of a single task, runs are
    found in two levels: inside each (item, time bucket) chunk with a window, and
    across chunks from a per-chunk summary (first and last price, number of run
    starts) that holds one row per item and bucket. ``chunk`` is the bucket's
    ``date_trunc`` unit; an hour keeps even a best-selling item's chunks small
    while the summary stays at most 8,760 rows per item and year. Each run's
    start, price and sales are then aggregated (combined map-side), and a run
    ends where the next begins.
    """
    sales = price_sales(positions).withColumn("_bucket", F.date_trunc(chunk, "receipt_date_time"))
    order = [F.col(c) for c in PRICE_ORDER]
    in_chunk = Window.partitionBy("item_id", "_bucket").orderBy(*order)
    prev = F.lag("price").over(in_chunk)
    rows = sales.withColumns({"_pos": F.row_number().over(in_chunk), "_changed": prev != F.col("price")})
    chunks = rows.groupBy("item_id", "_bucket").agg(
        F.min_by("price", F.struct(*order)).alias("_first"), F.max_by("price", F.struct(*order)).alias("_last"),
        F.count(F.when(F.col("_changed"), F.lit(1))).alias("_inner"))
    by_bucket = Window.partitionBy("item_id").orderBy("_bucket")
    chunks = chunks.withColumn("_prev_last", F.lag("_last").over(by_bucket))
    chunks = chunks.withColumn("_opens", (F.col("_prev_last").isNull() | (F.col("_prev_last") != F.col("_first")))
                               .cast("int"))
    chunks = chunks.withColumn("_before", F.coalesce(F.sum(F.col("_opens") + F.col("_inner")).over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rows = rows.join(chunks.select("item_id", "_bucket", "_opens", "_before"), ["item_id", "_bucket"])
    start = F.when(F.col("_pos") == 1, F.col("_opens") == 1).otherwise(F.coalesce(F.col("_changed"), F.lit(False)))
    rows = rows.withColumn("_start", start.cast("int"))
    rows = rows.withColumn("_run", F.col("_before") + F.sum("_start").over(
        in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    per_run = rows.groupBy("item_id", "_run").agg(
        F.min_by("receipt_date_time", F.struct(*order)).alias("valid_from"),
        F.first("price").alias("price"), F.count("*").alias("sales"))
    wr = Window.partitionBy("item_id").orderBy("_run")
    return per_run.withColumn("valid_to", F.lead("valid_from").over(wr)).select(
        "item_id", "valid_from", "valid_to", "price", "sales")


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return price_change_history_df(*_tables(spark, folder, "positions"))


def store_item_rolling_units_df(positions: DataFrame) -> DataFrame:
    """Daily units per store and item and the total of the seven days ending that day."""
    pos = canonical_positions(positions).where(
        (F.col("lineitem_kind") == "Sale") & F.col("item_id").isNotNull() & F.col("receipt_date").isNotNull())
    daily = pos.groupBy("store_id", "item_id", "receipt_date").agg(F.sum("quantity").alias("units"))
    day = F.unix_date("receipt_date")
    w = Window.partitionBy("store_id", "item_id").orderBy(day).rangeBetween(-6, 0)
    return daily.withColumn("units_7d", F.sum("units").over(w))


def store_item_rolling_units(spark: SparkSession, folder: str) -> DataFrame:
    return store_item_rolling_units_df(*_tables(spark, folder, "positions"))


def basket_size_distribution_df(header: DataFrame, positions: DataFrame) -> DataFrame:
    """Receipts and lines per store in buckets of basket size (lines per receipt)."""
    heads = canonical_headers(header, ["store_id", "grand_total"]).where(F.col("grand_total").isNotNull())
    lines = rows_of_headers(positions, heads).groupBy(*RECEIPT_KEY).agg(F.count("*").alias("lines"))
    df = heads.select(*RECEIPT_KEY, "store_id").join(lines, RECEIPT_KEY, "left").withColumn(
        "lines", F.coalesce("lines", F.lit(0)))
    n = F.col("lines")
    bucket = (F.when(n == 0, "0").when(n == 1, "1").when(n <= 4, "2-4").when(n <= 9, "5-9")
              .when(n <= 19, "10-19").otherwise("20+"))
    return df.groupBy("store_id", bucket.alias("bucket")).agg(
        F.count("*").alias("receipts"), F.sum("lines").cast("bigint").alias("total_lines"))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return basket_size_distribution_df(*_tables(spark, folder, "header", "positions"))


# --- operations and audit ---------------------------------------------------------------

def till_sequence_gaps_df(header: DataFrame) -> DataFrame:
    """Per till and business day, how many receipt numbers between lowest and highest are missing."""
    heads = canonical_headers(header, ["store_id", "workstation_id", "receipt_date", "receipt_id"]).where(
        F.col("store_id").isNotNull() & F.col("workstation_id").isNotNull()
        & F.col("receipt_date").isNotNull() & F.col("receipt_id").isNotNull())
    agg = heads.groupBy("store_id", "workstation_id", "receipt_date").agg(
        F.min("receipt_id").alias("first_number"), F.max("receipt_id").alias("last_number"),
        F.countDistinct("receipt_id").alias("numbers"))
    missing = (F.col("last_number") - F.col("first_number") + 1).cast("bigint") - F.col("numbers")
    return agg.withColumn("missing", missing).where(F.col("missing") > 0)


def till_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return till_sequence_gaps_df(*_tables(spark, folder, "header"))


def duplicate_receipts_across_files_df(header: DataFrame) -> DataFrame:
    """Business keys (store, till, day, number) found in more than one file."""
    key = ["store_id", "workstation_id", "receipt_date", "receipt_id"]
    rows = header.where(F.greatest(*[F.col(k).isNull().cast("int") for k in key]) == 0)
    per_copy = rows.select(*key, *RECEIPT_KEY).distinct()
    agg = per_copy.groupBy(*key).agg(F.countDistinct("md5").alias("files"), F.count("*").alias("copies"))
    return agg.where(F.col("files") >= 2)


def duplicate_receipts_across_files(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_receipts_across_files_df(*_tables(spark, folder, "header"))


SHIFT_KEY = ["store_id", "workstation_id", "operator_id"]
SHIFT_ORDER = ["receipt_date_time", "md5", "xml_linenum"]


def shift_receipts(header: DataFrame) -> DataFrame:
    """Canonical receipts with a time: the shift key and the receipt order columns."""
    heads = canonical_headers(header, [*SHIFT_KEY, "receipt_date_time"])
    return heads.where(F.col("receipt_date_time").isNotNull()).select(*SHIFT_KEY, *SHIFT_ORDER)


def operator_shift_sessions_df(header: DataFrame, gap_minutes: int = 30, chunk: str = "hour") -> DataFrame:
    """Operator sessions per till: consecutive receipts no more than ``gap_minutes`` apart.

    Sessions are found in two levels so a busy till is not sorted in one task:
    gaps inside each (till, operator, time bucket) chunk with a window, and gaps
    across buckets from a per-chunk summary (first and last time, sessions
    started inside), one row per till, operator and bucket. ``chunk`` is the
    bucket's ``date_trunc`` unit. A session crossing a bucket edge, such as
    midnight, continues.
    """
    rows = shift_receipts(header).withColumn("_bucket", F.date_trunc(chunk, "receipt_date_time"))
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    order = [F.col(c) for c in SHIFT_ORDER]
    chunk_key = [*SHIFT_KEY, "_bucket"]
    in_chunk = Window.partitionBy(*chunk_key).orderBy(*order)
    prev = F.lag("receipt_date_time").over(in_chunk)
    rows = rows.withColumns({
        "_pos": F.row_number().over(in_chunk),
        "_gap": F.col("receipt_date_time") - prev > gap,
    })
    chunks = rows.groupBy(*chunk_key).agg(
        F.min("receipt_date_time").alias("_first"), F.max("receipt_date_time").alias("_last"),
        F.count(F.when(F.col("_gap"), F.lit(1))).alias("_inner"))
    by_bucket = Window.partitionBy(*SHIFT_KEY).orderBy("_bucket")
    chunks = chunks.withColumn("_prev_last", F.lag("_last").over(by_bucket))
    chunks = chunks.withColumn("_opens", (F.col("_prev_last").isNull() | (
        F.col("_first") - F.col("_prev_last") > gap)).cast("int"))
    chunks = chunks.withColumn("_before", F.coalesce(F.sum(F.col("_opens") + F.col("_inner")).over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = _join_null_safe_keys(rows, chunks.select(*chunk_key, "_opens", "_before"), chunk_key)
    start = F.when(F.col("_pos") == 1, F.col("_opens") == 1).otherwise(F.coalesce(F.col("_gap"), F.lit(False)))
    joined = joined.withColumn("_start", start.cast("int"))
    joined = joined.withColumn("_s", F.col("_before") + F.sum("_start").over(
        in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy(*SHIFT_KEY, "_s").agg(
        F.min("receipt_date_time").alias("session_start"), F.max("receipt_date_time").alias("session_end"),
        F.count("*").alias("receipts")).drop("_s")


def _join_null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def operator_shift_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return operator_shift_sessions_df(*_tables(spark, folder, "header"))


def operator_directory_df(header: DataFrame) -> DataFrame:
    """Operators per tenant: their most used name, number of names and receipts."""
    heads = canonical_headers(header, ["mandant", "operator_id", "operator_name"]).where(F.col("operator_id").isNotNull())
    key = ["mandant", "operator_id"]
    per_name = heads.groupBy(*key, "operator_name").agg(F.count("*").alias("n"))
    usual = F.min_by(F.col("operator_name"),
                     F.when(F.col("operator_name").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("operator_name"))))
    return per_name.groupBy(*key).agg(
        usual.alias("operator_name"), F.count("operator_name").alias("names"),
        F.sum("n").cast("bigint").alias("receipts"))


def operator_directory(spark: SparkSession, folder: str) -> DataFrame:
    return operator_directory_df(*_tables(spark, folder, "header"))


# --- the same results in plain SQL ------------------------------------------------------
# The same reports in plain SQL (DuckDB dialect, tables as views under their
# names), used by the tests as an independent statement of each result.

def _canonical_headers_sql(columns: list[str]) -> str:
    """CTE ``h``: the lowest-header_id row per receipt, ties broken by ``columns`` (NULL first)."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ["md5", "xml_linenum", *columns])
    return f"""
h AS (SELECT * FROM receipt_header
      QUALIFY ROW_NUMBER() OVER (PARTITION BY md5, xml_linenum ORDER BY header_id, {order}) = 1)"""

_POSITION_ORDER_SQL = ", ".join(
    f"{c} ASC NULLS FIRST" for c in POSITION_COLUMNS if c not in ("md5", "xml_linenum", "lineitem_linenum"))
_CANONICAL_POSITIONS_SQL = f"""
pm AS (SELECT *, MIN(header_id) OVER (PARTITION BY md5, xml_linenum) AS _min FROM receipt_positions),
pd AS (SELECT DISTINCT * EXCLUDE (_min) FROM pm WHERE header_id = _min),
p1 AS (SELECT * FROM pd
       QUALIFY ROW_NUMBER() OVER (PARTITION BY md5, xml_linenum, lineitem_linenum ORDER BY {_POSITION_ORDER_SQL}) = 1)"""

DAILY_STORE_SALES_SQL = f"""
WITH {_canonical_headers_sql(["store_id", "receipt_date", "grand_total"])},
p AS (SELECT DISTINCT p.* FROM receipt_positions p
      JOIN h ON p.md5 = h.md5 AND p.xml_linenum = h.xml_linenum AND p.header_id = h.header_id),
pr AS (SELECT md5, xml_linenum,
              SUM(CASE WHEN lineitem_kind = 'Sale' THEN quantity END) AS units,
              COUNT(*) FILTER (WHERE lineitem_kind = 'Return') AS returns
       FROM p GROUP BY md5, xml_linenum)
SELECT h.store_id, h.receipt_date, COUNT(h.grand_total) AS receipts,
       CAST(SUM(h.grand_total) AS DECIMAL(31,2)) AS revenue, SUM(pr.units) AS units_sold,
       CAST(COALESCE(SUM(pr.returns), 0) AS BIGINT) AS returned_lines
FROM h LEFT JOIN pr ON h.md5 = pr.md5 AND h.xml_linenum = pr.xml_linenum
GROUP BY h.store_id, h.receipt_date
"""

TENDER_MIX_BY_STORE_MONTH_SQL = """
WITH m AS (SELECT *, MIN(header_id) OVER (PARTITION BY md5, xml_linenum) AS _min FROM receipt_tender),
t AS (SELECT DISTINCT * EXCLUDE (_min) FROM m WHERE header_id = _min)
SELECT mandant, store_id, CAST(date_trunc('month', receipt_date) AS DATE) AS month, tender_type,
       COUNT(*) AS payments, SUM(tender_amount) AS amount
FROM t GROUP BY mandant, store_id, month, tender_type
"""

TOP_ITEMS_PER_TENANT_SQL = f"""
WITH {_CANONICAL_POSITIONS_SQL},
u AS (SELECT mandant, item_id,
             SUM(CASE WHEN lineitem_kind = 'Return' THEN -quantity ELSE quantity END) AS net_units
      FROM p1 WHERE item_id IS NOT NULL GROUP BY mandant, item_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY mandant ORDER BY net_units DESC NULLS LAST, item_id) AS rk FROM u)
SELECT mandant, CAST(rk AS INTEGER) AS item_rank, item_id, net_units FROM r WHERE rk <= 10
"""

HOURLY_TRAFFIC_BY_STORE_SQL = f"""
WITH {_canonical_headers_sql(["store_id", "receipt_date_time"])}
SELECT store_id, CAST(isodow(receipt_date_time) AS INTEGER) AS weekday,
       CAST(hour(receipt_date_time) AS INTEGER) AS hour, COUNT(*) AS receipts
FROM h WHERE receipt_date_time IS NOT NULL
GROUP BY store_id, weekday, hour
"""

TILL_SEQUENCE_GAPS_SQL = f"""
WITH {_canonical_headers_sql(["store_id", "workstation_id", "receipt_date", "receipt_id"])}
SELECT store_id, workstation_id, receipt_date, MIN(receipt_id) AS first_number,
       MAX(receipt_id) AS last_number, COUNT(DISTINCT receipt_id) AS numbers,
       CAST(MAX(receipt_id) - MIN(receipt_id) + 1 - COUNT(DISTINCT receipt_id) AS BIGINT) AS missing
FROM h
WHERE store_id IS NOT NULL AND workstation_id IS NOT NULL AND receipt_date IS NOT NULL AND receipt_id IS NOT NULL
GROUP BY store_id, workstation_id, receipt_date
HAVING MAX(receipt_id) - MIN(receipt_id) + 1 - COUNT(DISTINCT receipt_id) > 0
"""

DUPLICATE_RECEIPTS_ACROSS_FILES_SQL = """
SELECT store_id, workstation_id, receipt_date, receipt_id, COUNT(DISTINCT md5) AS files,
       COUNT(DISTINCT md5 || ':' || CAST(xml_linenum AS VARCHAR)) AS copies
FROM receipt_header
WHERE store_id IS NOT NULL AND workstation_id IS NOT NULL AND receipt_date IS NOT NULL AND receipt_id IS NOT NULL
GROUP BY store_id, workstation_id, receipt_date, receipt_id
HAVING COUNT(DISTINCT md5) >= 2
"""

SALES_ROLLUP_TENANT_STORE_DAY_SQL = f"""
WITH {_canonical_headers_sql(["mandant", "store_id", "receipt_date", "grand_total"])}
SELECT CASE GROUPING(mandant, store_id, receipt_date) WHEN 0 THEN 'day' WHEN 1 THEN 'store'
            WHEN 3 THEN 'tenant' ELSE 'all' END AS level,
       mandant, store_id, receipt_date, COUNT(*) AS receipts,
       CAST(SUM(grand_total) AS DECIMAL(31,2)) AS revenue
FROM h WHERE grand_total IS NOT NULL
GROUP BY ROLLUP (mandant, store_id, receipt_date)
"""



ITEM_CATALOG_LATEST_SQL = f"""
WITH {_CANONICAL_POSITIONS_SQL}
SELECT item_id,
       arg_max_null(item_description, (receipt_date_time IS NOT NULL, receipt_date_time, header_id, lineitem_linenum))
         AS description,
       arg_max_null(item_type, (receipt_date_time IS NOT NULL, receipt_date_time, header_id, lineitem_linenum))
         AS item_type,
       arg_max_null(regular_sales_unit_price, (receipt_date_time IS NOT NULL, receipt_date_time, header_id,
                                          lineitem_linenum)) AS price,
       MIN(receipt_date) AS first_seen, MAX(receipt_date) AS last_seen, COUNT(*) AS lines
FROM p1 WHERE item_id IS NOT NULL GROUP BY item_id
"""

RETURNS_RATE_BY_ITEM_SQL = f"""
WITH {_CANONICAL_POSITIONS_SQL}
SELECT item_id, COUNT(*) FILTER (WHERE lineitem_kind = 'Sale') AS sold_lines,
       COUNT(*) FILTER (WHERE lineitem_kind = 'Return') AS returned_lines,
       CASE WHEN COUNT(*) FILTER (WHERE lineitem_kind IN ('Sale', 'Return')) > 0
            THEN COUNT(*) FILTER (WHERE lineitem_kind = 'Return')
                 / COUNT(*) FILTER (WHERE lineitem_kind IN ('Sale', 'Return')) END AS return_rate
FROM p1 WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) >= 20
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_canonical_headers_sql(["store_id", "grand_total"])},
p AS (SELECT DISTINCT p.* FROM receipt_positions p
      JOIN h ON p.md5 = h.md5 AND p.xml_linenum = h.xml_linenum AND p.header_id = h.header_id),
n AS (SELECT md5, xml_linenum, COUNT(*) AS lines FROM p GROUP BY md5, xml_linenum),
r AS (SELECT h.store_id, COALESCE(n.lines, 0) AS lines FROM h
      LEFT JOIN n ON h.md5 = n.md5 AND h.xml_linenum = n.xml_linenum WHERE h.grand_total IS NOT NULL)
SELECT store_id, CASE WHEN lines = 0 THEN '0' WHEN lines = 1 THEN '1' WHEN lines <= 4 THEN '2-4'
                      WHEN lines <= 9 THEN '5-9' WHEN lines <= 19 THEN '10-19' ELSE '20+' END AS bucket,
       COUNT(*) AS receipts, CAST(SUM(lines) AS BIGINT) AS total_lines
FROM r GROUP BY store_id, bucket
"""

STORE_ITEM_ROLLING_UNITS_SQL = f"""
WITH {_CANONICAL_POSITIONS_SQL},
d AS (SELECT store_id, item_id, receipt_date, SUM(quantity) AS units FROM p1
      WHERE lineitem_kind = 'Sale' AND item_id IS NOT NULL AND receipt_date IS NOT NULL
      GROUP BY store_id, item_id, receipt_date)
SELECT a.store_id, a.item_id, a.receipt_date, a.units, SUM(b.units) AS units_7d
FROM d a JOIN d b ON a.store_id IS NOT DISTINCT FROM b.store_id AND a.item_id = b.item_id
  AND b.receipt_date BETWEEN a.receipt_date - INTERVAL 6 DAY AND a.receipt_date
GROUP BY a.store_id, a.item_id, a.receipt_date, a.units
"""

OPERATOR_DIRECTORY_SQL = f"""
WITH {_canonical_headers_sql(["mandant", "operator_id", "operator_name"])},
o AS (SELECT mandant, operator_id, operator_name, COUNT(*) AS n FROM h WHERE operator_id IS NOT NULL
      GROUP BY mandant, operator_id, operator_name)
SELECT mandant, operator_id,
       (SELECT o2.operator_name FROM o o2
        WHERE o2.mandant IS NOT DISTINCT FROM o.mandant AND o2.operator_id = o.operator_id
          AND o2.operator_name IS NOT NULL
        ORDER BY o2.n DESC, o2.operator_name LIMIT 1) AS operator_name,
       COUNT(operator_name) AS names, CAST(SUM(n) AS BIGINT) AS receipts
FROM o GROUP BY mandant, operator_id
"""

TOTALS_RECONCILIATION_SQL = f"""
WITH {_canonical_headers_sql(["grand_total"])},
p AS (SELECT DISTINCT p.* FROM receipt_positions p
      JOIN h ON p.md5 = h.md5 AND p.xml_linenum = h.xml_linenum AND p.header_id = h.header_id),
t AS (SELECT DISTINCT t.* FROM receipt_tender t
      JOIN h ON t.md5 = h.md5 AND t.xml_linenum = h.xml_linenum AND t.header_id = h.header_id),
pl AS (SELECT md5, xml_linenum, COUNT(*) AS n,
              SUM(CASE WHEN lineitem_kind = 'Return' THEN -1 ELSE 1 END *
                  (ROUND(ROUND(CAST(regular_sales_unit_price AS DECIMAL(20,6)), 2)
                         * ROUND(CAST(quantity AS DECIMAL(20,6)), 3), 2)
                   - COALESCE(ROUND(CAST(discount_amount AS DECIMAL(20,6)), 2), 0))) AS line_total
       FROM p GROUP BY md5, xml_linenum),
tl AS (SELECT md5, xml_linenum, COUNT(*) AS n,
              SUM(ROUND(CAST(tender_amount AS DECIMAL(20,6)), 2)) AS tender_total
       FROM t GROUP BY md5, xml_linenum),
r AS (SELECT h.md5, h.xml_linenum, h.header_id, h.grand_total,
             CAST(COALESCE(pl.line_total, 0) AS DECIMAL(31,2)) AS line_total,
             CAST(COALESCE(tl.tender_total, 0) AS DECIMAL(31,2)) AS tender_total,
             COALESCE(pl.n, 0) + COALESCE(tl.n, 0) AS k
      FROM h LEFT JOIN pl ON h.md5 = pl.md5 AND h.xml_linenum = pl.xml_linenum
             LEFT JOIN tl ON h.md5 = tl.md5 AND h.xml_linenum = tl.xml_linenum),
s AS (SELECT *, CASE WHEN grand_total IS NULL THEN CASE WHEN k > 0 THEN 'no_total' END
                     WHEN grand_total <> line_total AND grand_total <> tender_total THEN 'both'
                     WHEN grand_total <> line_total THEN 'lines'
                     WHEN grand_total <> tender_total THEN 'tender' END AS status FROM r)
SELECT md5, xml_linenum, header_id, grand_total, line_total, tender_total, status FROM s WHERE status IS NOT NULL
"""

PRICE_CHANGE_HISTORY_SQL = f"""
WITH {_CANONICAL_POSITIONS_SQL},
s AS (SELECT item_id, receipt_date_time, header_id, lineitem_linenum, md5, xml_linenum,
             regular_sales_unit_price AS price
      FROM p1 WHERE lineitem_kind = 'Sale' AND item_id IS NOT NULL AND receipt_date_time IS NOT NULL
        AND regular_sales_unit_price IS NOT NULL),
f AS (SELECT *, CASE WHEN LAG(price) OVER w IS DISTINCT FROM price THEN 1 ELSE 0 END AS starts FROM s
      WINDOW w AS (PARTITION BY item_id ORDER BY receipt_date_time, header_id, lineitem_linenum, md5, xml_linenum)),
r AS (SELECT *, SUM(starts) OVER (PARTITION BY item_id ORDER BY receipt_date_time, header_id, lineitem_linenum,
                                  md5, xml_linenum ROWS UNBOUNDED PRECEDING) AS run FROM f),
g AS (SELECT item_id, run, MIN(receipt_date_time) AS valid_from, ANY_VALUE(price) AS price, COUNT(*) AS sales
      FROM r GROUP BY item_id, run)
SELECT item_id, valid_from, LEAD(valid_from) OVER (PARTITION BY item_id ORDER BY run) AS valid_to, price, sales
FROM g
"""

OPERATOR_SHIFT_SESSIONS_SQL = f"""
WITH {_canonical_headers_sql(["store_id", "workstation_id", "operator_id", "receipt_date_time"])},
r AS (SELECT store_id, workstation_id, operator_id, receipt_date_time, md5, xml_linenum
      FROM h WHERE receipt_date_time IS NOT NULL),
g AS (SELECT *, CASE WHEN LAG(receipt_date_time) OVER w IS NULL
                       OR receipt_date_time - LAG(receipt_date_time) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts
      FROM r WINDOW w AS (PARTITION BY store_id, workstation_id, operator_id
                          ORDER BY receipt_date_time, md5, xml_linenum)),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY store_id, workstation_id, operator_id
                                  ORDER BY receipt_date_time, md5, xml_linenum ROWS UNBOUNDED PRECEDING) AS session
      FROM g)
SELECT store_id, workstation_id, operator_id, MIN(receipt_date_time) AS session_start,
       MAX(receipt_date_time) AS session_end, COUNT(*) AS receipts
FROM s GROUP BY store_id, workstation_id, operator_id, session
"""
