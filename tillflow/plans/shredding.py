"""Jobs that read receipt files and report or shred their contents.

Each job has a DataFrame form (taking the files or their parse) and a form taking
``(spark, folder)`` that reads the ``poslog_files`` table of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.convert import convert
from tillflow.operators import shred
from tillflow.operators.ids import file_offsets, number_rows
from tillflow.operators.shred import NRF_NS, STAGING_TEXT_COLUMNS, TRANSACTION_COLUMNS
from tillflow.session import new_schema_dir, new_work_dir, prepare, remove_dir
from tillflow.sources.files import file_md5 as _file_md5
from tillflow.sources.files import files_table

# Namespaces in which element names are read by the record-type rules.
LABEL_NAMESPACES = (NRF_NS, "http://www.wincor-nixdorf.com")


def spread_files(files: DataFrame) -> DataFrame:
    """Files spread over at least the cluster's parallelism, hashed by path.

    Parsing is CPU-bound per file. A table of files stored in a few large row
    groups reads as a few partitions, which would parse everything in a few
    tasks; such input is repartitioned. Input that already has enough
    partitions (a folder read with ``binaryFile``) is left as it is, so its bytes
    are not shuffled.
    """
    slots = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= slots:
        return files
    return files.repartition(slots, "path")


def parse_files(files: DataFrame, elements: bool = True, keep: tuple[str, ...] = ("modified",)) -> DataFrame:
    """One parse of every file: file rows and receipt rows (see :mod:`tillflow.operators.xml_split`).

    Without ``elements`` only the mapped texts are read, which is all that loads need.
    ``keep`` names further columns of ``files`` that the rows carry.
    """
    prepare(files.sparkSession)
    return shred.split_receipt_files(spread_files(files.select("path", *keep, "content")), elements)


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_files(files_table(spark, folder), elements=False)


# --- per-file reports ---------------------------------------------------------------

def file_validation_df(parsed: DataFrame) -> DataFrame:
    """Per file: status ('ok', 'empty', 'doctype', 'not_well_formed'), encoding, receipts."""
    return shred.file_rows(parsed).select(
        "path", "status",
        F.when(F.col("status") != "empty", F.col("encoding")).alias("encoding"),
        F.when(F.col("status") == "ok", F.col("transactions")).cast("bigint").alias("transactions"))


def file_validation(spark: SparkSession, folder: str) -> DataFrame:
    return file_validation_df(_parsed(spark, folder))


def transaction_line_counts_df(parsed: DataFrame) -> DataFrame:
    """Per readable file: receipts, line items, receipts without items, staging rows."""
    return shred.file_rows(parsed).where(F.col("status") == "ok").select(
        "path",
        F.col("transactions").cast("bigint"),
        F.col("item_total").cast("bigint").alias("line_items"),
        F.col("empty_records").cast("bigint").alias("empty_receipts"),
        F.col("item_rows").cast("bigint").alias("staging_rows"))


def transaction_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_line_counts_df(_parsed(spark, folder))


def file_md5(spark: SparkSession, folder: str) -> DataFrame:
    """MD5 of every file (lower-case hex), with its name."""
    return _file_md5(files_table(spark, folder))


# The same checksums in plain SQL (DuckDB dialect, the file table as a view).
FILE_MD5_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, md5(content) AS md5 FROM poslog_files
"""


# --- receipts and their fields --------------------------------------------------------

def xml_records_df(parsed: DataFrame) -> DataFrame:
    """One row per receipt: its place in the file, its line and its number of line items."""
    return shred.receipt_rows(parsed).select(
        "path", "tx_index", "tx_linenum", F.size("items").cast("bigint").alias("line_items"))


def xml_records(spark: SparkSession, folder: str) -> DataFrame:
    return xml_records_df(_parsed(spark, folder))


def transaction_fields_df(parsed: DataFrame, profile: str = "compat") -> DataFrame:
    tx = shred.transaction_fields(shred.receipt_rows(parsed), profile)
    return tx.select("path", "tx_index", "tx_linenum", *[c for c in TRANSACTION_COLUMNS if c != "tx_linenum"])


def transaction_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The eighteen receipt-level fields of every receipt, as text."""
    return transaction_fields_df(_parsed(spark, folder))


def _line_rows(parsed: DataFrame) -> DataFrame:
    rec = shred.receipt_rows(parsed)
    return rec.select("path", "tx_index", "tx_linenum", F.explode("items").alias("item"))


def sale_fields_df(parsed: DataFrame, profile: str = "compat") -> DataFrame:
    lines = shred.line_fields(_line_rows(parsed), profile)
    return lines.select(
        "path", "tx_index", F.col("item")["index"].alias("lineitem_index"), "tx_linenum",
        F.col("item")["line"].alias("lineitem_linenum"), "lineitem_satzart", "item_type", "item_id",
        "item_description", "regular_sales_unit_price", "discount_amount", "quantity",
        "unit_list_price", "entry_method")


def sale_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Label, line and item fields of every line item, with the original sale-only rules."""
    return sale_fields_df(_parsed(spark, folder))


def tender_fields_df(parsed: DataFrame) -> DataFrame:
    lines = _line_rows(parsed).where(F.col("item")["has_Tender"].isNotNull())
    lines = shred.line_fields(lines, "compat")
    return lines.select(
        "path", "tx_index", F.col("item")["index"].alias("lineitem_index"), "tx_linenum",
        F.col("item")["line"].alias("lineitem_linenum"), "tender_type_code", "tender_type", "tender_amount")


def tender_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Payment type code, payment type and amount of every payment line."""
    return tender_fields_df(_parsed(spark, folder))


def _label(ns, tag, attrs) -> F.Column:
    bare = F.when(ns.isin(*LABEL_NAMESPACES), tag)
    entry = F.nullif(attrs["EntryMethod"], F.lit(""))
    return (F.when(bare == "Transaction", F.lit("Transaction"))
            .when((bare == "LineItem") & entry.isNotNull(), F.lit("Sale"))
            .when(bare == "RetailPriceModifier", F.lit("RetailPriceModifierInSale"))
            .when(bare == "Tender", F.lit("Tender"))
            .when(bare == "BSCMTransaction", F.lit("BSCMTransaction"))
            .otherwise(F.lit("None")))


def record_type_df(parsed: DataFrame) -> DataFrame:
    """Every element of every receipt with its record-type label."""
    out = shred.receipt_rows(parsed).select("path", F.explode("elements").alias("e"))
    return out.select("path", F.col("e.idx").alias("element_index"), F.col("e.tag").alias("tag"),
                      _label(F.col("e.ns"), F.col("e.tag"), F.col("e.attrs")).alias("label"))


def record_type(spark: SparkSession, folder: str) -> DataFrame:
    return record_type_df(parse_files(files_table(spark, folder)))


def late_receipts_report_df(parsed: DataFrame) -> DataFrame:
    """Per store text, receipts whose business day is more than a day before the file's change."""
    tx = shred.transaction_fields(shred.receipt_rows(parsed))
    day, _ = convert(F.col("receipt_date"), "date", "date")
    rec = shred.receipt_rows(parsed).select("path", "tx_index", "modified")
    joined = tx.select("path", "tx_index", "retail_store_id", day.alias("day")).join(rec, ["path", "tx_index"])
    late = joined.where(F.col("day").isNotNull()).withColumn(
        "days_late", F.datediff(F.to_date("modified"), F.col("day")))
    return late.where(F.col("days_late") > 1).groupBy("retail_store_id").agg(
        F.count("*").alias("late_receipts"), F.max("days_late").cast("int").alias("max_days_late"))


def late_receipts_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_receipts_report_df(_parsed(spark, folder))


# --- staging ------------------------------------------------------------------------

def numbered_receipts(parsed: DataFrame, profile: str = "compat", start: int = 0, work: str | None = None) -> DataFrame:
    """Every receipt's staging texts and ``items``, with ``first_id``, the id of its first staging row.

    ``parsed`` should be materialized (read from a written table): it is used
    once for the per-file counts and once for the rows. With ``work`` the ids at
    which files begin are kept there, for receipts that are read more than once.
    """
    files = shred.file_rows(parsed).where(F.col("status") == "ok").select("path", "item_rows")
    offsets, n_files = file_offsets(files, key="path", order=[shred.file_name("path"), "path"],
                                    count="item_rows", start=start)
    if work is not None:
        offsets = materialize(offsets, f"{work}/file_offsets")
    receipts = shred.transaction_fields(shred.receipt_rows(parsed), profile).withColumn("_place", F.col("rows_before") + 1)
    texts = [F.col(c).cast("string").alias(c) if c == "tx_linenum" else F.col(c) for c in TRANSACTION_COLUMNS]
    return number_rows(receipts, offsets, key="path", local="_place", id_col="first_id", n_files=n_files).select(
        "first_id", *texts, "items")


def receipt_lines(receipts: DataFrame, profile: str = "compat") -> DataFrame:
    """The staging rows of numbered receipts: one for each line item, or one for a receipt without any."""
    lines = shred.line_fields(receipts.select("*", F.explode_outer("items").alias("item")).drop("items"), profile)
    place = F.coalesce(F.col("item")["index"], F.lit(1))
    return lines.select((F.col("first_id") + place - 1).alias("header_id"), *STAGING_TEXT_COLUMNS)


def staging_rows(parsed: DataFrame, profile: str = "compat", start: int = 0) -> DataFrame:
    """Staging rows with ``header_id`` = start + 1, 2, ... by file name, path and document order."""
    return receipt_lines(numbered_receipts(parsed, profile, start), profile)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back (cuts lineage, survives executor loss)."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_staging(files: DataFrame, staging_path: str, profile: str = "compat",
                  work_dir: str | None = None, start: int = 0) -> DataFrame:
    """Shred ``files`` into the staging table at ``staging_path`` (overwritten)."""
    spark = files.sparkSession
    work = work_dir or new_work_dir(spark, "staging")
    parsed = materialize(parse_files(files, elements=False), f"{work}/parsed")
    staging_rows(parsed, profile, start).write.mode("overwrite").parquet(staging_path)
    if work_dir is None:
        remove_dir(spark, work)
    return spark.read.parquet(staging_path)


def staging_load(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """Shred every receipt file into a fresh staging table (original rules)."""
    target = target_dir or new_schema_dir(spark, "staging_load")
    return write_staging(files_table(spark, folder), f"{target}/xml_staging", "compat")


def staging_load_corrected(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """Shred receipt files into staging keeping returns, line labels and counts."""
    target = target_dir or new_schema_dir(spark, "staging_load_corrected")
    return write_staging(files_table(spark, folder), f"{target}/xml_staging", "corrected")
