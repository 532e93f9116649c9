"""Write stored receipts back to receipt files, one per till and business day.

Every value stands where the corrected load looks for it, so the files load to
the receipts, lines and payments they were written from. Each row of the export
is one line of a file. Spark sorts the lines by file and place, and each task
writes its files line by line, so no file is held in memory and a repeated task
writes the same files again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.markup import attribute, element, plain_number, text_element
from tillflow.operators import shred
from tillflow.operators.receipts import RECEIPT_KEY
from tillflow.operators.staging import typed_columns
from tillflow.plans.shredding import materialize, parse_files
from tillflow.session import new_schema_dir, new_work_dir, remove_dir
from tillflow.sources.files import drop_folder
from tillflow.sources.tables import read_table

FILE_KEY = ["store_id", "workstation_id", "receipt_date"]
# Where a line stands in its file: file start, receipts, file end; within a receipt: opening, items, payments, closing.
ORDER = ["section", *RECEIPT_KEY, "part", "lineitem_linenum", "value"]


def single_receipts(header: DataFrame, positions: DataFrame, tender: DataFrame,
                    work: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each receipt once, with the lines and payments of its lowest header id, which also carry its till and day.

    What lines and payments repeat of their receipt is left out: the header row has it.
    Where header rows of that id differ, each column takes its greatest value. Of
    differing lines with one line number, the lowest by the other columns counts.
    With ``work`` the three tables are kept there, and the receipts are picked only once.
    """
    def kept(rows: DataFrame, name: str) -> DataFrame:
        return rows if work is None else materialize(rows, f"{work}/{name}")

    lowest = header.groupBy(*RECEIPT_KEY).agg(F.min("header_id").alias("header_id"))
    key = [*RECEIPT_KEY, "header_id"]
    heads = kept(header.join(lowest, key).groupBy(*key).agg(
        *[F.max(c).alias(c) for c in header.columns if c not in key]), "header")
    place = heads.select(*key, *FILE_KEY)
    line = ["lineitem_kind", "item_type", "item_id", "item_description", "regular_sales_unit_price", "discount_amount",
            "quantity", "entry_method"]
    lines = positions.select(*key, "lineitem_linenum", *line).join(place, key).groupBy(
        *key, *FILE_KEY, "lineitem_linenum").agg(F.min(F.struct(*line)).alias("line")).select("*", "line.*").drop("line")
    payments = tender.distinct().select(*key, "tender_type_code", "tender_type", "tender_amount")
    return heads, kept(lines, "positions"), kept(payments.join(place, key), "tender")


def file_lines(heads: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Every line of every file (``value``), with its file and its place there."""
    def placed(rows: DataFrame, section: int, part: int, value, key: bool = True, number: bool = False) -> DataFrame:
        return rows.select(
            *FILE_KEY, F.lit(section).alias("section"), *[F.col(k) if key else F.lit(None).alias(k) for k in RECEIPT_KEY],
            F.lit(part).alias("part"), (F.col("lineitem_linenum") if number else F.lit(None).cast("bigint")).alias("lineitem_linenum"),
            value.alias("value"))

    operator = F.when(F.col("operator_id").isNotNull() | F.col("operator_name").isNotNull(), F.concat(
        F.lit("<OperatorID"), F.coalesce(attribute("OperatorName", F.col("operator_name")), F.lit("")),
        F.regexp_replace(F.coalesce(text_element("OperatorID", F.col("operator_id")), F.lit("<OperatorID></OperatorID>")),
                         "^<OperatorID", "")))
    opening = F.concat_ws(
        "", F.lit("<Transaction>"), text_element("RetailStoreID", F.col("store_id")),
        text_element("WorkstationID", F.col("workstation_id")), text_element("SequenceNumber", F.col("receipt_id")),
        text_element("BusinessDayDate", F.col("receipt_date")), operator, text_element("CurrencyCode", F.col("currency_code")),
        F.lit("<RetailTransaction"), attribute("Version", F.col("version")), F.lit(">"),
        text_element("ReceiptDateTime", F.date_format("receipt_date_time", "yyyy-MM-dd'T'HH:mm:ss")),
        text_element("TransactionCount", F.col("transaction_count")), text_element("acs:ItemCount", F.col("item_count")),
        *[F.when(F.col(column).isNotNull(), element("Total", F.col(column).cast("string"),
                                                    attributes=(attribute("TotalType", F.lit(kind)),)))
          for column, kind in shred.TOTAL_TYPES.items()])
    fields = [text_element(name, plain_number(F.col(column)) if column in (
        "regular_sales_unit_price", "discount_amount", "quantity") else F.col(column))
        for column, name in shred.ITEM_TEXT.items() if column != "unit_list_price"]
    item_type = (attribute("ItemType", F.col("item_type")),)
    sold = F.when(F.col("lineitem_kind") == "Return", element("Return", *fields, attributes=item_type)).otherwise(
        element("Sale", *fields, attributes=item_type))
    paid = element("Tender", text_element("Amount", plain_number(F.col("tender_amount"))), attributes=(
        attribute("TypeCode", F.col("tender_type_code")), attribute("TenderType", F.col("tender_type"))))
    files = heads.select(*FILE_KEY).distinct()
    root = f'<?xml version="1.0" encoding="UTF-8"?><POSLog xmlns="{shred.NRF_NS}" xmlns:acs="{shred.ACS_NS}">'
    return reduce(DataFrame.unionByName, [
        placed(files, 0, 0, F.lit(root), key=False),
        placed(heads, 1, 0, opening),
        placed(lines, 1, 1, element("LineItem", sold, attributes=(attribute("EntryMethod", F.col("entry_method")),)), number=True),
        placed(payments, 1, 2, element("LineItem", paid)),
        placed(heads, 1, 3, F.lit("</RetailTransaction></Transaction>")),
        placed(files, 2, 0, F.lit("</POSLog>"), key=False)])


def write_lines(lines: DataFrame, location: str) -> int:
    """Write text lines (file, value), sorted by file within each partition, below ``location``; returns the files written."""
    place = lines.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    store = place.getFileSystem(lines.sparkSession.sparkContext._jsc.hadoopConfiguration())
    folder = store.makeQualified(place).toString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        name, out, written = None, None, 0
        for batch in batches:
            for file, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if file != name:
                    if out is not None:
                        out.close()
                    name, out, written = file, target.open_output_stream(f"{root}/{file}"), written + 1
                out.write(value.encode() + b"\n")
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"files": [written]})

    return lines.select("file", "value").mapInArrow(write, "files bigint").agg(F.sum("files").alias("n")).first()["n"] or 0


def export_receipts(header: DataFrame, positions: DataFrame, tender: DataFrame, location: str) -> int:
    """Write the receipts to files ``<store>_<till>_<day>.xml`` in the folder ``location``; returns the number of files.

    Missing parts of a name are ``none``. Files of an earlier export there are replaced if they have the same name.
    """
    spark = header.sparkSession
    work = new_work_dir(spark, "export")
    name = F.concat_ws("_", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in FILE_KEY])
    lines = file_lines(*single_receipts(header, positions, tender, work)).withColumn("file", F.concat(name, F.lit(".xml")))
    n_files = write_lines(lines.repartition("file").sortWithinPartitions("file", *ORDER), location)
    remove_dir(spark, work)
    return n_files


def exported_files(files: DataFrame) -> DataFrame:
    """What each receipt file (path, modified, content) holds: its till and day, receipts, lines, payments and revenue."""
    receipts = shred.transaction_fields(shred.receipt_rows(parse_files(files, elements=False)), "corrected")

    def having(*kinds: str):
        return F.size(F.filter("items", lambda i: F.coalesce(*[i[f"has_{kind}"] for kind in kinds]).isNotNull()))

    typed = typed_columns()
    return receipts.select("path", *[typed[c].alias(c) for c in (*FILE_KEY, "grand_total")],
                           having("Sale", "Return").alias("positions"), having("Tender").alias("tenders")).groupBy(
        "path", *FILE_KEY).agg(F.count("*").alias("receipts"), F.sum("positions").alias("positions"),
                               F.sum("tenders").alias("tenders"), F.sum("grand_total").cast("decimal(31,2)").alias("revenue"))


def receipt_file_export(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Export all stored receipts, then read the files and sum up each."""
    location = location or f"{new_schema_dir(spark, 'export')}/receipts"
    export_receipts(*[read_table(spark, folder, f"receipt_{t}") for t in ("header", "positions", "tender")], location)
    return exported_files(drop_folder(spark, location)).drop("path")
