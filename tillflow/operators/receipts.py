"""One copy of every receipt from typed tables that may hold repeated loads.

A receipt is identified by its file checksum and its line in the file
(``md5``, ``xml_linenum``). Repeated loads append the same receipt again, with
the same or new ids. Reports count each receipt once: through its header row
with the lowest ``header_id``, and through the position and payment rows that
carry that id, identical rows once.

All steps partition by (md5, xml_linenum), so the later de-duplication and
joins on the same keys reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECEIPT_KEY = ["md5", "xml_linenum"]


def canonical_headers(header: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One header row per receipt: the one with the lowest header_id.

    With ``columns`` only the receipt key, header_id and those columns are kept,
    so the scan reads just them. Ties on header_id are broken by the kept
    columns. ``row_number() = 1`` lets Spark keep the first row per receipt in
    each map task before the shuffle, so a receipt loaded many times costs one
    row per task.
    """
    if columns is not None:
        keep = [*RECEIPT_KEY, "header_id", *[c for c in columns if c not in (*RECEIPT_KEY, "header_id")]]
        header = header.select(*keep)
    w = Window.partitionBy(*RECEIPT_KEY).orderBy(F.col("header_id"), *[F.col(c) for c in header.columns if c != "header_id"])
    return header.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _rows_of_lowest_id(rows: DataFrame) -> DataFrame:
    lowest = rows.groupBy(*RECEIPT_KEY).agg(F.min("header_id").alias("_min"))
    return rows.join(lowest, RECEIPT_KEY).where(F.col("header_id") == F.col("_min")).drop("_min")


def lowest_id_rows(rows: DataFrame) -> DataFrame:
    """Rows carrying the lowest header_id among the rows of their receipt, identical rows once.

    The lowest id is a grouped minimum (combined map-side) joined back, so a
    receipt repeated many times is not gathered into one task; AQE splits a
    skewed join partition.
    """
    return _rows_of_lowest_id(rows).distinct()


def canonical_positions(positions: DataFrame) -> DataFrame:
    """One position per (md5, xml_linenum, lineitem_linenum), from the receipt's lowest header_id.

    Where differing rows share that key, the first by the other columns in
    table order (ascending, NULL first) is kept, so the choice is repeatable.
    That is the minimum of a struct of those columns, one aggregation that
    Spark combines map-side and that also collapses identical rows.
    """
    key = [*RECEIPT_KEY, "lineitem_linenum"]
    others = [c for c in positions.columns if c not in key]
    picked = _rows_of_lowest_id(positions).groupBy(*key).agg(F.min(F.struct(*others)).alias("_p"))
    return picked.select(*key, *[F.col("_p")[c].alias(c) for c in others]).select(*positions.columns)


def rows_of_headers(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows (positions or payments) that carry their canonical header's id, identical rows once."""
    ids = headers.select(*RECEIPT_KEY, F.col("header_id").alias("_hid"))
    kept = rows.join(ids, RECEIPT_KEY).where(F.col("header_id") == F.col("_hid")).drop("_hid")
    return kept.distinct()
