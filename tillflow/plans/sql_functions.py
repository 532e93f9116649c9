"""Receipt shredding as a SQL table function.

``shred_receipts(file_name, content)`` takes one file's name and bytes and
returns its staging rows (the 31 text columns, original rules, no id), so SQL
users can shred files with a lateral join::

    SELECT f.path, s.*
    FROM poslog_files f, LATERAL shred_receipts(substring_index(f.path, '/', -1), f.content) s

It is a Python table function: the file is parsed once with the same splitter
as the bulk load (:func:`tillflow.operators.xml_split.scan_document`) and the
field rules of :mod:`tillflow.operators.shred` are applied per receipt. The
bulk jobs keep using the column-expression form; this one serves ad hoc SQL.
"""

from __future__ import annotations

import hashlib
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udtf

from tillflow.operators import shred
from tillflow.operators.xml_split import scan_document
from tillflow.plans.shredding import spread_files
from tillflow.sources.files import files_table

FUNCTION_NAME = "shred_receipts"
RETURN_TYPE = ", ".join(f"{c} string" for c in shred.STAGING_TEXT_COLUMNS)

# Mapping constants, bound here so the function ships with its rules.
_PREFIXES = dict(shred.PREFIXES)
_RECORD_STEP = shred.RECORD_STEP
_ITEM_PATH = shred.ITEM_PATH
_TX_TEXT = dict(shred.TRANSACTION_TEXT)
_TX_ATTRS = dict(shred.TRANSACTION_ATTRS)
_TOTAL_PATH = shred.TOTAL_PATH
_TOTAL_TYPES = dict(shred.TOTAL_TYPES)
_COUNT_PATHS = dict(shred.COUNT_PATHS)
_ITEM_TEXT = dict(shred.ITEM_TEXT)
_COLUMNS = list(shred.STAGING_TEXT_COLUMNS)


def _first(nodes, path, where=None):
    for n in nodes:
        if n["path"] == path and (where is None or where(n)):
            return n
    return None


def _attr(node, name):
    if node is None:
        return None
    value = node["attrs"].get(name)
    return value if value != "" else None


def _text(node):
    return None if node is None else node["text"]


def staging_tuples(name: str, content: bytes):
    """Staging text rows of one file (original rules), as tuples in column order."""
    status, _enc, _detail, records = scan_document(content, _RECORD_STEP, _ITEM_PATH, _PREFIXES)
    if status != "ok":
        return
    md5 = hashlib.md5(content).hexdigest()
    for rec in records:
        nodes = rec["nodes"]
        row = {"filename": name, "md5": md5, "satzart": "Transaction", "tx_linenum": str(rec["tx_linenum"])}
        for col, path in _TX_TEXT.items():
            row[col] = _text(_first(nodes, path))
        for col, (path, att) in _TX_ATTRS.items():
            row[col] = _attr(_first(nodes, path), att)
        for col, kind in _TOTAL_TYPES.items():
            row[col] = _text(_first(nodes, _TOTAL_PATH, lambda n, k=kind: n["attrs"].get("TotalType") == k))
        for col, path in _COUNT_PATHS.items():
            row[col] = _text(_first(nodes, path)) if rec["items"] else None
        store = row["retail_store_id"]
        row["mandant"] = store[:3] if store is not None else None
        items = rec["items"] or [None]
        for item in items:
            line = dict(row)
            if item is not None:
                inodes = item["nodes"]
                sale, ret, tender = (_first(inodes, "x:Sale"), _first(inodes, "x:Return"),
                                     _first(inodes, "x:Tender"))
                entry = _attr(item, "EntryMethod")
                line["lineitem_satzart"] = "Sale" if entry is not None else "None"
                line["item_type"] = (_attr(sale, "ItemType") if sale is not None and sale["nchild"] > 0
                                     else _attr(ret, "ItemType"))
                for col, step in _ITEM_TEXT.items():
                    line[col] = _text(_first(inodes, f"x:Sale/x:{step}"))
                line["lineitem_linenum"] = str(item["line"])
                line["entry_method"] = entry
                line["tender_type_code"] = _attr(tender, "TypeCode")
                line["tender_type"] = _attr(tender, "TenderType")
                line["tender_amount"] = _text(_first(inodes, "x:Tender/x:Amount"))
            yield tuple(line.get(c) for c in _COLUMNS)


class ShredReceipts:
    """Table function: (file_name, content) -> staging text rows of the file."""

    def eval(self, file_name: str, content: bytes):
        if content is None:
            return
        yield from staging_tuples(file_name, bytes(content))


def register(spark: SparkSession, name: str = FUNCTION_NAME) -> str:
    """Register ``shred_receipts`` for SQL on this session; returns the name."""
    from pyspark import cloudpickle

    from tillflow.operators import xml_split

    # This module and the splitter need only the standard library and pyarrow,
    # so they are shipped by value and the package need not be installed on workers.
    cloudpickle.register_pickle_by_value(xml_split)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.udtf.register(name, udtf(ShredReceipts, returnType=RETURN_TYPE))
    return name


def shred_receipts_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The table function applied laterally to every file of the folder's ``poslog_files``."""
    fn = register(spark)
    spread_files(files_table(spark, folder)).createOrReplaceTempView("tillflow_poslog_files")
    return spark.sql(f"""
        SELECT f.path, s.*
        FROM tillflow_poslog_files f,
             LATERAL {fn}(substring_index(f.path, '/', -1), f.content) s
    """)
