"""Shred split receipt records into text fields: the POSLog mapping as Spark expressions.

The mapping is data: each field names a path relative to the receipt
(``Transaction``) or to a line item (``LineItem``). Every path takes its first
match in document order, values are the untrimmed element text, and an empty
value is NULL. The parse reads the named texts; the rules that choose among them
are column expressions, so shredding adds no shuffle to the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.xml_split import Field, split_documents

# Namespace URIs of the point-of-sale vocabulary, and the prefixes used in mapping paths.
NRF_NS = "http://www.nrf-arts.org/IXRetail/namespace/"
ACS_NS = "http://www.ncr.com/rsd/acs/tlog/markup/poslog/2.1"
PREFIXES = {NRF_NS: "x", ACS_NS: "acs"}

RECORD_STEP = "x:Transaction"
ITEM_PATH = "x:RetailTransaction/x:LineItem"

# Receipt-level text fields: staging column -> path from the receipt.
TRANSACTION_TEXT = {
    "retail_store_id": "x:RetailStoreID",
    "workstation_id": "x:WorkstationID",
    "bon_id": "x:SequenceNumber",
    "receipt_date": "x:BusinessDayDate",
    "operator_id": "x:OperatorID",
    "currency_code": "x:CurrencyCode",
    "receipt_date_time": "x:RetailTransaction/x:ReceiptDateTime",
}
# Receipt-level attributes: column -> (element path, attribute) of the first such element.
TRANSACTION_ATTRS = {
    "operator_name": ("x:OperatorID", "OperatorName"),
    "version": ("x:RetailTransaction", "Version"),
}
# Totals told apart by their TotalType attribute.
TOTAL_PATH = "x:RetailTransaction/x:Total"
TOTAL_TYPES = {"grand_total": "TransactionGrandAmount", "transaction_tax": "TransactionTaxAmount"}
# Counts kept only when the receipt has line items (the original rule).
COUNT_PATHS = {
    "transaction_count": "x:RetailTransaction/x:TransactionCount",
    "item_count": "x:RetailTransaction/acs:ItemCount",
}
# Item fields read under the Sale (or, corrected, Return) child of a line item.
ITEM_TEXT = {
    "item_id": "ItemID",
    "item_description": "Description",
    "regular_sales_unit_price": "RegularSalesUnitPrice",
    "discount_amount": "DiscountAmount",
    "quantity": "Quantity",
    "unit_list_price": "RegularSalesUnitPrice",
}

# What the parse reads from a receipt, and from each of its line items.
RECEIPT_FIELDS = (
    {name: Field(path) for name, path in {**TRANSACTION_TEXT, **COUNT_PATHS}.items()}
    | {name: Field(path, attribute) for name, (path, attribute) in TRANSACTION_ATTRS.items()}
    | {name: Field(TOTAL_PATH, where=("TotalType", kind)) for name, kind in TOTAL_TYPES.items()})
ITEM_FIELDS = {
    "entry_method": Field("", "EntryMethod"),
    "tender_type_code": Field("x:Tender", "TypeCode"),
    "tender_type": Field("x:Tender", "TenderType"),
    "tender_amount": Field("x:Tender/x:Amount"),
} | {f"has_{kind}": Field(f"x:{kind}[1]", children=True) for kind in ("Sale", "Return", "Tender")} | {
    f"{kind}_type": Field(f"x:{kind}[1]", "ItemType") for kind in ("Sale", "Return")} | {
    # Of several sales in one line item, the original rules take each text from the first that has it.
    f"{name}_{step}": Field(f"{path}/x:{step}") for step in dict.fromkeys(ITEM_TEXT.values())
    for name, path in (("Sale", "x:Sale[1]"), ("later", "x:Sale[>1]"), ("Return", "x:Return[1]"))}

STAGING_TEXT_COLUMNS = [
    "mandant", "filename", "md5", "retail_store_id", "workstation_id", "bon_id", "tx_linenum",
    "receipt_date", "operator_id", "satzart", "transaction_tax", "transaction_count",
    "item_count", "receipt_date_time", "operator_name", "currency_code", "version",
    "grand_total", "lineitem_satzart", "lineitem_linenum", "item_type", "item_id",
    "item_description", "regular_sales_unit_price", "discount_amount", "quantity",
    "unit_list_price", "entry_method", "tender_type_code", "tender_type", "tender_amount",
]
TRANSACTION_COLUMNS = STAGING_TEXT_COLUMNS[:18]
LINE_COLUMNS = STAGING_TEXT_COLUMNS[18:]

PROFILES = ("compat", "corrected")


def _check_profile(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, got {profile!r}")


def text(value: Column) -> Column:
    """A text that was read; NULL when it is missing or empty."""
    return F.when(value != "", value)


def file_name(path_col: Column | str) -> Column:
    """Last segment of a path."""
    col = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.substring_index(col, "/", -1)


def tenant_of(store: Column) -> Column:
    """First three characters of the store id (all of a shorter one); NULL stays NULL."""
    return F.substring(store, 1, 3)


def split_receipt_files(docs: DataFrame, elements: bool = False) -> DataFrame:
    """Parse receipt files once: one file row per document and one row per receipt.

    ``docs`` needs ``path`` and ``content``; every other column is carried along.
    ``md5`` (lower-case hex of the raw bytes) is added on the JVM side before parsing.
    With ``elements`` each receipt also lists all elements inside it.
    """
    with_md5 = docs.withColumn("md5", F.md5(F.col("content")))
    return split_documents(with_md5, record_step=RECORD_STEP, item_path=ITEM_PATH, prefixes=PREFIXES,
                           record_fields=RECEIPT_FIELDS, item_fields=ITEM_FIELDS, elements=elements)


def file_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("tx_index").isNull()).drop(
        "rows_before", "tx_index", "tx_linenum", "fields", "items", "elements")


def receipt_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("tx_index").isNotNull()).drop(
        "status", "encoding", "detail", "transactions", "item_total", "empty_records", "item_rows")


def transaction_fields(receipts: DataFrame, profile: str = "compat") -> DataFrame:
    """The eighteen receipt-level text fields, plus path, tx_index, tx_linenum and items."""
    _check_profile(profile)
    cols = {
        "filename": file_name("path"),
        "md5": F.col("md5"),
        "satzart": F.lit("Transaction"),
    }
    for name in RECEIPT_FIELDS:
        value = text(F.col("fields")[name])
        cols[name] = F.when(F.size("items") > 0, value) if profile == "compat" and name in COUNT_PATHS else value
    cols["mandant"] = tenant_of(cols["retail_store_id"])
    return receipts.select("path", "tx_index", "tx_linenum", "items", "rows_before",
                           *[cols[c].alias(c) for c in TRANSACTION_COLUMNS if c != "tx_linenum"]).select(
        "path", "tx_index", "tx_linenum", "items", "rows_before", *TRANSACTION_COLUMNS)


def line_fields(lines: DataFrame, profile: str = "compat", item_col: str = "item") -> DataFrame:
    """Add the thirteen line-item text columns to rows holding a line-item struct.

    A NULL item (a receipt without line items) gives NULL in all thirteen columns.
    """
    _check_profile(profile)
    item = F.col(item_col)
    sale, ret, tender = (item[f"has_{kind}"].isNotNull() for kind in ("Sale", "Return", "Tender"))
    entry = text(item["entry_method"])
    cols: dict[str, Column] = {}
    if profile == "compat":
        cols["lineitem_satzart"] = F.when(item.isNotNull(),
                                          F.when(entry.isNotNull(), F.lit("Sale")).otherwise(F.lit("None")))
        cols["item_type"] = text(F.when(item["has_Sale"] == "1", item["Sale_type"]).otherwise(item["Return_type"]))
        for name, step in ITEM_TEXT.items():
            cols[name] = text(F.coalesce(item[f"Sale_{step}"], item[f"later_{step}"]))
    else:
        cols["lineitem_satzart"] = F.when(item.isNotNull(),
                                          F.when(sale, F.lit("Sale"))
                                          .when(ret, F.lit("Return"))
                                          .when(tender, F.lit("Tender"))
                                          .otherwise(F.lit("None")))
        cols["item_type"] = text(F.when(sale, item["Sale_type"]).otherwise(item["Return_type"]))
        for name, step in ITEM_TEXT.items():
            cols[name] = text(F.when(sale, item[f"Sale_{step}"]).otherwise(item[f"Return_{step}"]))
    cols["lineitem_linenum"] = item["line"].cast("string")
    cols["entry_method"] = entry
    for name in ("tender_type_code", "tender_type", "tender_amount"):
        cols[name] = text(item[name])
    return lines.withColumns(cols)


def staging_text(receipts: DataFrame, profile: str = "compat") -> DataFrame:
    """One text row per line item, or one per receipt without items, in staging layout.

    Carries ``path``, ``tx_index``, ``lineitem_index`` (NULL for a receipt without
    items) and ``file_row`` (1, 2, ... within the file in document order) so that
    ids can follow file and document order.
    """
    tx = transaction_fields(receipts, profile)
    exploded = tx.select("*", F.explode_outer("items").alias("item")).drop("items")
    lines = line_fields(exploded, profile)
    return lines.select(
        "path", "tx_index", F.col("item")["index"].alias("lineitem_index"),
        (F.col("rows_before") + F.coalesce(F.col("item")["index"], F.lit(1))).alias("file_row"),
        *[(F.col(c).cast("string") if c == "tx_linenum" else F.col(c)).alias(c) for c in STAGING_TEXT_COLUMNS],
    )
