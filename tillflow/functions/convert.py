"""Typing staging text: strict conversions that report why a value does not convert.

Staging holds every value as text. Loading converts it to the target types; a
value that does not convert is NULL in the typed view and yields a reason for
quarantine. Text is used as written: no trimming, so ``' 7'`` is not a number.
All checks are built-in column expressions (regular expressions and
``try_cast``), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end; ``$`` would also match before a final newline.
_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# staging column -> (typed column, kind, Spark type)
CONVERSIONS: dict[str, tuple[str, str, str]] = {
    "mandant": ("mandant", "int", "decimal(10,0)"),
    "retail_store_id": ("store_id", "int", "decimal(10,0)"),
    "workstation_id": ("workstation_id", "int", "decimal(5,0)"),
    "bon_id": ("receipt_id", "int", "decimal(10,0)"),
    "tx_linenum": ("xml_linenum", "int", "decimal(10,0)"),
    "receipt_date": ("receipt_date", "date", "date"),
    "receipt_date_time": ("receipt_date_time", "time", "timestamp_ntz"),
    "transaction_tax": ("transaction_tax", "amount", "decimal(31,2)"),
    "transaction_count": ("transaction_count", "amount", "decimal(31,2)"),
    "item_count": ("item_count", "amount", "decimal(31,2)"),
    "grand_total": ("grand_total", "amount", "decimal(31,2)"),
    "lineitem_linenum": ("lineitem_linenum", "int", "bigint"),
    "regular_sales_unit_price": ("regular_sales_unit_price", "double", "double"),
    "discount_amount": ("discount_amount", "double", "double"),
    "quantity": ("quantity", "double", "double"),
    "unit_list_price": ("unit_list_price", "double", "double"),
    "tender_amount": ("tender_amount", "double", "double"),
}

# Longest text, in characters, each target column holds.
TEXT_LIMITS: dict[str, int] = {
    "filename": 50, "md5": 32, "operator_id": 5, "satzart": 50, "operator_name": 500,
    "currency_code": 5, "version": 50, "lineitem_satzart": 200, "item_type": 200,
    "item_id": 2000, "item_description": 2000, "entry_method": 500,
}


def blank_to_null(col: Column) -> Column:
    """'' becomes NULL; every other value, spaces included, is unchanged."""
    return F.nullif(col, F.lit(""))


def convert(col: Column, kind: str, spark_type: str) -> tuple[Column, Column]:
    """(typed value, failure reason) for one text column; both NULL for NULL input."""
    if kind == "int":
        shape, bad_shape, bad_value = _INT, "not_a_number", "out_of_range"
    elif kind in ("amount", "double"):
        shape, bad_shape, bad_value = _DECIMAL, "not_a_number", "out_of_range"
    elif kind == "date":
        shape, bad_shape, bad_value = _DATE, "not_a_date", "not_a_date"
    elif kind == "time":
        shape, bad_shape, bad_value = _TIME, "not_a_time", "not_a_time"
    else:
        raise ValueError(f"unknown conversion {kind}")
    value = col.try_cast(spark_type)
    fits = value.isNotNull()
    if kind == "double":
        # Only numbers of more than 300 digits can be too large.
        fits = (F.octet_length(col) <= 300) | (fits & (F.abs(value) != F.lit(float("inf"))))
    shaped = col.rlike(shape)
    reason = (F.when(col.isNull(), F.lit(None).cast("string"))
              .when(~shaped, F.lit(bad_shape))
              .when(~fits, F.lit(bad_value)))
    # A value that doesn't fit is NULL already, but for a number that is too large.
    typed = F.when(shaped & fits if kind == "double" else shaped, value)
    return typed, reason


def length_reason(col: Column, limit: int) -> Column:
    return F.when(F.char_length(col) > limit, F.lit("too_long"))


def failure(column_name: str, reason: Column, value: Column) -> Column:
    """A (column_name, reason, value) struct, NULL when there is no failure."""
    return F.when(reason.isNotNull(), F.struct(
        F.lit(column_name).alias("column_name"), reason.alias("reason"), value.alias("value")))
