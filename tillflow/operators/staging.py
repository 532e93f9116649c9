"""Operators on the staging table (one text row per line item, or per receipt).

* :func:`normalize` - treat '' as NULL in every text column.
* :func:`typed_view` - convert every value to its target type, NULL where it fails.
* :func:`with_failures` - the list of (column, reason, value) failures of each row.
* :func:`quarantine_rows` - one row per failing (header_id, column).
* :func:`tenant` - tenant code from the store id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.convert import CONVERSIONS, TEXT_LIMITS, blank_to_null, convert, failure, length_reason
from tillflow.operators.shred import STAGING_TEXT_COLUMNS, tenant_of

STAGING_COLUMNS = ["header_id", *STAGING_TEXT_COLUMNS]
FAILURES = "array<struct<column_name:string,reason:string,value:string>>"

# Staging columns read by each target table.
HEADER_SOURCE = STAGING_TEXT_COLUMNS[:18]
POSITION_SOURCE = HEADER_SOURCE + [
    "lineitem_satzart", "lineitem_linenum", "item_type", "item_id", "item_description",
    "regular_sales_unit_price", "discount_amount", "quantity", "unit_list_price", "entry_method",
]
TENDER_SOURCE = HEADER_SOURCE + ["tender_type_code", "tender_type", "tender_amount"]
TARGET_SOURCES = {"header": HEADER_SOURCE, "positions": POSITION_SOURCE, "tender": TENDER_SOURCE}


def normalize(staging: DataFrame) -> DataFrame:
    """Every text column with '' replaced by NULL; other values untouched."""
    return staging.select(*[
        blank_to_null(F.col(c)).alias(c) if c in STAGING_TEXT_COLUMNS else F.col(c)
        for c in staging.columns
    ])


def tenant(staging: DataFrame) -> DataFrame:
    store = blank_to_null(F.col("retail_store_id"))
    return staging.select("header_id", "retail_store_id", tenant_of(store).alias("tenant"))


def typed_columns(prefix: str = "") -> dict[str, F.Column]:
    """Typed target column -> expression over (normalized) staging columns."""
    out = {}
    for src, (dst, kind, spark_type) in CONVERSIONS.items():
        value, _ = convert(F.col(prefix + src), kind, spark_type)
        out[dst] = value
    return out


def typed_view(staging: DataFrame) -> DataFrame:
    """header_id and every convertible column in its target type (NULL where it fails)."""
    norm = normalize(staging)
    return norm.select("header_id", *[v.alias(k) for k, v in typed_columns().items()])


def failure_list(columns: list[str], typed: str | None = None) -> F.Column:
    """Array of failure structs over the given staging columns (normalized input).

    The structs are made only for rows with a failure. ``typed`` is the prefix of
    columns that already hold the converted values, which saves converting again.
    """
    checks = []
    for c in columns:
        if c in CONVERSIONS:
            checks.append(failure(c, convert(F.col(c), *CONVERSIONS[c][1:])[1], F.col(c)))
        if c in TEXT_LIMITS:
            checks.append(failure(c, length_reason(F.col(c), TEXT_LIMITS[c]), F.col(c)))
    return F.when(has_failure(columns, typed), F.filter(F.array(*checks), lambda x: x.isNotNull())).otherwise(F.array().cast(FAILURES))


def has_failure(columns: list[str], typed: str | None = None) -> F.Column:
    """Whether any of the staging columns (normalized input) has a value that can't be stored; ``typed`` as in :func:`failure_list`."""
    failed = F.lit(False)
    for c in columns:
        if c in CONVERSIONS:
            value = convert(F.col(c), *CONVERSIONS[c][1:])[0] if typed is None else F.col(typed + c)
            failed = failed | F.col(c).isNotNull() & value.isNull()
        if c in TEXT_LIMITS:
            failed = failed | length_reason(F.col(c), TEXT_LIMITS[c]).isNotNull()
    return failed


def with_typed(rows: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """Add the converted value of each of the (normalized) staging columns that has a type, named ``prefix`` and column."""
    return rows.withColumns({prefix + c: convert(F.col(c), *CONVERSIONS[c][1:])[0] for c in columns if c in CONVERSIONS})


def with_failures(norm: DataFrame, columns: list[str] | None = None, name: str = "failures") -> DataFrame:
    return norm.withColumn(name, failure_list(columns or STAGING_TEXT_COLUMNS))


def quarantine_rows(staging: DataFrame) -> DataFrame:
    """One row per failing (header_id, column_name) with reason and offending value."""
    norm = with_failures(normalize(staging))
    return norm.select("header_id", F.explode("failures").alias("f")).select(
        "header_id", F.col("f.column_name"), F.col("f.reason"), F.col("f.value"))
