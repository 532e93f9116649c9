"""From staging to the three typed receipt tables: header, positions and tender.

Two profiles share these operators:

* ``compat`` keeps the original rules: one header per receipt number text,
  positions are rows with an item id, tender rows are rows with a payment type
  code, and every row keeps its own staging id.
* ``corrected`` keys headers by store, till, business day and receipt number,
  keeps payments without a type code, and gives every position and payment the
  id of its receipt's header row.

A row selected for a target that has a value its target column cannot hold
(see :mod:`tillflow.functions.convert`) is diverted to quarantine instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.convert import CONVERSIONS
from tillflow.operators.shred import line_fields
from tillflow.operators.staging import (HEADER_SOURCE, TARGET_SOURCES, failure_list, has_failure, normalize,
                                        typed_columns, with_typed)

HEADER_COLUMNS = [
    "header_id", "mandant", "filename", "md5", "store_id", "workstation_id", "receipt_id",
    "xml_linenum", "receipt_date", "operator_id", "satzart", "transaction_tax",
    "transaction_count", "item_count", "receipt_date_time", "operator_name", "currency_code",
    "version", "grand_total",
]
POSITION_COLUMNS = HEADER_COLUMNS + [
    "lineitem_kind", "lineitem_satzart", "lineitem_linenum", "item_type", "item_id",
    "item_description", "regular_sales_unit_price", "discount_amount", "quantity",
    "unit_list_price", "entry_method",
]
TENDER_COLUMNS = HEADER_COLUMNS + ["tender_type_code", "tender_type", "tender_amount"]
TARGET_COLUMNS = {"header": HEADER_COLUMNS, "positions": POSITION_COLUMNS, "tender": TENDER_COLUMNS}

HEADER_KEYS = {
    "compat": ["bon_id"],
    "corrected": ["retail_store_id", "workstation_id", "receipt_date", "bon_id"],
}


def _typed_target(rows: DataFrame, target: str, header_id_col: str) -> list:
    typed = typed_columns()
    exprs = []
    for name in TARGET_COLUMNS[target]:
        if name == "header_id":
            exprs.append(F.col(header_id_col).cast("decimal(19,0)").alias("header_id"))
        elif name == "lineitem_kind":
            exprs.append(F.col("lineitem_satzart").alias("lineitem_kind"))
        elif name in typed:
            exprs.append(typed[name].alias(name))
        else:
            exprs.append(F.col(name))
    return exprs


def first_row_per_key(rows: DataFrame, keys: list[str], order: str = "header_id") -> DataFrame:
    """Keep the row with the lowest ``order`` per key; NULL keys form one group.

    Written as ``row_number() = 1`` so Spark keeps only the first row per key in
    each partition before the shuffle: a hot key costs one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def receipt_header_ids(norm: DataFrame, keys: list[str]) -> DataFrame:
    """Key columns and the lowest staging id per key (the id of the key's header row)."""
    return norm.groupBy(*keys).agg(F.min("header_id").alias("_receipt_header_id"))


def attach_header_ids(rows: DataFrame, receipts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_receipt_header_id`` to ``rows`` by a NULL-safe join on the header key."""
    ids = receipts.select(
        *[F.col(k).alias(f"_hk_{k}") for k in keys], "_receipt_header_id")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_hk_{k}"))
        cond = c if cond is None else cond & c
    return rows.join(ids, cond, "inner").drop(*[f"_hk_{k}" for k in keys])


def feeds(target: str, profile: str) -> Column:
    """Whether a (normalized) line gives a row of ``target``, positions or tender."""
    if target == "positions":
        return F.col("item_id").isNotNull()
    if target != "tender":
        raise ValueError(f"unknown target {target}")
    typed = F.col("tender_type_code").isNotNull()
    if profile == "compat":
        return typed
    return typed | F.col("tender_type").isNotNull() | F.col("tender_amount").isNotNull()


def select_rows(norm: DataFrame, target: str, profile: str) -> DataFrame:
    """Staging rows (normalized) that feed ``target`` under ``profile``.

    Adds ``_target_header_id``: the header id the target row carries.
    """
    if target == "header":
        return first_row_per_key(norm, HEADER_KEYS[profile]).withColumn("_target_header_id", F.col("header_id"))
    rows = norm.where(feeds(target, profile))
    if profile == "compat":
        return rows.withColumn("_target_header_id", F.col("header_id"))
    keys = HEADER_KEYS["corrected"]
    return attach_header_ids(rows, receipt_header_ids(norm, keys), keys).withColumnRenamed(
        "_receipt_header_id", "_target_header_id")


def receipt_candidates(receipts: DataFrame, target: str, profile: str, headers: DataFrame,
                       reasons: bool = True) -> DataFrame:
    """The same rows as :func:`target_candidates`, made from whole receipts instead of their staging rows.

    ``receipts`` have ``first_id`` (the id of their first staging row), the staging
    texts of a receipt and its ``items``. The receipt's values are converted once
    for all its lines, and finding its header moves no lines. ``headers`` has, by ``first_id``,
    for ``compat`` the receipts that give a header; for ``corrected`` those that give none, since
    their header, ``_receipt_header_id``, is that of another receipt. Without ``reasons``
    the rows only say whether they ``failed``, which is quicker.
    """
    if target == "header":
        receipts = receipts.join(headers, "first_id", "left_semi" if profile == "compat" else "left_anti")
    elif profile == "corrected":
        receipts = receipts.join(headers, "first_id", "left")
    is_line = target != "header"
    checks, found = ("failures", failure_list) if reasons else ("failed", has_failure)
    own = F.coalesce("_receipt_header_id", "first_id") if is_line and profile == "corrected" else F.col("first_id")
    rows = with_typed(receipts.withColumn("_header_id", own), HEADER_SOURCE, "_typed_")
    rows = rows.select("first_id", "_header_id", *[_target_column(c) for c in HEADER_SOURCE],
                       found(HEADER_SOURCE, "_typed_").alias(checks), *(["items"] if is_line else []))
    staging_id = F.col("first_id")
    if is_line:
        sources = TARGET_SOURCES[target][len(HEADER_SOURCE):]
        lines = rows.select("*", F.explode("items").alias("item")).drop("items")
        lines = line_fields(lines, profile).where(feeds(target, profile))
        staging_id = F.col("first_id") + F.col("item")["index"] - 1
        rows = with_typed(lines, sources, "_typed_").select(
            "first_id", "_header_id", "item", *HEADER_COLUMNS[1:], *[_target_column(c) for c in sources],
            (F.concat(checks, found(sources, "_typed_")) if reasons else F.col(checks) | found(sources, "_typed_")).alias(checks))
        rows = rows.withColumn("lineitem_kind", F.col("lineitem_satzart")) if target == "positions" else rows
    header_id = staging_id if profile == "compat" else F.col("_header_id")
    return rows.select(header_id.cast("decimal(19,0)").alias("header_id"), *TARGET_COLUMNS[target][1:],
                       staging_id.alias("staging_id"), checks)


def _target_column(source: str) -> Column:
    """The target column that a staging column gives, where ``_typed_`` columns hold the converted values."""
    return F.col(f"_typed_{source}").alias(CONVERSIONS[source][0]) if source in CONVERSIONS else F.col(source)


def target_candidates(staging: DataFrame, target: str, profile: str) -> DataFrame:
    """Typed target rows with ``staging_id`` and their ``failures`` (empty when storable)."""
    norm = normalize(staging)
    rows = select_rows(norm, target, profile)
    rows = rows.withColumn("failures", failure_list(TARGET_SOURCES[target]))
    return rows.select(*_typed_target(rows, target, "_target_header_id"),
                       F.col("header_id").alias("staging_id"), "failures")


def load_rows(staging: DataFrame, target: str, profile: str, keep_staging_id: bool = False) -> DataFrame:
    """Storable typed rows of ``target`` (rows with a failure are left out)."""
    cands = target_candidates(staging, target, profile)
    good = cands.where(F.size("failures") == 0)
    cols = TARGET_COLUMNS[target] + (["staging_id"] if keep_staging_id else [])
    return good.select(*cols)
