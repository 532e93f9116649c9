"""Jobs over a filled staging table: typing, quarantine, and loading the receipt tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.convert import CONVERSIONS, TEXT_LIMITS
from tillflow.operators import staging as stg
from tillflow.operators import targets
from tillflow.session import new_schema_dir, new_work_dir, remove_dir
from tillflow.sources.tables import read_table

STAGING_TABLE = "receipt_staging"


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAGING_TABLE)


def staging_typed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every staging row's values in their target types; NULL where a value does not convert."""
    return stg.typed_view(_staging(spark, folder))


def empty_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Staging with '' and NULL unified as NULL."""
    return stg.normalize(_staging(spark, folder))


def tenant_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Tenant code (first three characters of the store id) of every staging row."""
    return stg.tenant(_staging(spark, folder))


def staging_quarantine_df(staging: DataFrame) -> DataFrame:
    return stg.quarantine_rows(staging)


def staging_quarantine(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """Every staging value that cannot be stored in its column, with the reason; written as a table."""
    out = f"{target_dir or new_schema_dir(spark, 'staging_quarantine')}/quarantine_values"
    staging_quarantine_df(_staging(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _append_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def _target_job(spark, folder, target, profile, target_dir, keep_staging_id=False) -> DataFrame:
    rows = targets.load_rows(_staging(spark, folder), target, profile, keep_staging_id)
    base = target_dir or new_schema_dir(spark, f"{target}_load_{profile}")
    return _append_and_read(rows, f"{base}/transaction_{target}")


def header_load_compat(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """One typed header per receipt number text (the original rule), appended."""
    return _target_job(spark, folder, "header", "compat", target_dir)


def header_load_corrected(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """One typed header per (store, till, business day, receipt number), appended."""
    return _target_job(spark, folder, "header", "corrected", target_dir)


def positions_load_compat(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """Typed sold-item rows: staging rows with an item id, appended."""
    return _target_job(spark, folder, "positions", "compat", target_dir)


def tender_load_compat(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """Typed payment rows: staging rows with a payment type code, appended."""
    return _target_job(spark, folder, "tender", "compat", target_dir)


def tender_load_corrected(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """Typed payment rows including those without a type code, with the receipt's header id."""
    return _target_job(spark, folder, "tender", "corrected", target_dir, keep_staging_id=True)


def publish(staging: DataFrame, target_dir: str, profile: str = "compat",
            quarantine_grain: str = "staging_row", load_id: str | None = None) -> dict[str, int]:
    """Append header, positions and tender from ``staging``; divert bad rows to quarantine.

    ``quarantine_grain`` is ``staging_row`` (one quarantine row per staging row that
    fails for any target it feeds) or ``target_row`` (one per failing target row).
    With ``load_id`` every written row is tagged and that load's earlier rows are
    replaced, so a rerun of a stopped load does not duplicate anything.
    Returns the rows written per table.
    """
    spark = staging.sparkSession
    work = new_work_dir(spark, "publish")
    counts, bad = write_targets(staging, target_dir, profile, work, load_id=load_id,
                                keep_staging_id=profile == "corrected")
    if quarantine_grain == "staging_row":
        bad = bad.groupBy("staging_id").agg(
            F.sort_array(F.collect_set("target")).alias("targets"),
            F.flatten(F.collect_list("failures")).alias("failures"))
    counts["quarantine"] = write_target(bad, f"{target_dir}/quarantine_rows", load_id)
    remove_dir(spark, work)
    return counts


TARGETS = ("header", "positions", "tender")


def write_targets(staging: DataFrame, target_dir: str, profile: str, work: str, *,
                  load_id: str | None = None, keep_staging_id: bool = False,
                  stop_after: str | None = None,
                  candidates: Callable[[str, bool], DataFrame] | None = None) -> tuple[dict[str, int], DataFrame | None]:
    """Append the storable rows of header, positions and tender; return counts and rejected rows.

    Rows are checked while they are written; only if some cannot be stored, the
    rejected rows are looked up again. Header rows picked from ``staging``, one per
    receipt, are kept in ``work``. The rejected rows are
    (target, staging_id, failures) and stay readable until ``work`` is removed.
    ``stop_after`` ends after that target's write (returning no rejected rows), as
    a failure there would. ``candidates`` gives each target's rows where they don't
    come from ``staging`` (see :func:`tillflow.operators.targets.receipt_candidates`),
    with their ``failures`` or, for the write, only whether they ``failed``.
    """
    spark = staging.sparkSession
    counts: dict[str, int] = {}
    rejected = []
    for target in TARGETS:
        cands = candidates(target, False) if candidates else targets.target_candidates(staging, target, profile)
        if target == "header" and not candidates:
            cands.write.mode("overwrite").parquet(f"{work}/candidates_header")
            cands = spark.read.parquet(f"{work}/candidates_header")
        has_failures = F.size("failures") > 0
        failed = F.col("failed") if candidates else has_failures
        checked = Observation()
        good = cands.observe(checked, F.count_if(failed).alias("failed")).where(~failed).select(
            *targets.TARGET_COLUMNS[target], *(["staging_id"] if keep_staging_id else []))
        counts[target] = write_target(good, f"{target_dir}/transaction_{target}", load_id)
        if checked.get["failed"]:
            rejected.append((candidates(target, True) if candidates else cands).where(has_failures).select(
                F.lit(target).alias("target"), "staging_id", "failures"))
        if stop_after == target:
            return counts, None
    none = spark.createDataFrame([], f"target string, staging_id bigint, failures {stg.FAILURES}")
    return counts, reduce(DataFrame.unionByName, rejected) if rejected else none


def write_target(df: DataFrame, path: str, load_id: str | None = None, overwrite: bool = False) -> int:
    """Append ``df`` to the table at ``path`` (or replace it) and return the rows written.

    With ``load_id`` the table is partitioned by ``load_id`` and only that
    partition is overwritten (dynamic partition overwrite), making the write
    idempotent per load.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if load_id is None:
        observed.write.mode("overwrite" if overwrite else "append").parquet(path)
    else:
        (observed.withColumn("load_id", F.lit(load_id)).write
         .option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("load_id").parquet(path))
    return int(obs.get["rows"])


def rows_written_frame(spark: SparkSession, counts: dict[str, int], name_col: str = "table_name",
                       count_col: str = "rows_written") -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], f"{name_col} string, {count_col} bigint")


def staging_publish(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """Publish the staging table into header, positions and tender; report rows per table."""
    base = target_dir or new_schema_dir(spark, "staging_publish")
    counts = publish(_staging(spark, folder), base, "compat", "staging_row")
    return rows_written_frame(spark, counts)


def receipt_number_collisions_df(staging: DataFrame) -> DataFrame:
    """Receipt numbers shared by several distinct receipts, which number-only dedup merges."""
    norm = stg.normalize(staging)
    key = ["retail_store_id", "workstation_id", "receipt_date", "bon_id"]
    receipts = norm.groupBy(*key).agg(F.min("header_id").alias("first_id"))
    per_number = receipts.groupBy("bon_id").agg(
        F.count("*").alias("receipts"), F.min("first_id").alias("kept_header_id"))
    return per_number.where(F.col("receipts") >= 2).select(
        "bon_id", "receipts", (F.col("receipts") - 1).alias("lost_receipts"), "kept_header_id")


def receipt_number_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return receipt_number_collisions_df(_staging(spark, folder))



# --- the same results in plain SQL ------------------------------------------------------
# Plain SQL (DuckDB dialect, tables as views under their names) for the tests.

EMPTY_TO_NULL_SQL = "SELECT header_id, " + ", ".join(
    f"NULLIF({c}, '') AS {c}" for c in stg.STAGING_COLUMNS if c != "header_id") + " FROM receipt_staging"

# Accepted text shapes per conversion kind, stated again for the SQL (rather than
# taken from the conversion module) so the statements check those rules independently.
_SQL_SHAPES = {
    "int": r"^[+-]?[0-9]+$",
    "amount": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$",
    "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "time": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def _cast_sql(value: str, kind: str, spark_type: str) -> str:
    """The cast of a well-shaped value (NULL where it does not fit), as DuckDB SQL text."""
    if kind == "time":
        return f"try_strptime({value}, '%Y-%m-%dT%H:%M:%S')"
    if kind == "double":
        return f"CASE WHEN isfinite(TRY_CAST({value} AS DOUBLE)) THEN TRY_CAST({value} AS DOUBLE) END"
    return f"TRY_CAST({value} AS {spark_type.upper()})"


def _typed_sql(column: str, kind: str, spark_type: str) -> str:
    """One staging column converted as in the typed view, as DuckDB SQL text."""
    value = f"NULLIF({column}, '')"
    return f"CASE WHEN regexp_matches({value}, '{_SQL_SHAPES[kind]}') THEN {_cast_sql(value, kind, spark_type)} END"


# Reasons for a value of the wrong shape and for one that does not fit its type.
_SQL_REASONS = {"int": ("not_a_number", "out_of_range"), "amount": ("not_a_number", "out_of_range"),
                "double": ("not_a_number", "out_of_range"), "date": ("not_a_date", "not_a_date"),
                "time": ("not_a_time", "not_a_time")}


def _conversion_fails_sql(column: str) -> str:
    """True where a staging column's non-NULL value does not convert, as DuckDB SQL text."""
    value = f"NULLIF({column}, '')"
    _, kind, spark_type = CONVERSIONS[column]
    shaped = f"regexp_matches({value}, '{_SQL_SHAPES[kind]}')"
    return f"({value} IS NOT NULL AND (NOT {shaped} OR {_cast_sql(value, kind, spark_type)} IS NULL))"


def _failures_sql(column: str) -> list[str]:
    """SELECTs of the failures of one staging column: header_id, column_name, reason, value."""
    value = f"NULLIF({column}, '')"
    out = []
    if column in CONVERSIONS:
        kind = CONVERSIONS[column][1]
        bad_shape, bad_value = _SQL_REASONS[kind]
        out.append(f"SELECT header_id, '{column}' AS column_name, "
                   f"CASE WHEN NOT regexp_matches({value}, '{_SQL_SHAPES[kind]}') THEN '{bad_shape}' "
                   f"ELSE '{bad_value}' END AS reason, {value} AS value "
                   f"FROM receipt_staging WHERE {_conversion_fails_sql(column)}")
    if column in TEXT_LIMITS:
        out.append(f"SELECT header_id, '{column}' AS column_name, 'too_long' AS reason, {value} AS value "
                   f"FROM receipt_staging WHERE length({value}) > {TEXT_LIMITS[column]}")
    return out


def _row_fails_sql(columns: list[str]) -> str:
    """True where any of ``columns`` has a value its target column cannot hold."""
    checks = []
    for c in columns:
        if c in CONVERSIONS:
            checks.append(_conversion_fails_sql(c))
        if c in TEXT_LIMITS:
            checks.append(f"COALESCE(length(NULLIF({c}, '')) > {TEXT_LIMITS[c]}, false)")
    return " OR ".join(checks)


def _target_load_sql(target: str, selected: str, header_id: str, keep_staging_id: bool = False) -> str:
    """A target load as DuckDB SQL: typed columns of the ``selected`` staging rows without failures.

    ``selected`` is a query over ``receipt_staging`` adding the column ``_hid``
    (the header id the row carries); ``header_id`` names its staging id.
    """
    typed_from = {dst: (src, kind, spark_type) for src, (dst, kind, spark_type) in CONVERSIONS.items()}
    cols = []
    for name in targets.TARGET_COLUMNS[target]:
        if name == "header_id":
            cols.append("CAST(_hid AS DECIMAL(19,0)) AS header_id")
        elif name == "lineitem_kind":
            cols.append("NULLIF(lineitem_satzart, '') AS lineitem_kind")
        elif name in typed_from:
            cols.append(f"{_typed_sql(*typed_from[name])} AS {name}")
        else:
            cols.append(f"NULLIF({name}, '') AS {name}")
    if keep_staging_id:
        cols.append(f"{header_id} AS staging_id")
    return (f"SELECT {', '.join(cols)} FROM ({selected}) s "
            f"WHERE NOT ({_row_fails_sql(stg.TARGET_SOURCES[target])})")


def _rejected_ids_sql(target: str, selected: str) -> str:
    """Staging ids of the ``selected`` rows that the target cannot store, as DuckDB SQL."""
    return f"SELECT header_id FROM ({selected}) s WHERE {_row_fails_sql(stg.TARGET_SOURCES[target])}"


def _first_per_key_sql(keys: list[str]) -> str:
    parts = ", ".join(f"NULLIF({k}, '')" for k in keys)
    return (f"SELECT *, header_id AS _hid FROM receipt_staging "
            f"QUALIFY ROW_NUMBER() OVER (PARTITION BY {parts} ORDER BY header_id) = 1")


_RECEIPT_KEY_SQL = ", ".join(f"NULLIF({k}, '')" for k in targets.HEADER_KEYS["corrected"])

HEADER_LOAD_COMPAT_SQL = _target_load_sql("header", _first_per_key_sql(targets.HEADER_KEYS["compat"]), "header_id")
HEADER_LOAD_CORRECTED_SQL = _target_load_sql(
    "header", _first_per_key_sql(targets.HEADER_KEYS["corrected"]), "header_id")
POSITIONS_LOAD_COMPAT_SQL = _target_load_sql(
    "positions", "SELECT *, header_id AS _hid FROM receipt_staging WHERE NULLIF(item_id, '') IS NOT NULL",
    "header_id")
TENDER_LOAD_COMPAT_SQL = _target_load_sql(
    "tender", "SELECT *, header_id AS _hid FROM receipt_staging WHERE NULLIF(tender_type_code, '') IS NOT NULL",
    "header_id")
_COMPAT_SELECTIONS = {
    "header": _first_per_key_sql(targets.HEADER_KEYS["compat"]),
    "positions": "SELECT *, header_id AS _hid FROM receipt_staging WHERE NULLIF(item_id, '') IS NOT NULL",
    "tender": "SELECT *, header_id AS _hid FROM receipt_staging WHERE NULLIF(tender_type_code, '') IS NOT NULL",
}

# Rows written per table by a compat publish; a staging row rejected by any target is one quarantine row.
STAGING_PUBLISH_SQL = f"""
SELECT 'header' AS table_name, COUNT(*) AS rows_written FROM ({HEADER_LOAD_COMPAT_SQL})
UNION ALL SELECT 'positions', COUNT(*) FROM ({POSITIONS_LOAD_COMPAT_SQL})
UNION ALL SELECT 'tender', COUNT(*) FROM ({TENDER_LOAD_COMPAT_SQL})
UNION ALL SELECT 'quarantine', COUNT(DISTINCT header_id) FROM (
  {" UNION ALL ".join(_rejected_ids_sql(t, q) for t, q in _COMPAT_SELECTIONS.items())})
"""

TENDER_LOAD_CORRECTED_SQL = _target_load_sql(
    "tender",
    f"SELECT * FROM (SELECT *, MIN(header_id) OVER (PARTITION BY {_RECEIPT_KEY_SQL}) AS _hid FROM receipt_staging) "
    "WHERE COALESCE(NULLIF(tender_type_code, ''), NULLIF(tender_type, ''), NULLIF(tender_amount, '')) IS NOT NULL",
    "header_id", keep_staging_id=True)


STAGING_QUARANTINE_SQL = "\nUNION ALL\n".join(
    q for c in stg.STAGING_COLUMNS if c != "header_id" for q in _failures_sql(c))


STAGING_TYPED_FIELDS_SQL = "SELECT header_id, " + ", ".join(
    f"{_typed_sql(src, kind, spark_type)} AS {dst}" for src, (dst, kind, spark_type) in CONVERSIONS.items()
) + " FROM receipt_staging"

TENANT_PREFIX_SQL = """
SELECT header_id, retail_store_id,
       CASE WHEN retail_store_id IS NULL OR retail_store_id = '' THEN NULL
            ELSE substr(retail_store_id, 1, 3) END AS tenant
FROM receipt_staging
"""

RECEIPT_NUMBER_COLLISIONS_SQL = """
WITH s AS (SELECT header_id, NULLIF(retail_store_id, '') AS r, NULLIF(workstation_id, '') AS w,
                  NULLIF(receipt_date, '') AS d, NULLIF(bon_id, '') AS b
           FROM receipt_staging),
rc AS (SELECT r, w, d, b, MIN(header_id) AS first_id FROM s GROUP BY r, w, d, b)
SELECT b AS bon_id, COUNT(*) AS receipts, COUNT(*) - 1 AS lost_receipts, MIN(first_id) AS kept_header_id
FROM rc GROUP BY b HAVING COUNT(*) >= 2
"""
