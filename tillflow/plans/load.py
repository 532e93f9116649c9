"""The receipt load: files -> manifest -> staging -> header, positions and tender.

One run of :func:`run_load`:

1. writes the manifest (one row per file, ``loaded`` NULL), overwriting it;
2. parses every file once into a work table under ``spark.checkpoint.dir``;
3. diverts unreadable files (empty, DOCTYPE, not well formed) to ``quarantine_files``;
4. overwrites staging with one text row per line item (or per receipt);
5. appends the three typed targets, diverting rows that cannot be stored to
   ``quarantine_rows`` (one row per failing target row);
6. stamps every manifest row ``loaded = T`` only after the targets are written.

With a ``load_id`` the targets are partitioned by it and each target write
replaces that load's partition, so rerunning a load that stopped part way
leaves exactly the rows of one clean run.

Loads with a ``load_id`` also share one header per receipt: ``receipt_keys``
keeps the header id of every receipt loaded so far, by business day. Lines of a
receipt that an earlier load has seen point at its header, and a load reads only
the days between its own first and last.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import shred, targets
from tillflow.operators.ids import sequential_ids
from tillflow.operators.receipts import RECEIPT_KEY, canonical_headers
from tillflow.operators.staging import normalize, typed_columns, with_failures
from tillflow.plans.publish import TARGETS, rows_written_frame, write_target, write_targets
from tillflow.plans.shredding import materialize, numbered_receipts, parse_files, receipt_lines
from tillflow.session import new_schema_dir, new_work_dir, path_exists, remove_dir
from tillflow.sources.files import files_table
from tillflow.sources.tables import read_table



@dataclass
class LoadResult:
    counts: dict[str, int] = field(default_factory=dict)
    schema_dir: str = ""
    work_dir: str = ""


def manifest_rows(files: DataFrame, loaded=None) -> DataFrame:
    """One manifest row per file: id by file name then path, name, size, time, loaded."""
    meta = files.select("path", "size", "modified").withColumn("file_name", shred.file_name("path"))
    stamp = F.lit(None).cast("timestamp_ntz") if loaded is None else F.lit(loaded).cast("timestamp_ntz")
    with_ids = sequential_ids(meta, key="path", order=["file_name", "path"])
    return with_ids.select("id", "file_name", F.col("size").alias("file_size"),
                           F.col("modified").alias("last_changed"), stamp.alias("loaded"), "path")


def quarantine_file_rows(parsed: DataFrame) -> DataFrame:
    """Files that give no rows, with the reason."""
    return shred.file_rows(parsed).where(F.col("status") != "ok").select(
        "path", shred.file_name("path").alias("file_name"), F.col("status").alias("reason"), "detail")


def last_header_id(spark: SparkSession, schema_dir: str, load_id: str | None = None) -> int:
    """Largest header id in the targets, 0 before the first load; rows of ``load_id`` don't count.

    Lines count too: their header may be in quarantine and its id still in use.
    """
    last = 0
    for name in ("transaction_header", "transaction_positions", "transaction_tender"):
        path = f"{schema_dir}/{name}"
        if path_exists(spark, path):
            rows = spark.read.parquet(path)
            if load_id is not None and "load_id" in rows.columns:
                rows = rows.where(F.col("load_id") != load_id)
            last = max(last, int(rows.agg(F.max("header_id").alias("m")).first()["m"] or 0))
    return last


KEY_SCHEMA = ("retail_store_id string, workstation_id string, receipt_date string, bon_id string, "
              "_receipt_header_id bigint, business_day date, load_id string")


def receipt_ids(receipts: DataFrame, keys_path: str, load_id: str | None) -> DataFrame:
    """Every receipt key with its header id, the receipts that have it (``copies``) and whether an earlier load gave it (``known``).

    Keys that ``load_id`` itself wrote before it was stopped don't count as known.
    """
    spark = receipts.sparkSession
    keys = targets.HEADER_KEYS["corrected"]
    own = receipts.groupBy(*keys).agg(F.min("first_id").alias("_receipt_header_id"), F.count("*").alias("copies"))
    own = own.withColumn("business_day", typed_columns()["receipt_date"])
    if load_id is None or not path_exists(spark, keys_path):
        return own.withColumn("known", F.lit(False))
    days = own.agg(F.min("business_day").alias("first"), F.max("business_day").alias("last")).first()
    day = F.col("business_day")
    earlier = spark.read.schema(KEY_SCHEMA).parquet(keys_path).where(
        (F.col("load_id") != load_id) & (day.isNull() | day.between(F.lit(days["first"]), F.lit(days["last"]))))
    earlier = earlier.select(*[F.col(k).alias(f"_e_{k}") for k in keys], F.col("_receipt_header_id").alias("_earlier"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_e_{k}"))
    return own.join(earlier, same, "left").select(
        *keys, F.coalesce("_earlier", "_receipt_header_id").alias("_receipt_header_id"), "copies", "business_day",
        F.col("_earlier").isNotNull().alias("known"))


def headers_elsewhere(receipts: DataFrame, ids: DataFrame) -> DataFrame:
    """Receipts (``first_id``) whose header is that of another receipt, with its id. Most receipts come once, so these are few."""
    keys = targets.HEADER_KEYS["corrected"]
    shared = ids.where(F.col("known") | (F.col("copies") > 1))
    return targets.attach_header_ids(receipts.select("first_id", *keys), shared, keys).where(
        F.col("first_id") != F.col("_receipt_header_id")).select("first_id", "_receipt_header_id")


def receipt_headers(receipts: DataFrame, profile: str, keys_path: str, load_id: str | None,
                    work: str) -> tuple[DataFrame, DataFrame | None]:
    """Which receipts give headers, as :func:`tillflow.operators.targets.receipt_candidates` takes it, and the ids of all keys."""
    if profile == "corrected":
        ids = materialize(receipt_ids(receipts, keys_path, load_id), f"{work}/receipt_ids")
        return materialize(headers_elsewhere(receipts, ids), f"{work}/headers"), ids
    first = receipts.groupBy(*targets.HEADER_KEYS[profile]).agg(F.min("first_id").alias("first_id"))
    return materialize(first.select("first_id"), f"{work}/headers"), None


def _write_receipt_keys(receipts: DataFrame, keys_path: str, load_id: str) -> None:
    """Keep the keys that this load met first, in place of what the same load wrote before."""
    (receipts.where(~F.col("known")).drop("known", "copies").withColumn("load_id", F.lit(load_id)).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("business_day", "load_id").parquet(keys_path))


def run_load(files: DataFrame, schema_dir: str, *, profile: str = "compat",
             load_time: dt.datetime | None = None, load_id: str | None = None,
             stop_after: str | None = None, keep_work: bool = False,
             parsed: DataFrame | None = None, start: int | None = None) -> LoadResult:
    """Load ``files`` (path, modified, size, content) into the tables under ``schema_dir``.

    ``stop_after`` (a target name) ends the run after that target's write, before
    the manifest is stamped, as a failure there would. ``parsed`` is an already
    materialized parse of ``files`` (see :func:`tillflow.plans.shredding.parse_files`).
    Staging ids start after ``start``, by default the highest header id of earlier
    loads. With a ``load_id`` the manifest keeps one partition per load as the
    targets do.
    """
    spark = files.sparkSession
    if start is None:
        start = last_header_id(spark, schema_dir, load_id)
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    work = new_work_dir(spark, "load")
    res = LoadResult(schema_dir=schema_dir, work_dir=work)
    manifest_path = f"{schema_dir}/xml_source"
    res.counts["manifest"] = _write_manifest(manifest_rows(files), manifest_path, work, "manifest", load_id)

    if parsed is None:
        parsed = materialize(parse_files(files, elements=False), f"{work}/parsed")
    res.counts["quarantine_files"] = write_target(quarantine_file_rows(parsed), f"{schema_dir}/quarantine_files",
                                                  load_id)
    staging_path = f"{schema_dir}/xml_staging"
    receipts = numbered_receipts(parsed, profile, start, work)
    receipt_lines(receipts, profile).write.mode("overwrite").parquet(staging_path)
    staging = spark.read.parquet(staging_path)
    res.counts["staging"] = staging.count()

    keys_path = f"{schema_dir}/receipt_keys"
    headers, ids = receipt_headers(receipts, profile, keys_path, load_id, work)
    counts, bad = write_targets(
        staging, schema_dir, profile, work, load_id=load_id, stop_after=stop_after,
        candidates=lambda target, reasons: targets.receipt_candidates(receipts, target, profile, headers, reasons))
    res.counts.update(counts)
    if bad is None:
        remove_dir(spark, work)
        return res
    res.counts["quarantine_rows"] = write_target(bad, f"{schema_dir}/quarantine_rows", load_id)
    if ids is not None and load_id is not None:
        _write_receipt_keys(ids, keys_path, load_id)

    stamped = spark.read.parquet(f"{work}/manifest").withColumn("loaded", F.lit(load_time).cast("timestamp_ntz"))
    _write_manifest(stamped, manifest_path, work, "manifest_stamped", load_id)
    if not keep_work:
        remove_dir(spark, work)
    return res


def _write_manifest(rows: DataFrame, path: str, work: str, label: str, load_id: str | None) -> int:
    """Write the manifest (overwrite, or the load's partition); ids are fixed in a work table first."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(f"{work}/{label}")
    return write_target(spark.read.parquet(f"{work}/{label}"), path, load_id, overwrite=load_id is None)


ORDER = ["manifest", "staging", "header", "positions", "tender", "quarantine_files", "quarantine_rows"]


def _report(spark: SparkSession, res: LoadResult, names=ORDER) -> DataFrame:
    return rows_written_frame(spark, {k: res.counts.get(k, 0) for k in names})


def receipt_load_compat(spark: SparkSession, folder: str, schema_dir: str | None = None,
                        load_time: dt.datetime | None = None) -> DataFrame:
    """Full load with the original row rules; rows written per table."""
    res = run_load(files_table(spark, folder), schema_dir or new_schema_dir(spark, "load_compat"),
                   profile="compat", load_time=load_time)
    return _report(spark, res)


def receipt_load_corrected(spark: SparkSession, folder: str, schema_dir: str | None = None,
                           load_time: dt.datetime | None = None) -> DataFrame:
    """Full load with returns, untyped payments, store-aware receipt keys and receipt header ids."""
    res = run_load(files_table(spark, folder), schema_dir or new_schema_dir(spark, "load_corrected"),
                   profile="corrected", load_time=load_time)
    return _report(spark, res)


def continue_history(spark: SparkSession, folder: str, schema_dir: str) -> None:
    """Put the receipt tables of earlier loads, kept in ``folder``, under ``schema_dir`` with the columns of the targets."""
    for target, ddl in zip(TARGETS, (HEADER_DDL, POSITIONS_DDL, TENDER_DDL)):
        types = dict(re.findall(r"(\w+) (\w+(?:\([\d,]+\))?)(?:, |$)", re.sub(r"VARCHAR\(\d+\)", "STRING", ddl)))
        rows = read_table(spark, folder, f"receipt_{target}")
        rows.select(*[F.col(c).cast(types[c]).alias(c) for c in targets.TARGET_COLUMNS[target]]).write.parquet(
            f"{schema_dir}/transaction_{target}")


def rows_by_header_file(spark: SparkSession, schema_dir: str) -> DataFrame:
    """Per file in the header table: its header rows and ids, and the lines and payments under these ids."""
    header = spark.read.parquet(f"{schema_dir}/transaction_header")
    counts = header.groupBy("filename", "md5", "header_id").agg(F.count("*").alias("header_rows"))
    for target, name in (("positions", "position_rows"), ("tender", "tender_rows")):
        rows = spark.read.parquet(f"{schema_dir}/transaction_{target}")
        counts = counts.join(rows.groupBy("header_id").agg(F.count("*").alias(name)), "header_id", "left")
    return counts.groupBy("filename", "md5").agg(
        F.sum("header_rows").alias("header_rows"), F.count("*").alias("header_ids"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("position_rows", "tender_rows")])


def receipt_history_load(spark: SparkSession, folder: str, schema_dir: str | None = None, loads: int = 2) -> DataFrame:
    """Repeated full loads into receipt tables that hold earlier loads; every load gives out new header ids.

    Returns the rows of each file in the header table after all loads.
    """
    base = schema_dir or new_schema_dir(spark, "load_history")
    continue_history(spark, folder, base)
    files = files_table(spark, folder)
    for _ in range(loads):
        run_load(files, base, profile="corrected")
    return rows_by_header_file(spark, base)


# --- validation -----------------------------------------------------------------------------

def load_validation(parsed: DataFrame, profile: str = "corrected") -> DataFrame:
    """Every unreadable file and every (staging row, column) that cannot be stored, with a reason."""
    files = shred.file_rows(parsed).where(F.col("status") != "ok").select(
        "path", F.lit(None).cast("bigint").alias("tx_index"), F.lit(None).cast("bigint").alias("lineitem_index"),
        F.lit("file").alias("column_name"), F.col("status").alias("reason"))
    text = shred.staging_text(shred.receipt_rows(parsed), profile)
    checked = with_failures(normalize(text))
    rows = checked.select("path", "tx_index", "lineitem_index", F.explode("failures").alias("f")).select(
        "path", "tx_index", "lineitem_index", F.col("f.column_name"), F.col("f.reason"))
    return files.unionByName(rows)


def receipt_load_quarantine(spark: SparkSession, folder: str, schema_dir: str | None = None) -> DataFrame:
    """Validate a full load: the listing of unstorable files and values, written as a table.

    The good rows are loaded as :func:`receipt_load_corrected` does.
    """
    base = schema_dir or new_schema_dir(spark, "load_quarantine")
    files = files_table(spark, folder)
    res = run_load(files, base, profile="corrected", keep_work=True)
    parsed = spark.read.parquet(f"{res.work_dir}/parsed")
    out = f"{base}/load_validation"
    load_validation(parsed).write.mode("overwrite").parquet(out)
    remove_dir(spark, res.work_dir)
    return spark.read.parquet(out)


# --- incremental ----------------------------------------------------------------------------

def load_decisions(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file: ``skip`` True when a finished ledger entry has its name, size and time."""
    meta = files.select("path", "size", "modified").withColumn("file_name", shred.file_name("path"))
    done = ledger.where(F.col("loaded").isNotNull()).select(
        "file_name", F.col("file_size").alias("size"), F.col("last_changed").alias("modified")).distinct()
    return meta.join(done.withColumn("skip", F.lit(True)), ["file_name", "size", "modified"], "left") \
        .select("path", "file_name", "size", "modified", F.coalesce("skip", F.lit(False)).alias("skip"))


def run_incremental(files: DataFrame, ledger_path: str, schema_dir: str,
                    load_time: dt.datetime | None = None) -> DataFrame:
    """Load only files the ledger does not show as loaded; append their ledger rows last.

    The load id follows from the ledger's last id. A run that stops before its
    ledger rows are written leaves that id unchanged, so the next run replaces
    what the stopped one left in the targets.
    Returns (path, action) with action 'skipped', 'quarantined' or 'loaded'.
    """
    spark = files.sparkSession
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    ledger = spark.read.parquet(ledger_path)
    decisions_path = f"{schema_dir}/load_decisions"
    work = new_work_dir(spark, "incremental")
    dec = load_decisions(files, ledger)
    todo = files.join(dec.where(~F.col("skip")).select("path"), "path", "left_semi")
    parsed = materialize(parse_files(todo, elements=False), f"{work}/parsed")
    status = shred.file_rows(parsed).select("path", "status")
    actions = dec.join(status, "path", "left").select(
        "path", "file_name", "size", "modified",
        F.when(F.col("skip"), F.lit("skipped")).when(F.col("status") == "ok", F.lit("loaded"))
        .otherwise(F.lit("quarantined")).alias("action"))
    actions.write.mode("overwrite").parquet(decisions_path)
    actions = spark.read.parquet(decisions_path)
    max_id = ledger.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    load_id = f"after-{int(max_id):012d}"
    run_load(todo, schema_dir, profile="corrected", load_time=load_time, parsed=parsed, load_id=load_id,
             start=last_header_id(spark, schema_dir, load_id))
    new_rows = sequential_ids(actions.where(F.col("action") == "loaded"), key="path",
                              order=["file_name", "path"], start=int(max_id))
    new_rows = new_rows.select("id", "file_name", F.col("size").alias("file_size"),
                               F.col("modified").alias("last_changed"),
                               F.lit(load_time).cast("timestamp_ntz").alias("loaded"))
    new_rows.write.mode("append").parquet(ledger_path)
    remove_dir(spark, work)
    return actions.select("path", "action")


def receipt_load_incremental(spark: SparkSession, folder: str, schema_dir: str | None = None,
                             load_time: dt.datetime | None = None) -> DataFrame:
    """Incremental load against a copy of the folder's ledger; the decision per file."""
    base = schema_dir or new_schema_dir(spark, "load_incremental")
    ledger_path = f"{base}/load_ledger"
    read_table(spark, folder, "load_ledger").write.mode("overwrite").parquet(ledger_path)
    return run_incremental(files_table(spark, folder), ledger_path, base, load_time)


# --- resume ---------------------------------------------------------------------------------

def receipt_load_resume(spark: SparkSession, folder: str, schema_dir: str | None = None,
                        load_id: str = "resume-demo", stop_after: str = "positions") -> DataFrame:
    """A corrected load stopped after ``stop_after`` and rerun with the same load id.

    Returns the rows of that load present in each target at the end.
    """
    base = schema_dir or new_schema_dir(spark, "load_resume")
    files = files_table(spark, folder)
    run_load(files, base, profile="corrected", load_id=load_id, stop_after=stop_after)
    run_load(files, base, profile="corrected", load_id=load_id)
    counts = {}
    for target in TARGETS:
        table = spark.read.parquet(f"{base}/transaction_{target}")
        counts[target] = table.where(F.col("load_id") == load_id).count()
    return rows_written_frame(spark, counts)


# --- tables ---------------------------------------------------------------------------------

MANIFEST_DDL = "id BIGINT, file_name VARCHAR(500), file_size BIGINT, last_changed TIMESTAMP_NTZ, loaded TIMESTAMP_NTZ"
STAGING_DDL = "header_id BIGINT, " + ", ".join(f"{c} VARCHAR(50000)" for c in shred.STAGING_TEXT_COLUMNS)
HEADER_DDL = (
    "header_id DECIMAL(19,0), mandant DECIMAL(10,0), filename VARCHAR(50), md5 VARCHAR(32), "
    "store_id DECIMAL(10,0), workstation_id DECIMAL(5,0), receipt_id DECIMAL(10,0), xml_linenum DECIMAL(10,0), "
    "receipt_date DATE, operator_id VARCHAR(5), satzart VARCHAR(50), transaction_tax DECIMAL(31,2), "
    "transaction_count DECIMAL(31,2), item_count DECIMAL(31,2), receipt_date_time TIMESTAMP_NTZ, "
    "operator_name VARCHAR(500), currency_code VARCHAR(5), version VARCHAR(50), grand_total DECIMAL(31,2)")
POSITIONS_DDL = HEADER_DDL + (
    ", lineitem_kind VARCHAR(20), lineitem_satzart VARCHAR(200), lineitem_linenum BIGINT, item_type VARCHAR(200), "
    "item_id VARCHAR(2000), item_description VARCHAR(2000), regular_sales_unit_price DOUBLE, "
    "discount_amount DOUBLE, quantity DOUBLE, unit_list_price DOUBLE, entry_method VARCHAR(500)")
TENDER_DDL = HEADER_DDL + ", tender_type_code VARCHAR(50000), tender_type VARCHAR(50000), tender_amount DOUBLE"
TABLE_DDL = {
    "xml_source": MANIFEST_DDL, "xml_staging": STAGING_DDL, "transaction_header": HEADER_DDL,
    "transaction_positions": POSITIONS_DDL, "transaction_tender": TENDER_DDL,
}


def new_tables(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Create the schema if absent and put five empty tables in place of what has their names; returns their folder.

    Each call gives the tables folders of their own: dropping a table keeps its
    files, and a new table over them would not be empty. Loads that write to the
    returned folder fill these tables. ``location`` defaults to the schema's own.
    """
    def quoted(text: str) -> str:
        return "'" + text.rstrip("/").replace("\\", "\\\\").replace("'", "\\'") + "'"

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}" + (f" LOCATION {quoted(location)}" if location else ""))
    folder = f"{(location or spark.catalog.getDatabase(database).locationUri).rstrip('/')}/tables-{uuid.uuid4().hex[:12]}"
    for name, ddl in TABLE_DDL.items():
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            kind = "VIEW" if spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} {table}")
        spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION {quoted(f'{folder}/{name}')}")
    return folder


def create_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create the schema and replace the five tables with empty ones; their columns and row counts."""
    new_tables(spark, database, location)
    rows = []
    for name in TABLE_DDL:
        for col in spark.table(f"{database}.{name}").schema.fields:
            rows.append((name, col.name, col.dataType.simpleString()))
    declared = spark.createDataFrame(rows, "table_name string, column_name string, data_type string")
    counts = [(name, spark.table(f"{database}.{name}").count()) for name in TABLE_DDL]
    return declared.join(spark.createDataFrame(counts, "table_name string, row_count bigint"), "table_name")


STORE_TOTALS_SQL = """
WITH lines AS (SELECT header_id, COUNT(*) AS n FROM {schema}.transaction_positions GROUP BY header_id),
     payments AS (SELECT header_id, COUNT(*) AS n FROM {schema}.transaction_tender GROUP BY header_id)
SELECT store_id, COUNT(*) AS receipts, CAST(SUM(grand_total) AS DECIMAL(31,2)) AS revenue,
       COALESCE(SUM(lines.n), 0) AS position_rows, COALESCE(SUM(payments.n), 0) AS tender_rows
FROM {schema}.transaction_header
LEFT JOIN lines USING (header_id)
LEFT JOIN payments USING (header_id)
GROUP BY store_id
"""


def load_tables(spark: SparkSession, files: DataFrame, database: str, location: str | None = None) -> LoadResult:
    """Set up the receipt schema ``database`` and load ``files`` into its tables by the corrected rules.

    The load writes straight into the tables' folders. Text longer than a column
    allows goes to quarantine, as the tables would refuse it.
    """
    result = run_load(files, new_tables(spark, database, location), profile="corrected")
    for name in TABLE_DDL:
        spark.sql(f"REFRESH TABLE {database}.{name}")
    return result


def receipt_tables_load(spark: SparkSession, folder: str, database: str = "tillflow_receipts") -> DataFrame:
    """Load the drop folder into the tables of a schema, and sum up each store from them in SQL."""
    load_tables(spark, files_table(spark, folder), database)
    return spark.sql(STORE_TOTALS_SQL.format(schema=database))


# Existing tables whose rows would go into each created table.
TABLE_SOURCES = {
    "xml_source": "load_ledger", "xml_staging": "receipt_staging", "transaction_header": "receipt_header",
    "transaction_positions": "receipt_positions", "transaction_tender": "receipt_tender",
}


def text_limits(ddl: str) -> dict[str, int]:
    """Declared ``VARCHAR(n)`` lengths of a column list."""
    return {m.group(1): int(m.group(2)) for m in re.finditer(r"(\w+) VARCHAR\((\d+)\)", ddl)}


def rows_too_long(rows: DataFrame, ddl: str) -> DataFrame:
    """(rows, rows_too_long): how many rows have a text value longer than its declared length."""
    checks = [F.char_length(F.col(c)) > n for c, n in text_limits(ddl).items() if c in rows.columns]
    bad = F.lit(False)
    for c in checks:
        bad = bad | F.coalesce(c, F.lit(False))
    return rows.agg(F.count(F.lit(1)).alias("source_rows"),
                    F.count(F.when(bad, F.lit(1))).alias("source_rows_too_long"))


def create_receipt_tables(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Create the five empty tables and check the folder's existing tables against them.

    Returns the declared columns of each new table with its row count (0), and
    per table how many rows of the matching existing table (ledger, staging,
    header, positions, tender) exist and how many would not fit its declared
    text lengths.
    """
    base = location or new_schema_dir(spark, "tables")
    name = "tillflow_" + re.sub("[^A-Za-z0-9_]", "_", base.rstrip("/").rsplit("/", 1)[-1])
    declared = create_tables(spark, name, base)
    fits = None
    for table, source in TABLE_SOURCES.items():
        part = rows_too_long(read_table(spark, folder, source), TABLE_DDL[table]).select(
            F.lit(table).alias("table_name"), F.lit(source).alias("source_table"), "source_rows",
            "source_rows_too_long")
        fits = part if fits is None else fits.unionByName(part)
    return declared.join(fits, "table_name", "left")


def reset_tables(spark: SparkSession, paths: list[str]) -> None:
    """Empty the tables at ``paths`` (work tables), keeping their columns."""
    for path in paths:
        empty = spark.read.parquet(path).limit(0)
        empty.write.mode("overwrite").parquet(f"{path}.empty")
        spark.read.parquet(f"{path}.empty").write.mode("overwrite").parquet(path)
        remove_dir(spark, f"{path}.empty")


# Row counts after the reset in plain SQL (DuckDB dialect, the input tables as views).
RESET_WORK_TABLES_SQL = """
SELECT 'receipt_staging' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'load_ledger', 0
UNION ALL SELECT 'receipt_header', COUNT(*) FROM receipt_header
UNION ALL SELECT 'receipt_positions', COUNT(*) FROM receipt_positions
UNION ALL SELECT 'receipt_tender', COUNT(*) FROM receipt_tender
"""


def reset_work_tables(spark: SparkSession, folder: str, schema_dir: str | None = None) -> DataFrame:
    """Empty copies of staging and ledger as work tables; the receipt tables keep their rows."""
    base = schema_dir or new_schema_dir(spark, "reset")
    work = {"receipt_staging": f"{base}/receipt_staging", "load_ledger": f"{base}/load_ledger"}
    for name, path in work.items():
        read_table(spark, folder, name).write.mode("overwrite").parquet(path)
    reset_tables(spark, list(work.values()))
    counts = {name: spark.read.parquet(path).count() for name, path in work.items()}
    for name in ("receipt_header", "receipt_positions", "receipt_tender"):
        counts[name] = read_table(spark, folder, name).count()
    return rows_written_frame(spark, counts, count_col="row_count")


# --- clean-up of repeated loads -------------------------------------------------------------

def deduplicate_receipts(header: DataFrame, positions: DataFrame, tender: DataFrame):
    """One copy of every receipt: (header, positions, tender) without repeated loads."""
    heads = canonical_headers(header)
    ids = heads.select(*RECEIPT_KEY, F.col("header_id").alias("_hid"))
    pos = (positions.join(ids, RECEIPT_KEY).where(F.col("header_id") == F.col("_hid")).drop("_hid")
           .dropDuplicates([*RECEIPT_KEY, "lineitem_linenum"]))
    ten = tender.join(ids, RECEIPT_KEY).where(F.col("header_id") == F.col("_hid")).drop("_hid").distinct()
    return heads, pos, ten


def rerun_duplicate_cleanup(spark: SparkSession, folder: str, schema_dir: str | None = None) -> DataFrame:
    """Rewrite header, positions and tender without repeated loads; kept rows per receipt."""
    base = schema_dir or new_schema_dir(spark, "dedup")
    tables = [read_table(spark, folder, f"receipt_{n}") for n in TARGETS]
    cleaned = deduplicate_receipts(*tables)
    for name, df in zip(TARGETS, cleaned):
        df.write.mode("overwrite").parquet(f"{base}/receipt_{name}")
    heads, pos, ten = [spark.read.parquet(f"{base}/receipt_{n}") for n in TARGETS]
    p = pos.groupBy(*RECEIPT_KEY).agg(F.count("*").alias("positions"))
    t = ten.groupBy(*RECEIPT_KEY).agg(F.count("*").alias("tenders"))
    return heads.select("header_id", *RECEIPT_KEY).join(p, RECEIPT_KEY, "left").join(t, RECEIPT_KEY, "left") \
        .select("header_id", *RECEIPT_KEY, F.coalesce("positions", F.lit(0)).alias("positions"),
                F.coalesce("tenders", F.lit(0)).alias("tenders"))
