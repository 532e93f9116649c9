"""Receipt tables that follow their files: a rewritten file replaces the rows it gave before.

:func:`load_changes` compares the files with a ledger and parses only those that
are new or changed. All tables are partitioned by business day. The staged text
of every file is kept, so the days that a changed file touches can be written
again without reading the other files that have receipts on those days. That
also settles receipts found in several files: when the file that gave the header
no longer holds the receipt, the next file that does gives it.

Tables under the schema folder:

* ``file_ledger``: two rows per loaded version of a file, one before the tables
  change and one (``loaded`` set) after. It holds the file's status, so it also
  lists unreadable files, the business days it touched, and the last header id
  given out. A run that stops in between is repeated from these rows.
* ``staged_receipts``: the text rows of all present file versions.
* ``transaction_header``, ``transaction_positions``, ``transaction_tender`` and
  ``quarantine_rows``, as other loads write them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import shred, targets
from tillflow.operators.ids import file_offsets, number_rows
from tillflow.operators.staging import has_failure, normalize, typed_columns
from tillflow.plans.publish import TARGETS
from tillflow.plans.shredding import materialize, parse_files
from tillflow.session import new_work_dir, path_exists, remove_dir

DAY = "business_day"
# Partition of rows whose business day is missing or no date.
NO_DAY = "none"

LEDGER_SCHEMA = ("path string, file_name string, file_size bigint, last_changed timestamp_ntz, status string, "
                 "detail string, days array<string>, run bigint, last_id bigint, loaded timestamp_ntz")
STAGED_SCHEMA = ("path string, file_row bigint, " + ", ".join(f"{c} string" for c in shred.STAGING_TEXT_COLUMNS)
                 + f", {DAY} string")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows before the first load."""
    return spark.read.schema(schema).parquet(*[path] if path_exists(spark, path) else [])


def changed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Path, size and time of the files that are new, differ from their last load, or whose last load was stopped."""
    last = ledger.groupBy("path").agg(F.max(F.struct(
        "run", F.col("loaded").isNotNull().alias("finished"), "file_size", "last_changed")).alias("last"))
    same = (F.coalesce(F.col("last.finished"), F.lit(False)) & F.col("last.file_size").eqNullSafe(F.col("size"))
            & F.col("last.last_changed").eqNullSafe(F.col("modified")))
    return files.select("path", "size", "modified").join(last, "path", "left").where(~same).drop("last")


def replace_days(rows: DataFrame, path: str, days: list[str]) -> None:
    """Put ``rows`` in place of everything the table at ``path`` holds for ``days``.

    Rows of one day are written together, and a day with very many rows by several tasks.
    The write itself notes which days it fills, so ``rows`` are worked out once.
    """
    spark = rows.sparkSession
    written = Observation()
    (rows.hint("rebalance", DAY).observe(written, F.collect_set(DAY).alias("days"))
     .write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(DAY).parquet(path))
    nothing = rows.drop(DAY).limit(0)
    for day in set(days) - set(written.get["days"]):
        # The write above leaves days alone that it has no rows for.
        if path_exists(spark, f"{path}/{DAY}={day}"):
            nothing.write.mode("overwrite").parquet(f"{path}/{DAY}={day}")


def load_changes(files: DataFrame, schema_dir: str, load_time: dt.datetime | None = None) -> int:
    """Bring the tables under ``schema_dir`` up to date with ``files`` (path, modified, size, content).

    Afterwards they hold what one corrected load over the present versions would
    write; only the header ids differ. Files are told apart by path. Files that
    are no longer listed keep their rows. Returns the number of files loaded; if
    none has changed, nothing is written.
    """
    spark = files.sparkSession
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    ledger_path, staged_path = f"{schema_dir}/file_ledger", f"{schema_dir}/staged_receipts"
    work = new_work_dir(spark, "changes")
    ledger = _stored(spark, ledger_path, LEDGER_SCHEMA)
    changed = materialize(changed_files(files, ledger), f"{work}/changed")
    n_changed = changed.count()
    if n_changed == 0:
        remove_dir(spark, work)
        return 0

    parsed = materialize(parse_files(files.join(changed.select("path"), "path", "left_semi"), elements=False), f"{work}/parsed")
    text = normalize(shred.staging_text(shred.receipt_rows(parsed), "corrected"))
    day = F.coalesce(typed_columns()["receipt_date"].cast("string"), F.lit(NO_DAY))
    fresh = materialize(text.select("path", "file_row", *shred.STAGING_TEXT_COLUMNS, day.alias(DAY)), f"{work}/fresh")

    fresh_files = materialize(fresh.groupBy("path").agg(F.collect_set(DAY).alias("days"), F.max("file_row").alias("rows")),
                              f"{work}/fresh_files")

    # Every version a changed file ever had names its days, also one whose load was stopped.
    before = ledger.join(changed, "path", "left_semi").select(F.explode("days").alias(DAY))
    days = sorted(row[DAY] for row in before.union(fresh_files.select(F.explode("days"))).distinct().collect())
    others = _stored(spark, staged_path, STAGED_SCHEMA).where(F.col(DAY).isin(days)).join(changed, "path", "left_anti")

    last = ledger.agg(F.coalesce(F.max("last_id"), F.lit(0)).alias("id"), F.coalesce(F.max("run"), F.lit(0)).alias("run")).first()
    lengths = materialize(others.groupBy("path").agg(F.max("file_row").alias("rows")).unionByName(fresh_files.drop("days")),
                          f"{work}/lengths")
    offsets, n_files = file_offsets(lengths, key="path", order=[shred.file_name("path"), "path"], count="rows",
                                    start=last["id"])
    last_id = last["id"] + (lengths.agg(F.sum("rows").alias("n")).first()["n"] or 0)
    entries = (shred.file_rows(parsed).select("path", "status", "detail").join(changed, "path")
               .join(fresh_files.select("path", "days"), "path", "left")
               .select("path", shred.file_name("path").alias("file_name"), F.col("size").alias("file_size"),
                       F.col("modified").alias("last_changed"), "status", "detail",
                       F.coalesce("days", F.array().cast("array<string>")).alias("days"),
                       F.lit(last["run"] + 1).cast("bigint").alias("run"), F.lit(last_id).cast("bigint").alias("last_id")))
    entries = materialize(entries, f"{work}/entries")
    entries.withColumn("loaded", F.lit(None).cast("timestamp_ntz")).write.mode("append").parquet(ledger_path)

    numbered = materialize(number_rows(others.unionByName(fresh), offsets, key="path", local="file_row", id_col="header_id",
                                       n_files=n_files), f"{work}/numbered")
    replace_days(numbered.drop("header_id"), staged_path, days)
    numbered = numbered.select("header_id", *shred.STAGING_TEXT_COLUMNS)
    # Lines and payments that can't be stored are looked for only among the few rows with any such value.
    # Of header rows that is known only once each receipt's first row is picked.
    doubtful = materialize(numbered.where(has_failure(shred.STAGING_TEXT_COLUMNS)), f"{work}/doubtful")
    row_day = F.coalesce(F.col("receipt_date").cast("string"), F.lit(NO_DAY)).alias(DAY)
    rejected = None
    for target in TARGETS:
        rows = targets.target_candidates(numbered, target, "corrected")
        if target == "header":
            rows = checked = materialize(rows, f"{work}/header")
        else:
            checked = targets.target_candidates(doubtful, target, "corrected")
        good = rows.where(F.size("failures") == 0).select(*targets.TARGET_COLUMNS[target], row_day)
        replace_days(good, f"{schema_dir}/transaction_{target}", days)
        bad = checked.where(F.size("failures") > 0).select(F.lit(target).alias("target"), "staging_id", "failures", row_day)
        rejected = bad if rejected is None else rejected.unionByName(bad)
    replace_days(rejected, f"{schema_dir}/quarantine_rows", days)

    entries.withColumn("loaded", F.lit(load_time).cast("timestamp_ntz")).write.mode("append").parquet(ledger_path)
    remove_dir(spark, work)
    return n_changed


def rows_by_version(spark: SparkSession, schema_dir: str) -> DataFrame:
    """Rows that each file version (filename, md5) has in the header, positions and tender tables."""
    names = dict(zip(TARGETS, ("header_rows", "position_rows", "tender_rows")))
    found = None
    for target in TARGETS:
        rows = spark.read.parquet(f"{schema_dir}/transaction_{target}").select(
            "filename", "md5", *[F.lit(int(target == t)).alias(name) for t, name in names.items()])
        found = rows if found is None else found.unionByName(rows)
    return found.groupBy("filename", "md5").agg(*[F.sum(name).alias(name) for name in names.values()])
